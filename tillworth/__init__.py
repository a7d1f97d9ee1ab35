"""Customer lifetime value (CLV) analytics for point-of-sale line items, built on Spark."""

__version__ = "0.1.0"
