"""Probabilistic and boosted-tree models: fitting, scoring, validation and explanation."""
