"""DataFrame transformations used to build the plans, jobs and streams."""
