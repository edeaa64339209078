"""DataFrame transformations and data quality rules for the silver and gold tables."""
