"""DataFrame transformations: joins, splits, data quality checks and aggregations."""
