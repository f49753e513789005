"""Read-only data quality checks for deliveries, feeds and stored tables."""
