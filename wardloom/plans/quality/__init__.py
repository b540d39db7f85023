"""Data quality checks that report constraint violations without modifying the tables they validate."""
