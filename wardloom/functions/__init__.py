"""Native Spark column expressions for dates, money, text and deterministic random values."""
