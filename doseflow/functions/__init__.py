"""Column expressions for ages, dates and JSON strings, using only built-in Spark functions."""
