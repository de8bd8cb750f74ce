"""Column expression helpers that take column names and compile to Spark's built-in functions."""
