"""Column functions: native Spark expressions, no Python on executors."""
