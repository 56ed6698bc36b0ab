"""Column expressions built from Spark's own functions: no Python UDF runs per row."""
