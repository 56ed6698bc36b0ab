"""Table access: declared schemas, Parquet tables, managed tables, raw text loads."""
