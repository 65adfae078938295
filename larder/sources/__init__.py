"""Reading and writing the raw operational tables: Parquet, CSV extracts, incremental loads."""
