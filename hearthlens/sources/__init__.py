"""Reading and writing: Parquet tables, CSV files, delivered CSV lines and keyed tables."""
