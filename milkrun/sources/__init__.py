"""Reading and writing: Parquet extracts, CSV files, output folders and incremental loads."""
