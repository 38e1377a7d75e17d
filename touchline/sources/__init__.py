"""I/O for Parquet tables, text files and the table store."""
