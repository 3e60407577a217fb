"""Table schemas, the Parquet reader and the CSV readers and writer."""
