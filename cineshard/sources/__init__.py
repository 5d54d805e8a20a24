"""Table I/O: schemas, CSV and Parquet files, and scratch and output folders."""
