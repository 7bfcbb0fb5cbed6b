"""Readers and writers: Parquet inputs, CSV files, databases and stored tables."""
