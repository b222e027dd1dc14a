"""Readers and writers for input directories, the Parquet store, text files and databases."""
