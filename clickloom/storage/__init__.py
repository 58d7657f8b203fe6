"""Appends and upserts on plain Parquet directories, for clusters without a table format that supports them."""
