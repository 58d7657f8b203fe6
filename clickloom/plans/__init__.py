"""Batch queries: the dimensions, the wide view, and the data quality checks and reports built on them.

Each named query is a function that takes a SparkSession and a directory of input tables.
"""
