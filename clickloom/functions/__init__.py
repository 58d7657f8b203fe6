"""Scalar functions, built from native Spark expressions so that execution stays in the JVM.

Functions exposed to SQL users are defined once, as SQL text, and wrapped for the DataFrame API.
"""
