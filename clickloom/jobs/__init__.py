"""Batch jobs that maintain stored tables. Each is idempotent and safe to rerun after an interruption.

A job's entry point takes its sources and targets. Its ``(spark, data_dir)`` wrapper runs the job on a
directory of input tables, writes to a new path in the shared directory, and returns the output.
"""
