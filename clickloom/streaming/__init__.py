"""Structured Streaming jobs.

Each ``start_...`` function takes sources, targets and a checkpoint directory and returns the running
query. Its companion ``(spark, data_dir)`` function streams a directory of input tables through the job,
writes to a new location in the shared work directory, and returns the job's output.

Small state, such as counts per window and province, is kept in Spark's state store. State that grows with
traffic is kept in tables instead: arbitrarily late events still count, so no watermark could bound it, and
with keyed operator state a single shared account would be a hot key, skewing much of the traffic to one task.
"""
