"""Structured Streaming jobs whose results are independent of arrival order, micro-batch boundaries and restarts.

This rules out watermarks, which drop late data, and without a watermark Spark's state store would grow
without bound. State is therefore stored in tables partitioned by time slice, and each micro-batch reads and
rewrites only the partitions it has rows for.
"""
