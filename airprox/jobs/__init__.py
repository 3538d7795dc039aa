"""Batch jobs that maintain the stored tables. Each is safe to interrupt and rerun."""
