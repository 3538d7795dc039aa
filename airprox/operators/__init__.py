"""Distributed operators: spatial joins, ordered scans over skewed keys, graph algorithms and line simplification."""
