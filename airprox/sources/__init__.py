"""Data sources and sinks: raw documents, message topics and stored tables."""
