"""Spark ML models trained on traffic and zone reports."""
