"""Structured Streaming versions of the pipelines and running reports."""
