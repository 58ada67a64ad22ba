"""Continuous ingestion of landed review files with Structured Streaming."""
