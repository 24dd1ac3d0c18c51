"""Streaming jobs that publish to the ingest topic, land its messages and update tables from it."""
