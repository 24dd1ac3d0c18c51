"""Readers and writers for Parquet tables, CSV deliveries, message topics and databases."""
