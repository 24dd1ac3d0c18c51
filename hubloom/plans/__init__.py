"""Batch jobs for the staging, cleansing and vault layers, and the end-to-end warehouse load."""
