"""Data quality: constraint reports, profiles and reconciliations of the feeds."""
