"""Data marts for dashboards and analysts, built from the vault or directly from staged feeds."""
