"""Hubloom: a Data Vault warehouse on Spark, with banner advertising as its first model."""

__version__ = "0.1.0"
