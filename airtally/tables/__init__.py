"""Parquet and SQL database tables with idempotent writes."""
