"""Sinks: JSON, delimited text and Parquet folders, database tables, output manifests."""
