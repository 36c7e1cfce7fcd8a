"""Readers for CSV exports and Parquet tables, and storage for incrementally updated tables."""
