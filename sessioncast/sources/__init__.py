"""Readers and writers for CSV exports, JSON columns, Parquet stage tables and versioned tables."""
