"""Readers and writers for Parquet tables, folders of JSON and CSV files, and versioned outputs."""
