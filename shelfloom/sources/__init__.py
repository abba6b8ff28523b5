"""Readers and writers: Parquet tables, CSV files, JSON results and scratch space."""
