"""Readers and writers for Parquet tables, text folders, binary files and versioned tables."""
