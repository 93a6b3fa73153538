"""Readers and writers for Parquet tables, raw text files, result files and incremental tables."""
