"""Readers and writers for CSV directories, Parquet tables and relational databases."""
