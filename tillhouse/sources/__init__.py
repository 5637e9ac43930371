"""Readers and writers for Parquet, CSV and relational databases."""
