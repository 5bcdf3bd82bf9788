"""Readers for Parquet tables, raw CSV files, text reports and catalog tables."""
