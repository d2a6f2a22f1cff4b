"""Readers and writers for Parquet tables, raw CSV deliveries and weather API responses."""
