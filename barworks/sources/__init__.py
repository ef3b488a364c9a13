"""Readers and writers: Parquet tables, CSV files, JDBC and the price service."""
