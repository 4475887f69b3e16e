"""Readers for trip data: Parquet files, the raw zone's month folders, cleaned datasets and CSV drops."""
