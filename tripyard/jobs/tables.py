"""Loading the input tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def trip_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw trip rows in the current file layout."""
    return table(spark, root, "trip_records")


def trip_records_early(spark: SparkSession, root: str) -> DataFrame:
    """Raw trip rows in the older file layout."""
    return table(spark, root, "trip_records_early")


def file_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of delivered trip files, one row per delivery."""
    return table(spark, root, "file_deliveries")


def csv_drop_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the files in a CSV drop folder, one row per line."""
    return table(spark, root, "csv_drop_lines")
