"""Small trip frames built by the tests; every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripyard.schema import TRIP_RECORD_SCHEMA

NAMES = [f.name for f in TRIP_RECORD_SCHEMA.fields]


def trip(**values) -> tuple:
    """One trip row in the current layout; unspecified columns are null, batch 2022-01 and delivery 1."""
    base = {"batch_year": 2022, "batch_month": 1, "delivery_id": 1}
    base.update(values)
    unknown = set(base) - set(NAMES)
    if unknown:
        raise KeyError(unknown)
    return tuple(base.get(n) for n in NAMES)


def trips(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TRIP_RECORD_SCHEMA)


def deliveries(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Manifest rows: (delivery_id, file_name, batch_year, batch_month, delivered_at)."""
    keys = ("jan", "feb", "mar", "apr", "may", "june", "july", "aug", "sept", "oct", "nov", "dec")
    full = [(d, f, y, m, keys[m - 1], at, "parquet", f"https://feed.example.invalid/{f}") for d, f, y, m, at in rows]
    return spark.createDataFrame(
        full,
        "delivery_id bigint, file_name string, batch_year int, batch_month int, month_key string, "
        "delivered_at timestamp_ntz, file_format string, source_uri string",
    )


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
