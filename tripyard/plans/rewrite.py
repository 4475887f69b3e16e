"""Rewriting the whole cleaned dataset partitioned by pickup month name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.cleaning import clean_trips_event_time
from tripyard.operators.deliveries import current_rows
from tripyard.schema import CLEANED_COLUMNS
from tripyard.sinks.datasets import write_partitioned
from tripyard.sources.parquet import read_dataset


def rewrite_by_pickup_month(trips: DataFrame, file_deliveries: DataFrame, root: str) -> None:
    """Clean every current row with the month taken from its pickup, give it an id, and replace the dataset.

    The dataset at ``root`` is partitioned by ``trip_month`` (a null pickup
    gets a folder of its own); labels absent from this run disappear.
    """
    cleaned = clean_trips_event_time(current_rows(trips, file_deliveries))
    write_partitioned(cleaned, root, by="trip_month")


def read_by_pickup_month(spark: SparkSession, root: str, with_row_id: bool = True) -> DataFrame:
    """Read a dataset written by pickup month back in cleaned column order."""
    return read_dataset(spark, root, CLEANED_COLUMNS + (["unique_id"] if with_row_id else []))
