"""Giving trips that are already cleaned new provider and month names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tripyard.functions.labels import month_name, provider_name
from tripyard.schema import BATCH_MONTH, MONTH_NAMES, PROVIDER_NAMES
from tripyard.sinks.datasets import write_months
from tripyard.sources.parquet import read_dataset


def relabel_cleaned_trips(
    spark: SparkSession,
    cleaned_root: str,
    provider_names: Mapping[str, str] = PROVIDER_NAMES,
    month_names: Sequence[str] = MONTH_NAMES,
) -> int:
    """Rewrite ``service_name`` and ``trip_month`` of every cleaned trip; returns the rows written.

    Only the cleaned dataset is read, as it keeps licence codes and batch months.
    The result equals cleaning all months again with these names, and repeating
    the job changes nothing.  The new files take the old ones' place only when
    all are written, so a failed run leaves the dataset as it was.
    """
    labels = {"service_name": provider_name(names=provider_names), "trip_month": month_name(BATCH_MONTH, month_names)}
    return write_months(read_dataset(spark, cleaned_root).withColumns(labels), cleaned_root)["rows"]
