"""Row-wise cleaning of raw trips.

Every step is a projection, so the whole chain collapses into one ``Project``
inside whole-stage codegen: no shuffle, no Python, and every row kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.labels import calendar_date, month_name, provider_name
from tripyard.schema import (
    BATCH_MONTH,
    DROPOFF,
    FLAG_COLUMNS,
    FLAG_DEFAULT,
    MEASURE_COLUMNS,
    MONTH_NAMES,
    OTHER_PROVIDER,
    PICKUP,
    PROVIDER_NAMES,
)


def derive_dates(df: DataFrame, pickup: str = PICKUP, dropoff: str = DROPOFF) -> DataFrame:
    """Add ``pickup_date`` and ``dropoff_date``, the calendar dates of the two timestamps."""
    return df.withColumns({"pickup_date": calendar_date(pickup), "dropoff_date": calendar_date(dropoff)})


def label_provider(
    df: DataFrame,
    code: str = "hvfhs_license_num",
    names: Mapping[str, str] = PROVIDER_NAMES,
    default: str = OTHER_PROVIDER,
) -> DataFrame:
    """Add ``service_name``: Uber for HV0003, Lyft for HV0005, Others for anything else (by default)."""
    return df.withColumn("service_name", provider_name(code, names, default))


def label_batch_month(df: DataFrame, names: Sequence[str] = MONTH_NAMES) -> DataFrame:
    """Add ``trip_month``, the name of the month of the file each row arrived in."""
    return df.withColumn("trip_month", month_name(BATCH_MONTH, names))


def label_event_month(df: DataFrame, pickup: str = PICKUP, names: Sequence[str] = MONTH_NAMES) -> DataFrame:
    """Add ``trip_month``, the name of the calendar month of the pickup (null for a null pickup)."""
    return df.withColumn("trip_month", month_name(F.month(pickup), names))


def add_row_id(df: DataFrame, name: str = "unique_id") -> DataFrame:
    """Add a unique 64-bit id per row, distinct even between exactly repeated rows.

    Ids come from the partition index and the row's position in it, so they
    are unique within one evaluation but neither consecutive nor stable
    across runs or repartitioning.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def drop_timestamps(df: DataFrame, columns: Sequence[str] = (PICKUP, DROPOFF)) -> DataFrame:
    """Remove the pickup and drop-off timestamps, keeping every other column in order."""
    return df.drop(*columns)


def fill_numeric(df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS, value: int = 0) -> DataFrame:
    """Replace null, and NaN in floating columns, with ``value`` in each measure's own type."""
    return df.na.fill(value, subset=list(columns))


def fill_flags(df: DataFrame, columns: Sequence[str] = FLAG_COLUMNS, value: str = FLAG_DEFAULT) -> DataFrame:
    """Replace null with ``value`` in the flags; empty and blank strings stay as they are."""
    return df.na.fill(value, subset=list(columns))


def clean_trips(
    df: DataFrame,
    spread: int | None = None,
    provider_names: Mapping[str, str] = PROVIDER_NAMES,
    month_names: Sequence[str] = MONTH_NAMES,
) -> DataFrame:
    """Production cleaning: dates, provider, batch-month label, fills, timestamps dropped.

    ``spread`` optionally round-robins the rows over that many partitions
    first; it is off by default because the cleaning itself needs no shuffle.
    ``provider_names`` (by licence code) and ``month_names`` give the labels.
    """
    if spread:
        df = df.repartition(spread)
    return (
        df.transform(derive_dates)
        .transform(label_provider, names=provider_names)
        .transform(label_batch_month, names=month_names)
        .transform(drop_timestamps)
        .transform(fill_numeric)
        .transform(fill_flags)
    )


def clean_trips_event_time(df: DataFrame, with_row_id: bool = True) -> DataFrame:
    """Exploratory cleaning: as :func:`clean_trips`, but the month comes from the pickup, plus a row id."""
    out = (
        df.transform(derive_dates)
        .transform(label_provider)
        .transform(label_event_month)
        .transform(drop_timestamps)
        .transform(fill_numeric)
        .transform(fill_flags)
    )
    return out.transform(add_row_id) if with_row_id else out
