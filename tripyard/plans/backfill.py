"""Taking a whole history of trip files, in both layouts, from delivery to the table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.cleaning import clean_trips
from tripyard.operators.deliveries import current_rows
from tripyard.operators.layouts import union_layouts
from tripyard.plans.updates import Month, in_months
from tripyard.schema import BATCH_MONTH, BATCH_YEAR, cleaned_columns, conform_trip_schema
from tripyard.sinks.datasets import load_clustered_table, write_months
from tripyard.sources.parquet import MissingMonthsError, read_dataset


@dataclass
class BackfillReport:
    """The loaded table and the months that were never delivered."""

    table: DataFrame
    skipped: list[Month]


def months_between(first: Month, last: Month) -> list[Month]:
    """Every (year, month) from ``first`` to ``last``, both included."""
    return [(n // 12, n % 12 + 1) for n in range(first[0] * 12 + first[1] - 1, last[0] * 12 + last[1])]


def backfill_history(
    spark: SparkSession,
    current: DataFrame,
    older: DataFrame,
    file_deliveries: DataFrame,
    root: str,
    first: Month = (2020, 1),
    last: Month = (2022, 12),
    table: str = "trips_history",
    skip_missing: bool = False,
) -> BackfillReport:
    """Land, clean and load the current rows of every month from ``first`` to ``last``, whatever their file layout.

    Months without a delivery fail the job, which names each of them before
    anything is written.  With ``skip_missing`` they are left out and reported.
    Below ``root``, ``raw`` and ``cleaned`` hold the months, and ``tables`` the
    table's files.  Each run replaces its months and the table's contents.
    """
    span = months_between(first, last)
    delivered = {
        (int(y), int(m)) for y, m in file_deliveries.where(in_months(span)).select(BATCH_YEAR, BATCH_MONTH).distinct().collect()
    }
    skipped = [month for month in span if month not in delivered]
    if skipped and not skip_missing:
        missing: dict[int, list[int]] = {}
        for year, month in skipped:
            missing.setdefault(year, []).append(month)
        raise MissingMonthsError(missing, what="delivered trip file")
    trips = union_layouts(current.where(in_months(delivered)), older.where(in_months(delivered)))
    columns = trips.columns
    write_months(current_rows(trips, file_deliveries), f"{root}/raw")
    raw = read_dataset(spark, f"{root}/raw", columns).where(in_months(delivered))
    write_months(clean_trips(conform_trip_schema(raw)), f"{root}/cleaned")
    ordered = cleaned_columns(columns)
    load_clustered_table(
        read_dataset(spark, f"{root}/cleaned", ordered).where(in_months(delivered)), table, f"{root}/tables/{table}"
    )
    return BackfillReport(spark.table(table).select(*ordered), skipped)
