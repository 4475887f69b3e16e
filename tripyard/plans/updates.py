"""Bringing the cleaned dataset up to date with the files that came since the last run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.operators.cleaning import clean_trips
from tripyard.operators.deliveries import current_rows
from tripyard.plans.landing import order_like
from tripyard.plans.reconcile import month_counts
from tripyard.schema import BATCH_MONTH, BATCH_YEAR, TRIP_RECORD_SCHEMA, conform_trip_schema
from tripyard.sinks.datasets import dataset_exists, write_month_overwrite, write_months

Month = tuple[int, int]


def in_months(months: Iterable[Month]) -> Column:
    """Whether a row's batch month is one of ``months``, as a condition on partition columns that prunes files."""
    by_year: dict[int, list[int]] = {}
    for year, month in sorted(months):
        by_year.setdefault(year, []).append(month)
    found = F.lit(False)
    for year, own in by_year.items():
        found = found | ((F.col(BATCH_YEAR) == year) & F.col(BATCH_MONTH).isin(own))
    return found


def _rows_by_month(spark: SparkSession, root: str, years: list[int]) -> dict[Month, int]:
    if not dataset_exists(spark, root):
        return {}
    return {(int(y), int(m)): int(n) for y, m, n in month_counts(spark, root, years, "rows").collect()}


def process_new_deliveries(
    spark: SparkSession,
    trips: DataFrame,
    file_deliveries: DataFrame,
    cleaned_root: str,
    since: dt.datetime | None = None,
    years: Iterable[int] = (2021, 2022),
) -> DataFrame:
    """Replace the cleaned months that have a delivery after ``since``, and report every delivered month of ``years``.

    The manifest alone tells which months to replace, so trip rows of other
    months aren't read and their files stay as they are.  A replaced month holds
    the rows of its files' current deliveries, and none if these are empty.  All
    months are written by one job; if it fails, they keep their earlier rows.
    With ``since`` null every month counts as new, which makes the first run.

    The report has ``batch_year``, ``batch_month``, ``rows_before``, ``rows_after``
    and ``rewritten``.  The next run starts from the latest ``delivered_at`` seen.
    """
    years = sorted(set(years))
    new = F.lit(True) if since is None else F.col("delivered_at") > F.lit(since.isoformat(" ")).cast(T.TimestampNTZType())
    months = {
        (int(y), int(m)): bool(rewritten)
        for y, m, rewritten in file_deliveries.where(F.col(BATCH_YEAR).isin(years))
        .groupBy(BATCH_YEAR, BATCH_MONTH).agg(F.bool_or(new)).collect()
    }
    wanted = {month for month, rewritten in months.items() if rewritten}
    before = _rows_by_month(spark, cleaned_root, years)
    if wanted:
        rows = order_like(current_rows(trips.where(in_months(wanted)), file_deliveries), TRIP_RECORD_SCHEMA.names)
        cleaned = clean_trips(conform_trip_schema(rows))
        held = {f"{y}-{m}": F.count_if((F.col(BATCH_YEAR) == y) & (F.col(BATCH_MONTH) == m)) for y, m in wanted}
        written = write_months(cleaned, cleaned_root, metrics=held)
        for year, month in sorted(wanted & before.keys()):
            if not written[f"{year}-{month}"]:
                write_month_overwrite(cleaned.where(F.lit(False)), cleaned_root, year, month)
    after = _rows_by_month(spark, cleaned_root, years)
    report = [(*month, before.get(month, 0), after.get(month, 0), month in wanted) for month in sorted(months)]
    return spark.createDataFrame(
        report, "batch_year int, batch_month int, rows_before bigint, rows_after bigint, rewritten boolean"
    )
