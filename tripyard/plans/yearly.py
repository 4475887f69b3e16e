"""The yearly cleaning job and one-month reruns.

``process_year`` reads a batch year from the raw zone, cleans it and
replaces each month's cleaned output, all in one Spark job: the months are
one plan, so they run in parallel, and the cleaned months are committed
together when the job succeeds.  The job is idempotent, so a restart after
a stop, at any point, simply runs it again and ends with the same dataset.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.cleaning import clean_trips
from tripyard.plans.landing import ALL_MONTHS, as_years, months_by_year, order_like, require_months
from tripyard.schema import (
    BATCH_MONTH,
    BATCH_YEAR,
    CLEANED_COLUMNS,
    MONTH_NAMES,
    PROVIDER_NAMES,
    REQUIRED_COLUMNS,
    TRIP_RECORD_SCHEMA,
    conform_trip_schema,
    require_columns,
)
from tripyard.sinks.datasets import write_month_overwrite, write_months
from tripyard.sources.parquet import read_dataset, read_partition, scan_months


def read_raw_year(
    spark: SparkSession, raw_root: str, year: int | Iterable[int], months: Iterable[int] = ALL_MONTHS
) -> DataFrame:
    """Raw-zone rows of the given months of ``year`` (one or several), in trip layout order; partitions pruned."""
    raw = spark.read.parquet(raw_root).where(
        F.col(BATCH_YEAR).isin(as_years(year)) & F.col(BATCH_MONTH).isin(sorted(set(months)))
    )
    return order_like(raw, [f.name for f in TRIP_RECORD_SCHEMA.fields])


def resolve_months(raw: DataFrame, year: int | Iterable[int], months: Iterable[int]) -> None:
    """Fail, naming them, when requested months have no raw rows.

    The check aggregates partition columns only and reads no data column,
    so it costs a pass over file footers.
    """
    years = as_years(year)
    require_months(months_by_year(raw, years), years, sorted(set(months)), "raw rows")


def process_year(
    spark: SparkSession,
    raw_root: str,
    cleaned_root: str,
    year: int | Iterable[int] = 2022,
    months: Iterable[int] = ALL_MONTHS,
    spread: int | None = None,
    max_files: int | None = None,
    provider_names: Mapping[str, str] = PROVIDER_NAMES,
    month_names: Sequence[str] = MONTH_NAMES,
    skip_missing: bool = False,
) -> int:
    """Clean the requested months of batch year ``year`` and replace each one's cleaned output.

    Several years can be given; they are cleaned by the same single job.
    All months are resolved before writing: if one has no raw rows the job
    fails naming it and changes nothing.  With ``skip_missing`` it cleans the
    others and leaves that month's earlier output as it is.  Other months and
    years are left untouched.  Returns the number of rows written.  Values that the
    required types can't hold become null; :func:`process_year_by_month` counts them.
    """
    months = sorted(set(months))
    raw = read_raw_year(spark, raw_root, year, months)
    if not skip_missing:
        resolve_months(raw, year, months)
    cleaned = clean_trips(conform_trip_schema(raw), spread, provider_names, month_names)
    return write_months(cleaned, cleaned_root, max_files=max_files)["rows"]


@dataclass
class YearReport:
    """What one yearly run wrote, and what casting to the required types lost.

    ``values`` has ``batch_month``, ``column_name``, ``stored`` (values that weren't
    null before the cast) and ``lost`` (those that were null after it).
    """

    rows: int
    values: DataFrame


def process_year_by_month(
    spark: SparkSession, raw_root: str, cleaned_root: str, year: int = 2022, months: Iterable[int] = ALL_MONTHS
) -> YearReport:
    """Clean a year as :func:`process_year` does, but read each month with its own types and count the values this loses.

    For years whose files disagree on types, such as numbers stored as text.  The
    values are counted while the cleaned rows are written, before nulls are filled.
    A month without a folder fails the job before anything is written.
    """
    months = sorted(set(months))
    seen = {m: Observation(f"values-{year}-{m}") for m in months}

    def count_values(month: int, frame: DataFrame) -> DataFrame:
        require_columns(frame)
        stored = [F.count(name).alias(f"{name} stored") for name in REQUIRED_COLUMNS]
        kept = [F.count(F.col(name).try_cast(kind)).alias(f"{name} kept") for name, kind in REQUIRED_COLUMNS.items()]
        return frame.observe(seen[month], *stored, *kept)

    def folder(y: int, m: int) -> str:
        return f"{raw_root.rstrip('/')}/{BATCH_YEAR}={y}/{BATCH_MONTH}={m}"

    raw = scan_months(spark, folder, year, months, "raw rows", count_values)
    cleaned = clean_trips(conform_trip_schema(order_like(raw, TRIP_RECORD_SCHEMA.names)))
    rows = write_months(cleaned, cleaned_root)["rows"]
    values = [
        (m, name, int(got[f"{name} stored"]), int(got[f"{name} stored"] - got[f"{name} kept"]))
        for m in months for got in [seen[m].get] for name in REQUIRED_COLUMNS
    ]
    return YearReport(rows, spark.createDataFrame(values, "batch_month int, column_name string, stored bigint, lost bigint"))


def rerun_month(raw_rows: DataFrame, cleaned_root: str, year: int, month: int) -> int:
    """Clean the rows of batch month (``year``, ``month``) and replace that month's cleaned output.

    Only that month changes.  With no rows the month ends empty instead of
    keeping stale rows, and repeating the rerun changes nothing.  Returns the
    number of rows written.
    """
    rows = raw_rows.where((F.col(BATCH_YEAR) == year) & (F.col(BATCH_MONTH) == month))
    rows = order_like(rows, [f.name for f in TRIP_RECORD_SCHEMA.fields])
    return write_month_overwrite(clean_trips(conform_trip_schema(rows)), cleaned_root, year, month)


def read_cleaned(spark: SparkSession, cleaned_root: str, year: int | None = None) -> DataFrame:
    """Read the cleaned dataset back in cleaned column order, optionally one batch year only."""
    df = read_dataset(spark, cleaned_root)
    if year is not None:
        df = df.where(F.col(BATCH_YEAR) == year)
    return order_like(df, CLEANED_COLUMNS)


def read_cleaned_month(spark: SparkSession, cleaned_root: str, year: int, month: int) -> DataFrame:
    """Read one batch month of the cleaned dataset, listing and reading only that month's folder."""
    df = read_partition(spark, cleaned_root, {BATCH_YEAR: year, BATCH_MONTH: month})
    return order_like(df, CLEANED_COLUMNS)
