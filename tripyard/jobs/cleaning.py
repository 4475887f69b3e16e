"""Cleaning jobs: scans, single cleaning steps, full cleanings and layout handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.jobs.sqltext import (
    CURRENT_ROWS_CTE,
    TRIP_FIELDS,
    cleaned_select_sql,
    duck_type,
    fill_sql,
    month_name_sql,
    provider_sql,
)
from tripyard.jobs.tables import file_deliveries, trip_records, trip_records_early
from tripyard.operators import cleaning
from tripyard.operators.deliveries import current_rows
from tripyard.operators.layouts import union_layouts as union_frames
from tripyard.operators.partitioning import spread_rows as spread
from tripyard.schema import FLAG_COLUMNS, MEASURE_COLUMNS, conform_trip_schema as conform
from tripyard.sources.parquet import scan_parquet as scan

SPREAD_MONTH = (2022, 1)

# Columns the older file layout does not carry.
EARLY_ABSENT_COLUMNS = ("originating_base_num", "on_scene_datetime")


def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Raw trip rows exactly as stored."""
    return scan(spark, f"{root.rstrip('/')}/trip_records.parquet")


SCAN_PARQUET_SQL = "SELECT * FROM trip_records"


def derive_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips with the calendar dates of pickup and drop-off added."""
    return cleaning.derive_dates(trip_records(spark, root))


DERIVE_DATES_SQL = """
SELECT *, CAST(pickup_datetime AS DATE) AS pickup_date, CAST(dropoff_datetime AS DATE) AS dropoff_date
FROM trip_records
"""


def label_provider(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips with the provider name of each licence code added."""
    return cleaning.label_provider(trip_records(spark, root))


LABEL_PROVIDER_SQL = f"SELECT *, {provider_sql()} AS service_name FROM trip_records"


def label_batch_month(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips labelled with the month name of the file they arrived in."""
    return cleaning.label_batch_month(trip_records(spark, root))


LABEL_BATCH_MONTH_SQL = f"SELECT *, {month_name_sql('batch_month')} AS trip_month FROM trip_records"


def label_event_month(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips labelled with the month name of their pickup."""
    return cleaning.label_event_month(trip_records(spark, root))


LABEL_EVENT_MONTH_SQL = f"SELECT *, {month_name_sql('month(pickup_datetime)')} AS trip_month FROM trip_records"


def add_row_id(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips with a unique 64-bit id per row."""
    return cleaning.add_row_id(trip_records(spark, root))


def drop_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips without the pickup and drop-off timestamps."""
    return cleaning.drop_timestamps(trip_records(spark, root))


DROP_TIMESTAMPS_SQL = "SELECT * EXCLUDE (pickup_datetime, dropoff_datetime) FROM trip_records"


def fill_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips with null and NaN measures set to zero."""
    return cleaning.fill_numeric(trip_records(spark, root))


_TYPES = dict(TRIP_FIELDS)
FILL_NUMERIC_SQL = (
    "SELECT * REPLACE ("
    + ", ".join(f"{fill_sql(c, _TYPES[c])} AS {c}" for c in MEASURE_COLUMNS)
    + ") FROM trip_records"
)


def fill_flags(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips with null flags set to 'N'."""
    return cleaning.fill_flags(trip_records(spark, root))


FILL_FLAGS_SQL = (
    "SELECT * REPLACE ("
    + ", ".join(f"{fill_sql(c, _TYPES[c])} AS {c}" for c in FLAG_COLUMNS)
    + ") FROM trip_records"
)


def clean_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every raw trip row cleaned as the production job cleans it."""
    return cleaning.clean_trips(trip_records(spark, root))


CLEAN_TRIPS_SQL = f"SELECT\n  {cleaned_select_sql()}\nFROM trip_records"


def clean_trips_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Every raw trip row cleaned with the month taken from pickup time, plus a row id."""
    return cleaning.clean_trips_event_time(trip_records(spark, root))


def current_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Trip rows of each file's latest delivery only."""
    return current_rows(trip_records(spark, root), file_deliveries(spark, root))


CURRENT_DELIVERIES_SQL = f"WITH {CURRENT_ROWS_CTE}\nSELECT * FROM current_rows"


def union_layouts(spark: SparkSession, root: str) -> DataFrame:
    """The older and current trip layouts in one frame, united by column name."""
    return union_frames(trip_records(spark, root), trip_records_early(spark, root))


def _early_as_current() -> str:
    cols = [
        f"CAST(NULL AS {duck_type(t)}) AS {n}" if n in EARLY_ABSENT_COLUMNS else f"CAST({n} AS {duck_type(t)}) AS {n}"
        for n, t in TRIP_FIELDS
    ]
    return "SELECT " + ", ".join(cols) + ", sr_flag FROM trip_records_early"


UNION_LAYOUTS_SQL = f"""
SELECT *, CAST(NULL AS INTEGER) AS sr_flag FROM trip_records
UNION ALL
{_early_as_current()}
"""


def conform_trip_schema(spark: SparkSession, root: str) -> DataFrame:
    """Older-layout trip rows with the required columns cast to their contract types."""
    return conform(trip_records_early(spark, root))


CONFORM_TRIP_SCHEMA_SQL = """
SELECT * REPLACE (
  CAST(trip_time AS BIGINT) AS trip_time,
  CAST(airport_fee AS DOUBLE) AS airport_fee,
  CAST(wav_match_flag AS VARCHAR) AS wav_match_flag
)
FROM trip_records_early
"""


def clean_all_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Older and current layouts cleaned together into one frame of current types."""
    return cleaning.clean_trips(union_frames(trip_records(spark, root), trip_records_early(spark, root)))


UNION_FIELDS = TRIP_FIELDS + [("sr_flag", None)]
CLEAN_ALL_LAYOUTS_SQL = f"""
WITH unioned AS ({UNION_LAYOUTS_SQL})
SELECT
  {cleaned_select_sql(UNION_FIELDS)}
FROM unioned
"""


def spread_rows(spark: SparkSession, root: str) -> DataFrame:
    """January 2022's raw trip rows spread evenly over 18 partitions."""
    year, month = SPREAD_MONTH
    rows = trip_records(spark, root)
    return spread(rows.where((rows.batch_year == year) & (rows.batch_month == month)), 18)


SPREAD_ROWS_SQL = f"SELECT * FROM trip_records WHERE batch_year = {SPREAD_MONTH[0]} AND batch_month = {SPREAD_MONTH[1]}"
