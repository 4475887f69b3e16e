"""Building blocks for the reference SQL the jobs are tested against.

The SQL is written for DuckDB over the same tables, registered as views
under their table names.  It restates each result independently of the
Spark code: window ranking instead of a max of structs, CASE instead of
array lookups, and explicit NaN tests.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import types as T

from tripyard.schema import (
    FLAG_COLUMNS,
    FLAG_DEFAULT,
    MEASURE_COLUMNS,
    MONTH_KEYS,
    MONTH_NAMES,
    OTHER_PROVIDER,
    PROVIDER_NAMES,
    TRIP_RECORD_SCHEMA,
)

CURRENT_ROWS_CTE = """current_ids AS (
  SELECT delivery_id
  FROM (
    SELECT delivery_id,
           row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, delivery_id DESC) AS rn
    FROM file_deliveries
  ) AS ranked
  WHERE rn = 1
),
current_rows AS (
  SELECT * FROM trip_records WHERE delivery_id IN (SELECT delivery_id FROM current_ids)
)"""

_DUCK_TYPES = {
    T.StringType: "VARCHAR",
    T.TimestampNTZType: "TIMESTAMP",
    T.LongType: "BIGINT",
    T.IntegerType: "INTEGER",
    T.DoubleType: "DOUBLE",
}


def duck_type(dtype: T.DataType) -> str:
    """DuckDB type name of a Spark type."""
    return _DUCK_TYPES[type(dtype)]


def provider_sql(col: str = "hvfhs_license_num", names: Mapping[str, str] = PROVIDER_NAMES) -> str:
    """CASE expression naming the provider of a licence code."""
    whens = " ".join(f"WHEN {col} = '{code}' THEN '{name}'" for code, name in names.items())
    return f"CASE {whens} ELSE '{OTHER_PROVIDER}' END"


def month_name_sql(expr: str, names: Sequence[str] = MONTH_NAMES) -> str:
    """CASE expression giving the English name of a month number."""
    whens = " ".join(f"WHEN {i} THEN '{name}'" for i, name in enumerate(names, start=1))
    return f"CASE {expr} {whens} END"


def month_key_sql(expr: str) -> str:
    """CASE expression giving the raw-zone folder key of a month number."""
    whens = " ".join(f"WHEN {i} THEN '{key}'" for i, key in enumerate(MONTH_KEYS, start=1))
    return f"CASE {expr} {whens} END"


def fill_sql(name: str, dtype: T.DataType) -> str:
    """The cleaning's fill of one column: zero for null or NaN measures, 'N' for null flags."""
    if name in MEASURE_COLUMNS and isinstance(dtype, T.DoubleType):
        return f"CASE WHEN {name} IS NULL OR isnan({name}) THEN CAST(0 AS DOUBLE) ELSE {name} END"
    if name in MEASURE_COLUMNS:
        return f"COALESCE({name}, 0)"
    if name in FLAG_COLUMNS:
        return f"COALESCE({name}, '{FLAG_DEFAULT}')"
    return name


TRIP_FIELDS = [(f.name, f.dataType) for f in TRIP_RECORD_SCHEMA.fields]


def cleaned_select_sql(fields=None, month_from: str = "batch_month") -> str:
    """SELECT list of a cleaned row: filled columns without the timestamps, then the derived labels."""
    fields = TRIP_FIELDS if fields is None else fields
    cols = [
        f"{fill_sql(name, dtype)} AS {name}"
        for name, dtype in fields
        if name not in ("pickup_datetime", "dropoff_datetime")
    ]
    cols += [
        "CAST(pickup_datetime AS DATE) AS pickup_date",
        "CAST(dropoff_datetime AS DATE) AS dropoff_date",
        f"{provider_sql()} AS service_name",
        f"{month_name_sql(month_from)} AS trip_month",
    ]
    return ",\n  ".join(cols)


def share_sql(partition: str = "") -> str:
    """Share of the group total, as one double division like the Spark reports."""
    over = f"PARTITION BY {partition}" if partition else ""
    return f"CAST(trips AS DOUBLE) / CAST(sum(trips) OVER ({over}) AS DOUBLE) AS share"
