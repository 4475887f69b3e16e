"""Report jobs: provider market share, monthly volume and data profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripyard.jobs.sqltext import (
    CURRENT_ROWS_CTE,
    TRIP_FIELDS,
    month_key_sql,
    month_name_sql,
    provider_sql,
    share_sql,
)
from tripyard.jobs.tables import file_deliveries, trip_records
from tripyard.operators import cleaning
from tripyard.operators import reports as rep
from tripyard.schema import MONTH_NAMES

REPORT_YEAR = 2022


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """Number of raw trip rows, every delivery and repeat included."""
    return rep.count_rows(trip_records(spark, root))


COUNT_ROWS_SQL = "SELECT CAST(count(*) AS BIGINT) AS trips FROM trip_records"


def count_by_provider_month(spark: SparkSession, root: str) -> DataFrame:
    """Raw trip rows per provider and pickup-month name, as the exploratory cleaning labels them."""
    return rep.count_by_provider_month(trip_records(spark, root))


COUNT_BY_PROVIDER_MONTH_SQL = f"""
SELECT {provider_sql()} AS service_name,
       {month_name_sql('month(pickup_datetime)')} AS trip_month,
       CAST(count(*) AS BIGINT) AS trips
FROM trip_records
GROUP BY ALL
"""


def market_share(spark: SparkSession, root: str) -> DataFrame:
    """Providers operating in the report year and each one's share of its current trips."""
    return rep.market_share(trip_records(spark, root), file_deliveries(spark, root), REPORT_YEAR)


MARKET_SHARE_SQL = f"""
WITH {CURRENT_ROWS_CTE},
counts AS (
  SELECT {provider_sql()} AS service_name, CAST(count(*) AS BIGINT) AS trips
  FROM current_rows WHERE batch_year = {REPORT_YEAR} GROUP BY ALL
)
SELECT service_name, trips, {share_sql()} FROM counts
"""


def market_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Each provider's current trips and share for every batch year."""
    return rep.market_share_by_year(trip_records(spark, root), file_deliveries(spark, root))


MARKET_SHARE_BY_YEAR_SQL = f"""
WITH {CURRENT_ROWS_CTE},
counts AS (
  SELECT batch_year, {provider_sql()} AS service_name, CAST(count(*) AS BIGINT) AS trips
  FROM current_rows GROUP BY ALL
)
SELECT batch_year, service_name, trips, {share_sql('batch_year')} FROM counts
"""


def monthly_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Current trips per batch month of the report year and each month's share of the year."""
    return rep.monthly_distribution(trip_records(spark, root), file_deliveries(spark, root), REPORT_YEAR)


MONTHLY_DISTRIBUTION_SQL = f"""
WITH {CURRENT_ROWS_CTE},
counts AS (
  SELECT batch_month AS month_num, CAST(count(*) AS BIGINT) AS trips
  FROM current_rows WHERE batch_year = {REPORT_YEAR} GROUP BY ALL
)
SELECT month_num, {month_name_sql('month_num')} AS trip_month, trips, {share_sql()}
FROM counts ORDER BY month_num
"""

_PICKUP_IN_YEAR = (
    f"pickup_datetime >= TIMESTAMP '{REPORT_YEAR}-01-01 00:00:00' "
    f"AND pickup_datetime < TIMESTAMP '{REPORT_YEAR + 1}-01-01 00:00:00'"
)


def monthly_distribution_by_pickup(spark: SparkSession, root: str) -> DataFrame:
    """Current trips per pickup month of the report year, counted in the month they started."""
    return rep.monthly_distribution_by_pickup(trip_records(spark, root), file_deliveries(spark, root), REPORT_YEAR)


MONTHLY_DISTRIBUTION_BY_PICKUP_SQL = f"""
WITH {CURRENT_ROWS_CTE},
counts AS (
  SELECT CAST(month(pickup_datetime) AS INTEGER) AS month_num, CAST(count(*) AS BIGINT) AS trips
  FROM current_rows WHERE {_PICKUP_IN_YEAR} GROUP BY ALL
)
SELECT month_num, {month_name_sql('month_num')} AS trip_month, trips, {share_sql()}
FROM counts ORDER BY month_num
"""


def monthly_provider_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Each batch month of the report year split by provider, with shares of the month."""
    return rep.monthly_provider_drilldown(trip_records(spark, root), file_deliveries(spark, root), REPORT_YEAR)


MONTHLY_PROVIDER_DRILLDOWN_SQL = f"""
WITH {CURRENT_ROWS_CTE},
counts AS (
  SELECT batch_month AS month_num, {provider_sql()} AS service_name, CAST(count(*) AS BIGINT) AS trips
  FROM current_rows WHERE batch_year = {REPORT_YEAR} GROUP BY ALL
)
SELECT month_num, {month_name_sql('month_num')} AS trip_month, service_name, trips, {share_sql('month_num')}
FROM counts
"""


def monthly_provider_drilldown_by_pickup(spark: SparkSession, root: str) -> DataFrame:
    """Each pickup month of the report year split by provider, with shares of the month."""
    return rep.monthly_provider_drilldown_by_pickup(
        trip_records(spark, root), file_deliveries(spark, root), REPORT_YEAR
    )


MONTHLY_PROVIDER_DRILLDOWN_BY_PICKUP_SQL = f"""
WITH {CURRENT_ROWS_CTE},
counts AS (
  SELECT CAST(month(pickup_datetime) AS INTEGER) AS month_num, {provider_sql()} AS service_name,
         CAST(count(*) AS BIGINT) AS trips
  FROM current_rows WHERE {_PICKUP_IN_YEAR} GROUP BY ALL
)
SELECT month_num, {month_name_sql('month_num')} AS trip_month, service_name, trips, {share_sql('month_num')}
FROM counts
"""


def provider_month_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Report-year trips by batch month and provider, with month subtotals and the year total."""
    return rep.provider_month_rollup(trip_records(spark, root), file_deliveries(spark, root), REPORT_YEAR)


PROVIDER_MONTH_ROLLUP_SQL = f"""
WITH {CURRENT_ROWS_CTE},
labelled AS (
  SELECT batch_month AS month_num, {provider_sql()} AS service_name
  FROM current_rows WHERE batch_year = {REPORT_YEAR}
)
SELECT month_num, {month_name_sql('month_num')} AS trip_month, service_name, CAST(count(*) AS BIGINT) AS trips
FROM labelled
GROUP BY ROLLUP (month_num, service_name)
"""


def provider_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Report-year trips as a provider-by-month table with a total column."""
    return rep.provider_month_pivot(trip_records(spark, root), file_deliveries(spark, root), REPORT_YEAR)


_PIVOT_COLUMNS = ",\n       ".join(
    f"CAST(count(*) FILTER (WHERE batch_month = {i}) AS BIGINT) AS {name.lower()}"
    for i, name in enumerate(MONTH_NAMES, start=1)
)
PROVIDER_MONTH_PIVOT_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT {provider_sql()} AS service_name,
       {_PIVOT_COLUMNS},
       CAST(count(*) FILTER (WHERE batch_month BETWEEN 1 AND 12) AS BIGINT) AS total
FROM current_rows WHERE batch_year = {REPORT_YEAR}
GROUP BY 1
"""


def daily_trips_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Current trips per pickup day and provider across all years."""
    return rep.daily_trips_by_provider(trip_records(spark, root), file_deliveries(spark, root))


DAILY_TRIPS_BY_PROVIDER_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, {provider_sql()} AS service_name,
       CAST(count(*) AS BIGINT) AS trips
FROM current_rows WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
"""


def batch_vs_pickup_month(spark: SparkSession, root: str) -> DataFrame:
    """Current trips by batch month crossed with pickup month."""
    return rep.batch_vs_pickup_month(trip_records(spark, root), file_deliveries(spark, root))


BATCH_VS_PICKUP_MONTH_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT batch_year, batch_month,
       CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(count(*) AS BIGINT) AS trips
FROM current_rows
GROUP BY ALL
"""


def licence_code_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every raw licence code with its provider name and row count."""
    return rep.licence_code_profile(trip_records(spark, root))


LICENCE_CODE_PROFILE_SQL = f"""
SELECT hvfhs_license_num, {provider_sql()} AS service_name, CAST(count(*) AS BIGINT) AS trips
FROM trip_records
GROUP BY hvfhs_license_num
"""


def null_profile_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Null, NaN and blank counts per raw column and batch month."""
    return rep.null_profile_by_month(trip_records(spark, root))


def _profile_select(name: str, dtype: T.DataType) -> str:
    nans = f"count(*) FILTER (WHERE isnan({name}))" if isinstance(dtype, T.DoubleType) else "0"
    blanks = f"count(*) FILTER (WHERE trim({name}, ' ') = '')" if isinstance(dtype, T.StringType) else "0"
    return (
        f"SELECT batch_year, batch_month, '{name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE {name} IS NULL) AS BIGINT) AS nulls, "
        f"CAST({nans} AS BIGINT) AS nans, CAST({blanks} AS BIGINT) AS blanks "
        f"FROM trip_records GROUP BY batch_year, batch_month"
    )


NULL_PROFILE_BY_MONTH_SQL = "\nUNION ALL\n".join(
    _profile_select(name, dtype) for name, dtype in TRIP_FIELDS if name not in ("batch_year", "batch_month")
)


def missing_months_check(spark: SparkSession, root: str) -> DataFrame:
    """Months from January 2020 to December 2022 with no delivered trip file."""
    return rep.missing_months(file_deliveries(spark, root), (2020, 1), (2022, 12))


MISSING_MONTHS_CHECK_SQL = f"""
WITH span AS (
  SELECT CAST(i // 12 AS INTEGER) AS batch_year, CAST(i % 12 + 1 AS INTEGER) AS batch_month
  FROM range({2020 * 12}, {2022 * 12 + 12}) AS t(i)
)
SELECT s.batch_year, s.batch_month, {month_key_sql('s.batch_month')} AS month_key
FROM span AS s
WHERE NOT EXISTS (
  SELECT 1 FROM file_deliveries AS d WHERE d.batch_year = s.batch_year AND d.batch_month = s.batch_month
)
ORDER BY 1, 2
"""


def preview(spark: SparkSession, root: str) -> DataFrame:
    """Five cleaned trip rows for a quick look."""
    return rep.preview(cleaning.clean_trips(trip_records(spark, root)), 5)


def zone_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Current trips per batch month and pickup zone of the report year, with shares of the month."""
    return rep.zone_share_by_month(trip_records(spark, root), file_deliveries(spark, root), REPORT_YEAR)


ZONE_SHARE_BY_MONTH_SQL = f"""
WITH {CURRENT_ROWS_CTE},
counts AS (
  SELECT batch_month AS month_num, pu_location_id, CAST(count(*) AS BIGINT) AS trips
  FROM current_rows WHERE batch_year = {REPORT_YEAR} GROUP BY ALL
)
SELECT month_num, {month_name_sql('month_num')} AS trip_month, pu_location_id, trips, {share_sql('month_num')}
FROM counts
"""


def zone_pair_flows(spark: SparkSession, root: str) -> DataFrame:
    """Current trips per batch month and pair of pickup and drop-off zones."""
    return rep.zone_pair_flows(trip_records(spark, root), file_deliveries(spark, root))


ZONE_PAIR_FLOWS_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT batch_year, batch_month, pu_location_id, do_location_id, CAST(count(*) AS BIGINT) AS trips
FROM current_rows GROUP BY ALL
"""


def wait_times_by_zone_hour(spark: SparkSession, root: str) -> DataFrame:
    """Typical and long waits from request to pickup, per pickup zone and hour of request."""
    return rep.wait_times_by_zone_hour(trip_records(spark, root), file_deliveries(spark, root))


WAIT_TIMES_BY_ZONE_HOUR_SQL = f"""
WITH {CURRENT_ROWS_CTE},
waits AS (
  SELECT pu_location_id, CAST(hour(request_datetime) AS INTEGER) AS request_hour,
         CAST(floor((epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1000000.0) AS BIGINT) AS wait
  FROM current_rows WHERE request_datetime IS NOT NULL AND pickup_datetime IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pu_location_id, request_hour ORDER BY wait) AS rn,
         count(*) OVER (PARTITION BY pu_location_id, request_hour) AS n
  FROM waits
)
SELECT pu_location_id, request_hour, CAST(count(*) AS BIGINT) AS trips,
       min(wait) FILTER (2 * rn >= n) AS median_wait, min(wait) FILTER (10 * rn >= 9 * n) AS p90_wait
FROM ranked GROUP BY pu_location_id, request_hour
"""


def fare_summary_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Current trips and exact money totals per batch month and provider of the report year."""
    return rep.fare_summary_by_provider(trip_records(spark, root), file_deliveries(spark, root), REPORT_YEAR)


_AMOUNTS = {
    c: f"TRY_CAST(CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END AS DECIMAL(28, 2))" for c in rep.MONEY_COLUMNS
}
_MONEY_SUMS = ",\n       ".join(f"sum({amount}) AS {c}" for c, amount in _AMOUNTS.items())
_LEFT_OUT = " + ".join(f"count(*) FILTER ({amount} IS NULL)" for amount in _AMOUNTS.values())
FARE_SUMMARY_BY_PROVIDER_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT batch_month AS month_num, {month_name_sql('batch_month')} AS trip_month, {provider_sql()} AS service_name,
       CAST(count(*) AS BIGINT) AS trips,
       {_MONEY_SUMS},
       CAST({_LEFT_OUT} AS BIGINT) AS left_out
FROM current_rows WHERE batch_year = {REPORT_YEAR}
GROUP BY 1, 2, 3
"""


def duplicate_rows_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and exact repeats per delivery of the raw trip rows."""
    return rep.duplicate_rows_profile(trip_records(spark, root))


DUPLICATE_ROWS_PROFILE_SQL = """
WITH totals AS (
  SELECT delivery_id, batch_year, batch_month, count(*) AS n FROM trip_records GROUP BY ALL
),
uniques AS (
  SELECT delivery_id, batch_year, batch_month, count(*) AS d
  FROM (SELECT DISTINCT * FROM trip_records) AS distinct_rows
  GROUP BY ALL
)
SELECT t.delivery_id, t.batch_year, t.batch_month,
       CAST(t.n AS BIGINT) AS rows, CAST(u.d AS BIGINT) AS distinct_rows, CAST(t.n - u.d AS BIGINT) AS repeated_rows
FROM totals AS t
JOIN uniques AS u ON t.delivery_id = u.delivery_id AND t.batch_year = u.batch_year AND t.batch_month = u.batch_month
"""


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per batch month, current trips picked up before, in and after the month of their file."""
    return rep.late_arrival_profile(trip_records(spark, root), file_deliveries(spark, root))


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH {CURRENT_ROWS_CTE},
dated AS (
  SELECT batch_year, batch_month, pickup_datetime, CAST(pickup_datetime AS DATE) AS pickup_date,
         make_date(batch_year, batch_month, 1) AS month_start
  FROM current_rows
)
SELECT batch_year, batch_month,
       CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE pickup_datetime IS NULL) AS BIGINT) AS null_pickups,
       CAST(count(*) FILTER (WHERE pickup_date < month_start) AS BIGINT) AS before_month,
       CAST(count(*) FILTER (WHERE pickup_date >= month_start AND pickup_date < month_start + INTERVAL 1 MONTH) AS BIGINT) AS in_month,
       CAST(count(*) FILTER (WHERE pickup_date >= month_start + INTERVAL 1 MONTH) AS BIGINT) AS after_month,
       CAST(max(date_diff('day', pickup_date, month_start)) FILTER (WHERE pickup_date < month_start) AS INTEGER) AS max_days_before
FROM dated
GROUP BY batch_year, batch_month
"""


def base_dispatch_share(spark: SparkSession, root: str) -> DataFrame:
    """Current trips per batch month, dispatching base and provider of the report year, with shares."""
    return rep.base_dispatch_share(trip_records(spark, root), file_deliveries(spark, root), REPORT_YEAR)


BASE_DISPATCH_SHARE_SQL = f"""
WITH {CURRENT_ROWS_CTE},
counts AS (
  SELECT batch_month AS month_num, dispatching_base_num, {provider_sql()} AS service_name,
         CAST(count(*) AS BIGINT) AS trips
  FROM current_rows WHERE batch_year = {REPORT_YEAR} GROUP BY ALL
)
SELECT month_num, {month_name_sql('month_num')} AS trip_month, dispatching_base_num, service_name, trips,
       {share_sql('month_num')}
FROM counts
"""


def provider_trip_time_profile(spark: SparkSession, root: str) -> DataFrame:
    """Current trips per batch month, provider and trip-length band of the report year, with shares."""
    return rep.provider_trip_time_profile(trip_records(spark, root), file_deliveries(spark, root), REPORT_YEAR)


def _band_sql(col: str = "trip_time") -> str:
    whens, lower = [], None
    for edge in rep.TRIP_TIME_BANDS_MINUTES:
        name = f"<{edge} min" if lower is None else f"{lower}-{edge} min"
        whens.append(f"WHEN {col} < {edge * 60} THEN '{name}'")
        lower = edge
    return f"CASE {' '.join(whens)} WHEN {col} IS NOT NULL THEN '{lower}+ min' END"


PROVIDER_TRIP_TIME_PROFILE_SQL = f"""
WITH {CURRENT_ROWS_CTE},
counts AS (
  SELECT batch_month AS month_num, {provider_sql()} AS service_name, {_band_sql()} AS trip_time_band,
         CAST(count(*) AS BIGINT) AS trips
  FROM current_rows WHERE batch_year = {REPORT_YEAR} GROUP BY ALL
)
SELECT month_num, {month_name_sql('month_num')} AS trip_month, service_name, trip_time_band, trips,
       {share_sql('month_num, service_name')}
FROM counts
"""
