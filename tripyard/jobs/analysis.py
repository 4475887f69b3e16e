"""Jobs for analysts: prices, demand, fleet use, and how the feed and its figures changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripyard.jobs.sqltext import CURRENT_ROWS_CTE, provider_sql
from tripyard.jobs.tables import file_deliveries, trip_records, trip_records_early
from tripyard.operators import demand, drift, fare_rates, fleet, revisions, trip_ids
from tripyard.operators.redeliveries import TRIP_KEY
from tripyard.schema import FLAG_COLUMNS, MEASURE_COLUMNS

FORECAST_START = dt.datetime(2022, 12, 4)


def assign_stable_trip_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered trip with its file and an id that corrections and reruns keep."""
    return trip_ids.assign_stable_trip_ids(trip_records(spark, root), file_deliveries(spark, root))


# How many ids of equal trips two deliveries of a file must share: the smaller of their counts.
SHARED_TRIP_IDS_SQL = f"""
WITH counts AS (
  SELECT file_name, delivery_id, {', '.join(TRIP_KEY)}, count(*) AS n
  FROM trip_records JOIN file_deliveries USING (delivery_id) GROUP BY ALL
)
SELECT a.delivery_id AS one, b.delivery_id AS other, CAST(sum(least(a.n, b.n)) AS BIGINT) AS shared
FROM counts AS a JOIN counts AS b ON a.file_name = b.file_name AND a.delivery_id <= b.delivery_id
  AND {' AND '.join(f'a.{c} IS NOT DISTINCT FROM b.{c}' for c in TRIP_KEY)}
GROUP BY ALL
"""


def compare_fare_rates(spark: SparkSession, root: str) -> DataFrame:
    """What each provider charged to start a trip, per mile and per minute, in each batch year."""
    return fare_rates.compare_fare_rates(trip_records(spark, root), file_deliveries(spark, root))


def forecast_zone_demand(spark: SparkSession, root: str) -> DataFrame:
    """Pickups expected in each zone and hour of four weeks of December 2022, beside those that came."""
    return demand.forecast_zone_demand(trip_records(spark, root), file_deliveries(spark, root), FORECAST_START)


# The pickups of each zone and hour of those weeks, and of the hour 28 days before.
ZONE_HOURS_SQL = f"""
WITH {CURRENT_ROWS_CTE},
counts AS (
  SELECT pu_location_id, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS n
  FROM current_rows WHERE pickup_datetime IS NOT NULL AND pu_location_id IS NOT NULL GROUP BY ALL
),
hours AS (
  SELECT pu_location_id, TIMESTAMP '{FORECAST_START}' + to_hours(h) AS hour_start
  FROM (SELECT DISTINCT pu_location_id FROM counts WHERE hour_start < TIMESTAMP '{FORECAST_START}') AS z, range(672) AS r(h)
)
SELECT pu_location_id, hour_start, coalesce(c.n, 0) AS actual, coalesce(e.n, 0) AS earlier
FROM hours LEFT JOIN counts AS c USING (pu_location_id, hour_start)
LEFT JOIN counts AS e ON e.pu_location_id = hours.pu_location_id AND e.hour_start = hours.hour_start - INTERVAL 28 DAY
"""


def monthly_drift_check(spark: SparkSession, root: str) -> DataFrame:
    """How far each column's values moved from one batch month to the next."""
    return drift.monthly_drift(trip_records(spark, root), file_deliveries(spark, root))


def _drift_sql(column: str) -> str:
    """The distance of each month's values of ``column`` from those of the month before."""
    measure = column in MEASURE_COLUMNS
    value = f"CAST({column} AS DOUBLE)" if measure else column
    over = "sum(b * rows_after - a * rows_before) OVER (PARTITION BY pair ORDER BY value NULLS LAST)"
    distance = (
        f"max(abs(gap)) / any_value(CAST(rows_before AS DOUBLE) * rows_after)"
        if measure
        else "sum(abs(gap)) / any_value(CAST(rows_before AS DOUBLE) * rows_after) / 2"
    )
    return f"""
SELECT pair // 12 AS batch_year, pair % 12 + 1 AS batch_month, '{column}' AS column_name, {distance} AS distance
FROM (
  SELECT pair, rows_before, rows_after, {over if measure else 'b * rows_after - a * rows_before'} AS gap
  FROM (
    SELECT pair, rows_before, rows_after, {value} AS value,
           count(*) FILTER (month = previous) AS b, count(*) FILTER (month = pair) AS a
    FROM monthly JOIN pairs ON month IN (previous, pair) GROUP BY ALL
  ) AS c
) AS g
GROUP BY pair"""


MONTHLY_DRIFT_CHECK_SQL = f"""
WITH {CURRENT_ROWS_CTE},
monthly AS (SELECT *, batch_year * 12 + batch_month - 1 AS month FROM current_rows),
pairs AS (
  SELECT month AS pair, count(*) AS rows_after, lag(month) OVER (ORDER BY month) AS previous,
         lag(count(*)) OVER (ORDER BY month) AS rows_before
  FROM monthly GROUP BY month QUALIFY previous IS NOT NULL
)
{' UNION ALL '.join(_drift_sql(c) for c in (*MEASURE_COLUMNS, *FLAG_COLUMNS, 'hvfhs_license_num'))}
"""


def peak_trips_in_progress(spark: SparkSession, root: str) -> DataFrame:
    """The most trips each provider had under way at once on each day, and when."""
    return fleet.peak_trips_in_progress(trip_records(spark, root), file_deliveries(spark, root))


PEAK_TRIPS_IN_PROGRESS_SQL = f"""
WITH {CURRENT_ROWS_CTE},
timed AS (
  SELECT {provider_sql()} AS service_name, pickup_datetime AS p, dropoff_datetime AS d
  FROM current_rows WHERE dropoff_datetime > pickup_datetime
),
changes AS (
  SELECT service_name, p AS moment, 1 AS change FROM timed
  UNION ALL SELECT service_name, d, -1 FROM timed
  UNION ALL SELECT DISTINCT service_name, date_trunc('day', p)::TIMESTAMP, 0 FROM timed
),
running AS (
  SELECT DISTINCT service_name, moment, CAST(sum(change) OVER (PARTITION BY service_name ORDER BY moment) AS BIGINT) AS n FROM changes
)
SELECT service_name, CAST(moment AS DATE) AS trip_date, n AS peak, moment AS peak_at
FROM running
WHERE (service_name, CAST(moment AS DATE)) IN (SELECT (service_name, CAST(p AS DATE)) FROM timed)
QUALIFY row_number() OVER (PARTITION BY service_name, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""


def report_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a month's trips per provider as files of both layouts came in."""
    columns = ["delivery_id", "batch_year", "batch_month", "hvfhs_license_num"]
    trips = trip_records(spark, root).select(*columns).union(trip_records_early(spark, root).select(*columns))
    return revisions.report_revisions(trips, file_deliveries(spark, root))


REPORT_REVISIONS_SQL = f"""
WITH counts AS (
  SELECT batch_year, batch_month, {provider_sql()} AS service_name, delivery_id, count(*) AS n
  FROM (
    SELECT batch_year, batch_month, hvfhs_license_num, delivery_id FROM trip_records
    UNION ALL SELECT batch_year, batch_month, hvfhs_license_num, delivery_id FROM trip_records_early
  ) AS t GROUP BY ALL
),
moments AS (SELECT DISTINCT delivered_at AS revised_at FROM file_deliveries),
in_force AS (
  SELECT revised_at, delivery_id FROM moments JOIN file_deliveries ON delivered_at <= revised_at
  QUALIFY row_number() OVER (PARTITION BY revised_at, file_name ORDER BY delivered_at DESC, delivery_id DESC) = 1
),
totals AS (
  SELECT batch_year, batch_month, service_name, revised_at, CAST(coalesce(sum(n) FILTER (f.delivery_id IS NOT NULL), 0) AS BIGINT) AS trips
  FROM counts AS c CROSS JOIN moments LEFT JOIN in_force AS f USING (revised_at, delivery_id)
  GROUP BY ALL
)
SELECT batch_year, batch_month, service_name, revised_at, trips,
       trips - coalesce(lag(trips) OVER (PARTITION BY batch_year, batch_month, service_name ORDER BY revised_at), 0) AS change
FROM totals QUALIFY change <> 0
"""
