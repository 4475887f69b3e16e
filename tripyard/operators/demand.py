"""Forecast of pickups by zone and hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.labels import calendar_date
from tripyard.operators.deliveries import count_current_rows
from tripyard.schema import PICKUP

WEEK = 7 * 24
WEEKS_AHEAD = 4
WEEKS_BACK = 8
# How many weeks of a zone's own counts weigh as much as the pattern of all zones together.
PATTERN_WEEKS = 4


def forecast_zone_demand(trips: DataFrame, file_deliveries: DataFrame, start: dt.datetime) -> DataFrame:
    """Expected and actual pickups in each zone and hour of the four weeks from ``start``, a full hour.

    Every zone with a pickup before ``start`` gets a row for each hour.  Its forecast
    for an hour of the week is the mean of the last eight weeks, drawn towards what
    the zone's weekly total and the weekly pattern of all zones suggest.  A quiet
    zone's few trips thus don't decide its hours alone, while a busy zone follows its
    own.  Nothing from ``start`` on enters a forecast.
    """
    if start != start.replace(minute=0, second=0, microsecond=0):
        raise ValueError("the forecast starts at a full hour")
    hour = F.datediff(calendar_date(PICKUP), F.lit(start.date())) * 24 + F.hour(PICKUP) - start.hour
    # All hours before the weeks that count are one.
    hour = F.greatest(hour, F.lit(-WEEKS_BACK * WEEK - 1)).alias("hour")
    end = F.lit(str(start + dt.timedelta(weeks=WEEKS_AHEAD))).cast(T.TimestampNTZType())
    located = trips.where(F.col("pu_location_id").isNotNull() & (F.col(PICKUP) < end))
    counts = count_current_rows(located, file_deliveries, ["pu_location_id", hour], "n")

    recent = F.when(F.col("hour").between(-WEEKS_BACK * WEEK, -1), F.col("n")).otherwise(0)
    zones = counts.where("hour < 0").groupBy("pu_location_id").agg(F.sum(recent).alias("zone_trips"))
    past = counts.where(F.col("hour").between(-WEEKS_BACK * WEEK, -1)).groupBy(
        "pu_location_id", F.pmod("hour", F.lit(WEEK)).alias("hour_of_week")
    ).agg(F.sum("n").alias("own"))
    pattern = past.groupBy("hour_of_week").agg(F.sum("own").alias("everywhere"))
    total = F.sum("everywhere").over(Window.partitionBy())
    shares = pattern.select("hour_of_week", (F.col("everywhere") / total).alias("share"))

    ahead = zones.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(WEEKS_AHEAD * WEEK - 1)))).withColumn(
        "hour_of_week", F.col("hour") % WEEK
    )
    known = (
        ahead.join(F.broadcast(shares), "hour_of_week", "left")
        .join(past, ["pu_location_id", "hour_of_week"], "left")
        .join(counts.where("hour >= 0"), ["pu_location_id", "hour"], "left")
    )
    none = F.lit(0)
    suggested = F.col("zone_trips") / WEEKS_BACK * F.coalesce("share", none)
    forecast = (F.coalesce("own", none) + PATTERN_WEEKS * suggested) / (WEEKS_BACK + PATTERN_WEEKS)
    first = F.lit(str(start)).cast(T.TimestampNTZType())
    return known.select(
        "pu_location_id",
        (first + F.make_dt_interval(hours="hour")).alias("hour_start"),
        forecast.alias("forecast"),
        F.coalesce("n", none).cast("bigint").alias("actual"),
    )
