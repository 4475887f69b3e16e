"""How many trips each provider has under way at once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.labels import calendar_date, provider_name
from tripyard.operators.deliveries import current_rows
from tripyard.schema import DROPOFF, PICKUP, PROVIDER_NAMES


def peak_trips_in_progress(
    trips: DataFrame, file_deliveries: DataFrame, provider_names: Mapping[str, str] = PROVIDER_NAMES
) -> DataFrame:
    """For each provider and date with a pickup, the most trips under way at one moment, and the first such moment.

    A trip counts from its pickup until just before its drop-off, on every date it
    lasts.  Trips that don't end after they start, or lack either time, are left out.

    Starts and ends are summed per moment before anything is ordered.  Each hour
    begins with what all earlier hours left under way, so hours are worked out apart
    and no task orders a provider's whole history.
    """
    timed = current_rows(trips.where(F.col(DROPOFF) > F.col(PICKUP)), file_deliveries)
    moments = F.array(
        F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("change"), F.lit(1).alias("pickups")),
        F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("pickups")),
    )
    changes = (
        timed.select(provider_name(names=provider_names).alias("service_name"), F.inline(moments))
        .groupBy("service_name", "at")
        .agg(F.sum("change").alias("change"), F.sum("pickups").alias("pickups"))
        .withColumns({"trip_date": calendar_date("at"), "hour": F.hour("at")})
    )
    dates = changes.where("pickups > 0").select("service_name", "trip_date").distinct()
    midnights = dates.select(
        "service_name", F.col("trip_date").cast(T.TimestampNTZType()).alias("at"), F.lit(0).cast("bigint").alias("change"),
        "trip_date", F.lit(0).alias("hour"),
    )
    steps = changes.drop("pickups").unionByName(midnights)
    earlier = Window.partitionBy("service_name").orderBy("trip_date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = steps.groupBy("service_name", "trip_date", "hour").agg(F.sum("change").alias("_net"))
    carried = hours.select("service_name", "trip_date", "hour", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("carried"))
    # A range frame takes in all changes of a moment, so midnight's added row shows them too.
    so_far = Window.partitionBy("service_name", "trip_date", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    running = steps.withColumn("_so_far", F.sum("change").over(so_far)).join(carried, ["service_name", "trip_date", "hour"])
    first_most = F.min(F.struct((-F.col("carried") - F.col("_so_far")).alias("fewest"), "at"))
    peaks = running.groupBy("service_name", "trip_date").agg(first_most.alias("_peak"))
    return peaks.join(dates, ["service_name", "trip_date"], "left_semi").select(
        "service_name", "trip_date", (-F.col("_peak.fewest")).alias("peak"), F.col("_peak.at").alias("peak_at")
    )
