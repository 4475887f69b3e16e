"""Holding back trips that can't have happened as recorded, and re-deliveries that lost their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.schema import BATCH_MONTH, BATCH_YEAR, DELIVERY_ID, DROPOFF, PICKUP

MOST_MILES_AN_HOUR = 100
OLDEST_PICKUP_DAYS = 365


def with_reasons(trips: DataFrame) -> DataFrame:
    """``trips`` with ``reasons``: why a trip can't have happened as recorded, an empty list for all others.

    ``backwards`` ends before it starts, ``negative_miles`` has a distance below 0,
    ``too_fast`` goes over 100 miles an hour, and ``old_pickup`` started more than
    365 days before its batch month.  A null or NaN gives no reason.
    """
    gap = F.col(DROPOFF) - F.col(PICKUP)
    parts = {"DAY": 86_400, "HOUR": 3_600, "MINUTE": 60, "SECOND": 1}
    seconds = sum(F.extract(F.lit(part), gap) * length for part, length in parts.items()).cast("double")
    miles, backwards = F.nanvl("trip_miles", F.lit(None).cast("double")), F.col(DROPOFF) < F.col(PICKUP)
    oldest = F.date_sub(F.make_date(F.col(BATCH_YEAR), F.col(BATCH_MONTH), F.lit(1)), OLDEST_PICKUP_DAYS)
    rules = {
        "backwards": backwards,
        "negative_miles": miles < 0,
        "too_fast": ~backwards & (miles * (3600 / MOST_MILES_AN_HOUR) > seconds),
        "old_pickup": F.col(PICKUP) < oldest.cast(T.TimestampNTZType()),
    }
    found = F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()])
    return trips.withColumn("reasons", F.array_compact(found))


def screen_redeliveries(trips: DataFrame, file_deliveries: DataFrame, least_percent: int = 97) -> DataFrame:
    """For each delivery its ``row_count``, whether it is ``accepted``, and whether its rows are ``in_force``.

    A file's first delivery with rows is accepted.  A later one must have at least
    ``least_percent`` of the rows of the last one accepted, so a cut-off file neither
    replaces good rows nor lowers the bar for the next.  The last accepted delivery
    of a file is in force.  Only counts are compared; trips are read once, for one column.
    """
    counts = trips.groupBy(DELIVERY_ID).agg(F.count(F.lit(1)).alias("row_count"))
    known = file_deliveries.join(counts, DELIVERY_ID, "left").select(
        "file_name", F.struct("delivered_at", DELIVERY_ID, F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count")).alias("d")
    )
    judged = "array<struct<delivery_id: bigint, row_count: bigint, accepted: boolean>>"
    start = F.struct(
        F.lit(0).cast("bigint").alias("bar"), F.lit(None).cast("bigint").alias("last"), F.array().cast(judged).alias("judged")
    )

    def judge(state, delivery):
        rows, this = delivery["row_count"], delivery[DELIVERY_ID]
        accepted = (rows > 0) & (rows * 100 >= state["bar"] * least_percent)
        row = F.struct(this.alias(DELIVERY_ID), rows.alias("row_count"), accepted.alias("accepted"))
        return F.struct(
            F.when(accepted, rows).otherwise(state["bar"]).alias("bar"),
            F.when(accepted, this).otherwise(state["last"]).alias("last"),
            F.concat(state["judged"], F.array(row)).alias("judged"),
        )

    files = known.groupBy("file_name").agg(F.aggregate(F.array_sort(F.collect_list("d")), start, judge).alias("state"))
    return files.select("file_name", F.col("state.last").alias("last"), F.inline("state.judged")).select(
        "file_name", DELIVERY_ID, "row_count", "accepted", F.coalesce(F.col(DELIVERY_ID) == F.col("last"), F.lit(False)).alias("in_force")
    )
