"""What a corrected delivery changed in its trip file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.joins import fits_broadcast
from tripyard.schema import DELIVERY_ID, DROPOFF, PICKUP

# Columns that a correction leaves as they are, so that they tell which trip a row is.
TRIP_KEY = (
    "hvfhs_license_num", "request_datetime", "on_scene_datetime", PICKUP, DROPOFF, "pu_location_id", "do_location_id",
)


def previous_deliveries(file_deliveries: DataFrame) -> DataFrame:
    """``file_name``, ``previous_delivery_id`` and ``delivery_id`` of every delivery but the first of its file."""
    order = Window.partitionBy("file_name").orderBy("delivered_at", DELIVERY_ID)
    previous = file_deliveries.select(
        "file_name", F.lag(DELIVERY_ID).over(order).alias("previous_delivery_id"), DELIVERY_ID
    )
    return previous.where(F.col("previous_delivery_id").isNotNull())


def compare_redeliveries(trips: DataFrame, file_deliveries: DataFrame) -> DataFrame:
    """For each re-delivery, how many trips the one before it has ``unchanged``, ``changed``, ``withdrawn`` and ``added``.

    ``unchanged`` rows are equal in every column but the delivery; nulls equal each
    other, and so do NaNs.  Of the rest, ``changed`` rows are equal in ``TRIP_KEY``.
    A row has one partner at most, so repeated rows count as often as both
    deliveries have them.  A delivery without rows counts as empty.

    Equal rows are counted on either side, and the smaller count gives the pairs, so
    no rows are paired up.  Only rows of files that came more than once are shuffled.
    """
    pairs = previous_deliveries(file_deliveries)
    sides = pairs.select(F.col(DELIVERY_ID).alias("_pair"), F.explode(F.array(
        F.struct(F.col("previous_delivery_id").alias(DELIVERY_ID), F.lit(1).alias("_before"), F.lit(0).alias("_after")),
        F.struct(F.col(DELIVERY_ID), F.lit(0).alias("_before"), F.lit(1).alias("_after")),
    )).alias("_side")).select("_pair", "_side.*")
    if fits_broadcast(sides):
        sides = F.broadcast(sides)
    columns = [c for c in trips.columns if c != DELIVERY_ID]
    before, after = F.sum("_before").alias("_before"), F.sum("_after").alias("_after")
    equal = trips.join(sides, DELIVERY_ID).groupBy("_pair", *columns).agg(before, after)
    same = F.least("_before", "_after")
    by_trip = equal.groupBy("_pair", *TRIP_KEY).agg(F.sum(same).alias("_same"), before, after)
    counts = by_trip.groupBy("_pair").agg(
        F.sum("_same").alias("unchanged"),
        F.sum(F.least("_before", "_after") - F.col("_same")).alias("changed"),
        before,
        after,
    )
    matched = F.col("unchanged") + F.col("changed")
    numbers = {
        "unchanged": F.col("unchanged"), "changed": F.col("changed"),
        "withdrawn": F.col("_before") - matched, "added": F.col("_after") - matched,
    }
    zero = F.lit(0).cast("bigint")
    return pairs.join(counts, F.col(DELIVERY_ID) == F.col("_pair"), "left").select(
        *pairs.columns, *[F.coalesce(n, zero).alias(name) for name, n in numbers.items()]
    )
