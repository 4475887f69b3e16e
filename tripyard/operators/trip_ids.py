"""Ids of single trips that outlast reruns and corrected deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.joins import fits_broadcast, keep_matching
from tripyard.operators.redeliveries import TRIP_KEY
from tripyard.schema import DELIVERY_ID

PARTS = 256


def assign_stable_trip_ids(trips: DataFrame, file_deliveries: DataFrame) -> DataFrame:
    """``trips`` of listed deliveries with their ``file_name`` and a ``trip_id`` that is unique within a delivery.

    The id is a hash of the file's name, the columns of ``TRIP_KEY`` and a running
    number.  Trips that are equal in these columns are numbered from 1 within their
    delivery, in an order that only their values decide.  So a correction of other
    columns keeps the id, and two deliveries share as many ids of equal trips as both
    have.  Other files, later deliveries and the order of rows change nothing.

    Few trips have an equal one.  They are found by a hash; only they are shuffled in
    full, and all others get number 1 where they are.  A large group of equal trips is
    numbered in parts: copies are counted first, and each part starts after the
    counts of those before it.
    """
    names = file_deliveries.select(DELIVERY_ID, "file_name")
    named = trips.join(F.broadcast(names) if fits_broadcast(names) else names, DELIVERY_ID).select(*trips.columns, "file_name")
    hashed = named.withColumn("_hash", F.xxhash64(DELIVERY_ID, *TRIP_KEY))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    single = keep_matching(hashed, repeated, "_hash", how="left_anti").withColumn("_number", F.lit(1).cast("bigint"))

    key = [DELIVERY_ID, *TRIP_KEY]
    rest = [c for c in named.columns if c not in key]
    copies = (
        keep_matching(hashed, repeated, "_hash").groupBy(*named.columns, "_hash").agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_part", F.pmod(F.xxhash64(*rest), F.lit(PARTS)).cast("int"))
    )
    before = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = copies.groupBy(*key, "_part").agg(F.sum("_copies").alias("_all")).withColumn(
        "_before", F.coalesce(F.sum("_all").over(before), F.lit(0))
    )
    parts = parts.select("_part", "_before", *[F.col(c).alias(f"_of_{c}") for c in key])
    same = [copies["_part"] == parts["_part"], *[F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in key]]
    within = Window.partitionBy(*key, copies["_part"]).orderBy(*rest).rowsBetween(Window.unboundedPreceding, 0)
    last = copies.join(parts, same).withColumn("_last", F.col("_before") + F.sum("_copies").over(within))
    numbers = F.explode(F.sequence(F.col("_last") - F.col("_copies") + 1, F.col("_last"))).alias("_number")
    numbered = last.select(*named.columns, numbers)

    # Null fields are left out of the text, so a null differs from every value.
    text = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in ("file_name", *TRIP_KEY, "_number")]))
    return single.drop("_hash").unionByName(numbered).select(*named.columns, F.sha2(text, 256).alias("trip_id"))
