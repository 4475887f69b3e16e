"""Which delivery of each trip file is current, and the rows it brought.

A file can be delivered again with corrections.  Its current delivery is
the one delivered last, ties going to the larger delivery id; the rows of
earlier deliveries are superseded.  The manifest has one row per delivery,
so the selection is a small aggregate.  Trip rows are filtered by a
semi-join on ``delivery_id``: with a manifest of checked size the id set is
broadcast and the trip rows stay where they are; beyond it the join
shuffles, and counting jobs shuffle per-delivery partial counts instead of
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.operators.joins import BROADCAST_ROW_LIMIT, fits_broadcast
from tripyard.schema import DELIVERY_ID


def current_delivery_ids(file_deliveries: DataFrame) -> DataFrame:
    """One row per file name with the id of its current delivery (``file_name``, ``delivery_id``)."""
    latest = F.max(F.struct("delivered_at", DELIVERY_ID))
    return (
        file_deliveries.groupBy("file_name")
        .agg(latest.alias("latest"))
        .select("file_name", F.col("latest." + DELIVERY_ID).alias(DELIVERY_ID))
    )


def earliest_delivery_ids(file_deliveries: DataFrame) -> DataFrame:
    """One row per file name with the id of its first delivery, ties going to the smaller id."""
    first = F.min(F.struct("delivered_at", DELIVERY_ID))
    return (
        file_deliveries.groupBy("file_name")
        .agg(first.alias("first"))
        .select("file_name", F.col("first." + DELIVERY_ID).alias(DELIVERY_ID))
    )


def superseded_delivery_ids(file_deliveries: DataFrame) -> DataFrame:
    """Deliveries that a later delivery of the same file replaces (``delivery_id``)."""
    current = current_delivery_ids(file_deliveries).select(DELIVERY_ID)
    return file_deliveries.select(DELIVERY_ID).join(current, DELIVERY_ID, "left_anti")


def manifest_fits_broadcast(file_deliveries: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether the current-delivery ids can be broadcast.

    There are never more current ids than manifest rows, and counting the
    manifest's rows needs no aggregation, so this bound is cheap to prove.
    """
    return fits_broadcast(file_deliveries.select(DELIVERY_ID), limit)


def current_rows(trips: DataFrame, file_deliveries: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Trip rows of current deliveries, every column unchanged and repeats kept.

    Rows of superseded deliveries, and rows whose delivery is not in the
    manifest, are left out.
    """
    ids = current_delivery_ids(file_deliveries).select(DELIVERY_ID)
    if manifest_fits_broadcast(file_deliveries, limit):
        ids = F.broadcast(ids)
    return trips.join(ids, DELIVERY_ID, "left_semi").select(*trips.columns)


def count_current_rows(
    trips: DataFrame,
    file_deliveries: DataFrame,
    keys: Sequence[str | Column],
    name: str = "trips",
    limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Count current rows per ``keys``, exact repeats each counted.

    With a manifest small enough to broadcast, rows are filtered map-side and
    counted once.  Otherwise rows are first counted per delivery and key on
    the map side, and only those few partial counts meet the manifest in a
    shuffle join, so the trip rows themselves never cross the network.
    """
    ids = current_delivery_ids(file_deliveries).select(DELIVERY_ID)
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if manifest_fits_broadcast(file_deliveries, limit):
        kept = trips.join(F.broadcast(ids), DELIVERY_ID, "left_semi")
        return kept.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(name))
    per_delivery = trips.groupBy(F.col(DELIVERY_ID), *key_cols).agg(F.count(F.lit(1)).alias(name))
    key_names = [c for c in per_delivery.columns if c not in (DELIVERY_ID, name)]
    return per_delivery.join(ids, DELIVERY_ID, "left_semi").groupBy(*key_names).agg(F.sum(name).alias(name))
