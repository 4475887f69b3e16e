"""How reported trip numbers changed while files and corrections came in."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.functions.labels import provider_name
from tripyard.schema import BATCH_MONTH, BATCH_YEAR, DELIVERY_ID, PROVIDER_NAMES


def report_revisions(
    trips: DataFrame, file_deliveries: DataFrame, provider_names: Mapping[str, str] = PROVIDER_NAMES
) -> DataFrame:
    """Each time a batch month's trips of a provider changed: the number from then on and the difference.

    A delivery's rows count from its arrival until the next delivery of the same
    file, ties in arrival going to the larger id.  What arrives at one moment is one
    revision, and one that changes nothing gives no row.  Rows of deliveries that the
    manifest doesn't list never count.

    Trips are counted per delivery first; only these counts meet the manifest.
    """
    counts = trips.groupBy(
        DELIVERY_ID, BATCH_YEAR, BATCH_MONTH, provider_name(names=provider_names).alias("service_name")
    ).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("file_name").orderBy("delivered_at", DELIVERY_ID)
    in_force = file_deliveries.select(
        DELIVERY_ID, F.col("delivered_at").alias("since"), F.lead("delivered_at").over(order).alias("until")
    )
    changes = F.array(
        F.struct(F.col("since").alias("revised_at"), F.col("n").alias("change")),
        F.struct(F.col("until").alias("revised_at"), (-F.col("n")).alias("change")),
    )
    keys = [BATCH_YEAR, BATCH_MONTH, "service_name"]
    revised = (
        counts.join(in_force, DELIVERY_ID)
        .select(*keys, F.inline(changes))
        .where("revised_at is not null")
        .groupBy(*keys, "revised_at")
        .agg(F.sum("change").alias("change"))
        .where("change <> 0")
    )
    upto = Window.partitionBy(*keys).orderBy("revised_at")
    return revised.select(*keys, "revised_at", F.sum("change").over(upto).alias("trips"), "change")
