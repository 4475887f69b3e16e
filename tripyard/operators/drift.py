"""How far each month's values moved from the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.operators.deliveries import current_rows
from tripyard.schema import BATCH_MONTH, BATCH_YEAR, FLAG_COLUMNS, MEASURE_COLUMNS

TEXT_COLUMNS = (*FLAG_COLUMNS, "hvfhs_license_num")
# Measures are added up within whole-number steps, and the outermost steps take all values beyond.
STEPS = 100_000


def monthly_drift(trips: DataFrame, file_deliveries: DataFrame) -> DataFrame:
    """For each batch month but the first, and each measure, flag and the licence code, the ``distance`` from the month before.

    It runs from 0 (same distribution) to 1.  For measures it is the largest gap
    between the two cumulative distributions, with NaN above all numbers and null
    above NaN.  For text it is half the summed difference of each value's shares;
    null is a value, and case and padding count.  "The month before" is the latest
    earlier one with rows.

    Rows become counts per value on the map side.  Gaps are computed in whole
    numbers, so the order of rows doesn't matter, and a measure's values are added up
    within steps first, so no task gets all values of a column.
    """
    value = "struct<name: string, number: double, text: string>"
    values = [
        F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("text"))
        for c in MEASURE_COLUMNS
    ] + [F.struct(F.lit(c).alias("name"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in TEXT_COLUMNS]
    month = (F.col(BATCH_YEAR) * 12 + F.col(BATCH_MONTH) - 1).alias("month")
    counts = (
        current_rows(trips, file_deliveries)
        .select(month, F.inline(F.array(*[v.cast(value) for v in values])))
        .groupBy("month", "name", "number", "text")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Every column has a value, if only null, in each row.
    months = counts.where(F.col("name") == TEXT_COLUMNS[0]).groupBy("month").agg(F.sum("n").alias("after_rows"))
    order = Window.orderBy("month")
    pairs = months.select(
        F.col("month").alias("pair"), "after_rows",
        F.lag("month").over(order).alias("previous"), F.lag("after_rows").over(order).alias("before_rows"),
    ).where("previous is not null")
    sides = pairs.select("pair", "before_rows", "after_rows", F.inline(F.array(
        F.struct(F.col("previous").alias("month"), F.lit(1).alias("before"), F.lit(0).alias("after")),
        F.struct(F.col("pair").alias("month"), F.lit(0).alias("before"), F.lit(1).alias("after")),
    )))
    exact = "decimal(19,0)"
    gap = F.sum(F.col("n") * F.col("before")).cast(exact) * F.first("after_rows").cast(exact) - (
        F.sum(F.col("n") * F.col("after")).cast(exact) * F.first("before_rows").cast(exact)
    )
    whole = F.first("before_rows").cast("double") * F.first("after_rows").cast("double")
    gaps = counts.join(sides, "month").groupBy("pair", "name", "number", "text").agg(
        gap.cast("decimal(38,0)").alias("gap"), whole.alias("whole")
    )
    is_text = F.col("name").isin(*TEXT_COLUMNS)
    of_text = gaps.where(is_text).groupBy("pair", "name").agg((F.sum(F.abs("gap")).cast("double") / F.first("whole") / 2).alias("distance"))

    step = (
        F.when(F.col("number").isNull(), STEPS + 2)
        .when(F.isnan("number"), STEPS + 1)
        .otherwise(F.floor(F.greatest(F.lit(-float(STEPS)), F.least(F.lit(float(STEPS)), "number"))))
    )
    stepped = gaps.where(~is_text).withColumn("step", step.cast("int"))
    earlier = Window.partitionBy("pair", "name").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = stepped.groupBy("pair", "name", "step").agg(F.sum("gap").alias("_net"))
    carried = steps.select("pair", "name", "step", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("pair", "name", "step").orderBy("number")
    of_measures = (
        stepped.withColumn("_upto", F.sum("gap").over(within))
        .join(carried, ["pair", "name", "step"])
        .groupBy("pair", "name")
        .agg((F.max(F.abs(F.col("carried") + F.col("_upto"))).cast("double") / F.first("whole")).alias("distance"))
    )
    return of_measures.unionByName(of_text).select(
        F.floor(F.col("pair") / 12).cast("int").alias(BATCH_YEAR), (F.col("pair") % 12 + 1).cast("int").alias(BATCH_MONTH),
        F.col("name").alias("column_name"), "distance",
    )
