"""Checking that the cleaned output holds exactly the rows of the raw zone."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.schema import BATCH_MONTH, BATCH_YEAR


def month_counts(spark: SparkSession, root: str, years: list[int], name: str) -> DataFrame:
    """Rows of each batch month of ``years`` in the dataset at ``root``, counted from file footers."""
    return (
        spark.read.parquet(root)
        .where(F.col(BATCH_YEAR).isin(years))
        .groupBy(BATCH_YEAR, BATCH_MONTH)
        .agg(F.count(F.lit(1)).alias(name))
    )


def reconcile_cleaned_counts(spark: SparkSession, raw_root: str, cleaned_root: str, years: Iterable[int]) -> DataFrame:
    """Raw and cleaned row counts per batch month present in the raw zone, and whether they match.

    Both sides are counted from partition columns only, so the check reads
    file footers, not data; the two small count tables are then joined.
    """
    years = sorted(set(years))
    raw = month_counts(spark, raw_root, years, "raw_rows")
    cleaned = month_counts(spark, cleaned_root, years, "cleaned_rows")
    return (
        raw.join(cleaned, [BATCH_YEAR, BATCH_MONTH], "left")
        .select(
            BATCH_YEAR,
            BATCH_MONTH,
            "raw_rows",
            F.coalesce("cleaned_rows", F.lit(0).cast("bigint")).alias("cleaned_rows"),
        )
        .withColumn("matched", F.col("raw_rows") == F.col("cleaned_rows"))
    )
