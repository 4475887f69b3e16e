"""Catalog tables: the clustered trip table, report tables and the end-to-end run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripyard.operators.reports import drilldown_from_cleaned
from tripyard.plans.landing import ALL_MONTHS, check_delivered, land_monthly_files
from tripyard.plans.yearly import process_year, read_cleaned
from tripyard.schema import CLEANED_COLUMNS
from tripyard.sinks.datasets import load_clustered_table, write_table


def load_cleaned_table(
    spark: SparkSession, cleaned_root: str, name: str = "trips_cleaned", path: str | None = None
) -> DataFrame:
    """Replace table ``name`` with every cleaned month, clustered on ``trip_month``; returns the table."""
    load_clustered_table(read_cleaned(spark, cleaned_root), name, path)
    return spark.table(name).select(*CLEANED_COLUMNS)


def publish_report_table(report: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Save a report as table ``name``, replacing any earlier version; returns the saved table."""
    write_table(report, name, mode="overwrite", path=path)
    return report.sparkSession.table(name).select(*report.columns)


def raw_to_report(
    spark: SparkSession,
    trips: DataFrame,
    file_deliveries: DataFrame,
    root: str,
    year: int = 2022,
    table: str = "trips_cleaned",
    providers: Sequence[str] | None = None,
) -> DataFrame:
    """Land, clean and load one year, then report the monthly provider drill-down from the table.

    Every month of ``year`` must have a delivery; that is checked before
    anything is written.  Datasets go under ``root``: ``raw`` for the raw
    zone, ``cleaned`` for the cleaned months and ``tables/<table>`` for the
    table's files.
    """
    check_delivered(file_deliveries, year, ALL_MONTHS)
    raw_root, cleaned_root = f"{root}/raw", f"{root}/cleaned"
    land_monthly_files(trips, file_deliveries, raw_root, year)
    process_year(spark, raw_root, cleaned_root, year)
    loaded = load_cleaned_table(spark, cleaned_root, table, f"{root}/tables/{table}")
    return drilldown_from_cleaned(loaded, year, providers)
