"""Data-lake jobs: landing, yearly cleaning, table loads, rewrites and reconciliation.

Each job works in a new folder inside the session's shared checkpoint
folder and returns what it wrote, read back lazily; the folder is left in
place for that read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripyard.jobs.sqltext import CURRENT_ROWS_CTE, cleaned_select_sql, month_name_sql, provider_sql, share_sql
from tripyard.jobs.tables import file_deliveries, trip_records
from tripyard.operators import cleaning
from tripyard.operators.reports import monthly_provider_drilldown
from tripyard.plans import tables as table_plans
from tripyard.plans.landing import land_monthly_files as land, order_like
from tripyard.plans.reconcile import reconcile_cleaned_counts as reconcile
from tripyard.plans.rewrite import read_by_pickup_month, rewrite_by_pickup_month as rewrite
from tripyard.plans.workspace import job_folder, unique_table_name
from tripyard.plans.yearly import process_year as process, read_cleaned, read_cleaned_month as read_month
from tripyard.schema import CLEANED_COLUMNS, TRIP_RECORD_SCHEMA
from tripyard.sinks import datasets
from tripyard.sources.parquet import read_dataset

LAND_YEAR = 2022
LOAD_YEARS = (2021, 2022)
READ_MONTH = (2022, 3)
FILE_CAP = 10


def _land_and_clean(spark: SparkSession, root: str, folder: str, years) -> tuple[str, str]:
    trips, deliveries = trip_records(spark, root), file_deliveries(spark, root)
    raw_root, cleaned_root = f"{folder}/raw", f"{folder}/cleaned"
    land(trips, deliveries, raw_root, years)
    process(spark, raw_root, cleaned_root, years)
    return raw_root, cleaned_root


def land_monthly_files(spark: SparkSession, root: str) -> DataFrame:
    """Land the current rows of every month of 2022 into a raw zone and read it back."""
    folder = job_folder(spark, "land_monthly_files")
    land(trip_records(spark, root), file_deliveries(spark, root), f"{folder}/raw", LAND_YEAR)
    raw = read_dataset(spark, f"{folder}/raw")
    return order_like(raw, [f.name for f in TRIP_RECORD_SCHEMA.fields])


LAND_MONTHLY_FILES_SQL = f"WITH {CURRENT_ROWS_CTE}\nSELECT * FROM current_rows WHERE batch_year = {LAND_YEAR}"


def process_year(spark: SparkSession, root: str) -> DataFrame:
    """Land 2022, clean every month into the cleaned dataset and read the year back."""
    folder = job_folder(spark, "process_year")
    _, cleaned_root = _land_and_clean(spark, root, folder, [LAND_YEAR])
    return read_cleaned(spark, cleaned_root, LAND_YEAR)


PROCESS_YEAR_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT
  {cleaned_select_sql()}
FROM current_rows WHERE batch_year = {LAND_YEAR}
"""


def load_clustered_table(spark: SparkSession, root: str) -> DataFrame:
    """Land and clean 2021 and 2022, then load them into table ``trips_cleaned`` clustered on trip_month."""
    folder = job_folder(spark, "load_clustered_table")
    _, cleaned_root = _land_and_clean(spark, root, folder, LOAD_YEARS)
    return table_plans.load_cleaned_table(spark, cleaned_root, "trips_cleaned", f"{folder}/tables/trips_cleaned")


LOAD_CLUSTERED_TABLE_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT
  {cleaned_select_sql()}
FROM current_rows WHERE batch_year IN {LOAD_YEARS}
"""


def raw_to_report(spark: SparkSession, root: str) -> DataFrame:
    """Land, clean and load 2022, then report its monthly provider drill-down from the table."""
    folder = job_folder(spark, "raw_to_report")
    return table_plans.raw_to_report(
        spark, trip_records(spark, root), file_deliveries(spark, root), folder, LAND_YEAR, "trips_cleaned"
    )


DRILLDOWN_SQL = f"""
WITH {CURRENT_ROWS_CTE},
counts AS (
  SELECT batch_month AS month_num, {provider_sql()} AS service_name, CAST(count(*) AS BIGINT) AS trips
  FROM current_rows WHERE batch_year = {LAND_YEAR} GROUP BY ALL
)
SELECT month_num, {month_name_sql('month_num')} AS trip_month, service_name, trips, {share_sql('month_num')}
FROM counts
"""
RAW_TO_REPORT_SQL = DRILLDOWN_SQL


def write_table(spark: SparkSession, root: str) -> DataFrame:
    """Write every cleaned trip row to a new catalog table and read the table."""
    folder = job_folder(spark, "write_table")
    name = unique_table_name("trips_written")
    datasets.write_table(cleaning.clean_trips(trip_records(spark, root)), name, path=f"{folder}/tables/{name}")
    return spark.table(name).select(*CLEANED_COLUMNS)


WRITE_TABLE_SQL = f"SELECT\n  {cleaned_select_sql()}\nFROM trip_records"


def publish_report_table(spark: SparkSession, root: str) -> DataFrame:
    """Save 2022's monthly provider drill-down as table ``report_2022`` and read it."""
    folder = job_folder(spark, "publish_report_table")
    report = monthly_provider_drilldown(trip_records(spark, root), file_deliveries(spark, root), LAND_YEAR)
    name = f"report_{LAND_YEAR}"
    return table_plans.publish_report_table(report, name, f"{folder}/tables/{name}")


PUBLISH_REPORT_TABLE_SQL = DRILLDOWN_SQL


def read_cleaned_month(spark: SparkSession, root: str) -> DataFrame:
    """Land and clean 2021 and 2022, then read March 2022 back alone."""
    folder = job_folder(spark, "read_cleaned_month")
    _, cleaned_root = _land_and_clean(spark, root, folder, LOAD_YEARS)
    return read_month(spark, cleaned_root, *READ_MONTH)


READ_CLEANED_MONTH_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT
  {cleaned_select_sql()}
FROM current_rows WHERE batch_year = {READ_MONTH[0]} AND batch_month = {READ_MONTH[1]}
"""


def reconcile_cleaned_counts(spark: SparkSession, root: str) -> DataFrame:
    """Land and clean 2021 and 2022, then compare raw and cleaned row counts per month."""
    folder = job_folder(spark, "reconcile_cleaned_counts")
    raw_root, cleaned_root = _land_and_clean(spark, root, folder, LOAD_YEARS)
    return reconcile(spark, raw_root, cleaned_root, LOAD_YEARS)


RECONCILE_CLEANED_COUNTS_SQL = f"""
WITH {CURRENT_ROWS_CTE}
SELECT batch_year, batch_month, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS cleaned_rows,
       true AS matched
FROM current_rows WHERE batch_year IN {LOAD_YEARS}
GROUP BY ALL
"""


def rewrite_by_pickup_month(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite all current rows, labelled by pickup month and given ids, partitioned by month name."""
    folder = job_folder(spark, "rewrite_by_pickup_month")
    rewrite(trip_records(spark, root), file_deliveries(spark, root), f"{folder}/by_pickup_month")
    return read_by_pickup_month(spark, f"{folder}/by_pickup_month")


def write_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Replace a dataset with every raw row cleaned by pickup month, one partition per month name."""
    folder = job_folder(spark, "write_partitioned")
    cleaned = cleaning.clean_trips_event_time(trip_records(spark, root), with_row_id=False)
    datasets.write_partitioned(cleaned, f"{folder}/by_pickup_month", by="trip_month")
    return read_by_pickup_month(spark, f"{folder}/by_pickup_month", with_row_id=False)


WRITE_PARTITIONED_SQL = f"SELECT\n  {cleaned_select_sql(month_from='month(pickup_datetime)')}\nFROM trip_records"


def compact_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every cleaned row partitioned by batch month, at most ten files per month, and read it back."""
    folder = job_folder(spark, "compact_files")
    datasets.write_months(cleaning.clean_trips(trip_records(spark, root)), f"{folder}/cleaned", max_files=FILE_CAP)
    return read_cleaned(spark, f"{folder}/cleaned")


COMPACT_FILES_SQL = WRITE_TABLE_SQL
