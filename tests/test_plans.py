"""Physical plans: filters reach the scan, reads are pruned, and trip rows are not shuffled to pick deliveries."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from sql_compare import tables_root
from tripyard.jobs.tables import file_deliveries, trip_records
from tripyard.operators import reports as rep
from tripyard.operators.cleaning import clean_trips
from tripyard.operators.deliveries import count_current_rows
from tripyard.plans.yearly import read_cleaned_month
from tripyard.sinks.datasets import write_months


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _inputs(spark):
    root = tables_root("sf0.001")
    return trip_records(spark, root), file_deliveries(spark, root)


def test_year_filter_and_columns_reach_the_scan(spark):
    trips, manifest = _inputs(spark)
    plan = plan_of(rep.market_share(trips, manifest, 2022))
    assert "EqualTo(batch_year,2022)" in plan
    assert "ReadSchema: struct<hvfhs_license_num:string,batch_year:int,delivery_id:bigint>" in plan
    assert "BroadcastHashJoin LeftSemi" in plan


def test_pickup_year_is_a_scan_range(spark):
    trips, manifest = _inputs(spark)
    plan = plan_of(rep.monthly_distribution_by_pickup(trips, manifest, 2022))
    assert "GreaterThanOrEqual(pickup_datetime,2022-01-01T00:00)" in plan
    assert "LessThan(pickup_datetime,2023-01-01T00:00)" in plan


def test_large_manifest_joins_partial_counts_not_rows(spark):
    trips, manifest = _inputs(spark)
    counts = count_current_rows(trips, manifest, [F.col("batch_month")], limit=0)
    plan = plan_of(counts)
    join_line = next(line for line in plan.splitlines() if "Join LeftSemi" in line)
    below_join = plan.split(join_line, 1)[1]
    assert "HashAggregate" in below_join, "rows are counted per delivery before the join"


def test_cleaning_is_one_codegen_projection(spark):
    trips, _ = _inputs(spark)
    plan = plan_of(clean_trips(trips))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "* Project" in plan


def test_one_month_read_touches_one_folder(spark, scratch_dir):
    trips, _ = _inputs(spark)
    write_months(clean_trips(trips), f"{scratch_dir}/cleaned")
    month = read_cleaned_month(spark, f"{scratch_dir}/cleaned", 2022, 3)
    assert month.inputFiles() and all("/batch_year=2022/batch_month=3/" in f for f in month.inputFiles())
