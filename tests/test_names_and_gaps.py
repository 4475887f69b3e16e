"""Names given by the caller, months without rows and amounts no sum can hold; all rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from builders import deliveries, trip, trips, ts
from tripyard.operators.cleaning import clean_trips
from tripyard.operators.reports import fare_summary_by_provider
from tripyard.plans.reconcile import reconcile_cleaned_counts
from tripyard.plans.tables import raw_to_report
from tripyard.plans.yearly import process_year, process_year_by_month, read_cleaned
from tripyard.sinks.datasets import write_months
from tripyard.sources.parquet import MissingMonthsError


def test_year_with_own_names_and_a_missing_month(spark, scratch_dir):
    raw, cleaned = f"{scratch_dir}/raw", f"{scratch_dir}/cleaned"
    write_months(trips(spark, [trip(hvfhs_license_num="HV0002"), trip(hvfhs_license_num="HV0003", batch_month=3)]), raw)
    with pytest.raises(MissingMonthsError):
        process_year(spark, raw, cleaned, 2022, months=[1, 2, 3])
    names = {"provider_names": {"HV0002": "Juno"}, "month_names": [f"M{m}" for m in range(1, 13)]}
    assert process_year(spark, raw, cleaned, 2022, months=[1, 2, 3], skip_missing=True, **names) == 2
    found = {(r.service_name, r.trip_month) for r in read_cleaned(spark, cleaned).collect()}
    assert found == {("Juno", "M1"), ("Others", "M3")}


def test_months_whose_counts_differ_are_flagged(spark, scratch_dir):
    raw, cleaned = f"{scratch_dir}/raw", f"{scratch_dir}/cleaned"
    rows = trips(spark, [trip(), trip(), trip(batch_month=2)])
    write_months(rows, raw)
    write_months(clean_trips(rows.dropDuplicates()), cleaned)
    report = {r.batch_month: r.matched for r in reconcile_cleaned_counts(spark, raw, cleaned, [2022]).collect()}
    assert report[1] is False and report[2] is True


def test_report_run_fails_before_writing_when_a_month_is_missing(spark, scratch_dir):
    manifest = deliveries(spark, [(1, "t_2022-01.parquet", 2022, 1, ts("2022-02-03 00:00:00"))])
    with pytest.raises(MissingMonthsError):
        raw_to_report(spark, trips(spark, [trip()]), manifest, f"{scratch_dir}/run", 2022, "never_made")
    assert not os.path.exists(f"{scratch_dir}/run")
    assert not spark.catalog.tableExists("never_made")


def test_huge_and_infinite_fares(spark):
    manifest = deliveries(spark, [(1, "t_2022-01.parquet", 2022, 1, ts("2022-02-03 00:00:00"))])
    fares = [1e17, 2.5, float("inf"), 1e30, float("nan"), None]
    row = fare_summary_by_provider(trips(spark, [trip(base_passenger_fare=f) for f in fares]), manifest).first()
    assert (row.trips, row.left_out, float(row.base_passenger_fare)) == (6, 2, 1e17 + 2.5)


def test_values_that_no_cast_can_keep_are_counted(spark, scratch_dir):
    raw, cleaned = f"{scratch_dir}/raw", f"{scratch_dir}/cleaned"
    write_months(trips(spark, [trip(tips=-1.0), trip(tips=None)]), raw)
    text = trips(spark, [trip(batch_month=2, trip_time=5)] * 3).selectExpr(
        "* EXCEPT (tips)", "element_at(array('1.5', '(2)', null), int(row_number() OVER (ORDER BY trip_time))) AS tips"
    )
    write_months(text, raw)
    report = process_year_by_month(spark, raw, cleaned, 2022, months=[1, 2])
    found = {(r.batch_month, r.column_name): (r.stored, r.lost) for r in report.values.collect()}
    assert report.rows == 5 and len(found) == 2 * 16
    assert found[1, "tips"] == (1, 0) and found[2, "tips"] == (2, 1) and found[2, "trip_time"] == (3, 0)
    assert sorted(r.tips for r in read_cleaned(spark, cleaned).collect()) == [-1.0, 0.0, 0.0, 0.0, 1.5]
    with pytest.raises(MissingMonthsError):
        process_year_by_month(spark, raw, f"{scratch_dir}/none", 2022, months=[1, 3])
    assert not os.path.exists(f"{scratch_dir}/none")
