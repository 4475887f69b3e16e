"""Corrections, incremental runs, new names and backfills on rows made up for the tests."""

from __future__ import annotations

import math
import os

import pytest

from builders import deliveries, trip, trips, ts
from sql_compare import rows_of
from tripyard.operators.redeliveries import compare_redeliveries
from tripyard.operators.reports import market_share, monthly_provider_drilldown
from tripyard.operators.screening import screen_redeliveries, with_reasons
from tripyard.plans.backfill import backfill_history, months_between
from tripyard.plans.relabel import relabel_cleaned_trips
from tripyard.plans.updates import process_new_deliveries
from tripyard.plans.yearly import process_year, read_cleaned
from tripyard.sinks.datasets import write_months
from tripyard.sources.parquet import MissingMonthsError

NAMES = {"provider_names": {"HV0002": "Juno"}, "month_names": [f"M{m}" for m in range(1, 13)]}


def files_below(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")}


def test_three_deliveries_with_repeats_nulls_and_nan(spark):
    manifest = deliveries(spark, [
        (9, "f.parquet", 2022, 1, ts("2022-02-01 00:00:00")),
        (4, "f.parquet", 2022, 1, ts("2022-02-02 00:00:00")),
        (5, "f.parquet", 2022, 1, ts("2022-02-02 00:00:00")),
        (6, "f.parquet", 2022, 1, ts("2022-02-03 00:00:00")),
        (7, "once.parquet", 2022, 1, ts("2022-02-01 00:00:00")),
    ])
    nan = math.nan
    first = [trip(delivery_id=9, trip_miles=m, tips=t) for m, t in ((nan, None), (nan, None), (1.0, 2.0), (3.0, 1.0))]
    second = [trip(delivery_id=4, trip_miles=m, tips=t) for m, t in ((nan, None), (1.0, 2.5), (7.0, 7.0))]
    second += [trip(delivery_id=4, pu_location_id=5)]
    third = [trip(delivery_id=5, pu_location_id=5), trip(delivery_id=5, pu_location_id=5)]
    rows = trips(spark, first + second + third + [trip(delivery_id=7)])
    found = {r.delivery_id: tuple(r)[1:2] + tuple(r)[3:] for r in compare_redeliveries(rows, manifest).collect()}
    # previous delivery, then unchanged, changed, withdrawn and added rows
    assert found == {4: (9, 1, 2, 1, 1), 5: (4, 1, 0, 3, 1), 6: (5, 0, 0, 2, 0)}


def test_only_months_with_new_deliveries_are_rewritten(spark, scratch_dir):
    manifest = deliveries(spark, [
        (1, "a_2022-01.parquet", 2022, 1, ts("2022-02-01 00:00:00")),
        (2, "a_2022-02.parquet", 2022, 2, ts("2022-03-01 00:00:00")),
        (3, "a_2022-02.parquet", 2022, 2, ts("2022-03-05 00:00:00")),
        (4, "a_2022-03.parquet", 2022, 3, ts("2022-04-01 00:00:00")),
        (5, "a_2022-01.parquet", 2022, 1, ts("2022-04-02 00:00:00")),
    ])
    rows = trips(spark, [trip(), trip(), *[trip(delivery_id=2, batch_month=2)] * 3, trip(delivery_id=3, batch_month=2), trip(delivery_id=4, batch_month=3)])
    root = f"{scratch_dir}/cleaned"
    first = process_new_deliveries(spark, rows, manifest.where("delivery_id <= 2"), root)
    assert [tuple(r)[1:] for r in first.collect()] == [(1, 0, 2, True), (2, 0, 3, True)]
    before = files_below(root)
    # Delivery 5 has no rows, so January ends empty.
    report = process_new_deliveries(spark, rows, manifest, root, since=ts("2022-03-01 00:00:00"))
    assert [tuple(r)[1:] for r in report.collect()] == [(1, 2, 0, True), (2, 3, 1, True), (3, 0, 1, True)]
    later = process_new_deliveries(spark, rows, manifest.where("delivery_id <> 5"), root, since=ts("2022-03-05 00:00:00"))
    assert [r.rewritten for r in later.collect()] == [False, False, True]
    after = files_below(root)
    assert not before.keys() & after.keys()
    again = process_new_deliveries(spark, rows, manifest, root, since=ts("2022-04-02 00:00:00"))
    assert not any(r.rewritten for r in again.collect()) and files_below(root) == after


def test_relabelled_trips_equal_those_cleaned_with_the_names(spark, scratch_dir):
    rows = [trip(hvfhs_license_num=c, batch_month=m) for c in ("HV0002", "HV0003", " HV0002", None) for m in (1, 2, 2)]
    write_months(trips(spark, rows), f"{scratch_dir}/raw")
    process_year(spark, f"{scratch_dir}/raw", f"{scratch_dir}/usual", months=[1, 2])
    process_year(spark, f"{scratch_dir}/raw", f"{scratch_dir}/named", months=[1, 2], **NAMES)
    before = rows_of(read_cleaned(spark, f"{scratch_dir}/usual"))
    # A file that can't be read stops the run while other files are already written.
    broken = f"{scratch_dir}/usual/batch_year=2022/batch_month=2/zz.parquet"
    with open(broken, "wb") as file:
        file.write(b"made up for the test")
    with pytest.raises(Exception, match="zz.parquet"):
        relabel_cleaned_trips(spark, f"{scratch_dir}/usual", **NAMES)
    os.remove(broken)
    assert rows_of(read_cleaned(spark, f"{scratch_dir}/usual")) == before
    for _ in range(2):
        assert relabel_cleaned_trips(spark, f"{scratch_dir}/usual", **NAMES) == 12
        assert rows_of(read_cleaned(spark, f"{scratch_dir}/usual")) == rows_of(read_cleaned(spark, f"{scratch_dir}/named"))


def test_reports_take_the_same_names(spark):
    manifest = deliveries(spark, [(1, "a.parquet", 2022, 1, ts("2022-02-01 00:00:00"))])
    rows = trips(spark, [trip(hvfhs_license_num="HV0002"), trip(hvfhs_license_num="HV0003")])
    assert {r.service_name for r in market_share(rows, manifest, provider_names=NAMES["provider_names"]).collect()} == {"Juno", "Others"}
    assert {r.trip_month for r in monthly_provider_drilldown(rows, manifest, **NAMES).collect()} == {"M1"}


def test_backfill_names_missing_months_before_writing(spark, scratch_dir):
    manifest = deliveries(spark, [
        (1, "a_2021-12.parquet", 2021, 12, ts("2022-01-01 00:00:00")), (2, "a_2022-02.parquet", 2022, 2, ts("2022-03-01 00:00:00")),
    ])
    rows = trips(spark, [trip(delivery_id=2, batch_month=2)] * 2 + [trip(delivery_id=2, batch_year=2023)])
    older = trips(spark, [trip(batch_year=2021, batch_month=12, trip_time=5)]).drop("on_scene_datetime").selectExpr("*", "1 AS sr_flag")
    assert months_between((2021, 11), (2022, 2)) == [(2021, 11), (2021, 12), (2022, 1), (2022, 2)]
    args = (spark, rows, older, manifest, f"{scratch_dir}/run", (2021, 11), (2022, 2), "backfill_case")
    with pytest.raises(MissingMonthsError) as error:
        backfill_history(*args)
    assert error.value.missing == {2021: [11], 2022: [1]} and not os.path.exists(f"{scratch_dir}/run")
    for _ in range(2):
        report = backfill_history(*args, skip_missing=True)
        assert report.skipped == [(2021, 11), (2022, 1)]
        assert sorted((r.batch_year, r.trip_time, r.sr_flag) for r in report.table.collect()) == [(2021, 5, 1), (2022, 0, None), (2022, 0, None)]


def test_cut_off_deliveries_are_held_back(spark):
    sizes = {1: 0, 2: 100, 3: 96, 4: 97, 5: 95, 6: 94, 7: 0}
    manifest = deliveries(spark, [(k, "f.parquet", 2022, 1, ts(f"2022-02-0{k} 00:00:00")) for k in sizes])
    rows = trips(spark, [trip(delivery_id=k) for k, n in sizes.items() for _ in range(n)])
    found = {r.delivery_id: (r.row_count, r.accepted, r.in_force) for r in screen_redeliveries(rows, manifest).collect()}
    # 95 of 97 rows are enough, since the bar is the last accepted delivery; 94 of 95 too.
    assert {k for k, (_, accepted, _) in found.items() if accepted} == {2, 4, 5, 6}
    assert {k for k, (_, _, in_force) in found.items() if in_force} == {6} and found[7][0] == 0


def test_reasons_at_their_limits(spark):
    start = ts("2022-01-05 10:00:00")
    cases = [
        (trip(pickup_datetime=start, dropoff_datetime=ts("2022-01-05 10:01:00"), trip_miles=m), r)
        for m, r in ((60 / 36, []), (1.7, ["too_fast"]), (math.nan, []), (None, []), (-1.0, ["negative_miles"]))
    ]
    cases += [
        (trip(pickup_datetime=start, dropoff_datetime=ts("2022-01-05 09:00:00"), trip_miles=9.0), ["backwards"]),
        (trip(pickup_datetime=ts("2021-01-01 00:00:00")), []),
        (trip(pickup_datetime=ts("2020-12-31 23:59:59"), trip_miles=-2.0), ["negative_miles", "old_pickup"]),
        (trip(), []),
    ]
    found = with_reasons(trips(spark, [row for row, _ in cases]).coalesce(1)).collect()
    assert [r.reasons for r in found] == [reasons for _, reasons in cases]
