"""Current-delivery selection and the reports built on it."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from builders import deliveries, trip, trips, ts
from tripyard.operators import reports as rep
from tripyard.operators.deliveries import count_current_rows, current_delivery_ids, current_rows


@pytest.fixture
def manifest(spark):
    return deliveries(
        spark,
        [
            (1, "a.parquet", 2022, 1, ts("2022-02-03 00:00:00")),
            (2, "a.parquet", 2022, 1, ts("2022-03-01 00:00:00")),
            (3, "b.parquet", 2022, 2, ts("2022-03-05 00:00:00")),
            (4, "b.parquet", 2022, 2, ts("2022-03-05 00:00:00")),
            (5, "c.parquet", 2021, 12, ts("2022-01-02 00:00:00")),
        ],
    )


@pytest.fixture
def rows(spark):
    data = [
        trip(hvfhs_license_num="HV0003", delivery_id=1, batch_month=1),
        trip(hvfhs_license_num="HV0003", delivery_id=2, batch_month=1),
        trip(hvfhs_license_num="HV0003", delivery_id=2, batch_month=1),
        trip(hvfhs_license_num="HV0005", delivery_id=2, batch_month=1, pickup_datetime=ts("2021-12-31 23:00:00")),
        trip(hvfhs_license_num="HV0005", delivery_id=3, batch_month=2),
        trip(hvfhs_license_num=None, delivery_id=4, batch_month=2, pickup_datetime=ts("2022-02-02 10:00:00")),
        trip(hvfhs_license_num="HV0004", delivery_id=5, batch_year=2021, batch_month=12),
        trip(hvfhs_license_num="HV0003", delivery_id=99, batch_month=1),
    ]
    return trips(spark, data)


def test_latest_delivery_wins_and_ties_go_to_larger_id(manifest):
    ids = {r.file_name: r.delivery_id for r in current_delivery_ids(manifest).collect()}
    assert ids == {"a.parquet": 2, "b.parquet": 4, "c.parquet": 5}


def test_current_rows_keep_repeats_and_drop_unknown_deliveries(rows, manifest):
    got = collections.Counter(r.delivery_id for r in current_rows(rows, manifest).collect())
    assert got == {2: 3, 4: 1, 5: 1}
    assert current_rows(rows, manifest).columns == rows.columns


def test_broadcast_and_shuffle_paths_agree(rows, manifest):
    keys = [F.col("batch_month"), F.col("hvfhs_license_num")]
    small = {tuple(r) for r in count_current_rows(rows, manifest, keys).collect()}
    large = {tuple(r) for r in count_current_rows(rows, manifest, keys, limit=0).collect()}
    assert small == large and sum(r[-1] for r in small) == 5


def test_market_share_sums_to_one(rows, manifest):
    out = {r.service_name: (r.trips, r.share) for r in rep.market_share(rows, manifest, 2022).collect()}
    assert out == {"Uber": (2, 0.5), "Lyft": (1, 0.25), "Others": (1, 0.25)}


def test_drilldown_shares_use_the_whole_month(rows, manifest):
    only_lyft = rep.monthly_provider_drilldown(rows, manifest, 2022, providers=["Lyft"]).collect()
    assert [(r.month_num, r.trip_month, r.trips, r.share) for r in only_lyft] == [(1, "January", 1, 1 / 3)]


def test_rollup_subtotals_add_up(rows, manifest):
    out = rep.provider_month_rollup(rows, manifest, 2022).collect()
    total = [r for r in out if r.month_num is None]
    assert len(total) == 1 and total[0].trips == 4 and total[0].trip_month is None
    for month in (1, 2):
        detail = sum(r.trips for r in out if r.month_num == month and r.service_name is not None)
        sub = [r.trips for r in out if r.month_num == month and r.service_name is None]
        assert sub == [detail]


def test_pivot_has_every_month_and_total(rows, manifest):
    out = {r.service_name: r.asDict() for r in rep.provider_month_pivot(rows, manifest, 2022).collect()}
    assert out["Uber"]["january"] == 2 and out["Uber"]["february"] == 0 and out["Uber"]["total"] == 2
    assert out["Others"]["february"] == 1 and out["Others"]["december"] == 0


def test_pickup_month_reports_follow_the_pickup_year(rows, manifest):
    by_pickup = rep.monthly_distribution_by_pickup(rows, manifest, 2022).collect()
    assert [(r.month_num, r.trips, r.share) for r in by_pickup] == [(2, 1, 1.0)]
    daily = {(r.pickup_date.isoformat(), r.service_name): r.trips for r in rep.daily_trips_by_provider(rows, manifest).collect()}
    assert daily == {("2021-12-31", "Lyft"): 1, ("2022-02-02", "Others"): 1}


def test_missing_months_lists_gaps_with_keys(manifest):
    out = rep.missing_months(manifest, (2021, 11), (2022, 3)).collect()
    assert [(r.batch_year, r.batch_month, r.month_key) for r in out] == [(2021, 11, "nov"), (2022, 3, "mar")]


def test_null_profile_counts(spark):
    df = trips(
        spark,
        [
            trip(hvfhs_license_num=" ", trip_miles=float("nan")),
            trip(hvfhs_license_num="", trip_miles=None),
            trip(hvfhs_license_num="HV0003", trip_miles=1.0),
        ],
    )
    out = {r.column_name: r for r in rep.null_profile_by_month(df).collect()}
    assert len(out) == 25
    assert (out["hvfhs_license_num"].nulls, out["hvfhs_license_num"].blanks, out["hvfhs_license_num"].nans) == (0, 2, 0)
    assert (out["trip_miles"].nulls, out["trip_miles"].nans, out["trip_miles"].blanks) == (1, 1, 0)
    assert out["delivery_id"].rows == 3 and out["tips"].nulls == 3


def test_licence_profile_keeps_codes_apart(spark):
    df = trips(spark, [trip(hvfhs_license_num=c) for c in ["HV0003", "HV0003 ", "hv0003", None, None, ""]])
    out = {r.hvfhs_license_num: (r.service_name, r.trips) for r in rep.licence_code_profile(df).collect()}
    assert out == {"HV0003": ("Uber", 1), "HV0003 ": ("Others", 1), "hv0003": ("Others", 1), None: ("Others", 2), "": ("Others", 1)}


def test_ordered_preview_is_repeatable(spark):
    df = trips(spark, [trip(trip_time=t) for t in (5, 3, 9, 1, 7, 2)])
    assert [r.trip_time for r in rep.preview(df, 3, order_by=["trip_time"]).collect()] == [1, 2, 3]
    assert len(rep.preview(df, 5).collect()) == 5


def test_trip_time_bands(spark):
    df = trips(spark, [trip(trip_time=t) for t in (None, -5, 0, 599, 600, 1199, 1800, 3599, 3600, 90000)])
    bands = [r.band for r in df.select(rep.trip_time_band().alias("band")).collect()]
    assert bands == [None, "<10 min", "<10 min", "<10 min", "10-20 min", "10-20 min", "30-60 min", "30-60 min", "60+ min", "60+ min"]
