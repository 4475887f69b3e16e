"""Cleaning steps on edge rows: exact provider codes, both month labels, fills and column order."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from builders import NAMES, trip, trips, ts
from tripyard.operators import cleaning
from tripyard.operators.layouts import union_layouts
from tripyard.schema import CLEANED_COLUMNS, MissingColumnsError, conform_trip_schema


@pytest.fixture
def edge(spark):
    nan = float("nan")
    return trips(
        spark,
        [
            trip(hvfhs_license_num="HV0003", pickup_datetime=ts("2022-01-15 08:00:00"),
                 dropoff_datetime=ts("2022-01-15 08:20:00"), tips=3.5, trip_time=1200, wav_match_flag="Y"),
            trip(hvfhs_license_num="HV0005", pickup_datetime=ts("2022-01-31 23:50:00"),
                 dropoff_datetime=ts("2022-02-01 00:10:00"), tips=None, wav_match_flag=None),
            trip(hvfhs_license_num="HV0004", pickup_datetime=ts("2022-02-01 00:05:00"),
                 dropoff_datetime=ts("2022-02-01 00:15:00"), tips=nan, trip_miles=nan, wav_match_flag=" "),
            trip(hvfhs_license_num=None, tips=-1.0, wav_match_flag="", batch_month=2),
            trip(hvfhs_license_num="hv0003", pickup_datetime=ts("2022-03-13 02:30:00"),
                 dropoff_datetime=ts("2022-03-12 23:00:00"), tips=0.0, wav_match_flag="N", batch_month=3),
            trip(hvfhs_license_num=" HV0005", batch_month=13),
            trip(hvfhs_license_num="HV0003 ", batch_month=0, sales_tax=None, shared_match_flag="y"),
        ],
    )


def test_clean_trips_edge_rows(edge):
    rows = cleaning.clean_trips(edge).collect()
    assert [r.service_name for r in rows] == ["Uber", "Lyft", "Others", "Others", "Others", "Others", "Others"]
    assert [r.trip_month for r in rows] == ["January", "January", "January", "February", "March", None, None]
    assert [r.pickup_date for r in rows][:5] == [
        dt.date(2022, 1, 15), dt.date(2022, 1, 31), dt.date(2022, 2, 1), None, dt.date(2022, 3, 13)
    ]
    assert rows[1].dropoff_date == dt.date(2022, 2, 1)
    assert rows[4].dropoff_date == dt.date(2022, 3, 12)
    assert [r.tips for r in rows][:5] == [3.5, 0.0, 0.0, -1.0, 0.0]
    assert rows[2].trip_miles == 0.0 and rows[0].trip_time == 1200 and rows[1].trip_time == 0
    assert [r.wav_match_flag for r in rows][:5] == ["Y", "N", " ", "", "N"]
    assert rows[6].shared_match_flag == "y"
    assert rows[6].sales_tax is None, "columns outside the fill lists keep their nulls"


def test_event_month_comes_from_pickup(edge):
    rows = cleaning.clean_trips_event_time(edge).collect()
    assert [r.trip_month for r in rows][:5] == ["January", "January", "February", None, "March"]
    assert len({r.unique_id for r in rows}) == len(rows)


def test_cleaned_column_order(edge):
    assert cleaning.clean_trips(edge).columns == CLEANED_COLUMNS
    assert cleaning.clean_trips_event_time(edge).columns == CLEANED_COLUMNS + ["unique_id"]


def test_cleaning_keeps_every_row_and_types(spark, edge):
    doubled = edge.unionByName(edge)
    out = cleaning.clean_trips(doubled)
    assert out.count() == 14
    types = dict(out.dtypes)
    assert types["trip_time"] == "bigint" and types["tips"] == "double" and types["pickup_date"] == "date"


def test_cleaning_plan_has_no_shuffle_or_python(edge):
    plan = cleaning.clean_trips(edge)._jdf.queryExecution().executedPlan().toString()
    for node in ("Exchange", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan


def test_fill_numeric_keeps_nan_outside_measures(spark):
    df = trips(spark, [trip(sales_tax=float("nan"), trip_miles=float("nan"))])
    row = cleaning.fill_numeric(df).first()
    assert math.isnan(row.sales_tax) and row.trip_miles == 0.0


def test_row_ids_distinct_between_repeated_rows(spark):
    df = trips(spark, [trip(hvfhs_license_num="HV0003")] * 50).repartition(7)
    ids = [r.unique_id for r in cleaning.add_row_id(df).collect()]
    assert len(ids) == 50 and len(set(ids)) == 50 and all(i is not None for i in ids)


def test_conform_names_every_missing_column(spark):
    df = trips(spark, [trip()]).drop("tips", "wav_match_flag", "pickup_datetime")
    with pytest.raises(MissingColumnsError) as err:
        conform_trip_schema(df)
    assert err.value.missing == ["pickup_datetime", "tips", "wav_match_flag"]


def test_conform_casts_required_and_keeps_extras(spark):
    df = trips(spark, [trip(trip_time=61)]).withColumn("trip_time", F.col("trip_time").cast("double"))
    df = df.withColumn("airport_fee", F.lit(None).cast("int")).withColumn("sr_flag", F.lit(1))
    out = conform_trip_schema(df)
    assert out.columns == df.columns
    types = dict(out.dtypes)
    assert types["trip_time"] == "bigint" and types["airport_fee"] == "double" and types["sr_flag"] == "int"
    assert out.first().trip_time == 61


def test_union_layouts_widen_to_current_types(spark):
    current = trips(spark, [trip(trip_time=5)])
    early = (
        trips(spark, [trip(trip_time=7, batch_year=2020, batch_month=7)])
        .drop("on_scene_datetime", "originating_base_num")
        .withColumn("trip_time", F.col("trip_time").cast("double"))
        .withColumn("pu_location_id", F.col("pu_location_id").cast("int"))
        .withColumn("wav_match_flag", F.lit(None).cast("int"))
        .withColumn("sr_flag", F.lit(1))
    )
    out = union_layouts(current, early)
    assert out.columns == NAMES + ["sr_flag"]
    types = dict(out.dtypes)
    assert types["trip_time"] == "bigint" and types["pu_location_id"] == "bigint" and types["wav_match_flag"] == "string"
    rows = sorted(out.collect(), key=lambda r: r.trip_time)
    assert [(r.trip_time, r.sr_flag) for r in rows] == [(5, None), (7, 1)]


def test_unrepresentable_durations_become_missing(spark):
    df = trips(spark, [trip(trip_time=61), trip(trip_time=None)]).withColumn("trip_time", F.col("trip_time").cast("double"))
    df = df.union(df.limit(1).withColumn("trip_time", F.lit(float("nan"))))
    conformed = sorted((r.trip_time is None, r.trip_time) for r in conform_trip_schema(df).collect())
    assert conformed == [(False, 61), (True, None), (True, None)]
    assert sorted(r.trip_time for r in cleaning.clean_trips(conform_trip_schema(df)).collect()) == [0, 0, 61]
