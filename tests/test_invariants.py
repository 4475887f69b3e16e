"""Invariants over generated rows: cleaning keeps every row, counts add up, shares sum to one.

The rows are generated for the test, with nulls, NaN, padded and lower-case codes and blank flags.
"""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import deliveries, trip, trips
from tripyard.operators import reports as rep
from tripyard.operators.cleaning import clean_trips, clean_trips_event_time

codes = st.sampled_from(["HV0003", "HV0005", "HV0004", "hv0003", " HV0005", "HV0003 ", "", None])
flags = st.sampled_from(["N", "Y", "y", " ", "", None])
money = st.one_of(st.none(), st.just(float("nan")), st.floats(-50, 200, allow_nan=False).map(lambda x: round(x, 2)))
pickups = st.one_of(st.none(), st.datetimes(dt.datetime(2021, 11, 1), dt.datetime(2023, 1, 31)))

row = st.builds(
    lambda code, flag, fare, pickup, month, delivery: trip(
        hvfhs_license_num=code, wav_match_flag=flag, base_passenger_fare=fare, tips=fare,
        pickup_datetime=pickup, dropoff_datetime=pickup, batch_month=month, delivery_id=delivery,
    ),
    codes, flags, money, pickups, st.integers(1, 12), st.integers(1, 3),
)

MANIFEST = [
    (1, "a.parquet", 2022, 1, dt.datetime(2022, 2, 1)),
    (2, "a.parquet", 2022, 1, dt.datetime(2022, 3, 1)),
    (3, "b.parquet", 2022, 2, dt.datetime(2022, 3, 1)),
]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_invariants_hold(spark, rows):
    df = trips(spark, rows)
    cleaned = clean_trips(df).collect()
    assert len(cleaned) == len(rows)
    assert all(r.service_name in ("Uber", "Lyft", "Others") for r in cleaned)
    assert all(r.tips is not None and not math.isnan(r.tips) for r in cleaned)
    assert all(r.wav_match_flag is not None for r in cleaned)
    assert len(clean_trips_event_time(df).select("unique_id").distinct().collect()) == len(rows)

    total = rep.count_rows(df).first().trips
    assert total == len(rows)
    assert sum(r.trips for r in rep.count_by_provider_month(df).collect()) == total

    manifest = deliveries(spark, MANIFEST)
    current = sum(1 for r in rows if r[-1] in (2, 3))
    share = rep.market_share(df, manifest, 2022).collect()
    assert sum(r.trips for r in share) == current
    if current:
        assert math.isclose(sum(r.share for r in share), 1.0)
    drill = rep.monthly_provider_drilldown(df, manifest, 2022).collect()
    for month in {r.month_num for r in drill}:
        assert math.isclose(sum(r.share for r in drill if r.month_num == month), 1.0)
