"""The analysts' jobs: cases that the tables may lack, and jobs whose results SQL can't state exactly."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from builders import deliveries, trip, trips, ts
from sql_compare import duck, tables_root
from tripyard.jobs import analysis
from tripyard.jobs.sqltext import CURRENT_ROWS_CTE, provider_sql
from tripyard.operators.demand import forecast_zone_demand
from tripyard.operators.drift import monthly_drift
from tripyard.operators.fare_rates import compare_fare_rates
from tripyard.operators.fleet import peak_trips_in_progress
from tripyard.operators.redeliveries import TRIP_KEY
from tripyard.operators.revisions import report_revisions
from tripyard.operators.trip_ids import assign_stable_trip_ids

UBER, LYFT = "HV0003", "HV0005"


@pytest.fixture
def one_file(spark):
    return deliveries(spark, [(1, "a", 2022, 1, ts("2022-02-01"))])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_deliveries_share_the_ids_of_equal_trips(spark, tables):
    root = tables_root(tables)
    rows = analysis.assign_stable_trip_ids(spark, root).select("delivery_id", "file_name", *TRIP_KEY, "trip_id").collect()
    con = duck(root)
    assert len(rows) == con.sql("SELECT count(*) FROM trip_records WHERE delivery_id IN (SELECT delivery_id FROM file_deliveries)").fetchall()[0][0]
    trip_of, ids = {}, defaultdict(set)
    for r in rows:
        assert r.trip_id not in ids[r.delivery_id]
        ids[r.delivery_id].add(r.trip_id)
        assert trip_of.setdefault(r.trip_id, r[1:-1]) == r[1:-1]
    for one, other, shared in con.sql(analysis.SHARED_TRIP_IDS_SQL).fetchall():
        assert len(ids[one] & ids[other]) == shared


def test_ids_of_repeats_are_numbered_alike_in_every_run(spark):
    same = dict(hvfhs_license_num=UBER, pickup_datetime=ts("2022-01-05 10:00:00.000001"))
    first = [trip(**same, tips=float(i % 700)) for i in range(2000)] + [trip(), trip()]
    later = [trip(**same, tips=1.0, delivery_id=2)] * 3 + [trip(delivery_id=2)]
    close = [trip(**(same | {"pickup_datetime": ts("2022-01-05 10:00:00.000002")}))]
    files = deliveries(spark, [(1, "a", 2022, 1, ts("2022-02-01")), (2, "a", 2022, 1, ts("2022-03-01"))])

    def ids(rows, columns=("delivery_id", "tips", "trip_id")):
        return Counter(tuple(r) for r in assign_stable_trip_ids(trips(spark, rows), files).select(*columns).collect())

    found = ids(first + later + close)
    assert found == ids((first + later + close)[::-1])
    by_delivery = [{i for d, _, i in found if d == n} for n in (1, 2)]
    assert len(by_delivery[0]) == 2003 and len(by_delivery[1]) == 4 and by_delivery[1] < by_delivery[0]
    assert ids(first) == Counter({k: n for k, n in ids(first + later).items() if k[0] == 1})
    assert not ids([])


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_fare_rates_have_the_least_squared_error(spark, tables):
    root = tables_root(tables)
    groups = defaultdict(list)
    for year, name, *x in duck(root).sql(
        f"WITH {CURRENT_ROWS_CTE} SELECT batch_year, {provider_sql()}, trip_miles, trip_time / 60, base_passenger_fare FROM current_rows"
        " WHERE base_passenger_fare > 0 AND base_passenger_fare <= 1000 AND trip_miles BETWEEN 0 AND 100 AND NOT isnan(trip_miles)"
        " AND trip_time BETWEEN 1 AND 86400"
    ).fetchall():
        groups[year, name].append(x)
    found = {(r.batch_year, r.service_name): r for r in analysis.compare_fare_rates(spark, root).collect()}
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        miles, minutes, fares = np.array(rows, float).T
        best, _, rank, _ = np.linalg.lstsq(np.stack([np.ones(len(rows)), miles, minutes], axis=1), fares)
        assert found[key].trips == len(rows)
        assert found[key][3:] == (pytest.approx(tuple(best), rel=1e-6) if rank == 3 else (None, None, None))


def test_fare_rates_are_null_where_trips_cannot_tell_them_apart(spark, one_file):
    def rates(points):
        rows = [trip(hvfhs_license_num=UBER, trip_miles=m, trip_time=t, base_passenger_fare=f) for m, t, f in points]
        return [tuple(r)[2:] for r in compare_fare_rates(trips(spark, rows), one_file).collect()]

    line = [(1.1, 60, 5.0), (2.2, 120, 7.0), (3.3, 180, 9.5)]
    assert rates(line[:2]) == [(2, None, None, None)]
    assert rates(line) == [(3, None, None, None)]
    assert rates([(1.0, 60, 5.0), (1.0, 120, 6.0), (1.0, 180, 7.0)]) == [(3, None, None, None)]
    assert rates(line[:2] + [(5.0, 60, 9.0)])[0][1] is not None
    assert rates([(float("nan"), 60, 5.0), (1.0, 60, -5.0), (None, 60, 5.0)]) == []


def test_forecast_beats_the_counts_of_four_weeks_before(spark):
    root = tables_root("sf0.01")
    rows = analysis.forecast_zone_demand(spark, root).collect()
    known = {(z, h): (a, e) for z, h, a, e in duck(root).sql(analysis.ZONE_HOURS_SQL).fetchall()}
    assert {(r.pu_location_id, r.hour_start): r.actual for r in rows} == {k: a for k, (a, _) in known.items()}
    assert len(rows) == len(known) and all(0 <= r.forecast < float("inf") for r in rows)
    assert sum((r.forecast - r.actual) ** 2 for r in rows) <= 0.9 * sum((e - a) ** 2 for a, e in known.values())


def test_forecast_ignores_what_comes_later_and_keeps_quiet_zones(spark, one_file):
    start = dt.datetime(2022, 1, 20, 6)
    old = [trip(pu_location_id=1, pickup_datetime=ts("2019-05-01")), trip(pu_location_id=2, pickup_datetime=ts("2022-01-20 05:59:59"))]
    new = [trip(pu_location_id=2, pickup_datetime=ts("2022-01-20 06:00:00"))] * 9 + [trip(pu_location_id=3, pickup_datetime=ts("2022-01-21"))]

    def found(rows):
        return {(r.pu_location_id, r.hour_start): r for r in forecast_zone_demand(trips(spark, rows), one_file, start).collect()}

    before, after = found(old), found(old + new)
    assert {z for z, _ in after} == {1, 2} and len(after) == 2 * 672
    assert {k: r.forecast for k, r in before.items()} == {k: r.forecast for k, r in after.items()}
    assert after[2, start].actual == 9 and after[2, start + dt.timedelta(hours=167)].forecast > 0
    assert not found([])
    with pytest.raises(ValueError):
        forecast_zone_demand(trips(spark, old), one_file, start.replace(minute=5))


def test_peaks_at_midnight_and_over_several_days(spark, one_file):
    times = [("01-01 23:00", "01-03 01:00"), ("01-01 23:30", "01-02 00:00"), ("01-02 00:00", "01-02 00:10"), ("01-02 08:00", "01-02 09:00"),
             ("01-03 05:00", "01-03 05:00"), ("01-05 05:00", "01-05 06:00"), ("01-06 05:00", None)]
    rows = [trip(hvfhs_license_num=LYFT, pickup_datetime=ts(f"2022-{p}"), dropoff_datetime=d and ts(f"2022-{d}")) for p, d in times]
    found = {tuple(r) for r in peak_trips_in_progress(trips(spark, rows), one_file).collect()}
    assert found == {
        ("Lyft", dt.date(2022, 1, 1), 2, ts("2022-01-01 23:30")),
        ("Lyft", dt.date(2022, 1, 2), 2, ts("2022-01-02 00:00")),
        ("Lyft", dt.date(2022, 1, 5), 1, ts("2022-01-05 05:00")),
    }


def test_drift_orders_null_above_nan_above_numbers(spark):
    values = {1: [1.0, 2.0, float("nan"), None], 3: [1.0, float("nan"), float("nan"), None], 4: [None] * 2}
    rows = [trip(batch_month=m, tips=v, wav_match_flag="N" if m == 1 else "n") for m, column in values.items() for v in column]
    files = deliveries(spark, [(1, "a", 2022, 1, ts("2022-02-01"))])
    found = {(r.batch_month, r.column_name): r.distance for r in monthly_drift(trips(spark, rows), files).collect()}
    assert found[3, "tips"] == 0.25 and found[4, "tips"] == 0.75
    assert found[3, "wav_match_flag"] == 1 and found[4, "wav_match_flag"] == 0
    assert {m for m, _ in found} == {3, 4} and found[3, "tolls"] == 0


def test_revisions_at_one_moment_count_once(spark):
    at = ts("2022-02-01")
    files = deliveries(spark, [(1, "a", 2022, 1, at), (2, "a", 2022, 1, at), (3, "b", 2022, 1, ts("2022-02-02")),
                               (4, "a", 2022, 1, ts("2022-02-03")), (5, "b", 2022, 1, ts("2022-02-04"))])
    counts = {1: 5, 2: 3, 3: 1, 4: 3, 9: 7}
    rows = [trip(delivery_id=d, hvfhs_license_num=UBER) for d, n in counts.items() for _ in range(n)]
    found = [tuple(r)[3:] for r in report_revisions(trips(spark, rows), files).orderBy("revised_at").collect()]
    assert found == [(at, 3, 3), (ts("2022-02-02"), 4, 1), (ts("2022-02-04"), 3, -1)]
