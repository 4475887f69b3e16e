"""Streaming jobs: corrections arriving out of order, and a stop and restart between arrivals."""

from __future__ import annotations

import collections

from builders import deliveries, trip, trips, ts
from tripyard.functions.labels import provider_name
from tripyard.streaming import trips as streams


def _manifest(spark):
    return deliveries(
        spark,
        [
            (1, "f.parquet", 2022, 1, ts("2022-02-01 00:00:00")),
            (2, "f.parquet", 2022, 1, ts("2022-03-01 00:00:00")),
            (3, "g.parquet", 2022, 2, ts("2022-03-02 00:00:00")),
        ],
    )


def _arrivals(spark):
    later = [trip(delivery_id=2, hvfhs_license_num="HV0003", trip_time=t, pickup_datetime=ts("2021-12-31 23:00:00")) for t in (1, 1, 2)]
    other = [trip(delivery_id=3, batch_month=2, hvfhs_license_num="HV0005", trip_time=9, pickup_datetime=ts("2022-02-03 08:00:00"))]
    earlier = [trip(delivery_id=1, hvfhs_license_num="HV0003", trip_time=t, pickup_datetime=ts("2022-01-05 10:00:00")) for t in (7, 8)]
    return [trips(spark, later + other), trips(spark, earlier)]


def _run(spark, scratch_dir, start):
    landing, out, checkpoint = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    for wave in _arrivals(spark):
        wave.coalesce(1).write.mode("append").parquet(landing)
        start(streams.read_trip_stream(spark, landing, files_per_batch=1), out, checkpoint).awaitTermination()
    start(streams.read_trip_stream(spark, landing), out, checkpoint).awaitTermination()
    return out


def test_clean_stream_keeps_latest_delivery_across_restart(spark, scratch_dir):
    manifest = _manifest(spark)
    out = _run(spark, scratch_dir, lambda s, o, c: streams.start_clean_trips(s, manifest, o, c, available_now=True))
    table = streams.read_clean_trips(spark, out, manifest)
    got = collections.Counter((r.delivery_id, r.trip_time, r.trip_month) for r in table.collect())
    assert got == {(2, 1, "January"): 2, (2, 2, "January"): 1, (3, 9, "February"): 1}
    assert "pickup_datetime" not in table.columns and table.columns[-1] == "trip_month"


def test_provider_month_counts_withdraw_superseded_deliveries(spark, scratch_dir):
    manifest = _manifest(spark)
    out = _run(spark, scratch_dir, lambda s, o, c: streams.start_provider_month_counts(s, o, c, available_now=True))
    got = {(r.batch_month, r.trip_month, r.service_name): r.trips for r in streams.read_provider_month_counts(spark, out, manifest).collect()}
    assert got == {(1, "January", "Uber"): 3, (2, "February", "Lyft"): 1}


def test_pickup_day_counts_put_late_trips_on_their_day(spark, scratch_dir):
    manifest = _manifest(spark)
    out = _run(spark, scratch_dir, lambda s, o, c: streams.start_pickup_day_counts(s, o, c, available_now=True))
    got = {(r.pickup_date.isoformat(), r.service_name): r.trips for r in streams.read_pickup_day_counts(spark, out, manifest).collect()}
    assert got == {("2021-12-31", "Uber"): 3, ("2022-02-03", "Lyft"): 1}


def test_replayed_batch_counts_once_and_touches_no_other(spark, scratch_dir):
    manifest, out = _manifest(spark), f"{scratch_dir}/counts"
    keys = ["batch_year", "batch_month", provider_name().alias("service_name")]
    first, second = _arrivals(spark)
    streams.add_batch_counts(first, 0, keys, out)
    before = spark.read.parquet(f"{out}/batch_id=0").inputFiles()
    for _ in range(2):
        streams.add_batch_counts(first.union(second), 1, keys, out)
    got = {(r.batch_month, r.service_name): r.trips for r in streams.read_provider_month_counts(spark, out, manifest).collect()}
    assert got == {(1, "Uber"): 6, (2, "Lyft"): 2}
    assert spark.read.parquet(f"{out}/batch_id=0").inputFiles() == before
