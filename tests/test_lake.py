"""Landing, yearly cleaning, month overwrites, table loads and layouts, on small made-up rows."""

from __future__ import annotations

import collections
import glob
import os

import pytest
from pyspark.sql import functions as F

from builders import deliveries, trip, trips, ts
from tripyard.operators.cleaning import clean_trips, clean_trips_event_time
from tripyard.operators.partitioning import spread_rows
from tripyard.plans.landing import land_monthly_files
from tripyard.plans.reconcile import reconcile_cleaned_counts
from tripyard.plans.tables import load_cleaned_table
from tripyard.plans.yearly import process_year, read_cleaned, read_cleaned_month, rerun_month
from tripyard.sinks import datasets
from tripyard.sources.parquet import MissingMonthsError, scan_month_folders


def _year(spark, months=range(1, 13), year=2022, extra=()):
    rows, manifest = [], []
    for m in months:
        d = year * 100 + m
        manifest.append((d, f"t_{year}-{m:02d}.parquet", year, m, ts(f"{year}-{m:02d}-20 00:00:00")))
        for i in range(m):
            rows.append(trip(hvfhs_license_num="HV0003" if i % 2 else "HV0005", batch_year=year, batch_month=m,
                             delivery_id=d, trip_time=i, pickup_datetime=ts(f"{year}-{m:02d}-01 10:00:00")))
    rows.extend(extra)
    return rows, manifest


def _counts(df, *cols):
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


def test_landing_checks_months_first_and_is_repeatable(spark, scratch_dir):
    rows, manifest = _year(spark, months=range(1, 12))
    raw = f"{scratch_dir}/raw"
    with pytest.raises(MissingMonthsError, match="December"):
        land_monthly_files(trips(spark, rows), deliveries(spark, manifest), raw, 2022)
    assert not os.path.exists(raw)
    landed = land_monthly_files(trips(spark, rows), deliveries(spark, manifest), raw, 2022, months=range(1, 12))
    assert landed == sum(range(1, 12))
    first = _counts(spark.read.parquet(raw), "batch_month", "trip_time")
    land_monthly_files(trips(spark, rows), deliveries(spark, manifest), raw, 2022, months=range(1, 12))
    assert _counts(spark.read.parquet(raw), "batch_month", "trip_time") == first


def test_redelivery_replaces_only_its_month(spark, scratch_dir):
    rows, manifest = _year(spark)
    raw = f"{scratch_dir}/raw"
    land_monthly_files(trips(spark, rows), deliveries(spark, manifest), raw, 2022)
    fixed = [trip(batch_month=3, delivery_id=9, trip_time=99)]
    manifest2 = manifest + [(9, "t_2022-03.parquet", 2022, 3, ts("2022-05-01 00:00:00"))]
    land_monthly_files(trips(spark, rows + fixed), deliveries(spark, manifest2), raw, 2022, months=[3])
    got = spark.read.parquet(raw)
    assert _counts(got.where("batch_month = 3"), "trip_time") == {(99,): 1}
    assert got.where("batch_month <> 3").count() == sum(range(1, 13)) - 3


def test_process_year_fails_before_writing_and_counts_rows(spark, scratch_dir):
    rows, manifest = _year(spark, months=range(1, 12))
    raw, cleaned = f"{scratch_dir}/raw", f"{scratch_dir}/cleaned"
    land_monthly_files(trips(spark, rows), deliveries(spark, manifest), raw, 2022, months=range(1, 12))
    with pytest.raises(MissingMonthsError, match="dec"):
        process_year(spark, raw, cleaned, 2022)
    assert not os.path.exists(cleaned)
    written = process_year(spark, raw, cleaned, 2022, months=range(1, 12))
    out = read_cleaned(spark, cleaned, 2022)
    assert written == out.count() == sum(range(1, 12))
    assert _counts(out, "batch_month", "trip_month")[(3, "March")] == 3


def test_process_year_leaves_other_years_alone(spark, scratch_dir):
    rows21, man21 = _year(spark, year=2021)
    rows22, man22 = _year(spark, year=2022)
    raw, cleaned = f"{scratch_dir}/raw", f"{scratch_dir}/cleaned"
    all_rows, all_man = trips(spark, rows21 + rows22), deliveries(spark, man21 + man22)
    for y in (2021, 2022):
        land_monthly_files(all_rows, all_man, raw, y)
        process_year(spark, raw, cleaned, y)
    before = _counts(read_cleaned(spark, cleaned, 2021), "batch_month", "trip_time")
    process_year(spark, raw, cleaned, 2022)
    assert _counts(read_cleaned(spark, cleaned, 2021), "batch_month", "trip_time") == before
    report = {(r.batch_year, r.batch_month): r.matched for r in reconcile_cleaned_counts(spark, raw, cleaned, [2021, 2022]).collect()}
    assert len(report) == 24 and all(report.values())


def test_month_overwrite_replaces_and_clears(spark, scratch_dir):
    rows, _ = _year(spark)
    cleaned = f"{scratch_dir}/cleaned"
    datasets.write_months(clean_trips(trips(spark, rows)), cleaned)
    rerun_month(trips(spark, [trip(batch_month=4, trip_time=42)]), cleaned, 2022, 4)
    out = read_cleaned(spark, cleaned)
    assert _counts(out.where("batch_month = 4"), "trip_time") == {(42,): 1}
    assert out.where("batch_month = 5").count() == 5
    rerun_month(trips(spark, [trip(batch_month=1)]), cleaned, 2022, 4)
    assert read_cleaned(spark, cleaned).where("batch_month = 4").count() == 0
    assert read_cleaned(spark, cleaned).count() == sum(range(1, 13)) - 4


def test_read_cleaned_month_lists_only_its_folder(spark, scratch_dir):
    rows, _ = _year(spark)
    cleaned = f"{scratch_dir}/cleaned"
    datasets.write_months(clean_trips(trips(spark, rows)), cleaned)
    one = read_cleaned_month(spark, cleaned, 2022, 6)
    assert one.count() == 6
    assert all("batch_month=6/" in f for f in one.inputFiles())


def test_write_partitioned_replaces_whole_dataset(spark, scratch_dir):
    out = f"{scratch_dir}/by_month"
    first = trips(spark, [trip(pickup_datetime=ts("2022-07-01 00:00:00")), trip()])
    datasets.write_partitioned(clean_trips_event_time(first, with_row_id=False), out)
    assert {r.trip_month for r in spark.read.parquet(out).collect()} == {"July", None}
    second = trips(spark, [trip(pickup_datetime=ts("2022-08-01 00:00:00"))])
    datasets.write_partitioned(clean_trips_event_time(second, with_row_id=False), out)
    assert [r.trip_month for r in spark.read.parquet(out).collect()] == ["August"]
    assert spark.read.parquet(f"{out}/trip_month=July").count() == 0


def test_write_table_save_modes(spark, scratch_dir):
    df = clean_trips(trips(spark, [trip(trip_time=1), trip(trip_time=1)]))
    name = "trips_modes_case"
    datasets.write_table(df, name, path=f"{scratch_dir}/t")
    assert spark.table(name).count() == 2
    with pytest.raises(Exception):
        datasets.write_table(df, name, path=f"{scratch_dir}/t")
    assert spark.table(name).count() == 2
    datasets.write_table(df, name, mode="append", path=f"{scratch_dir}/t")
    assert spark.table(name).count() == 4
    datasets.write_table(df.limit(1), name, mode="ignore", path=f"{scratch_dir}/t")
    assert spark.table(name).count() == 4
    datasets.write_table(df.limit(1), name, mode="overwrite", path=f"{scratch_dir}/t")
    assert spark.table(name).count() == 1
    with pytest.raises(ValueError):
        datasets.write_table(df, name, mode="upsert")


def test_clustered_table_files_hold_one_label_each(spark, scratch_dir):
    rows, _ = _year(spark)
    cleaned = f"{scratch_dir}/cleaned"
    datasets.write_months(clean_trips(trips(spark, rows)).repartition(5), cleaned)
    table = load_cleaned_table(spark, cleaned, "clustered_case", f"{scratch_dir}/tables/clustered_case")
    assert table.count() == sum(range(1, 13))
    per_file = collections.defaultdict(set)
    for r in table.select("trip_month", F.input_file_name().alias("f")).collect():
        per_file[r.f].add(r.trip_month)
    assert all(len(v) == 1 for v in per_file.values())
    assert len(per_file) == 12
    again = load_cleaned_table(spark, cleaned, "clustered_case", f"{scratch_dir}/tables/clustered_case")
    assert again.count() == sum(range(1, 13))
    march = spark.table("clustered_case").where("trip_month = 'March'")
    assert all("trip_month=March" in f for f in march.inputFiles())


def test_file_cap_per_month(spark, scratch_dir):
    rows = [trip(batch_month=1 + i % 2, trip_time=i) for i in range(400)]
    out = f"{scratch_dir}/capped"
    datasets.write_months(clean_trips(trips(spark, rows)).repartition(16), out, max_files=3)
    for m in (1, 2):
        files = glob.glob(f"{out}/batch_year=2022/batch_month={m}/*.parquet")
        assert 1 <= len(files) <= 3
    assert spark.read.parquet(out).count() == 400


def test_spread_rows_evenly(spark):
    df = trips(spark, [trip(trip_time=i) for i in range(900)])
    sources = df.rdd.getNumPartitions()
    spread = spread_rows(df, 18)
    sizes = spread.rdd.glom().map(len).collect()
    # Each source partition deals its rows round-robin from its own start, so
    # partition sizes differ by at most one row per source partition.
    assert len(sizes) == 18 and sum(sizes) == 900 and max(sizes) - min(sizes) <= sources
    assert sorted(r.trip_time for r in spread.collect()) == list(range(900))


def test_month_folder_scan_names_missing_months(spark, scratch_dir):
    root = f"{scratch_dir}/lake"
    base = trips(spark, [trip(trip_time=1)]).drop("batch_year", "batch_month", "delivery_id")
    for key in ("jan", "feb", "mar"):
        base.write.parquet(f"{root}/2022/raw/{key}")
    with pytest.raises(MissingMonthsError) as err:
        scan_month_folders(spark, root, 2022)
    assert err.value.months == list(range(4, 13))
    got = scan_month_folders(spark, root, 2022, months=[1, 2, 3])
    assert sorted(r.batch_month for r in got.collect()) == [1, 2, 3]
    assert got.columns[-2:] == ["batch_year", "batch_month"]


def test_several_years_land_and_clean_in_one_job_each(spark, scratch_dir):
    rows21, man21 = _year(spark, year=2021, months=range(1, 12))
    rows22, man22 = _year(spark, year=2022)
    all_rows, all_man = trips(spark, rows21 + rows22), deliveries(spark, man21 + man22)
    raw, cleaned = f"{scratch_dir}/raw", f"{scratch_dir}/cleaned"
    with pytest.raises(MissingMonthsError) as err:
        land_monthly_files(all_rows, all_man, raw, [2021, 2022])
    assert err.value.missing == {2021: [12]}
    assert not os.path.exists(raw)
    landed = land_monthly_files(all_rows, all_man, raw, [2021, 2022], months=range(1, 12))
    assert landed == 2 * sum(range(1, 12))
    written = process_year(spark, raw, cleaned, [2021, 2022], months=range(1, 12))
    assert written == landed == read_cleaned(spark, cleaned).count()


def test_source_files_land_by_their_names(spark, scratch_dir):
    from tripyard.plans.landing import land_source_files
    from tripyard.sources.parquet import source_file

    drop, raw = f"{scratch_dir}/drop", f"{scratch_dir}/raw"
    for m in (1, 2, 3):
        month = trips(spark, [trip(trip_time=m * 10 + i) for i in range(m)]).drop("batch_year", "batch_month")
        if m == 2:
            month = month.withColumn("trip_time", F.col("trip_time").cast("double"))
        month.write.parquet(source_file(drop, "hvtrips", 2022, m))
    with pytest.raises(MissingMonthsError) as err:
        land_source_files(spark, drop, raw, 2022, months=[1, 2, 3, 4])
    assert err.value.months == [4] and not os.path.exists(raw)
    assert land_source_files(spark, drop, raw, 2022, months=[1, 2, 3]) == 6
    got = _counts(spark.read.parquet(raw), "batch_month", "trip_time")
    assert got == {(1, 10): 1, (2, 20): 1, (2, 21): 1, (3, 30): 1, (3, 31): 1, (3, 32): 1}


def test_restart_after_stop_ignores_partial_output(spark, scratch_dir):
    rows, manifest = _year(spark)
    raw, cleaned = f"{scratch_dir}/raw", f"{scratch_dir}/cleaned"
    land_monthly_files(trips(spark, rows), deliveries(spark, manifest), raw, 2022)
    process_year(spark, raw, cleaned, 2022, months=range(1, 7))
    # Leftovers of a writer that stopped mid-write: an uncommitted staging folder and task output.
    partial = clean_trips(trips(spark, [trip(batch_month=7, trip_time=-1)] * 3)).drop("batch_year", "batch_month")
    partial.write.parquet(f"{cleaned}/.spark-staging-stopped/batch_year=2022/batch_month=7")
    partial.write.parquet(f"{cleaned}/_temporary/0/batch_year=2022/batch_month=8")
    assert read_cleaned(spark, cleaned, 2022).count() == sum(range(1, 7))
    written = process_year(spark, raw, cleaned, 2022)
    again = process_year(spark, raw, cleaned, 2022)
    out = read_cleaned(spark, cleaned, 2022)
    assert written == again == out.count() == sum(range(1, 13))
    assert out.where("trip_time = -1").count() == 0


def test_month_folders_with_drifted_schema_clean_alike(spark, scratch_dir):
    root = f"{scratch_dir}/lake"
    base = trips(spark, [trip(airport_fee=2.5, wav_match_flag="Y", trip_time=1)]).drop("batch_year", "batch_month", "delivery_id")
    base.write.parquet(f"{root}/2022/raw/jan")
    drifted = (
        trips(spark, [trip(airport_fee=None, trip_time=2)])
        .drop("batch_year", "batch_month", "delivery_id")
        .withColumn("airport_fee", F.lit(3).cast("int"))
        .withColumn("wav_match_flag", F.lit(None).cast("int"))
        .withColumn("note", F.lit("extra"))
    )
    drifted.write.parquet(f"{root}/2022/raw/feb")
    frame = scan_month_folders(spark, root, 2022, months=[1, 2])
    types = dict(frame.dtypes)
    assert types["airport_fee"] == "double" and types["wav_match_flag"] == "string" and types["note"] == "string"
    cleaned = {r.batch_month: r for r in clean_trips(frame).collect()}
    assert cleaned[1].airport_fee == 2.5 and cleaned[1].wav_match_flag == "Y" and cleaned[1].note is None
    assert cleaned[2].airport_fee == 3.0 and cleaned[2].wav_match_flag == "N" and cleaned[2].note == "extra"
    assert [cleaned[m].trip_month for m in (1, 2)] == ["January", "February"]
