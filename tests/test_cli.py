"""The command line drives the same jobs as the library."""

from __future__ import annotations

import os

import pytest

from builders import trip, trips
from sql_compare import tables_root
from tripyard.cli import build_parser, main, ready_made_jobs
from tripyard.sources.parquet import source_file


def test_parser_reads_lists():
    args = build_parser().parse_args(["process", "--raw", "r", "--cleaned", "c", "--years", "2021,2022", "--months", "1,2"])
    assert args.years == [2021, 2022] and args.months == [1, 2] and args.max_files is None


def test_every_ready_made_job_is_offered():
    jobs = ready_made_jobs()
    assert {"market_share", "clean_trips", "process_year", "load_clustered_table"} <= set(jobs)
    assert not any(name.startswith("_") for name in jobs)


def test_land_process_and_report(spark, scratch_dir, capsys):
    root = tables_root("sf0.001")
    raw, cleaned = f"{scratch_dir}/raw", f"{scratch_dir}/cleaned"
    main(["land", "--trips", f"{root}/trip_records.parquet", "--deliveries", f"{root}/file_deliveries.parquet",
          "--raw", raw], spark)
    main(["process", "--raw", raw, "--cleaned", cleaned], spark)
    landed = spark.read.parquet(raw).count()
    assert spark.read.parquet(cleaned).count() == landed
    main(["run", "market_share", root, "--out", f"{scratch_dir}/share"], spark)
    shares = spark.read.parquet(f"{scratch_dir}/share").collect()
    assert sum(r.trips for r in shares) == landed
    out = capsys.readouterr().out
    assert f"landed {landed} rows" in out and f"wrote {landed} cleaned rows" in out


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["run", "no_such_job", "somewhere"])


def test_file_landing_csv_and_table_commands(spark, scratch_dir, capsys):
    drop = f"{scratch_dir}/drop"
    for m in range(1, 13):
        trips(spark, [trip(trip_time=m)]).drop("batch_year", "batch_month").write.parquet(source_file(drop, "hvtrips", 2022, m))
    raw, cleaned = f"{scratch_dir}/raw", f"{scratch_dir}/cleaned"
    main(["land-files", "--source", drop, "--raw", raw], spark)
    main(["process", "--raw", raw, "--cleaned", cleaned, "--max-files", "2"], spark)
    main(["load-table", "--cleaned", cleaned, "--table", "cli_case", "--path", f"{scratch_dir}/tables/cli_case"], spark)
    assert spark.table("cli_case").count() == 12

    csv_root = f"{scratch_dir}/csv"
    os.makedirs(f"{csv_root}/drop", exist_ok=True)
    with open(f"{csv_root}/drop/a.csv", "w", encoding="utf-8") as f:
        f.write("hvfhs_license_num,trip_time\nHV0003,5\n#junk\n")
    main(["convert-csv", "--drop", f"{csv_root}/drop", "--out", f"{csv_root}/out", "--relative-to", csv_root], spark)
    out = capsys.readouterr().out
    assert "landed 12 rows" in out and "loaded table cli_case" in out
    assert "converted 1 rows, quarantined 1 lines" in out
