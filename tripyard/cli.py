"""Command line: run the landing, cleaning, table and report jobs with ``spark-submit`` or ``python -m tripyard``.

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever the submitter configured.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripyard.jobs import analysis, cleaning, feed, lake, reports
from tripyard.plans.landing import land_monthly_files, land_source_files
from tripyard.plans.tables import load_cleaned_table
from tripyard.plans.yearly import process_year
from tripyard.sources.csv_drop import csv_to_parquet


def _months(text: str) -> list[int]:
    return [int(m) for m in text.split(",") if m.strip()]


def _years(text: str) -> list[int]:
    return [int(y) for y in text.split(",") if y.strip()]


def ready_made_jobs() -> dict:
    """Every job over a tables folder, by name."""
    jobs = {}
    for module in (analysis, cleaning, feed, reports, lake):
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """The argument parser for every subcommand."""
    parser = argparse.ArgumentParser(prog="tripyard", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    land = sub.add_parser("land", help="land the current rows of delivered months into the raw zone")
    land.add_argument("--trips", required=True, help="Parquet path of the trip rows")
    land.add_argument("--deliveries", required=True, help="Parquet path of the delivery manifest")
    land.add_argument("--raw", required=True, help="raw-zone root")
    land.add_argument("--years", type=_years, default=[2022])
    land.add_argument("--months", type=_months, default=list(range(1, 13)))

    files = sub.add_parser("land-files", help="land monthly <prefix>_<yyyy>-<MM>.parquet files into the raw zone")
    files.add_argument("--source", required=True)
    files.add_argument("--raw", required=True)
    files.add_argument("--year", type=int, default=2022)
    files.add_argument("--months", type=_months, default=list(range(1, 13)))
    files.add_argument("--prefix", default="hvtrips")

    process = sub.add_parser("process", help="clean a year of the raw zone into the cleaned dataset")
    process.add_argument("--raw", required=True)
    process.add_argument("--cleaned", required=True)
    process.add_argument("--years", type=_years, default=[2022])
    process.add_argument("--months", type=_months, default=list(range(1, 13)))
    process.add_argument("--max-files", type=int, default=None, help="cap on files per month")

    table = sub.add_parser("load-table", help="replace a catalog table with the cleaned dataset, clustered on trip_month")
    table.add_argument("--cleaned", required=True)
    table.add_argument("--table", default="trips_cleaned")
    table.add_argument("--path", default=None, help="location for an external table")

    csv = sub.add_parser("convert-csv", help="convert headed CSV drop files to typed Parquet")
    csv.add_argument("--drop", required=True)
    csv.add_argument("--out", required=True)
    csv.add_argument("--relative-to", default=None)

    run = sub.add_parser("run", help="run a ready-made job over a tables folder and show or save its result")
    run.add_argument("job", choices=sorted(ready_made_jobs()))
    run.add_argument("tables", help="folder holding <table>.parquet files")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", default=None, help="write the result as Parquet here instead")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one subcommand; returns the process exit code."""
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"tripyard-{args.command}").getOrCreate()
    if args.command == "land":
        trips, manifest = spark.read.parquet(args.trips), spark.read.parquet(args.deliveries)
        print(f"landed {land_monthly_files(trips, manifest, args.raw, args.years, args.months)} rows")
    elif args.command == "land-files":
        rows = land_source_files(spark, args.source, args.raw, args.year, args.months, args.prefix)
        print(f"landed {rows} rows")
    elif args.command == "process":
        rows = process_year(spark, args.raw, args.cleaned, args.years, args.months, max_files=args.max_files)
        print(f"wrote {rows} cleaned rows")
    elif args.command == "load-table":
        load_cleaned_table(spark, args.cleaned, args.table, args.path)
        print(f"loaded table {args.table}")
    elif args.command == "convert-csv":
        result = csv_to_parquet(spark, args.drop, args.out, args.relative_to)
        print(f"converted {result.rows} rows, quarantined {result.quarantined} lines")
    elif args.command == "run":
        df = ready_made_jobs()[args.job](spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
            print(f"wrote {args.job} to {args.out}")
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
