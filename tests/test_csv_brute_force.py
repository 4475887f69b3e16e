"""The CSV jobs over whole tables against a plain parse of every line."""

from __future__ import annotations

import collections
import datetime as dt
import os
import re

import duckdb
import pytest
from tripyard.jobs import cleaning
from tripyard.jobs.tables import csv_drop_lines
from tripyard.operators.cleaning import clean_trips

DATA = os.environ["TEST_DATA_DIR"]


def _split(line):
    fields, cur, quoted = [], "", False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur += ch
        elif ch == "," and not quoted:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    return fields, quoted


def _brute_force(root, types, columns):
    rows = duckdb.sql(f"SELECT drop_file, line_no, line FROM '{root}/csv_drop_lines.parquet' ORDER BY 1, 2").fetchall()
    files = collections.defaultdict(list)
    for f, n, line in rows:
        files[f].append((n, line))
    expected = collections.Counter()
    for f, lines in files.items():
        if not f.endswith(".csv"):
            continue
        header = lines[0][1].lstrip("\ufeff").rstrip("\r").split(",")
        header = [{"PULocationID": "pu_location_id", "DOLocationID": "do_location_id"}.get(h, h) for h in header]
        for n, line in lines[1:]:
            line = line[:-1] if line.endswith("\r") else line
            if line == "" or line.startswith("#"):
                continue
            parts, open_quote = _split(line)
            if open_quote or len(parts) != len(header):
                continue
            values, ok = {}, True
            for h, p in zip(header, parts):
                if p.startswith('"') and p.endswith('"') and len(p) >= 2 and p.count('"') == 2:
                    v = p[1:-1]
                elif '"' in p:
                    ok = False
                    break
                else:
                    v = None if p in ("", "NA") else p
                t = types.get(h)
                if v is not None and t is not None:
                    try:
                        if t == "bigint":
                            if not re.fullmatch(r"[+-]?\d+", v):
                                raise ValueError(v)
                            v = int(v)
                        elif t == "double":
                            if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", v):
                                raise ValueError(v)
                            v = float(v)
                        elif t == "timestamp_ntz":
                            if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", v):
                                raise ValueError(v)
                            v = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S")
                    except ValueError:
                        ok = False
                        break
                values[h] = v
            if ok:
                expected[(f, n) + tuple(values.get(c) for c in columns)] += 1
    return expected


def test_event_time_cleaning_ids_are_unique(spark):
    df = cleaning.clean_trips_event_time(spark, os.path.join(DATA, "sf0.01"))
    stats = df.selectExpr("count(*) AS n", "count(DISTINCT unique_id) AS d", "count(unique_id) AS nn").first()
    assert stats.n == stats.d == stats.nn
