"""Jobs whose output is not fully fixed: everything but the ids must match SQL, and ids must be unique."""

from __future__ import annotations

import pytest

from sql_compare import duck, rows_of, sql_rows, tables_root
from tripyard.jobs import cleaning, lake, reports
from tripyard.jobs.sqltext import CURRENT_ROWS_CTE, cleaned_select_sql

EVENT_TIME_SQL = f"SELECT\n  {cleaned_select_sql(month_from='month(pickup_datetime)')}\nFROM trip_records"
EVENT_TIME_CURRENT_SQL = f"WITH {CURRENT_ROWS_CTE}\nSELECT\n  {cleaned_select_sql(month_from='month(pickup_datetime)')}\nFROM current_rows"
ROW_ID_SQL = "SELECT * FROM trip_records"


def _check_ids(df):
    stats = df.selectExpr("count(*) AS n", "count(unique_id) AS nn", "count(DISTINCT unique_id) AS d").first()
    assert stats.n == stats.nn == stats.d
    assert dict(df.dtypes)["unique_id"] == "bigint"


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (cleaning.add_row_id, ROW_ID_SQL),
        (cleaning.clean_trips_event_time, EVENT_TIME_SQL),
        (lake.rewrite_by_pickup_month, EVENT_TIME_CURRENT_SQL),
    ],
    ids=["add_row_id", "clean_trips_event_time", "rewrite_by_pickup_month"],
)
def test_rows_match_sql_apart_from_ids(spark, job, sql, tables):
    root = tables_root(tables)
    df = job(spark, root)
    assert df.columns[-1] == "unique_id"
    df = df.cache()
    _check_ids(df)
    cols, expected = sql_rows(duck(root), sql)
    assert df.columns[:-1] == cols
    assert rows_of(df.drop("unique_id")) == expected
    df.unpersist()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_preview_rows_are_cleaned_rows(spark, tables):
    root = tables_root(tables)
    shown = rows_of(reports.preview(spark, root))
    cols, cleaned = sql_rows(duck(root), cleaning.CLEAN_TRIPS_SQL)
    assert sum(shown.values()) == 5
    assert not (shown - cleaned), "every shown row is a cleaned row, shown no more often than it occurs"
