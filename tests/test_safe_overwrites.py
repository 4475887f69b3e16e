"""A failed write leaves what it was to replace; rows and lines here are made up for the tests."""

from __future__ import annotations

import glob
import time
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripyard.sinks import datasets


def _months(spark, months):
    return spark.createDataFrame([(2022, m, f"m{m}", 1) for m in months], "batch_year int, batch_month int, trip_month string, v int")


def _failing(df):
    """The same rows, of which the last fails inside the write."""
    return df.withColumn("v", F.when(F.col("batch_month") < 99, F.raise_error(F.lit("stop")).cast("int")))


def test_failed_month_rerun_keeps_the_month(spark, scratch_dir):
    root = f"{scratch_dir}/lake"
    datasets.write_months(_months(spark, [1, 2, 3]), root)
    with pytest.raises(Exception, match="stop"):
        datasets.write_month_overwrite(_failing(_months(spark, [2])), root, 2022, 2)
    with pytest.raises(Exception, match="another month"):
        datasets.write_month_overwrite(_months(spark, [2, 3]), root, 2022, 2)
    assert spark.read.parquet(root).count() == 3
    assert datasets.write_month_overwrite(_months(spark, []), root, 2022, 2) == 0
    assert {r.batch_month for r in spark.read.parquet(root).collect()} == {1, 3}


def test_failed_partitioned_write_keeps_the_dataset(spark, scratch_dir):
    root = f"{scratch_dir}/by month"
    datasets.write_partitioned(_months(spark, [1, 2]), root)
    with pytest.raises(Exception, match="stop"):
        datasets.write_partitioned(_failing(_months(spark, [2, 3])), root)
    assert {r.trip_month for r in spark.read.parquet(root).collect()} == {"m1", "m2"}
    datasets.write_partitioned(_months(spark, [2, 3]), root)
    assert {r.trip_month for r in spark.read.parquet(root).collect()} == {"m2", "m3"}


@pytest.mark.parametrize("external", [True, False])
def test_failed_table_replacement_keeps_the_table(spark, scratch_dir, external):
    replace = [lambda df, n, p: datasets.write_table(df, n, "overwrite", p), datasets.load_clustered_table]
    for write in replace:
        name = f"trips_{uuid.uuid4().hex[:8]}"
        path = f"{scratch_dir}/{name}" if external else None
        write(_months(spark, [1, 2]), name, path)
        with pytest.raises(Exception, match="stop"):
            write(_failing(_months(spark, [3])), name, path)
        assert spark.table(name).count() == 2
        write(_months(spark, [3]), name, path)
        assert [r.trip_month for r in spark.table(name).collect()] == ["m3"]
        spark.sql(f"DROP TABLE {name}")
