"""Partitioned Parquet datasets and catalog tables.

Datasets are replaced by dynamic partition overwrite, which swaps in the
partitions that receive rows when the job has succeeded, so a failed job leaves
the old rows.  Partitions that must end empty are cleared after that.  A table
is replaced by a new one that takes its name once it is written.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.partitioning import cap_files_per_partition, rebalance
from tripyard.schema import BATCH_MONTH, BATCH_YEAR

MONTH_PARTITIONS = (BATCH_YEAR, BATCH_MONTH)
SAVE_MODES = ("errorifexists", "error", "overwrite", "append", "ignore")
OPEN_FILES = 36  # three years of months


@contextmanager
def written_as_read(spark: SparkSession) -> Iterator[None]:
    """Let each task of a partitioned write keep up to ``OPEN_FILES`` files open, one for each partition it meets.

    By default Spark sorts a task's rows by partition first, which holds all of
    them in memory.  Rows of any further partitions are still sorted.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_FILES))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_months(
    df: DataFrame,
    root: str,
    partition_cols: Sequence[str] = MONTH_PARTITIONS,
    max_files: int | None = None,
    metrics: dict[str, Column] | None = None,
) -> dict[str, int]:
    """Write ``df`` partitioned by batch year and month, replacing only the partitions it has rows for.

    Returns ``rows``, the number of rows written, and any extra aggregate
    ``metrics``, all computed while writing rather than by a second pass.
    With ``max_files`` each partition is written as at most that many files.
    """
    if max_files is not None:
        df = cap_files_per_partition(df, partition_cols, max_files)
    obs = Observation("rows_written")
    exprs = [F.count(F.lit(1)).alias("rows")] + [e.alias(k) for k, e in (metrics or {}).items()]
    writer = df.observe(obs, *exprs).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with written_as_read(df.sparkSession):
        writer.partitionBy(*partition_cols).parquet(root)
    return {k: int(v) for k, v in obs.get.items()}


def write_month_overwrite(df: DataFrame, root: str, year: int, month: int) -> int:
    """Replace month (``year``, ``month``) of a year/month-partitioned dataset with ``df``'s rows.

    Every other month is left as it was, and so is this one if the job fails.  A
    row of another month fails it.  An empty ``df`` leaves the month empty rather
    than keeping its old rows.  Returns the number of rows written.
    """
    own = F.col(BATCH_YEAR).eqNullSafe(F.lit(year)) & F.col(BATCH_MONTH).eqNullSafe(F.lit(month))
    refused = F.raise_error(F.lit(f"a row belongs to another month than {year}-{month:02d}")).cast("int")
    rows = df.withColumn(BATCH_MONTH, F.when(own, F.col(BATCH_MONTH)).otherwise(refused))
    written = write_months(rows, root)["rows"]
    if not written:
        path = f"{root.rstrip('/')}/{BATCH_YEAR}={year}/{BATCH_MONTH}={month}"
        df.limit(0).drop(BATCH_YEAR, BATCH_MONTH).write.mode("overwrite").parquet(path)
    return written


def write_partitioned(df: DataFrame, root: str, by: str = "trip_month") -> None:
    """Replace the whole dataset at ``root`` with ``df``, one partition folder per value of ``by``.

    Null values get their own folder.  Partitions that get no rows are cleared
    once the new ones are in place, so a failed job leaves all old rows.  Rows
    are rebalanced on ``by`` so each value is written by as few tasks as its size
    needs.
    """
    spark = df.sparkSession
    before = _files(df, root)
    (
        rebalance(df, by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(root)
    )
    # Dynamic overwrite removed the old files of every partition that got rows.
    for folder in {f.rpartition("/")[0] for f in before & _files(df, root)}:
        spark.createDataFrame([], df.drop(by).schema).write.mode("overwrite").parquet(unquote(folder))


def dataset_exists(spark: SparkSession, root: str) -> bool:
    """Whether there is a folder at ``root``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _files(df: DataFrame, root: str) -> set[str]:
    """Data files of the dataset at ``root``, as URLs; none if there is no dataset yet."""
    spark = df.sparkSession
    if not dataset_exists(spark, root):
        return set()
    return set(spark.read.schema(df.schema).parquet(root).inputFiles())


def write_table(
    df: DataFrame, name: str, mode: str = "errorifexists", path: str | None = None, fmt: str = "parquet"
) -> None:
    """Write ``df`` to catalog table ``name`` under a save mode.

    ``errorifexists`` (the default) fails on an existing table and leaves it
    unchanged, ``overwrite`` replaces it, ``append`` adds rows and ``ignore``
    leaves an existing table untouched.  ``path`` makes the table external at
    that location; a table that replaces one gets a new folder beside it, and the
    old folder is left to its owner.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {', '.join(SAVE_MODES)}")
    _save(df.write.format(fmt), df, name, mode, path)


def _save(writer: DataFrameWriter, df: DataFrame, name: str, mode: str, path: str | None) -> None:
    """Save a table; an existing one is replaced only after its successor is complete."""
    spark = df.sparkSession
    replaces = mode == "overwrite" and spark.catalog.tableExists(name)
    suffix = uuid.uuid4().hex[:12]
    if path is not None:
        writer = writer.option("path", f"{path.rstrip('/')}-{suffix}" if replaces else path)
    if not replaces:
        writer.mode(mode).saveAsTable(name)
        return
    successor = f"{name}_{suffix}"
    writer.mode("errorifexists").saveAsTable(successor)
    spark.sql(f"DROP TABLE {name}")
    spark.sql(f"ALTER TABLE {successor} RENAME TO {name}")
    if path is None and any(c.isPartition for c in spark.catalog.listColumns(name)):
        # The rename moved the table's folder, which its partitions still name as it was.
        spark.sql(f"MSCK REPAIR TABLE {name} DROP PARTITIONS")
        spark.sql(f"MSCK REPAIR TABLE {name} ADD PARTITIONS")


def load_clustered_table(
    df: DataFrame, name: str, path: str | None = None, cluster_by: str = "trip_month", fmt: str = "parquet"
) -> None:
    """Replace catalog table ``name`` with ``df``, its files clustered on ``cluster_by``.

    The table is partitioned on the clustering column, so every data file
    holds a single value and a filter on one value lists and reads only its
    own files.  Rows are rebalanced on the column first, so a large value is
    split over several files of the advisory size while small values get
    one file each, and sorted within each file.
    """
    rows = rebalance(df, cluster_by).sortWithinPartitions(cluster_by)
    _save(rows.write.format(fmt).partitionBy(cluster_by), df, name, "overwrite", path)
