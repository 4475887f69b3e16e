"""Data layout steps: spreading rows over tasks and bounding output files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_rows(df: DataFrame, partitions: int = 18) -> DataFrame:
    """Spread rows round-robin over ``partitions`` partitions of near-equal row count."""
    return df.repartition(partitions)


def cap_files_per_partition(df: DataFrame, partition_cols: Sequence[str], max_files: int) -> DataFrame:
    """Shuffle so a partitioned write gives each output partition at most ``max_files`` files.

    Rows are hashed on the partition columns plus a salt in ``[0, max_files)``
    taken from a hash of the whole row.  Each (partition, salt) pair lands in
    one task, so a partition gets at most ``max_files`` files, and a hot
    partition is still written by ``max_files`` tasks rather than one.  The
    salt is a function of the row, so a retried task reproduces the same
    placement.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    cols = list(partition_cols)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(max_files))
    return df.repartition(F.col(cols[0]), *[F.col(c) for c in cols[1:]], salt)


def rebalance(df: DataFrame, *cols: str) -> DataFrame:
    """Ask adaptive execution for evenly sized output partitions on ``cols``.

    Partitions larger than the advisory size are split and small ones merged,
    so a hot key gets several files of reasonable size instead of one huge
    task.
    """
    return df.hint("rebalance", *cols)
