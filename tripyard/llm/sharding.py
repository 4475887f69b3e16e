"""Reproducible shuffling into shards whose place for any row can be computed.

Rows get global numbers 0..n-1 in the order of given columns.  A Feistel
network permutes the smallest power of four that holds n, and a value outside
0..n-1 is permuted again until it falls inside (cycle walking), which gives a
permutation of exactly n numbers.  The permuted number p puts a row in shard
p mod k at slot p div k: shard sizes differ by one at most, slots have no gaps,
and ``row_at`` finds the row of any shard and slot without a search.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripyard.llm.texts import broadcast_if_small, stored

ROUNDS = 6


def _round_keys(seed: int) -> list[np.uint64]:
    return [np.uint64(k) for k in np.random.default_rng(seed).integers(0, 2**63, ROUNDS)]


def _half_bits(n: int) -> int:
    return max(1, (max(n - 1, 1).bit_length() + 1) // 2)


def _mix(half: np.ndarray, key: np.uint64, mask: np.uint64) -> np.ndarray:
    x = (half ^ key) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) & mask


def _walk(numbers: np.ndarray, n: int, keys: Sequence[np.uint64], inverse: bool) -> np.ndarray:
    bits = np.uint64(_half_bits(n))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    out = np.asarray(numbers, np.uint64).copy()
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> bits, out[todo] & mask
        for key in reversed(keys) if inverse else keys:
            if inverse:
                left, right = right ^ _mix(left, key, mask), left
            else:
                left, right = right, left ^ _mix(right, key, mask)
        out[todo] = (left << bits) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Where each of the row numbers 0..n-1 lands in the shuffle of ``n`` rows."""
    return _walk(numbers, n, _round_keys(seed), inverse=False)


def row_at(shard: np.ndarray, slot: np.ndarray, n: int, shards: int, seed: int) -> np.ndarray:
    """The row numbers that lie at the given slots of the given shards."""
    return _walk(np.asarray(slot) * shards + np.asarray(shard), n, _round_keys(seed), inverse=True)


def number_rows(rows: DataFrame, order_by: Sequence[str], name: str) -> tuple[DataFrame, int]:
    """Each of ``rows`` as a struct ``row`` with its ``row_number`` from 0 in the order of ``order_by`` (nulls first), and their count.

    The order is made by a range partition; rows equal in all of ``order_by``
    are spread over partitions by their position in the input, so that many
    repeats of one row don't meet in a task.
    """
    tie, place, before = "_tie", "_place", "_before"
    order = [F.col("row").getField(c) for c in order_by] + [F.col(tie)]
    ordered = (
        rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias(tie))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .drop(tie)
        .withColumn(place, F.monotonically_increasing_id())
    )
    ordered = stored(ordered, name)
    part = F.shiftright(place, 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row for each partition of the sort.
    upto = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn(before, F.coalesce(F.sum("_rows").over(upto), F.lit(0))), f"{name}-parts")
    total = counts.agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]
    numbered = (
        ordered.join(broadcast_if_small(counts), part == F.col("_part"))
        .withColumn("row_number", F.col(before) + F.col(place).bitwiseAND(F.lit(2**33 - 1)))
        .select("row", "row_number")
    )
    return numbered, total


def shard_rows(rows: DataFrame, shards: int, order_by: Sequence[str], seed: int = 17, name: str = "sharding") -> DataFrame:
    """``rows`` with ``shard`` (int, 0 to shards-1) and ``slot`` (long, without gaps from 0 in each shard).

    Every row gets a place, whatever its values: rows with null or repeated
    ids, null texts and exact repeats each take a slot of their own.  An empty
    table gives an empty result.  Columns already named ``shard``, ``slot`` or
    ``row_number`` are replaced.  The same rows, seed and shard count always
    give the same places, however the input is split into files.
    """
    rows = rows.drop("shard", "slot", "row_number")
    numbered, n = number_rows(rows, order_by, name)

    @F.pandas_udf("long")
    def permuted(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    return (
        numbered.select("row", permuted("row_number").alias("to"))
        .select("row.*", (F.col("to") % shards).cast("int").alias("shard"), F.expr(f"to div {int(shards)}").alias("slot"))
    )
