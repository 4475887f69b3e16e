"""Mixing sources to target weights by hash thresholds, with Spark expressions only.

Each row has a fixed ticket, a hash of its content.  A source takes all its
rows a whole number of times, and once more those rows whose ticket lies below
the source's cut.  The cut is found from histograms: words are summed by source
and ticket bucket, the bucket in which the running sum passes the budget is
split into finer buckets, and only rows of that bucket are summed again.  No
rows are sorted, and no step holds more than one histogram of a source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripyard.llm.texts import WORD, broadcast_if_small, stored

LEVELS = 4
LEVEL_BITS = 12
TICKET_BITS = LEVELS * LEVEL_BITS


def word_count(text: str = "text") -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ticket(*columns: str) -> Column:
    """A row's ticket, from 0 to 2**48 - 1, which depends on the given columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - TICKET_BITS)


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for each source of ``sizes`` (``source``, ``size``).

    Sources in code-point order, null last, get the weights in turn, repeating.
    They share ``share`` times all sizes by weight.  A target stops at ``most``
    times its source's size, and the excess is shared again among the others
    until no target is above.  The final level is the largest one met while
    sources are closed in order of their cap per weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # The windows below see one row for each source.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    cap = F.col("source_size") * float(most)
    closed = Window.orderBy(cap / F.col("_weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum(cap).over(closed), F.lit(0.0))) / (
        F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(closed), F.lit(0.0))
    )
    return (
        totals.withColumn("_weight", F.get(cycle, place % len(weights)))
        .withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .select("source", "source_size", F.least(cap, F.col("_level") * F.col("_weight")).alias("target"))
    )


def mixing_cuts(tickets: DataFrame, targets: DataFrame, name: str = "mixing") -> DataFrame:
    """``source``, ``source_size``, ``target``, ``whole`` and ``cut`` for each source.

    ``tickets`` has a row for each document: ``source``, ``size`` and ``ticket``.
    A source's rows are taken ``whole`` times, and once more where ``ticket < cut``.
    The cut is the bucket edge nearest to the target, so it misses by half the
    words of one ticket at most.  Rows that repeat exactly share a ticket and
    are taken together.
    """
    size = F.col("source_size")
    whole = F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0)
    state = targets.withColumn("whole", whole.cast("int")).withColumn(
        "_need", F.col("target") - F.col("whole") * size
    )
    state = stored(state.withColumn("_prefix", F.lit(0).cast("long")), f"{name}-targets")
    for level in range(1, LEVELS + 1):
        bits = TICKET_BITS - level * LEVEL_BITS
        edge = state.select(F.col("source").alias("_source"), "_prefix", "_need")
        bucket = F.shiftright("ticket", bits)
        inside = F.col("source").eqNullSafe(F.col("_source")) & (F.shiftright(bucket, LEVEL_BITS) == F.col("_prefix"))
        histogram = (
            tickets.join(broadcast_if_small(edge.where("_need > 0")), inside)
            .groupBy("_source", "_need", bucket.alias("_bucket"))
            .agg(F.sum("size").alias("_size"))
        )
        # At most 2**LEVEL_BITS rows for each source.
        before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        passed = (
            histogram.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
            .where("_before < _need and _before + _size >= _need")
            .select("_source", F.col("_bucket").alias("_next"), F.col("_before"), F.col("_size"))
        )
        state = (
            state.join(passed, F.col("source").eqNullSafe(F.col("_source")), "left")
            .withColumn("_need", F.col("_need") - F.coalesce("_before", F.lit(0)))
            .withColumn("_prefix", F.coalesce("_next", F.shiftleft("_prefix", LEVEL_BITS)))
            .withColumn("_last", F.coalesce("_size", F.lit(0)))
            .select("source", "source_size", "target", "whole", "_need", "_prefix", "_last")
        )
        state = stored(state, f"{name}-level")
    nearer_with = (F.col("_need") > 0) & (F.col("_need") * 2 >= F.col("_last"))
    return state.select(
        "source", "source_size", "target", "whole", (F.col("_prefix") + nearer_with.cast("long")).alias("cut")
    )


def with_copies(rows: DataFrame, cuts: DataFrame, row_ticket: Column) -> DataFrame:
    """``rows`` with the columns of their source's cut (prefixed ``mix_``) and ``mix_copies``, how often each is taken."""
    renamed = cuts.select(*(F.col(c).alias(f"mix_{c}") for c in cuts.columns))
    return rows.join(broadcast_if_small(renamed), F.col("source").eqNullSafe(F.col("mix_source")), "left").withColumn(
        "mix_copies", F.col("mix_whole") + (row_ticket < F.col("mix_cut")).cast("int")
    )


def mix_documents(docs: DataFrame, name: str = "mixing", **targets: object) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it: not at all, once or more.

    A null source is a source of its own.  Null and empty texts have size 0 and
    follow their ticket.  An empty table gives an empty result.  Columns keep
    their names and order; ``targets`` are the options of ``source_targets``.
    """
    tickets = stored(
        docs.select("source", word_count().alias("size"), ticket("doc_id", "text").alias("ticket")), name
    )
    cuts = mixing_cuts(tickets, source_targets(tickets, **targets), name)
    rows = docs.select("source", ticket("doc_id", "text").alias("_ticket"), F.struct("*").alias("_row"))
    taken = with_copies(rows, cuts, F.col("_ticket")).where("mix_copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))).select("_row.*")
