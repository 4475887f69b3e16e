"""Exact similarity join of texts on word shingles, by a token-group matrix.

A text's set holds the hashes of its distinct runs of words.  Two texts link if
the intersection of their sets is a given share of the union.  All links between
different sets count, none by chance.

1. Grouping.  Linked sets share most shingles, so each holds one of their common
   shingles among its rarest: a fifth of them, if links share four fifths.  A set
   whose rarest shingles are its own has no links and is let go; a bitmap of
   shared shingles tells most of these at once.  The others are filed under those
   of their rarest shingles that other sets hold too.  A shingle's group is led
   by the set that holds the fewest rarer ones, such as the text which the others
   vary.
2. Crowds.  In a large group, each set is first compared with the leader alone.
   Those linked to it are connected, so only pairs with one of the rest are left.
   These are dealt to blocks of bounded size.
3. Outlines.  Sets also meet by chance.  An outline counts a set's shingles by
   range of hash, and two sets differ at least as much as their outlines do.  A
   set moves on only if its outline allows a link to another one of its group.
4. Token-group matrix.  The sets of a group are split into small ones of similar
   sets, and each of these stores the union of its shingles.  A set's overlap with
   the union bounds its overlap with every member.  Only those whose bound allows
   a link are opened.
5. Links become components.  Within a group, sets that are connected already
   aren't compared again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.texts import UPPER_TO_LOWER, broadcast_if_small, encoded, in_small_batches, stored

BLOCK = 512
GROUP = 32
# The bitmap of shared shingles takes 16 MB at every size of input.
BITMAP_BITS = 27
BITS_A_ROW = 15

_P = np.uint64(0x9E3779B97F4A7C15)
_M = np.uint64(0xD6E8FEB86659FD93)
_S = np.uint64(32)
_SPACES = np.zeros(256, bool)
_SPACES[list(b" \t\n\v\f\r")] = True


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_P), -1, 2**64))
    return np.cumprod(np.full(length, _P)), np.cumprod(np.full(length, inverse))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _S)) * _M
    x = (x ^ (x >> _S)) * _M
    return x ^ (x >> _S)


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word, computed over all bytes at once."""
    flat = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(flat) + 2, bool)
    inside[1:-1] = ~_SPACES[flat]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(1 << max(16, len(flat).bit_length()))
    upto = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * power[: len(flat)], out=upto[1:])
    return _mixed((upto[ends] - upto[starts]) * inverse[starts])


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of ``width`` words, A-Z in lower case.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    words = word_hashes(encoded(text).translate(UPPER_TO_LOWER))
    width = min(width, len(words))
    if not width:
        return words
    runs = np.full(len(words) - width + 1, np.uint64(width))
    for k in range(width):
        runs = runs * _P + words[k : len(words) - width + 1 + k]
    return np.unique(_mixed(runs))


@dataclass(frozen=True)
class Likeness:
    """How alike linked sets are: 100 * intersection >= percent * union."""

    percent: int

    def links(self, common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 100 * common >= self.percent * (a + b - common)

    def leading(self, size: int | Column) -> int | Column:
        """How many of a set's shingles, in any order common to all sets, hold the first one that it shares with a linked set."""
        spared = size * (100 - self.percent) / 100
        return (F.floor(spared) if isinstance(size, Column) else int(spared)) + 1

    def reach(self, size: Column, place: Column) -> Column:
        """The size of the largest set that can link to one of ``size`` if they share no shingle before ``place``, from 1."""
        return F.floor((size - place + 1) * (100 + self.percent) / self.percent) - size

    def sieved(self) -> np.uint64:
        """The hash below which lie about twice as many of a set's shingles as are ``leading``."""
        return np.uint64(min(2 * (100 - self.percent), 99) * 2**64 // 100)


def may_have_links(tokens: np.ndarray, like: Likeness, bitmap: np.ndarray) -> bool:
    """Whether too few of a set's shingles are surely its own to rule out a link; ``bitmap`` has the shared ones below ``sieved``."""
    low = tokens[: np.searchsorted(tokens, like.sieved())]
    return len(low) - in_bitmap(low, bitmap).sum() < like.leading(len(tokens))


def set_name(tokens: np.ndarray) -> int | None:
    """A 64-bit hash that stands for the whole set; none for the empty one."""
    if not len(tokens):
        return None
    return int(_mixed(_mixed(tokens + _M).sum(keepdims=True) + np.uint64(len(tokens)))[0].astype(np.int64))


def outline(tokens: np.ndarray) -> bytes:
    """Counts of a set's hashes in equal ranges, four to eight in each on average, as bytes of at most 255."""
    bits = max(3, (len(tokens) // 4).bit_length() - 1)
    counts = np.bincount((tokens >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def may_link(sizes: np.ndarray, outlines: list[bytes], like: Likeness) -> np.ndarray:
    """Whether each set's outline allows a link to any other set given; true for all that have one."""
    ranges = min(map(len, outlines))
    counts = np.stack([np.frombuffer(o, np.uint8).reshape(ranges, -1).sum(axis=1, dtype=np.int32) for o in outlines])
    found = np.zeros(len(sizes), bool)
    for k in range(len(sizes)):
        if not found[k]:
            apart = np.abs(counts - counts[k]).sum(axis=1)
            near = like.links((sizes + sizes[k] - apart) // 2, sizes, sizes[k])
            near[k] = False
            if near.any():
                found |= near
                found[k] = True
    return found


def group_links(sets: list[np.ndarray], like: Likeness) -> list[tuple[int, int]]:
    """Links that connect all sets that any links connect, found through a token-group matrix."""
    n = len(sets)
    if n < 2:
        return []
    sizes = np.fromiter(map(len, sets), np.int64, n)
    flat = np.concatenate(sets)
    tokens, ids = np.unique(flat, return_inverse=True)
    marked = np.zeros(len(tokens), bool)

    def mark(k: int, ids: np.ndarray, starts: np.ndarray) -> None:
        marked[ids[starts[k] : starts[k] + sizes[k]]] = True

    # Similar sets come together in the order of what they share with the first set.
    starts = np.cumsum(sizes) - sizes
    mark(0, ids, starts)
    order = np.argsort(-np.add.reduceat(marked[ids].astype(np.int64), starts), kind="stable")
    marked[:] = False
    ids = np.concatenate([ids[starts[k] : starts[k] + sizes[k]] for k in order])
    sizes = sizes[order]
    starts = np.cumsum(sizes) - sizes
    firsts = np.arange(0, n, GROUP)
    bounds = np.append(starts[firsts], len(ids))
    unions = [np.unique(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
    union_ids = np.concatenate(unions)
    union_starts = np.cumsum([0] + [len(u) for u in unions[:-1]])
    smallest = np.minimum.reduceat(sizes, firsts)
    component = np.arange(n)
    links = []
    for k in range(n - 1):
        mark(k, ids, starts)
        mine = k // GROUP
        bound = np.add.reduceat(marked[union_ids[union_starts[mine] :]].astype(np.int64), union_starts[mine:] - union_starts[mine])
        # The least overlap of a link grows with the partner's size.
        open_ = np.flatnonzero(like.links(bound, sizes[k], np.maximum(smallest[mine:], bound))) + mine
        for g in open_:
            a, b = max(g * GROUP, k + 1), min((g + 1) * GROUP, n)
            if a >= b or (component[a:b] == component[k]).all():
                continue
            inside = marked[ids[starts[a] : starts[b - 1] + sizes[b - 1]]].astype(np.int64)
            common = np.add.reduceat(inside, starts[a:b] - starts[a])
            for j in np.flatnonzero(like.links(common, sizes[k], sizes[a:b])) + a:
                if component[j] != component[k]:
                    component[component == component[j]] = component[k]
                    links.append((int(order[k]), int(order[j])))
        marked[ids[starts[k] : starts[k] + sizes[k]]] = False
    return links


def _groups(batches: Iterable[pd.DataFrame], *values: str) -> Iterator[tuple[tuple[int, int, int], dict[int, tuple]]]:
    """Each run of rows with equal ``leader``, ``low`` and ``high``, with the columns ``values`` by node."""
    key, members = None, {}
    for batch in batches:
        for leader, low, high, node, *x in zip(*(batch[c] for c in ("leader", "low", "high", "node", *values))):
            if (leader, low, high) != key:
                if members:
                    yield key, members
                key, members = (leader, low, high), {}
            members[node] = x
    if members:
        yield key, members


def _possible_groups(batches: Iterable[pd.DataFrame], like: Likeness) -> Iterator[pd.DataFrame]:
    """The rows of each group whose outlines allow a link."""
    for key, members in _groups(batches, "n_shingles", "outline"):
        sizes, outlines = zip(*members.values())
        near = may_link(np.array(sizes, np.int64), list(outlines), like)
        nodes = np.fromiter(members, np.int64, len(members))[near]
        yield pd.DataFrame({"leader": key[0], "low": key[1], "high": key[2], "node": nodes})


def _linked_groups(batches: Iterable[pd.DataFrame], like: Likeness) -> Iterator[pd.DataFrame]:
    """Links within each group."""
    for _, members in _groups(batches, "tokens"):
        nodes = list(members)
        pairs = group_links([np.asarray(x).view(np.uint64) for x, in members.values()], like)
        yield pd.DataFrame([(nodes[i], nodes[j]) for i, j in pairs], columns=["u", "v"], dtype="int64")


def text_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``row_key``, ``node`` (the set's hash) and ``n_shingles`` of each row."""

    def frame(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, width) for t in texts]
        return pd.DataFrame({"node": pd.array([set_name(s) for s in sets], dtype="Int64"), "n": [len(s) for s in sets]})

    made = F.pandas_udf(frame, "node long, n long")("text")
    return in_small_batches(docs).select("doc_id", row_key(), made.alias("s")).select(
        "doc_id", "row_key", "s.node", F.col("s.n").alias("n_shingles")
    )


def row_key():
    """A hash of a document's id and text."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def key_bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap, as bytes, with the bit of every ``key`` set; its size doesn't depend on the number of keys."""
    bit = F.col("key").bitwiseAND(F.lit(2**BITMAP_BITS - 1))
    rows = (
        keys.groupBy(F.shiftright(bit, BITS_A_ROW).alias("row"))
        .agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(2**BITS_A_ROW - 1))).alias("bits"))
        .collect()
    )
    bitmap = np.zeros((2 ** (BITMAP_BITS - BITS_A_ROW), 2**BITS_A_ROW // 8), np.uint8)
    for row, bits in rows:
        bitmap[row] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def in_bitmap(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set: true for all keys of the bitmap and, by chance, for some others."""
    bit = keys & np.uint64(2**BITMAP_BITS - 1)
    return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _shared_low_shingles(docs: DataFrame, width: int, like: Likeness) -> DataFrame:
    """``key``: each shingle below ``sieved`` that different sets hold."""

    def frame(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, width) for t in texts]
        low = [s[: np.searchsorted(s, like.sieved())].view(np.int64) for s in sets]
        return pd.DataFrame({"node": pd.array([set_name(s) for s in sets], dtype="Int64"), "keys": low})

    made = F.pandas_udf(frame, "node long, keys array<long>")("text")
    held = in_small_batches(docs).select(made.alias("s")).select("s.node", F.explode("s.keys").alias("key"))
    return held.groupBy("key").agg(F.min("node").alias("_first"), F.max("node").alias("_last")).where("_first < _last").select("key")


def linkable_sets(docs: DataFrame, width: int, like: Likeness) -> DataFrame:
    """``node``, ``n_shingles``, ``outline`` and ``tokens`` of each different set that may have links."""
    shared = docs.sparkSession.sparkContext.broadcast(key_bitmap(_shared_low_shingles(docs, width, like)))

    def frame(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t, width) for t in texts]
        sets = [s if len(s) and may_have_links(s, like, shared.value) else None for s in sets]
        return pd.DataFrame(
            {
                "node": pd.array([None if s is None else set_name(s) for s in sets], dtype="Int64"),
                "n_shingles": [0 if s is None else len(s) for s in sets],
                "outline": [None if s is None else outline(s) for s in sets],
                "tokens": [None if s is None else s.view(np.int64) for s in sets],
            }
        )

    made = F.pandas_udf(frame, "node long, n_shingles long, outline binary, tokens array<long>")("text")
    return in_small_batches(docs).select(made.alias("s")).select("s.*").where("node is not null").dropDuplicates(["node"])


def led_sets(sets: DataFrame, like: Likeness, name: str) -> DataFrame:
    """``leader`` and ``node``: any two linked sets have a leader in common."""
    held = sets.select("node", F.col("n_shingles").alias("n"), F.explode("tokens").alias("key"))
    shared = held.groupBy("key").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    # A set's own shingles come first; no other set is filed under them.
    of_set = Window.partitionBy("node")
    place = F.col("n") - F.count(F.lit(1)).over(of_set) + F.row_number().over(of_set.orderBy("df", "key"))
    filed = held.join(shared, "key").withColumn("place", place).where(F.col("place") <= like.leading(F.col("n")))
    filed = stored(filed.select("key", "node", "n", "place", like.reach(F.col("n"), F.col("place")).alias("reach")), f"{name}-filed")
    # The smaller set of a linked pair reaches its own size, and the larger one reaches the smaller.
    groups = (
        filed.groupBy("key")
        .agg(F.min(F.struct("place", "node")).alias("_head"), F.min(F.when(F.col("reach") >= F.col("n"), F.col("n"))).alias("_least"), F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .select("key", F.col("_head.node").alias("leader"), "_least")
    )
    return filed.join(broadcast_if_small(groups), "key").where("reach >= _least").select("leader", "node").distinct()


def compared_with_leader(led: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """``leader``, ``node`` and whether they are ``linked``, for leaders of more than ``BLOCK`` sets."""
    crowds = led.groupBy("leader").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > BLOCK).select("leader")
    first = sets.select(F.col("node").alias("leader"), F.col("tokens").alias("_first")).join(broadcast_if_small(crowds), "leader")
    common = F.size(F.array_intersect("tokens", "_first"))
    linked = 100 * common >= like.percent * (F.size("tokens") + F.size("_first") - common)
    return led.join(first, "leader").join(sets.select("node", "tokens"), "node").select("leader", "node", linked.alias("linked"))


def dealt_to_blocks(crowded: DataFrame) -> DataFrame:
    """``leader``, ``node``, ``low`` and ``high``: every set not linked to its leader meets all others in some block."""
    apart = F.count(F.when(~F.col("linked"), 1))
    blocks = crowded.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("_all"), F.ceil(apart / BLOCK).alias("_apart"))
    rows = crowded.join(broadcast_if_small(blocks.where("_apart > 0")), "leader")

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")

    def each(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1))

    met = rows.select("leader", "node", own("_all").alias("low"), each("_apart").alias("high"))
    return met.union(rows.where("not linked").select("leader", "node", each("_all").alias("low"), own("_apart").alias("high")))


def _by_group(rows: DataFrame) -> DataFrame:
    return rows.repartition("leader", "low", "high").sortWithinPartitions("leader", "low", "high")


def set_links(docs: DataFrame, width: int, like: Likeness, name: str) -> DataFrame:
    """``u`` and ``v``: links between different sets that connect all that links connect."""
    sets = stored(linkable_sets(docs, width, like), f"{name}-linkable")
    led = stored(led_sets(sets, like, name), f"{name}-groups")
    crowded = stored(compared_with_leader(led, sets, like), f"{name}-crowds")
    crowds = broadcast_if_small(crowded.select("leader").distinct())
    alone = led.join(crowds, "leader", "left_anti").select("leader", "node", F.lit(0).alias("low"), F.lit(0).alias("high"))
    dealt = alone.union(dealt_to_blocks(crowded))
    possible = stored(
        _by_group(dealt.join(sets.drop("tokens"), "node")).mapInPandas(
            lambda batches: _possible_groups(batches, like), "leader long, low int, high int, node long"
        ),
        f"{name}-possible",
    )
    found = _by_group(sets.select("node", "tokens").join(broadcast_if_small(possible), "node")).mapInPandas(
        lambda batches: _linked_groups(batches, like), "u long, v long"
    )
    return found.union(crowded.where("linked").select("leader", "node"))


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80, name: str = "near-copies") -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles``, ``node`` and ``root`` for each row of ``docs``.

    Rows with equal ``root`` are connected by links: texts whose shingle sets
    share ``percent`` of their union.  Null texts and texts without words have
    no set, a null root and no links.  Rows that repeat are returned each.
    """
    like = Likeness(percent)
    sets = stored(text_sets(docs, width), f"{name}-sets")
    roots = connected_components(set_links(docs, width, like, name), f"{name}-links")
    return sets.join(broadcast_if_small(roots), "node", "left").withColumn("root", F.coalesce("root", "node"))


def with_component(copies: DataFrame) -> DataFrame:
    """``copies`` with ``component_id``, the smallest id among the rows of a root; a row without a root has its own id."""
    several = copies.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("_least"), F.count(F.lit(1)).alias("_n"))
    least = broadcast_if_small(several.where("_n > 1").drop("_n"))
    return copies.join(least, "root", "left").withColumn("component_id", F.coalesce("_least", "doc_id")).drop("_least")


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80, name: str = "one-of-each") -> DataFrame:
    """``docs`` with one row of each component of near-copies, that of the smallest id; all other columns as they are.

    Rows without words are no copies of each other and all stay.
    """
    copies = stored(near_copies(docs, width, percent, name).where("root is not null").select("doc_id", "row_key", "root"), name)
    first = copies.groupBy("root").agg(
        F.min(F.struct("doc_id", "row_key")).alias("first"), F.count(F.lit(1)).alias("n")
    )
    several = first.where("n > 1").select("root", F.col("first.row_key").alias("kept"))
    rows = copies.join(broadcast_if_small(several), "root").groupBy("row_key", "kept").count()
    gone = rows.where("row_key <> kept").select("row_key")
    again = stored(rows.where("row_key = kept and count > 1").select("row_key"), f"{name}-repeats")
    # The whole row is one column, so no name in it can clash with one used here.
    kept = docs.select(row_key(), F.struct("*").alias("row")).join(broadcast_if_small(gone), "row_key", "left_anti")
    if again.isEmpty():
        return kept.select("row.*")
    again = broadcast_if_small(again)
    single = kept.join(again, "row_key", "left_anti")
    repeated = kept.join(again, "row_key", "left_semi").dropDuplicates(["row_key"])
    return single.union(repeated).select("row.*")
