"""Ranked search of all documents for a set of items, by whole-number scores of their shared terms.

The terms of the items are dealt to a few owners, rarest terms first.  The
documents lie in slices, and for each slice an owner holds how much each of its
terms adds to a document's score.  The items travel from owner to owner with the
scores they have found so far, a sparse list for each slice.  After each owner,
documents that can no longer reach an item's best ones are let go, which never
changes the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.texts import encoded, in_small_batches, stored

OWNERS = 4
# Text of distinct items searched at once; more items are searched in several blocks.
BLOCK_BYTES = 16_000_000
# Most scores of a slice, one for each item and document, and most terms kept while a slice is gathered.
SLICE_SCORES = 4_000_000
SLICE_TERMS = 4_000_000
LAST_ID = np.iinfo(np.int64).max

# A term is a run of ASCII letters and digits and of all characters beyond ASCII, with A-Z in lower case.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; none for null."""
    return encoded(text).translate(_TERM_BYTES).split()


def _term_counts(batches: Iterable[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[tuple]:
    """For each batch: its ids, its documents' numbers of terms, and the row, term and count of the known terms."""
    width = len(numbers) + 1
    for batch in batches:
        found = [terms(text.as_py()) for text in batch.column("text")]
        sizes = np.array([len(words) for words in found], np.int64)
        known = [np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words)) for words in found]
        keys = np.concatenate([*known, np.empty(0, np.int64)])
        rows = np.repeat(np.arange(len(found)), sizes)
        keys, counts = np.unique((rows * width + keys)[keys >= 0], return_counts=True)
        yield batch.column("doc_id"), sizes, keys // width, keys % width, counts


def _corpus_counts(docs: DataFrame, numbers: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each of the numbered terms."""
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(known.value) + 2, np.int64)
        for _, sizes, _, held, _ in _term_counts(batches, known.value):
            totals[:2] += np.count_nonzero(sizes), sizes.sum()
            totals[2:] += np.bincount(held, minlength=len(known.value))
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], ["at", "n"])

    totals = np.zeros(len(numbers) + 2, np.int64)
    for at, n in docs.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        totals[at] = n
    return int(totals[0]), int(totals[1]), totals[2:]


def _slices(
    docs: DataFrame, numbers: dict[bytes, int], weights: np.ndarray, owner_of: np.ndarray, mean: tuple[int, int], most: int
) -> DataFrame:
    """For each slice of up to ``most`` documents a row with its ids, and a row for each owner with what its terms add."""
    shared = docs.sparkSession.sparkContext.broadcast((numbers, weights, owner_of))
    n_docs, n_terms = mean

    def packed_slice(number: int, parts: list[tuple]) -> pa.RecordBatch:
        numbers_of_docs = np.cumsum([0, *(len(part[0]) for part in parts)])
        ids, sizes = (np.concatenate([part[i] for part in parts]) for i in (0, 1))
        at = np.concatenate([part[2] + first for part, first in zip(parts, numbers_of_docs)])
        held, counts = (np.concatenate([part[i] for part in parts]) for i in (3, 4))
        length = 75 + 25 * sizes[at] * n_docs // max(n_terms, 1)
        adds = shared.value[1][held] * (1_000_000_000 * counts // (1000 * counts + 12 * length))
        order = np.lexsort((at, held))
        owners = shared.value[2][held[order]]
        rows = [(number, -1, ids.tobytes(), b"", b"")]
        for owner in range(OWNERS):
            own = order[owners == owner]
            rows.append((number, owner, held[own].astype(np.int32).tobytes(), at[own].astype(np.int32).tobytes(), adds[own].tobytes()))
        columns = zip(("slice", "owner", "keys", "docs", "adds"), zip(*rows))
        return pa.RecordBatch.from_pydict({name: list(values) for name, values in columns})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, rows, held = TaskContext.get().partitionId() << 32, [], 0, 0
        for doc_ids, *counted in _term_counts(batches, shared.value[0]):
            parts.append((doc_ids.fill_null(LAST_ID).to_numpy(), *counted))
            rows, held = rows + len(doc_ids), held + len(counted[1])
            if rows >= most or held >= SLICE_TERMS:
                yield packed_slice(number, parts)
                number, parts, rows, held = number + 1, [], 0, 0
        if parts:
            yield packed_slice(number, parts)

    return docs.mapInArrow(gather, "slice long, owner long, keys binary, docs binary, adds binary")


def _best(items: np.ndarray, scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Positions of each item's ``top`` highest scores, equal ones by ascending id."""
    order = np.lexsort((ids, -scores, items))
    firsts = np.flatnonzero(np.diff(items[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(firsts, np.diff(firsts, append=len(order)))
    return order[place < top]


def _visit_owner(bundles: DataFrame, own: DataFrame, holders: dict, rest: np.ndarray, least: np.ndarray, top: int) -> DataFrame:
    """``bundles`` with what one owner's terms add; documents that can't reach an item's ``least`` score are let go.

    ``holders`` gives the items that hold a term and how often, and ``rest`` the
    most that later owners can add to each item's scores.
    """
    shared = bundles.sparkSession.sparkContext.broadcast((holders, rest, least))

    def visit(bundle: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        holders, rest, least = shared.value
        slice_, ids = int(bundle["slice"].iloc[0]), np.frombuffer(bundle["ids"].iloc[0], np.int64)
        scores = np.zeros((len(least), len(ids)), np.int64)
        items, docs = (np.frombuffer(bundle[c].iloc[0], np.int32) for c in ("items", "docs"))
        scores[items, docs] = np.frombuffer(bundle["scores"].iloc[0], np.int64)
        held, at = (np.frombuffer(postings[c].iloc[0], np.int32) for c in ("keys", "docs"))
        adds = np.frombuffer(postings["adds"].iloc[0], np.int64)
        firsts = np.flatnonzero(np.diff(held, prepend=-1))
        for first, end in zip(firsts, [*firsts[1:], len(held)]):
            for item, times in holders[int(held[first])]:
                scores[item, at[first:end]] += times * adds[first:end]
        items, docs = np.nonzero((scores > 0) & (scores + rest[:, None] >= least[:, None]))
        scores = scores[items, docs]
        best = _best(items, scores, ids[docs], top)
        found = [
            {"item": int(i), "doc_id": int(d), "score": int(s)} for i, d, s in zip(items[best], ids[docs[best]], scores[best])
        ]
        row = (slice_, ids.tobytes(), items.astype(np.int32).tobytes(), docs.astype(np.int32).tobytes(), scores.tobytes(), found)
        return pd.DataFrame([row], columns=["slice", "ids", "items", "docs", "scores", "best"])

    schema = "slice long, ids binary, items binary, docs binary, scores binary, best array<struct<item: int, doc_id: long, score: long>>"
    return bundles.groupBy("slice").cogroup(own.groupBy("slice")).applyInPandas(visit, schema)


def _ranked(bundles: DataFrame, top: int) -> DataFrame:
    """``item``, ``rank``, ``doc_id`` and ``score`` of each item's best documents over all slices."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = bundles.select(F.inline("best")).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= top)


def _search_block(docs: DataFrame, texts: list[str], top: int) -> DataFrame | None:
    """The best documents of each text of a bounded list, numbered from 0; None if no text has a term."""
    wanted = [Counter(terms(text)) for text in texts]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    if not numbers:
        return None
    n_docs, n_terms, held_by = _corpus_counts(docs, numbers)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held_by], np.int64)
    # Rare terms go first, and every owner has about as many entries as the others.
    order = np.argsort(held_by, kind="stable")
    owner_of = np.empty(len(numbers), np.int64)
    owner_of[order] = np.minimum(np.cumsum(held_by[order]) * OWNERS // max(int(held_by.sum()) + 1, 1), OWNERS - 1)
    slices = stored(
        _slices(docs, numbers, weights, owner_of, (n_docs, n_terms), max(1, SLICE_SCORES // len(texts))), "search-slices"
    )

    holders: list[dict[int, list[tuple[int, int]]]] = [{} for _ in range(OWNERS)]
    most = np.zeros((OWNERS + 1, len(texts)), np.int64)
    for item, counts in enumerate(wanted):
        for term, times in counts.items():
            number = numbers[term]
            holders[owner_of[number]].setdefault(number, []).append((item, times))
            # However often a document holds a term, it adds less than a million times the term's weight.
            most[owner_of[number], item] += times * weights[number] * 1_000_000
    least = np.zeros(len(texts), np.int64)
    none = F.lit(b"")
    bundles = slices.where("owner = -1").select(
        "slice", F.col("keys").alias("ids"), none.alias("items"), none.alias("docs"), none.alias("scores")
    )
    for owner in range(OWNERS):
        own = slices.where(F.col("owner") == owner)
        rest = most[owner + 1 :].sum(axis=0)
        bundles = stored(_visit_owner(bundles, own, holders[owner], rest, least, top), f"search-owner-{owner}")
        if owner < OWNERS - 1:
            for item, score in _ranked(bundles, top).where(F.col("rank") == top).select("item", "score").collect():
                least[item] = score
    return _ranked(bundles, top)


def search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents with the highest scores for each item.

    ``docs`` has ``doc_id`` and ``text``, and ``items`` ``item_id`` and ``text``.  A
    score sums, over the item's terms with repeats, the term's rarity times how
    much of the document it makes up, in whole numbers.  Equal scores rank by
    ascending ``doc_id``, a null one last, and ranks run from 1 without gaps.
    Items without a term in any document, null and empty ones among them, have no
    rows.  Each row of ``items`` has its own result, repeated ones too.  An empty
    table of documents or items gives an empty result.
    """
    in_small_batches(docs)
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = items.where(F.col("text").isNotNull()).select("text").distinct()
    blocks = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    found = spark.createDataFrame([], "text string, rank int, doc_id long, score long")
    for block in range(blocks):
        part = [row.text for row in texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        ranked = _search_block(docs, part, top)
        if ranked is not None:
            named = F.broadcast(spark.createDataFrame(list(enumerate(part)), "item int, text string"))
            found = found.union(ranked.join(named, "item").select("text", "rank", "doc_id", "score"))
    doc_id = F.when(F.col("doc_id") != int(LAST_ID), F.col("doc_id")).alias("doc_id")
    return items.select("item_id", "text").join(found, "text").select("item_id", "rank", doc_id, "score")
