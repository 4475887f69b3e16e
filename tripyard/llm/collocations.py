"""Phrases whose words occur together far more often than apart, counted exactly per language.

Only phrases of frequent words and frequent pairs can be frequent, so each text
is first cut down to its runs of such pairs.  From every word of a run starts a
suffix of up to five words.  Equal suffixes are counted as one, and their leading
words decide which task gets them.  There, a three-way quicksort parts the
pointers to them word by word: the pointers equal to the pivot are one phrase,
their number is its count, and parts that can't hold a frequent phrase are left.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripyard.llm.jaccard_join import BITMAP_BITS, in_bitmap, key_bitmap, word_hashes
from tripyard.llm.texts import encoded, in_small_batches, stored

MOST_WORDS = 5
STRETCH_BYTES = 1_000_000
HELD_COUNTS = 500_000
# Words of the corpus for each part that the suffixes are dealt into; each word starts one suffix at most.
PART_WORDS = 1_000_000

_BREAKS = b".,;:!?\n\v\f\r"
_LOWER_BROKEN = bytes(10 if b in _BREAKS else b for b in range(256)).lower()
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _stretches(texts: Iterable[str | None]) -> Iterator[bytes]:
    """The texts in lower case with a newline wherever a phrase can't go on, in stretches of about a megabyte."""
    held, size = [], 0
    for text in texts:
        data, start = encoded(text).translate(_LOWER_BROKEN), 0
        while len(data) - start > STRETCH_BYTES:
            end = data.find(b"\n", start + STRETCH_BYTES)
            if end < 0:
                break
            yield data[start:end]
            start = end
        held.append(data[start:])
        size += len(held[-1])
        if size > STRETCH_BYTES:
            yield b"\n".join(held)
            held, size = [], 0
    yield b"\n".join(held)


def _stretches_by_lang(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """The stretches of a batch, each of one language."""
    langs = batch.column("lang")
    for lang in langs.unique().to_pylist():
        for stretch in _stretches(batch.filter(pa.compute.equal(langs, lang)).column("text").to_pylist()):
            yield lang, stretch


def _counted(
    docs: DataFrame, schema: str, count: Callable[[str, bytes, Counter], None], rows: Callable[[str, Counter], dict]
) -> DataFrame:
    """``rows`` of what ``count`` finds in the stretches of each language, added up within a task before they leave it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for batch in batches:
            for lang, stretch in _stretches_by_lang(batch):
                count(lang, stretch, found.setdefault(lang, Counter()))
            if sum(map(len, found.values())) > HELD_COUNTS:
                yield from (pa.RecordBatch.from_pydict(rows(lang, counts)) for lang, counts in found.items() if counts)
                found = {}
        yield from (pa.RecordBatch.from_pydict(rows(lang, counts)) for lang, counts in found.items() if counts)

    return docs.mapInArrow(run, schema)


def _word_keys(lang: str, data: bytes) -> np.ndarray:
    """A hash of each word that differs between languages."""
    return word_hashes(data) ^ word_hashes(b"lang" + lang.encode().hex().encode())


def _pair_keys(lang: str, data: bytes, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word but the last: the hash of it and the next, and whether both are frequent and in one piece."""
    keys = _word_keys(lang, data)
    flat = np.frombuffer(data, np.uint8)
    blank = (flat == 32) | ((flat >= 9) & (flat <= 13))
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    piece = np.cumsum((flat >= 10) & (flat <= 13))[starts]
    frequent = in_bitmap(keys, words)
    mixed = (keys[:-1] * _MIX) ^ (keys[1:] >> np.uint64(7)) ^ (keys[1:] << np.uint64(57))
    return mixed, frequent[:-1] & frequent[1:] & (piece[:-1] == piece[1:])


def _frequent_pairs(docs: DataFrame, words: np.ndarray, least: int) -> np.ndarray:
    """A bitmap of the hashes that pairs occur ``least`` times with; by chance, it has some rarer pairs."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, stretch in _stretches_by_lang(batch):
                keys, alive = _pair_keys(lang, stretch, shared.value)
                bits = (keys[alive] & np.uint64(2**BITMAP_BITS - 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(bits)], ["key"])

    pairs = docs.mapInArrow(run, "key int").groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return key_bitmap(pairs.where(F.col("n") >= least))


def _suffixes(docs: DataFrame, words: np.ndarray, pairs: np.ndarray, parts: int) -> DataFrame:
    """Suffixes of up to five words within runs of frequent pairs, a task's suffixes for each part in one row.

    ``phrases`` has one on each line, and ``times`` how often each occurs.  Their
    three ``leading`` words choose the part of longer suffixes.  The first pair of
    every suffix is counted apart and dealt by its two words, so a pair that leads
    very many suffixes is still only one entry for each task.
    """
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs))

    def count(lang: str, data: bytes, found: Counter) -> None:
        keys, alive = _pair_keys(lang, data, shared.value[0])
        alive &= in_bitmap(keys, shared.value[1])
        length = alive.astype(np.int64)
        for more in range(1, MOST_WORDS - 1):
            length[:-more] += (length[:-more] == more) & alive[more:]
        at = np.flatnonzero(length)
        held = data.split()
        found.update(b" ".join(held[i : i + n + 1]) for i, n in zip(at.tolist(), length[at].tolist()))

    def rows(lang: str, found: Counter) -> dict:
        pairs: Counter[bytes] = Counter()
        dealt: dict[tuple[int, int], list[tuple[bytes, int]]] = {}
        for phrase, n in found.items():
            first, second, *more = phrase.split(b" ", 3)
            pair = first + b" " + second
            pairs[pair] += n
            if more:
                part = xxh3_64_intdigest(pair + b" " + more[0]) % parts
                dealt.setdefault((3, part), []).append((phrase, n))
        for pair, n in pairs.items():
            dealt.setdefault((2, xxh3_64_intdigest(pair) % parts), []).append((pair, n))
        return {
            "lang": [lang] * len(dealt),
            "leading": [leading for leading, _ in dealt],
            "part": [part for _, part in dealt],
            "phrases": [b"\n".join(phrase for phrase, _ in held) for held in dealt.values()],
            "times": [[n for _, n in held] for held in dealt.values()],
        }

    return _counted(docs, "lang string, leading long, part long, phrases binary, times array<long>", count, rows)


def sorted_phrases(words: np.ndarray, times: np.ndarray, least: int, shortest: int = 2) -> Iterator[tuple[int, int, int]]:
    """A pointer to each phrase of ``shortest`` words or more that begins suffixes ``least`` times, its length and count.

    ``words`` has a row of word numbers for each suffix, filled up with -1, and
    ``times`` says how often it occurs.
    """
    parts = [(np.arange(len(words)), 0)]
    while parts:
        at, depth = parts.pop()
        here = words[at, depth]
        pivot = here[len(here) // 2]
        for side in (at[here < pivot], at[here > pivot]):
            if times[side].sum() >= least:
                parts.append((side, depth))
        same = at[here == pivot]
        n = int(times[same].sum())
        if pivot >= 0 and n >= least:
            if depth + 1 >= shortest:
                yield int(same[0]), depth + 1, n
            if depth + 1 < MOST_WORDS:
                parts.append((same, depth + 1))


def _frequent_phrases(suffixes: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``a``, its count, of all phrases that begin a suffix ``least`` times."""

    def mine(key: tuple[str, int, int], rows: pd.DataFrame) -> pd.DataFrame:
        phrases = b"\n".join(rows["phrases"]).split(b"\n")
        held = b" ".join(phrases).split(b" ")
        numbers = {word: i for i, word in enumerate(dict.fromkeys(held))}
        lengths = np.fromiter((phrase.count(b" ") + 1 for phrase in phrases), np.int64, len(phrases))
        words = np.full((len(phrases), MOST_WORDS), -1)
        words[np.arange(MOST_WORDS) < lengths[:, None]] = np.fromiter(map(numbers.get, held), np.int64, len(held))
        found = [
            (key[0], b" ".join(phrases[at].split(b" ")[:size]).decode(), n)
            for at, size, n in sorted_phrases(words, np.concatenate(list(rows["times"])), least, key[1])
        ]
        return pd.DataFrame(found, columns=["lang", "phrase", "a"])

    return suffixes.groupBy("lang", "leading", "part").applyInPandas(mine, "lang string, phrase string, a long")


def _words(start: Column | int, length: Column) -> Column:
    """Up to ``length`` words of ``phrase`` from the given one on."""
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _with_weakest_cut(phrases: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` with the counts of both parts and the score of the cut that scores lowest."""
    words = F.split("phrase", " ")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1))).select(
        "lang", "phrase", "a", "k",
        _words(1, F.col("k")).alias("first"),
        _words(F.col("k") + 1, F.size(words)).alias("rest"),
    )
    part = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    other = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    # Products of counts can pass 64 bits.
    score = F.expr("(CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(19, 0))) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    scored = cuts.join(part, ["lang", "first"]).join(other, ["lang", "rest"]).join(totals, "lang").withColumn("score", score)
    weakest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    return scored.groupBy("lang", "phrase", "a", "n").agg(weakest).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase has 2 to 5 words, A-Z in lower case, and occurs ``a`` times, at least
    ``least``, without a line break or any of ``.,;:!?`` inside.  Cut in two, its
    parts occur ``l`` and ``r`` times; of all cuts, the one with the lowest score
    counts.  The score is 1000 times how much oftener the parts meet than by chance
    among the language's ``n`` words.  A phrase that always occurs inside the same
    longer one is left out.  Equal scores rank by count, then by phrase.

    ``docs`` has ``lang``, null for ``und``, and ``text``.  Null and empty texts add
    nothing, rows that repeat count each time, and an empty table gives no phrases.
    """
    docs = in_small_batches(docs).select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def count(lang: str, data: bytes, found: Counter) -> None:
        found.update(data.split())

    def rows(lang: str, found: Counter) -> dict:
        keys = _word_keys(lang, b" ".join(found)).view(np.int64)
        return {"lang": [lang] * len(found), "word": list(found), "key": keys, "n": list(found.values())}

    words = _counted(docs, "lang string, word binary, key long, n long", count, rows)
    words = stored(words.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "collocations-words")
    frequent = words.where(F.col("n") >= least)
    word_bits = key_bitmap(frequent)
    pair_bits = _frequent_pairs(docs, word_bits, least)
    parts = (words.agg(F.sum("n")).first()[0] or 0) // PART_WORDS + 1
    phrases = stored(_frequent_phrases(_suffixes(docs, word_bits, pair_bits, parts), least), "collocations-phrases")

    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = phrases.union(frequent.select("lang", F.col("word").cast("string"), "n"))
    # Whatever holds a phrase also holds it with one more word, just as often.
    size = F.size(F.split("phrase", " "))
    inner = F.explode(F.array(_words(1, size - 1), _words(2, size))).alias("phrase")
    longer = phrases.where(size > 2).select("lang", "a", inner)
    own = phrases.join(longer, ["lang", "phrase", "a"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _with_weakest_cut(own, counts, totals).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
