"""Chances of words after the one or two words before them, from counts over a whole corpus.

Texts come as numbered words in batches.  Each batch asks for the counts of its
words, pairs and triples, and for the chances of its words by their spelling.

A text that was counted is judged without the occurrence at hand.  The chances
are added with weights that depend on how often the words before were seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.shared_counts import ASKS, KEY_BITS, PART_KEYS, answers, asks, sums_of, unpacked

LEVELS = 16
SPELT = 1_000_000  # units of a log10 chance by spelling
CHANCES = 4  # by spelling, by the word's own count, after one word, after two words

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = (before * _ODD + word) * _MIX
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD
    return mixed ^ (mixed >> np.uint64(29))


def hashed(words: list[bytes]) -> np.ndarray:
    """A hash of each word, the same on every worker."""
    names = np.empty(len(words), object)
    names[:] = words
    return pd.util.hash_array(names, categorize=False)


def spelling_keys(words: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """The key of each hashed word's chance by spelling where it stands in the given group."""
    return _key(groups.astype(np.uint64) + np.uint64(1), words) >> np.uint64(64 - KEY_BITS)


class Runs:
    """The words, pairs and triples of a batch: distinct ``keys`` in order, and where each word finds its own.

    Every text ends with its end mark, which also stands before its first word.
    """

    def __init__(self, batch: pd.Series) -> None:
        self.words, lengths = unpacked(batch["words"]), unpacked(batch["lengths"])
        self.starts = np.cumsum(lengths) - lengths
        self.learned = np.repeat(unpacked(batch["learned"]), lengths)
        names = hashed(batch["names"].split(b" "))
        word = names[self.words]
        before, second = np.roll(word, 1), np.roll(word, 2)
        second[self.starts] = word[-1]
        pair = _key(before, word)
        runs = np.concatenate([_key(np.zeros_like(word), word), pair, _key(_key(second, before), word)])
        runs = np.append(runs >> np.uint64(64 - KEY_BITS), spelling_keys(names, unpacked(batch["groups"])))
        self.keys, at = np.unique(runs, return_inverse=True)
        self.at, self.spelt = at[: 3 * len(word)].reshape(3, -1), at[3 * len(word) :]

    def own(self) -> np.ndarray:
        """How often the learned texts of the batch hold each key."""
        return np.bincount(self.at.ravel(), np.tile(self.learned, 3), len(self.keys)).astype(np.int64)

    def chances(self, sums: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
        """``CHANCES`` chances of each word, and its gate, from the corpus's count of each key."""
        word, pair, triple = sums[self.at]
        one, two = np.roll(word, 1), np.roll(pair, 1)
        two[self.starts] = one[self.starts]
        seen = np.stack([np.full_like(word, total), one, two]) - self.learned
        found = (np.stack([word, pair, triple]) - self.learned) / np.maximum(seen, 1)
        levels = np.minimum(np.log2(seen[1:] + 1), LEVELS - 1).astype(np.int64)
        return np.vstack([10.0 ** (sums[self.spelt] / -SPELT)[self.words], found]), levels[0] * LEVELS + levels[1]


def first_weights() -> np.ndarray:
    """Even weights by gate, none for a chance after words that were never seen."""
    weights = np.ones((CHANCES, LEVELS, LEVELS))
    weights[2, 0], weights[3, :, 0] = 0, 0
    return (weights / weights.sum(0)).reshape(CHANCES, -1)


def fitted(chances: np.ndarray, gate: np.ndarray, rounds: int = 8) -> np.ndarray:
    """How many words each chance accounts for, by gate, once the weights suit the given words."""
    start = first_weights()
    weights, shares = start, np.zeros_like(start)
    for _ in range(rounds if len(gate) else 0):
        parts = weights[:, gate] * chances
        parts /= np.maximum(parts.sum(0), 1e-300)
        shares = np.stack([np.bincount(gate, part, LEVELS * LEVELS) for part in parts])
        weights = (shares + start) / (shares + start).sum(0)
    return shares


def score_runs(batches: DataFrame, spelt: DataFrame, total: int, name: str) -> DataFrame:
    """``batch``, ``place``, ``known``, ``gain`` and ``score`` of every text in ``batches``.

    Each row of ``batches`` has a ``batch`` number and, for its texts, ``words``
    (numbers into the batch's distinct words), ``lengths`` and ``learned`` (1 for
    texts to count), all ``packed``; and the distinct words (``names``, joined by
    spaces) with the ``groups`` in which they stand.  ``spelt`` has ``names``,
    ``groups`` and, in ``SPELT`` parts of one, the negative log10 chance by spelling
    (``cost``) of each such word once.  ``total`` is the number of learned words.  ``known`` counts a text's words that were learned, ``gain``
    sums log10 of their counts and one, and ``score`` is the text's log10 chance.
    """
    parts = 2 * batches.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0] // PART_KEYS + 1

    def asked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, batch in frame.iterrows():
                runs = Runs(batch)
                yield asks(batch["batch"], runs.keys, runs.own(), parts)

    def told(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for names, groups, cost in zip(frame["names"], frame["groups"], frame["cost"]):
                keys = spelling_keys(hashed(names.split(b" ")), unpacked(groups))
                order = np.argsort(keys)
                yield asks(-1, keys[order], unpacked(cost)[order], parts)

    counts = answers(batches.mapInPandas(asked, ASKS).union(spelt.mapInPandas(told, ASKS)), f"{name}-counts")
    met = batches.groupBy("batch").cogroup(counts.groupBy("batch"))

    def counted(batch: pd.DataFrame, answer: pd.DataFrame) -> tuple[Runs, np.ndarray]:
        return Runs(batch.iloc[0]), sums_of(answer)[0]

    def learned(batch: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        runs, sums = counted(batch, answer)
        chances, gate = runs.chances(sums, total)
        use = runs.learned > 0
        shares = fitted(chances[:, use], gate[use]).ravel()
        return pd.DataFrame({"at": np.flatnonzero(shares), "share": shares[shares > 0]})

    weights = first_weights()
    shares = np.zeros(weights.size)
    for row in met.applyInPandas(learned, "at int, share double").groupBy("at").agg(F.sum("share").alias("share")).collect():
        shares[row["at"]] = row["share"]
    weights = weights + shares.reshape(weights.shape)
    weights /= weights.sum(0)

    def scored(batch: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        runs, sums = counted(batch, answer)
        chances, gate = runs.chances(sums, total)
        score = np.log10(np.maximum((weights[:, gate] * chances).sum(0), 1e-300))
        word = sums[runs.at[0]]
        known, gain, score = (np.add.reduceat(v, runs.starts) for v in ((word > 0).astype(np.int64), np.log10(word + 1), score))
        return pd.DataFrame(
            {"batch": batch["batch"].iloc[0], "place": np.arange(len(known)), "known": known, "gain": gain, "score": score}
        )

    return met.applyInPandas(scored, "batch long, place int, known long, gain double, score double")
