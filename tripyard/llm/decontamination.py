"""Finding test items in training texts with a BM25 index and block-max WAND.

The test items are indexed, and every passage of every training text is the
query.  An item's score is the BM25 weight of its words in the passage over the
weight of all its words, so 1 means that the passage holds them all.  WAND
walks the postings of the passage's words in step and skips items that even the
largest weights can't lift over the threshold; maxima of small blocks of
postings skip more.  Items above the threshold are checked word by word: most
three-word runs of the question and of the answer must stand in the passage.

An item can't reach the threshold on its commoner words alone.  A passage is
passed over at once unless its rarer words give some item what must come from
them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil, log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.texts import UPPER_TO_LOWER, encoded, in_small_batches

THRESHOLD = 0.7
RARE_SHARE = 0.35
OVERLAP = 0.5
PART_ITEMS = 20_000
# Fewer words than this stand in ordinary text by chance, so such items say nothing about a leak.
LEAST_WORDS = 5
POSTINGS_BLOCK = 64
RUN = 3

_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_ANSWER = re.compile(r"(?i)\banswer\s*:|\?(?=\s)")


def plain_words(text: str | None) -> list[bytes]:
    """The words of a text in lower case and without ASCII punctuation."""
    return encoded(text).translate(UPPER_TO_LOWER, _MARKS).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """An item's question and answer as words.

    The answer follows the last question mark or ``Answer:``.  Without either,
    the last quarter of the words counts as the answer.
    """
    marks = list(_ANSWER.finditer(text))
    if marks:
        question, answer = plain_words(text[: marks[-1].end()]), plain_words(text[marks[-1].end() :])
        if question and answer:
            return question, answer
    words = plain_words(text)
    cut = len(words) - ceil(len(words) / 4)
    return words[:cut], words[cut:]


def _runs(words: list[bytes]) -> set[tuple[bytes, ...]]:
    width = min(RUN, len(words))
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} if words else set()


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of a part's three-word runs (all its words, if fewer) that stand in the passage; 1 for an empty part."""
    wanted = _runs(part)
    if not wanted:
        return 1.0
    width = len(next(iter(wanted)))
    return len(wanted.intersection(zip(*(passage[k:] for k in range(width))))) / len(wanted)


@dataclass
class ItemCounts:
    """What the weights of one item depend on in all others: their number and lengths, and how many hold each word."""

    items: int
    words: int
    longest: int
    holders: Mapping[bytes, int]

    @classmethod
    def of(cls, items: list[list[bytes]]) -> ItemCounts:
        lengths = [len(words) for words in items]
        return cls(len(items), sum(lengths), max(lengths, default=1), Counter(t for words in items for t in set(words)))


@dataclass
class Postings:
    """A word's items in order, its weight in each, the largest weight, and that of each block."""

    items: list[int]
    weights: list[float]

    def __post_init__(self) -> None:
        self.most = max(self.weights)
        self.blocks = [max(self.weights[k : k + POSTINGS_BLOCK]) for k in range(0, len(self.items), POSTINGS_BLOCK)]

    def block_end(self, at: int) -> int:
        """The last item of the block that holds a position."""
        return self.items[min((at // POSTINGS_BLOCK + 1) * POSTINGS_BLOCK, len(self.items)) - 1]


class ItemIndex:
    """BM25 postings of test items, whose weights add up to 1 for each item.

    ``counts`` covers all items if these are only a part of them.
    """

    def __init__(
        self,
        items: list[tuple[int | None, str]],
        common: Counter[bytes],
        counts: ItemCounts | None = None,
        k1: float = 1.2,
        b: float = 0.75,
    ) -> None:
        words = [(item, text, plain_words(text)) for item, text in items]
        words = [(item, text, w) for item, text, w in words if w]
        self.ids = [item for item, _, _ in words]
        self.parts = [question_and_answer(text) for _, text, _ in words]
        counts = counts or ItemCounts.of([w for _, _, w in words])
        self.longest = counts.longest
        mean, holders = counts.words / max(counts.items, 1), counts.holders
        found: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        self.rarer: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        for k, (_, _, item_words) in enumerate(words):
            length = k1 * (1 - b + b * len(item_words) / mean)
            gain = {
                t: log(1 + (counts.items - holders[t] + 0.5) / (holders[t] + 0.5)) * n * (k1 + 1) / (n + length)
                for t, n in Counter(item_words).items()
            }
            total = sum(gain.values())
            for term, weight in gain.items():
                found[term].append((k, weight / total))
            # At least RARE_SHARE of an item's score must come from the words kept here.
            left = 0.0
            for term in sorted(gain, key=lambda t: (-common[t], t)):
                left += gain[term] / total
                if left > THRESHOLD - RARE_SHARE:
                    self.rarer[term].append((k, gain[term] / total))
        self.postings = {t: Postings([k for k, _ in rows], [w for _, w in rows]) for t, rows in found.items()}

    def search(self, passage: list[bytes], threshold: float) -> list[tuple[int, float]]:
        """``(item, score)`` of every item that reaches the threshold in a passage, by block-max WAND."""
        lists = [self.postings[t] for t in set(passage) if t in self.postings]
        at = [0] * len(lists)
        ahead = [(p.items[0], k) for k, p in enumerate(lists)]
        found = []
        end = len(self.ids)

        def move(k: int, item: int) -> tuple[int, int]:
            at[k] = bisect_left(lists[k].items, item, at[k])
            return (lists[k].items[at[k]] if at[k] < len(lists[k].items) else end), k

        while True:
            ahead.sort()
            most, pivot = 0.0, -1
            for place, (item, k) in enumerate(ahead):
                if item == end:
                    break
                most += lists[k].most
                if most >= threshold:
                    pivot = place
                    break
            if pivot < 0:
                return found
            item = ahead[pivot][0]
            while pivot + 1 < len(ahead) and ahead[pivot + 1][0] == item:
                pivot += 1
            if ahead[0][0] < item:
                ahead[: pivot + 1] = [move(k, item) if now < item else (now, k) for now, k in ahead[: pivot + 1]]
            here = [k for now, k in ahead[: pivot + 1] if now == item]
            after = item + 1
            if sum(lists[k].blocks[at[k] // POSTINGS_BLOCK] for k in here) >= threshold:
                score = sum(lists[k].weights[at[k]] for k in here)
                if score >= threshold:
                    found.append((item, score))
            else:
                # The same bound holds up to the first end of these blocks, or until another list comes in.
                ends = [lists[k].block_end(at[k]) + 1 for k in here]
                after = min(ends + [now for now, _ in ahead if now > item])
            ahead = [move(k, after) if now == item else (now, k) for now, k in ahead]

    def promising(self, rare: set[bytes]) -> bool:
        """Whether some item gets enough of its score from a passage's rarer words."""
        scores: dict[int, float] = defaultdict(float)
        for word in rare:
            for item, weight in self.rarer[word]:
                scores[item] += weight
        return max(scores.values()) >= RARE_SHARE - 1e-9

    def leaks(self, text: str | None) -> list[dict]:
        """The items that a text holds, each with its best passage."""
        words = plain_words(text)
        # Passages overlap by half, so that each item lies whole in one of them.
        step = self.longest
        halves: dict[int, set[bytes]] = defaultdict(set)
        for k in [k for k, word in enumerate(words) if word in self.rarer]:
            halves[k // step].add(words[k])
        best: dict[int, dict] = {}
        for start in sorted(halves.keys() | {k - 1 for k in halves if k}):
            if not self.promising(halves.get(start, set()) | halves.get(start + 1, set())):
                continue
            passage = words[start * step : (start + 2) * step]
            for item, score in self.search(passage, THRESHOLD):
                question, answer = (overlap(part, passage) for part in self.parts[item])
                if min(question, answer) >= OVERLAP and score > best.get(item, {"score": 0.0})["score"]:
                    best[item] = {
                        "item_id": self.ids[item],
                        "first_word": start * step,
                        "score": score,
                        "question_overlap": question,
                        "answer_overlap": answer,
                    }
        return [best[item] for item in sorted(best)]


LEAK = "struct<item_id: long, first_word: long, score: double, question_overlap: double, answer_overlap: double>"


def _with_words(items: DataFrame) -> DataFrame:
    """``item_id``, ``text`` and ``words`` of each item with a text."""
    split = F.pandas_udf(lambda texts: pd.Series([plain_words(t) for t in texts], dtype=object), "array<binary>")
    return items.where("text is not null").select("item_id", "text", split("text").alias("words"))


def short_items(items: DataFrame) -> DataFrame:
    """``item_id`` and ``text`` of the items that no search looks for, as they have under ``LEAST_WORDS`` words."""
    return _with_words(items).where(F.size("words") < LEAST_WORDS).drop("words")


def item_indexes(items: DataFrame, docs: DataFrame, sample_docs: int = 500) -> Iterator[ItemIndex]:
    """Indexes of at most ``PART_ITEMS`` items each, which together hold all of ``items`` (``item_id``, ``text``) but the short ones.

    Weights and the length of passages come from all items, so they don't depend on the parts.

    A few documents tell which words are common.  This affects the speed of a
    search and never its result.
    """
    common = Counter(w for row in docs.select("text").limit(sample_docs).toLocalIterator() for w in plain_words(row[0]))
    usable = _with_words(items).where(F.size("words") >= LEAST_WORDS).distinct()
    n, words, longest = usable.agg(F.count(F.lit(1)), F.sum(F.size("words")), F.max(F.size("words"))).first()
    parts = ceil(n / PART_ITEMS * 1.1)
    held = usable.select(F.explode(F.array_distinct("words")).alias("word"))
    for part in range(parts):
        own = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        rows = sorted(own.collect(), key=lambda r: (r["item_id"] is not None, r["item_id"] or 0, r["text"]))
        wanted = own.select(F.explode("words").alias("word")).distinct()
        holders = {bytes(word): k for word, k in held.join(wanted, "word", "left_semi").groupBy("word").count().collect()}
        counts = ItemCounts(n, words, longest, holders)
        yield ItemIndex([(r["item_id"], r["text"]) for r in rows], common, counts)


def leaks_column(index: ItemIndex, docs: DataFrame) -> Column:
    """The items of an index that each text of ``docs`` holds, as an array of ``LEAK``."""
    in_small_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.leaks(t) for t in texts], dtype=object)

    return F.pandas_udf(found, f"array<{LEAK}>")("text")


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and test item in it: ``doc_id`` and the fields of ``LEAK``.

    Null and empty texts and items hold nothing.  An item without an id is reported
    with a null one.  Items of under ``LEAST_WORDS`` words are left out, as any text
    may hold them; ``short_items`` lists them.  Rows that repeat are searched and reported each.  Without items the result is empty.
    """
    found = docs.limit(0).select("doc_id", F.lit(None).cast(LEAK).alias("leak"))
    for index in item_indexes(items, docs):
        found = found.union(docs.select("doc_id", F.explode(leaks_column(index, docs)).alias("leak")))
    return found.select("doc_id", "leak.*")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a test item; all columns as they are."""
    for index in item_indexes(items, docs):
        docs = docs.where(F.size(leaks_column(index, docs)) == 0)
    return docs
