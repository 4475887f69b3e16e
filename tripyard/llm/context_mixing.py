"""Probabilities of texts from logistic mixing of hashed-context bit predictors.

A text is a row of lower-case words and one end mark.  Each word is spelled bit
by bit, closed by a space.  Several predictors give each bit's chance from
counts found under a hash of what came before in the word: the last one, two or
three bytes, or all of them.  Each hash also holds the text's group, such as its
language, as far as it shows: it is that of the last common word which belongs
to one group.  A gate that depends on how much the longest
contexts have seen picks a set of weights, the weighted logits are added, and a
table of observed against predicted chances refines the sum.  Weights and table
are learned online, one small batch of words after the other, on counts without
the word at hand.

All counts come from the whole training part of the corpus and are kept in Spark
tables that grow with it, as do the words that train the weights.  Words are
counted once and the predictors learn from the counted words, so the expensive
step sees each distinct word, not each occurrence.  ``word_runs`` then mixes the
chance by spelling with those after the words before, for each occurrence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.shared_counts import ASKS, PART_KEYS, answers, asks, packed, sums_of, unpacked
from tripyard.llm.texts import in_small_batches, lower_words, stored
from tripyard.llm.word_runs import SPELT, score_runs

END = b"\n"  # can't occur in a word
ORDERS = 4
GATES = 32
STEPS = 25  # points of the refining table, at logits from -12 to 12
WORDS_AT_ONCE = 50_000
MOST_GROUPS = 8
RESULTS = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
COMMON_WORDS = 200_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


def spelled(words: list[bytes], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the words, each closed by a space; where each word starts; and ``ORDERS`` context hashes per byte.

    ``groups`` has the group in which each word stands.
    """
    flat = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    starts = np.cumsum(lengths) - lengths
    start = np.repeat(starts, lengths)
    place = np.arange(len(flat)) - start
    value = flat.astype(np.uint64) + np.uint64(1)
    contexts = np.zeros((ORDERS, len(flat)), np.uint64)
    for back in range(1, ORDERS):
        seen = np.zeros_like(value)
        seen[back:] = value[:-back]
        seen[place < back] = 0
        contexts[back:] += seen << np.uint64(9 * (back - 1))
    # The last context is a polynomial over the word so far, the same wherever the word lies.
    power = np.cumprod(np.full(len(flat), _ODD))
    inverse = np.cumprod(np.full(len(flat), _ODD_INVERSE))
    upto = np.cumsum(value * power) - value * power
    contexts = np.roll(contexts, -1, axis=0)
    contexts[ORDERS - 1] = (upto - upto[start]) * inverse[start]
    group = np.repeat(groups.astype(np.uint64) << np.uint64(40), lengths)
    salted = (contexts + group + np.arange(1, ORDERS + 1, dtype=np.uint64)[:, None]) * _MIX
    return flat, starts, salted ^ (salted >> np.uint64(29))


def bit_counts(flat: np.ndarray, paths: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each of the eight bits: the bit, the bits before it in the byte, and how often each order saw a one, and anything.

    ``paths`` has, for 0 to 8 first bits of each byte, how often each order's context was followed by them.
    """
    node = np.ones(len(flat), np.int64)
    for k in range(8):
        bit = ((flat >> (7 - k)) & 1).astype(np.int64)
        yield bit, node, np.where(bit, paths[k + 1], paths[k] - paths[k + 1]), paths[k]
        node = node * 2 + bit


def _levels(seen: np.ndarray) -> np.ndarray:
    """How often contexts were seen, as a logarithm from 0 to 7."""
    return np.minimum(np.log2(seen + 1), 7).astype(np.uint8)


def _logits(ones: np.ndarray, seen: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.05) / (seen - ones + 0.05))


def _between(logit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table point below a logit and how far on the next one it lies."""
    place = logit + STEPS // 2
    below = place.astype(np.int64)
    return below, place - below


def beginnings(flat: np.ndarray, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """For each byte, the first one that ends the same beginning of a word, among words next to each other in a group."""
    lengths = np.diff(np.append(starts, len(flat)))
    at = np.arange(len(flat))
    start = np.repeat(starts, lengths)
    before = np.repeat(np.append(0, lengths[:-1]), lengths)
    same_group = np.repeat(np.append(False, groups[1:] == groups[:-1]), lengths)
    differs = (at - start >= before) | (flat[at - before] != flat) | ~same_group
    differences = np.cumsum(differs)
    new = differences > (differences - differs)[start]
    # Bytes at the same place in their words, one word after the other: each belongs to the last new one.
    place = at - start
    order = np.argsort(place.astype(np.min_scalar_type(int(place.max(initial=0)))), kind="stable")
    first = np.empty_like(at)
    first[order] = order[np.maximum.accumulate(np.where(new[order], at, 0))]
    return first


class Spellings:
    """A batch of distinct words with their counts, and the ``keys`` of all bytes after their contexts.

    A byte's chance depends on the word up to it alone.  So words that begin alike
    and follow each other share these bytes: ``flat`` has each once, and ``shared``
    says where each byte of each word is found there.
    """

    def __init__(self, batch: pd.Series) -> None:
        groups, self.n = unpacked(batch["groups"]), unpacked(batch["n"])
        flat, self.starts, contexts = spelled(batch["names"].split(b" "), groups)
        self.ends = np.append(self.starts[1:], len(flat))
        once, self.shared = np.unique(beginnings(flat, self.starts, groups), return_inverse=True)
        self.flat = flat[once]
        self.keys, key = np.unique(contexts[:, once] >> np.uint64(16) << np.uint64(8) | self.flat, return_inverse=True)
        self.key = key.reshape(ORDERS, -1)

    @property
    def at(self) -> np.ndarray:
        """Where the keys of each byte of each word lie in ``keys``."""
        return self.key[:, self.shared]

    def uses(self) -> np.ndarray:
        """How often each byte of ``flat`` was learned."""
        return np.bincount(self.shared, np.repeat(self.n, self.ends - self.starts), len(self.flat))

    def own(self) -> np.ndarray:
        """How often the words hold each key."""
        return np.bincount(self.key.ravel(), np.tile(self.uses(), ORDERS), len(self.keys)).astype(np.int64)


@dataclass
class BitModel:
    """Mixing weights by gate, and the refining table."""

    weights: np.ndarray
    refined: np.ndarray

    def mixed(self, logits: np.ndarray, levels: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, ...]:
        """Chance of a one after refining, the logit before, and the gate, from the last two orders' ``levels``."""
        gate = levels[1].astype(np.int64) * 4 + levels[0] // 2
        total = np.zeros(len(node), np.float32)
        for order in range(ORDERS):
            total += self.weights[order, gate] * logits[order]
        total = np.clip(total, -11.5, 11.5)
        below, on = _between(total)
        refined = self.refined.ravel()
        at = node * STEPS + below
        chance = (1 / (1 + np.exp(-total)) + refined[at] * (1 - on) + refined[at + 1] * on) / 2
        return np.clip(chance, 1e-6, 1 - 1e-6), total, gate

    def word_scores(self, spellings: Spellings, sums: np.ndarray) -> np.ndarray:
        """log10 of each word's probability where it stands in a text of its group."""
        score = np.zeros(len(spellings.flat))
        for part in np.array_split(np.arange(len(score)), len(score) // 50_000 + 1):
            for bit, node, ones, seen in bit_counts(spellings.flat[part], sums[:, spellings.key[:, part]]):
                one = self.mixed(_logits(ones, seen), _levels(seen[-2:]), node)[0]
                score[part] += np.log10(np.where(bit, one, 1 - one))
        return np.add.reduceat(score[spellings.shared], spellings.starts)


def first_model() -> BitModel:
    """Even weights, and a table that refines nothing."""
    centre = (1 / (1 + np.exp(-(np.arange(STEPS) - STEPS // 2.0)))).astype(np.float32)
    return BitModel(np.full((ORDERS, GATES), 1.0 / ORDERS, np.float32), np.tile(centre, (256, 1)))


def learn_mixing(spellings: Spellings, sums: np.ndarray, seed: int = 3) -> tuple[np.ndarray, ...]:
    """Weights learned online from all learned words of a batch, how much each gate saw, and the refining table's hits and tries.

    Each word counts as often as it was learned, and bytes that words share as often as all of these.
    """
    model, rng = first_model(), np.random.default_rng(seed)
    hits, tries, use = np.zeros(256 * STEPS), np.zeros(256 * STEPS), np.zeros(GATES)
    words = np.count_nonzero(spellings.n)
    weight = spellings.uses() / max(spellings.n.sum() / max(words, 1), 1)
    learned = np.flatnonzero(weight)
    squares = np.full((ORDERS, GATES), 1e-3)
    # At least a hundred steps, if there are words enough, and at most a thousand words a step.
    steps = max(words // 1_000, min(words // 20, 100), 1)
    for batch in np.array_split(rng.permutation(learned), steps) if words else ():
        load = weight[batch]
        slope = np.zeros((ORDERS, GATES))
        for bit, node, ones, seen in bit_counts(spellings.flat[batch], sums[:, spellings.key[:, batch]]):
            # Counts as they would be without this occurrence of the word.
            others = np.maximum(seen - 1, 0)
            logits = _logits(np.clip(ones - bit, 0, others), others)
            _, total, gate = model.mixed(logits, _levels(others[-2:]), node)
            error = load * (bit - 1 / (1 + np.exp(-total)))
            for order in range(ORDERS):
                slope[order] += np.bincount(gate, error * logits[order], GATES)
            use += np.bincount(gate, load, GATES)
            below, on = _between(total)
            for point, share in ((below, load * (1 - on)), (below + 1, load * on)):
                hits += np.bincount(node * STEPS + point, share * bit, len(hits))
                tries += np.bincount(node * STEPS + point, share, len(tries))
        squares += slope**2
        model.weights += (0.05 * slope / np.sqrt(squares)).astype(np.float32)
    return model.weights * use, use, hits.reshape(256, STEPS), tries.reshape(256, STEPS)


def count_words(docs: DataFrame) -> DataFrame:
    """``group``, ``word`` (lower-case bytes, with the end mark) and its count ``n`` over all texts of ``docs``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[int, Counter[bytes]] = {}

        def rows() -> Iterator[pd.DataFrame]:
            for group, found in counts.items():
                yield pd.DataFrame({"group": group, "word": list(found), "n": list(found.values())})
            counts.clear()

        for batch in batches:
            for group, text in zip(batch["group"], batch["text"]):
                own = counts.setdefault(group, Counter())
                own.update(lower_words(text))
                own[END] += 1
                if sum(map(len, counts.values())) > 500_000:
                    yield from rows()
        yield from rows()

    found = docs.select("group", "text").mapInPandas(counted, "group int, word binary, n long")
    return found.groupBy("group", "word").agg(F.sum("n").alias("n"))


def spell_words(words: DataFrame, name: str) -> DataFrame:
    """``names``, ``groups`` and ``cost`` of all words, in batches, from counts of every context in the corpus.

    ``words`` has ``group``, ``word`` and ``n``, how often the word was learned in
    the group.  ``cost`` is the negative log10 chance of each word in ``SPELT`` parts
    of one.  Every batch learns weights, and their mean serves all.
    """

    def gathered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, held = count(TaskContext.get().partitionId() << 32), []

        def row() -> pd.DataFrame:
            part = pd.concat(held)
            held.clear()
            columns = {"batch": next(number), "n_bytes": int(part["word"].map(len).sum()), "names": b" ".join(part["word"])}
            return pd.DataFrame([columns | {c: packed(part[c].to_numpy(np.int64)) for c in ("group", "n")}])

        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= WORDS_AT_ONCE:
                yield row()
        if sum(map(len, held)):
            yield row()

    # In order, words that begin alike come together.
    batches = stored(
        words.orderBy("group", "word").mapInPandas(gathered, "batch long, n_bytes long, names binary, group binary, n binary").withColumnRenamed("group", "groups"),
        f"{name}-words",
    )
    parts = 2 * batches.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0] // PART_KEYS + 1

    def asked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, batch in frame.iterrows():
                spellings = Spellings(batch)
                yield asks(batch["batch"], spellings.keys, spellings.own(), parts)

    contexts = answers(batches.mapInPandas(asked, ASKS), f"{name}-contexts", tuple(range(8, -1, -1)))
    met = batches.groupBy("batch").cogroup(contexts.groupBy("batch"))

    def learned(batch: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        found = np.concatenate([v.ravel() for v in learn_mixing(Spellings(batch.iloc[0]), sums_of(answer, 9))])
        return pd.DataFrame({"at": np.flatnonzero(found), "v": found[found != 0]})

    sums = np.zeros(ORDERS * GATES + GATES + 2 * 256 * STEPS)
    for at, v in met.applyInPandas(learned, "at int, v double").groupBy("at").agg(F.sum("v")).collect():
        sums[at] = v
    weights, use, hits, tries = np.split(sums, np.cumsum([ORDERS * GATES, GATES, 256 * STEPS]))
    model = first_model()
    model.weights = ((model.weights + weights.reshape(ORDERS, GATES)) / (1 + use)).astype(np.float32)
    model.refined = ((model.refined * 50 + hits.reshape(256, STEPS)) / (50 + tries.reshape(256, STEPS))).astype(np.float32)

    def scored(batch: pd.DataFrame, answer: pd.DataFrame) -> pd.DataFrame:
        cost = -SPELT * model.word_scores(Spellings(batch.iloc[0]), sums_of(answer, 9))
        return batch[["names", "groups"]].assign(cost=[packed(np.rint(cost).astype(np.int64))])

    return met.applyInPandas(scored, "names binary, groups binary, cost binary")


@dataclass
class CommonWords:
    """The most frequent words, and the group that nearly owns each (-1: none)."""

    joined: bytes
    owners: np.ndarray


class TextNumberer:
    """Numbers the words of texts by word and by the group in which they stand; keeps the words it has met."""

    def __init__(self, common: CommonWords) -> None:
        self.owner = dict(zip(common.joined.split(b" ") if common.joined else [], common.owners.tolist()))
        self.forget()

    def forget(self) -> None:
        self.ids: dict[bytes, int] = {}
        self.words: list[bytes] = []
        self.owners = np.zeros(0, np.int64)

    def number(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, bytes, np.ndarray]:
        """Each word's number among the distinct ones, each text's length, and the distinct words with their groups.

        A word that stands in two groups counts as two.
        """
        if len(self.words) > 250_000:
            self.forget()
        rows = [lower_words(text) + [END] for text in texts]
        flat = list(chain.from_iterable(rows))
        known = len(self.words)
        self.words.extend(set(flat).difference(self.ids))
        new = self.words[known:]
        self.ids.update(zip(new, range(known, len(self.words))))
        self.owners = np.append(self.owners, np.array([self.owner.get(w, -1) for w in new], np.int64))
        ids = np.fromiter(map(self.ids.__getitem__, flat), np.int64, len(flat))
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        groups = self.standing(self.owners[ids], np.repeat(np.cumsum(lengths) - lengths, lengths))
        distinct, numbers = np.unique(ids * MOST_GROUPS + groups, return_inverse=True)
        names = b" ".join([self.words[i] for i in distinct // MOST_GROUPS])
        return numbers, lengths, names, distinct % MOST_GROUPS

    @staticmethod
    def standing(owners: np.ndarray, start: np.ndarray) -> np.ndarray:
        """The group in which each word stands: that of the last word before it, in its text, which has one; else 0."""
        place = np.arange(len(owners))
        last = np.maximum.accumulate(np.where(owners >= 0, place, -1))
        before = np.append(-1, last[:-1])
        return np.where(before >= start, owners[before], 0)


def numbered_groups(docs: DataFrame, group: str | None) -> Column:
    """A number for each of the most frequent values of a column, from 0; the rest share the last number."""
    if group is None:
        return F.lit(0)
    value = F.coalesce(F.col(group).cast("string"), F.lit(""))
    top = docs.groupBy(value.alias("v")).count().orderBy(F.desc("count"), "v").limit(MOST_GROUPS - 1).collect()
    number = F.lit(MOST_GROUPS - 1)
    for k, row in enumerate(top):
        number = F.when(value == row["v"], k).otherwise(number)
    return number


def score_texts(
    docs: DataFrame, training: Column, group: str | None = None, common_words: int = COMMON_WORDS, name: str = "word-scores"
) -> DataFrame:
    """``docs`` rows with their probability under the bit model and under plain word counts.

    ``training`` is true for rows to learn from.  ``group`` names a column, such
    as the language, whose values have vocabularies of their own; it is read of
    training rows alone.  The result has the columns of ``docs`` except ``text``,
    and ``n_tokens`` (words and the end mark), ``n_known`` (those that occur in
    training), ``train_tokens``, ``base_score`` (log10 probability under smoothed
    word counts), ``score`` (log10 probability under the model) and
    ``bits_per_byte``.  Null texts count as empty ones, which hold the end mark
    alone.

    Columns of ``docs`` that already have these names are replaced.

    The ``common_words`` most frequent words go to every worker, to tell the group
    in which a word stands.  The score of a word mixes its spelling with its own
    count and with what followed the one and two words before it in training.  For
    a training row, these counts leave out the word at hand; its spelling doesn't.
    """
    learned = in_small_batches(docs).where(training)
    by_group = stored(
        count_words(learned.select(numbered_groups(learned, group).cast("int").alias("group"), "text")), f"{name}-groups"
    )
    groups = range(MOST_GROUPS)
    vocabulary = stored(
        by_group.groupBy("word").agg(
            F.sum("n").alias("n"), *(F.sum(F.when(F.col("group") == g, F.col("n")).otherwise(0)).alias(f"g{g}") for g in groups)
        ),
        f"{name}-vocabulary",
    )
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    head = vocabulary.orderBy(F.desc("n"), "word").limit(common_words).toArrow()
    counts = head["n"].to_numpy()
    shares = np.array([head[f"g{g}"].to_numpy() for g in groups]).reshape(MOST_GROUPS, -1)
    owners = np.where(shares.max(0) >= 0.9 * counts, shares.argmax(0), -1)
    owners[counts < 5] = -1
    shared = docs.sparkSession.sparkContext.broadcast(CommonWords(b" ".join(head["word"].to_pylist()), owners))
    names = ["batch", "place", "n", "n_words", "words", "lengths", "learned", "names", "groups"]

    def numbered(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        numberer = TextNumberer(shared.value)
        number = count(TaskContext.get().partitionId() << 32)
        for texts, learned in batches:
            frames, start = [], 0
            for part in _of_size(texts, 2_000_000):
                words, lengths, distinct, groups = numberer.number(part)
                own = learned.to_numpy(np.int64)[start : start + len(part)]
                start += len(part)
                # The first text's row carries the words of the whole part.
                whole = [len(words), packed(words), packed(lengths), packed(own), distinct, packed(groups)]
                frame = pd.DataFrame({"batch": next(number), "place": range(len(part)), "n": lengths})
                for column, value in zip(names[3:], whole):
                    frame[column] = pd.Series([value] + [None] * (len(part) - 1), dtype=object)
                frames.append(frame)
            yield pd.concat(frames) if frames else pd.DataFrame(columns=names)

    others = [c for c in docs.columns if c != "text" and c not in RESULTS]
    types = ["long", "int", "long", "long", *["binary"] * 5]
    numbers = F.pandas_udf(numbered, ", ".join(map(" ".join, zip(names, types))))("text", F.coalesce(training, F.lit(False)))
    size = F.octet_length(F.coalesce("text", F.lit("")))
    rows = stored(docs.select(F.struct(*others).alias("row"), size.alias("bytes"), numbers.alias("s")), name)
    batches = rows.where("s.words is not null").select("s.batch", *(f"s.{c}" for c in names[3:]))

    def standing(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for words, of in zip(frame["names"], frame["groups"]):
                yield pd.DataFrame({"group": unpacked(of), "word": words.split(b" "), "n": 0})

    met = batches.select("names", "groups").mapInPandas(standing, "group int, word binary, n long")
    spelt = spell_words(by_group.union(met).groupBy("group", "word").agg(F.sum("n").alias("n")), name)
    runs = score_runs(batches, spelt, total, name).select(F.struct("batch", "place").alias("_at"), F.struct("known", "gain", "score").alias("r"))
    divisor = float(np.log10(total + distinct + 1))
    return rows.join(runs, F.struct("s.batch", "s.place") == F.col("_at")).select(
        "row.*",
        F.col("s.n").alias("n_tokens"),
        F.col("r.known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("r.gain") - F.col("s.n") * divisor).alias("base_score"),
        F.col("r.score").alias("score"),
        (-F.col("r.score") * float(np.log2(10)) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"),
    )


def _of_size(texts: Iterable[str | None], most: int) -> Iterator[list[str | None]]:
    """The texts in lists of about ``most`` characters."""
    part: list[str | None] = []
    size = 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= most:
            yield part
            part, size = [], 0
    if part:
        yield part
