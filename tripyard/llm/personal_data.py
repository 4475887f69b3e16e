"""Personal data in texts, made consistent within each document by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Words with a digit or an ``@`` then form a conditional random field over the
labels none, email, ip, card and phone: neighbours in the text are linked, and
so is each word with the next one that holds the same digits or letters, however
far away.  Loopy message passing settles the labels of a document together.  A
number that the patterns miss is found if its form is usually personal data, or
if it repeats one that was found elsewhere in the document.

The field is trained piece by piece: its potentials are smoothed logarithms of
how often forms, neighbours and repeats carry each label over all documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.texts import in_small_batches, span_digest, span_text, stored

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0 is none

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_MARKED = re.compile(r"[^\x20\x09-\x0D]*?[0-9@][^\x20\x09-\x0D]*")

Span = tuple[str, int, int]


def _emails(text: str) -> list[Span]:
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
            after = domain.end()
        at = text.find("@", max(after, at + 1))
    return found


def _small(part: str) -> bool:
    value = part.lstrip("0")
    return len(value) < 3 or len(value) == 3 and value <= "255"


def _passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def base_personal_data(text: str) -> list[Span]:
    """``(kind, start, end)`` of all that the patterns find, by kind and then start."""
    found = _emails(text)
    if not _DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and _passes_luhn(d):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def word_form(word: str) -> str:
    """A word's form: digits as 9, letters as a or A, runs of letters and runs of over four digits shortened."""
    form = re.sub(r"[a-z]+", "a", re.sub(r"[0-9]", "9", word))
    form = re.sub(r"[^\x00-\x7F]+", "x", re.sub(r"[A-Z]+", "A", form))
    return re.sub(r"9{5,}", "99999", form).strip(".,;:!?\"'")[:24]


def marked_words(text: str, base: list[Span]) -> list[tuple[int, int, int, str, str]]:
    """``(start, end, label, form, key)`` of each word with a digit or ``@``; equal keys mark repeats.

    Marks around a word such as a final comma aren't part of it.
    """
    spans = sorted((start, end, KINDS.index(kind) + 1) for kind, start, end in base)
    found, k = [], 0
    for m in _MARKED.finditer(text):
        word = m[0].strip("()[]{}<>.,;:!?\"'")
        if not word:
            continue
        start = m.start() + m[0].index(word)
        end = start + len(word)
        while k < len(spans) and spans[k][1] <= start:
            k += 1
        label = spans[k][2] if k < len(spans) and spans[k][0] < end else 0
        key = word.lower() if "@" in word else re.sub(r"[^0-9A-Za-z]", "", word).lower()
        found.append((start, end, label, word_form(word), key))
    return found


def repeats(keys: list[str]) -> list[tuple[int, int]]:
    """Each word's place with that of the next word of the same key; keys under four characters don't link."""
    last: dict[str, int] = {}
    links = []
    for i, key in enumerate(keys):
        if len(key) >= 4:
            if key in last:
                links.append((last[key], i))
            last[key] = i
    return links


@dataclass(frozen=True)
class Field:
    """Potentials of the random field: by form, for neighbours and for repeats."""

    forms: dict[str, np.ndarray]
    unknown: np.ndarray
    neighbours: np.ndarray
    repeats: np.ndarray

    def label_chances(self, forms: list[str], labels: list[int], keys: list[str], rounds: int = 8) -> np.ndarray:
        """Chance of each label for each word after message passing; words that the patterns labelled keep theirs."""
        own = np.array([self.forms.get(f, self.unknown) for f in forms])
        for i, label in enumerate(labels):
            if label:
                own[i] = np.where(np.arange(LABELS) == label, 0.0, -30.0)
        chain, skips = list(pairwise(range(len(forms)))), repeats(keys)
        if not chain:
            return _normal(own)
        edges = np.array(chain + skips)
        tables = np.array([self.neighbours] * len(chain) + [self.repeats] * len(skips))
        source, target = np.concatenate([edges[:, 0], edges[:, 1]]), np.concatenate([edges[:, 1], edges[:, 0]])
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), LABELS))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, messages)
            outgoing = (belief[source] - messages[back])[:, :, None] + tables
            top = outgoing.max(1)
            new = np.log(np.exp(outgoing - top[:, None, :]).sum(1)) + top
            messages = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))
        belief = own.copy()
        np.add.at(belief, target, messages)
        return _normal(belief)


def _normal(scores: np.ndarray) -> np.ndarray:
    chances = np.exp(scores - scores.max(1, keepdims=True))
    return chances / chances.sum(1, keepdims=True)


def found_personal_data(text: str) -> Column:
    """Counts, digest and list of a text's base spans, and its marked words as parallel lists."""

    def one(value: str | None) -> tuple:
        base = base_personal_data(value or "")
        marked = marked_words(value, base) if base or value and _DIGIT.search(value) else []
        kinds = [kind for kind, _, _ in base]
        columns = [list(c) for c in zip(*marked)] or [[], [], [], [], []]
        return (*(kinds.count(k) for k in KINDS), span_digest(base), span_text(base), *columns)

    names = [f"n_{k}" for k in KINDS] + ["base_sha256", "base", "starts", "ends", "labels", "forms", "keys"]
    types = ["long"] * 4 + ["string"] * 2 + ["array<long>"] * 3 + ["array<string>"] * 2

    def frame(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(t) for t in texts], columns=names)

    return F.pandas_udf(frame, ", ".join(f"{n} {t}" for n, t in zip(names, types)))(text)


def train_field(words: DataFrame, most_forms: int = 5000) -> Field:
    """The field's potentials from all of ``words`` (lists ``labels``, ``forms`` and ``keys`` for each document).

    The ``most_forms`` commonest forms get potentials of their own; rarer ones
    share that of an unknown form, which is rather no personal data.
    """

    def pairs(labels: pd.Series, keys: pd.Series) -> pd.Series:
        def counts(own: np.ndarray, own_keys: np.ndarray) -> np.ndarray:
            table = np.zeros((2, LABELS, LABELS), np.int64)
            own = np.asarray(own, np.int64)
            np.add.at(table[0], (own[:-1], own[1:]), 1)
            for i, j in repeats(list(own_keys)):
                # A repeat that the patterns label in one place alone says nothing: the other may be missed.
                table[1, own[i], own[j]] += (own[i] > 0) == (own[j] > 0)
            return table.ravel()

        return pd.Series([counts(a, b) for a, b in zip(labels, keys)])

    cells = 2 * LABELS * LABELS
    sums = words.select(F.pandas_udf(pairs, "array<long>")("labels", "keys").alias("p")).agg(
        *(F.coalesce(F.sum(F.col("p")[i]), F.lit(0)).alias(f"c{i}") for i in range(cells))
    )
    table = np.array(sums.first(), float).reshape(2, LABELS, LABELS) + 0.1
    common = (
        words.select(F.explode(F.arrays_zip("forms", "labels")).alias("w"))
        .groupBy("w.forms")
        .agg(F.count(F.lit(1)).alias("n"), *(F.count_if(F.col("w.labels") == k).alias(f"l{k}") for k in range(LABELS)))
        .orderBy(F.desc("n"), "forms")
        .limit(most_forms)
        .collect()
    )
    prior = np.array([0.9] + [0.1 / len(KINDS)] * len(KINDS))
    return Field(
        {r["forms"]: np.log((np.array(r[2:], float) + 2 * prior) / (r["n"] + 2)) for r in common},
        np.log(prior),
        *(np.log(t * t.sum() / np.outer(t.sum(1), t.sum(0))) for t in table),
    )


def scan_personal_data(docs: DataFrame, sure: float = 0.9, name: str = "personal-data") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, counts and digest of base spans, and all spans.

    ``spans`` lists ``kind:start:end`` by kind and start; positions are code
    points.  The field adds words whose label reaches the chance ``sure``.  Null
    and empty texts have no spans.  Rows that repeat are scanned and returned each.
    """
    scanned = stored(
        in_small_batches(docs).select("doc_id", found_personal_data("text").alias("found")).select("doc_id", "found.*"), name
    )
    field = train_field(scanned.where(F.size("labels") > 0).select("labels", "forms", "keys"))

    def all_spans(base: str, starts, ends, labels, forms, keys) -> str:
        if not len(starts):
            return base
        chances = field.label_chances(list(forms), [int(x) for x in labels], list(keys))
        spans = [(kind, int(a), int(b)) for kind, a, b in (s.split(":") for s in base.split(",") if s)]
        for start, end, label, chance in zip(starts, ends, labels, chances):
            best = int(chance.argmax())
            if not label and best and chance[best] >= sure:
                spans.append((KINDS[best - 1], int(start), int(end)))
        return span_text(sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))

    def settled(
        base: pd.Series, starts: pd.Series, ends: pd.Series, labels: pd.Series, forms: pd.Series, keys: pd.Series
    ) -> pd.Series:
        return pd.Series([all_spans(*row) for row in zip(base, starts, ends, labels, forms, keys)], dtype=object)

    spans = F.pandas_udf(settled, "string")("base", "starts", "ends", "labels", "forms", "keys")
    return scanned.select("doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", spans.alias("spans"))
