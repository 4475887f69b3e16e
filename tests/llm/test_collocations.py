"""Phrase mining against plain counting of every phrase; the small texts are made up."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from sql_compare import tables_root
from tripyard.llm import collocations


def plain_collocations(docs, least, top):
    """Every phrase of up to five words counted in a dictionary, then the definition taken literally."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    expected = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = set()
        for p, a in frequent.items():
            parts = {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}
            inside |= {part for part in parts if a >= f[part]}
        rows = []
        for p in frequent.keys() - inside:
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            expected.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(expected)


@pytest.mark.parametrize("tables,least,top", [("sf0.01", 30, 2000), ("odd", 8, 50)])
def test_whole_tables(spark, tables, least, top):
    docs = spark.read.parquet(f"{tables_root(tables)}/documents.parquet").select("lang", "text")
    found = collocations.collocations(docs, least, top)
    assert sorted(map(tuple, found.collect())) == plain_collocations(map(tuple, docs.collect()), least, top)


def test_odd_texts_in_small_parts(spark, documents, monkeypatch):
    monkeypatch.setattr(collocations, "STRETCH_BYTES", 60)
    texts = ["Ha ha ha ha ha ha ha", "one two  three\tfour five six seven", "one two, three four", "Füße und Füße", "a\x1fb c\r\nd e", None, "", " .,\n "]
    docs = [(i, text, lang) for i, (text, lang) in enumerate([(t, g) for t in texts for g in ("en", None, "und", "")] * 3)]
    docs += [(900, "x y " * 30_000, "en"), (901, "p q. " * 30_000, "fr")]
    found = collocations.collocations(documents(docs), 3, 40)
    assert sorted(map(tuple, found.collect())) == plain_collocations([(d[2], d[1]) for d in docs], 3, 40)


def test_empty_table(spark, documents):
    assert collocations.collocations(documents([])).collect() == []
