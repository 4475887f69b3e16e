"""Ranked search against SQL over whole tables and a plain count over odd rows; all texts are made up."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import duckdb
import pytest

from sql_compare import assert_same_as_sql, tables_root
from tripyard.llm import jobs, lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(docs, items, top):
    def split(text):
        return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in counts]
    n_docs, n_terms = sum(n > 0 for n in sizes), sum(sizes)
    held_by = Counter(term for _, c in counts for term in c)
    rows = []
    for item_id, text in items:
        scores = []
        for (doc_id, c), n in zip(counts, sizes):
            m = 75 + 25 * n * n_docs // n_terms if n else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by[t] + 1)))
                * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in split(text)
                if t in c
            )
            if score:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        rows += [
            (item_id, rank, None if doc_id == math.inf else doc_id, -score)
            for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)
        ]
    return Counter(rows)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_search_matches_sql(spark, tables):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS FROM '{os.path.join(tables_root(tables), name)}.parquet'")
    assert_same_as_sql(jobs.search_documents(spark, tables_root(tables)), con, jobs.SEARCH_DOCUMENTS_SQL)


def test_odd_rows_and_small_slices(spark, documents, monkeypatch):
    monkeypatch.setattr(lexical_search, "SLICE_SCORES", 40)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 30)
    docs = [(i, f"red fox number {i % 7} und Füße {'jumps ' * (i % 4)}") for i in range(120)]
    docs += [(200, None), (201, ""), (202, "?!"), (None, "red jumps"), (7, docs[7][1]), (203, "fox " * 50_000)]
    items = [(1, "RED fox"), (1, "jumps jumps"), (2, "RED fox"), (3, None), (4, ""), (5, "absent"), (None, "füße 3 red"), (6, "FÜßE 3")]
    found = lexical_search.search(
        documents(docs), spark.createDataFrame(items, "item_id long, text string"), top=5
    )
    assert Counter(map(tuple, found.collect())) == plain_search(docs, items, 5)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "fox")], "item_id long, text string")
    assert lexical_search.search(documents([]), items).collect() == []
    assert lexical_search.search(documents([(1, "fox")]), items.limit(0)).collect() == []
