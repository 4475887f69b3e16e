"""Rows keep columns of any name, also of names that the operators use themselves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripyard.llm import context_mixing, jaccard_join, sharding
from tripyard.llm.texts import labelled_sample

NAMES = ["_key", "_gone", "_again", "row_key", "row", "kept", "_before", "_tie", "_place", "_part", "_to", "to", "_id", "_label", "_bytes", "bytes", "_at", "s", "r"]
TEXTS = ["one two three four five six", "one two three four five six", "seven eight nine ten eleven twelve", "", None]


@pytest.fixture
def crowded(documents):
    docs = documents(list(enumerate(TEXTS))).select("doc_id", "text")
    return docs.select("*", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in NAMES])


def _kept_names(frame, ids):
    rows = frame.collect()
    assert sorted(r.doc_id for r in rows) == ids
    assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in NAMES)


def test_one_of_each_keeps_all_columns(crowded):
    found = jaccard_join.keep_one_of_each(crowded)
    assert found.columns == crowded.columns
    _kept_names(found, [0, 2, 3, 4])
    _kept_names(jaccard_join.keep_one_of_each(crowded.union(crowded.where("doc_id = 0"))), [0, 2, 3, 4])


def test_shards_keep_all_columns(crowded):
    found = sharding.shard_rows(crowded, 2, ["doc_id", "text"])
    assert found.columns == [*crowded.columns, "shard", "slot"]
    _kept_names(found, [0, 1, 2, 3, 4])


def test_scores_keep_all_columns(crowded):
    _kept_names(context_mixing.score_texts(crowded, F.lit(True)), [0, 1, 2, 3, 4])


def test_labelled_sample_of_crowded_rows(crowded, spark):
    labels = spark.createDataFrame([(0, 1), (2, 0), (9, 1), (None, 1)], "doc_id long, quality int")
    found = labelled_sample(crowded, labels, "quality", 10).collect()
    assert sorted((r.text, r.quality) for r in found) == [(TEXTS[0], 1), (TEXTS[2], 0)]
