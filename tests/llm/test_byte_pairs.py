"""Byte-pair encoding against the library the rank files were made for, and back to the same text."""

from __future__ import annotations

import hashlib
import os
import random
import time

import pyarrow as pa
import tiktoken

from sql_compare import tables_root
from tripyard.llm import byte_pairs, jobs
from tripyard.llm.perfect_hash import PerfectHash

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def library():
    return tiktoken.Encoding(
        "expected", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(RANKS), special_tokens={}
    )


def test_every_key_has_its_own_slot():
    keys = {str(i).encode(): i for i in range(5000)}
    found = PerfectHash(keys)
    assert sorted(found.keys) == sorted(keys) and all(found.get(k) == v for k, v in keys.items())
    assert found.get(b"absent") is None and PerfectHash({}).get(b"") is None


def test_odd_texts_encode_as_the_library_does(spark, documents):
    pick = random.Random(7)
    texts = [None, "", " ", "\n\n  x", "it's We'LL <|endoftext|>", "a" * 3000, "ab" * 30_000, "word " * 30_000, "漢字かな🙂́é"]
    texts += ["".join(pick.choice("aabcdé's 12\n\t  漢字-") for _ in range(pick.randrange(80))) for _ in range(200)]
    docs = documents([(i, t) for i, t in enumerate(texts + texts[:5])]).withColumnRenamed("score", "ids")
    rows = byte_pairs.encode_texts(docs, RANKS).collect()
    expected = library()
    assert len(rows) == len(texts) + 5
    for row in rows:
        assert row.ids == expected.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode() and row.n_words == 7


def test_decoding_is_faster_than_reading_ids_one_by_one():
    lists = pa.array([[7, 300] * 100_000, None, [], [300]], pa.list_(pa.int32()))
    begun = time.process_time()
    decoded = byte_pairs.joined_tokens(lists, {7: b"a", 300: b"bc"})
    between = time.process_time()
    lists.to_pylist()
    assert between - begun < time.process_time() - between
    assert decoded.to_pylist() == [b"abc" * 100_000, b"", b"", b"bc"]


def test_empty_table_stays_empty(spark, documents):
    assert byte_pairs.encode_texts(documents([]), RANKS).collect() == []


def test_digests_of_all_documents(spark):
    root, expected = tables_root("odd"), library()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = jobs.encode_documents(spark, root).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        ids = expected.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
