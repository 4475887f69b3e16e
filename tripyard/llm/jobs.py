"""Ready-made jobs over a folder that holds ``documents``, ``labels`` and ``benchmark`` as Parquet.

Each takes ``(spark, tables_root)``, runs one text operator over the whole
table with its production settings, and returns one row for each document
unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import (
    byte_pairs,
    collocations,
    compression_quality,
    context_mixing,
    decontamination,
    jaccard_join,
    lexical_search,
    personal_data,
    quality_rules,
    secret_scan,
    sharding,
    source_mixing,
    token_counts,
)
from tripyard.llm.texts import remainder, stored


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard (0 to 7) and slot in a reproducible shuffle with equal row counts per shard."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    sharded = sharding.shard_rows(rows, 8, ["doc_id", "text_crc32", "size"])
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes of every document, with its source's size and target."""
    docs = _table(spark, root, "documents")
    tickets = stored(
        docs.select(
            "doc_id", "source", source_mixing.word_count().alias("size"),
            source_mixing.ticket("doc_id", "text").alias("ticket"),
        ),
        "mix-sources",
    )
    cuts = source_mixing.mixing_cuts(tickets, source_mixing.source_targets(tickets), "mix-sources")
    mixed = source_mixing.with_copies(tickets, cuts, F.col("ticket"))
    return mixed.select(
        "doc_id", "size", F.col("mix_source_size").alias("source_size"), F.col("mix_target").alias("target"),
        (F.col("size") * F.col("mix_copies")).alias("taken"), F.col("mix_copies").alias("copies"), "source",
    )


def count_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document under the 32,000-piece vocabulary in ``$TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, model).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def judge_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document and whether the fixed and learned rules keep it."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    rules = quality_rules.learn_quality_rules(docs, labels)
    return quality_rules.judge_quality(docs.select("doc_id", "text"), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rule",
    )


def scan_document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document; each document counts as a repository and its source as the owner."""
    return secret_scan.scan_secrets(_table(spark, root, "documents"))


def scan_document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers of every document."""
    return personal_data.scan_personal_data(_table(spark, root, "documents"))


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's chance of being good text, learned without a fixed quarter of the ids."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").where(remainder("doc_id", 4) != 2)
    model = compression_quality.learn_quality(docs, labels)
    return compression_quality.with_quality_score(docs, model).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score", "predicted"
    )


def score_document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log10 probability, learned without a fixed seventh of the ids."""
    held_out = remainder("doc_id", 7) == 2
    docs = _table(spark, root, "documents").select("doc_id", held_out.alias("held_out"), "lang", "text")
    return context_mixing.score_texts(docs, ~F.col("held_out"), group="lang").drop("lang")


def join_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document's component of texts that share nine tenths of their three-word shingles."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    copies = jaccard_join.near_copies(docs, width=3, percent=90, name="join-near-copies")
    return jaccard_join.with_component(copies).select("doc_id", "n_shingles", "component_id")


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item: a row for each such pair."""
    return decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids under the multilingual vocabulary in ``$TOKENIZER_DIR``, and of the ids' bytes."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = byte_pairs.encode_texts(_table(spark, root, "documents").select("doc_id", "text"), ranks)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def search_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


SEARCH_DOCUMENTS_SQL = r"""
WITH doc_terms AS (
  SELECT doc_id, term, count(*) AS tf
  FROM (
    SELECT doc_id, unnest(regexp_extract_all(
      translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
  ) AS t
  GROUP BY ALL
),
item_terms AS (
  SELECT item_id, term, count(*) AS times
  FROM (
    SELECT item_id, unnest(regexp_extract_all(
      translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
      '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
  ) AS t
  GROUP BY ALL
),
lengths AS (SELECT doc_id, CAST(sum(tf) AS BIGINT) AS n FROM doc_terms GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM lengths),
norms AS (SELECT doc_id, 75 + 25 * n * docs // terms AS m FROM lengths, corpus),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM doc_terms, corpus
  GROUP BY term
),
scores AS (
  SELECT item_id, doc_id, CAST(sum(times * w * (1000000000 * tf // (1000 * tf + 12 * m))) AS BIGINT) AS score
  FROM item_terms JOIN weights USING (term) JOIN doc_terms USING (term) JOIN norms USING (doc_id)
  GROUP BY item_id, doc_id
),
ranked AS (
  SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
  FROM scores
  WHERE score > 0
)
SELECT item_id, rank, doc_id, score FROM ranked WHERE rank <= 20
"""


def mine_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language among phrases that occur 100 times or more."""
    return collocations.collocations(_table(spark, root, "documents"))
