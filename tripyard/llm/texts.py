"""Words, stored intermediate tables and labelled samples, shared by the text operators.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  ``bytes.split`` uses exactly that set, so
``text.encode().split()`` gives the words of a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.operators.joins import fits_broadcast
from tripyard.plans.workspace import job_folder

WORD = r"[^\x20\x09-\x0D]+"

UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; none for null."""
    return encoded(text).split()


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case and other letters as they are."""
    return encoded(text).translate(UPPER_TO_LOWER).split()


def encoded(text: str | None) -> bytes:
    """UTF-8 bytes of a text; none for null."""
    return text.encode("utf-8", "surrogatepass") if text else b""


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, with the session set to send Python workers at most 500 rows at once instead of Spark's 10,000.

    Thousands of long texts in one Arrow batch take hundreds of megabytes in the
    executor and again in its Python worker.  A smaller setting stays as it is.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(setting)) <= 500:
        conf.set(setting, "500")
    return docs


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the session's shared folder and read back, so that later steps don't recompute it."""
    folder = job_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def broadcast_if_small(frame: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """``frame`` marked for broadcast if it has at most ``limit`` rows; otherwise as it is, to be joined by a shuffle."""
    return F.broadcast(frame) if fits_broadcast(frame, limit) else frame


def remainder(doc_id: Column | str, of: int) -> Column:
    """crc32 of an id's decimal text modulo ``of``, by which ids are held out; null ids count as empty text."""
    text = F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % of


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``text`` and ``label`` of at most ``limit`` labelled rows, picked by a hash of their id.

    Rows whose label is null or whose id has no document are left out.
    """
    picked = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select("text", F.col("_label").alias(label))


def span_text(spans: Iterable[tuple[str, int, int]]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def span_digest(spans: Iterable[tuple[str, int, int]]) -> str:
    """Lowercase hexadecimal SHA-256 of ``span_text``."""
    return hashlib.sha256(span_text(spans).encode()).hexdigest()
