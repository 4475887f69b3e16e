"""Secrets in texts, told apart from copied examples by who owns them.

Patterns find assignments such as ``password=...``, access keys and long
hexadecimal strings, and further long strings of mixed letters and digits.
Across the whole corpus, the hash of every candidate value is counted by the
distinct repositories and owners that hold it.  A value that many owners share
is an example copied from documentation.  A value of few owners looks like a
live credential.  A further string counts as a secret if its value is owned by
few, or if the corpus holds it elsewhere as the value of an assignment.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.texts import broadcast_if_small, encoded, in_small_batches, span_digest, stored

KINDS = ("assign", "access", "hex", "bare")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_KEYWORDS = (b"passw", b"secret", b"token", b"api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_BARE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_DIGIT = re.compile(r"[0-9]")
_LETTER = re.compile(r"[A-Za-z]")

Span = tuple[int, str, int, str]


def base_secrets(text: str) -> list[Span]:
    """``(start, kind, end, value)`` of assignments, access keys and hexadecimal strings, by start and then kind."""
    found: list[Span] = []
    lower = encoded(text).lower()
    if any(word in lower for word in _KEYWORDS):
        found += [(m.start(), "assign", m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), "access", m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), "hex", m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def bare_candidates(text: str, known: list[Span]) -> list[Span]:
    """Long strings that mix letters and digits and touch none of the ``known`` spans."""
    if not _DIGIT.search(text):
        return []
    taken = [(s[0], s[2]) for s in known]
    return [
        (m.start(), "bare", m.end(), m[0])
        for m in _BARE.finditer(text)
        if _DIGIT.search(m[0])
        and _LETTER.search(m[0])
        and not any(m.start() < end and start < m.end() for start, end in taken)
    ]


def _value_hash(value: str) -> int:
    return int.from_bytes(hashlib.blake2b(value.encode(), digest_size=8).digest(), "little", signed=True)


def found_secrets(text: str) -> Column:
    """Counts and digest of a text's base secrets, and all candidates as parallel lists."""

    def one(value: str | None) -> tuple:
        value = value or ""
        base = base_secrets(value)
        spans = base + bare_candidates(value, base)
        kinds = [s[1] for s in base]
        return (
            *(kinds.count(k) for k in KINDS[:3]),
            span_digest((s[1], s[0], s[2]) for s in base),
            [s[0] for s in spans],
            [KINDS.index(s[1]) for s in spans],
            [s[2] for s in spans],
            [_value_hash(s[3]) for s in spans],
        )

    names = ["n_assign", "n_access", "n_hex", "base_sha256", "starts", "kinds", "ends", "hashes"]
    types = ["long"] * 3 + ["string"] + ["array<long>"] * 4

    def frame(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(t) for t in texts], columns=names)

    return F.pandas_udf(frame, ", ".join(f"{n} {t}" for n, t in zip(names, types)))(text)


def value_owners(candidates: DataFrame) -> DataFrame:
    """``repositories``, ``owners`` and ``assigned`` for each ``hash`` of ``candidates``.

    ``candidates`` has ``hash``, ``repository``, ``owner`` and ``base`` (whether a
    base pattern found it).  Repeats within a repository are merged before
    anything is shuffled by hash alone, so a value that is everywhere stays small.
    """
    by_repository = candidates.groupBy("hash", "owner", "repository").agg(F.max("base").alias("base"))
    by_owner = by_repository.groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("n"), F.max("base").alias("base"))
    return by_owner.groupBy("hash").agg(
        F.sum("n").alias("repositories"), F.count(F.lit(1)).alias("owners"), F.max("base").alias("assigned")
    )


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    example_owners: int = 3,
    example_repositories: int = 100,
    name: str = "secrets",
) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, counts and digest of base spans, all spans, and their standing.

    ``spans`` lists ``kind:start:end`` by start and kind; positions are code
    points.  A value is an example if ``example_owners`` hold it, or if it is in
    ``example_repositories``, even of one owner: nobody types a credential that
    often, while a template repeats its sample everywhere.  ``n_live`` counts the
    spans of other values, ``n_example`` those of examples.  ``owners`` and
    ``repositories`` list both counts for each span.  Null and empty texts have no spans.  A null
    repository or owner counts as one of its own.  Rows that repeat are scanned
    and returned each.
    """
    scanned = stored(
        in_small_batches(docs)
        .select(
            "doc_id",
            F.col(repository).cast("string").alias("repository"),
            F.col(owner).cast("string").alias("owner"),
            F.monotonically_increasing_id().alias("row"),
            found_secrets("text").alias("found"),
        )
        .select("doc_id", "repository", "owner", "row", "found.*"),
        name,
    )
    candidates = (
        scanned.where(F.size("hashes") > 0)
        .select("row", "repository", "owner", F.explode(F.arrays_zip("starts", "kinds", "ends", "hashes")).alias("c"))
        .select("row", "repository", "owner", "c.starts", "c.kinds", "c.ends", F.col("c.hashes").alias("hash"))
        .withColumn("base", F.col("kinds") < KINDS.index("bare"))
    )
    standing = candidates.join(broadcast_if_small(value_owners(candidates)), "hash").withColumn(
        "live", (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)
    )
    kind = F.element_at(F.array(*map(F.lit, KINDS)), (F.col("kinds") + 1).cast("int"))
    spans = (
        standing.where("base or live or assigned")
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("starts", "kinds", F.concat_ws(":", kind, "starts", "ends").alias("span"), "owners", "repositories")
                )
            ).alias("_spans"),
            F.count_if("live").alias("n_live"),
            F.count_if(~F.col("live")).alias("n_example"),
        )
        .select("row", F.array_join("_spans.span", ",").alias("spans"), "n_live", "n_example", "_spans.owners", "_spans.repositories")
    )
    none = F.array().cast("array<bigint>")
    return scanned.drop("repository", "owner").join(spans, "row", "left").select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        F.coalesce("spans", F.lit("")).alias("spans"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_example")),
        *(F.coalesce(c, none).alias(c) for c in ("owners", "repositories")),
    )
