"""Token counts of whole texts under a public tokenizer's vocabulary file.

Texts are encoded in batches of about equal bytes, and only lengths leave the
Python workers.  A long text is cut between two words that start and end in a
letter.  No token of these vocabularies goes on from a letter into a space, so
the parts' counts add up to the whole text's count.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.texts import in_small_batches

BATCH_CHARS = 1_000_000
PART_CHARS = 20_000

_BETWEEN_WORDS = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")


def text_parts(text: str, most: int, keep_space: bool) -> Iterator[str]:
    """A text in parts of about ``most`` characters, cut between words.

    The space at a cut goes with the second part, or goes away if the tokenizer
    puts a space before every text it gets.  Text without such a place stays whole.
    """
    start = 0
    while len(text) - start > most:
        cut = _BETWEEN_WORDS.search(text, start + most)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start() if keep_space else cut.end()
    yield text[start:]


def load_counter(model: bytes, kind: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to their token counts, and whether a part keeps its leading space.

    ``kind`` is the file's suffix: ``.model`` for sentencepiece, ``.json`` for tokenizers.
    """
    if kind == ".model":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)], False
    if kind == ".json":
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_str(model.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)], True
    raise ValueError(f"no tokenizer library for {kind!r} files")


def count_all(texts: list[str], count: Callable[[list[str]], list[int]], keep_space: bool) -> list[int]:
    """Token count of each text, encoded in batches of about ``BATCH_CHARS`` characters."""
    totals = [0] * len(texts)
    batch: list[str] = []
    owners: list[int] = []
    chars = 0

    def flush() -> None:
        for owner, n in zip(owners, count(batch)):
            totals[owner] += n
        batch.clear()
        owners.clear()

    for i, text in enumerate(texts):
        for part in text_parts(text, PART_CHARS, keep_space):
            batch.append(part)
            owners.append(i)
            chars += len(part)
            if chars >= BATCH_CHARS:
                flush()
                chars = 0
    flush()
    return totals


def with_token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of each whole text.

    No begin, end or other special tokens are added.  Null and empty texts have
    0 bytes and 0 tokens.  Columns that already have these names are replaced.
    The vocabulary file is read once by the session and sent to the workers.
    """
    in_small_batches(docs)
    model, kind = Path(model_file).read_bytes(), Path(model_file).suffix
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count, keep_space = load_counter(shared.value, kind)
        for texts in batches:
            yield pd.Series(count_all(texts.tolist(), count, keep_space), dtype="int64")

    text = F.coalesce("text", F.lit(""))
    return (
        docs.withColumn("n_bytes", F.octet_length(text).cast("long"))
        .withColumn("n_tokens", tokens(text))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
