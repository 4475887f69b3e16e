"""Byte-pair encoding of whole texts by a file of token ranks, and back.

A text is split into pieces by a pattern.  A piece that is a token is found
whole in a minimal perfect hash of the vocabulary.  Any other piece starts as
single bytes, linked in order, and a heap gives the pair to join next: the one
that makes the lowest-ranked token, the leftmost of equal ones.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.perfect_hash import PerfectHash
from tripyard.llm.texts import encoded, in_small_batches
from tripyard.llm.token_counts import PART_CHARS, text_parts

# The split pattern that the rank files were made with.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KNOWN_PIECES = 1_000_000
KNOWN_PIECE_CHARS = 100


def read_ranks(file: str) -> dict[bytes, int]:
    """Each token of a rank file, a line of base64 and number for each, with its id."""
    lines = Path(file).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def joined_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of a piece that is no token itself."""
    rank_of, size = ranks.get, len(piece)
    # The part that starts at i ends at ends[i]; a part joined to the one before it has no end.
    ids: list[int | None] = [None] * size
    ends = list(range(1, size + 1))
    before = list(range(-1, size))
    heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := rank_of(piece[i : i + 2])) is not None]
    heapify(heap)
    while heap:
        rank, left, end = heappop(heap)
        middle = ends[left]
        if not left < middle < end or ends[middle] != end:
            continue
        ids[left], ends[left], ends[middle], before[end] = rank, end, 0, left
        first = before[left]
        if first >= 0 and (rank := rank_of(piece[first:end])) is not None:
            heappush(heap, (rank, first, end))
        if end < size and (rank := rank_of(piece[left : ends[end]])) is not None:
            heappush(heap, (rank, left, ends[end]))
    found = [rank_of(piece[i:end]) if ids[i] is None else ids[i] for i, end in enumerate(ends) if end]
    if None in found:
        raise ValueError("the vocabulary lacks a token for a single byte")
    return found


class Pieces(dict):
    """Token ids of pieces, each worked out when first asked for; long ones aren't kept, nor more than a fixed number."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.whole = ranks, PerfectHash(ranks)

    def __missing__(self, piece: str) -> tuple[int, ...]:
        data = encoded(piece)
        whole = self.whole.get(data)
        ids = tuple(joined_pairs(data, self.ranks)) if whole is None else (whole,)
        if len(piece) <= KNOWN_PIECE_CHARS:
            if len(self) >= KNOWN_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def encoder(pieces: Pieces, split: str = SPLIT) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its token ids."""
    find = regex.compile(split).findall

    def encode(text: str | None) -> np.ndarray:
        # Every match ends between two words that touch the space between them, so parts can be encoded one by one.
        parts = text_parts(text or "", PART_CHARS, keep_space=True)
        found = chain.from_iterable(map(pieces.__getitem__, chain.from_iterable(map(find, parts))))
        return np.fromiter(found, np.int32)

    return encode


def token_ids(docs: DataFrame, rank_file: str, text: str = "text") -> Column:
    """A column of ``docs``: the token ids of each whole text, without special tokens.

    Null and empty texts have none.  Equal texts have equal ids.  The rank file is
    read once by the session and sent to the workers.
    """
    in_small_batches(docs)
    # A worker keeps the broadcast value, and with it the pieces it has met, from task to task.
    shared = docs.sparkSession.sparkContext.broadcast(Pieces(read_ranks(rank_file)))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of = encoder(shared.value)
        for texts in batches:
            ids = [ids_of(t.as_py()) for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*ids, np.empty(0, np.int32)])))

    return encode(F.col(text))


def joined_tokens(lists: pa.ListArray, tokens: dict[int, bytes]) -> pa.Array:
    """The bytes that each list of token ids stands for; none for a null list."""
    # Numpy turns all values of a list into numbers at once, Arrow one by one.
    ids = (found.values.to_numpy().tolist() if found.is_valid else () for found in lists)
    return pa.array([b"".join(map(tokens.__getitem__, i)) for i in ids], pa.binary())


def token_bytes(docs: DataFrame, rank_file: str, ids: str = "ids") -> Column:
    """A column of ``docs``: the bytes that token ids stand for; none for a null list.  An unknown id ends the job."""
    shared = docs.sparkSession.sparkContext.broadcast({rank: token for token, rank in read_ranks(rank_file).items()})

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield joined_tokens(lists, shared.value)

    return decode(F.col(ids))


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``docs`` with ``ids``, the token ids of ``text``, and ``decoded``, the bytes that these ids stand for.

    Columns that already have these names are replaced; an empty table stays empty.
    """
    with_ids = docs.withColumn("ids", token_ids(docs, rank_file))
    return with_ids.withColumn("decoded", token_bytes(with_ids, rank_file))
