"""Counts of hashed keys over a whole corpus, for batches that ask for many keys at once.

Each batch adds its own counts to those of the others and gets the sums back.
Keys have 56 bits and lie in as many parts as the corpus needs.  A key that is
frequent in a batch travels once for that batch, so it doesn't crowd one part.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tripyard.llm.texts import stored

KEY_BITS = 56
PART_KEYS = 1_000_000
ASKS = "batch long, part long, gaps binary, own binary"


def packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 in as few bytes each as the largest needs."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    # Most numbers fit four bytes, which halves what a batch takes in memory.
    size = 4 if data[0] < 4 else 8
    full = np.zeros((planes.shape[1], size), np.uint8)
    full[:, : data[0]] = planes.T
    return full.view(f"<i{size}").ravel()


def asks(batch: int, keys: np.ndarray, own: np.ndarray, parts: int) -> pd.DataFrame:
    """A batch's distinct ``keys``, in order, and its own count of each: a row for each part of the corpus's keys.

    Keys that differ in their last byte alone share a part.
    """
    edges = np.array([(part << KEY_BITS) // parts >> 8 << 8 for part in range(1, parts)], np.uint64)
    cuts = np.searchsorted(keys, edges)
    rows = [
        (batch, part, packed(np.diff(k, prepend=np.uint64(0))), packed(n))
        for part, (k, n) in enumerate(zip(np.split(keys, cuts), np.split(own, cuts)))
        if len(k)
    ]
    return pd.DataFrame(rows, columns=["batch", "part", "gaps", "own"])


def answers(asked: DataFrame, name: str, shifts: tuple[int, ...] = (0,)) -> DataFrame:
    """``batch``, ``part`` and ``sums``: for each shift, the count of all keys that equal each key but for so many last bits.

    Batches with a negative number only add counts.
    """

    def added(frame: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(unpacked(gaps)) for gaps in frame["gaps"]]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        own = np.zeros(len(distinct), np.int64)
        np.add.at(own, at, np.concatenate([unpacked(n) for n in frame["own"]]))
        sums = []
        for shift in shifts:
            first = np.diff(distinct >> shift, prepend=-1) != 0
            found = np.add.reduceat(own, np.flatnonzero(first))
            sums.append(found.astype(np.min_scalar_type(int(found.max())))[np.cumsum(first) - 1])
        ends = np.cumsum([len(k) for k in keys])
        rows = [
            (batch, part, packed(np.stack([s[at[end - len(k) : end]] for s in sums]).ravel()))
            for batch, part, k, end in zip(frame["batch"], frame["part"], keys, ends)
            if batch >= 0
        ]
        return pd.DataFrame(rows, columns=["batch", "part", "sums"])

    return stored(asked.groupBy("part").applyInPandas(added, "batch long, part long, sums binary"), name)


def sums_of(answer: pd.DataFrame, shifts: int = 1) -> np.ndarray:
    """The sums for a batch's keys, in order: a row for each shift."""
    return np.concatenate([unpacked(s).reshape(shifts, -1) for s in answer.sort_values("part")["sums"]], axis=1)
