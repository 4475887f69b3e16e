"""Joins against small lookup frames, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped to every task.  A delivery id set
# of this size is about 16 MB; anything larger is joined by shuffling both
# sides, where adaptive execution splits skewed keys.
BROADCAST_ROW_LIMIT = 1_000_000


def fits_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``small`` has at most ``limit`` rows; runs one job that reads no more than limit+1 rows."""
    return small.limit(limit + 1).count() <= limit


def keep_matching(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    limit: int = BROADCAST_ROW_LIMIT,
    how: str = "left_semi",
) -> DataFrame:
    """Semi- (or anti-) join ``big`` with ``small``, broadcasting ``small`` when its size allows."""
    keys = [on] if isinstance(on, str) else list(on)
    small = small.select(*keys)
    if fits_broadcast(small, limit):
        small = F.broadcast(small)
    return big.join(small, keys, how).select(*big.columns)
