"""Labels computed from a single column, all as built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.schema import MONTH_NAMES, OTHER_PROVIDER, PROVIDER_NAMES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def provider_name(
    code: Column | str = "hvfhs_license_num",
    names: Mapping[str, str] = PROVIDER_NAMES,
    default: str = OTHER_PROVIDER,
) -> Column:
    """Provider name of a licence code; exact matches only, anything else is ``default``.

    Case and white space count, and a null code gets the default, so the
    label is never null.
    """
    code = _col(code)
    label = None
    for licence, name in names.items():
        label = F.when(code == licence, name) if label is None else label.when(code == licence, name)
    return F.lit(default) if label is None else label.otherwise(default)


def month_name(month_number: Column | str, names: Sequence[str] = MONTH_NAMES) -> Column:
    """English name of a month number 1..12; null for null or out-of-range numbers."""
    return F.get(F.array(*[F.lit(n) for n in names]), _col(month_number) - 1)


def calendar_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp as stored (no zone shift for ``timestamp_ntz``)."""
    return F.to_date(_col(ts))
