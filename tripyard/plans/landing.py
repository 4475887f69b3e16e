"""Landing delivered monthly trip files into the raw zone.

The raw zone is one Parquet dataset partitioned by ``batch_year`` and
``batch_month``.  Landing keeps each file's current delivery only, so a
corrected re-delivery replaces the rows it corrects; rows are otherwise
written unchanged and without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.operators.deliveries import current_rows
from tripyard.schema import BATCH_MONTH, BATCH_YEAR, TRIP_RECORD_SCHEMA
from tripyard.sinks.datasets import write_month_overwrite, write_months
from tripyard.sources.parquet import MissingMonthsError, scan_source_files

ALL_MONTHS = tuple(range(1, 13))


def order_like(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Put the columns named in ``names`` first, in that order, then every other column."""
    names = [n for n in names if n in df.columns]
    return df.select(*names, *[c for c in df.columns if c not in names])


def month_mask(month: Column | str = BATCH_MONTH) -> Column:
    """Aggregate: a bit set for each month number 1..12 seen, in one long per group."""
    col = F.col(month) if isinstance(month, str) else month
    return F.coalesce(F.bit_or(F.when(col.between(1, 12), F.pow(F.lit(2), col).cast("bigint"))), F.lit(0))


def months_in_mask(mask: int) -> set[int]:
    """Month numbers whose bits are set in a mask built by :func:`month_mask`."""
    return {m for m in range(1, 13) if mask >> m & 1}


def as_years(year: int | Iterable[int]) -> list[int]:
    """One year or several, as a sorted list."""
    return [int(year)] if isinstance(year, int) else sorted({int(y) for y in year})


def months_by_year(df: DataFrame, years: Iterable[int]) -> dict[int, set[int]]:
    """Batch months present per requested year, from one aggregate returning a row per year."""
    rows = (
        df.where(F.col(BATCH_YEAR).isin(list(years)))
        .groupBy(BATCH_YEAR)
        .agg(month_mask().alias("mask"))
        .collect()
    )
    return {int(r[0]): months_in_mask(int(r[1])) for r in rows}


def delivered_months(file_deliveries: DataFrame, year: int) -> set[int]:
    """Batch months of ``year`` with at least one delivered file."""
    return months_by_year(file_deliveries, [year]).get(year, set())


def require_months(present: dict[int, set[int]], years: list[int], months: list[int], what: str) -> None:
    """Fail, naming every one, when requested (year, month) pairs are absent from ``present``."""
    missing = {y: [m for m in months if m not in present.get(y, set())] for y in years}
    if any(missing.values()):
        raise MissingMonthsError(missing, what=what)


def check_delivered(
    file_deliveries: DataFrame, year: int | Iterable[int], months: Iterable[int]
) -> tuple[list[int], list[int]]:
    """Fail, naming them, when requested months have no delivery; otherwise return the years and months."""
    years, wanted = as_years(year), sorted(set(months))
    require_months(months_by_year(file_deliveries, years), years, wanted, "delivered trip file")
    return years, wanted


def land_monthly_files(
    trips: DataFrame,
    file_deliveries: DataFrame,
    raw_root: str,
    year: int | Iterable[int] = 2022,
    months: Iterable[int] = ALL_MONTHS,
) -> int:
    """File the current rows of the requested months of ``year`` (one or several) into the raw zone.

    Every requested month must have a delivery, checked before anything is
    written.  All requested months are written by one job and replaced
    whole (one that ends with no current rows is left empty); other months
    and years keep their contents.  Running twice gives the same raw zone.
    Returns the rows landed.
    """
    years, wanted = check_delivered(file_deliveries, year, months)
    batch = trips.where(F.col(BATCH_YEAR).isin(years) & F.col(BATCH_MONTH).isin(wanted))
    rows = order_like(current_rows(batch, file_deliveries), [f.name for f in TRIP_RECORD_SCHEMA.fields])
    masks = {f"y{y}": month_mask(F.when(F.col(BATCH_YEAR) == y, F.col(BATCH_MONTH))) for y in years}
    written = write_months(rows, raw_root, metrics=masks)
    for y in years:
        for m in sorted(set(wanted) - months_in_mask(written[f"y{y}"])):
            write_month_overwrite(rows.where(F.lit(False)), raw_root, y, m)
    return written["rows"]


def land_source_files(
    spark,
    source_root: str,
    raw_root: str,
    year: int = 2022,
    months: Iterable[int] = ALL_MONTHS,
    prefix: str = "hvtrips",
) -> int:
    """File monthly source files ``<prefix>_<yyyy>-<MM>.parquet`` into the raw zone, rows unchanged.

    Each file is read with its own schema and tagged with the batch year and
    month in its name.  A missing month fails the job, naming it, before
    anything is written; the requested months are then written by one job
    and replaced whole, and other months keep their contents.  Returns the
    rows landed.
    """
    wanted = sorted(set(months))
    rows = order_like(scan_source_files(spark, source_root, year, wanted, prefix), [f.name for f in TRIP_RECORD_SCHEMA.fields])
    written = write_months(rows, raw_root, metrics={"months": month_mask()})
    for m in sorted(set(wanted) - months_in_mask(written["months"])):
        write_month_overwrite(rows.where(F.lit(False)), raw_root, year, m)
    return written["rows"]
