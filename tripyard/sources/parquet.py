"""Parquet readers for raw and cleaned trip data."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.schema import BATCH_MONTH, BATCH_YEAR, MONTH_KEYS, MONTH_NAMES, TRIP_RECORD_SCHEMA, cast_like


class MissingMonthsError(ValueError):
    """Requested months have no input; raised before anything is written.

    ``missing`` maps each year to its missing month numbers; ``year`` and
    ``months`` give the first of them.
    """

    def __init__(self, year_or_missing: int | dict[int, Sequence[int]], months: Sequence[int] = (), what: str = "input"):
        if isinstance(year_or_missing, dict):
            self.missing = {y: list(ms) for y, ms in sorted(year_or_missing.items()) if ms}
        else:
            self.missing = {year_or_missing: list(months)}
        self.year = next(iter(self.missing))
        self.months = self.missing[self.year]
        parts = [
            f"{y}: " + ", ".join(f"{MONTH_NAMES[m - 1]} ({MONTH_KEYS[m - 1]})" for m in ms)
            for y, ms in self.missing.items()
        ]
        super().__init__(f"no {what} for " + "; ".join(parts))


def scan_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read Parquet with the schema stored in its footers; zoneless timestamps stay ``timestamp_ntz``."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def month_folder(root: str, year: int, month: int, keys: Sequence[str] = MONTH_KEYS) -> str:
    """Raw-zone folder of one month in the month-key layout: ``<root>/<year>/raw/<key>``."""
    return f"{root.rstrip('/')}/{year}/raw/{keys[month - 1]}"


def _is_missing_path(err: AnalysisException) -> bool:
    getter = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", lambda: None)
    cls = getter() or ""
    return cls == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def scan_months(
    spark: SparkSession,
    path_of: Callable[[int, int], str],
    year: int,
    months: Sequence[int] = tuple(range(1, 13)),
    what: str = "month folder",
    seen: Callable[[int, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read one path per month of ``year``, each with its own schema, into one frame tagged with the month.

    Each month is read separately, so months whose files disagree on a type
    (an integer in one month, a double in another) still load; each is cast
    to the contract types and tagged with its batch year and month, then
    the months are united by column name.  Columns only some months carry
    are null elsewhere.  Every missing path is named in one error before
    any data is read.  ``seen`` gets each month number and its frame before
    the cast, to observe it.
    """
    if not months:
        raise ValueError("no months requested")
    frames, missing = [], []
    for m in months:
        try:
            frame = spark.read.parquet(path_of(year, m))
        except AnalysisException as err:
            if not _is_missing_path(err):
                raise
            missing.append(m)
            continue
        if seen is not None:
            frame = seen(m, frame)
        frame = cast_like(frame.drop(BATCH_YEAR, BATCH_MONTH), TRIP_RECORD_SCHEMA)
        frames.append(frame.withColumns({BATCH_YEAR: F.lit(year).cast("int"), BATCH_MONTH: F.lit(m).cast("int")}))
    if missing:
        raise MissingMonthsError(year, missing, what)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    data = [c for c in out.columns if c not in (BATCH_YEAR, BATCH_MONTH)]
    return out.select(*data, BATCH_YEAR, BATCH_MONTH)


def scan_month_folders(
    spark: SparkSession,
    root: str,
    year: int,
    months: Sequence[int] = tuple(range(1, 13)),
    keys: Sequence[str] = MONTH_KEYS,
) -> DataFrame:
    """Read a year's month-key folders (``<root>/<year>/raw/<key>``), each with its own schema, into one frame."""
    return scan_months(spark, lambda y, m: month_folder(root, y, m, keys), year, months, "month folder")


def source_file(root: str, prefix: str, year: int, month: int) -> str:
    """Path of a delivered monthly source file: ``<root>/<prefix>_<yyyy>-<MM>.parquet``."""
    return f"{root.rstrip('/')}/{prefix}_{year:04d}-{month:02d}.parquet"


def scan_source_files(
    spark: SparkSession, root: str, year: int, months: Sequence[int] = tuple(range(1, 13)), prefix: str = "hvtrips"
) -> DataFrame:
    """Read a year's monthly source files, tagging each row with the year and month in its file name."""
    return scan_months(spark, lambda y, m: source_file(root, prefix, y, m), year, months, "source file")


def scan_plain_folders(spark: SparkSession, root: str, glob: str = "*.parquet") -> DataFrame:
    """Read every Parquet file below ``root``, however deep, ignoring other files.

    For layouts whose folder names are not ``key=value`` partitions, such as
    month-key folders; folder names add no column.
    """
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).parquet(root)


def read_dataset(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a partitioned dataset back, with columns in ``columns`` order (partition columns included)."""
    df = spark.read.parquet(root)
    return df.select(*columns) if columns is not None else df


def read_partition(
    spark: SparkSession, root: str, values: dict[str, object], columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one partition of a ``key=value`` dataset, listing and reading only that partition's folder."""
    sub = "/".join(f"{k}={v}" for k, v in values.items())
    df = spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/{sub}")
    return df.select(*columns) if columns is not None else df
