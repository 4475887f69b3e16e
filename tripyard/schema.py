"""The trip column contract and the fixed lookups the cleaning uses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# English month names, January first; the label written into trip_month.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Raw-zone folder key of each month, January first.  Three keys are longer
# than three letters, so they cannot be derived from a date pattern.
MONTH_KEYS = ("jan", "feb", "mar", "apr", "may", "june", "july", "aug", "sept", "oct", "nov", "dec")

# Licence codes with a provider name; every other code, null included, is OTHER_PROVIDER.
PROVIDER_NAMES = {"HV0003": "Uber", "HV0005": "Lyft"}
OTHER_PROVIDER = "Others"

# The eight measures whose null and NaN values become zero.
MEASURE_COLUMNS = (
    "trip_miles", "trip_time", "base_passenger_fare", "tolls",
    "bcf", "airport_fee", "tips", "driver_pay",
)

# The five flags whose null values become 'N'.
FLAG_COLUMNS = (
    "shared_request_flag", "shared_match_flag", "access_a_ride_flag",
    "wav_request_flag", "wav_match_flag",
)
FLAG_DEFAULT = "N"

PICKUP, DROPOFF = "pickup_datetime", "dropoff_datetime"
BATCH_YEAR, BATCH_MONTH, DELIVERY_ID = "batch_year", "batch_month", "delivery_id"

# Columns every trip file must carry, with the type the cleaning expects.
REQUIRED_COLUMNS: dict[str, T.DataType] = {
    "hvfhs_license_num": T.StringType(),
    PICKUP: T.TimestampNTZType(),
    DROPOFF: T.TimestampNTZType(),
    "trip_miles": T.DoubleType(),
    "trip_time": T.LongType(),
    "base_passenger_fare": T.DoubleType(),
    "tolls": T.DoubleType(),
    "bcf": T.DoubleType(),
    "airport_fee": T.DoubleType(),
    "tips": T.DoubleType(),
    "driver_pay": T.DoubleType(),
    **{flag: T.StringType() for flag in FLAG_COLUMNS},
}

# The current trip file layout, as delivered by the feed.
TRIP_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("originating_base_num", T.StringType()),
        T.StructField("request_datetime", T.TimestampNTZType()),
        T.StructField("on_scene_datetime", T.TimestampNTZType()),
        T.StructField(PICKUP, T.TimestampNTZType()),
        T.StructField(DROPOFF, T.TimestampNTZType()),
        T.StructField("pu_location_id", T.LongType()),
        T.StructField("do_location_id", T.LongType()),
        T.StructField("trip_miles", T.DoubleType()),
        T.StructField("trip_time", T.LongType()),
        T.StructField("base_passenger_fare", T.DoubleType()),
        T.StructField("tolls", T.DoubleType()),
        T.StructField("bcf", T.DoubleType()),
        T.StructField("sales_tax", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("tips", T.DoubleType()),
        T.StructField("driver_pay", T.DoubleType()),
        *[T.StructField(flag, T.StringType()) for flag in FLAG_COLUMNS],
        T.StructField(BATCH_YEAR, T.IntegerType()),
        T.StructField(BATCH_MONTH, T.IntegerType()),
        T.StructField(DELIVERY_ID, T.LongType()),
    ]
)

# Columns the cleaning appends, in order.
DERIVED_COLUMNS = ("pickup_date", "dropoff_date", "service_name", "trip_month")


class MissingColumnsError(ValueError):
    """A frame lacks columns the trip contract requires."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("missing required trip columns: " + ", ".join(missing))


def require_columns(df: DataFrame, required: Iterable[str] = tuple(REQUIRED_COLUMNS)) -> None:
    """Fail, naming all of them, when ``df`` lacks required columns."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(missing)


def conform_trip_schema(df: DataFrame, required: dict[str, T.DataType] | None = None) -> DataFrame:
    """Cast the required columns to their contract types, keeping every other column.

    Fails before any work when required columns are missing, naming all of
    them.  Column order is kept, so extra columns pass through in place.  A
    value the contract type cannot hold (such as a NaN duration cast to
    bigint) becomes null rather than failing the job.
    """
    required = REQUIRED_COLUMNS if required is None else required
    require_columns(df, required)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[
            F.col(name).try_cast(required[name]).alias(name)
            if name in required and types[name] != required[name]
            else F.col(name)
            for name in df.columns
        ]
    )


def cast_like(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the columns ``df`` shares with ``schema`` to the schema's types; unrepresentable values become null."""
    wanted = {f.name: f.dataType for f in schema.fields}
    return df.select(
        *[
            F.col(f.name).try_cast(wanted[f.name]).alias(f.name)
            if f.name in wanted and f.dataType != wanted[f.name]
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def cleaned_columns(raw_columns: list[str] | tuple[str, ...]) -> list[str]:
    """Column order of a cleaned frame: raw columns without the two timestamps, then the derived ones."""
    return [c for c in raw_columns if c not in (PICKUP, DROPOFF)] + list(DERIVED_COLUMNS)


CLEANED_COLUMNS = cleaned_columns([f.name for f in TRIP_RECORD_SCHEMA.fields])
