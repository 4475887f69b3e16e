"""What providers charge: the price formula that fits their fares best."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.labels import provider_name
from tripyard.operators.deliveries import current_rows
from tripyard.schema import BATCH_YEAR, PROVIDER_NAMES

# Trips whose distance and time are this close to one line don't tell the two rates apart.
LEAST_SPREAD = 1e-12


def compare_fare_rates(
    trips: DataFrame, file_deliveries: DataFrame, provider_names: Mapping[str, str] = PROVIDER_NAMES
) -> DataFrame:
    """For each batch year and provider: ``trips``, and the start fee and rates per mile and minute of least squared error.

    Only fares above 0 and up to 1000, 0 to 100 miles and 1 second to a day count, so
    refunds, nulls and NaN don't.  Where several formulas fit equally well, as with
    two trips or with trips of one length, the three rates are null.

    The fit needs only means, variances and covariances, which Spark merges from
    partial ones without losing precision, so one pass over the trips is enough.
    """
    usable = trips.where(
        "base_passenger_fare > 0 and base_passenger_fare <= 1000 and trip_miles between 0 and 100"
        " and trip_time between 1 and 86400"
    )
    measured = current_rows(usable, file_deliveries).select(
        BATCH_YEAR,
        provider_name(names=provider_names).alias("service_name"),
        F.col("base_passenger_fare").alias("fare"),
        F.col("trip_miles").alias("miles"),
        (F.col("trip_time") / 60).alias("minutes"),
    )
    sums = measured.groupBy(BATCH_YEAR, "service_name").agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.avg(c).alias(c) for c in ("fare", "miles", "minutes")],
        F.var_pop("miles").alias("mm"),
        F.var_pop("minutes").alias("tt"),
        F.covar_pop("miles", "minutes").alias("mt"),
        F.covar_pop("miles", "fare").alias("mf"),
        F.covar_pop("minutes", "fare").alias("tf"),
    )
    spread = F.expr("mm * tt - mt * mt")
    told_apart = (F.col("trips") > 2) & (spread > F.col("mm") * F.col("tt") * LEAST_SPREAD)
    rates = sums.withColumns({
        "per_mile": F.when(told_apart, F.expr("mf * tt - tf * mt") / spread),
        "per_minute": F.when(told_apart, F.expr("tf * mm - mf * mt") / spread),
    })
    start_fee = F.expr("fare - per_mile * miles - per_minute * minutes").alias("start_fee")
    return rates.select(BATCH_YEAR, "service_name", "trips", start_fee, "per_mile", "per_minute")
