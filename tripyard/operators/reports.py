"""The reports behind the dashboard: provider market share and monthly volume.

Each report counts rows first, with partial aggregation on the map side, and
only then computes shares with a window over the few aggregated rows.  Year
filters are on stored columns so they reach the Parquet scan.  Provider names by
licence code, and month names, can be given to every report that shows them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripyard.functions.labels import calendar_date, month_name, provider_name
from tripyard.operators.cleaning import fill_numeric
from tripyard.operators.deliveries import count_current_rows, current_rows
from tripyard.operators.joins import keep_matching
from tripyard.schema import BATCH_MONTH, BATCH_YEAR, DELIVERY_ID, MONTH_KEYS, MONTH_NAMES, PICKUP, PROVIDER_NAMES


def with_share(counts: DataFrame, over: Sequence[str], trips: str = "trips", name: str = "share") -> DataFrame:
    """Add ``share``: each row's count over the total of its ``over`` group, as one double division.

    ``counts`` is an aggregate with few rows, so the window's single
    partition (when ``over`` is empty) holds only those rows.
    """
    window = Window.partitionBy(*over)
    total = F.sum(trips).over(window)
    return counts.withColumn(name, F.col(trips).cast("double") / total.cast("double"))


def _ntz_range(year: int, ts: str = PICKUP) -> Column:
    """Zoneless timestamps within calendar year ``year``, as a range the Parquet scan can use."""
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast(T.TimestampNTZType())
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast(T.TimestampNTZType())
    return (F.col(ts) >= start) & (F.col(ts) < end)


def _service(names: Mapping[str, str]) -> Column:
    return provider_name(names=names).alias("service_name")


def count_rows(trips: DataFrame) -> DataFrame:
    """One row with ``trips``, the number of rows; repeats and every delivery count."""
    return trips.agg(F.count(F.lit(1)).alias("trips"))


def count_by_provider_month(
    trips: DataFrame, provider_names: Mapping[str, str] = PROVIDER_NAMES, month_names: Sequence[str] = MONTH_NAMES
) -> DataFrame:
    """Rows per provider and pickup-month name, over every delivery (``service_name``, ``trip_month``, ``trips``)."""
    return trips.groupBy(
        _service(provider_names), month_name(F.month(PICKUP), month_names).alias("trip_month")
    ).agg(F.count(F.lit(1)).alias("trips"))


def market_share(
    trips: DataFrame, file_deliveries: DataFrame, year: int = 2022, provider_names: Mapping[str, str] = PROVIDER_NAMES
) -> DataFrame:
    """Each provider's current trips in batch year ``year`` and its share of the year."""
    counts = count_current_rows(
        trips.where(F.col(BATCH_YEAR) == year), file_deliveries, [_service(provider_names)]
    )
    return with_share(counts, [])


def market_share_by_year(
    trips: DataFrame, file_deliveries: DataFrame, provider_names: Mapping[str, str] = PROVIDER_NAMES
) -> DataFrame:
    """Each provider's current trips and share of trips, for every batch year."""
    counts = count_current_rows(trips, file_deliveries, [F.col(BATCH_YEAR), _service(provider_names)])
    return with_share(counts, [BATCH_YEAR])


def _month_rows(counts: DataFrame, month_names: Sequence[str] = MONTH_NAMES) -> DataFrame:
    return counts.select("month_num", month_name("month_num", month_names).alias("trip_month"), *[c for c in counts.columns if c != "month_num"])


def monthly_distribution(
    trips: DataFrame, file_deliveries: DataFrame, year: int = 2022, month_names: Sequence[str] = MONTH_NAMES
) -> DataFrame:
    """Current trips per batch month of ``year`` and each month's share of the year, by month."""
    counts = count_current_rows(
        trips.where(F.col(BATCH_YEAR) == year), file_deliveries, [F.col(BATCH_MONTH).alias("month_num")]
    )
    return _month_rows(with_share(counts, []), month_names).orderBy("month_num")


def monthly_distribution_by_pickup(
    trips: DataFrame, file_deliveries: DataFrame, year: int = 2022, month_names: Sequence[str] = MONTH_NAMES
) -> DataFrame:
    """Current trips per pickup month of calendar year ``year``, whatever their batch, with shares."""
    counts = count_current_rows(
        trips.where(_ntz_range(year)), file_deliveries, [F.month(PICKUP).alias("month_num")]
    )
    return _month_rows(with_share(counts, []), month_names).orderBy("month_num")


def provider_shares_by_month(
    counts: DataFrame, providers: Sequence[str] | None = None, month_names: Sequence[str] = MONTH_NAMES
) -> DataFrame:
    """Drill-down from counts (``month_num``, ``service_name``, ``trips``) to shares of each month.

    Shares are taken over all providers before ``providers`` narrows the
    rows, so a chosen provider's share keeps the month's full total.
    """
    out = _month_rows(with_share(counts, ["month_num"]), month_names).select("month_num", "trip_month", "service_name", "trips", "share")
    if providers is not None:
        out = out.where(F.col("service_name").isin(list(providers)))
    return out


def monthly_provider_drilldown(
    trips: DataFrame,
    file_deliveries: DataFrame,
    year: int = 2022,
    providers: Sequence[str] | None = None,
    provider_names: Mapping[str, str] = PROVIDER_NAMES,
    month_names: Sequence[str] = MONTH_NAMES,
) -> DataFrame:
    """Current trips of each batch month of ``year`` split by provider, with shares of the month."""
    counts = count_current_rows(
        trips.where(F.col(BATCH_YEAR) == year),
        file_deliveries,
        [F.col(BATCH_MONTH).alias("month_num"), _service(provider_names)],
    )
    return provider_shares_by_month(counts, providers, month_names)


def monthly_provider_drilldown_by_pickup(
    trips: DataFrame,
    file_deliveries: DataFrame,
    year: int = 2022,
    providers: Sequence[str] | None = None,
    provider_names: Mapping[str, str] = PROVIDER_NAMES,
    month_names: Sequence[str] = MONTH_NAMES,
) -> DataFrame:
    """Current trips of each pickup month of calendar year ``year`` split by provider, with shares."""
    counts = count_current_rows(
        trips.where(_ntz_range(year)),
        file_deliveries,
        [F.month(PICKUP).alias("month_num"), _service(provider_names)],
    )
    return provider_shares_by_month(counts, providers, month_names)


def drilldown_from_cleaned(
    cleaned: DataFrame,
    year: int = 2022,
    providers: Sequence[str] | None = None,
    month_names: Sequence[str] = MONTH_NAMES,
) -> DataFrame:
    """The monthly provider drill-down computed from cleaned rows (which carry ``service_name``)."""
    counts = (
        cleaned.where(F.col(BATCH_YEAR) == year)
        .groupBy(F.col(BATCH_MONTH).alias("month_num"), "service_name")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return provider_shares_by_month(counts, providers, month_names)


def provider_month_rollup(
    trips: DataFrame,
    file_deliveries: DataFrame,
    year: int = 2022,
    provider_names: Mapping[str, str] = PROVIDER_NAMES,
    month_names: Sequence[str] = MONTH_NAMES,
) -> DataFrame:
    """Current trips of ``year`` by batch month and provider, with month subtotals and a year total.

    Rows are counted per month and provider first; the rollup then runs over
    those few counts, not over the trip rows.
    """
    counts = count_current_rows(
        trips.where(F.col(BATCH_YEAR) == year),
        file_deliveries,
        [F.col(BATCH_MONTH).alias("month_num"), _service(provider_names)],
    )
    rolled = counts.rollup("month_num", "service_name").agg(F.sum("trips").alias("trips"))
    return rolled.select(
        "month_num", month_name("month_num", month_names).alias("trip_month"), "service_name", F.col("trips").cast("bigint").alias("trips")
    )


def provider_month_pivot(
    trips: DataFrame,
    file_deliveries: DataFrame,
    year: int = 2022,
    provider_names: Mapping[str, str] = PROVIDER_NAMES,
    month_names: Sequence[str] = MONTH_NAMES,
) -> DataFrame:
    """Current trips of ``year`` as a provider-by-month table, one column per month and a total."""
    counts = count_current_rows(
        trips.where(F.col(BATCH_YEAR) == year),
        file_deliveries,
        [_service(provider_names), F.col(BATCH_MONTH).alias("month_num")],
    )
    wide = counts.groupBy("service_name").pivot("month_num", list(range(1, 13))).agg(F.sum("trips"))
    months = [F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(month_names[m - 1].lower()) for m in range(1, 13)]
    out = wide.select("service_name", *months)
    total = sum((F.col(month_names[m].lower()) for m in range(12)), F.lit(0).cast("bigint"))
    return out.withColumn("total", total)


def daily_trips_by_provider(
    trips: DataFrame, file_deliveries: DataFrame, provider_names: Mapping[str, str] = PROVIDER_NAMES
) -> DataFrame:
    """Current trips per pickup day and provider across all years, whatever file they arrived in."""
    return count_current_rows(
        trips.where(F.col(PICKUP).isNotNull()),
        file_deliveries,
        [calendar_date(PICKUP).alias("pickup_date"), _service(provider_names)],
    )


def batch_vs_pickup_month(trips: DataFrame, file_deliveries: DataFrame) -> DataFrame:
    """Current trips by batch month crossed with pickup month; off-diagonal rows arrived in another month's file."""
    return count_current_rows(
        trips,
        file_deliveries,
        [
            F.col(BATCH_YEAR),
            F.col(BATCH_MONTH),
            F.year(PICKUP).alias("pickup_year"),
            F.month(PICKUP).alias("pickup_month"),
        ],
    )


def licence_code_profile(trips: DataFrame, code: str = "hvfhs_license_num") -> DataFrame:
    """Every raw licence code, compared exactly, with its provider name and row count."""
    return trips.groupBy(code).agg(F.count(F.lit(1)).alias("trips")).select(
        code, provider_name(code).alias("service_name"), "trips"
    )


def null_profile_by_month(trips: DataFrame, keys: Sequence[str] = (BATCH_YEAR, BATCH_MONTH)) -> DataFrame:
    """Null, NaN and blank counts per column and batch month of raw trip rows.

    One aggregation computes every count for every column in a single pass;
    the per-month result is then unfolded into one row per column.
    """
    keys = list(keys)
    fields = [f for f in trips.schema.fields if f.name not in keys]
    zero = F.lit(0).cast("bigint")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.trim(c, F.lit(" ")) == "").alias(f"b{i}"))
    per_month = trips.groupBy(*keys).agg(*aggs)
    cells = []
    for i, f in enumerate(fields):
        cells.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n{i}").alias("nulls"),
                (F.col(f"x{i}") if f"x{i}" in per_month.columns else zero).alias("nans"),
                (F.col(f"b{i}") if f"b{i}" in per_month.columns else zero).alias("blanks"),
            )
        )
    return per_month.select(*keys, "rows", F.inline(F.array(*cells))).select(
        *keys, "column_name", "rows", "nulls", "nans", "blanks"
    )


def missing_months(
    file_deliveries: DataFrame, first: tuple[int, int] = (2020, 1), last: tuple[int, int] = (2022, 12)
) -> DataFrame:
    """Months from ``first`` to ``last`` (both included) with no delivered file, with their folder keys."""
    spark = file_deliveries.sparkSession
    start, end = first[0] * 12 + first[1] - 1, last[0] * 12 + last[1] - 1
    span = spark.range(start, end + 1).select(
        (F.col("id") / 12).cast("int").alias(BATCH_YEAR), (F.col("id") % 12 + 1).cast("int").alias(BATCH_MONTH)
    )
    delivered = file_deliveries.select(BATCH_YEAR, BATCH_MONTH).distinct()
    keys = F.array(*[F.lit(k) for k in MONTH_KEYS])
    return (
        span.join(delivered, [BATCH_YEAR, BATCH_MONTH], "left_anti")
        .withColumn("month_key", F.get(keys, F.col(BATCH_MONTH) - 1))
        .orderBy(BATCH_YEAR, BATCH_MONTH)
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """``n`` rows for a quick look: any rows by default, or the first by ``order_by`` for a repeatable view.

    An ordered preview is planned as a top-k, so no task sorts more than its
    own rows and only ``n`` rows per task move.
    """
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def zone_share_by_month(
    trips: DataFrame, file_deliveries: DataFrame, year: int = 2022, month_names: Sequence[str] = MONTH_NAMES
) -> DataFrame:
    """Current trips of each batch month of ``year`` per pickup zone, with each zone's share of the month.

    Shows how concentrated pickups are; a hot zone is counted map-side like
    any other, so its size never lands on one task.
    """
    counts = count_current_rows(
        trips.where(F.col(BATCH_YEAR) == year),
        file_deliveries,
        [F.col(BATCH_MONTH).alias("month_num"), F.col("pu_location_id")],
    )
    return _month_rows(with_share(counts, ["month_num"]), month_names).select(
        "month_num", "trip_month", "pu_location_id", "trips", "share"
    )


def zone_pair_flows(trips: DataFrame, file_deliveries: DataFrame) -> DataFrame:
    """Current trips per batch month, pickup zone and drop-off zone, to see the busiest routes.

    Direction counts, and a null zone is a value of its own.
    """
    keys = [BATCH_YEAR, BATCH_MONTH, "pu_location_id", "do_location_id"]
    return count_current_rows(trips, file_deliveries, [F.col(k) for k in keys]).select(*keys, "trips")


def wait_times_by_zone_hour(trips: DataFrame, file_deliveries: DataFrame) -> DataFrame:
    """Exact median and ninetieth percentile of the wait from request to pickup, per pickup zone and hour of request.

    Waits are whole seconds, rounded down; negative ones count.  A percentile
    is the smallest wait that at least that share of trips did not exceed.
    Trips are counted per wait first, so the window sorts one row for each
    distinct wait of a zone and hour, however many trips a hot zone has.
    """
    request = "request_datetime"
    gap = F.col(PICKUP) - F.col(request)
    parts = {"DAY": 86_400, "HOUR": 3_600, "MINUTE": 60, "SECOND": 1}
    seconds = sum(F.extract(F.lit(part), gap) * length for part, length in parts.items())
    counts = count_current_rows(
        trips.where(F.col(request).isNotNull() & F.col(PICKUP).isNotNull()),
        file_deliveries,
        [F.col("pu_location_id"), F.hour(request).alias("request_hour"), F.floor(seconds).cast("bigint").alias("wait")],
    )
    group = Window.partitionBy("pu_location_id", "request_hour")
    upto = F.sum("trips").over(group.orderBy("wait"))
    ranked = counts.withColumns({"_upto": upto, "_all": F.sum("trips").over(group)})
    return ranked.groupBy("pu_location_id", "request_hour").agg(
        F.sum("trips").alias("trips"),
        F.min(F.when(F.col("_upto") * 2 >= F.col("_all"), F.col("wait"))).alias("median_wait"),
        F.min(F.when(F.col("_upto") * 10 >= F.col("_all") * 9, F.col("wait"))).alias("p90_wait"),
    )


# Money measures summed by the fare summary; amounts are whole cents.
MONEY_COLUMNS = ("base_passenger_fare", "tolls", "tips", "driver_pay")


def fare_summary_by_provider(
    trips: DataFrame,
    file_deliveries: DataFrame,
    year: int = 2022,
    money: Sequence[str] = MONEY_COLUMNS,
    provider_names: Mapping[str, str] = PROVIDER_NAMES,
    month_names: Sequence[str] = MONTH_NAMES,
) -> DataFrame:
    """Per batch month and provider of ``year``: current trips and the sums of the money measures.

    Measures are filled as the cleaning fills them and summed as decimals, so
    totals are exact and do not depend on how the rows are partitioned.
    ``left_out`` counts the values that no sum holds: infinite ones and those
    of more than 26 digits before the point.
    """
    rows = fill_numeric(current_rows(trips.where(F.col(BATCH_YEAR) == year), file_deliveries))
    amounts = {c: F.col(c).try_cast(T.DecimalType(28, 2)) for c in money}
    sums = [F.sum(amount).alias(c) for c, amount in amounts.items()]
    sums.append(sum(F.count_if(amount.isNull()) for amount in amounts.values()).alias("left_out"))
    counts = rows.groupBy(F.col(BATCH_MONTH).alias("month_num"), _service(provider_names)).agg(
        F.count(F.lit(1)).alias("trips"), *sums
    )
    return _month_rows(counts, month_names).select("month_num", "trip_month", "service_name", "trips", *money, "left_out")


def duplicate_rows_profile(trips: DataFrame) -> DataFrame:
    """Per delivery: rows, distinct rows and exact repeats (rows minus distinct rows).

    Rows are first counted by a hash of all their columns.  Only rows whose hash
    repeats can have an equal one, so only these are shuffled in full and compared.
    """
    keys = [DELIVERY_ID, BATCH_YEAR, BATCH_MONTH]
    hashed = trips.withColumn("_hash", F.xxhash64(*trips.columns))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    equal = keep_matching(hashed, repeated, "_hash").groupBy(*trips.columns).agg((F.count(F.lit(1)) - 1).alias("repeats"))
    repeats = equal.groupBy(*keys).agg(F.sum("repeats").alias("repeated_rows"))
    rows = trips.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    same = [rows[k].eqNullSafe(repeats[k]) for k in keys]
    again = F.coalesce("repeated_rows", F.lit(0).cast("bigint"))
    return rows.join(repeats, same, "left").select(
        *[rows[k] for k in keys], "rows", (F.col("rows") - again).alias("distinct_rows"), again.alias("repeated_rows")
    )


def late_arrival_profile(trips: DataFrame, file_deliveries: DataFrame) -> DataFrame:
    """Per batch month: current trips whose pickup falls before, in or after the month of their file.

    ``max_days_before`` is how many days before the month's first day the
    earliest pickup lies, which bounds how far back a report by pickup month
    must look for trips still to arrive.  Rows are first aggregated per
    delivery, so the manifest only ever meets those partial aggregates.
    """
    month_start = F.make_date(F.col(BATCH_YEAR), F.col(BATCH_MONTH), F.lit(1))
    pickup_date = calendar_date(PICKUP)
    per_delivery = trips.groupBy(DELIVERY_ID, BATCH_YEAR, BATCH_MONTH).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col(PICKUP).isNull()).alias("null_pickups"),
        F.count_if(pickup_date < month_start).alias("before_month"),
        F.count_if((pickup_date >= month_start) & (pickup_date < F.add_months(month_start, 1))).alias("in_month"),
        F.count_if(pickup_date >= F.add_months(month_start, 1)).alias("after_month"),
        F.max(F.when(pickup_date < month_start, F.datediff(month_start, pickup_date))).alias("max_days_before"),
    )
    current = current_rows(per_delivery, file_deliveries)
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("trips", "null_pickups", "before_month", "in_month", "after_month")]
    return current.groupBy(BATCH_YEAR, BATCH_MONTH).agg(*sums, F.max("max_days_before").alias("max_days_before"))


def base_dispatch_share(
    trips: DataFrame,
    file_deliveries: DataFrame,
    year: int = 2022,
    provider_names: Mapping[str, str] = PROVIDER_NAMES,
    month_names: Sequence[str] = MONTH_NAMES,
) -> DataFrame:
    """Current trips of each batch month of ``year`` per dispatching base and provider, with shares of the month.

    Base codes compare exactly (case counts, null is its own base).  A few
    bases dominate; they are counted map-side like any other key.
    """
    counts = count_current_rows(
        trips.where(F.col(BATCH_YEAR) == year),
        file_deliveries,
        [F.col(BATCH_MONTH).alias("month_num"), F.col("dispatching_base_num"), _service(provider_names)],
    )
    return _month_rows(with_share(counts, ["month_num"]), month_names).select(
        "month_num", "trip_month", "dispatching_base_num", "service_name", "trips", "share"
    )


# Upper edges, in minutes, of the trip-length bands; the last band is open.
TRIP_TIME_BANDS_MINUTES = (10, 20, 30, 60)


def trip_time_band(seconds: Column | str = "trip_time", edges: Sequence[int] = TRIP_TIME_BANDS_MINUTES) -> Column:
    """Label of the band a trip duration in seconds falls in, e.g. ``10-20 min``; null for a null duration."""
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    label = None
    lower = None
    for edge in edges:
        name = f"<{edge} min" if lower is None else f"{lower}-{edge} min"
        cond = col < edge * 60
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
        lower = edge
    return label.when(col.isNotNull(), F.lit(f"{lower}+ min"))


def provider_trip_time_profile(
    trips: DataFrame,
    file_deliveries: DataFrame,
    year: int = 2022,
    edges: Sequence[int] = TRIP_TIME_BANDS_MINUTES,
    provider_names: Mapping[str, str] = PROVIDER_NAMES,
    month_names: Sequence[str] = MONTH_NAMES,
) -> DataFrame:
    """Current trips of each batch month of ``year`` per provider and trip-length band, with shares of the provider's month."""
    counts = count_current_rows(
        trips.where(F.col(BATCH_YEAR) == year),
        file_deliveries,
        [
            F.col(BATCH_MONTH).alias("month_num"),
            _service(provider_names),
            trip_time_band("trip_time", edges).alias("trip_time_band"),
        ],
    )
    return _month_rows(with_share(counts, ["month_num", "service_name"]), month_names).select(
        "month_num", "trip_month", "service_name", "trip_time_band", "trips", "share"
    )
