"""Cleaning and counting trip rows as deliveries stream in.

Progress lives in each query's checkpoint, so a stopped query restarts
where it left off: files already processed are not read again and the
sinks never hold a row twice.

Corrections are handled with the manifest of deliveries.  Rows of a
delivery the manifest already knows to be superseded are dropped on
arrival.  Every stored result is also read through the manifest, so when a
later delivery of a file is listed its earlier rows leave the result, and a
late-arriving earlier delivery never enters it.  The counting queries keep
counts per delivery for exactly that reason.  Each micro-batch adds a folder
with its own counts and touches no other, and readers add them up.  A batch
that is replayed after a stop writes its folder again, so it never counts
twice.  There is no watermark, so late trips are never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.functions.labels import calendar_date, month_name, provider_name
from tripyard.operators.cleaning import clean_trips
from tripyard.operators.deliveries import current_rows, manifest_fits_broadcast, superseded_delivery_ids
from tripyard.plans.landing import order_like
from tripyard.schema import (
    BATCH_MONTH,
    BATCH_YEAR,
    CLEANED_COLUMNS,
    DELIVERY_ID,
    PICKUP,
    TRIP_RECORD_SCHEMA,
    conform_trip_schema,
)


def read_trip_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Trip files arriving in ``landing`` as a stream of rows in the current layout."""
    reader = spark.readStream.schema(TRIP_RECORD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_clean_trips(
    trip_stream: DataFrame,
    file_deliveries: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Clean arriving trip rows into a Parquet dataset partitioned by batch year and month.

    The file sink commits each micro-batch once, so a restart from
    ``checkpoint`` neither loses nor repeats rows.
    """
    superseded = superseded_delivery_ids(file_deliveries)
    if manifest_fits_broadcast(file_deliveries):
        superseded = F.broadcast(superseded)
    fresh = trip_stream.join(superseded, DELIVERY_ID, "left_anti").select(*trip_stream.columns)
    cleaned = clean_trips(conform_trip_schema(fresh))
    writer = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy(BATCH_YEAR, BATCH_MONTH)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start(out_path)


def read_clean_trips(spark: SparkSession, out_path: str, file_deliveries: DataFrame) -> DataFrame:
    """The cleaned trip table: stored rows of current deliveries only, in cleaned column order."""
    stored = order_like(spark.read.parquet(out_path), CLEANED_COLUMNS)
    return current_rows(stored, file_deliveries)


def add_batch_counts(rows: DataFrame, batch_id: int, keys: Sequence[str | Column], out_path: str) -> None:
    """Write one micro-batch's row counts per delivery and ``keys`` to the folder of its id, replacing only that folder."""
    counts = rows.groupBy(DELIVERY_ID, *keys).agg(F.count(F.lit(1)).alias("trips"))
    counts.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch_id={batch_id}")


def _start_counts(
    rows: DataFrame, keys: Sequence[str | Column], out_path: str, checkpoint: str, available_now: bool
) -> StreamingQuery:
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: add_batch_counts(batch, batch_id, keys, out_path)
    )
    return _trigger(writer, available_now).start()


def start_provider_month_counts(
    trip_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep row counts per delivery, batch month and provider; ``out_path`` belongs to this checkpoint alone."""
    keys = [BATCH_YEAR, BATCH_MONTH, provider_name().alias("service_name")]
    return _start_counts(trip_stream, keys, out_path, checkpoint, available_now)


def read_provider_month_counts(spark: SparkSession, out_path: str, file_deliveries: DataFrame) -> DataFrame:
    """Current trips per batch year, month and provider from the published counts."""
    counts = current_rows(spark.read.parquet(out_path), file_deliveries)
    return (
        counts.groupBy(BATCH_YEAR, BATCH_MONTH, "service_name")
        .agg(F.sum("trips").cast("bigint").alias("trips"))
        .select(BATCH_YEAR, BATCH_MONTH, month_name(BATCH_MONTH).alias("trip_month"), "service_name", "trips")
    )


def start_pickup_day_counts(
    trip_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep row counts per delivery, pickup date and provider; late trips count on their own day.

    ``out_path`` belongs to this checkpoint alone.
    """
    keys = [calendar_date(PICKUP).alias("pickup_date"), provider_name().alias("service_name")]
    return _start_counts(trip_stream.where(F.col(PICKUP).isNotNull()), keys, out_path, checkpoint, available_now)


def read_pickup_day_counts(spark: SparkSession, out_path: str, file_deliveries: DataFrame) -> DataFrame:
    """Current trips per pickup date and provider from the published counts."""
    counts = current_rows(spark.read.parquet(out_path), file_deliveries)
    return counts.groupBy("pickup_date", "service_name").agg(F.sum("trips").cast("bigint").alias("trips"))
