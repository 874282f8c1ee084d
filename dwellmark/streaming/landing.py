"""Streaming source for Parquet event files that arrive in a landing folder in ``landed_at`` order.

An event is *on time* if it arrives no earlier than its event time and within the allowed
lateness. This is evaluated per row, so results do not depend on batch boundaries, and client
clock skew cannot advance the watermark into the future.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds, when
from pyspark.sql.streaming import DataStreamReader

from dwellmark.columns import CATEGORY_KEYS, EVENT_COLUMNS, EVENT_TS_COL
from dwellmark.functions.times import HOUR, LAST_SECOND, to_local_timestamp
from dwellmark.operators.validation import (
    is_on_time,
    usable_events,
    with_rejection_reason,
)
from dwellmark.sources.tables import DELIVERY_SCHEMA

LATENESS_SECONDS = HOUR

# The event-time column used for watermarking.
EVENT_AT = "event_at"

# The end-of-stream marker is timestamped with the last second of the year 9999.
END_OF_STREAM_TS = LAST_SECOND


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age. By default, Spark skips files over a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def read_deliveries(
    spark: SparkSession, landing_path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``landing_path``, oldest first."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(DELIVERY_SCHEMA)
        .parquet(landing_path)
    )


def close_landing(spark: SparkSession, landing_path: str) -> None:
    """Write the end-of-stream marker so that jobs flush their remaining state.

    This is irreversible: once a job has read the marker, it treats every subsequent event as late.
    """
    null_columns = (lit(None).cast("string").alias(name) for name in EVENT_COLUMNS)
    marker_df = spark.range(1, numPartitions=1).select(
        *null_columns, to_local_timestamp(lit(END_OF_STREAM_TS)).alias("landed_at")
    )
    marker_df.write.parquet(landing_path, mode="append")


def early_or_late_events(
    deliveries: DataFrame, keys: Sequence[str], lateness: int = LATENESS_SECONDS
) -> DataFrame:
    """Return valid events that arrived before their event time or exceeded the allowed lateness."""
    return usable_events(deliveries, keys).filter(~is_on_time(lateness))


def on_time_events_with_end_marker(
    deliveries: DataFrame,
    keys: Sequence[str],
    lateness: int,
    predicate: Column | None = None,
) -> DataFrame:
    """Return valid on-time events matching ``predicate``, plus the end-of-stream marker at ``END_OF_STREAM_TS``."""
    is_marker = col("landed_at") == to_local_timestamp(lit(END_OF_STREAM_TS))
    is_accepted = (
        col("reason").isNull()
        & is_on_time(lateness)
        & (lit(True) if predicate is None else predicate)
    )
    return (
        with_rejection_reason(deliveries, keys)
        .filter(is_marker | is_accepted)
        .withColumn(
            EVENT_TS_COL, when(is_marker, END_OF_STREAM_TS).otherwise(col(EVENT_TS_COL))
        )
        .drop("reason")
    )


def on_time_events(
    deliveries: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    lateness: int = LATENESS_SECONDS,
    predicate: Column | None = None,
) -> DataFrame:
    """Return valid on-time events, with a watermark on ``event_at`` that drops none of them.

    The end-of-stream marker advances the watermark and is then dropped. Pass extra filters as ``predicate``:
    a downstream filter would be pushed below the watermark and remove the marker too early.
    """
    return apply_watermark(
        on_time_events_with_end_marker(deliveries, keys, lateness, predicate), lateness
    )


def apply_watermark(events: DataFrame, lateness: int) -> DataFrame:
    """Watermark the output of :func:`on_time_events_with_end_marker`, then drop the end-of-stream marker."""
    # Spark drops rows that lie exactly on the watermark, hence the extra half second.
    return (
        events.withColumn(EVENT_AT, timestamp_seconds(EVENT_TS_COL))
        .withWatermark(EVENT_AT, f"{lateness}.5 seconds")
        .filter(col(EVENT_AT) < timestamp_seconds(lit(END_OF_STREAM_TS)))
    )
