"""Event-level streaming jobs: ingestion, deduplication, windowed counts and cart matching."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    unix_seconds,
    when,
    window,
)

from dwellmark.columns import (
    CART_ADD,
    CATEGORY_KEYS,
    EVENT_COLUMNS,
    GAP_SECONDS,
    PAGE_OPEN,
    PRODUCT_KEYS,
    EVENT_TS_COL,
)
from dwellmark.functions.times import to_utc_date, floor_to_multiple
from dwellmark.operators.sequences import repeat_rows
from dwellmark.sources.event_files import REJECTION_FIELDS, read_lines, classify_lines
from dwellmark.streaming.backlog import advance_backlog
from dwellmark.streaming.landing import (
    EVENT_AT,
    LATENESS_SECONDS,
    create_file_stream_reader,
    on_time_events,
    on_time_events_with_end_marker,
    apply_watermark,
)
from dwellmark.streaming.sinks import JobFolder, StreamingJob

_INGEST_PARTITION_COLUMNS = ("status", "event_date")
_MATCH_SCHEMA = "user_id string, category string, product string, cart_ts bigint, open_ts bigint, wait_sec bigint"

# Time slice width as a multiple of max_wait, so about one in twelve page opens is replicated to the next slice.
_WAITS_PER_SLICE = 12


def start_file_ingest(
    landing_path: str,
    folder: JobFolder,
    files_per_batch: int | None = None,
    delimiter: str | None = None,
) -> StreamingJob:
    """Append the usable lines of new event files to ``events/status=accepted``, divided by ``event_date``.

    All other lines go to ``events/status=rejected`` with their file name and reason. A file is parsed once,
    and both its sides are committed together. No line is too late.
    """
    lines = read_lines(
        folder.spark,
        landing_path,
        create_file_stream_reader(folder.spark, files_per_batch),
    )
    status = when(col("reason").isNull(), "accepted").otherwise("rejected")
    classified_lines = classify_lines(lines, (*EVENT_COLUMNS, EVENT_TS_COL), delimiter)
    job = folder.append(
        classified_lines.withColumns(
            {"status": status, "event_date": to_utc_date(EVENT_TS_COL)}
        ),
        "events",
        *_INGEST_PARTITION_COLUMNS,
    )
    return StreamingJob(
        job.queries,
        lambda: job.read()
        .filter("status = 'accepted'")
        .drop("status", *REJECTION_FIELDS),
    )


def quarantined_lines(folder: JobFolder) -> DataFrame:
    """Return the lines rejected so far by :func:`start_file_ingest`, with their file name and rejection reason."""
    ingested_lines = folder.read(
        "events", ", ".join(f"{name} string" for name in (*REJECTION_FIELDS, "status"))
    )
    return ingested_lines.filter("status = 'rejected'").drop("status")


def start_deduplication(
    deliveries: DataFrame, folder: JobFolder, lateness: int = LATENESS_SECONDS
) -> StreamingJob:
    """Append deduplicated on-time events to ``events``. State is evicted once no on-time duplicate can arrive."""
    events = deduplicate_locally(
        on_time_events_with_end_marker(deliveries, CATEGORY_KEYS, lateness).select(
            *EVENT_COLUMNS, EVENT_TS_COL
        )
    )
    return folder.append(
        apply_watermark(events, lateness)
        .drop(EVENT_TS_COL)
        .dropDuplicates()
        .drop(EVENT_AT),
        "events",
    )


def deduplicate_locally(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch so that heavily duplicated rows do not skew the shuffle.

    Spark's streaming deduplication has no map-side combine. An aggregation does, but it would
    delay every event until the watermark has passed it.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def start_category_activity(
    deliveries: DataFrame,
    folder: JobFolder,
    length: int = 900,
    slide: int = 300,
    lateness: int = LATENESS_SECONDS,
) -> StreamingJob:
    """Append event, exact distinct user and cart add counts per category and sliding window to ``windows``.

    Pre-aggregating by user keeps state rows small and distributed across tasks. A window is
    emitted and evicted from state when the watermark passes its end.
    """
    window_counts = (
        on_time_events(deliveries, CATEGORY_KEYS, lateness)
        .groupBy(
            window(EVENT_AT, f"{length} seconds", f"{slide} seconds"), *CATEGORY_KEYS
        )
        .agg(
            count("*").alias("events"),
            count_if(col("event_type") == CART_ADD).alias("additions"),
        )
        .groupBy("window", "category")
        .agg(
            F.sum("events").alias("event_count"),
            count("*").alias("user_count"),
            F.sum("additions").alias("cart_adds"),
        )
    )
    window_start = unix_seconds("window.start").alias("window_start_ts")
    return folder.append(
        window_counts.select(
            "category", window_start, "event_count", "user_count", "cart_adds"
        ),
        "windows",
    )


def start_cart_matching(
    deliveries: DataFrame,
    folder: JobFolder,
    max_wait: int = GAP_SECONDS,
    lateness: int = LATENESS_SECONDS,
) -> StreamingJob:
    """Append each cart add to ``matches`` with the latest matching page open at most ``max_wait`` seconds earlier.

    A stream-stream join would pair every cart add of a hot key with all its page opens. Instead, each key's
    distinct timestamps are sorted within time slices. Only the last ``lateness + max_wait`` seconds
    of events are retained between batches, regardless of batch size.
    """
    event_ts = col(EVENT_TS_COL)
    is_cart_add = col("is_addition")
    slice_width = max(max_wait, 1) * _WAITS_PER_SLICE
    match_until_ts = when(col("opens"), event_ts + max_wait).otherwise(event_ts)
    latest_open_ts = F.max(when(col("opens"), event_ts)).over(
        Window.partitionBy(*PRODUCT_KEYS, "slice").orderBy(EVENT_TS_COL)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events, is_newly_final = advance_backlog(
            folder, batch_df, batch_id, lateness, look_back=max_wait
        )
        cart_adds = (
            events.filter(~is_cart_add | is_newly_final)
            .groupBy(*PRODUCT_KEYS, EVENT_TS_COL)
            .agg(
                bool_or(~is_cart_add).alias("opens"),
                count_if(is_cart_add).alias("copies"),
            )
            .withColumn(
                "slice",
                explode(
                    sequence(
                        floor_to_multiple(EVENT_TS_COL, slice_width),
                        match_until_ts,
                        lit(slice_width),
                    )
                ),
            )
            .withColumn("open_ts", latest_open_ts)
            .filter((col("copies") > 0) & (col("slice") <= event_ts))
        )
        open_ts = when(event_ts - col("open_ts") <= max_wait, col("open_ts"))
        matches = cart_adds.select(
            *PRODUCT_KEYS, event_ts.alias("cart_ts"), open_ts.alias("open_ts"), "copies"
        )
        matches = repeat_rows(matches, col("copies")).drop("copy_no")
        wait_seconds = col("cart_ts") - col("open_ts")
        folder.store(
            matches.withColumn("wait_sec", wait_seconds), f"matches/batch_id={batch_id}"
        )

    on_time_df = on_time_events_with_end_marker(
        deliveries, PRODUCT_KEYS, lateness, col("event_type").isin(PAGE_OPEN, CART_ADD)
    )
    on_time_df = on_time_df.select(
        *PRODUCT_KEYS,
        EVENT_TS_COL,
        (col("event_type") == CART_ADD).alias("is_addition"),
    )
    return StreamingJob(
        [folder.for_each_batch(on_time_df, "matches", process_batch)],
        lambda: folder.read("matches", _MATCH_SCHEMA),
    )
