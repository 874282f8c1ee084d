"""Streaming jobs that incrementally update category reports. Each batch commits a new snapshot atomically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwellmark.columns import CATEGORY_KEYS, GAP_SECONDS, PRODUCT_KEYS
from dwellmark.functions.labels import BUCKET_COLUMNS, duration_bucket
from dwellmark.operators.order_statistics import TOP_N
from dwellmark.plans.stores import LayeredSessionStore
from dwellmark.reports.categories import TIME_SPENT, count_bucket_members, rank_products
from dwellmark.sources.committed import SnapshotTable
from dwellmark.streaming.landing import LATENESS_SECONDS
from dwellmark.streaming.sessions import finished_sessions
from dwellmark.streaming.sinks import JobFolder, StreamingJob

_TOTALS_SCHEMA = f"category string, product string, {TIME_SPENT} bigint"
_HISTOGRAM_SCHEMA = ", ".join(
    ["category string", *(f"{name} bigint" for name in BUCKET_COLUMNS)]
)


def start_top_products(
    deliveries: DataFrame, folder: JobFolder, gap: int = GAP_SECONDS, top_n: int = TOP_N
) -> StreamingJob:
    """Publish the product ``ranking`` after every batch, including arbitrarily late events.

    With unbounded lateness, sessions can never be evicted, so they are kept in a partitioned table
    rather than in the state store. Each batch appends its sessions and increments the product totals
    by the seconds they add.
    """
    session_store = LayeredSessionStore(
        folder.spark, f"{folder.path}/sessions", PRODUCT_KEYS, gap
    )
    totals = SnapshotTable(folder.spark, f"{folder.path}/totals", _TOTALS_SCHEMA)
    ranking = SnapshotTable(
        folder.spark, f"{folder.path}/ranking", f"{_TOTALS_SCHEMA}, product_rank int"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        session_store.apply(load_id, batch_df)
        if not totals.has_load(load_id):
            durations = totals.read().union(
                session_store.seconds_added_by(load_id).select(
                    "category", "product", "seconds"
                )
            )
            totals.commit(
                load_id,
                durations.groupBy("category", "product").agg(
                    F.sum(TIME_SPENT).alias(TIME_SPENT)
                ),
            )
        if not ranking.has_load(load_id):
            ranking.commit(load_id, rank_products(totals.read(), top_n))

    return StreamingJob(
        [folder.for_each_batch(deliveries, "ranking", process_batch)], ranking.read
    )


def start_duration_histogram(
    deliveries: DataFrame,
    folder: JobFolder,
    gap: int = GAP_SECONDS,
    lateness: int = LATENESS_SECONDS,
) -> StreamingJob:
    """Publish the duration ``histogram`` of finished sessions after every batch.

    The state store deduplicates users per category and bucket, so each batch's counts can be added
    directly to the published counts. That state grows with the number of users, so it is kept in RocksDB.
    """
    histogram = SnapshotTable(
        folder.spark, f"{folder.path}/histogram", _HISTOGRAM_SCHEMA
    )

    def process_batch(new_members: DataFrame, batch_id: int) -> None:
        # Consume the whole batch even on replay, because that is what commits its state.
        new_counts = folder.store(count_bucket_members(new_members), "added")
        load_id = f"batch-{batch_id}"
        if not histogram.has_load(load_id):
            grouped_counts = (
                histogram.read().unionByName(new_counts).groupBy("category")
            )
            histogram.commit(
                load_id,
                grouped_counts.agg(
                    *(F.sum(name).alias(name) for name in BUCKET_COLUMNS)
                ),
            )

    sessions = finished_sessions(deliveries, CATEGORY_KEYS, gap, lateness)
    bucket_members = sessions.select(
        *CATEGORY_KEYS, duration_bucket().alias("bucket")
    ).dropDuplicates()
    return StreamingJob(
        [
            folder.for_each_batch(
                bucket_members, "histogram", process_batch, off_heap=True
            )
        ],
        histogram.read,
    )
