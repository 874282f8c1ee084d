"""A daily change feed of the sessions inserted, updated or deleted by each day's deliveries."""

import bisect
import datetime as dt
import itertools
import sys
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from dwellmark.columns import (
    CATEGORY_KEYS,
    SESSION_END_COL,
    GAP_SECONDS,
    SESSION_START_COL,
)
from dwellmark.functions.times import DAY
from dwellmark.operators.sessions import FIRST, LAST, with_session_start, sessionize
from dwellmark.operators.validation import usable_events
from dwellmark.plans.stores import days_near
from dwellmark.sources import folders
from dwellmark.sources.report_files import write_partitioned
from dwellmark.sources.scratch import materialize

# Pickle the merge function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEED_SCHEMA = (
    f"load_date date, user_id string, category string, {SESSION_START_COL} bigint, {SESSION_END_COL} bigint, "
    "event_count bigint, change_type string"
)

_ROWS_PER_BATCH = 10_000


def session_changes(
    events: DataFrame, keys: Sequence[str] = CATEGORY_KEYS, gap: int = GAP_SECONDS
) -> DataFrame:
    """Return the sessions changed by the deliveries of each ``load_date``.

    A session is identified by its keys and start time, so one that is merged into another or whose start
    changes is emitted as a delete.
    """
    return _compute_changes(_sessionize_by_load_date(events, keys, gap), keys, gap)


def write_change_feed(
    deliveries: DataFrame, path: str, since: dt.date | None = None
) -> DataFrame:
    """Write the category session change feed, partitioned by ``load_date``, and return the stored feed.

    Pass ``since`` for an incremental run, which leaves earlier partitions unchanged. It reads only the
    deliveries that landed after the latest of those dates and restores the affected sessions from the feed.
    """
    spark = deliveries.sparkSession

    def read_feed() -> DataFrame:
        feed = spark.read.schema(FEED_SCHEMA).parquet(path)
        return feed.select("load_date", *feed.drop("load_date").columns)

    partition_values = (
        name.partition("load_date=")[2] for name in folders.list_names(spark, path)
    )
    processed_dates = [
        date
        for date in map(dt.date.fromisoformat, filter(None, partition_values))
        if since and date < since
    ]
    if processed_dates:
        new_deliveries = deliveries.filter(
            col("landed_at")
            >= lit(max(processed_dates) + dt.timedelta(days=1)).cast("timestamp_ntz")
        )
        partial_sessions = materialize(
            _sessionize_by_load_date(
                usable_events(new_deliveries), CATEGORY_KEYS, GAP_SECONDS
            ),
            "pieces",
        )
        affected_sessions = materialize(
            _replay_affected_sessions(
                partial_sessions, read_feed().filter(col("load_date") < since)
            ),
            "touched",
        )
        feed = _compute_changes(
            partial_sessions.unionByName(affected_sessions), CATEGORY_KEYS, GAP_SECONDS
        )
        feed = feed.filter(col("load_date") > max(processed_dates))
    else:
        feed = session_changes(usable_events(deliveries))
    write_partitioned(feed, path, "load_date", keep_others=since is not None)
    return read_feed()


def merge_by_date(partial_sessions: Iterable[tuple], gap: int) -> Iterator[tuple]:
    """Merge one key's sorted ``(date, start, end, count)`` tuples and yield each change with its change type.

    Each partial session is compared only with the sessions within ``gap`` of it, so the work is linear.
    """
    sessions: list[tuple[int, int, int]] = []
    for date, daily_partials in itertools.groupby(partial_sessions, itemgetter(0)):
        replaced, upserts = {}, {}
        for _, start, end, count in daily_partials:
            lo = bisect.bisect_left(sessions, start - gap, key=itemgetter(1))
            hi = bisect.bisect_right(sessions, end + gap, key=itemgetter(0))
            for old in sessions[lo:hi]:
                start, end, count = min(start, old[0]), max(end, old[1]), count + old[2]
                if not upserts.pop(old[0], None):
                    replaced[old[0]] = old
            upserts[start] = start, end, count
            sessions[lo:hi] = [upserts[start]]
        yield from (
            (date, *new, "update" if start in replaced else "insert")
            for start, new in upserts.items()
        )
        yield from (
            (date, *old, "delete")
            for start, old in replaced.items()
            if start not in upserts
        )


def _sessionize_by_load_date(
    events: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Sessionize each load date independently, producing at most 288 sessions per key, day and load date."""
    return sessionize(
        events.withColumn("load_date", col("landed_at").cast("date")),
        (*keys, "load_date"),
        gap,
    )


def _compute_changes(
    partial_sessions: DataFrame, keys: Sequence[str], gap: int
) -> DataFrame:
    """Compute change records from partial sessions.

    Most partial sessions are isolated and become plain inserts. Only the rest are merged date by date.
    """
    group_cols = [*keys, "final_start"]
    partial_cols = ["load_date", SESSION_START_COL, SESSION_END_COL, "event_count"]
    labelled = with_session_start(
        partial_sessions.withColumnsRenamed(
            {SESSION_START_COL: FIRST, SESSION_END_COL: LAST}
        ),
        keys,
        gap,
    )
    labelled = labelled.select(
        *keys, SESSION_START_COL, "load_date", FIRST, LAST, "event_count"
    ).toDF(*group_cols, *partial_cols)
    labelled = labelled.withColumn(
        "alone", F.count("*").over(Window.partitionBy(*group_cols)) == 1
    )
    inserts = labelled.filter("alone").select(
        *group_cols, *partial_cols, lit("insert").alias("change_type")
    )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            schema = first_batch.schema.append(pa.field("change_type", pa.string()))
            rows = (
                row
                for batch in itertools.chain([first_batch], batches)
                for row in zip(*batch.to_pydict().values())
            )
            changes = (
                (*group_key, *change)
                for group_key, group in itertools.groupby(
                    rows, lambda row: row[: len(group_cols)]
                )
                for change in merge_by_date(
                    (row[len(group_cols) :] for row in group), gap
                )
            )
            for chunk in itertools.batched(changes, _ROWS_PER_BATCH):
                yield pa.record_batch(list(zip(*chunk)), schema)

    to_merge = (
        labelled.filter(~col("alone"))
        .drop("alone")
        .repartition(*group_cols)
        .sortWithinPartitions(*group_cols, *partial_cols)
    )
    changes = inserts.union(
        to_merge.mapInArrow(merge_partition, inserts.schema.toNullable())
    )
    return changes.select(
        "load_date",
        *keys,
        SESSION_START_COL,
        SESSION_END_COL,
        "event_count",
        "change_type",
    )


def _replay_affected_sessions(
    partial_sessions: DataFrame, feed: DataFrame
) -> DataFrame:
    """Replay the feed for the keys and days affected by ``partial_sessions``. The day filter is pushed down."""
    days = days_near(partial_sessions, GAP_SECONDS)
    day_runs = (
        [day for _, day in run]
        for _, run in itertools.groupby(enumerate(days), lambda pair: pair[1] - pair[0])
    )
    overlap_predicate = (
        " OR ".join(
            f"({SESSION_END_COL} >= {run[0] * DAY} AND {SESSION_START_COL} < {(run[-1] + 1) * DAY})"
            for run in day_runs
        )
        or "false"
    )
    return (
        feed.filter(overlap_predicate)
        .join(partial_sessions.select(*CATEGORY_KEYS).distinct(), list(CATEGORY_KEYS))
        .groupBy(*CATEGORY_KEYS, SESSION_START_COL)
        .agg(
            F.max(
                struct("load_date", SESSION_END_COL, "event_count", "change_type")
            ).alias("latest")
        )
        .filter(col("latest.change_type") != "delete")
        .select(*CATEGORY_KEYS, SESSION_START_COL, "latest.*")
        .drop("change_type")
    )
