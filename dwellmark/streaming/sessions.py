"""Streaming sessionization jobs that track open sessions and emit results once no on-time event can change them."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    min_by,
    pmod,
    session_window,
    size,
    struct,
    when,
)

from dwellmark.columns import (
    CATEGORY_KEYS,
    SESSION_END_COL,
    GAP_SECONDS,
    SESSION_START_COL,
    EVENT_TS_COL,
)
from dwellmark.functions.labels import session_duration, session_id
from dwellmark.functions.times import floor_to_multiple
from dwellmark.operators.sessions import (
    CELL,
    cell_width,
    label_events,
    merge_sessions,
    explode_sessions_to_cells,
    with_session_id,
)
from dwellmark.sources.tables import EVENT_SCHEMA
from dwellmark.streaming.backlog import advance_backlog
from dwellmark.streaming.landing import (
    END_OF_STREAM_TS,
    EVENT_AT,
    LATENESS_SECONDS,
    on_time_events,
    on_time_events_with_end_marker,
    early_or_late_events,
)
from dwellmark.streaming.sinks import JobFolder, StreamingJob, batch_state_folder

LONG_SESSION_SECONDS = 1800

# Spilled events are hash-partitioned by key into this many buckets, so a finished session reads only its own.
_SPILL_BUCKETS = 256

_SPAN_SCHEMA = f"user_id string, category string, {SESSION_START_COL} bigint, {SESSION_END_COL} bigint"
_OPEN_SCHEMA = f"{_SPAN_SCHEMA}, waiting bigint, lots array<int>, is_final boolean"
_SESSIONIZED_SCHEMA = f"{EVENT_SCHEMA}, session_id string, {SESSION_START_COL} string, {SESSION_END_COL} string"
_ALERT_SCHEMA = f"user_id string, category string, {SESSION_START_COL} bigint, reached_ts bigint, event_count bigint"


def finished_sessions(
    deliveries: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    gap: int = GAP_SECONDS,
    lateness: int = LATENESS_SECONDS,
) -> DataFrame:
    """Sessionize on-time events. Each session is emitted and evicted from state once it is final."""
    # The extra half second keeps events exactly one gap apart in the same session.
    return (
        on_time_events(deliveries, keys, lateness)
        .groupBy(*keys, session_window(EVENT_AT, f"{gap}.5 seconds"))
        .agg(
            F.min(EVENT_TS_COL).alias(SESSION_START_COL),
            F.max(EVENT_TS_COL).alias(SESSION_END_COL),
            count("*").alias("event_count"),
        )
        .drop("session_window")
    )


def start_sessions(
    deliveries: DataFrame,
    folder: JobFolder,
    keys: Sequence[str] = CATEGORY_KEYS,
    gap: int = GAP_SECONDS,
    lateness: int = LATENESS_SECONDS,
) -> StreamingJob:
    """Append finished sessions to ``sessions``, and early or late events to ``untimely``."""
    sessions_job = folder.append(
        with_session_id(finished_sessions(deliveries, keys, gap, lateness), keys),
        "sessions",
    )
    early_or_late_job = folder.append(
        early_or_late_events(deliveries, keys, lateness), "untimely"
    )
    return StreamingJob(
        sessions_job.queries + early_or_late_job.queries, sessions_job.read
    )


def start_sessionized_events(
    deliveries: DataFrame,
    folder: JobFolder,
    gap: int = GAP_SECONDS,
    lateness: int = LATENESS_SECONDS,
    carried_events: int = 10_000,
) -> StreamingJob:
    """Append each finished session's events to ``events``, with the final session ID, start and end.

    An open session can contain millions of events, too many for one row in Spark's state store,
    so pending events are buffered between batches in ``waiting``. Whenever a session's buffer reaches
    ``carried_events`` events, they are spilled to a slot under ``parked`` until the session ends.
    A spill slot is reused once all its sessions have ended.
    """
    keys = CATEGORY_KEYS
    bucket = pmod(F.hash(*keys), lit(_SPILL_BUCKETS)).alias("bucket")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = folder.store(batch_df, "arrived")
        (max_event_ts,) = new_events.agg(F.max(EVENT_TS_COL)).first()
        new_events = new_events.filter(col(EVENT_TS_COL) < END_OF_STREAM_TS)
        previous_sessions = (
            folder.read(batch_state_folder("open", batch_id - 1), _OPEN_SCHEMA)
            .filter(~col("is_final"))
            .drop("is_final")
        )
        used_slots = {
            slot
            for (slot,) in previous_sessions.select(explode("lots"))
            .distinct()
            .collect()
        }
        free_slot = next(slot for slot in itertools.count() if slot not in used_slots)

        spans = previous_sessions.drop("lots").union(
            new_events.select(*keys, EVENT_TS_COL, EVENT_TS_COL, lit(1))
        )
        is_final = (
            lit(False)
            if max_event_ts is None
            else col(SESSION_END_COL) + gap < max_event_ts - lateness
        )
        sessions = merge_sessions(spans, keys, gap, waiting=F.sum).withColumn(
            "is_final", is_final
        )
        sessions = folder.store(
            _assign_spill_slots(sessions, previous_sessions, free_slot, carried_events),
            batch_state_folder("open", batch_id),
        )
        pending_events = folder.read(
            batch_state_folder("waiting", batch_id - 1), new_events.schema
        ).union(new_events)

        open_session_events = _join_selected_sessions(
            pending_events, sessions.filter(~col("is_final")), folder, gap
        )
        folder.store(
            open_session_events.filter(~col("parks")).select(*pending_events.columns),
            batch_state_folder("waiting", batch_id),
        )
        spill_locations = (
            sessions.filter("is_final OR parks")
            .select("parks", explode("lots"), bucket)
            .distinct()
            .collect()
        )
        if any(should_spill for should_spill, *_ in spill_locations):
            folder.store(
                open_session_events.filter("parks").select(
                    *pending_events.columns, bucket
                ),
                f"parked/{free_slot}",
                "bucket",
            )

        if restore_paths := [
            f"{folder.path}/parked/{slot}/bucket={bucket_id}"
            for should_spill, slot, bucket_id in spill_locations
            if not should_spill
        ]:
            pending_events = pending_events.union(
                folder.spark.read.schema(pending_events.schema).parquet(*restore_paths)
            )
        sessionized_events = label_events(
            pending_events, sessions.filter("is_final"), keys, gap, session_id(keys)
        )
        folder.store(sessionized_events, f"events/batch_id={batch_id}")

    query = folder.for_each_batch(
        on_time_events_with_end_marker(deliveries, keys, lateness).drop("landed_at"),
        "events",
        process_batch,
    )
    return StreamingJob([query], lambda: folder.read("events", _SESSIONIZED_SCHEMA))


def start_long_session_alerts(
    deliveries: DataFrame,
    folder: JobFolder,
    limit: int = LONG_SESSION_SECONDS,
    gap: int = GAP_SECONDS,
    lateness: int = LATENESS_SECONDS,
) -> StreamingJob:
    """Append one row to ``alerts`` when a session is confirmed to have lasted ``limit`` seconds, even if still open.

    Events are buffered until the watermark passes them. Released events are final and in
    event-time order, so each open session needs only one row of state.
    """
    if limit < 1:
        raise ValueError(f"the alert limit must be positive, got {limit}")
    keys = CATEGORY_KEYS

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events, is_newly_final = advance_backlog(folder, batch_df, batch_id, lateness)
        event_spans = (
            events.filter(is_newly_final)
            .select(*keys, EVENT_TS_COL, EVENT_TS_COL, lit(1))
            .toDF(*keys, SESSION_START_COL, SESSION_END_COL, "event_count")
        )
        (max_event_ts,) = event_spans.agg(F.max(SESSION_END_COL)).first()
        spans = folder.read(
            batch_state_folder("open", batch_id - 1),
            f"{_SPAN_SCHEMA}, event_count bigint, is_open boolean",
        )
        spans = (
            spans.filter("is_open")
            .drop("is_open")
            .unionByName(event_spans)
            .withColumn("alerted", session_duration() >= limit)
        )

        is_open = (
            lit(True)
            if max_event_ts is None
            else col(SESSION_END_COL) + gap > max_event_ts
        )
        sessions = merge_sessions(
            spans, keys, gap, event_count=F.sum, alerted=F.max
        ).withColumn("is_open", is_open)
        should_alert = (session_duration() >= limit) & ~col("alerted")
        sessions = folder.store(
            sessions.filter(col("is_open") | should_alert),
            batch_state_folder("open", batch_id),
        )
        folder.store(
            _build_long_session_alerts(
                spans, sessions.filter(should_alert), folder, limit, gap
            ),
            f"alerts/batch_id={batch_id}",
        )

    on_time_df = on_time_events_with_end_marker(deliveries, keys, lateness).select(
        *keys, EVENT_TS_COL
    )
    return StreamingJob(
        [folder.for_each_batch(on_time_df, "alerts", process_batch)],
        lambda: folder.read("alerts", _ALERT_SCHEMA),
    )


def _join_selected_sessions(
    events: DataFrame, sessions: DataFrame, folder: JobFolder, gap: int
) -> DataFrame:
    """Inner join events to the given category ``sessions`` on session key and time cell.

    Session cells are materialized first so Spark knows their size and can broadcast them when small, avoiding a shuffle.
    """
    session_cells = folder.store(explode_sessions_to_cells(sessions, gap), "cells")
    return (
        events.withColumn(CELL, floor_to_multiple(EVENT_TS_COL, cell_width(gap)))
        .join(session_cells, [*CATEGORY_KEYS, CELL])
        .drop(CELL)
    )


def _assign_spill_slots(
    sessions: DataFrame,
    previous_sessions: DataFrame,
    free_slot: int,
    carried_events: int,
) -> DataFrame:
    """Add ``parks`` (whether the session spills in this batch) and ``lots`` (all spill slots holding its events)."""
    previous_spills = previous_sessions.filter(size("lots") > 0).groupBy(*CATEGORY_KEYS)
    previous_spills = previous_spills.agg(
        collect_list(struct(SESSION_START_COL, "lots")).alias("earlier")
    )
    merged_spills = F.filter(
        "earlier",
        lambda session: session[SESSION_START_COL].between(
            col(SESSION_START_COL), col(SESSION_END_COL)
        ),
    )
    inherited_slots = coalesce(
        flatten(merged_spills["lots"]), array().cast("array<int>")
    )
    should_spill = ~col("is_final") & (col("waiting") >= carried_events)
    return sessions.join(previous_spills, list(CATEGORY_KEYS), "left").select(
        *sessions.drop("waiting").columns,
        should_spill.alias("parks"),
        when(should_spill, 0).otherwise(col("waiting")).alias("waiting"),
        array_distinct(
            when(should_spill, array_append(inherited_slots, free_slot)).otherwise(
                inherited_slots
            )
        ).alias("lots"),
    )


def _build_long_session_alerts(
    spans: DataFrame,
    sessions_to_alert: DataFrame,
    folder: JobFolder,
    limit: int,
    gap: int,
) -> DataFrame:
    """Return the timestamp at which each session reached ``limit`` and its event count up to and including that second."""
    keys = CATEGORY_KEYS
    event_counts = spans.select(
        *keys, col(SESSION_END_COL).alias(EVENT_TS_COL), "event_count"
    )
    reached_ts = when(
        col(EVENT_TS_COL) - col(SESSION_START_COL) >= limit, col(EVENT_TS_COL)
    )
    count_before_limit = F.sum(when(reached_ts.isNull(), col("event_count")))
    return (
        _join_selected_sessions(
            event_counts,
            sessions_to_alert.select(*keys, SESSION_START_COL, SESSION_END_COL),
            folder,
            gap,
        )
        .groupBy(*keys, SESSION_START_COL, EVENT_TS_COL)
        .agg(F.sum("event_count").alias("event_count"))
        .groupBy(*keys, SESSION_START_COL)
        .agg(
            F.min(reached_ts).alias("reached_ts"),
            (count_before_limit + min_by("event_count", reached_ts)).alias(
                "event_count"
            ),
        )
    )
