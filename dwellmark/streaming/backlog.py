"""Watermarking for ``foreachBatch`` jobs that buffer recent events in files.

Spark's state store ingests every row of a batch and only evicts in the next one, so a job that is catching up holds
days of events in memory. Here the current batch advances the watermark, so only about the last hour is retained.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dwellmark.columns import EVENT_TS_COL
from dwellmark.functions.times import FIRST_SECOND
from dwellmark.streaming.sinks import JobFolder, batch_state_folder


class Backlog(NamedTuple):
    """Buffered and new ``events``, with a ``settles`` predicate selecting those the watermark passed in this batch."""

    events: DataFrame
    settles: Column


def advance_backlog(
    folder: JobFolder,
    batch_df: DataFrame,
    batch_id: int,
    lateness: int,
    look_back: int = 0,
) -> Backlog:
    """Add a batch of on-time events to the backlog and save the state for later batches in ``recent``.

    The state holds all events from ``look_back`` seconds before the watermark onward. Each event is finalized by
    exactly one batch. The end-of-stream marker finalizes all other events but is never finalized itself.
    """

    def compute_watermark(events: DataFrame) -> int:
        (max_event_ts,) = events.agg(F.max(EVENT_TS_COL)).first()
        return FIRST_SECOND if max_event_ts is None else max_event_ts - lateness

    event_ts = col(EVENT_TS_COL)
    buffered_events = folder.read(
        batch_state_folder("recent", batch_id - 1), batch_df.schema
    )
    previous_watermark = compute_watermark(buffered_events)
    events = buffered_events.union(
        folder.store(batch_df.filter(event_ts >= previous_watermark), "arrived")
    )
    watermark = compute_watermark(events)
    folder.store(
        events.filter(event_ts >= watermark - look_back),
        batch_state_folder("recent", batch_id),
    )
    return Backlog(events, (event_ts >= previous_watermark) & (event_ts < watermark))
