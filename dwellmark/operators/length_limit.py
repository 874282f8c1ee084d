"""Sessionization with a maximum session length.

The limit resets with every new session, so each split point depends on the previous one and cannot
be computed with a window function. The sequential step is kept small: it processes only uncapped
sessions that exceed the limit, encoded as one bitmask per minute, and keeps a single integer of
state while streaming over them. Individual events are revisited only for minutes that are split.
"""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from dwellmark.columns import (
    CATEGORY_KEYS,
    SESSION_END_COL,
    GAP_SECONDS,
    SESSION_START_COL,
    EVENT_TS_COL,
)
from dwellmark.functions.second_sets import MAX_WIDTH, collect_seconds
from dwellmark.functions.times import floor_to_multiple
from dwellmark.operators.sessions import (
    CELL,
    FIRST,
    LAST,
    cell_width,
    event_cells,
    with_session_start,
)
from dwellmark.sources.scratch import materialize

MAX_LENGTH_SECONDS = 1800

_UNCAPPED_SESSION_COLUMNS = ("stretch_start", "is_first")


def sessionize_with_limit(
    events: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    gap: int = GAP_SECONDS,
    max_length: int = MAX_LENGTH_SECONDS,
) -> DataFrame:
    """Build sessions of at most ``max_length`` seconds; ``opened_by`` is 'first', 'gap' or 'length'."""
    if max_length < 0:
        raise ValueError(f"the length limit must not be negative, got {max_length}")
    # This width guarantees at most one split point per cell.
    width = min(MAX_WIDTH, cell_width(gap), max_length + 1)
    exceeds_limit = col("stretch_end") - col("stretch_start") > max_length
    # A session within the limit needs no splitting, so keep only its first cell, which carries its aggregates.
    cells = _build_uncapped_session_cells(events, keys, gap, width).where(
        exceeds_limit | (col(FIRST) == col("stretch_start"))
    )
    cells = materialize(cells, "stretch-cells")
    short_sessions = cells.where(~exceeds_limit).select(
        *keys,
        *_UNCAPPED_SESSION_COLUMNS,
        "stretch_start",
        "stretch_end",
        "stretch_events",
    )
    sessions = _split_long_sessions(
        cells.where(exceeds_limit), events, keys, width, max_length
    ).union(short_sessions)
    opened_by = (
        when(col(SESSION_START_COL) > col("stretch_start"), "length")
        .when(col("is_first"), "first")
        .otherwise("gap")
    )
    return sessions.select(
        *keys,
        SESSION_START_COL,
        SESSION_END_COL,
        "event_count",
        opened_by.alias("opened_by"),
    )


def _build_uncapped_session_cells(
    events: DataFrame, keys: Sequence[str], gap: int, width: int
) -> DataFrame:
    """Return cells with a bitmask of their active seconds and the aggregates of their uncapped session."""
    cells = event_cells(
        events, keys, width, collect_seconds(col(EVENT_TS_COL), width).alias("seconds")
    )
    session_window = Window.partitionBy(*keys, SESSION_START_COL)
    return (
        with_session_start(cells, keys, gap)
        .withColumn(
            "is_first",
            col(SESSION_START_COL)
            == F.min(SESSION_START_COL).over(Window.partitionBy(*keys)),
        )
        .withColumns(
            {
                "stretch_end": F.max(LAST).over(session_window),
                "stretch_events": F.sum("event_count").over(session_window),
            }
        )
        .withColumnRenamed(SESSION_START_COL, "stretch_start")
    )


def _split_long_sessions(
    cells: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    width: int,
    max_length: int,
) -> DataFrame:
    """Split uncapped sessions that exceed ``max_length`` into sessions within the limit."""
    cells = cells.withColumns({"start_before": col(FIRST), "start_after": col(FIRST)})
    sorted_cells = cells.repartition(*keys, "stretch_start").sortWithinPartitions(
        *keys, CELL
    )
    annotated_cells = materialize(
        sorted_cells.mapInPandas(_make_split_finder(max_length), cells.schema), "cuts"
    )

    is_split = col("start_after") > col(FIRST)
    unsplit_cells = annotated_cells.where(~is_split).withColumnRenamed(
        "start_after", SESSION_START_COL
    )
    session_start = when(
        col(EVENT_TS_COL) >= col("start_after"), col("start_after")
    ).otherwise(col("start_before"))
    split_events = events.select(
        *keys, EVENT_TS_COL, floor_to_multiple(EVENT_TS_COL, width).alias(CELL)
    ).join(annotated_cells.where(is_split), [*keys, CELL])
    return (
        unsplit_cells.select(
            *keys, *_UNCAPPED_SESSION_COLUMNS, SESSION_START_COL, LAST, "event_count"
        )
        .union(
            split_events.select(
                *keys, *_UNCAPPED_SESSION_COLUMNS, session_start, EVENT_TS_COL, lit(1)
            )
        )
        .groupBy(*keys, *_UNCAPPED_SESSION_COLUMNS, SESSION_START_COL)
        .agg(
            F.max(LAST).alias(SESSION_END_COL),
            F.sum("event_count").alias("event_count"),
        )
    )


def _make_split_finder(
    max_length: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Return a ``mapInPandas`` function that records the session start before and after each time-ordered cell."""

    def find_splits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        session_start = None
        for batch in batches:
            starts_before, starts_after = [], []
            columns = (
                batch[name].tolist()
                for name in ("stretch_start", CELL, FIRST, "seconds")
            )
            for uncapped_start, cell_ts, first_ts, seconds_mask in zip(*columns):
                if first_ts == uncapped_start:
                    session_start = first_ts
                starts_before.append(session_start)
                limit_offset = max(session_start + max_length + 1 - cell_ts, 0)
                over_limit_mask = seconds_mask >> limit_offset
                if over_limit_mask:
                    session_start = (
                        cell_ts
                        + limit_offset
                        + (over_limit_mask & -over_limit_mask).bit_length()
                        - 1
                    )
                starts_after.append(session_start)
            yield batch.assign(start_before=starts_before, start_after=starts_after)

    return find_splits
