"""Sessionization: split each key's events wherever inactivity exceeds the session gap.

A plain window over a key's events would sort all traffic of a hot key, such as a shared account, in one task.
Time is therefore bucketed into *cells* of ``gap + 1`` seconds. Two events in one cell are never
more than the gap apart, so a cell belongs to a single session and can be summarized by its first
timestamp, last timestamp and totals:

1. Events are aggregated per key and cell. This allows partial aggregation before the shuffle and
   spreads a hot key over as many groups as it has cells.
2. A window merges adjacent cells. It processes at most 288 rows per key and day at the default
   gap, regardless of event volume.
3. When every event needs its session, events are joined to sessions on key and cell.

Most cells contain only a few events, so each of these steps shuffles nearly as much data as the raw events.
Event-level reports therefore use time *slices* of twelve gaps. One task builds a key's sessions in a slice and
assigns them to its events, and only the sessions near slice boundaries are shuffled.

All functions expect events as returned by :func:`dwellmark.operators.validation.usable_events`.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    make_interval,
    sequence,
    session_window,
    timestamp_seconds,
    when,
)

from dwellmark.columns import (
    CATEGORY_KEYS,
    SESSION_END_COL,
    EVENT_COLUMNS,
    GAP_SECONDS,
    SESSION_START_COL,
    EVENT_TS_COL,
)
from dwellmark.functions.labels import session_id, session_uuid
from dwellmark.functions.times import floor_to_multiple, format_epoch_seconds
from dwellmark.operators.partitioning import repartition_by_hash

CELL = "cell_ts"
SLICE = "slice_ts"
FIRST = "first_ts"
LAST = "last_ts"
PREVIOUS = "previous_ts"

# An aggregate function that can be reapplied to its own partial results, such as F.sum, F.min or F.max.
Combiner = Callable[[str], Column]

# A function that builds sessions from events, keys and a gap, such as sessionize or aggregate_sessions.
Sessionizer = Callable[[DataFrame, Sequence[str], int], DataFrame]

# Slice length in gaps. About one row in six then falls within one gap of an adjacent slice.
_GAPS_PER_SLICE = 12


def cell_width(gap: int | Column) -> int | Column:
    """Return the largest cell width that keeps a cell's events at most ``gap`` seconds apart."""
    if isinstance(gap, Column):
        return gap.cast("long") + 1
    if gap < 0:
        raise ValueError(f"the session gap must not be negative, got {gap}")
    return gap + 1


def slice_length(gap: int) -> int:
    """Return the slice length in seconds: one hour at the default gap."""
    return max(gap, 1) * _GAPS_PER_SLICE


def is_near_slice_boundary(start_col: str, end_col: str, gap: int) -> Column:
    """Check whether an interval is within ``gap`` of another slice, where its session may continue."""
    return floor_to_multiple(
        col(start_col) - gap, slice_length(gap)
    ) < floor_to_multiple(col(end_col) + gap, slice_length(gap))


def event_cells(
    events: DataFrame, keys: Sequence[str], width: int | Column, *aggregates: Column
) -> DataFrame:
    """Aggregate events per key and non-empty cell: first and last timestamp, event count and ``aggregates``."""
    return events.groupBy(
        *keys, floor_to_multiple(EVENT_TS_COL, width).alias(CELL)
    ).agg(
        F.min(EVENT_TS_COL).alias(FIRST),
        F.max(EVENT_TS_COL).alias(LAST),
        count("*").alias("event_count"),
        *aggregates,
    )


def with_previous_ts(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``previous_ts``, the timestamp of the key's last event before each cell; null for the first cell."""
    return cells.withColumn(PREVIOUS, lag(LAST).over(_key_time_window(keys)))


def is_session_start(gap: int | Column) -> Column:
    """Check whether a cell starts a session. Requires the ``previous_ts`` column."""
    return coalesce(col(FIRST) - gap > col(PREVIOUS), lit(True))


def with_session_start(
    cells: DataFrame, keys: Sequence[str], gap: int | Column
) -> DataFrame:
    """Add the session start to each interval from ``first_ts`` through ``last_ts``. Intervals may overlap."""
    preceding_window = _key_time_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = _key_time_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        cells.withColumn(PREVIOUS, F.max(LAST).over(preceding_window))
        .withColumn(
            SESSION_START_COL,
            F.max(when(is_session_start(gap), col(FIRST))).over(cumulative_window),
        )
        .drop(PREVIOUS)
    )


def merge_cells_into_sessions(
    cells: DataFrame, keys: Sequence[str], gap: int | Column, **measures: Combiner
) -> DataFrame:
    """Merge each key's cells into sessions, aggregating the columns named in ``measures``."""
    sessions = with_session_start(cells, keys, gap).groupBy(*keys, SESSION_START_COL)
    return sessions.agg(F.max(LAST).alias(SESSION_END_COL), *_build_agg_exprs(measures))


def sessionize(
    events: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    gap: int | Column = GAP_SECONDS,
    **measures: Combiner,
) -> DataFrame:
    """Return one row per session with its keys, start and end timestamps and ``event_count``.

    ``measures`` names additional event columns to aggregate per session, as in ``has_cart=F.max``.
    If ``gap`` is a column, it must depend only on the keys.
    """
    cells = event_cells(events, keys, cell_width(gap), *_build_agg_exprs(measures))
    if measures:
        return merge_cells_into_sessions(
            cells, keys, gap, event_count=F.sum, **measures
        )
    return _sessions_from_start_cells(_with_running_totals(cells, keys), keys, gap)


def sessionize_at_gaps(
    events: DataFrame, keys: Sequence[str], gaps: Sequence[int]
) -> DataFrame:
    """Build sessions for each of ``gaps`` in one pass over the events; ``gap_seconds`` identifies the gap used."""
    cells = _with_running_totals(event_cells(events, keys, cell_width(min(gaps))), keys)
    cells_per_gap = cells.withColumn("gap_seconds", explode(lit(sorted(set(gaps)))))
    return _sessions_from_start_cells(
        cells_per_gap, (*keys, "gap_seconds"), col("gap_seconds")
    )


def merge_sessions(
    intervals: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    gap: int = GAP_SECONDS,
    **measures: Combiner,
) -> DataFrame:
    """Merge closed intervals that overlap or are at most ``gap`` apart, without reading their events.

    Intervals that start in the same cell always merge, so they are pre-aggregated before the window.
    Merging is associative: merging the sessions of separate loads equals sessionizing all their events.
    """
    cells = intervals.groupBy(
        *keys, floor_to_multiple(SESSION_START_COL, cell_width(gap)).alias(CELL)
    ).agg(
        F.min(SESSION_START_COL).alias(FIRST),
        F.max(SESSION_END_COL).alias(LAST),
        *_build_agg_exprs(measures),
    )
    return merge_cells_into_sessions(cells, keys, gap, **measures)


def aggregate_sessions(
    events: DataFrame, keys: Sequence[str] = CATEGORY_KEYS, gap: int = GAP_SECONDS
) -> DataFrame:
    """Compute the same result as :func:`sessionize` using Spark's ``session_window`` instead of window functions."""
    cells = event_cells(events, keys, cell_width(gap))
    # The extra half second keeps events exactly one gap apart in the same session.
    gap_duration = make_interval(secs=col(LAST) - col(FIRST) + gap + 0.5)
    return (
        cells.groupBy(*keys, session_window(timestamp_seconds(FIRST), gap_duration))
        .agg(
            F.min(FIRST).alias(SESSION_START_COL),
            F.max(LAST).alias(SESSION_END_COL),
            F.sum("event_count").alias("event_count"),
        )
        .drop("session_window")
    )


def with_session_id(
    sessions: DataFrame, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Insert the human-readable ``session_id`` between the keys and the other columns."""
    other_cols = [name for name in sessions.columns if name not in keys]
    return sessions.select(*keys, session_id(keys).alias("session_id"), *other_cols)


def border_end(keys: Sequence[str]) -> Column:
    """Return the timestamp one second before the key's next session starts; null for its last session."""
    return (
        lead(SESSION_START_COL).over(
            Window.partitionBy(*keys).orderBy(SESSION_START_COL)
        )
        - 1
    )


def hard_borders(
    events: DataFrame, keys: Sequence[str] = CATEGORY_KEYS, gap: int = GAP_SECONDS
) -> DataFrame:
    """Return sessions extended into contiguous intervals per key; the last one is open-ended."""
    sessions = sessionize(events, keys, gap)
    return sessions.select(
        session_id(keys).alias("session_id"),
        *keys,
        SESSION_START_COL,
        border_end(keys).alias(SESSION_END_COL),
    )


def explode_sessions_to_cells(sessions: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Explode each session into one row per cell it spans. A key's sessions built with this gap never share a cell."""
    width = cell_width(gap)
    return sessions.withColumn(
        CELL,
        explode(
            sequence(
                floor_to_multiple(SESSION_START_COL, width),
                col(SESSION_END_COL),
                lit(width),
            )
        ),
    )


def join_on_cells(df: DataFrame, cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join on key and cell, which spreads a hot key across all tasks.

    Neither side is broadcast: both grow with event volume, however small their compressed files are.
    """
    return df.join(cells.hint("merge"), [*keys, CELL])


def attach_sessions(
    events: DataFrame,
    sessions: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    gap: int = GAP_SECONDS,
) -> DataFrame:
    """Join each event to its session, dropping events with no matching session.

    ``sessions`` must have been built with the same keys and gap.
    """
    bucketed_events = events.withColumn(
        CELL, floor_to_multiple(EVENT_TS_COL, cell_width(gap))
    )
    return join_on_cells(
        bucketed_events, explode_sessions_to_cells(sessions, gap), keys
    ).drop(CELL)


def with_session_bounds(
    events: DataFrame, keys: Sequence[str] = CATEGORY_KEYS, gap: int = GAP_SECONDS
) -> DataFrame:
    """Add the session start and end timestamps to every event."""
    return attach_sessions(
        events,
        sessionize(events, keys, gap).select(*keys, SESSION_START_COL, SESSION_END_COL),
        keys,
        gap,
    )


def with_bounds_by_slice(
    events: DataFrame, keys: Sequence[str], gap: int, sessionizer: Sessionizer
) -> DataFrame:
    """Compute the same result as :func:`with_session_bounds` by running ``sessionizer`` within each slice.

    This shuffles far less data, but limits a hot key's parallelism to one task per slice.
    """
    slice_keys = [*keys, SLICE]
    # The joins would infer this filter for only one consumer of the partial sessions, preventing shuffle reuse.
    bucketed_events = events.withColumn(
        SLICE, floor_to_multiple(EVENT_TS_COL, slice_length(gap))
    ).filter(col(SLICE).isNotNull())
    partitioned_events = repartition_by_hash(bucketed_events, *slice_keys)
    partial_sessions = sessionizer(partitioned_events, slice_keys, gap).select(
        *slice_keys,
        col(SESSION_START_COL).alias(FIRST),
        col(SESSION_END_COL).alias(LAST),
    )
    cross_slice_sessions = (
        with_session_start(
            partial_sessions.filter(is_near_slice_boundary(FIRST, LAST, gap)), keys, gap
        )
        .withColumn(
            SESSION_END_COL,
            F.max(LAST).over(Window.partitionBy(*keys, SESSION_START_COL)),
        )
        .filter(
            (col(SESSION_START_COL) < col(FIRST)) | (col(SESSION_END_COL) > col(LAST))
        )
        .select(*slice_keys, SESSION_START_COL, SESSION_END_COL)
    )
    # An extra equi-join key in these joins would force another shuffle. A key has at most twelve partial sessions per slice.
    same_slice = [
        col(f"piece.{name}") == col(f"crossing.{name}") for name in slice_keys
    ]
    is_in_session = col(FIRST).between(col(SESSION_START_COL), col(SESSION_END_COL))
    sessions = (
        partial_sessions.alias("piece")
        .join(
            cross_slice_sessions.alias("crossing").hint("merge"),
            [*same_slice, is_in_session],
            "left",
        )
        .select(
            "piece.*",
            coalesce(SESSION_START_COL, FIRST).alias(SESSION_START_COL),
            coalesce(SESSION_END_COL, LAST).alias(SESSION_END_COL),
        )
    )
    is_in_partial_session = col(EVENT_TS_COL).between(col(FIRST), col(LAST))
    return (
        partitioned_events.join(sessions.hint("merge"), slice_keys)
        .filter(is_in_partial_session)
        .drop(SLICE, FIRST, LAST)
    )


def label_events(
    events: DataFrame,
    sessions: DataFrame,
    keys: Sequence[str],
    gap: int,
    id_expr: Column,
) -> DataFrame:
    """Return the five columns of each event in ``sessions``, with the session id, start and end as strings.

    The strings are built after the join, so a session is shuffled as just its keys and two integers.
    """
    bounds = sessions.select(*keys, SESSION_START_COL, SESSION_END_COL)
    return _with_session_labels(
        events, keys, id_expr, lambda df: attach_sessions(df, bounds, keys, gap)
    )


def sessionized_events(
    events: DataFrame, keys: Sequence[str] = CATEGORY_KEYS, gap: int = GAP_SECONDS
) -> DataFrame:
    """Return every event with its session's human-readable id, start and end."""
    return _with_session_labels(
        events,
        keys,
        session_id(keys),
        lambda df: with_bounds_by_slice(df, keys, gap, sessionize),
    )


def sessionized_events_with_uuid(
    events: DataFrame, keys: Sequence[str] = CATEGORY_KEYS, gap: int = GAP_SECONDS
) -> DataFrame:
    """Return every event with its session's opaque UUID, start and end, using :func:`aggregate_sessions`."""
    id_expr = session_uuid(keys)
    return _with_session_labels(
        events,
        keys,
        id_expr,
        lambda df: with_bounds_by_slice(df, keys, gap, aggregate_sessions),
    )


def sessionize_by_category_gap(
    events: DataFrame, settings: DataFrame, default_gap: int = GAP_SECONDS
) -> DataFrame:
    """Build category sessions using each category's largest positive ``gap_seconds`` in ``settings``."""
    category_gaps = (
        settings.filter(col("gap_seconds") > 0)
        .groupBy("category")
        .agg(F.max("gap_seconds").alias("gap_seconds"))
    )
    events_with_gap = events.join(category_gaps, "category", "left").fillna(
        default_gap, ["gap_seconds"]
    )
    sessions = sessionize(
        events_with_gap, (*CATEGORY_KEYS, "gap_seconds"), col("gap_seconds")
    )
    return sessions.select(
        *CATEGORY_KEYS, SESSION_START_COL, SESSION_END_COL, "event_count", "gap_seconds"
    )


def _with_session_labels(
    events: DataFrame,
    keys: Sequence[str],
    id_expr: Column,
    add_bounds: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the five event columns with the id, start and end of the session assigned by ``add_bounds``."""
    projected_events = events.select(
        *dict.fromkeys((*EVENT_COLUMNS, *keys)), EVENT_TS_COL
    )
    if "event_time" in keys or ("event_time", "string") not in projected_events.dtypes:
        events_with_bounds = add_bounds(projected_events)
    else:
        # Shrink the shuffle by blanking event_time where event_ts can restore it. No usable event has an empty time.
        event_time = col("event_time")
        formatted_ts = format_epoch_seconds(EVENT_TS_COL)
        compact_events = projected_events.withColumn(
            "event_time", when(event_time == formatted_ts, "").otherwise(event_time)
        )
        events_with_bounds = add_bounds(compact_events).withColumn(
            "event_time", when(event_time == "", formatted_ts).otherwise(event_time)
        )
    return events_with_bounds.select(
        *EVENT_COLUMNS,
        id_expr.alias("session_id"),
        format_epoch_seconds(SESSION_START_COL).alias(SESSION_START_COL),
        format_epoch_seconds(SESSION_END_COL).alias(SESSION_END_COL),
    )


def _key_time_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(FIRST)


def _with_running_totals(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the key's last timestamp and event count, both before each cell and overall."""
    preceding_window = _key_time_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    full_window = _key_time_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return with_previous_ts(cells, keys).withColumns(
        {
            "events_before": coalesce(
                F.sum("event_count").over(preceding_window), lit(0)
            ),
            "final_ts": F.max(LAST).over(full_window),
            "all_events": F.sum("event_count").over(full_window),
        }
    )


def _sessions_from_start_cells(
    cells: DataFrame, keys: Sequence[str], gap: int | Column
) -> DataFrame:
    """Build sessions from their first cells only, deriving each end and count from the next session's running totals."""

    def value_at_session_end(running_col: str, total_col: str) -> Column:
        return coalesce(lead(running_col).over(_key_time_window(keys)), total_col)

    return cells.filter(is_session_start(gap)).select(
        *keys,
        col(FIRST).alias(SESSION_START_COL),
        value_at_session_end(PREVIOUS, "final_ts").alias(SESSION_END_COL),
        (
            value_at_session_end("events_before", "all_events") - col("events_before")
        ).alias("event_count"),
    )


def _build_agg_exprs(measures: dict[str, Combiner]) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in measures.items()]
