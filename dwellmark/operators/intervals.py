"""Range joins between events and externally supplied session intervals.

Intervals may overlap, leave gaps, span years or be open-ended. A join on the key alone would
compare every event of a hot key with every one of its intervals. Instead, intervals are first
matched to the five-minute cells that contain events, on a time grid chosen by interval length;
events are then joined only to the intervals that overlap their cell. When only counts are needed,
running totals over the key's timeline replace the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    try_subtract,
    when,
)

from dwellmark.columns import (
    CATEGORY_KEYS,
    SESSION_END_COL,
    SESSION_START_COL,
    EVENT_TS_COL,
)
from dwellmark.functions.times import FIRST_SECOND, LAST_SECOND, floor_to_multiple
from dwellmark.operators.sequences import distinct_steps, with_preceding_aggregates
from dwellmark.operators.sessions import CELL, FIRST, LAST, event_cells, join_on_cells
from dwellmark.operators.validation import drop_missing_required
from dwellmark.sources.scratch import materialize

_CALENDAR_SECONDS = LAST_SECOND - FIRST_SECOND + 1
_CELL_SECONDS = 300

# An interval uses the finest grid on which it is shorter than _MAX_BUCKETS buckets. Longer and open-ended
# intervals are replicated to _MAX_BUCKETS salt buckets (the _LANES grid), to which cells are assigned round-robin.
_GRID_SECONDS = (_CELL_SECONDS, 64 * _CELL_SECONDS)
_MAX_BUCKETS = 8
_LANES = 0

# Keys with at most this many intervals skip the grid: each cell is joined to all of the key's intervals.
_SMALL_INTERVAL_COUNT = 8


def get_valid_intervals(
    intervals: DataFrame, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Return the distinct intervals that have all keys and a start, and do not end before they start."""
    return (
        drop_missing_required(intervals, (*keys, SESSION_START_COL))
        .filter(_ends_at_or_after(col(SESSION_START_COL)))
        .distinct()
    )


def join_intervals(
    events: DataFrame, intervals: DataFrame, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Join each event to every valid interval that covers it. Both bounds are inclusive."""
    cell_intervals = _assign_intervals_to_cells(events, intervals, keys).select(
        CELL, *intervals.columns
    )
    return (
        join_on_cells(
            events.withColumn(CELL, floor_to_multiple(EVENT_TS_COL, _CELL_SECONDS)),
            cell_intervals,
            keys,
        )
        .filter(
            (col(SESSION_START_COL) <= col(EVENT_TS_COL))
            & _ends_at_or_after(col(EVENT_TS_COL))
        )
        .drop(CELL)
    )


def close_intervals(
    events: DataFrame, intervals: DataFrame, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """End each valid interval at the last event it covers and count its events, dropping empty intervals.

    The count is the difference between the key's running event counts just after and just before the
    interval. Each interval therefore adds only two rows, regardless of its length or overlaps.
    """
    start = _clamp_to_calendar(SESSION_START_COL)
    # Place open ends after every event, offset from their start: a single sentinel would skew them into one task.
    end = when(col(SESSION_END_COL).isNull(), start + _CALENDAR_SECONDS).otherwise(
        _clamp_to_calendar(SESSION_END_COL)
    )
    endpoints = stack(lit(2), start, lit(-1), end + 1, lit(1)).alias(
        EVENT_TS_COL, "sign"
    )
    event_counts = distinct_steps(events, keys).withColumn(LAST, col(EVENT_TS_COL))
    timeline = event_counts.unionByName(
        intervals.select("*", endpoints), allowMissingColumns=True
    )
    extra_cols = [
        name
        for name in intervals.columns
        if name not in (*keys, SESSION_START_COL, SESSION_END_COL)
    ]
    return (
        with_preceding_aggregates(
            timeline, keys, col(EVENT_TS_COL), copies=F.sum, **{LAST: F.max}
        )
        .filter(col("sign").isNotNull())
        .groupBy(*intervals.columns)
        .agg(
            F.max(f"earlier_{LAST}").alias(LAST),
            F.sum(col("sign") * col("earlier_copies")).alias("event_count"),
        )
        .filter(col("event_count") > 0)
        .select(
            *keys,
            *extra_cols,
            SESSION_START_COL,
            col(LAST).alias(SESSION_END_COL),
            "event_count",
        )
    )


def count_covering_intervals(
    events: DataFrame, intervals: DataFrame, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Count the events (``copies``) and the valid intervals covering them (``borders``) per key and event timestamp.

    Uses a sweep line over interval starts and ends, so events are never joined to intervals.
    """
    start = _clamp_to_calendar(SESSION_START_COL)
    end = _clamp_to_calendar(SESSION_END_COL)
    deltas = (
        intervals.select(*keys, (start - 1).alias(EVENT_TS_COL), lit(1).alias("change"))
        .union(
            intervals.filter(col(SESSION_END_COL).isNotNull()).select(
                *keys, end, lit(-1)
            )
        )
        .groupBy(*keys, EVENT_TS_COL)
        .agg(F.sum("change").alias("change"))
    )
    timeline = distinct_steps(events, keys).unionByName(
        deltas, allowMissingColumns=True
    )
    return (
        with_preceding_aggregates(timeline, keys, col(EVENT_TS_COL), change=F.sum)
        .filter(col("copies").isNotNull())
        .select(
            *keys,
            EVENT_TS_COL,
            "copies",
            coalesce("earlier_change", lit(0)).alias("borders"),
        )
    )


def _ends_at_or_after(timestamp: Column) -> Column:
    return col(SESSION_END_COL).isNull() | (timestamp <= col(SESSION_END_COL))


def _clamp_to_calendar(bound_col: str) -> Column:
    """Clamp an interval bound to prevent overflow, without changing which valid timestamps it covers."""
    return least(greatest(bound_col, lit(FIRST_SECOND - 1)), lit(LAST_SECOND + 1))


def _assign_intervals_to_cells(
    events: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per interval and non-empty cell whose event time range it overlaps."""
    hot_keys = (
        intervals.groupBy(*keys)
        .agg((count("*") > _SMALL_INTERVAL_COUNT).alias("crowded"))
        .filter("crowded")
    )
    hot_keys = materialize(hot_keys, "crowded-keys")
    is_small_key = col("crowded").isNull()

    duration = try_subtract(col(SESSION_END_COL), col(SESSION_START_COL))
    candidate_grids = (
        when(~is_small_key & (duration < _MAX_BUCKETS * width), width)
        for width in _GRID_SECONDS
    )
    salt_buckets = sequence(lit(0), when(is_small_key, 0).otherwise(_MAX_BUCKETS - 1))
    buckets = when(col("grid") == _LANES, salt_buckets).otherwise(
        sequence(
            floor(col(SESSION_START_COL) / col("grid")),
            floor(col(SESSION_END_COL) / col("grid")),
        )
    )
    bucketed = intervals.join(hot_keys, list(keys), "left").withColumn(
        "grid", coalesce(*candidate_grids, lit(_LANES))
    )
    bucketed = bucketed.withColumn("bucket", explode(buckets)).drop("crowded")

    def build_join_keys(bucket_by_grid: dict[int, Column]) -> Column:
        return array(
            *(
                struct(lit(grid).alias("grid"), bucket.alias("bucket"))
                for grid, bucket in bucket_by_grid.items()
            )
        )

    bucket_by_grid = {width: floor(col(CELL) / width) for width in _GRID_SECONDS}
    bucket_by_grid[_LANES] = pmod(bucket_by_grid[_CELL_SECONDS], lit(_MAX_BUCKETS))
    return (
        event_cells(events, keys, _CELL_SECONDS)
        .join(hot_keys, list(keys), "left")
        .select(
            "*",
            inline(
                when(
                    is_small_key, build_join_keys({_LANES: lit(0).cast("long")})
                ).otherwise(build_join_keys(bucket_by_grid))
            ),
        )
        .join(bucketed, [*keys, "grid", "bucket"])
        .filter((col(SESSION_START_COL) <= col(LAST)) & _ends_at_or_after(col(FIRST)))
        .drop("crowded", "grid", "bucket")
    )
