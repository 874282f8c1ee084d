"""Window operations over a key's time-ordered events that avoid sending the whole key to one task.

A *step* is an event, or duplicate events collapsed into one row with a ``copies`` count. Windows are
partitioned by key and time *slice*, and any context a slice needs from the rest of the timeline is
supplied as a few extra rows.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from dwellmark.columns import CATEGORY_KEYS, GAP_SECONDS, EVENT_TS_COL
from dwellmark.functions.second_sets import (
    MAX_WIDTH,
    collect_seconds,
    gaps_between_seconds,
)
from dwellmark.functions.times import DAY, HOUR, MINUTE, floor_to_multiple
from dwellmark.operators.partitioning import repartition_by_hash
from dwellmark.operators.sessions import (
    SLICE,
    Combiner,
    cell_width,
    event_cells,
    slice_length,
    with_previous_ts,
)

# Steps are sorted per key and time bucket: wide enough for several steps, narrow enough to spread a busy hour across tasks.
_TIME_BUCKET_SECONDS = 5 * MINUTE

# Maximum number of copies of a step that are exploded from a single row.
CHUNK_SIZE = 50_000


def distinct_steps(
    events: DataFrame, keys: Sequence[str], order_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate events by key, timestamp and ``order_cols``, counting occurrences in ``copies``."""
    return events.groupBy(*keys, EVENT_TS_COL, *order_cols).agg(
        count("*").alias("copies")
    )


def with_neighbours(
    steps: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    gap: int = GAP_SECONDS,
) -> DataFrame:
    """Add ``previous`` and ``next``: the adjacent steps in the same session, null at session boundaries.

    Both are structs of ``event_ts`` and ``order_cols``, which break ties within a second.

    Steps are sorted per minute, so even one hour of a hot key is spread across many tasks. Only each minute's
    first and last steps need a second window over the slice. A neighbour is at most one gap away, so it is
    enough to replicate the steps within one gap of a slice boundary to the adjacent slice.
    """
    width = slice_length(gap)
    event_ts = col(EVENT_TS_COL)
    step = struct(EVENT_TS_COL, *order_cols)
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(EVENT_TS_COL, *order_cols)
    neighbour_exprs = {
        "previous": lag(step).over(slice_window),
        "next": lead(step).over(slice_window),
    }
    by_minute = steps.withColumn(
        SLICE, floor_to_multiple(event_ts, MINUTE)
    ).withColumns(neighbour_exprs)
    has_both_neighbours = col("previous").isNotNull() & col("next").isNotNull()
    boundary_steps = (
        by_minute.filter(~has_both_neighbours)
        .withColumn(
            SLICE,
            explode(
                sequence(
                    floor_to_multiple(event_ts - gap, width), event_ts + gap, lit(width)
                )
            ),
        )
        .withColumns(
            {
                direction: coalesce(direction, expr)
                for direction, expr in neighbour_exprs.items()
            }
        )
        .filter(col(SLICE) == floor_to_multiple(event_ts, width))
    )
    neighbours_within_gap = {
        direction: when(
            F.abs(col(direction)[EVENT_TS_COL] - event_ts) <= gap, col(direction)
        )
        for direction in neighbour_exprs
    }
    return (
        by_minute.filter(has_both_neighbours)
        .unionByName(boundary_steps)
        .withColumns(neighbours_within_gap)
        .drop(SLICE)
    )


def with_neighbour(
    steps: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    direction: Literal["previous", "next"],
    gap: int = GAP_SECONDS,
    fields: Sequence[str] | None = None,
    minute_col: str | None = None,
) -> DataFrame:
    """Return each step's keys, timestamp and ``order_cols``, with one ``direction`` of :func:`with_neighbours`.

    The neighbour is a struct of ``event_ts`` and ``fields``, which defaults to ``order_cols``.

    Steps may repeat, so events need not be deduplicated first. They are shuffled once, by key and five-minute
    bucket. If they are already partitioned by the keys and ``minute_col``, that column is the bucket and the
    shuffle is skipped. Only one boundary step per bucket is shuffled again. It carries the values from the
    bucket's opposite end, which the adjacent bucket needs.
    """
    width = max(slice_length(gap), DAY)
    field_names = (EVENT_TS_COL, *(order_cols if fields is None else fields))
    event_ts = col(EVENT_TS_COL)
    is_previous = direction == "previous"
    bucket_window = Window.partitionBy(*keys, SLICE).orderBy(
        *map(asc if is_previous else desc, (EVENT_TS_COL, *order_cols))
    )
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Apply the windows to flat columns. A struct would be built before the shuffle and double its size.
    bucketed_steps = (
        steps.select(
            *keys,
            EVENT_TS_COL,
            *order_cols,
            (
                col(minute_col)
                if minute_col
                else floor_to_multiple(event_ts, _TIME_BUCKET_SECONDS)
            ).alias(SLICE),
        )
        .withColumns(
            {f"near_{name}": lag(name).over(bucket_window) for name in field_names}
        )
        .withColumns(
            {f"far_{name}": last(name).over(full_window) for name in field_names}
        )
    )
    near_ts = col(f"near_{EVENT_TS_COL}")
    far_ts = col(f"far_{EVENT_TS_COL}")
    range_start, range_end = (
        (event_ts, far_ts + gap) if is_previous else (far_ts - gap, event_ts)
    )
    boundary_window = Window.partitionBy(*keys, SLICE).orderBy(
        event_ts if is_previous else event_ts.desc()
    )
    boundary_steps = (
        bucketed_steps.filter(near_ts.isNull())
        .withColumn(
            SLICE,
            explode(
                sequence(floor_to_multiple(range_start, width), range_end, lit(width))
            ),
        )
        .withColumns(
            {
                f"near_{name}": lag(f"far_{name}").over(boundary_window)
                for name in field_names
            }
        )
        .filter(col(SLICE) == floor_to_multiple(event_ts, width))
    )
    neighbour = when(
        F.abs(near_ts - event_ts) <= gap,
        struct(*(col(f"near_{name}").alias(name) for name in field_names)),
    )
    return (
        bucketed_steps.filter(near_ts.isNotNull())
        .unionByName(boundary_steps)
        .select(*keys, EVENT_TS_COL, *order_cols, neighbour.alias(direction))
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    slice_width: int = HOUR,
    keep_slice: bool = False,
    **measures: Combiner,
) -> DataFrame:
    """Add ``earlier_<name>``: each measure aggregated over the key's rows with a smaller ``position``.

    This is a two-level running aggregate. Slice totals are accumulated per key, and each slice gets one
    seed row with the aggregate of all earlier slices. ``keep_slice`` retains the ``slice_ts`` column,
    so that a later window partitioned by the keys and slice needs no shuffle.
    """
    sliced = df.withColumns(
        {"position": position, SLICE: floor_to_multiple(position, slice_width)}
    )
    preceding_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        sliced.groupBy(*keys, SLICE)
        .agg(*(agg_func(name).alias(name) for name, agg_func in measures.items()))
        .withColumns(
            {
                name: agg_func(name).over(preceding_slices_window)
                for name, agg_func in measures.items()
            }
        )
        .withColumns({"position": col(SLICE) - 1, "is_opening": lit(True)})
    )
    preceding_rows_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy("position")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {
                f"earlier_{name}": agg_func(name).over(preceding_rows_window)
                for name, agg_func in measures.items()
            }
        )
        .filter(col("is_opening").isNull())
        .drop("position", "is_opening", *([] if keep_slice else [SLICE]))
    )


def cells_with_gaps(
    events: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    gap: int = GAP_SECONDS,
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return cells of up to a minute with their ``previous_ts`` and an ``inner_pauses`` array.

    Together these give every positive gap between a key's events without shuffling individual events.
    """
    width = min(MAX_WIDTH, cell_width(gap))
    cells = event_cells(
        events,
        keys,
        width,
        collect_seconds(col(EVENT_TS_COL), width).alias("seconds"),
        *aggregates,
    )
    return (
        with_previous_ts(cells, keys)
        .withColumn("inner_pauses", gaps_between_seconds(col("seconds")))
        .drop("seconds")
    )


def event_pauses(
    events: DataFrame, keys: Sequence[str] = CATEGORY_KEYS, gap: int = GAP_SECONDS
) -> DataFrame:
    """Return each event's timestamp, the gap since the key's previous event, and whether it starts a session.

    When events share a timestamp, one is compared with the previous timestamp and the rest get a gap of 0.
    """
    # The chunk offset salts the key, spreading heavily duplicated events across the window's tasks.
    chunks = chunk_copies(distinct_steps(events, keys))
    exploded = explode_chunks(
        with_preceding_aggregates(
            chunks, (*keys, "bundle"), col(EVENT_TS_COL), **{EVENT_TS_COL: F.max}
        )
    )
    previous_ts = when(col("copy_no") == 0, col(f"earlier_{EVENT_TS_COL}")).otherwise(
        col(EVENT_TS_COL)
    )
    elapsed = col(EVENT_TS_COL) - previous_ts
    return exploded.select(
        *keys,
        EVENT_TS_COL,
        previous_ts.alias("prev_event_ts"),
        elapsed.alias("gap_sec"),
        coalesce(elapsed > gap, lit(True)).alias("starts_session"),
    )


def chunk_copies(steps: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Split each step into chunks of at most ``chunk_size`` ``copies``; ``bundle`` is the chunk's starting offset."""
    copies = col("copies")
    chunks = steps.withColumn(
        "bundle", explode(sequence(lit(0), copies - 1, lit(chunk_size)))
    )
    return chunks.withColumn("copies", least(copies - col("bundle"), lit(chunk_size)))


def explode_chunks(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per copy; ``copy_no`` is a 0-based index across all chunks of a step."""
    copy_indices = sequence("bundle", col("bundle") + col("copies") - 1)
    return chunks.withColumn("copy_no", explode(copy_indices)).drop("bundle", "copies")


def repeat_rows(
    df: DataFrame, repeat_count: Column, bundle_size: int = CHUNK_SIZE
) -> DataFrame:
    """Repeat each row ``repeat_count`` times (must be positive), spreading a row's copies across tasks."""
    chunks = chunk_copies(df.withColumn("copies", repeat_count), bundle_size)
    return explode_chunks(repartition_by_hash(chunks, *chunks.columns))
