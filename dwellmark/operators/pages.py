"""Sessions as nested records containing their events, paginated to bound the record size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    row_number,
    sort_array,
    struct,
)

from dwellmark.columns import (
    CATEGORY_KEYS,
    SESSION_END_COL,
    GAP_SECONDS,
    SESSION_START_COL,
    TIE_BREAK_COLUMNS,
    EVENT_TS_COL,
)
from dwellmark.functions.times import floor_to_multiple
from dwellmark.operators.sessions import (
    CELL,
    LAST,
    cell_width,
    event_cells,
    join_on_cells,
    with_session_start,
)

PAGE_SIZE = 1000


def paginate_sessions(
    events: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    gap: int = GAP_SECONDS,
    fields: Sequence[str] = TIE_BREAK_COLUMNS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one row per session and page, with ``event_list`` sorted by time and then ``fields``.

    An event's position in its session is the event count of the session's earlier cells plus
    its row number within its own cell, so a very long session is never sorted in one task.
    """
    if page_size < 1:
        raise ValueError(f"a page must hold at least one event, got {page_size}")
    width = cell_width(gap)
    session_window = Window.partitionBy(*keys, SESSION_START_COL).orderBy(CELL)
    cells = with_session_start(event_cells(events, keys, width), keys, gap).select(
        *keys,
        CELL,
        SESSION_START_COL,
        F.max(LAST)
        .over(
            session_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias(SESSION_END_COL),
        (F.sum("event_count").over(session_window) - col("event_count")).alias(
            "events_before"
        ),
    )

    bucketed_events = events.select(
        *dict.fromkeys((*keys, *fields)),
        EVENT_TS_COL,
        floor_to_multiple(EVENT_TS_COL, width).alias(CELL),
    )
    position = col("events_before") + row_number().over(
        Window.partitionBy(*keys, CELL).orderBy(EVENT_TS_COL, *fields)
    )
    return (
        join_on_cells(bucketed_events, cells, keys)
        .withColumn("page_no", ceil(position / page_size).cast("int"))
        .groupBy(*keys, SESSION_START_COL, SESSION_END_COL, "page_no")
        .agg(
            sort_array(collect_list(struct(EVENT_TS_COL, *fields))).alias("event_list")
        )
    )
