"""In-session behaviour reports: funnels, paths, entries and exits, and dwell time.

Events in the same second are ordered by product, then event type, using binary ordering with nulls first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from dwellmark.columns import (
    CART_ADD,
    CATEGORY_KEYS,
    SESSION_END_COL,
    GAP_SECONDS,
    PAGE_OPEN,
    PRODUCT_KEYS,
    SESSION_START_COL,
    STOCK_QUERY,
    TIE_BREAK_COLUMNS,
    EVENT_TS_COL,
    VISIT_KEYS,
)
from dwellmark.functions.second_sets import (
    MAX_WIDTH,
    collect_seconds,
    first_second_at_or_after,
)
from dwellmark.functions.times import MINUTE, floor_to_multiple
from dwellmark.operators.order_statistics import (
    MEDIAN_PERCENTILE,
    TOP_N,
    compute_exact_percentiles,
    filter_top_ranked,
)
from dwellmark.operators.sequences import with_neighbour
from dwellmark.operators.sessions import (
    CELL,
    FIRST,
    LAST,
    PREVIOUS,
    cell_width,
    event_cells,
    join_on_cells,
    with_session_start,
    is_session_start,
    sessionize,
    explode_sessions_to_cells,
    with_previous_ts,
    with_session_bounds,
)
from dwellmark.sources.scratch import materialize

# Ordered funnel steps, mapping each output column to the event type that completes the step.
FUNNEL_STEPS = {"opened": PAGE_OPEN, "queried": STOCK_QUERY, "carted": CART_ADD}

ITEM = ("category", "product")
_SESSION = (*CATEGORY_KEYS, SESSION_START_COL)
_PATH = ("first_type", "second_type", "third_type")


def cart_add_ts() -> Column:
    """Return the event timestamp for cart additions, and null for other events."""
    return when(col("event_type") == CART_ADD, col(EVENT_TS_COL))


def cart_funnel(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Count the sessions per category that reach each funnel step: page open, stock query, cart addition.

    A step is completed by the earliest event of its type at or after the previous step.
    Each minute is reduced to the set of seconds in which each event type occurs, which is enough to
    evaluate the funnel for a session of any size.
    """
    width = min(MAX_WIDTH, cell_width(gap))
    second_sets = (
        collect_seconds(
            when(col("event_type") == event_type, col(EVENT_TS_COL)), width
        ).alias(step)
        for step, event_type in FUNNEL_STEPS.items()
    )
    cells = with_session_start(
        event_cells(events, CATEGORY_KEYS, width, *second_sets), CATEGORY_KEYS, gap
    )
    for previous_step, step in zip((SESSION_START_COL, *FUNNEL_STEPS), FUNNEL_STEPS):
        step_ts = first_second_at_or_after(col(step), col(CELL), col(previous_step))
        cells = cells.withColumn(
            step, F.min(step_ts).over(Window.partitionBy(*_SESSION))
        )
    return compute_exact_percentiles(
        cells.filter(col(FIRST) == col(SESSION_START_COL)),
        ["category"],
        col("carted") - col("opened"),
        {"median_to_cart_sec": MEDIAN_PERCENTILE},
        session_count=F.count("*"),
        **{step: F.count(step) for step in FUNNEL_STEPS},
    )


def action_transitions(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Compute transition counts and probabilities between event types within each category's sessions.

    Sessions begin with ``(start)`` and finish with ``(end)``; a null event type is labelled ``(none)``.
    """

    def fill_null_type(event_type: Column) -> Column:
        return coalesce(event_type, lit("(none)"))

    def build_transition(source: Column, target: Column, count: Column) -> Column:
        return struct(
            source.alias("from_type"),
            target.alias("to_type"),
            count.cast("long").alias("times"),
        )

    current_type = fill_null_type(col("event_type"))
    previous_type = when(col("previous").isNull(), "(start)").otherwise(
        fill_null_type(col("previous.event_type"))
    )
    # Every event emits a transition to "(end)", which the next event in the session cancels with a count of -1.
    transitions = array(
        build_transition(previous_type, current_type, lit(1)),
        build_transition(current_type, lit("(end)"), lit(1)),
        build_transition(
            previous_type, lit("(end)"), -col("previous").isNotNull().cast("int")
        ),
    )
    outgoing_total = F.sum("transition_count").over(
        Window.partitionBy("category", "from_type")
    )
    return (
        with_neighbour(
            events, CATEGORY_KEYS, TIE_BREAK_COLUMNS, "previous", gap, ["event_type"]
        )
        .select("category", inline(transitions))
        .groupBy("category", "from_type", "to_type")
        .agg(F.sum("times").alias("transition_count"))
        .filter(col("transition_count") > 0)
        .withColumn("probability", col("transition_count") / outgoing_total)
    )


def dwell_times(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Compute dwell time per product, measured from each event to the next event in its session."""
    product_dwell = (
        with_neighbour(events, CATEGORY_KEYS, ["product"], "next", gap, fields=[])
        .groupBy(*ITEM)
        .agg(
            F.count("*").alias("event_count"),
            F.sum(
                coalesce(col("next")[EVENT_TS_COL] - col(EVENT_TS_COL), lit(0))
            ).alias("dwell_sec"),
        )
    )
    product_dwell = materialize(product_dwell, "dwell-times")
    category_totals = product_dwell.groupBy("category").agg(
        F.sum("dwell_sec").alias("total")
    )
    return (
        product_dwell.join(category_totals, "category")
        .withColumn("dwell_share", try_divide("dwell_sec", "total"))
        .drop("total")
    )


def browsing_steps(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Return each user's steps across all categories, with ``stayed`` true if the previous step was on the same item.

    ``stayed`` is null on the first step of a visit.
    """
    steps = with_neighbour(events, VISIT_KEYS, ITEM, "previous", gap)
    is_same_item = (col("previous.category") == col("category")) & (
        col("previous.product") == col("product")
    )
    return steps.withColumn("stayed", is_same_item)


def top_products_by_attention(
    events: DataFrame, gap: int = GAP_SECONDS, top_n: int = TOP_N
) -> DataFrame:
    """Rank products by the total duration of their *runs*: product sessions that also end when the user switches product."""
    is_same_item = coalesce("stayed", lit(False))
    run_stats = (
        browsing_steps(events, gap)
        .groupBy(*ITEM)
        .agg(
            count_if(~is_same_item).alias("run_count"),
            F.sum(
                when(
                    is_same_item, col(EVENT_TS_COL) - col("previous")[EVENT_TS_COL]
                ).otherwise(0)
            ).alias("total_run_duration_sec"),
        )
    )
    return filter_top_ranked(
        run_stats, ["category"], "total_run_duration_sec", "product_rank", top_n
    )


def session_products(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Return one row per category session and product, with the product's ``first_ts`` in that session.

    A session's events without a product are grouped under a null product.
    """
    return (
        with_session_bounds(events, CATEGORY_KEYS, gap)
        .groupBy(*_SESSION, "product")
        .agg(F.min(EVENT_TS_COL).alias(FIRST))
    )


def entries_and_exits(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Count sessions, entries, exits and bounces (sessions with a single product event) per product.

    Events without a product are used for sessionization but otherwise ignored.
    """
    has_product = col("product").isNotNull()
    view_ts = when(has_product, col(EVENT_TS_COL))
    annotated_events = events.withColumns(
        {"entry_ts": view_ts, "exit_ts": view_ts, "views": has_product.cast("int")}
    )
    sessions = sessionize(
        annotated_events, CATEGORY_KEYS, gap, entry_ts=F.min, exit_ts=F.max, views=F.sum
    ).drop("event_count")
    cells = event_cells(events.filter(has_product), PRODUCT_KEYS, cell_width(gap))

    # Products tied on a session's first or last timestamp always fall in the same cell.
    cell_window = Window.partitionBy(*CATEGORY_KEYS, CELL)
    product = col("product")
    metric_flags = {
        "entry_count": product
        == F.min(when(col(FIRST) == col("entry_ts"), product)).over(cell_window),
        "exit_count": product
        == F.max(when(col(LAST) == col("exit_ts"), product)).over(cell_window),
        "bounce_count": col("views") == 1,
    }
    return (
        join_on_cells(cells, explode_sessions_to_cells(sessions, gap), CATEGORY_KEYS)
        .withColumns(metric_flags)
        .groupBy(*_SESSION, "product")
        .agg(*(F.max(name).alias(name) for name in metric_flags))
        .groupBy(*ITEM)
        .agg(
            F.count("*").alias("session_count"),
            *(count_if(name).alias(name) for name in metric_flags),
        )
    )


def attention_before_cart(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Compute the session count and time spent per user and product, up to the first cart addition."""
    cells = event_cells(
        events, PRODUCT_KEYS, cell_width(gap), F.min(cart_add_ts()).alias("cart_ts")
    )
    cells = cells.withColumn(
        "cart_ts", F.min("cart_ts").over(Window.partitionBy(*PRODUCT_KEYS))
    )
    interval_start = when(is_session_start(gap), col(FIRST)).otherwise(col(PREVIOUS))
    return (
        with_previous_ts(cells.filter(col(FIRST) <= col("cart_ts")), PRODUCT_KEYS)
        .groupBy(*PRODUCT_KEYS, "cart_ts")
        .agg(
            F.min(FIRST).alias("first_seen_ts"),
            count_if(is_session_start(gap)).alias("session_count"),
            F.sum(least(LAST, "cart_ts") - interval_start).alias("time_spent_sec"),
        )
    )


def common_paths(
    events: DataFrame,
    gap: int = GAP_SECONDS,
    top_n: int = TOP_N,
    slice_seconds: int = MINUTE,
) -> DataFrame:
    """Return each category's top three-step action paths by session count.

    Null event types are dropped and consecutive duplicates collapsed, so the steps of a path can be
    arbitrarily far apart. Paths are first found within each time slice of a session. A path that spans
    slices can only use the first two and last two actions of any slice, so only those are checked in
    the session-wide window.
    """
    steps = events.filter(col("event_type").isNotNull()).select(
        *CATEGORY_KEYS, EVENT_TS_COL, *TIE_BREAK_COLUMNS
    )
    # Use slices as the join cells so that the following window needs no extra shuffle.
    slice_starts = explode(
        sequence(
            floor_to_multiple(SESSION_START_COL, slice_seconds),
            col(SESSION_END_COL),
            lit(slice_seconds),
        )
    )
    sessions = sessionize(events, CATEGORY_KEYS, gap).withColumn(CELL, slice_starts)
    sliced_steps = join_on_cells(
        steps.withColumn(CELL, floor_to_multiple(EVENT_TS_COL, slice_seconds)),
        sessions,
        CATEGORY_KEYS,
    )
    sliced_steps = sliced_steps.filter(
        col(EVENT_TS_COL).between(col(SESSION_START_COL), col(SESSION_END_COL))
    )
    slice_window = Window.partitionBy(*CATEGORY_KEYS, CELL, SESSION_START_COL).orderBy(
        EVENT_TS_COL, *TIE_BREAK_COLUMNS
    )
    actions = _with_paths(sliced_steps, slice_window).withColumn(
        "place", row_number().over(slice_window)
    )
    actions = materialize(
        actions.select(*_SESSION, SESSION_END_COL, CELL, "place", *_PATH),
        "session-actions",
    )

    # A slice's third action becomes a null placeholder for its interior, so no path can skip over the omitted actions.
    spans_slices = floor_to_multiple(SESSION_END_COL, slice_seconds) > col(
        SESSION_START_COL
    )
    is_boundary = (col("place") <= 2) | col("third_type").isNull()
    boundary_actions = actions.filter(
        spans_slices & (is_boundary | (col("place") == 3))
    ).select(
        *_SESSION,
        CELL,
        "place",
        when(is_boundary, col("first_type")).alias("event_type"),
    )
    cross_slice_paths = _with_paths(
        boundary_actions, Window.partitionBy(*_SESSION).orderBy(CELL, "place")
    )

    path_counts = (
        actions.select(*_SESSION, *_PATH)
        .unionByName(cross_slice_paths.select(*_SESSION, *_PATH))
        .dropna(subset=_PATH)
        .distinct()
        .groupBy("category", *_PATH)
        .agg(F.count("*").alias("session_count"))
    )
    return filter_top_ranked(
        path_counts, ["category"], "session_count", "path_rank", top_n
    )


def _with_paths(actions: DataFrame, window: WindowSpec) -> DataFrame:
    """Collapse consecutive duplicate event types over ``window`` and add the path starting at each remaining row."""
    event_type = col("event_type")
    return (
        actions.withColumn(
            "is_repeat", event_type.eqNullSafe(lag(event_type).over(window))
        )
        .filter(~col("is_repeat"))
        .withColumns(
            {
                "first_type": event_type,
                "second_type": lead(event_type, 1).over(window),
                "third_type": lead(event_type, 2).over(window),
            }
        )
    )
