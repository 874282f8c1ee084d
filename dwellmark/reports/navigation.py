"""Reports that model browsing as a random walk between products.

Both reports expect events with a non-null product.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from dwellmark.columns import (
    CART_ADD,
    CATEGORY_KEYS,
    SESSION_END_COL,
    GAP_SECONDS,
    TIE_BREAK_COLUMNS,
    EVENT_TS_COL,
)
from dwellmark.functions.times import MINUTE, floor_to_multiple
from dwellmark.operators.pagerank import pagerank
from dwellmark.operators.sequences import with_neighbour
from dwellmark.operators.sessions import sessionize
from dwellmark.reports.behaviour import ITEM, browsing_steps, cart_add_ts
from dwellmark.sources.scratch import materialize


def product_centrality(
    events: DataFrame, gap: int = GAP_SECONDS, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank, treating each user transition from one product to another as an edge."""
    # Steps that are not transitions between products get a null source, so that every product has a row.
    source_cols = [
        when(~col("stayed"), col("previous")[name]).alias(f"from_{name}")
        for name in ITEM
    ]
    transitions = (
        browsing_steps(events, gap)
        .groupBy(*ITEM, *source_cols)
        .agg(count_if(~col("stayed")).alias("weight"))
    )
    transitions = materialize(transitions, "moves")

    item = struct(*ITEM)
    source = struct(*(col(f"from_{name}").alias(name) for name in ITEM))
    products = transitions.groupBy(*ITEM).agg(F.sum("weight").alias("moves_in"))
    nodes = products.select(item.alias("node"), "moves_in")
    edges = transitions.filter(col("weight") > 0).select(
        source.alias("source"), item.alias("target"), "weight"
    )
    return pagerank(nodes, edges, damping).select("node.*", "moves_in", "score")


def cart_probabilities(
    events: DataFrame, gap: int = GAP_SECONDS, max_steps: int = 10
) -> DataFrame:
    """Compute the probability that a random walk from each product reaches a cart addition within ``max_steps``.

    Each step follows the observed outcome distribution of events on the current product: a cart addition,
    the end of the session, or a transition to a product (possibly the same one). Events after a session's
    first cart addition are ignored.
    """
    if max_steps < 1:
        raise ValueError(f"the walk needs at least one draw, got {max_steps}")
    outcomes = materialize(_count_transition_outcomes(events, gap), "outcomes")
    event_count = F.sum("events")
    cart_probability = (
        F.sum(col("additions") + col("moves") * col("onward")) / event_count
    ).alias("cart_probability")

    grouped_outcomes = outcomes.withColumn("onward", lit(0.0)).groupBy(*ITEM)
    for _ in range(max_steps - 1):
        next_probabilities = grouped_outcomes.agg(cart_probability).toDF(
            "category", "next_product", "onward"
        )
        grouped_outcomes = outcomes.join(
            next_probabilities, ["category", "next_product"]
        ).groupBy(*ITEM)
    return grouped_outcomes.agg(event_count.alias("event_count"), cart_probability)


def _count_transition_outcomes(events: DataFrame, gap: int) -> DataFrame:
    """Count events, transitions and cart additions per product and next product (the same product for terminal events)."""
    steps = with_neighbour(
        _events_through_first_cart(events, gap),
        CATEGORY_KEYS,
        TIE_BREAK_COLUMNS,
        "next",
        gap,
        ["product"],
        "minute",
    )
    return steps.groupBy(
        *ITEM, coalesce("next.product", "product").alias("next_product")
    ).agg(
        count("*").alias("events"),
        count("next").alias("moves"),
        count_if(col("event_type") == CART_ADD).alias("additions"),
    )


def _events_through_first_cart(events: DataFrame, gap: int) -> DataFrame:
    """Return each session's events up to and including its first cart addition, partitioned by key and ``minute``."""
    partition_cols = [*CATEGORY_KEYS, "minute"]
    sessions = sessionize(
        events.withColumn("cart_ts", cart_add_ts()), gap=gap, cart_ts=F.min
    )
    minutes = explode(
        sequence(
            floor_to_multiple("cart_ts", MINUTE), col(SESSION_END_COL), lit(MINUTE)
        )
    )
    post_cart_ranges = sessions.select(
        *CATEGORY_KEYS, minutes, "cart_ts", SESSION_END_COL
    )
    post_cart_ranges = post_cart_ranges.toDF(
        *(f"tail_{name}" for name in partition_cols), "cart_ts", SESSION_END_COL
    )
    join_conditions = [col(name) == col(f"tail_{name}") for name in partition_cols]
    join_conditions.append(
        col(EVENT_TS_COL).between(col("cart_ts") + 1, col(SESSION_END_COL))
    )
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(EVENT_TS_COL, *TIE_BREAK_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.select(
            *CATEGORY_KEYS,
            EVENT_TS_COL,
            *TIE_BREAK_COLUMNS,
            floor_to_multiple(EVENT_TS_COL, MINUTE).alias("minute"),
        )
        .join(post_cart_ranges.hint("merge"), join_conditions, "left_anti")
        .withColumn("cart_ts", F.max(cart_add_ts()).over(preceding_window))
        .filter(~col("cart_ts").eqNullSafe(col(EVENT_TS_COL)))
    )
