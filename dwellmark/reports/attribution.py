"""Attribution of cart additions to products.

Joining cart additions to all preceding sessions would be quadratic for a shared account. Instead, each user's
sessions are numbered in time order, so an addition's touches form a contiguous range. Each addition emits credit
deltas only at the range boundaries, and a running sum distributes its share to every session in the range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, row_number, stack

from dwellmark.columns import (
    CART_ADD,
    GAP_SECONDS,
    PRODUCT_KEYS,
    SESSION_START_COL,
    EVENT_TS_COL,
    VISIT_KEYS,
)
from dwellmark.functions.times import WEEK
from dwellmark.operators.sequences import (
    SLICE,
    distinct_steps,
    with_preceding_aggregates,
)
from dwellmark.operators.sessions import sessionize
from dwellmark.sources.scratch import materialize

# Sum shares as decimals so that positive and negative deltas cancel exactly.
_SHARE_TYPE = "decimal(38, 24)"
_SESSIONS_PER_SLICE = 4096
_CREDIT_COLUMNS = ("firsts", "lasts", "share")


def attribute_carts(
    events: DataFrame, lookback: int = WEEK, gap: int = GAP_SECONDS
) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution of cart additions per touched category and product.

    An addition's *touches* are the user's product sessions that start between ``lookback`` seconds before it and its
    own timestamp, inclusive, ordered by start, category and product. Additions without touches are not attributed.
    """
    timeline = materialize(
        _build_lookback_timeline(events, lookback, gap), "touch-timeline"
    )
    prior_session_count = coalesce("earlier_starts", lit(0))
    touches = timeline.filter(col("starts").isNotNull())
    touches = touches.select(
        *PRODUCT_KEYS, (prior_session_count + col("in_second")).alias("number")
    )
    touch_ranges = (
        timeline.filter(col("starts").isNull())
        .groupBy("user_id", EVENT_TS_COL, "copies")
        .agg(
            F.min(prior_session_count).alias("before"),
            F.max(prior_session_count).alias("through"),
        )
        .filter(col("through") > col("before"))
    )
    deltas = (
        _credit_deltas(touch_ranges)
        .groupBy("user_id", "number")
        .agg(*(F.sum(name).alias(name) for name in _CREDIT_COLUMNS))
    )
    touches_and_deltas = touches.withColumn("is_touch", lit(True)).unionByName(
        deltas, allowMissingColumns=True
    )
    return (
        with_preceding_aggregates(
            touches_and_deltas,
            VISIT_KEYS,
            col("number"),
            _SESSIONS_PER_SLICE,
            **dict.fromkeys(_CREDIT_COLUMNS, F.sum),
        )
        .filter(col("is_touch") & (col("earlier_share") > 0))
        .groupBy("category", "product")
        .agg(
            coalesce(F.sum("earlier_firsts"), lit(0)).alias("first_touch_carts"),
            coalesce(F.sum("earlier_lasts"), lit(0)).alias("last_touch_carts"),
            F.sum("earlier_share").cast("double").alias("linear_credit"),
        )
    )


def _build_lookback_timeline(events: DataFrame, lookback: int, gap: int) -> DataFrame:
    """Union session starts with each addition's lookback bounds, counting the user's prior sessions in ``earlier_starts``."""
    sessions = sessionize(events, PRODUCT_KEYS, gap)
    session_starts = sessions.select(
        *PRODUCT_KEYS, col(SESSION_START_COL).alias("second"), lit(1).alias("starts")
    )
    cart_adds = distinct_steps(events.filter(col("event_type") == CART_ADD), VISIT_KEYS)
    lookback_bounds = cart_adds.withColumn(
        "second", explode(array(col(EVENT_TS_COL) - lookback, col(EVENT_TS_COL) + 1))
    )
    timeline = session_starts.unionByName(lookback_bounds, allowMissingColumns=True)
    running_counts = with_preceding_aggregates(
        timeline, VISIT_KEYS, col("second"), keep_slice=True, starts=F.sum
    )
    tie_break_window = Window.partitionBy("user_id", SLICE, "second", "starts").orderBy(
        "category", "product"
    )
    return running_counts.withColumn(
        "in_second", row_number().over(tie_break_window)
    ).drop(SLICE)


def _credit_deltas(touch_ranges: DataFrame) -> DataFrame:
    """Expand each range into offsetting pairs of credit deltas, each applying to all sessions after its ``number``."""
    cart_count = col("copies")
    range_start = col("before")
    range_end = col("through")
    null = lit(None)
    share = cart_count / (range_end - range_start)
    deltas = stack(
        lit(4),
        *(range_start, cart_count, null, share.cast(_SHARE_TYPE)),
        *(range_start + 1, -cart_count, null, null),
        *(range_end - 1, null, cart_count, null),
        *(range_end, null, -cart_count, (-share).cast(_SHARE_TYPE)),
    )
    return touch_ranges.select("user_id", deltas.alias("number", *_CREDIT_COLUMNS))
