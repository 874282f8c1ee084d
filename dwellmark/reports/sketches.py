"""Mergeable sketches of session durations and distinct users, and the estimates derived from them.

Daily sketches are stored once. Any date range can then be queried by filtering and merging them,
without rescanning the events.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    weekday,
    when,
)

from dwellmark.columns import SESSION_START_COL
from dwellmark.functions.labels import BUCKET_COLUMNS, session_duration, duration_bucket
from dwellmark.functions.times import to_utc_date
from dwellmark.operators.partitioning import repartition_by_hash
from dwellmark.sources.scratch import materialize

PERCENTS = (25, 50, 75, 90, 95)

# Sketch sizes. The quantile rank error is under 0.3%; the standard error of a distinct count is
# about 0.8% for the HyperLogLog sketches and 0.55% for the theta sketches.
_KLL_K = 1024
_HLL_LOG_SIZE = 14
_THETA_LOG_SIZE = 15


def daily_duration_sketches(sessions: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of session durations per start date and category."""
    daily_groups = sessions.groupBy(
        to_utc_date(SESSION_START_COL).alias("session_date"), "category"
    )
    return daily_groups.agg(
        kll_sketch_agg_bigint(session_duration(), _KLL_K).alias("durations")
    )


def weekly_percentiles(
    daily_sketches: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Return approximate duration percentiles and exact session counts per category and week."""
    week_start = date_sub("session_date", weekday("session_date")).alias("week_start")
    weekly_sketches = daily_sketches.groupBy("category", week_start).agg(
        kll_merge_agg_bigint("durations", _KLL_K).alias("durations")
    )
    estimates = kll_sketch_get_quantile_bigint(
        "durations", lit([percentile / 100 for percentile in percentiles])
    )
    return weekly_sketches.select(
        "category",
        "week_start",
        kll_sketch_get_n_bigint("durations").alias("session_count"),
        explode(map_from_arrays(lit(list(percentiles)), estimates)).alias(
            "pct", "duration_sec"
        ),
    ).select("category", "week_start", "pct", "session_count", "duration_sec")


def daily_user_sketches(sessions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users for each duration bucket, per start date and category."""
    return sessions.groupBy(
        to_utc_date(SESSION_START_COL).alias("session_date"), "category"
    ).agg(
        *(
            hll_sketch_agg(
                when(duration_bucket() == bucket, col("user_id")), _HLL_LOG_SIZE
            ).alias(name)
            for bucket, name in enumerate(BUCKET_COLUMNS)
        )
    )


def estimated_histogram(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per duration bucket and category, with the shop-wide rollup under a null category."""
    return daily_sketches.rollup("category").agg(
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in BUCKET_COLUMNS
        )
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the number of users in the union and intersection of each pair of categories.

    Comparing one theta sketch per category avoids a self-join on users.
    Only the category names pass through the single-partition window.
    """
    sketches = events.groupBy("category").agg(
        theta_sketch_agg("user_id", _THETA_LOG_SIZE).alias("users")
    )
    sketches = materialize(sketches, "audiences")
    category_indexes = sketches.select(
        "category", row_number().over(Window.orderBy("category")).alias("place")
    )
    indexed_sketches = category_indexes.join(sketches, "category")
    union_size = theta_sketch_estimate(
        theta_union("users_a", "users_b", _THETA_LOG_SIZE)
    )
    intersection_size = theta_sketch_estimate(theta_intersection("users_a", "users_b"))
    return (
        repartition_by_hash(indexed_sketches, "place")
        .toDF("category_b", "place_b", "users_b")
        .filter(col("place_b") > 1)
        .withColumn("place_a", explode(sequence(lit(1), col("place_b") - 1)))
        .join(indexed_sketches.toDF("category_a", "place_a", "users_a"), "place_a")
        .select(
            "category_a",
            "category_b",
            union_size.alias("either_users"),
            intersection_size.alias("shared_users"),
        )
        .withColumn("shared_users", least("shared_users", "either_users"))
    )
