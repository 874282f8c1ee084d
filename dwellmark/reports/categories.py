"""Per-category reports on time spent and session duration.

These accept any sessions DataFrame, including one with open sessions or null categories.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    percentile_approx,
    when,
)

from dwellmark.columns import CATEGORY_KEYS
from dwellmark.functions.labels import (
    BUCKET_COLUMNS,
    BUCKET_LIMITS,
    session_duration,
    duration_bucket,
)
from dwellmark.functions.times import HOUR
from dwellmark.operators.order_statistics import (
    MEDIAN_PERCENTILE,
    TOP_N,
    compute_exact_percentiles,
    filter_top_ranked,
)
from dwellmark.operators.sessions import sessionize_at_gaps
from dwellmark.sources.scratch import materialize

TIME_SPENT = "total_session_duration_sec"
CANDIDATE_GAPS = (60, 120, 300, 600, 1800, 3600)


def product_time_spent(product_sessions: DataFrame) -> DataFrame:
    """Sum session durations per category and product."""
    return product_sessions.groupBy("category", "product").agg(
        F.sum(session_duration()).alias(TIME_SPENT)
    )


def rank_products(time_spent: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each category's top products by total time. Ties are kept, so there can be more than ``top_n``."""
    return filter_top_ranked(
        time_spent, ["category"], TIME_SPENT, "product_rank", top_n
    )


def top_products(product_sessions: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the products that users spent the most time on in each category."""
    return rank_products(product_time_spent(product_sessions), top_n)


def duration_histogram(
    sessions: DataFrame, limits: tuple[int, int] = BUCKET_LIMITS
) -> DataFrame:
    """Count distinct users per category in the short, medium and long duration buckets.

    Buckets are assigned per session, so a user can appear in several buckets but counts once in each.
    """
    user_buckets = sessions.select(
        "category", "user_id", duration_bucket(limits).alias("bucket")
    ).distinct()
    return count_bucket_members(user_buckets)


def count_bucket_members(user_buckets: DataFrame) -> DataFrame:
    """Build the histogram from rows already deduplicated on ``category``, ``user_id`` and ``bucket``."""
    return user_buckets.groupBy("category").agg(
        *(
            count(when(col("bucket") == bucket, col("user_id"))).alias(name)
            for bucket, name in enumerate(BUCKET_COLUMNS)
        )
    )


def median_duration(sessions: DataFrame, **totals: Column) -> DataFrame:
    """Compute any additive ``totals`` and the exact lower median session duration per category."""
    return compute_exact_percentiles(
        sessions,
        ["category"],
        session_duration(),
        {"duration_median": MEDIAN_PERCENTILE},
        **totals,
    )


def approximate_median_duration(
    sessions: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the lower median with a sketch. For ``n`` sessions, the rank error is at most about ``n / accuracy``."""
    return sessions.groupBy("category").agg(
        percentile_approx(session_duration(), 0.5, accuracy).alias("duration_median")
    )


def duration_report(sessions: DataFrame) -> DataFrame:
    """Join the duration histogram with the exact median for each category, including the null category."""
    medians = median_duration(sessions).withColumnRenamed("category", "median_category")
    join_condition = col("category").eqNullSafe(col("median_category"))
    return (
        duration_histogram(sessions)
        .join(medians, join_condition)
        .drop("median_category")
    )


def duration_summary(sessions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the session count, single-event session count, total duration and exact median duration per group."""
    return compute_exact_percentiles(
        sessions,
        group_cols,
        session_duration(),
        {"duration_median": MEDIAN_PERCENTILE},
        session_count=count("*"),
        single_event_sessions=count_if(col("event_count") == 1),
        total_duration_sec=F.sum(session_duration()),
    )


def durations_by_gap(
    events: DataFrame, gaps: Sequence[int] = CANDIDATE_GAPS
) -> DataFrame:
    """Summarize session durations per category for each inactivity gap in ``gaps``."""
    return duration_summary(
        sessionize_at_gaps(events, CATEGORY_KEYS, gaps), ["category", "gap_seconds"]
    )


def durations_without_robots(
    sessions: DataFrame, event_limit: int = 100, duration_limit: int = HOUR
) -> DataFrame:
    """Summarize session durations per category, separately for suspected bots and clean users.

    A user is flagged in every category if any of their sessions reaches either limit.
    """
    sessions = materialize(sessions, "sessions")
    suspect_users = (
        sessions.filter(
            (col("event_count") >= event_limit) | (session_duration() >= duration_limit)
        )
        .select("user_id")
        .distinct()
    )
    suspect_stats = (
        sessions.join(suspect_users, "user_id", "left_semi")
        .groupBy("category")
        .agg(
            count_distinct("user_id").alias("suspect_users"),
            count("*").alias("suspect_sessions"),
            F.sum(session_duration()).alias("suspect_duration_sec"),
        )
    )
    clean_stats = compute_exact_percentiles(
        sessions.join(suspect_users, "user_id", "left_anti"),
        ["category"],
        session_duration(),
        {"clean_duration_median": MEDIAN_PERCENTILE},
        clean_sessions=count("*"),
        clean_duration_sec=F.sum(session_duration()),
    )
    total_cols = [
        "suspect_users",
        "suspect_sessions",
        "suspect_duration_sec",
        "clean_sessions",
        "clean_duration_sec",
    ]
    return suspect_stats.join(clean_stats, "category", "full").fillna(0, total_cols)
