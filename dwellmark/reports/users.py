"""User reports: visits, engagement, retention and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    first,
    greatest,
    lag,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from dwellmark.columns import (
    CATEGORY_KEYS,
    SESSION_END_COL,
    GAP_SECONDS,
    PRODUCT_KEYS,
    SESSION_START_COL,
    EVENT_TS_COL,
    VISIT_KEYS,
)
from dwellmark.functions.labels import session_duration
from dwellmark.functions.times import to_epoch_day, floor_to_multiple, to_utc_week_start
from dwellmark.operators.sessions import (
    CELL,
    FIRST,
    LAST,
    attach_sessions,
    cell_width,
    event_cells,
    join_on_cells,
    merge_sessions,
    is_session_start,
    explode_sessions_to_cells,
    with_previous_ts,
)
from dwellmark.sources.scratch import materialize


def visits(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Sessionize events into shop-wide visits, with counts of categories, category sessions and product sessions.

    Each level is aggregated from the next finer one, so the events are read once.
    """
    product_cells = with_previous_ts(
        event_cells(events, PRODUCT_KEYS, cell_width(gap)), PRODUCT_KEYS
    )
    product_start_flag = (is_session_start(gap) & col("product").isNotNull()).cast(
        "int"
    )
    intervals = product_cells.withColumn(
        "product_sessions", product_start_flag
    ).withColumnsRenamed({FIRST: SESSION_START_COL, LAST: SESSION_END_COL})
    sessions = merge_sessions(
        intervals, CATEGORY_KEYS, gap, event_count=F.sum, product_sessions=F.sum
    )
    previous_session_end = lag(SESSION_END_COL).over(
        Window.partitionBy(*CATEGORY_KEYS).orderBy(SESSION_START_COL)
    )
    sessions = materialize(
        sessions.withColumn("last_here", previous_session_end), "sessions"
    )

    session_starts = sessions.drop(SESSION_END_COL).withColumnRenamed(
        SESSION_START_COL, EVENT_TS_COL
    )
    return (
        attach_sessions(
            session_starts, merge_sessions(sessions, VISIT_KEYS, gap), VISIT_KEYS, gap
        )
        .withColumn(
            "is_new_category",
            col("last_here").isNull() | (col("last_here") < col(SESSION_START_COL)),
        )
        .groupBy(
            "user_id",
            col(SESSION_START_COL).alias("visit_start_ts"),
            col(SESSION_END_COL).alias("visit_end_ts"),
        )
        .agg(
            F.sum("event_count").alias("event_count"),
            count_if("is_new_category").alias("category_count"),
            count("*").alias("category_sessions"),
            F.sum("product_sessions").alias("product_sessions"),
        )
    )


def engagement_profiles(sessions: DataFrame) -> DataFrame:
    """Summarize each user's sessions, durations, active days, longest streak and top category by time spent.

    Every date that a session spans counts as active, which is exact for gaps of up to a day.
    """
    sessions = materialize(
        sessions.select(*CATEGORY_KEYS, SESSION_START_COL, SESSION_END_COL), "sessions"
    )
    totals = (
        sessions.groupBy(*CATEGORY_KEYS)
        .agg(
            count("*").alias("sessions"),
            F.sum(session_duration()).alias("total"),
            F.max(session_duration()).alias("longest"),
            F.max(SESSION_END_COL).alias("last_seen"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("sessions").alias("session_count"),
            F.sum("total").alias("total_duration_sec"),
            F.max("longest").alias("longest_duration_sec"),
            F.max("last_seen").alias("last_seen_ts"),
            min_by("category", struct(-col("total"), "category")).alias("top_category"),
        )
    )
    active_days = sessions.select(
        "user_id",
        explode(
            sequence(to_epoch_day(SESSION_START_COL), to_epoch_day(SESSION_END_COL))
        ).alias("day"),
    )
    activity_stats = (
        active_days.distinct()
        .withColumn(
            "streak",
            col("day")
            - row_number().over(Window.partitionBy("user_id").orderBy("day")),
        )
        .groupBy("user_id", "streak")
        .agg(count("*").alias("days"))
        .groupBy("user_id")
        .agg(
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak_days"),
        )
    )
    profiles = totals.join(activity_stats, "user_id")
    return profiles.select(
        *(name for name in profiles.columns if name != "top_category"), "top_category"
    )


def retention_by_week(sessions: DataFrame) -> DataFrame:
    """Compute weekly cohort retention per category. A user's cohort is the week of their first session in it."""
    cohort_keys = ["category", "cohort_week"]
    return (
        sessions.select(
            *CATEGORY_KEYS, to_utc_week_start(SESSION_START_COL).alias("week")
        )
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(*CATEGORY_KEYS))
        )
        .groupBy(
            *cohort_keys,
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            first("active_users").over(
                Window.partitionBy(*cohort_keys).orderBy("week_offset")
            ),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def category_overlaps(sessions: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Find pairs of categories that users browse concurrently, with their total overlap in seconds.

    Two sessions overlap exactly when one starts inside the other, so each start is joined to the
    user's sessions that are active in its time cell. A cell holds at most one session per category, so
    the join fan-out per session does not grow with the user's traffic.
    """
    sessions = materialize(
        sessions.select(*CATEGORY_KEYS, SESSION_START_COL, SESSION_END_COL), "sessions"
    )
    session = struct(
        col(SESSION_START_COL).alias("start"),
        "category",
        col(SESSION_END_COL).alias("end"),
    )
    session_starts = sessions.select(
        "user_id",
        floor_to_multiple(SESSION_START_COL, cell_width(gap)).alias(CELL),
        session.alias("later"),
    )
    active_sessions = explode_sessions_to_cells(sessions, gap).select(
        "user_id", CELL, session.alias("earlier")
    )
    earlier, later = col("earlier"), col("later")
    return (
        join_on_cells(session_starts, active_sessions, VISIT_KEYS)
        .filter((earlier < later) & (later["start"] <= earlier["end"]))
        .groupBy(
            least(earlier["category"], later["category"]).alias("category_a"),
            greatest(earlier["category"], later["category"]).alias("category_b"),
        )
        .agg(
            count("*").alias("session_pairs"),
            count_distinct("user_id").alias("user_count"),
            F.sum(least(earlier["end"], later["end"]) - later["start"]).alias(
                "overlap_sec"
            ),
        )
    )


def heavy_keys(
    events: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    share_denominator: int = 1000,
) -> DataFrame:
    """Return exact counts for the hot keys that account for at least ``1 / share_denominator`` of all events."""
    counts = events.groupBy(*keys).agg(count("*").alias("event_count"))
    total = counts.agg(F.sum("event_count")).scalar()
    return counts.filter(col("event_count") * share_denominator >= total)


def sample_users(df: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample a ``fraction`` of users and return all of their rows.

    Selection depends only on a hash of ``user_id`` and ``seed``, so it is stable across reruns and new data,
    and a smaller sample is a subset of every larger one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must lie between 0 and 1, got {fraction}")
    normalized_hash = shiftrightunsigned(xxhash64("user_id", lit(seed)), 11) / 2**53
    return df.filter(normalized_hash < fraction)
