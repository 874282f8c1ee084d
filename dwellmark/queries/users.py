"""Queries on user visits, engagement, retention and key skew."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.operators.sessions import sessionize
from dwellmark.queries.common import (
    CATEGORY_SESSIONS_SQL,
    EVENTS_SQL,
    date_sql,
    sessions_sql,
    shop_events,
    build_shop_sessions,
    week_sql,
)
from dwellmark.reports.users import (
    category_overlaps,
    engagement_profiles,
    heavy_keys,
    retention_by_week,
    sample_users,
    visits,
)


def visit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up events into shop-wide visits with their category and product session counts."""
    return visits(shop_events(spark, data_dir))


VISIT_ROLLUP_SQL = f"""WITH {EVENTS_SQL},
{sessions_sql("kept", "user_id", name="visit")},
pauses AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id, category ORDER BY event_ts) AS in_category,
           event_ts - lag(event_ts) OVER (PARTITION BY user_id, category, product ORDER BY event_ts) AS on_product
    FROM visit_events)
SELECT user_id, session_start_ts AS visit_start_ts, max(event_ts) AS visit_end_ts, count(*) AS event_count,
       count(DISTINCT category) AS category_count,
       count(*) FILTER (in_category IS NULL OR in_category > 300) AS category_sessions,
       count(product) FILTER (on_product IS NULL OR on_product > 300) AS product_sessions
FROM pauses GROUP BY ALL"""


def user_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's session count, durations, active days, longest streak and top category."""
    return engagement_profiles(build_shop_sessions(spark, data_dir))


USER_ENGAGEMENT_PROFILE_SQL = f"""WITH {CATEGORY_SESSIONS_SQL},
dates AS (SELECT DISTINCT user_id, {date_sql("event_ts")} AS active_date FROM kept),
streaks AS (
    SELECT user_id, count(*) AS streak_days
    FROM (SELECT user_id, active_date - row_number() OVER (PARTITION BY user_id ORDER BY active_date)::INTEGER AS streak
          FROM dates)
    GROUP BY user_id, streak),
regularity AS (SELECT user_id, sum(streak_days)::BIGINT AS active_days, max(streak_days) AS longest_streak_days
               FROM streaks GROUP BY ALL),
favourites AS (
    SELECT user_id, first(category ORDER BY total DESC, category) AS top_category
    FROM (SELECT user_id, category, sum(duration) AS total FROM sessions GROUP BY ALL) GROUP BY ALL)
SELECT user_id, count(*) AS session_count, sum(duration)::BIGINT AS total_duration_sec,
       max(duration) AS longest_duration_sec, max(session_end_ts) AS last_seen_ts,
       active_days, longest_streak_days, top_category
FROM sessions JOIN regularity USING (user_id) JOIN favourites USING (user_id) GROUP BY ALL"""


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention for each category's new users."""
    return retention_by_week(build_shop_sessions(spark, data_dir))


WEEKLY_RETENTION_SQL = f"""WITH {CATEGORY_SESSIONS_SQL},
active AS (SELECT user_id, category, {week_sql("session_start_ts")} AS week_start FROM sessions),
members AS (SELECT user_id, category, min(week_start) AS cohort_week FROM active GROUP BY ALL),
cohorts AS (SELECT category, cohort_week, count(*) AS cohort_users FROM members GROUP BY ALL)
SELECT *, active_users / cohort_users AS retention
FROM (SELECT category, cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS week_offset,
             count(DISTINCT user_id) AS active_users, cohort_users
      FROM active JOIN members USING (user_id, category) JOIN cohorts USING (category, cohort_week) GROUP BY ALL)"""


def parallel_category_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category pairs that users browse concurrently and the time that per-category reports double-count."""
    return category_overlaps(build_shop_sessions(spark, data_dir))


PARALLEL_CATEGORY_SESSIONS_SQL = f"""WITH {CATEGORY_SESSIONS_SQL},
pairs AS (
    SELECT a.user_id, a.category AS category_a, b.category AS category_b,
           least(a.session_end_ts, b.session_end_ts) - greatest(a.session_start_ts, b.session_start_ts) AS overlap
    FROM sessions a JOIN sessions b ON a.user_id = b.user_id AND a.category < b.category)
SELECT category_a, category_b, count(*) AS session_pairs, count(DISTINCT user_id) AS user_count,
       sum(overlap)::BIGINT AS overlap_sec
FROM pairs WHERE overlap >= 0 GROUP BY ALL"""


def heavy_session_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed (user, category) keys that each account for at least 0.1% of all valid events."""
    return heavy_keys(shop_events(spark, data_dir))


HEAVY_SESSION_KEYS_SQL = f"""WITH {EVENTS_SQL}
SELECT user_id, category, count(*) AS event_count FROM kept GROUP BY ALL
HAVING count(*) * 1000 >= (SELECT count(*) FROM kept)"""


def sampled_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all category sessions for a deterministic 10% sample of users."""
    return sessionize(sample_users(shop_events(spark, data_dir)))
