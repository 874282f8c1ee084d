"""Queries on time spent and session durations per category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from dwellmark.columns import PRODUCT_KEYS
from dwellmark.queries.common import (
    CATEGORY_SESSIONS_SQL,
    EVENTS_SQL,
    HISTOGRAM_COLUMNS_SQL,
    PRODUCT_SESSIONS_SQL,
    sessions_sql,
    shop_events,
    build_shop_sessions,
)
from dwellmark.reports.categories import (
    approximate_median_duration,
    duration_histogram,
    duration_report,
    durations_by_gap,
    durations_without_robots,
    median_duration,
    top_products,
)
from dwellmark.sources.tables import read_table

RANKING_SELECT_SQL = """
SELECT category, product, sum(duration)::BIGINT AS total_session_duration_sec,
       rank() OVER (PARTITION BY category ORDER BY sum(duration) DESC NULLS LAST)::INTEGER AS product_rank
FROM sessions GROUP BY category, product QUALIFY product_rank <= 10"""

_STORED_SQL = "sessions AS (SELECT *, session_end_ts - session_start_ts AS duration FROM stored_sessions)"


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products per category by total session duration, including ties."""
    return top_products(build_shop_sessions(spark, data_dir, PRODUCT_KEYS))


TOP_PRODUCTS_BY_CATEGORY_SQL = f"WITH {PRODUCT_SESSIONS_SQL} {RANKING_SELECT_SQL}"


def duration_histogram_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per category and session duration bucket: under 1, 1 to under 5, and 5+ minutes."""
    return duration_histogram(build_shop_sessions(spark, data_dir))


DURATION_HISTOGRAM_BY_CATEGORY_SQL = f"""WITH {CATEGORY_SESSIONS_SQL}
SELECT category, {HISTOGRAM_COLUMNS_SQL} FROM sessions GROUP BY category"""


def median_duration_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session count and exact lower median session duration per category."""
    return median_duration(
        build_shop_sessions(spark, data_dir), session_count=count("*")
    )


MEDIAN_DURATION_EXACT_SQL = f"""WITH {CATEGORY_SESSIONS_SQL}
SELECT category, count(*) AS session_count, quantile_disc(duration, 0.5) AS duration_median
FROM sessions GROUP BY category"""


def median_duration_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower median session duration per category with a quantile sketch (exact below 5000 sessions)."""
    return approximate_median_duration(build_shop_sessions(spark, data_dir))


def stored_sessions_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products directly from ``stored_sessions``, without validating or merging its rows."""
    return top_products(read_table(spark, data_dir, "stored_sessions"))


STORED_SESSIONS_TOP_PRODUCTS_SQL = f"WITH {_STORED_SQL} {RANKING_SELECT_SQL}"


def stored_sessions_duration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration histogram and median from ``stored_sessions``; open sessions go in the longest bucket."""
    return duration_report(read_table(spark, data_dir, "stored_sessions"))


STORED_SESSIONS_DURATION_REPORT_SQL = f"""WITH {_STORED_SQL}
SELECT category, {HISTOGRAM_COLUMNS_SQL}, quantile_disc(duration, 0.5) AS duration_median
FROM sessions GROUP BY category"""


def gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts and durations across inactivity gaps from one minute to one hour."""
    return durations_by_gap(shop_events(spark, data_dir))


GAP_SENSITIVITY_SQL = f"""WITH {EVENTS_SQL},
trials AS (SELECT *, unnest([60, 120, 300, 600, 1800, 3600]) AS gap_seconds FROM kept),
{sessions_sql("trials", "user_id, category, gap_seconds", "gap_seconds")}
SELECT category, gap_seconds, count(*) AS session_count, count(*) FILTER (event_count = 1) AS single_event_sessions,
       sum(duration)::BIGINT AS total_duration_sec, quantile_disc(duration, 0.5) AS duration_median
FROM sessions GROUP BY ALL"""


def robot_filtered_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration metrics per category, separating suspected bots and shared accounts from other users."""
    return durations_without_robots(build_shop_sessions(spark, data_dir))


ROBOT_FILTERED_DURATIONS_SQL = f"""WITH {CATEGORY_SESSIONS_SQL},
judged AS (SELECT *, bool_or(event_count >= 100 OR duration >= 3600) OVER (PARTITION BY user_id) AS suspect
           FROM sessions)
SELECT category, count(DISTINCT user_id) FILTER (suspect) AS suspect_users,
       count(*) FILTER (suspect) AS suspect_sessions,
       coalesce(sum(duration) FILTER (suspect), 0)::BIGINT AS suspect_duration_sec,
       count(*) FILTER (NOT suspect) AS clean_sessions,
       coalesce(sum(duration) FILTER (NOT suspect), 0)::BIGINT AS clean_duration_sec,
       quantile_disc(duration, 0.5) FILTER (NOT suspect) AS clean_duration_median
FROM judged GROUP BY category"""
