"""Queries on sessions by hour, day and week."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.columns import PRODUCT_KEYS
from dwellmark.queries.common import (
    CATEGORY_SESSIONS_SQL,
    HISTOGRAM_COLUMNS_SQL,
    PRODUCT_SESSIONS_SQL,
    date_sql,
    build_shop_sessions,
    week_sql,
)
from dwellmark.reports.trends import (
    hourly_load,
    hourly_spikes,
    totals_cube,
    trailing_histogram,
    weekly_product_ranking,
)


def session_totals_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of session counts, distinct users and total duration by category, date and duration bucket."""
    return totals_cube(build_shop_sessions(spark, data_dir))


SESSION_TOTALS_CUBE_SQL = f"""WITH {CATEGORY_SESSIONS_SQL}
SELECT category, {date_sql("session_start_ts")} AS session_date,
       (duration >= 60)::INTEGER + (duration >= 300)::INTEGER AS session_kind_code,
       count(*) AS session_count, count(DISTINCT user_id) AS user_count, sum(duration)::BIGINT AS total_duration_sec
FROM sessions GROUP BY CUBE (category, session_date, session_kind_code) HAVING count(*) > 0"""


def weekly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products per week and category, with their rank in the previous week."""
    return weekly_product_ranking(build_shop_sessions(spark, data_dir, PRODUCT_KEYS))


WEEKLY_TOP_PRODUCTS_SQL = f"""WITH {PRODUCT_SESSIONS_SQL},
totals AS (
    SELECT {week_sql("session_start_ts")} AS week_start, category, product,
           sum(duration)::BIGINT AS total_session_duration_sec
    FROM sessions GROUP BY ALL),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY week_start, category ORDER BY total_session_duration_sec DESC)::INTEGER
                  AS product_rank
    FROM totals)
SELECT this.*, earlier.product_rank AS previous_rank
FROM ranked this LEFT JOIN ranked earlier
  ON earlier.week_start = this.week_start - 7 AND earlier.category = this.category AND earlier.product = this.product
WHERE this.product_rank <= 10"""


def hourly_session_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session concurrency and total session time per category and hour."""
    return hourly_load(build_shop_sessions(spark, data_dir))


HOURLY_SESSION_LOAD_SQL = f"""WITH {CATEGORY_SESSIONS_SQL},
open_seconds AS (
    SELECT *, count(*) OVER (PARTITION BY category, open_ts) AS level
    FROM (SELECT user_id, category, session_start_ts,
                 unnest(generate_series(session_start_ts, session_end_ts)) AS open_ts FROM sessions))
SELECT category, floor(open_ts / 3600)::BIGINT * 3600 AS hour_start_ts,
       count(DISTINCT (user_id, session_start_ts)) AS open_sessions, max(level) AS peak_sessions,
       first(open_ts ORDER BY level DESC, open_ts) AS peak_ts, count(*) AS session_seconds
FROM open_seconds GROUP BY ALL"""


def hourly_session_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a category's session starts far exceed the baseline for that time of day."""
    return hourly_spikes(build_shop_sessions(spark, data_dir))


HOURLY_SESSION_SPIKES_SQL = f"""WITH {CATEGORY_SESSIONS_SQL},
starts AS (SELECT category, floor(session_start_ts / 3600)::BIGINT * 3600 AS hour_start_ts, count(*) AS session_count
           FROM sessions GROUP BY ALL),
around AS (SELECT *, hour_start_ts + 86400 * unnest(generate_series(-3, 3)) AS other_hour FROM starts),
usual AS (
    SELECT a.category, a.hour_start_ts, a.session_count,
           quantile_disc(coalesce(s.session_count, 0), 0.5) AS usual_count
    FROM around a LEFT JOIN starts s ON s.category = a.category AND s.hour_start_ts = a.other_hour GROUP BY ALL)
SELECT *, session_count >= 5 AND session_count > 3 * usual_count AS is_spike FROM usual"""


def rolling_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration histogram over a rolling seven-day window, with exact distinct user counts."""
    return trailing_histogram(build_shop_sessions(spark, data_dir))


ROLLING_DURATION_HISTOGRAM_SQL = f"""WITH {CATEGORY_SESSIONS_SQL},
dated AS (SELECT *, {date_sql("session_start_ts")} AS start_date FROM sessions),
periods AS (SELECT DISTINCT category, start_date AS report_date FROM dated)
SELECT category, report_date, {HISTOGRAM_COLUMNS_SQL}, count(DISTINCT user_id) AS user_count
FROM periods JOIN dated USING (category)
WHERE start_date BETWEEN report_date - 6 AND report_date GROUP BY ALL"""
