"""Shared query inputs and the SQL fragments that define them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dwellmark.columns import CATEGORY_KEYS
from dwellmark.operators.sessions import sessionize
from dwellmark.operators.validation import usable_events
from dwellmark.sources.tables import read_table


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw shop events without validation."""
    return read_table(spark, data_dir, "shop_events")


def shop_events(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Read the shop events that have all ``keys`` populated and a valid timestamp."""
    return usable_events(read_raw_events(spark, data_dir), keys)


def build_shop_sessions(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = CATEGORY_KEYS
) -> DataFrame:
    """Sessionize valid shop events by ``keys`` using the default inactivity gap."""
    return sessionize(shop_events(spark, data_dir, keys), keys)


FIELDS_SQL = "category, product, user_id, event_time, event_type"

EVENT_TS_SQL = """CASE
    WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         AND event_time >= '0001'
    THEN epoch(try_cast(event_time AS TIMESTAMP))::BIGINT END"""

# CTEs: `delivered` (all rows), `kept` (valid for category sessions) and `kept_products` (valid for product sessions).
EVENTS_SQL = f"""
delivered AS (
    SELECT nullif(category, '') AS category, nullif(product, '') AS product, nullif(user_id, '') AS user_id,
           nullif(event_time, '') AS event_time, nullif(event_type, '') AS event_type, landed_at,
           {EVENT_TS_SQL} AS event_ts
    FROM shop_events),
kept AS (SELECT * FROM delivered WHERE user_id IS NOT NULL AND category IS NOT NULL AND event_ts IS NOT NULL),
kept_products AS (SELECT * FROM kept WHERE product IS NOT NULL)"""

HISTOGRAM_COLUMNS_SQL = """
    count(DISTINCT user_id) FILTER (duration < 60) AS session_less_1min_cnt,
    count(DISTINCT user_id) FILTER (duration BETWEEN 60 AND 299) AS session_less_5min_cnt,
    count(DISTINCT user_id) FILTER (duration >= 300 OR duration IS NULL) AS session_more_5min_cnt"""


def sessions_sql(
    source: str,
    keys: str = "user_id, category",
    gap: str = "300",
    name: str = "session",
) -> str:
    """Build the CTEs ``<name>_events`` (events with their session start) and ``<name>s`` (one row per session)."""
    return f"""
{name}_events AS (
    SELECT *, max(CASE WHEN pause IS NULL OR pause > {gap} THEN event_ts END)
                  OVER (PARTITION BY {keys} ORDER BY event_ts) AS session_start_ts
    FROM (SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY {keys} ORDER BY event_ts) AS pause FROM {source})),
{name}s AS (
    SELECT {keys}, '#' || concat_ws('#', {keys}, session_start_ts) AS session_id, session_start_ts,
           max(event_ts) AS session_end_ts, max(event_ts) - session_start_ts AS duration, count(*) AS event_count
    FROM {name}_events GROUP BY {keys}, session_start_ts)"""


def merge_intervals_sql(source: str, keys: str) -> str:
    """Build the ``fused`` CTE, which labels each interval in ``source`` with the start of its merged session."""
    return f"""
fused AS (
    SELECT *, max(CASE WHEN reach IS NULL OR session_start_ts - reach > 300 THEN session_start_ts END)
                  OVER (PARTITION BY {keys} ORDER BY session_start_ts) AS fused_start
    FROM (SELECT *, max(session_end_ts) OVER (PARTITION BY {keys} ORDER BY session_start_ts
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
          FROM {source}))"""


def timestamp_sql(epoch_seconds: str) -> str:
    return f"make_timestamp({epoch_seconds} * 1000000)"


def date_sql(epoch_seconds: str) -> str:
    return f"{timestamp_sql(epoch_seconds)}::DATE"


def week_sql(epoch_seconds: str) -> str:
    return f"date_trunc('week', {timestamp_sql(epoch_seconds)})::DATE"


CATEGORY_SESSIONS_SQL = f"{EVENTS_SQL}, {sessions_sql('kept')}"
PRODUCT_SESSIONS_SQL = (
    f"{EVENTS_SQL}, {sessions_sql('kept_products', 'user_id, category, product')}"
)
