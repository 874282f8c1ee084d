"""Queries that build sessions or assign events to sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from dwellmark.columns import (
    CATEGORY_KEYS,
    SESSION_END_COL,
    EVENT_COLUMNS,
    PRODUCT_KEYS,
    SESSION_START_COL,
    EVENT_TS_COL,
    VISIT_KEYS,
)
from dwellmark.functions.times import HOUR, to_local_timestamp
from dwellmark.operators.intervals import (
    close_intervals,
    join_intervals,
    get_valid_intervals,
)
from dwellmark.operators.length_limit import sessionize_with_limit
from dwellmark.operators.pages import paginate_sessions
from dwellmark.operators.sequences import event_pauses
from dwellmark.operators.sessions import (
    aggregate_sessions,
    border_end,
    hard_borders,
    sessionize,
    sessionize_by_category_gap,
    sessionized_events,
    with_session_id,
)
from dwellmark.operators.validation import usable_events
from dwellmark.plans.history import merge_partial_sessions
from dwellmark.queries.common import (
    CATEGORY_SESSIONS_SQL,
    EVENTS_SQL,
    FIELDS_SQL,
    PRODUCT_SESSIONS_SQL,
    read_raw_events,
    merge_intervals_sql,
    sessions_sql,
    shop_events,
    build_shop_sessions,
    timestamp_sql,
)
from dwellmark.sources.tables import read_table

SHOP_ZONE = "Europe/Berlin"


def sessionized_select_sql(keys: str = "user_id, category") -> str:
    return f"""
SELECT {FIELDS_SQL}, session_id, min(event_time) OVER session AS session_start_ts,
       max(event_time) OVER session AS session_end_ts
FROM session_events e JOIN sessions USING ({keys}, session_start_ts)
WINDOW session AS (PARTITION BY {keys}, e.session_start_ts)"""


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's epoch seconds, gap since the previous event for its key, and session start flag."""
    return event_pauses(shop_events(spark, data_dir))


EVENT_GAPS_SQL = f"""WITH {EVENTS_SQL}
SELECT *, event_ts - prev_event_ts AS gap_sec, coalesce(event_ts - prev_event_ts > 300, true) AS starts_session
FROM (SELECT user_id, category, event_ts,
             lag(event_ts) OVER (PARTITION BY user_id, category ORDER BY event_ts) AS prev_event_ts
      FROM kept)"""


def sessions_user_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions per user and category, each spanning its first to last event."""
    return with_session_id(build_shop_sessions(spark, data_dir)).drop("event_count")


SESSIONS_USER_CATEGORY_SQL = f"""WITH {CATEGORY_SESSIONS_SQL}
SELECT user_id, category, session_id, session_start_ts, session_end_ts FROM sessions"""


def sessions_user_category_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sessions per user, category and product. Events on other products neither split nor extend them."""
    return with_session_id(
        build_shop_sessions(spark, data_dir, PRODUCT_KEYS), PRODUCT_KEYS
    ).drop("event_count")


SESSIONS_USER_CATEGORY_PRODUCT_SQL = f"""WITH {PRODUCT_SESSIONS_SQL}
SELECT user_id, category, product, session_id, session_start_ts, session_end_ts FROM sessions"""


def sessions_by_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build category sessions with event counts using Spark's session window aggregation."""
    return with_session_id(aggregate_sessions(shop_events(spark, data_dir)))


SESSIONS_BY_AGGREGATION_SQL = f"""WITH {CATEGORY_SESSIONS_SQL}
SELECT user_id, category, session_id, session_start_ts, session_end_ts, event_count FROM sessions"""


def sessions_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build category sessions by deriving contiguous intervals, range joining events to them and aggregating."""
    events = shop_events(spark, data_dir)
    events_by_session = join_intervals(events, hard_borders(events)).groupBy(
        *CATEGORY_KEYS, "session_id", SESSION_START_COL
    )
    return events_by_session.agg(
        F.max(EVENT_TS_COL).alias(SESSION_END_COL), count("*").alias("event_count")
    )


SESSIONS_INTERVAL_JOIN_SQL = SESSIONS_BY_AGGREGATION_SQL


def hard_border_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's timeline in a category into contiguous intervals, one per session."""
    return hard_borders(shop_events(spark, data_dir))


HARD_BORDER_SESSIONS_SQL = f"""WITH {CATEGORY_SESSIONS_SQL}
SELECT session_id, user_id, category, session_start_ts,
       lead(session_start_ts) OVER (PARTITION BY user_id, category ORDER BY session_start_ts) - 1 AS session_end_ts
FROM sessions"""


def hard_border_sessions_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's timeline for a product into contiguous intervals, one per session."""
    return hard_borders(shop_events(spark, data_dir, PRODUCT_KEYS), PRODUCT_KEYS)


HARD_BORDER_SESSIONS_BY_PRODUCT_SQL = f"""WITH {PRODUCT_SESSIONS_SQL}
SELECT session_id, user_id, category, product, session_start_ts,
       lead(session_start_ts) OVER (PARTITION BY user_id, category, product ORDER BY session_start_ts) - 1
           AS session_end_ts
FROM sessions"""


def sessionized_events_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the ID, start and end of its category session."""
    return sessionized_events(shop_events(spark, data_dir))


SESSIONIZED_EVENTS_BY_CATEGORY_SQL = (
    f"WITH {CATEGORY_SESSIONS_SQL} {sessionized_select_sql()}"
)


def sessionized_events_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the ID, start and end of its product session."""
    return sessionized_events(shop_events(spark, data_dir, PRODUCT_KEYS), PRODUCT_KEYS)


SESSIONIZED_EVENTS_BY_PRODUCT_SQL = f"""WITH {PRODUCT_SESSIONS_SQL}
{sessionized_select_sql("user_id, category, product")}"""


def typed_event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the ``events`` table (numeric key, native timestamps) with a six-hour inactivity gap."""
    events = usable_events(
        read_table(spark, data_dir, "events"), VISIT_KEYS, time_column="ts"
    )
    sessions = with_session_id(sessionize(events, VISIT_KEYS, gap=6 * HOUR), VISIT_KEYS)
    interval_end = border_end(VISIT_KEYS).alias("border_end_ts")
    return sessions.select(
        *VISIT_KEYS,
        "session_id",
        SESSION_START_COL,
        SESSION_END_COL,
        interval_end,
        "event_count",
    )


TYPED_EVENT_SESSIONS_SQL = f"""
WITH kept AS (SELECT user_id, floor(epoch(ts))::BIGINT AS event_ts FROM events
              WHERE user_id IS NOT NULL AND ts IS NOT NULL),
{sessions_sql("kept", "user_id", "21600")}
SELECT user_id, session_id, session_start_ts, session_end_ts,
       lead(session_start_ts) OVER (PARTITION BY user_id ORDER BY session_start_ts) - 1 AS border_end_ts, event_count
FROM sessions"""

_COVERED_SQL = f"""{EVENTS_SQL},
borders AS (SELECT DISTINCT * REPLACE (nullif(session_id, '') AS session_id) FROM session_borders),
covered AS (
    SELECT * FROM kept JOIN borders USING (user_id, category)
    WHERE event_ts >= session_start_ts AND (session_end_ts IS NULL OR event_ts <= session_end_ts))"""


def events_in_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each event to every front-end session interval that contains it."""
    intervals = get_valid_intervals(read_table(spark, data_dir, "session_borders"))
    return join_intervals(shop_events(spark, data_dir), intervals).select(
        *EVENT_COLUMNS, "session_id", SESSION_START_COL, SESSION_END_COL
    )


EVENTS_IN_BORDERS_SQL = f"""WITH {_COVERED_SQL}
SELECT {FIELDS_SQL}, session_id, session_start_ts, session_end_ts FROM covered"""


def borders_to_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert front-end intervals to sessions, each ending at the last event in its interval."""
    return close_intervals(
        shop_events(spark, data_dir),
        get_valid_intervals(read_table(spark, data_dir, "session_borders")),
    )


BORDERS_TO_SESSIONS_SQL = f"""WITH {_COVERED_SQL}
SELECT user_id, category, session_id, session_start_ts, max(event_ts) AS session_end_ts, count(*) AS event_count
FROM covered GROUP BY user_id, category, session_id, session_start_ts, covered.session_end_ts"""


def merge_session_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the collectors' partial session records into complete category sessions."""
    return merge_partial_sessions(read_table(spark, data_dir, "stored_sessions"))


MERGE_SESSION_PIECES_SQL = f"""
WITH pieces AS (SELECT * FROM stored_sessions
                WHERE user_id <> '' AND category <> '' AND session_start_ts <= session_end_ts),
{merge_intervals_sql("pieces", "user_id, category")}
SELECT user_id, category, '#' || concat_ws('#', user_id, category, fused_start) AS session_id,
       fused_start AS session_start_ts, max(session_end_ts) AS session_end_ts, count(*) AS piece_count
FROM fused GROUP BY user_id, category, fused_start"""


def session_event_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category sessions with ordered arrays of their events, paginated at 1000 events per row."""
    return paginate_sessions(shop_events(spark, data_dir))


SESSION_EVENT_LISTS_SQL = f"""WITH {CATEGORY_SESSIONS_SQL},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, category, session_start_ts
                                 ORDER BY event_ts, product NULLS FIRST, event_type NULLS FIRST) AS place
    FROM session_events JOIN sessions USING (user_id, category, session_start_ts))
SELECT user_id, category, session_start_ts, session_end_ts, ((place - 1) // 1000 + 1)::INTEGER AS page_no,
       list(struct_pack(event_ts, product, event_type) ORDER BY place) AS event_list
FROM placed GROUP BY ALL"""


def sessions_in_time_zone(
    spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE
) -> DataFrame:
    """Build category sessions from local timestamps, using actual elapsed time across DST transitions."""
    events = usable_events(read_raw_events(spark, data_dir), CATEGORY_KEYS, zone=zone)
    return sessionize(events).withColumn(
        "local_date", to_local_timestamp(SESSION_START_COL, zone).cast("date")
    )


# DuckDB resolves an ambiguous local time to the later instant, so try one hour earlier first.
SESSIONS_IN_TIME_ZONE_SQL = f"""WITH {EVENTS_SQL},
instants AS (SELECT *, timezone('{SHOP_ZONE}', event_time::TIMESTAMP) AS instant FROM kept),
zoned AS (
    SELECT user_id, category, epoch(instant)::BIGINT
           - CASE WHEN timezone('{SHOP_ZONE}', instant - INTERVAL 3600 SECOND) = {timestamp_sql("event_ts")}
                  THEN 3600 ELSE 0 END AS event_ts
    FROM instants),
{sessions_sql("zoned")}
SELECT user_id, category, session_start_ts, session_end_ts, event_count,
       timezone('{SHOP_ZONE}', to_timestamp(session_start_ts))::DATE AS local_date
FROM sessions"""


def sessions_category_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build category sessions using the per-category inactivity gaps configured in ``gap_settings``."""
    return sessionize_by_category_gap(
        shop_events(spark, data_dir), read_table(spark, data_dir, "gap_settings")
    )


SESSIONS_CATEGORY_GAP_SQL = f"""WITH {EVENTS_SQL},
with_gap AS (
    SELECT *, coalesce((SELECT max(gap_seconds) FROM gap_settings s
                        WHERE s.category = kept.category AND gap_seconds > 0), 300) AS gap_seconds
    FROM kept),
{sessions_sql("with_gap", "user_id, category, gap_seconds", "gap_seconds")}
SELECT user_id, category, session_start_ts, session_end_ts, event_count, gap_seconds FROM sessions"""


def sessions_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build category sessions capped at 30 minutes to prevent unbounded sessions from bots and shared accounts."""
    return sessionize_with_limit(shop_events(spark, data_dir))


SESSIONS_MAX_LENGTH_SQL = f"""WITH RECURSIVE {CATEGORY_SESSIONS_SQL},
starts AS (
    SELECT user_id, category, session_start_ts AS stretch, session_start_ts AS start_ts FROM sessions
    UNION ALL
    SELECT s.user_id, s.category, s.stretch, min(e.event_ts)
    FROM starts s JOIN session_events e
      ON e.user_id = s.user_id AND e.category = s.category AND e.session_start_ts = s.stretch
    WHERE e.event_ts > s.start_ts + 1800 GROUP BY ALL)
SELECT e.user_id, e.category, start_ts AS session_start_ts, max(event_ts) AS session_end_ts, count(*) AS event_count,
       CASE WHEN start_ts = min(start_ts) OVER (PARTITION BY e.user_id, e.category) THEN 'first'
            WHEN start_ts = stretch THEN 'gap' ELSE 'length' END AS opened_by
FROM kept e ASOF JOIN starts s ON e.user_id = s.user_id AND e.category = s.category AND e.event_ts >= s.start_ts
GROUP BY e.user_id, e.category, stretch, start_ts"""
