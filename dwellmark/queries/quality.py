"""Data quality queries on input files, arrival delays, session IDs and session boundaries."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.operators.intervals import get_valid_intervals
from dwellmark.queries.common import (
    CATEGORY_SESSIONS_SQL,
    EVENT_TS_SQL,
    EVENTS_SQL,
    shop_events,
)
from dwellmark.reports.deliveries import arrival_delays, audit_lines, losses_by_lateness
from dwellmark.reports.integrity import find_session_id_collisions, coverage_by_borders
from dwellmark.sources.tables import read_table

# CTEs: `parsed` (every line with its fields) and `accepted` (valid lines).
LINES_SQL = rf"""
split AS (
    SELECT *, NOT regexp_matches(line, '[^\x00-\x20]') AS is_blank,
           [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(sep || line, sep || '("(?:[^"\\]|\\.)*"|[^' || sep || ']*)', 1)] AS fields
    FROM (SELECT *, CASE WHEN file_name LIKE '%.csv' THEN ',' ELSE chr(9) END AS sep FROM event_lines)),
parsed AS (
    SELECT *, {EVENT_TS_SQL} AS event_ts
    FROM (SELECT *, fields[1] AS category, fields[2] AS product, fields[3] AS user_id, fields[4] AS event_time,
                 fields[5] AS event_type FROM split)),
accepted AS (SELECT * FROM parsed WHERE user_id IS NOT NULL AND category IS NOT NULL AND event_ts IS NOT NULL)"""


def event_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize line-level validation results per input file to catch malformed files before reports run."""
    return audit_lines(read_table(spark, data_dir, "event_lines"))


EVENT_FILES_AUDIT_SQL = f"""WITH {LINES_SQL}
SELECT p.file_name, count(*) AS line_count, count(*) FILTER (p.is_blank) AS blank_lines,
       count(*) FILTER (NOT p.is_blank AND len(p.fields) < 5) AS short_lines,
       count(*) FILTER (NOT p.is_blank AND len(p.fields) > 5) AS long_lines, count(a.line_id) AS accepted_lines,
       count(*) FILTER (NOT p.is_blank AND a.line_id IS NULL) AS rejected_lines,
       min(a.event_ts) AS first_event_ts, max(a.event_ts) AS last_event_ts
FROM parsed p LEFT JOIN accepted a ON a.line_id = p.line_id GROUP BY ALL"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late and out-of-order events to determine how long sessions must stay open."""
    return arrival_delays(shop_events(spark, data_dir))


ARRIVAL_DELAY_PROFILE_SQL = f"""WITH {EVENTS_SQL},
arrivals AS (
    SELECT *, floor(epoch(landed_at))::BIGINT - event_ts AS delay,
           max(event_ts) OVER (PARTITION BY user_id, category ORDER BY epoch_us(landed_at)
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_landed_before
    FROM kept)
SELECT landed_at::DATE AS load_date, count(*) AS event_count, count(*) FILTER (delay < 0) AS early_events,
       count(*) FILTER (delay > 3600) AS late_events,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS delay_median_sec,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS delay_p99_sec,
       count(*) FILTER (latest_landed_before > event_ts) AS out_of_order_events
FROM arrivals GROUP BY load_date"""


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and sessions that streaming would drop at lateness thresholds from 10 minutes to a week."""
    return losses_by_lateness(shop_events(spark, data_dir))


LATENESS_TRADEOFF_SQL = f"""WITH {CATEGORY_SESSIONS_SQL},
trials AS (
    SELECT category, lateness_sec, count(*) AS events,
           count(*) FILTER (epoch(landed_at) - event_ts NOT BETWEEN 0 AND lateness_sec) AS missed
    FROM (SELECT *, unnest([600, 3600, 21600, 86400, 604800]) AS lateness_sec FROM session_events)
    GROUP BY user_id, category, session_start_ts, lateness_sec)
SELECT category, lateness_sec, sum(events)::BIGINT AS event_count, sum(missed)::BIGINT AS untimely_events,
       count(*) AS session_count, count(*) FILTER (missed BETWEEN 1 AND events - 1) AS damaged_sessions,
       count(*) FILTER (missed = events) AS lost_sessions
FROM trials GROUP BY ALL"""


def session_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions whose human-readable ID is not unique and is therefore unsafe as the only join key."""
    return find_session_id_collisions(shop_events(spark, data_dir))


SESSION_ID_COLLISIONS_SQL = f"""WITH {CATEGORY_SESSIONS_SQL}
SELECT * EXCLUDE (duration), count(*) OVER (PARTITION BY session_id) AS sessions_sharing
FROM sessions QUALIFY sessions_sharing > 1"""


def border_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events that fall in gaps or overlaps between front-end session intervals."""
    intervals = get_valid_intervals(read_table(spark, data_dir, "session_borders"))
    return coverage_by_borders(shop_events(spark, data_dir), intervals)


BORDER_COVERAGE_SQL = f"""WITH {EVENTS_SQL},
borders AS (SELECT DISTINCT * REPLACE (nullif(session_id, '') AS session_id) FROM session_borders),
counted AS (
    SELECT category, (SELECT count(*) FROM borders b
                      WHERE b.user_id = e.user_id AND b.category = e.category
                        AND event_ts BETWEEN session_start_ts AND coalesce(session_end_ts, event_ts)) AS covering
    FROM kept e)
SELECT category, count(*) AS event_count, count(*) FILTER (covering = 0) AS uncovered_events,
       count(*) FILTER (covering > 1) AS repeated_events, sum(covering)::BIGINT AS joined_rows
FROM counted GROUP BY category"""
