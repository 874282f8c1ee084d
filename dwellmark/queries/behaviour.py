"""Queries on user behaviour within sessions."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.columns import PRODUCT_KEYS
from dwellmark.queries.common import (
    CATEGORY_SESSIONS_SQL,
    EVENTS_SQL,
    PRODUCT_SESSIONS_SQL,
    sessions_sql,
    shop_events,
)
from dwellmark.reports.attribution import attribute_carts
from dwellmark.reports.behaviour import (
    action_transitions,
    attention_before_cart,
    cart_funnel,
    common_paths,
    dwell_times,
    entries_and_exits,
    top_products_by_attention,
)

IN_SESSION_SQL = """WINDOW in_session AS (
    PARTITION BY user_id, category, session_start_ts ORDER BY event_ts, product NULLS FIRST, event_type NULLS FIRST)"""

# Defines the `browsing` CTE: each user's product events with the previous event's category and product,
# and the time elapsed since that event.
BROWSING_SQL = f"""{EVENTS_SQL},
browsing AS (
    SELECT *, event_ts - lag(event_ts) OVER by_user AS pause, lag(category) OVER by_user AS from_category,
           lag(product) OVER by_user AS from_product
    FROM kept_products WINDOW by_user AS (PARTITION BY user_id ORDER BY event_ts, category, product))"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per category at each funnel step: page open, stock query and add to cart."""
    return cart_funnel(shop_events(spark, data_dir))


SESSION_FUNNEL_SQL = f"""WITH {CATEGORY_SESSIONS_SQL},
typed AS (
    SELECT category, min(event_ts) FILTER (event_type = 'page_open') AS open_ts,
           list(event_ts) FILTER (event_type = 'stock_query') AS queries,
           list(event_ts) FILTER (event_type = 'cart_add') AS additions
    FROM session_events GROUP BY user_id, category, session_start_ts),
asked AS (SELECT *, list_min([ts FOR ts IN queries IF ts >= open_ts]) AS query_ts FROM typed),
added AS (SELECT *, list_min([ts FOR ts IN additions IF ts >= query_ts]) AS cart_ts FROM asked)
SELECT category, count(*) AS session_count, count(open_ts) AS opened, count(query_ts) AS queried,
       count(cart_ts) AS carted, quantile_disc(cart_ts - open_ts, 0.5) AS median_to_cart_sec
FROM added GROUP BY category"""


def event_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event type transition counts and probabilities per category, including session starts and ends."""
    return action_transitions(shop_events(spark, data_dir))


EVENT_TYPE_TRANSITIONS_SQL = f"""WITH {CATEGORY_SESSIONS_SQL},
sequences AS (
    SELECT category, list(coalesce(event_type, '(none)')
                          ORDER BY event_ts, product NULLS FIRST, event_type NULLS FIRST) AS actions
    FROM session_events GROUP BY user_id, category, session_start_ts),
transitions AS (SELECT category, unnest(['(start)'] || actions) AS from_type, unnest(actions || ['(end)']) AS to_type
                FROM sequences)
SELECT *, count(*) AS transition_count, count(*) / sum(count(*)) OVER (PARTITION BY category, from_type) AS probability
FROM transitions GROUP BY category, from_type, to_type"""


def entry_exit_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session entries, exits and bounces per product."""
    return entries_and_exits(shop_events(spark, data_dir))


ENTRY_EXIT_PRODUCTS_SQL = f"""WITH {CATEGORY_SESSIONS_SQL},
placed AS (
    SELECT *, lag(event_ts) OVER in_session IS NULL AS is_entry, lead(event_ts) OVER in_session IS NULL AS is_exit
    FROM session_events WHERE product IS NOT NULL {IN_SESSION_SQL})
SELECT category, product, count(DISTINCT (user_id, session_start_ts)) AS session_count,
       count(*) FILTER (is_entry) AS entry_count, count(*) FILTER (is_exit) AS exit_count,
       count(*) FILTER (is_entry AND is_exit) AS bounce_count
FROM placed GROUP BY ALL"""


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most common three-step action paths per category."""
    return common_paths(shop_events(spark, data_dir))


TOP_SESSION_PATHS_SQL = f"""WITH {CATEGORY_SESSIONS_SQL},
actions AS (
    SELECT * FROM session_events WHERE event_type IS NOT NULL {IN_SESSION_SQL}
    QUALIFY event_type IS DISTINCT FROM lag(event_type) OVER in_session),
paths AS (
    SELECT DISTINCT user_id, category, session_start_ts, event_type AS first_type,
           lead(event_type, 1) OVER in_session AS second_type, lead(event_type, 2) OVER in_session AS third_type
    FROM actions {IN_SESSION_SQL})
SELECT category, first_type, second_type, third_type, count(*) AS session_count,
       rank() OVER (PARTITION BY category ORDER BY count(*) DESC)::INTEGER AS path_rank
FROM paths WHERE third_type IS NOT NULL
GROUP BY category, first_type, second_type, third_type QUALIFY path_rank <= 10"""


def product_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate session time to products so that dwell times sum to each category's total."""
    return dwell_times(shop_events(spark, data_dir))


PRODUCT_DWELL_TIME_SQL = f"""WITH {CATEGORY_SESSIONS_SQL},
dwells AS (SELECT *, coalesce(lead(event_ts) OVER in_session - event_ts, 0) AS dwell
           FROM session_events {IN_SESSION_SQL})
SELECT category, product, count(*) AS event_count, sum(dwell)::BIGINT AS dwell_sec,
       sum(dwell) / nullif(sum(sum(dwell)) OVER (PARTITION BY category), 0) AS dwell_share
FROM dwells GROUP BY category, product"""


def top_products_by_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category by total uninterrupted viewing time."""
    return top_products_by_attention(shop_events(spark, data_dir, PRODUCT_KEYS))


TOP_PRODUCTS_BY_RUNS_SQL = f"""WITH {BROWSING_SQL},
steps AS (SELECT *, coalesce(pause <= 300 AND from_category = category AND from_product = product, false) AS stayed
          FROM browsing),
totals AS (
    SELECT category, product, count(*) FILTER (NOT stayed) AS run_count,
           coalesce(sum(pause) FILTER (stayed), 0)::BIGINT AS total_run_duration_sec
    FROM steps GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY category ORDER BY total_run_duration_sec DESC)::INTEGER AS product_rank
FROM totals QUALIFY product_rank <= 10"""


def sessions_before_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's session count and seconds spent on a product before first adding it to the cart."""
    return attention_before_cart(shop_events(spark, data_dir, PRODUCT_KEYS))


SESSIONS_BEFORE_CART_SQL = f"""WITH {EVENTS_SQL},
until_cart AS (
    SELECT *, min(event_ts) FILTER (event_type = 'cart_add') OVER (PARTITION BY user_id, category, product) AS cart_ts
    FROM kept_products QUALIFY event_ts <= cart_ts),
{sessions_sql("until_cart", "user_id, category, product, cart_ts")}
SELECT user_id, category, product, cart_ts, min(session_start_ts) AS first_seen_ts, count(*) AS session_count,
       sum(duration)::BIGINT AS time_spent_sec
FROM sessions GROUP BY ALL"""


def cart_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute cart additions to products seen in the prior week using first-touch, last-touch and linear models."""
    return attribute_carts(shop_events(spark, data_dir, PRODUCT_KEYS))


CART_ATTRIBUTION_SQL = f"""WITH {PRODUCT_SESSIONS_SQL},
additions AS (
    SELECT user_id, event_ts, count(*) AS copies FROM kept_products WHERE event_type = 'cart_add' GROUP BY ALL),
touches AS (
    SELECT category, product, copies, count(*) OVER (PARTITION BY user_id, event_ts) AS touch_count,
           row_number() OVER (PARTITION BY user_id, event_ts ORDER BY session_start_ts, category, product) AS place
    FROM additions JOIN sessions USING (user_id) WHERE session_start_ts BETWEEN event_ts - 604800 AND event_ts)
SELECT category, product, sum(if(place = 1, copies, 0))::BIGINT AS first_touch_carts,
       sum(if(place = touch_count, copies, 0))::BIGINT AS last_touch_carts, sum(copies / touch_count) AS linear_credit
FROM touches GROUP BY ALL"""
