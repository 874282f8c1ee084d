"""Queries on product relationships: co-occurrence, grouping and navigation."""

from pyspark.sql import DataFrame, SparkSession

from dwellmark.columns import PRODUCT_KEYS
from dwellmark.queries.behaviour import IN_SESSION_SQL
from dwellmark.queries.common import (
    CATEGORY_SESSIONS_SQL,
    EVENTS_SQL,
    sessions_sql,
    shop_events,
)
from dwellmark.reports.affinity import (
    comparison_groups,
    frequent_sets,
    session_baskets,
    top_partners,
)
from dwellmark.reports.navigation import cart_probabilities, product_centrality

# CTEs: `items` (distinct products per session), session counts, and `pairs` (co-occurrences in both directions).
PAIRS_SQL = f"""{CATEGORY_SESSIONS_SQL},
items AS (SELECT DISTINCT user_id, category, session_start_ts, product FROM session_events WHERE product IS NOT NULL),
category_counts AS (SELECT category, count(*) AS category_sessions FROM sessions GROUP BY ALL),
product_counts AS (SELECT category, product, count(*) AS session_count FROM items GROUP BY ALL),
pairs AS (
    SELECT p.*, a.session_count, b.session_count AS other_session_count
    FROM (SELECT category, a.product, b.product AS other_product, count(*) AS shared_sessions
          FROM items a JOIN items b USING (user_id, category, session_start_ts)
          WHERE a.product <> b.product GROUP BY ALL) p
    JOIN product_counts a ON a.category = p.category AND a.product = p.product
    JOIN product_counts b ON b.category = p.category AND b.product = p.other_product)"""


def products_seen_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 co-viewed products for each product, ranked by shared session count."""
    return top_partners(session_baskets(shop_events(spark, data_dir)))


PRODUCTS_SEEN_TOGETHER_SQL = f"""WITH {PAIRS_SQL}
SELECT category, product, other_product, shared_sessions,
       row_number() OVER (PARTITION BY category, product ORDER BY shared_sessions DESC, other_product)::INTEGER
           AS partner_rank,
       shared_sessions * category_sessions / (session_count * other_session_count) AS lift
FROM pairs JOIN category_counts USING (category) QUALIFY partner_rank <= 10"""


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that users compare by finding connected components in the co-occurrence graph."""
    return comparison_groups(session_baskets(shop_events(spark, data_dir)))


PRODUCT_GROUPS_SQL = f"""WITH RECURSIVE {PAIRS_SQL},
links AS (SELECT * FROM pairs
          WHERE shared_sessions >= 2 AND shared_sessions * 10 >= session_count + other_session_count - shared_sessions),
reachable AS (
    SELECT category, product, product AS member FROM product_counts
    UNION
    SELECT r.category, r.product, l.other_product
    FROM reachable r JOIN links l ON l.category = r.category AND l.product = r.member)
SELECT category, product, min(member) AS group_label, count(*) AS group_size FROM reachable GROUP BY ALL"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundle candidates: frequent itemsets of two or three products viewed in the same session."""
    return frequent_sets(session_baskets(shop_events(spark, data_dir)))


FREQUENT_PRODUCT_SETS_SQL = f"""WITH {PAIRS_SQL},
candidates AS (
    SELECT category, product AS product_a, other_product AS product_b, NULL AS product_c,
           shared_sessions AS session_count
    FROM pairs WHERE product < other_product
    UNION ALL
    SELECT category, a.product, b.product, c.product, count(*)
    FROM items a JOIN items b USING (user_id, category, session_start_ts)
    JOIN items c USING (user_id, category, session_start_ts)
    WHERE a.product < b.product AND b.product < c.product GROUP BY ALL)
SELECT candidates.* FROM candidates JOIN category_counts USING (category)
WHERE session_count >= 3 AND session_count * 500 >= category_sessions"""


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the graph of user transitions between products."""
    return product_centrality(shop_events(spark, data_dir, PRODUCT_KEYS))


def cart_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of reaching an add-to-cart event within 10 steps of each product."""
    return cart_probabilities(shop_events(spark, data_dir, PRODUCT_KEYS))


CART_REACH_PROBABILITY_SQL = f"""WITH RECURSIVE {EVENTS_SQL}, {sessions_sql("kept_products")},
placed AS (SELECT *, row_number() OVER in_session AS place, lead(product) OVER in_session AS next_product
           FROM session_events {IN_SESSION_SQL}),
remaining AS (
    SELECT * FROM placed
    QUALIFY place <= coalesce(min(place) FILTER (event_type = 'cart_add')
                                  OVER (PARTITION BY user_id, category, session_start_ts), place)),
chances AS (
    SELECT category, product, count(*) AS event_count, 0::DOUBLE AS cart_probability, 0 AS draws
    FROM remaining GROUP BY category, product
    UNION ALL
    SELECT r.category, r.product, count(*),
           avg(CASE WHEN event_type = 'cart_add' THEN 1 WHEN next_product IS NULL THEN 0 ELSE cart_probability END),
           draws + 1
    FROM remaining r JOIN chances c
      ON c.category = r.category
     AND c.product = CASE WHEN event_type = 'cart_add' THEN r.product ELSE coalesce(next_product, r.product) END
    WHERE draws < 10 GROUP BY r.category, r.product, draws)
SELECT category, product, event_count, cart_probability FROM chances WHERE draws = 10"""
