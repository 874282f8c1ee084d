"""Product co-occurrence reports over category sessions. No session is excluded because of its size."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    size,
    struct,
)

from dwellmark.columns import GAP_SECONDS
from dwellmark.operators.baskets import BASKET, TileLayout, Tile, count_pairs
from dwellmark.operators.components import connected_components
from dwellmark.operators.order_statistics import TOP_N
from dwellmark.operators.sessions import FIRST
from dwellmark.reports.behaviour import ITEM, session_products
from dwellmark.sources.scratch import materialize


def session_baskets(events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Materialize the distinct products of each session for reuse by the reports below.

    Null products are kept so that sessions without any product can still be counted.
    """
    return materialize(session_products(events, gap).drop(FIRST), "baskets")


def top_partners(
    baskets: DataFrame, top_n: int = TOP_N, layout: TileLayout = TileLayout()
) -> DataFrame:
    """Return each product's ``top_n`` co-occurring products with their lift, ranked by shared sessions, then name."""
    num_candidates = top_n + 1  # The candidates may include the product itself

    def select_top_candidates(tile: Tile) -> np.ndarray:
        mask = np.zeros(tile.shared.shape, dtype=bool)
        np.put_along_axis(
            mask,
            np.argsort(-tile.shared, kind="stable")[:, :num_candidates],
            True,
            axis=1,
        )
        return mask

    rank_window = Window.partitionBy(*ITEM).orderBy(
        desc("shared_sessions"), "other_product"
    )
    expected_shared = (
        col("session_count") / col("category_sessions") * col("other_session_count")
    )
    return (
        count_pairs(
            _non_null_items(baskets),
            ["category"],
            select_top_candidates,
            layout,
            per_family=num_candidates,
            best=num_candidates,
        )
        .withColumn("partner_rank", row_number().over(rank_window))
        .filter(col("partner_rank") <= top_n)
        .join(_count_sessions_by_category(baskets), "category")
        .select(
            *ITEM,
            "other_product",
            "shared_sessions",
            "partner_rank",
            (col("shared_sessions") / expected_shared).alias("lift"),
        )
    )


def comparison_groups(
    baskets: DataFrame,
    min_shared: int = 2,
    one_in: int = 10,
    layout: TileLayout = TileLayout(),
) -> DataFrame:
    """Group products into connected components, each labelled by its smallest product.

    Two products have an edge if they share at least ``min_shared`` sessions and the Jaccard similarity
    of their sessions is at least ``1 / one_in``. A product without edges forms its own group.
    """

    def is_edge(shared_sessions, session_count, other_session_count):
        return (shared_sessions >= min_shared) & (
            shared_sessions * one_in
            >= session_count + other_session_count - shared_sessions
        )

    def select_connecting_edges(tile: Tile) -> np.ndarray:
        # Rows with the same first neighbour are connected through it, so their other edges can be deduplicated.
        adjacency = is_edge(tile.shared, tile.row_sessions, tile.column_sessions)
        row_idx, col_idx = np.nonzero(adjacency)
        first_neighbour = adjacency.argmax(axis=1)[row_idx]
        keep_mask = col_idx == first_neighbour
        keep_mask[
            np.unique(
                first_neighbour * adjacency.shape[1] + col_idx, return_index=True
            )[1]
        ] = True
        adjacency[row_idx, col_idx] = keep_mask
        return adjacency

    items = _non_null_items(baskets)
    edges = (
        count_pairs(items, ["category"], select_connecting_edges, layout, per_family=1)
        .filter(
            is_edge(
                col("shared_sessions"), col("session_count"), col("other_session_count")
            )
        )
        .select(
            struct(*ITEM).alias("source"),
            struct("category", col("other_product").alias("product")).alias("target"),
        )
    )
    non_root_nodes = connected_components(edges).select(
        "node.*", col("root.product").alias("group_label")
    )
    group_sizes = non_root_nodes.groupBy("category", "group_label").agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        items.select(*ITEM)
        .distinct()
        .join(non_root_nodes, list(ITEM), "left")
        .withColumn("group_label", coalesce("group_label", "product"))
        .join(group_sizes, ["category", "group_label"], "left")
        .select(
            *ITEM, "group_label", coalesce("group_size", lit(1)).alias("group_size")
        )
    )


def frequent_sets(
    baskets: DataFrame,
    min_sessions: int = 3,
    one_in: int = 500,
    layout: TileLayout = TileLayout(),
) -> DataFrame:
    """Find product pairs and triples that occur in at least ``min_sessions`` and ``1 / one_in`` of a category's sessions.

    Triples reuse the pair counting: for each anchor product, pairs are counted within the sessions that
    contain it, among the products that sort after it and form a frequent pair with it.
    """

    def find_frequent_pairs(items: DataFrame, group_cols: list[str]) -> DataFrame:
        pairs = count_pairs(
            items,
            [*group_cols, "support"],
            lambda tile: tile.shared >= tile.group["support"],
            layout,
        )
        return pairs.filter(
            (col("shared_sessions") >= col("support"))
            & (col("product") < col("other_product"))
        )

    min_support = greatest(ceil(col("category_sessions") / one_in), lit(min_sessions))
    frequent_products = (
        _non_null_items(baskets)
        .groupBy(*ITEM)
        .count()
        .join(_count_sessions_by_category(baskets), "category")
        .filter(col("count") >= min_support)
        .select(*ITEM, min_support.alias("support"))
    )
    items = materialize(baskets.join(frequent_products, list(ITEM)), "frequent-items")
    pairs = materialize(find_frequent_pairs(items, ["category"]), "frequent-pairs")
    anchored_items = materialize(
        _frequent_partners_by_anchor(items, pairs, layout), "anchored-items"
    )
    triples = find_frequent_pairs(anchored_items, ["category", "anchor"])
    return (
        pairs.select(
            "category",
            "product",
            "other_product",
            lit(None).cast("string"),
            "shared_sessions",
        )
        .union(
            triples.select(
                "category", "anchor", "product", "other_product", "shared_sessions"
            )
        )
        .toDF("category", "product_a", "product_b", "product_c", "session_count")
    )


def _frequent_partners_by_anchor(
    frequent_items: DataFrame, frequent_pairs: DataFrame, layout: TileLayout
) -> DataFrame:
    """Return the frequent pairs in each session as ``anchor`` and ``product``, where ``anchor < product``.

    Narrow baskets enumerate their pairs and keep the frequent ones. Wide baskets join to the frequent pairs
    and keep those with both products in the basket. Neither approach copies the product list per anchor.
    """
    basket_keys = ["category", "support", *BASKET]
    pair_keys = ["category", "anchor", "product"]
    anchor_pairs = frequent_pairs.select("category", "product", "other_product").toDF(
        *pair_keys
    )
    basket_sizes = frequent_items.groupBy(*basket_keys).count()
    wide_baskets = materialize(
        basket_sizes.filter(col("count") > layout.narrow_products), "wide-baskets"
    )
    narrow_candidates = (
        frequent_items.join(wide_baskets, basket_keys, "left_anti")
        .groupBy(*basket_keys)
        .agg(collect_list("product").alias("products"))
        .filter(size("products") >= 3)
        .withColumn("anchor", explode("products"))
        .select(*basket_keys, "anchor", explode("products").alias("product"))
        .filter(col("anchor") < col("product"))
    )
    wide_items = frequent_items.join(wide_baskets, basket_keys, "left_semi")
    wide_candidates = wide_items.withColumnRenamed("product", "anchor").join(
        anchor_pairs, ["category", "anchor"]
    )
    return narrow_candidates.join(anchor_pairs, pair_keys, "left_semi").unionByName(
        wide_candidates.join(wide_items, [*basket_keys, "product"], "left_semi")
    )


def _non_null_items(baskets: DataFrame) -> DataFrame:
    return baskets.filter(col("product").isNotNull())


def _count_sessions_by_category(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("category").agg(
        count_distinct(*BASKET).alias("category_sessions")
    )
