import random

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, format_string, lit, spark_partition_id

from dwellmark.operators import baskets as basket_counts
from dwellmark.operators.baskets import TileLayout, count_pairs
from dwellmark.operators.components import connected_components
from dwellmark.operators.pagerank import run_iterations, pagerank
from dwellmark.queries import products
from dwellmark.queries.behaviour import BROWSING_SQL
from dwellmark.queries.common import shop_events
from dwellmark.reports.affinity import (
    comparison_groups,
    frequent_sets,
    session_baskets,
    top_partners,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    configured,
    get_final_plan,
    collect_sorted_rows,
    fetch_sql_rows,
)


@pytest.fixture(scope="module")
def baskets(spark, awkward_dir):
    return session_baskets(shop_events(spark, awkward_dir))


def make_full_catalogue_baskets(spark, sessions, size):
    return spark.range(sessions * size).select(
        lit("guest").alias("user_id"),
        lit("tea").alias("category"),
        floor(col("id") / size).alias("session_start_ts"),
        format_string("item %05d", col("id") % size).alias("product"),
    )


@pytest.mark.parametrize(
    "layout",
    [
        TileLayout(narrow_products=3, block_products=8),
        TileLayout(narrow_products=2, block_products=20, shard_items=25),
    ],
    ids=["many tiles", "many shards"],
)
@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (top_partners, products.PRODUCTS_SEEN_TOGETHER_SQL),
        (comparison_groups, products.PRODUCT_GROUPS_SQL),
        (frequent_sets, products.FREQUENT_PRODUCT_SETS_SQL),
    ],
    ids=["partners", "groups", "sets"],
)
def test_results_are_independent_of_tile_layout(
    baskets, awkward_dir, report, sql, layout
):
    assert_matches_sql(report(baskets, layout=layout), awkward_dir, sql)


@pytest.mark.parametrize(
    "layout",
    [TileLayout(), TileLayout(shard_items=1)],
    ids=["one shard", "many shards"],
)
def test_full_catalogue_session_is_not_exploded_into_pairs(spark, layout):
    items = make_full_catalogue_baskets(spark, sessions=1, size=3000)
    assert (
        count_pairs(items, ["category"], lambda tile: tile.shared >= 2, layout).count()
        == 0
    )

    partner_counts = (
        top_partners(items, top_n=2, layout=layout).groupBy("other_product").count()
    )
    assert_rows(
        partner_counts, [("item 00000", 2999), ("item 00001", 2999), ("item 00002", 2)]
    )


def test_pair_count_of_large_session_scales_linearly_with_catalogue_size(spark):
    items = make_full_catalogue_baskets(spark, sessions=1, size=90_000)
    assert (
        count_pairs(
            items, ["category"], lambda tile: tile.shared > 0, per_family=3
        ).count()
        == 3 * 90_000 - 3
    )


def test_tiles_are_pruned_when_wide_baskets_exceed_batch_size(spark, monkeypatch):
    monkeypatch.setattr(basket_counts, "_BASKETS_AT_ONCE", 16)
    incidence = np.random.default_rng(3).random((200, 40)) < 0.6
    rows = [
        ("guest", "tea", int(basket), f"{product:02}")
        for basket, product in np.argwhere(incidence)
    ]
    items = spark.createDataFrame(
        rows, "user_id string, category string, session_start_ts long, product string"
    )
    layout = TileLayout(narrow_products=2, shard_items=1000)
    pairs = count_pairs(items, ["category"], lambda tile: tile.shared >= 85, layout)
    cooccurrence = incidence.T.astype(int) @ incidence
    expected = [
        (f"{i:02}", f"{j:02}", int(cooccurrence[i, j]))
        for i, j in np.argwhere(cooccurrence >= 85)
    ]
    assert_rows(
        pairs,
        [row for row in expected if row[0] != row[1]],
        "product",
        "other_product",
        "shared_sessions",
    )


def test_fully_connected_catalogue_forms_one_group(spark):
    groups = comparison_groups(
        make_full_catalogue_baskets(spark, sessions=2, size=2500)
    )
    assert_rows(
        groups.groupBy("group_label", "group_size").count(),
        [("item 00000", 2500, 2500)],
    )


def test_pair_counts_sum_across_identical_wide_baskets(spark):
    items = make_full_catalogue_baskets(spark, sessions=9000, size=3)
    pairs = count_pairs(
        items, ["category"], lambda tile: tile.shared > 0, TileLayout(narrow_products=2)
    )
    assert_rows(pairs, [(9000,)] * 6, "shared_sessions")


def test_connected_components_handles_long_chains_in_any_order(spark):
    shuffled = random.Random(1).sample(range(1000, 1300), 300)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled, shuffled[1:]),
        (5000, 5000),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    assert_rows(
        components,
        [(node, 0) for node in range(1, 201)]
        + [(node, 1000) for node in range(1001, 1300)],
    )


def solve_exact_pagerank(weights: np.ndarray, damping: float = 0.85) -> np.ndarray:
    """Compute exact PageRank by solving the linear system for the stationary distribution."""
    num_nodes = len(weights)
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    return np.linalg.solve(
        np.eye(num_nodes) - damping * transitions.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )


def collect_scores_by_node(scores) -> list[float]:
    return [score for _, score in sorted(collect_sorted_rows(scores, "node", "score"))]


def test_pagerank_handles_cycle_with_dangling_and_isolated_nodes(spark):
    edges = [(0, 1, 3), (0, 3, 1), (1, 2, 1), (2, 1, 5)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    graph = spark.createDataFrame(edges, "source long, target long, weight long")
    scores = pagerank(spark.range(5).selectExpr("id AS node"), graph, damping=0.9)
    assert collect_scores_by_node(scores) == pytest.approx(
        solve_exact_pagerank(weights, 0.9), abs=1e-9
    )


def test_pagerank_converges_within_tolerance_on_dense_graph(spark):
    rng = np.random.default_rng(5)
    weights = rng.integers(1, 4, (60, 60)) * (rng.random((60, 60)) < 0.4)
    weights[:5] = 0
    edges = [
        (int(source), int(target), int(weights[source, target]))
        for source, target in np.argwhere(weights)
    ]
    graph = spark.createDataFrame(edges, "source long, target long, weight long")
    scores = pagerank(spark.range(60).selectExpr("id AS node"), graph)
    assert collect_scores_by_node(scores) == pytest.approx(
        solve_exact_pagerank(weights), abs=1e-10
    )


def test_pagerank_keeps_graph_distributed_across_partitions(spark):
    state = spark.range(800).selectExpr("id", "1d AS score")
    edges = spark.range(1600).selectExpr(
        "id % 800 AS source", "(id + id div 800) % 800 AS target", "0.4d AS share"
    )
    scores = run_iterations(state, edges).withColumn("task", spark_partition_id())
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        plan = get_final_plan(scores)
        partition_ids = [row.task for row in scores.collect()]
    assert not any(
        operator in plan
        for operator in ("Pandas", "Arrow", "SinglePartition", "Broadcast")
    )
    assert plan.count("ReusedExchange") >= 8 and np.bincount(partition_ids).max() < 200


def test_pagerank_raises_on_non_convergence(spark):
    graph = spark.createDataFrame(
        [(0, 1, float("nan")), (1, 0, 1.0)], "source long, target long, weight double"
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        pagerank(
            spark.range(2).selectExpr("id AS node"), graph, damping=0.1, tolerance=0.01
        )


def test_product_pagerank_matches_exact_solution_for_user_transitions(spark, small_dir):
    steps = fetch_sql_rows(
        small_dir,
        f"WITH {BROWSING_SQL} SELECT category, product, from_category, from_product, pause FROM browsing",
    )
    node_ids = {
        item: node_id for node_id, item in enumerate({step[:2] for step in steps})
    }
    weights = np.zeros((len(node_ids), len(node_ids)))
    for *items, gap in steps:
        if gap is not None and gap <= 300 and items[:2] != items[2:]:
            weights[node_ids[tuple(items[2:])], node_ids[tuple(items[:2])]] += 1

    rows = sorted(
        collect_sorted_rows(products.product_pagerank(spark, small_dir)),
        key=lambda row: node_ids[row[:2]],
    )
    assert [row[2] for row in rows] == list(weights.sum(axis=0))
    assert np.abs([row[3] for row in rows] - solve_exact_pagerank(weights)).sum() < 2e-9


def test_pagerank_returns_no_rows_for_empty_input(spark, empty_dir):
    assert collect_sorted_rows(products.product_pagerank(spark, empty_dir)) == []
