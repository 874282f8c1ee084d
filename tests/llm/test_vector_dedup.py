import math

import numpy as np
import pyarrow as pa
import pytest

from dwellmark.llm import queries, vector_dedup
from dwellmark.llm.vector_dedup import PivotIndex, find_near_duplicate_vectors
from tests.llm.corpus import (
    min_component_ids,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosine(vectors, cosine, rng):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        orthogonal - (orthogonal * vectors).sum(axis=-1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def table(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def brute_force_duplicate_groups(rows):
    ids = [vec_id for vec_id, _ in rows]
    vectors = normalize(np.array([vector for _, vector in rows], float))
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    component_ids = min_component_ids(ids, np.argwhere(adjacency))
    return [
        (vec_id, int(n_links), component_id, vec_id == component_id)
        for vec_id, n_links, component_id in zip(
            ids, adjacency.sum(axis=1), component_ids
        )
    ]


def measure_recall_at_threshold(index, dimension):
    rng = np.random.default_rng(index.pivots)
    vectors = normalize(rng.standard_normal((600, dimension)))
    is_candidate = [
        bool(set(left[: index.lists]) & set(right[: index.lists]))
        and len(set(left) & set(right)) >= index.min_shared
        for left, right in zip(
            index.signatures(vectors),
            index.signatures(random_vectors_at_cosine(vectors, 0.9, rng)),
        )
    ]
    return np.mean(is_candidate)


@pytest.mark.parametrize(
    ("pivots", "dimension"), [(64, 64), (2048, 64), (2048, 768), (32_768, 64)]
)
def test_recall_at_threshold_stays_high_across_pivot_counts(pivots, dimension):
    assert measure_recall_at_threshold(PivotIndex(pivots), dimension) > 0.95


@pytest.mark.parametrize("rows", [3 * 10**6, 5 * 10**6, 10**8, 10**9, 2 * 10**10])
def test_inverted_lists_stay_bounded_with_high_recall_at_scale(rows):
    index = PivotIndex.for_rows(rows)
    assert rows * index.lists / index.pivots <= 1024 and index.lists < 2 * math.log2(
        rows
    )
    assert measure_recall_at_threshold(index, 64) > 0.95


def test_signatures_match_exhaustive_ranking_of_composite_pivots():
    index = PivotIndex(3 << 15)
    vectors = normalize(np.random.default_rng(3).standard_normal((8, 24)))
    first_table, second_table = index.tables(24)
    pivots = (second_table[:, None].astype(float) + first_table).reshape(
        index.pivots, -1
    )
    assert np.array_equal(
        index.signatures(vectors),
        np.argsort(-vectors @ pivots.T)[:, : index.signature_length],
    )


def test_index_sized_for_billion_rows_counts_each_link_once(spark):
    rng = np.random.default_rng(5)
    vectors = normalize(rng.standard_normal((12, 64)))
    rows = list(
        enumerate(
            np.concatenate(
                [
                    vectors,
                    random_vectors_at_cosine(vectors, 0.98, rng),
                    random_vectors_at_cosine(vectors, 0.85, rng),
                ]
            ).tolist()
        )
    )
    result = find_near_duplicate_vectors(
        table(spark, rows), index=PivotIndex.for_rows(10**9)
    )
    assert_rows(result, brute_force_duplicate_groups(rows))


def test_synthetic_pairs_have_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(1)
    vectors = normalize(rng.standard_normal((1000, 64)))
    neighbors = np.concatenate(
        [
            random_vectors_at_cosine(vectors[:500], 0.9001, rng),
            random_vectors_at_cosine(vectors[500:], 0.8999, rng),
        ]
    )
    rows = list(enumerate(np.concatenate([vectors, 3 * neighbors]).tolist()))
    link_counts = dict(
        collect_sorted_rows(
            find_near_duplicate_vectors(table(spark, rows)), "vec_id", "n_links"
        )
    )
    expected = brute_force_duplicate_groups(rows)
    assert all(link_counts[vec_id] <= n_links for vec_id, n_links, *_ in expected)
    assert (
        sum(link_counts.values())
        >= 0.95 * sum(n_links for _, n_links, *_ in expected)
        > 0
    )


def test_link_counts_are_exact_in_and_around_dense_cluster(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "_BLOCK_VECTORS", 128)
    rng = np.random.default_rng(2)
    centroid = normalize(rng.standard_normal(16))
    cluster, boundary = (
        random_vectors_at_cosine(np.tile(centroid, (count, 1)), cosine, rng)
        for count, cosine in ((150, 0.99), (60, 0.92))
    )
    chain = [
        [math.cos(step * 0.4), math.sin(step * 0.4), *[0] * 14] for step in range(7)
    ]
    vectors = np.concatenate(
        [rng.standard_normal((300, 16)), cluster, [centroid] * 50, boundary, chain]
    )
    rows = list(enumerate(vectors.tolist()))
    exhaustive_index = PivotIndex(pivots=5, signature_length=4, lists=3, min_shared=3)
    assert_rows(
        find_near_duplicate_vectors(table(spark, rows), index=exhaustive_index),
        brute_force_duplicate_groups(rows),
    )


def test_rounding_does_not_change_matches_when_one_dimension_dominates(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((120, 2048)) * rng.uniform(0.002, 0.012, (120, 1))
    vectors[:, 0] = 1
    rows = list(enumerate(vectors.tolist()))
    single_list_index = PivotIndex(pivots=1, signature_length=1, lists=1, min_shared=1)
    assert_rows(
        find_near_duplicate_vectors(table(spark, rows), index=single_list_index),
        brute_force_duplicate_groups(rows),
    )


def test_invalid_vectors_never_match_and_cosine_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0, 0],
        [math.nan, 1, 1, 1],
        [math.inf, 1, 1, 1],
    ]
    rows = list(enumerate(invalid_vectors * 2, 100))
    rows += [(1, [1, 0, 0, 0]), (2, [9, 3, 3, 1]), (3, [1, 0, 0])]
    rows += [(4, [0, 1e300]), (4, [0, 1e300]), (None, [0, 1e-300])]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (3, *range(100, 112))]
    expected += [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (4, 2, 4, True),
        (4, 2, 4, True),
        (None, 2, 4, False),
    ]
    assert_rows(
        find_near_duplicate_vectors(with_conflicting_columns(table(spark, rows))),
        expected,
    )


def test_query_matches_brute_force(spark, small_dir):
    result = queries.find_near_duplicate_embeddings(spark, small_dir)
    assert (
        result.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert_rows(
        result,
        brute_force_duplicate_groups(
            read_stored_rows(small_dir, "embeddings", "vec_id", "embedding")
        ),
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_near_duplicate_vectors(table(spark, []))) == []
