import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dwellmark.llm.arrays import (
    Ragged,
    find_component_roots,
    iter_batch_slices,
    count_intersections,
)
from dwellmark.llm.joins import salted_join
from dwellmark.llm.texts import hash_words, split_words
from tests.llm.corpus import min_component_ids, words_of
from tests.support import configured, collect_sorted_rows

INT_SET_LISTS = st.lists(st.sets(st.integers(0, 40) | st.integers(0, 3)), max_size=40)


def to_ragged(sets) -> Ragged:
    return Ragged.of_lists(
        pa.array([list(values) for values in sets], pa.list_(pa.int64()))
    )


@settings(deadline=None)
@given(INT_SET_LISTS, INT_SET_LISTS)
def test_count_intersections_matches_set_intersection_sizes(left, right):
    assert count_intersections(to_ragged(left), to_ragged(right)).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


def test_count_intersections_handles_many_rare_and_frequent_values():
    membership = np.random.default_rng(1).random((200, 20_000)) < np.repeat(
        [0.05, 0.5], [17_000, 3000]
    )
    sets = Ragged.of_sizes(np.nonzero(membership)[1], membership.sum(axis=1))
    assert (
        count_intersections(sets, sets) == membership.astype(float) @ membership.T
    ).all()


@settings(deadline=None)
@given(
    st.permutations(range(20)),
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))),
)
def test_component_root_is_minimum_node(nodes, edges):
    sources, targets = np.array(edges, int).reshape(-1, 2).T
    assert find_component_roots(
        np.array(nodes), sources, targets
    ).tolist() == min_component_ids(nodes, edges)


def test_batch_slices_respect_limit_unless_single_item_exceeds_it():
    assert list(iter_batch_slices(np.array([2, 3, 9, 5, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@settings(deadline=None)
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0\0abé😀"), min_size=1))
def test_words_split_on_ascii_whitespace_and_have_distinct_hashes(texts):
    vocabulary, codes = split_words(pa.array(texts))
    actual = Ragged(vocabulary.take(codes.values), codes.offsets).to_lists().to_pylist()
    assert actual == [words_of(text) for text in texts]
    assert len(set(hash_words(vocabulary))) == len(vocabulary)


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id", "'mine' AS salt"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(
        skewed_df, lookup_df, ["key"], skewed_df.id, "left"
    ).selectExpr("*", "spark_partition_id() AS task")
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        result = collect_sorted_rows(joined_df, "id", "key", "value", "salt", "task")
    assert sorted(row[0] for row in result) == list(range(30_000))
    assert all(
        (value, salt) == (-key if key < 20_000 else None, "mine")
        for _, key, value, salt, _ in result
    )
    assert np.bincount([row[-1] for row in result]).max() < 10_000
