import itertools
import random
import string

import numpy as np
import pyarrow as pa
import pytest

from dwellmark.llm import joins, queries, text_dedup, tiles
from dwellmark.llm.arrays import Ragged
from dwellmark.llm.sketches import Sketcher, compute_similarity_sketches
from dwellmark.llm.text_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    documents,
    min_component_ids,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows, collect_sorted_rows

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = words_of((text or "").translate(LOWER_CASE))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicate_groups(rows, width):
    ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text, width) for _, text in rows]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 180 * len(a & b) >= 80 * (len(a) + len(b))
    ]
    return [
        (doc_id, len(shingle_set), component_id, doc_id == component_id)
        for doc_id, shingle_set, component_id in zip(
            ids, shingle_sets, min_component_ids(ids, edges)
        )
    ]


def apply_random_edits(text: str, num_edits: int, seed) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_numbered_text(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_set_sizes_match_reference(width):
    texts = [
        "",
        " ",
        "a",
        "A b",
        "a b a b a b",
        "É é",
        "a\xa0b c",
        prose(1),
        "b a " * 50,
    ]
    sizes = Sketcher(width).shingle_sets(pa.array(texts)).sizes
    assert sizes.tolist() == [len(shingles(text, width)) for text in texts]


@pytest.mark.parametrize("size", [1, 2, 9, 90, 9000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    shift = size // 9
    elements = np.random.default_rng(size).integers(0, 2**63, (50, 2 * size))
    sketches = [
        compute_similarity_sketches(
            Ragged.of_sizes(
                elements[:, start : start + size].ravel(), np.full(50, size)
            ),
            512,
        )
        for start in (0, shift)
    ]
    assert (sketches[0] >> np.uint64(48)).max() < 2 * 512
    estimates = (sketches[0] == sketches[1]).mean(axis=1)
    jaccard = (size - shift) / (size + shift)
    assert abs(estimates.mean() - jaccard) < 0.01 and estimates.std() <= 1.3 * np.sqrt(
        0.8 * 0.2 / 512
    )


def test_pairs_at_threshold_share_lsh_bucket_and_unrelated_texts_do_not():
    texts = [
        make_numbered_text(100 * pair + start, 100 * pair + start + 45)
        for pair in range(1000)
        for start in (0, 5)
    ]
    buckets = np.array(
        Sketcher(1).describe(pa.array(texts)).field("buckets").to_pylist()
    )
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()
    assert len(np.unique(buckets[::2])) == buckets[::2].size


def test_query_matches_brute_force(spark, small_dir):
    result = queries.find_near_duplicate_documents(spark, small_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert_rows(
        result,
        brute_force_duplicate_groups(
            read_stored_rows(small_dir, "documents", "doc_id", "text"), 2
        ),
    )


def test_matches_brute_force_for_skewed_buckets_chains_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(text_dedup, "_BLOCK_MEMBERS", 16)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(tiles, "BROADCAST_ROWS", 0)
    template = make_numbered_text(0, 200)
    borderline = [
        apply_random_edits(template, 8 + seed % 9, seed) for seed in range(150)
    ]
    variants = [apply_random_edits(text, 3, text) for text in borderline[::5]]
    chain = [make_numbered_text(1000 + 8 * step, 1100 + 8 * step) for step in range(12)]
    threshold_cases = [
        make_numbered_text(2000, 2046),
        make_numbered_text(2005, 2051),
        make_numbered_text(3000, 3045),
        make_numbered_text(3005, 3050),
    ]
    suffixed = [
        f"{template} {make_numbered_text(100 * length, 101 * length)}"
        for length in range(40, 70)
    ]
    suffixed += [
        f"{make_numbered_text(9000, 9200)} {make_numbered_text(1000 * length, 1001 * length)}"
        for length in range(15, 45)
    ]
    texts = [
        *[template] * 200,
        *suffixed,
        *borderline,
        *variants,
        *chain,
        *threshold_cases,
        "ONE",
        "",
        prose("no id"),
    ]
    rows = [
        *zip(random.Random(0).sample(range(1000, 2000), len(texts)), texts),
        *make_edge_case_rows(),
    ]
    result = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), sketcher=Sketcher(2)
    )
    assert_rows(result, brute_force_duplicate_groups(rows, 2))


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    original_link_members = tiles.link_members

    def link_members_spy(members, load, settled, compare):
        def compare_spy(left, right):
            comparison_count.add(len(left) * len(right))
            return compare(left, right)

        return original_link_members(members, load, settled, compare_spy)

    monkeypatch.setattr(text_dedup, "link_members", link_members_spy)
    monkeypatch.setattr(text_dedup, "_BLOCK_MEMBERS", 64)
    pages = [
        f"{make_numbered_text(0, 100)} {make_numbered_text(100 * page, 100 * page + 16)}"
        for page in range(1, 3000)
    ]
    result = find_near_duplicates(
        documents(spark, enumerate([*pages, f"{pages[7]} more"])), sketcher=Sketcher(2)
    )
    assert_rows(result.filter("NOT kept"), [(len(pages), 7)], "doc_id", "component_id")
    assert 0 < comparison_count.value < text_dedup._BLOCK_MEMBERS * len(pages)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose("first", 300)
    other_text = prose("second", 300)
    rows = [
        (7, text),
        (3, apply_random_edits(text, 2, 1)),
        (None, text),
        (5, other_text),
        (5, other_text),
        (8, None),
        (9, None),
    ]
    rows += [(None, prose("no id"))] * 2 + [(11, apply_random_edits(text, 30, 2))]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df,
        [(doc_id, "mine") for doc_id in (3, 5, 8, 9, None, 11)],
        "doc_id",
        "identity",
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_near_duplicates(documents(spark, []))) == []
