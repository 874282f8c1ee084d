import random
from collections import Counter

import numpy as np
import pytest

from dwellmark.llm import quality, queries
from dwellmark.llm.isolation_forest import IsolationForest
from dwellmark.llm.quality import (
    find_min_cost_threshold,
    drop_low_quality,
    fit_quality_model,
    evaluate_quality,
)
from dwellmark.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows, collect_sorted_rows

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * repeated > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_query_matches_reference_metrics(spark, small_dir):
    result = queries.report_document_quality(spark, small_dir)
    assert result.dtypes[:8] == list(
        zip((*BASE_COLUMNS, "kept"), ["bigint"] * 6 + ["boolean"] * 2)
    )
    expected = [
        reference_quality_metrics(*row)
        for row in read_stored_rows(small_dir, "documents", "doc_id", "text")
    ]
    assert_rows(result, expected, *BASE_COLUMNS)
    assert result.filter("base_failed AND kept").count() == 0


def test_only_base_rules_apply_to_edge_cases_without_labels(spark):
    rng = random.Random(0)
    unique_words = [f"w{i}" for i in range(50)]
    rows = [(i, "".join(rng.choices("ab#é \n\r", k=i))) for i in range(300)]
    rows += [
        (300, " ".join(unique_words)),
        (301, " ".join(unique_words[1:])),
        (302, " ".join(unique_words[:45] + unique_words[:15])),
    ]
    rows += make_edge_case_rows()
    result = evaluate_quality(
        with_conflicting_columns(documents(spark, rows)), make_labels_df(spark, [])
    )
    expected = [
        (*metrics, not metrics[-1])
        for metrics in (reference_quality_metrics(*row) for row in rows)
    ]
    assert_rows(result, expected, *BASE_COLUMNS, "kept")


def test_held_out_labels_are_predicted(spark, medium_dir):
    labels = dict(read_stored_rows(medium_dir, "labels", "doc_id", "quality"))
    train_labels = dict(list(labels.items())[::2])
    predictions_df = evaluate_quality(
        read_table(spark, medium_dir, "documents"),
        make_labels_df(spark, list(train_labels.items())),
    )
    confusion = Counter(
        (labels[doc_id], kept)
        for doc_id, kept in collect_sorted_rows(
            predictions_df.filter("NOT base_failed"), "doc_id", "kept"
        )
        if doc_id in labels and doc_id not in train_labels
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] == 0 < confusion[0, False]
    )


def test_drops_low_quality_patterns_unseen_in_training(spark):
    # Synthetic low-quality text: symbols after every word (labelled) and uppercase with "!!!" (unlabelled).
    good_rows = [(i, prose(i, 60 + i)) for i in range(120)]
    symbol_rows = [(200 + i, prose(i).replace(" ", "### ")) for i in range(5)]
    uppercase_rows = [(300, prose(0).upper().replace(" ", "!!! "))]
    labels = [(doc_id, 1) for doc_id, _ in good_rows[:80]] + [
        (doc_id, 0) for doc_id, _ in symbol_rows
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*good_rows, good_rows[0], *symbol_rows, *uppercase_rows, (None, None)],
        )
    )
    model = fit_quality_model(
        docs_df,
        make_labels_df(
            spark, [*labels, *labels, (200, 1), (None, 1), (5, None), (999, 0)]
        ),
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df, [*good_rows, good_rows[0]], "doc_id", "text")


def test_model_is_identical_with_and_without_label_broadcast(
    spark, medium_dir, monkeypatch
):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    broadcast_model = fit_quality_model(docs_df, labels_df)
    monkeypatch.setattr(quality, "BROADCAST_ROWS", 0)
    shuffle_model = fit_quality_model(docs_df, labels_df)
    features = np.random.default_rng(0).random((50, 10))
    assert broadcast_model.threshold == shuffle_model.threshold < 1
    assert (
        broadcast_model.forest.scores(features).tolist()
        == shuffle_model.forest.scores(features).tolist()
    )


def test_anomaly_score_increases_with_distance_from_training_data():
    rng = np.random.default_rng(0)
    forest = IsolationForest.grow(
        rng.standard_normal((1000, 3)), trees=50, tree_rows=128, random=rng
    )
    scores = forest.scores(np.outer([0, 1.5, 3, 10, 1000], np.ones(3)))
    assert (np.diff(scores) > 0).all() and scores[0] < 0.45 and scores[-1] > 0.9


@pytest.mark.parametrize(
    ("bad", "good", "cost", "threshold"),
    [
        ([0, 0, 0, 0, 0, 4], [5, 0, 0, 0, 0, 0], 1, 3),
        ([0, 3, 0], [9, 0, 2], 1, 1),
        ([0, 3, 0], [9, 0, 2], 2, 3),
    ],
    ids=["middle of the gap", "good rows are cheap", "good rows are dear"],
)
def test_threshold_minimizes_misclassification_cost(bad, good, cost, threshold):
    assert find_min_cost_threshold(np.array(bad), np.array(good), cost) == threshold


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            evaluate_quality(documents(spark, []), make_labels_df(spark, [(1, 1)]))
        )
        == []
    )
