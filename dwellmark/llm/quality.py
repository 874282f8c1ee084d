"""Filter low-quality documents using two fixed rules and an isolation forest over text statistics.

The forest is trained on the statistics of good documents only, so it needs no examples of each kind
of low-quality text. Labelled rows are used to calibrate the anomaly score threshold.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    broadcast,
    col,
    floor,
    lit,
    struct,
)

from dwellmark.llm.arrays import Ragged, factorize
from dwellmark.llm.isolation_forest import IsolationForest
from dwellmark.llm.joins import BROADCAST_ROWS
from dwellmark.llm.samples import bounded_sample, hash_to_uniform
from dwellmark.llm.texts import map_texts, split_words, make_struct_array, utf8_bytes
from dwellmark.sources.scratch import materialize

# The ASCII characters counted by each character statistic.
_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".!?",
    "n_punctuation": string.punctuation,
}
_OF_WORDS = ("n_words", "word_chars", "n_short_words", "n_top_word", "n_repeat_words")
STATISTICS = (*_OF_WORDS, "n_lines", "n_dup_lines", "dup_line_chars", *_CHARACTERS)

# Forest features as (numerator, denominator, tolerance). Differences within the tolerance are negligible.
_RATIOS = (
    ("word_chars", "n_words", 0.5),
    ("n_short_words", "n_words", 0.05),
    ("n_top_word", "n_words", 0.05),
    ("n_repeat_words", "n_words", 0.1),
    ("dup_line_chars", "word_chars", 0.1),
    ("n_symbols", "n_words", 0.05),
    ("n_capitals", "word_chars", 0.05),
    ("n_digits", "word_chars", 0.1),
    ("n_stops", "n_words", 0.1),
    ("n_punctuation", "word_chars", 0.05),
)
_SHORT_WORD = 3
_SCORE_STEPS = 1000


@dataclass(frozen=True)
class QualityRules:
    """Fixed rule thresholds and isolation forest settings.

    A document fails outright with fewer than ``min_words`` words or over ``max_repeat_percent`` repeated words.

    The forest has ``trees`` trees of ``tree_rows`` rows each, sampled from at most ``sample_rows`` documents
    labelled good. With fewer than ``min_good_rows`` of these, no forest is trained. The threshold is calibrated
    on all labelled rows; rejecting a good row costs ``false_rejection_cost`` times as much as accepting a bad one.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 100
    tree_rows: int = 256
    sample_rows: int = 8192
    min_good_rows: int = 8
    false_rejection_cost: float = 2.0
    seed: int = 0

    def base_failed[Counts: (Column, np.ndarray)](
        self, n_words: Counts, n_repeat_words: Counts
    ) -> Counts:
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality filter that can be applied to any batch or stream of documents."""

    rules: QualityRules
    forest: IsolationForest | None = None
    threshold: float = math.inf

    def score(self, statistics: Column) -> Column:
        """Return the anomaly score from 0 to 1, or 0 if no forest was trained."""
        forest = self.forest
        if forest is None:
            return lit(0.0)

        @arrow_udf("double")
        def anomaly_score(batch: pa.Array) -> pa.Array:
            return pa.array(forest.scores(_compute_ratios(batch)))

        return anomaly_score(statistics)

    def verdict(self, statistics: Column) -> Column:
        """Return a struct of ``base_failed``, ``anomaly_score`` and ``kept``."""
        failed = self.rules.base_failed(statistics.n_words, statistics.n_repeat_words)
        score = self.score(statistics)
        is_kept = ~failed & (score < self.threshold)
        return struct(
            failed.alias("base_failed"),
            score.alias("anomaly_score"),
            is_kept.alias("kept"),
        )

    def keeps(self, text: Column) -> Column:
        """Return the ``kept`` flag of :meth:`verdict`, computing the statistics and score in a single step."""
        return map_texts(text, self._kept, "boolean")

    def _kept(self, texts: pa.Array) -> pa.Array:
        statistics = _compute_text_statistics(texts)
        failed = self.rules.base_failed(
            *(
                statistics.field(name).to_numpy()
                for name in ("n_words", "n_repeat_words")
            )
        )
        scores = (
            0.0
            if self.forest is None
            else self.forest.scores(_compute_ratios(statistics))
        )
        return pa.array(~failed & (scores < self.threshold))


def rule_statistics(text: Column) -> Column:
    """Return a struct of ``STATISTICS`` for a text. Words are split on ASCII whitespace; null text has no words.

    ``word_chars`` counts code points in words, ``n_top_word`` occurrences of the most frequent word, and
    ``n_repeat_words`` words covered by trigrams that occur more than once. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``dup_line_chars`` their code points.
    """
    return map_texts(
        text, _compute_text_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Return one row per document with its id, ``STATISTICS``, ``base_failed``, ``anomaly_score`` and ``kept``.

    ``labels`` marks some ids as good (1) or bad (0). Null labels and null ids are excluded from training, and
    conflicting labels resolve to bad. Without enough good rows, only the fixed rules apply. Null and empty
    texts have no words and fail. Texts are never truncated, and duplicate rows each get the same result.
    A score equal to the threshold is rejected. Other columns are ignored. Empty input gives empty output.
    """
    stats_df = _compute_document_statistics(docs, id_col, text_col)
    verdict = _fit_from_statistics(
        stats_df, labels.select(id_col, label_col), rules
    ).verdict(col("statistics"))
    return stats_df.withColumn("verdict", verdict).select(
        col("id").alias(id_col), "statistics.*", "verdict.*"
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the model that :func:`evaluate_quality` would use.

    Only labelled documents affect the model. With up to ``BROADCAST_ROWS`` labels, a broadcast semi join
    selects them. With more, statistics are computed for all documents, so that the join shuffles statistics
    instead of texts. The model is the same either way.
    """
    if labels.count() <= BROADCAST_ROWS:
        docs = docs.join(broadcast(labels.select(id_col)), id_col, "left_semi")
    return _fit_from_statistics(
        _compute_document_statistics(docs, id_col, text_col),
        labels.select(id_col, label_col),
        rules,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Return the rows the model accepts, with all their columns, without a shuffle."""
    return docs.filter(model.keeps(col(text_col)))


def _compute_document_statistics(
    docs: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    statistics = rule_statistics(col(text_col)).alias("statistics")
    return materialize(
        docs.select(col(id_col).alias("id"), statistics), "rule-statistics"
    )


def _fit_from_statistics(
    stats_df: DataFrame, labels: DataFrame, rules: QualityRules
) -> QualityModel:
    all_good = bool_and(col("label").cast("int") > 0).alias("good")
    resolved_labels = labels.toDF("id", "label").dropna().groupBy("id").agg(all_good)
    failed = rules.base_failed(
        col("statistics.n_words"), col("statistics.n_repeat_words")
    )
    labelled_df = materialize(
        stats_df.filter(~failed).distinct().join(resolved_labels, "id"),
        "labelled-statistics",
    )
    sample = bounded_sample(
        labelled_df.filter("good"),
        rules.sample_rows,
        hash_to_uniform("id", "statistics"),
    ).toArrow()
    if len(sample) < max(rules.min_good_rows, 2):
        return QualityModel(rules)

    # Add jitter so the trees can split on ratios that are constant across good rows, such as a symbol ratio of zero.
    rng = np.random.default_rng(rules.seed)
    features = _compute_ratios(sample["statistics"].combine_chunks())
    jittered = features + rng.uniform(-1, 1, features.shape) * [
        tolerance for *_, tolerance in _RATIOS
    ]
    forest = IsolationForest.grow(jittered, rules.trees, rules.tree_rows, rng)

    score_bin = floor(
        QualityModel(rules, forest).score(col("statistics")) * _SCORE_STEPS
    )
    histogram = np.zeros((2, _SCORE_STEPS + 1))
    for is_good, bin_index, count in (
        labelled_df.select("good", score_bin.alias("step"))
        .groupBy("good", "step")
        .count()
        .collect()
    ):
        histogram[int(is_good), bin_index] = count
    return QualityModel(
        rules,
        forest,
        find_min_cost_threshold(*histogram, rules.false_rejection_cost) / _SCORE_STEPS,
    )


def find_min_cost_threshold(
    bad_counts: np.ndarray, good_counts: np.ndarray, false_rejection_cost: float
) -> int:
    """Return the first score bin to reject so that misclassification cost is minimal. Ties use the middle bin."""
    accepted_bad, accepted_good = (
        np.concatenate([[0], np.cumsum(counts)]) for counts in (bad_counts, good_counts)
    )
    cost = accepted_bad + false_rejection_cost * (accepted_good[-1] - accepted_good)
    best_thresholds = np.flatnonzero(cost == cost.min())
    return int(best_thresholds[len(best_thresholds) // 2])


def _compute_ratios(statistics: pa.StructArray) -> np.ndarray:
    values = {name: statistics.field(name).to_numpy() for name in STATISTICS}
    return np.column_stack(
        [
            values[numerator] / np.maximum(values[denominator], 1)
            for numerator, denominator, _ in _RATIOS
        ]
    )


def _compute_text_statistics(texts: pa.Array) -> pa.Array:
    statistics = (
        _compute_word_statistics(texts)
        | _compute_line_statistics(texts)
        | _compute_character_statistics(texts)
    )
    return make_struct_array(
        **{name: statistics[name].astype(np.int64) for name in STATISTICS}
    )


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    vocabulary, words = split_words(texts)
    codes, row_indices = words.values, words.owners
    lengths = pc.utf8_length(vocabulary).to_numpy()[codes]

    # Assign per-text ids to words, then bigrams, then trigrams, so that n-grams compare exactly.
    word_ids = factorize(row_indices * len(vocabulary) + codes)
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    ngram_ids = word_ids[starts]
    for offset in (1, 2):
        ngram_ids = factorize(ngram_ids * len(vocabulary) + codes[starts + offset])
        is_repeated_ngram = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated_ngram]
        ngram_ids = ngram_ids[is_repeated_ngram]
    in_repeated_trigram = np.zeros(len(codes), bool)
    in_repeated_trigram[starts[:, None] + np.arange(3)] = True

    top_word_counts = np.zeros(words.rows, np.int64)
    np.maximum.at(top_word_counts, row_indices, np.bincount(word_ids)[word_ids])
    return {
        "n_words": words.sizes,
        "word_chars": words.sum_by_row(lengths),
        "n_short_words": words.sum_by_row(lengths <= _SHORT_WORD),
        "n_top_word": top_word_counts,
        "n_repeat_words": words.sum_by_row(in_repeated_trigram),
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    encoded = line_lists.flatten().dictionary_encode()
    lines = Ragged.of_sizes(
        encoded.indices.to_numpy(), line_lists.value_lengths().to_numpy()
    )
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()[
            lines.values
        ]
        > 0
    )
    is_duplicate = is_nonblank.copy()
    is_duplicate[
        np.unique(
            lines.owners * len(encoded.dictionary) + lines.values, return_index=True
        )[1]
    ] = False
    return {
        "n_lines": lines.sum_by_row(is_nonblank),
        "n_dup_lines": lines.sum_by_row(is_duplicate),
        "dup_line_chars": lines.sum_by_row(
            is_duplicate * pc.utf8_length(encoded.dictionary).to_numpy()[lines.values]
        ),
    }


def _compute_character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data = utf8_bytes(texts)
    positions = np.flatnonzero(
        (data.values > ord(" ")) & ((data.values < ord("a")) | (data.values > ord("z")))
    )
    selected = Ragged(data.values[positions], np.searchsorted(positions, data.offsets))
    counts = np.bincount(
        selected.owners * 256 + selected.values, minlength=selected.rows * 256
    ).reshape(-1, 256)
    return {
        name: counts[:, list(characters.encode())].sum(axis=1)
        for name, characters in _CHARACTERS.items()
    }
