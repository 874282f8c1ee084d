"""A naive Bayes classifier that estimates the domain proportions of a text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode_outer,
    lit,
    row_number,
    when,
)

from dwellmark.llm.arrays import Ragged, concat_ranges
from dwellmark.llm.samples import OVERSAMPLING_FACTOR, hash_to_uniform
from dwellmark.llm.texts import hash_words, map_texts, split_words, make_struct_array
from dwellmark.sources.scratch import materialize

MAX_DOMAINS = 64

_NUM_FEATURES = 1 << 15
_PASSAGE_WORDS = 32

# Interpolation weight of the background (all-domain) distribution in each domain's word frequencies.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model holding the log-likelihood of every hashed word for each of the ``domains``."""

    domains: tuple[str, ...]
    log_likelihoods: np.ndarray

    def membership(self, text: Column) -> Column:
        """Return a struct with the word count (``words``) and the per-domain ``posteriors``.

        Each 32-word passage is classified independently and the posteriors are averaged, weighted by word count, so
        a text split evenly between two domains scores 0.5 for each. A text with no words gets a uniform distribution.
        """
        return map_texts(text, self._classify, "words long, posteriors array<double>")

    def _classify(self, texts: pa.Array) -> pa.Array:
        words = _hash_word_features(texts)
        num_domains = len(self.domains)
        passage_counts = -(-words.sizes // _PASSAGE_WORDS)
        starts = np.repeat(
            words.offsets[:-1], passage_counts
        ) + _PASSAGE_WORDS * concat_ranges(
            np.zeros_like(passage_counts), passage_counts
        )
        scores = np.zeros((words.rows, num_domains))
        if len(starts) and num_domains:
            log_probs = np.column_stack(
                [
                    np.add.reduceat(row[words.values], starts)
                    for row in self.log_likelihoods
                ]
            )
            odds = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
            weights = np.diff(starts, append=len(words.values)) / odds.sum(axis=1)
            np.add.at(
                scores,
                np.repeat(np.arange(words.rows), passage_counts),
                odds * weights[:, None],
            )
        scores[passage_counts == 0] = 1
        posteriors = Ragged.of_sizes(
            (scores / scores.sum(axis=1, keepdims=True)).ravel(),
            np.full(words.rows, num_domains),
        )
        return make_struct_array(words=words.sizes, posteriors=posteriors.to_lists())


def train_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_domain: int = 1000,
    id_col: str = "doc_id",
    text_col: str = "text",
    domain_col: str = "domain",
) -> DomainClassifier:
    """Train a classifier on the documents in ``labels``, sampling at most ``rows_per_domain`` ids per domain.

    Labels with a null id or domain are ignored, rows are deduplicated, and domains whose documents
    have no words are excluded. Raises ``ValueError`` if there are more than ``MAX_DOMAINS`` domains.
    """
    valid_labels = labels.select(
        col(id_col).alias("id"), col(domain_col).cast("string").alias("domain")
    ).dropna()
    valid_labels = materialize(valid_labels.distinct(), "domain-labels")
    domain_counts = valid_labels.groupBy("domain").count().head(MAX_DOMAINS + 1)
    if len(domain_counts) > MAX_DOMAINS:
        raise ValueError(f"there may be {MAX_DOMAINS} domains at most")
    domain_size = coalesce(
        *(when(col("domain") == domain, count) for domain, count in domain_counts),
        lit(0),
    )
    candidates = valid_labels.filter(
        hash_to_uniform("id") * domain_size < OVERSAMPLING_FACTOR * rows_per_domain
    )
    row_num = row_number().over(
        Window.partitionBy("domain").orderBy(hash_to_uniform("id"))
    )
    sample = (
        candidates.withColumn("turn", row_num)
        .filter(col("turn") <= rows_per_domain)
        .drop("turn")
    )

    examples = docs.select(col(id_col).alias("id"), col(text_col).alias("text")).join(
        broadcast(sample), "id"
    )
    features = map_texts(
        col("text"), lambda texts: _hash_word_features(texts).to_lists(), "array<int>"
    )
    occurrences = examples.distinct().select(
        "domain", explode_outer(features).alias("feature")
    )
    table = occurrences.groupBy("domain", "feature").count().toArrow().drop_null()

    domains, domain_indices = np.unique(table["domain"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(domains), _NUM_FEATURES))
    counts[domain_indices, table["feature"].to_numpy()] = table["count"].to_numpy()
    domain_probs = counts / counts.sum(axis=1, keepdims=True)
    background_probs = (domain_probs.sum(axis=0) + 1 / _NUM_FEATURES) / (
        len(domains) + 1
    )
    return DomainClassifier(
        tuple(domains),
        np.log((1 - _SMOOTHING) * domain_probs + _SMOOTHING * background_probs),
    )


def _hash_word_features(texts: pa.Array) -> Ragged:
    vocabulary, codes = split_words(texts)
    features = hash_words(
        pc.utf8_lower(pc.ascii_trim(vocabulary, "\"'(),.:;!?"))
    ) % np.uint64(_NUM_FEATURES)
    return Ragged(features.astype(np.int32)[codes.values], codes.offsets)
