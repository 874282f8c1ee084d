"""Resample a corpus to match target domain weights, using soft domain assignments.

A document with ``n`` tokens, posterior ``p`` for a domain and sampling rate ``r`` contributes an expected
``r * n * p`` tokens to that domain. The rates are fitted by least squares so that these contributions sum
to the targets. Each step of the projected gradient descent runs one aggregation over all documents.
"""

import math
import warnings
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    array_repeat,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
)

from dwellmark.llm.domains import DomainClassifier
from dwellmark.llm.joins import get_unused_column_name
from dwellmark.llm.samples import hash_to_uniform
from dwellmark.sources.scratch import materialize

# Maximum step size, as a multiple of the step size that is guaranteed to reduce the loss.
_MAX_STEP_SIZE = 1e4


@dataclass(frozen=True)
class MixTargets:
    """Target domain ``weights``, which do not need to be normalized.

    The listed domains share ``budget`` tokens, which defaults to their current total. Unlisted domains keep
    their token counts, and domains missing from the corpus are ignored. Rates are non-negative, and unbounded
    unless ``max_rate`` is set. Fitting stops when the largest error or the largest change in the domain totals is
    within ``tolerance`` times the corpus token count, or after ``max_steps``. A warning is issued for each domain
    whose final error exceeds ten times that threshold.
    """

    weights: Mapping[str, float]
    budget: float | None = None
    max_rate: float = math.inf
    tolerance: float = 1e-4
    max_steps: int = 60

    def __post_init__(self):
        values = (*self.weights.values(), self.budget or 0)
        if not all(math.isfinite(value) and value >= 0 for value in values):
            raise ValueError("weights and budget must be finite and not negative")
        if not self.max_rate >= 0:
            raise ValueError("max_rate must be a number that is not negative")

    def totals(
        self, domains: tuple[str, ...], available_tokens: np.ndarray
    ) -> np.ndarray:
        """Return target token counts by domain. Domains with a token share up to ``tolerance`` count as missing."""
        is_present = available_tokens > self.tolerance * available_tokens.sum()
        is_targeted = is_present & np.array(
            [domain in self.weights for domain in domains], bool
        )
        weights = is_targeted * np.array(
            [self.weights.get(domain, 0.0) for domain in domains]
        )
        budget = (
            available_tokens[is_targeted].sum() if self.budget is None else self.budget
        )
        return np.where(
            is_targeted, budget * weights / (weights.sum() or 1), available_tokens
        )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the available (``supply``), ``target`` and ``expected`` token counts per domain.

    ``expected`` differs from ``target`` when the targets are infeasible. Each gradient step updates a document's
    rate by the dot product of its posteriors and a vector shared by all documents. ``steps`` therefore determines
    every rate, which avoids rewriting a rate table at each step and joining it back to the documents.
    """

    classifier: DomainClassifier
    steps: tuple[tuple[float, ...], ...]
    max_rate: float
    supply: dict[str, float]
    target: dict[str, float]
    expected: dict[str, float]

    def rate(self, posteriors: Column) -> Column:
        return _sampling_rate(posteriors, self.steps, self.max_rate)


def compute_sampling_rates(
    docs_df: DataFrame,
    classifier: DomainClassifier,
    targets: MixTargets,
    tokens: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_tokens``, most likely ``domain``, ``posteriors``, ``rate`` and ``copies``.

    ``tokens`` is the token count of a row and defaults to its word count. Posteriors follow the order of the
    classifier's domains, and ties go to the first domain. ``copies`` is the rate after unbiased stochastic
    rounding, based on a hash of the id, text and seed.

    Texts are never truncated. Null or empty texts have zero words, and null token counts are treated as 0. These
    rows get a rate but do not affect the fit. Duplicate rows are counted separately and sampled identically. If the
    classifier has no domains, every rate is 1. Other columns are ignored. Empty input produces an empty DataFrame.
    """
    posteriors_df = _compute_domain_posteriors(
        docs_df,
        classifier,
        tokens,
        text_col,
        col(id_col).alias("id"),
        _sampling_draw(id_col, text_col, seed),
    )
    rates_df = posteriors_df.withColumn(
        "rate",
        _fit_sampling_rates(posteriors_df, classifier, targets).rate(col("posteriors")),
    )
    top_domain_index = (
        array_position("posteriors", array_max("posteriors")).cast("int") - 1
    )
    return rates_df.select(
        col("id").alias(id_col),
        "n_tokens",
        get(
            lit(list(classifier.domains)).cast("array<string>"), top_domain_index
        ).alias("domain"),
        "posteriors",
        "rate",
        _copy_count(col("rate"), col("draw")).alias("copies"),
    )


def fit_mixture(
    docs_df: DataFrame,
    classifier: DomainClassifier,
    targets: MixTargets,
    tokens: Column | None = None,
    text_col: str = "text",
) -> Mixture:
    """Fit and return the mixture that :func:`compute_sampling_rates` would use."""
    return _fit_sampling_rates(
        _compute_domain_posteriors(docs_df, classifier, tokens, text_col),
        classifier,
        targets,
    )


def resample(
    docs_df: DataFrame,
    mixture: Mixture,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replicate each row by its :func:`compute_sampling_rates` copy count, keeping all columns, without a shuffle."""
    temp_col = get_unused_column_name(docs_df, "copy")
    rate = mixture.rate(col(temp_col).posteriors)
    copies = explode(
        array_repeat(lit(0), _copy_count(rate, _sampling_draw(id_col, text_col, seed)))
    )
    return (
        docs_df.withColumn(temp_col, mixture.classifier.membership(col(text_col)))
        .withColumn(temp_col, copies)
        .drop(temp_col)
    )


def _compute_domain_posteriors(
    docs_df: DataFrame,
    classifier: DomainClassifier,
    tokens: Column | None,
    text_col: str,
    *extra_cols: Column,
) -> DataFrame:
    membership_col = get_unused_column_name(docs_df, "membership")
    token_count = (
        col(membership_col).words
        if tokens is None
        else greatest(tokens.cast("long"), lit(0))
    )
    classified_df = docs_df.withColumn(
        membership_col, classifier.membership(col(text_col))
    )
    return materialize(
        classified_df.select(
            *extra_cols, token_count.alias("n_tokens"), f"{membership_col}.posteriors"
        ),
        "memberships",
    )


def _fit_sampling_rates(
    posteriors_df: DataFrame, classifier: DomainClassifier, targets: MixTargets
) -> Mixture:
    """Fit rates by projected gradient descent, starting at 1 to keep them as uniform as the targets allow.

    Each domain's squared error is divided by its available tokens, and rates are weighted by token count. With this
    scaling, a step size of 1 always reduces the loss. Larger step sizes come from the Barzilai-Borwein method and
    are rejected if they increase the loss.
    """

    def compute_domain_totals(rate: Column) -> np.ndarray:
        weighted_df = posteriors_df.select(
            (rate * col("n_tokens")).alias("drawn"), "posteriors"
        )
        sum_exprs = (
            F.sum(col("drawn") * col("posteriors")[index])
            for index in range(len(classifier.domains))
        )
        return np.array([total or 0.0 for total in weighted_df.agg(*sum_exprs).first()])

    def compute_loss(totals: np.ndarray) -> float:
        return float(((totals - target) ** 2 * scale).sum())

    available_tokens = (
        compute_domain_totals(lit(1.0)) if classifier.domains else np.zeros(0)
    )
    target = targets.totals(classifier.domains, available_tokens)
    abs_tolerance = targets.tolerance * available_tokens.sum()
    scale = np.divide(
        1,
        available_tokens,
        out=np.zeros_like(available_tokens),
        where=available_tokens > abs_tolerance,
    )
    steps, expected, step_size = (), available_tokens * min(1, targets.max_rate), 1.0
    for _ in range(targets.max_steps):
        if np.abs(target - expected).max(initial=0) <= abs_tolerance:
            break
        step = step_size * (target - expected) * scale
        candidate_steps = (*steps, tuple(step.tolist()))
        candidate_totals = compute_domain_totals(
            _sampling_rate(col("posteriors"), candidate_steps, targets.max_rate)
        )
        if step_size > 1 and compute_loss(candidate_totals) > compute_loss(expected):
            step_size = max(step_size / 4, 1.0)
            continue
        delta, steps, expected = (
            candidate_totals - expected,
            candidate_steps,
            candidate_totals,
        )
        if np.abs(delta).max() <= abs_tolerance:
            break
        step_size = float(np.clip(step @ delta / (delta**2 @ scale), 1, _MAX_STEP_SIZE))
    for domain, target_tokens, expected_tokens in zip(
        classifier.domains, target, expected
    ):
        if abs(target_tokens - expected_tokens) > 10 * abs_tolerance:
            warnings.warn(
                f"the mixture gives {domain} {expected_tokens:.0f} tokens instead of {target_tokens:.0f}",
                stacklevel=3,
            )
    totals_by_domain = (
        dict(zip(classifier.domains, totals.tolist()))
        for totals in (available_tokens, target, expected)
    )
    return Mixture(classifier, steps, targets.max_rate, *totals_by_domain)


def _sampling_rate(
    posteriors: Column, steps: tuple[tuple[float, ...], ...], max_rate: float
) -> Column:
    """Compute a document's rate by replaying the gradient steps, clipping to ``[0, max_rate]`` after each one."""

    def apply_step(rate: Column, step: Column) -> Column:
        updated_rate = sum(
            (posteriors[index] * step[index] for index in range(len(steps[0]))), rate
        )
        return least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))

    initial_rate = lit(min(1.0, float(max_rate)))
    return (
        aggregate(lit([list(step) for step in steps]), initial_rate, apply_step)
        if steps
        else initial_rate
    )


def _sampling_draw(id_col: str, text_col: str, seed: int) -> Column:
    return hash_to_uniform(lit(seed), id_col, text_col).alias("draw")


def _copy_count(rate: Column, draw: Column) -> Column:
    return (floor(rate) + (draw < rate % 1).cast("int")).cast("int")
