from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dwellmark.llm import queries
from dwellmark.llm.domains import train_domain_classifier
from dwellmark.llm.mixing import (
    MixTargets,
    fit_mixture,
    compute_sampling_rates,
    resample,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_rows, collect_sorted_rows


def make_mixed_language_text(seed, german_passages: int) -> str:
    """Generate eight passages: the first ``german_passages`` in German and the rest in English."""
    return f"{prose(seed, 32 * german_passages, 'de')} {prose(seed, 32 * (8 - german_passages), 'en')}"


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (doc_id, prose(doc_id, 400, lang), lang)
        for doc_id, lang in enumerate(["en", "de"] * 10)
    ]
    docs = documents(
        spark, [*rows, rows[0], (None, "x", "fr"), (50, None, "es"), (51, "x", None)]
    )
    return train_domain_classifier(docs, docs, rows_per_domain=8, domain_col="lang")


@pytest.fixture(scope="module")
def blends(spark):
    return documents(
        spark,
        [
            (doc_id, make_mixed_language_text(doc_id, 1 + doc_id % 6))
            for doc_id in range(300)
        ],
    )


def test_query_meets_target_weights_and_classifies_unlabelled_documents(
    spark, medium_dir
):
    result = queries.compute_language_mix(spark, medium_dir).toArrow().to_pandas()
    tokens = np.stack(result.posteriors) * result.n_tokens.to_numpy()[:, None]
    target_weights = [
        weight for _, weight in sorted(queries.LANGUAGE_MIX.weights.items())
    ]
    assert result.rate @ tokens / tokens.sum() == pytest.approx(
        target_weights, abs=1e-3
    )
    assert result.copies @ tokens / tokens.sum() == pytest.approx(
        target_weights, abs=0.04
    )

    languages = dict(read_stored_rows(medium_dir, "documents", "doc_id", "lang"))
    unlabelled = result[
        ~result.doc_id.isin(
            [doc_id for (doc_id,) in read_stored_rows(medium_dir, "labels", "doc_id")]
        )
    ]
    assert (
        len(result) == len(languages)
        and (unlabelled.domain == unlabelled.doc_id.map(languages)).mean() > 0.9
    )


def test_mixed_language_rates_meet_targets_and_are_non_negative(classifier, blends):
    result = (
        compute_sampling_rates(blends, classifier, MixTargets({"de": 13, "en": 7}))
        .toArrow()
        .to_pandas()
    )
    german_share = np.stack(result.posteriors)[:, 0]
    assert classifier.domains == ("de", "en") and german_share == pytest.approx(
        (1 + result.doc_id % 6) / 8, abs=0.01
    )
    assert (
        result.rate @ german_share,
        result.rate @ (1 - german_share),
    ) == pytest.approx((0.65 * 300, 0.35 * 300), rel=2e-3)
    assert (
        result.rate.min() == 0
        and result.groupby(result.doc_id % 6).rate.mean().is_monotonic_increasing
    )


def test_infeasible_targets_converge_to_least_squares_optimum(classifier, blends):
    mixture = fit_mixture(
        blends, classifier, MixTargets({"de": 1, "en": 0}, max_rate=2)
    )
    totals = mixture.supply, mixture.target, mixture.expected
    supply, target, expected = (
        np.array(list(by_domain.values())) for by_domain in totals
    )
    tokens = 50 * 32 * np.array([range(1, 7), range(7, 1, -1)])
    rates = np.ones(6)
    for _ in range(5000):
        rates = np.clip(
            rates + (target - tokens @ rates) / supply @ tokens / tokens.sum(axis=0),
            0,
            2,
        )
    assert expected == pytest.approx(tokens @ rates, rel=0.01)


def test_upsamples_rare_languages_and_preserves_total_tokens(spark):
    languages = ["en"] * 470 + ["de", "fr", "es"] * 10
    docs = documents(
        spark,
        [
            (doc_id, prose(doc_id, 200, lang), lang)
            for doc_id, lang in enumerate(languages)
        ],
    )
    mixture = fit_mixture(
        docs,
        train_domain_classifier(docs, docs, domain_col="lang"),
        queries.LANGUAGE_MIX,
    )
    shares = {
        lang: tokens / (200 * len(languages))
        for lang, tokens in mixture.expected.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_MIX.weights, abs=1e-3)

    sampled_counts = Counter(
        lang for (lang,) in collect_sorted_rows(resample(docs, mixture), "lang")
    )
    assert {
        lang: count / len(languages) for lang, count in sampled_counts.items()
    } == pytest.approx(shares, abs=0.04)


def test_warns_when_max_rate_leaves_target_unmet(classifier, blends):
    with pytest.warns(UserWarning, match="tokens instead of"):
        fit_mixture(
            blends, classifier, MixTargets({"de": 1, "en": 1}, budget=1e6, max_rate=2)
        )


def test_unweighted_domains_keep_tokens_and_missing_domains_are_ignored(
    classifier, blends
):
    mixture = fit_mixture(
        blends, classifier, MixTargets({"de": 1, "fr": 5}, budget=1000), tokens=lit(8)
    )
    assert mixture.target == pytest.approx({"de": 1000, "en": 1350}, rel=1e-3)
    assert mixture.expected == pytest.approx(mixture.target, rel=1e-3)


def test_resamples_edge_case_rows_at_computed_rates(spark, classifier):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, prose(doc_id, 2000, "de")) for doc_id in range(40)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    targets = MixTargets({"en": 1, "de": 1})
    rate_rows = compute_sampling_rates(docs, classifier, targets).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in rate_rows) == Counter(
        (i, len(words_of(text))) for i, text in rows
    )
    assert all(row.rate - 1 < row.copies < row.rate + 1 for row in rate_rows)

    resampled_df = resample(docs.repartition(3), fit_mixture(docs, classifier, targets))
    assert resampled_df.columns == docs.columns
    assert_rows(
        resampled_df,
        [(row.doc_id, "mine") for row in rate_rows for _ in range(row.copies)],
        "doc_id",
        "copy",
    )


def test_rates_default_to_one_without_labels(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    empty_classifier = train_domain_classifier(docs, docs, domain_col="lang")
    assert_rows(
        compute_sampling_rates(docs, empty_classifier, MixTargets({"en": 1})),
        [(None, 1.0, 1)] * 2,
        "domain",
        "rate",
        "copies",
    )


def test_empty_input_returns_no_rates(spark, classifier):
    assert (
        collect_sorted_rows(
            compute_sampling_rates(
                documents(spark, []), classifier, MixTargets({"en": 1})
            )
        )
        == []
    )
