"""Tests for PII detection and redaction. All names, addresses and numbers in this file are synthetic."""

import hashlib
import random

import numpy as np
import pytest

from dwellmark.llm import queries
from dwellmark.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    starter_model,
    train_span_model,
)
from dwellmark.llm.semi_markov import (
    TrainingBatch,
    CandidateSegments,
    SemiMarkovModel,
    compute_log_likelihood,
)
from dwellmark.llm.span_examples import generate_synthetic_examples
from dwellmark.llm.span_features import Tokens
from dwellmark.llm.spans import SPANS_TYPE
from tests.llm.corpus import (
    documents,
    matched_spans,
    make_edge_case_rows,
    spans_by_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows


def digits(match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def passes_luhn(card_digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 10 <= len(digits(match)) <= 15),
}

LABELLED_EXAMPLES = {
    "Please ask Dr. Okonkwo about the results.": [("person", "Okonkwo")],
    "Yesterday Maria Lindqvist moved to 48 Orchard Lane and got married.": [
        ("person", "Maria Lindqvist"),
        ("address", "48 Orchard Lane"),
    ],
    "😀 You can reach the desk on (202) 555-0143 after nine.": [
        ("phone", "(202) 555-0143")
    ],
    "First line\nSend it to kim [at] example [dot] org, thanks": [
        ("email", "kim [at] example [dot] org")
    ],
    "Their SSN is 987-65-4320 and they were born on 14 March 1981.": [
        ("national_id", "987-65-4320"),
        ("birth_date", "14 March 1981"),
    ],
    "The probe came from 2001:db8:85a3::8a2e:370:7334 twice.": [
        ("ip", "2001:db8:85a3::8a2e:370:7334")
    ],
    "The treaty was ratified on 14 March 1981 in New York.": [],
    "Version 3.12.4 of the General Public License costs $1,299.00 for 25 seats.": [],
    "Your order 4111111111111112 left at 10:45 via 999.1.1.1 today.": [],
}


def enumerate_labellings(
    segments: CandidateSegments, num_types: int, position: int, end: int
):
    """Yield every labelling of the tokens up to ``end`` as (candidate, label) pairs; (None, 0) marks a non-entity token."""
    if position == end:
        yield []
        return
    yield from (
        [(None, 0), *suffix]
        for suffix in enumerate_labellings(segments, num_types, position + 1, end)
    )
    for candidate in np.flatnonzero(segments.start == position):
        for label in range(1, num_types + 1):
            suffixes = enumerate_labellings(
                segments, num_types, segments.end[candidate], end
            )
            yield from ([(candidate, label), *suffix] for suffix in suffixes)


def total_score(labelling, scores, transitions) -> float:
    labels = [0, *(label for _, label in labelling), 0]
    emission_score = sum(
        scores[candidate, label - 1] for candidate, label in labelling if label
    )
    return emission_score + transitions[labels[:-1], labels[1:]].sum()


def small_lattice(seed: int):
    rng = np.random.default_rng(seed)
    start, end = np.array(
        [
            (start, end)
            for start in range(2, 8)
            for end in range(start + 1, min(start + 3, 8) + 1)
        ]
    ).T
    transitions = np.pad(rng.normal(size=(2, 2)), (1, 0))
    segments = CandidateSegments(
        start, end, np.arange(1, len(start) + 1, dtype=np.uint64)[:, None]
    )
    return segments, rng.normal(-0.5, 1.5, (len(start), 2)), transitions


@pytest.mark.parametrize("seed", range(10))
def test_decoding_matches_brute_force_best_labelling(seed):
    segments, scores, transitions = small_lattice(seed)
    model = SemiMarkovModel(
        segments.features[:, 0], np.vstack([scores, [0, 0]]), transitions
    )
    best = max(
        enumerate_labellings(segments, 2, 2, 8),
        key=lambda labelling: total_score(labelling, scores, transitions),
    )
    expected = [
        (segments.start[candidate], segments.end[candidate], label)
        for candidate, label in best
        if label
    ]
    assert model.best_labelling(model.promising(segments)) == expected


def test_log_likelihood_matches_brute_force_and_passes_gradient_check():
    segments, scores, transitions = small_lattice(0)
    labellings = list(enumerate_labellings(segments, 2, 2, 8))
    gold_labelling = labellings[len(labellings) // 2]
    labels = np.zeros(len(scores), int)
    for candidate, label in gold_labelling:
        labels[candidate if label else []] = label
    batch = TrainingBatch(np.array([2]), np.array([8]), segments, labels)
    log_likelihood, *gradients = compute_log_likelihood(batch, scores, transitions)
    totals = [total_score(labelling, scores, transitions) for labelling in labellings]
    assert log_likelihood == pytest.approx(
        total_score(gold_labelling, scores, transitions) - np.logaddexp.reduce(totals)
    )

    perturbations = [
        np.random.default_rng(1).normal(size=gradient.shape) * 1e-6
        for gradient in gradients
    ]
    actual_delta = (
        compute_log_likelihood(
            batch, scores + perturbations[0], transitions + perturbations[1]
        )[0]
        - log_likelihood
    )
    predicted_delta = sum(
        (gradient * perturbation).sum()
        for gradient, perturbation in zip(gradients, perturbations)
    )
    assert actual_delta == pytest.approx(predicted_delta, rel=1e-3)


def test_query_hashes_regex_matches_and_reports_no_spans_for_clean_documents(
    spark, medium_dir
):
    expected, spans_by_doc = [], {}
    for doc_id, text in read_stored_rows(medium_dir, "documents", "doc_id", "text"):
        spans = matched_spans(text, RULES)
        spans_by_doc[doc_id] = [":".join(map(str, span)) for span in spans]
        counts = (sum(span[0] == kind for span in spans) for kind in RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(",".join(spans_by_doc[doc_id]).encode()).hexdigest(),
            )
        )
    result = queries.report_personal_data(spark, medium_dir)
    assert result.columns == [
        "doc_id",
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        "base_sha256",
        "spans",
    ]
    assert_rows(result.drop("spans"), expected)
    for doc_id, spans in collect_sorted_rows(result, "doc_id", "spans"):
        assert set(spans_by_doc[doc_id]) <= set(spans.split(",")) and bool(
            spans
        ) == bool(spans_by_doc[doc_id])


def test_base_spans_match_reference_regexes_on_fuzzed_text(spark):
    rng = random.Random(1)
    fragments = [
        *"@_+-( \n😀a.",
        "a@b.c",
        "255.",
        "256.",
        "0007.",
        "1.2.3",
        "4111 1111",
        "1111-1111",
        "+1 ",
        "555",
        "٣",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=16))) for doc_id in range(1500)
    ] + make_edge_case_rows()
    result = find_personal_data(with_conflicting_columns(documents(spark, rows)))
    assert result.count() == len(rows)
    for text, spans in spans_by_text(result).items():
        assert [span[:3] for span in spans if span[3]] == matched_spans(text, RULES)


def test_model_detects_held_out_spans_with_correct_boundaries_and_types(spark):
    examples = dict(generate_synthetic_examples(600, seed=99))
    actual = spans_by_text(
        find_personal_data(documents(spark, enumerate([*examples, *LABELLED_EXAMPLES])))
    )
    gold_spans = {
        (text, *span[:3]) for text, spans in examples.items() for span in spans
    }
    model_spans = {
        (text, *span[:3]) for text in examples for span in actual[text] if not span[3]
    }
    detected_spans = {(text, *span[:3]) for text in examples for span in actual[text]}
    assert len(model_spans & gold_spans) >= 0.98 * len(model_spans) and len(
        detected_spans & gold_spans
    ) >= 0.97 * len(gold_spans)
    for text, expected in LABELLED_EXAMPLES.items():
        assert [
            (kind, text[start:end]) for kind, start, end, _ in actual[text]
        ] == expected


def test_detects_non_ascii_names(spark):
    names = {
        "my name is ": "Tomáš Novák",
        "signed by ": "Łukasz Kowalski",
        "Name: ": "Иван Петров",
    }
    docs = documents(spark, enumerate(prefix + name for prefix, name in names.items()))
    expected = {
        prefix + name: [("person", len(prefix), len(prefix + name), False)]
        for prefix, name in names.items()
    }
    assert spans_by_text(find_personal_data(docs)) == expected


def test_spans_match_direct_model_decoding_for_every_line(spark):
    prefixes = ("", "Dr ", "Mr. ", "Ms ", "patient ", "Dear ", "write to ")
    values = (
        "Okonkwo",
        "Šimek",
        "Νίκος Παππάς",
        "Anna Żak",
        "kim at example Dot org",
        "plain words",
        "",
    )
    lines = [prefix + value for prefix in prefixes for value in values]
    model = starter_model()
    for line, spans in spans_by_text(
        find_personal_data(documents(spark, enumerate(lines)))
    ).items():
        tokens = Tokens([line])
        best = model.best_labelling(
            [
                candidate
                for block in tokens.candidates()
                for candidate in model.promising(block, 1.0)
            ]
        )
        assert [span[1:3] for span in spans] == [
            (tokens.begin[start], tokens.end[end - 1]) for start, end, _ in best
        ]


def test_model_learns_new_format_from_annotated_rows(spark):
    rows = [
        (f"badge {number}/7 and lot {number}/7", [("national_id", 6, 12, False)])
        for number in range(3000, 3200)
    ]
    model = train_span_model(
        spark.createDataFrame([*rows, (None, None)], f"text string, spans {SPANS_TYPE}")
    )
    actual = spans_by_text(
        find_personal_data(
            documents(spark, [(1, "badge 8765/4 and lot 1234/5")]), model
        )
    )
    assert list(actual.values()) == [[("national_id", 6, 12, False)]]


def test_detects_email_at_end_of_adversarial_text(spark):
    prefixes = (
        "a" * 500_000,
        "7" * 500_000,
        "0" * 9000 + ".1.1.999",
        "1 " * 20_000,
        "a@" * 20_000,
        "+1(" * 10_000,
    )
    rows = [
        (doc_id, f"{prefix}; ann@example.org") for doc_id, prefix in enumerate(prefixes)
    ]
    for text, spans in spans_by_text(
        find_personal_data(documents(spark, rows))
    ).items():
        assert [span for span in spans if span[3]] == [
            ("email", len(text) - 15, len(text), True)
        ]


def test_redaction_replaces_only_detected_spans(spark):
    rows = [
        (1, "é ann@example.org, or call 202-555-0143."),
        (2, "nothing here"),
        (None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert redact_personal_data(docs).columns == docs.columns
    assert_rows(
        redact_personal_data(docs),
        [(1, "é [REDACTED], or call [REDACTED]."), *rows[1:]],
        "doc_id",
        "text",
    )
    assert collect_sorted_rows(redact_personal_data(documents(spark, []))) == []
