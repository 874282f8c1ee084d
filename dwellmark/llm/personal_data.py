"""Detect personal data in text using regexes, plus a semi-Markov model for what the regexes miss."""

import bisect
import functools
import itertools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from dwellmark.llm.arrays import Ragged
from dwellmark.llm.samples import bounded_sample, hash_to_uniform
from dwellmark.llm.semi_markov import TrainingBatch, CandidateSegments, SemiMarkovModel
from dwellmark.llm.span_examples import generate_synthetic_examples
from dwellmark.llm.span_features import Tokens, luhn_sum
from dwellmark.llm.spans import SPANS_TYPE, Span, redact_spans, spans_to_arrow
from dwellmark.llm.texts import map_texts, contains_pattern

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "person", "address", "national_id", "birth_date")

# Regexes for the base kinds. Each scans a run of characters once, so matching stays linear on very long runs.
_EMAIL_RE = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP_RE = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_RE = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_RE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Every match of a base regex contains one of these characters.
_BASE_PREFILTER_PATTERN = "[0-9@]"

_LINES_PER_TRAINING_BATCH = 48


def personal_data_spans(
    text: Column, model: SemiMarkovModel | None = None, caution: float = 1.0
) -> Column:
    """Return the personal data spans in a text, sorted by start and then ``KINDS`` order. Null text has no spans.

    Base spans are the leftmost non-overlapping regex matches of each kind that pass validation: email
    addresses, IPv4 addresses with octets up to 255, card numbers of 14 to 19 digits that pass the Luhn
    check, and international phone numbers of 10 to 15 digits.

    The model (default :func:`starter_model`) selects the best segmentation of each line, in any
    script. Predicted spans are added unless they overlap a base span. ``caution`` is the log-odds margin
    each must have over the alternative, so a higher value trades recall for precision.
    """
    return map_texts(
        text,
        functools.partial(_scan_texts, model=model or starter_model(), caution=caution),
        SPANS_TYPE,
    )


def find_personal_data(
    docs: DataFrame,
    model: SemiMarkovModel | None = None,
    caution: float = 1.0,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``spans`` column computed by :func:`personal_data_spans`, without a shuffle.

    All rows are preserved, including duplicates. Texts are never truncated; null and empty texts get no spans.
    An existing ``spans`` column is replaced and other columns are unchanged. Empty input gives empty output.
    """
    return docs.withColumn("spans", personal_data_spans(col(text_col), model, caution))


def redact_personal_data(
    docs: DataFrame,
    model: SemiMarkovModel | None = None,
    caution: float = 1.0,
    text_col: str = "text",
) -> DataFrame:
    """Replace each personal data span with ``[REDACTED]``. All other data, including null texts, is unchanged."""
    scan = functools.partial(
        _scan_texts, model=model or starter_model(), caution=caution
    )
    return docs.withColumn(text_col, redact_spans(col(text_col), scan))


@functools.cache
def starter_model(examples: int = 6000, epochs: int = 3) -> SemiMarkovModel:
    """Train a model for all ``KINDS`` on ``examples`` synthetic lines. Deterministic, and takes a few seconds."""
    return _fit_span_model(generate_synthetic_examples(examples), epochs)


def train_span_model(
    annotated_df: DataFrame, max_rows: int = 10_000, epochs: int = 5
) -> SemiMarkovModel:
    """Train on at most ``max_rows`` short passages, each a ``text`` fully annotated with ``spans`` of ``KINDS``.

    Rows with nulls are ignored, as are spans that match no candidate segment, such as those that split a word.
    """
    rows = bounded_sample(
        annotated_df.select("text", "spans").dropna(), max_rows, hash_to_uniform("text")
    ).collect()
    return _fit_span_model(
        ((text, [Span(s.kind, s.start, s.end) for s in spans]) for text, spans in rows),
        epochs,
    )


def _fit_span_model(
    examples: Iterable[tuple[str, list[Span]]], epochs: int
) -> SemiMarkovModel:
    training_batches = []
    for batch in itertools.batched(examples, _LINES_PER_TRAINING_BATCH):
        tokens = Tokens([text for text, _ in batch])
        segments = CandidateSegments(*map(np.concatenate, zip(*tokens.candidates())))
        gold_labels = {
            (line, span.start, span.end): KINDS.index(span.kind) + 1
            for line, (_, spans) in enumerate(batch)
            for span in spans
        }
        key_columns = (
            tokens.line[segments.start],
            tokens.begin[segments.start],
            tokens.end[segments.end - 1],
        )
        labels = np.array(
            [
                gold_labels.get(key, 0)
                for key in zip(*(column.tolist() for column in key_columns))
            ],
            int,
        )
        training_batches.append(
            TrainingBatch(tokens.first, tokens.last, segments, labels)
        )
    return SemiMarkovModel.fit(training_batches, len(KINDS), epochs)


def _scan_texts(texts: pa.Array, model: SemiMarkovModel, caution: float) -> pa.Array:
    """Find the spans in each text. Spans never cross a line break, so each line is scored independently."""
    line_lists = pc.split_pattern(texts, "\n")
    line_lengths = Ragged.of_sizes(
        pc.utf8_length(line_lists.flatten()).to_numpy() + 1,
        line_lists.value_lengths().to_numpy(),
    )
    line_starts = np.cumsum(line_lengths.values, dtype=np.int64) - line_lengths.values
    prefilter_mask = contains_pattern(line_lists.flatten(), _BASE_PREFILTER_PATTERN)
    row_indices = line_lengths.owners
    lines = line_lists.flatten().to_pylist()
    offsets = (line_starts - line_starts[line_lengths.offsets[row_indices]]).tolist()

    spans_by_row = [[] for _ in range(len(texts))]
    for row, offset, line, may_match, model_spans in zip(
        row_indices,
        offsets,
        lines,
        prefilter_mask,
        _predict_spans(lines, model, caution),
    ):
        if may_match or model_spans:
            base_spans = list(_find_regex_spans(line))
            spans = [*base_spans, *_drop_overlapping_spans(base_spans, model_spans)]
            spans_by_row[row] += [
                span._replace(start=span.start + offset, end=span.end + offset)
                for span in spans
            ]
    return spans_to_arrow(spans_by_row, KINDS)


def _find_regex_spans(line: str) -> Iterator[Span]:
    def extract_digits(match: re.Match) -> str:
        return re.sub("[^0-9]", "", match[0])

    def is_valid_card(number: str) -> bool:
        return 14 <= len(number) <= 19 and luhn_sum(number) % 10 == 0

    def is_valid_octet(octet: str) -> bool:
        return len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255

    valid_matches = (
        (
            match
            for match in _EMAIL_RE.finditer(line if "@" in line else "")
            if match[1]
        ),
        (
            match
            for match in _IP_RE.finditer(line)
            if all(map(is_valid_octet, match[0].split(".")))
        ),
        (
            match
            for match in _CARD_RE.finditer(line)
            if is_valid_card(extract_digits(match))
        ),
        (
            match
            for match in _PHONE_RE.finditer(line)
            if 10 <= len(extract_digits(match)) <= 15
        ),
    )
    for kind, matches in zip(BASE_KINDS, valid_matches):
        yield from (Span(kind, *match.span(), base=True) for match in matches)


def _predict_spans(
    lines: list[str], model: SemiMarkovModel, caution: float
) -> list[list[Span]]:
    tokens, spans = Tokens(lines), [[] for _ in lines]
    candidates = [
        candidate
        for block in tokens.candidates()
        for candidate in model.promising(block, caution)
    ]
    for start, end, label in model.best_labelling(candidates):
        spans[tokens.line[start]].append(
            Span(KINDS[label - 1], int(tokens.begin[start]), int(tokens.end[end - 1]))
        )
    return spans


def _drop_overlapping_spans(existing: list[Span], spans: list[Span]) -> list[Span]:
    """Drop spans that overlap ``existing``.

    A span has no overlap when the number of existing spans ending by its start equals the number starting before its end.
    """
    starts = sorted(span.start for span in existing)
    ends = sorted(span.end for span in existing)
    return [
        span
        for span in spans
        if bisect.bisect_right(ends, span.start) == bisect.bisect_left(starts, span.end)
    ]
