"""Spans detected in a text, as an array of ``kind``, ``start`` and ``end``.

Offsets are zero-based code points, with ``end`` exclusive. ``base`` is true if the span was
detected by a fixed pattern rather than by a model or a decoder.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_join, coalesce, concat_ws, transform

from dwellmark.llm.texts import map_texts

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, base: boolean>>"

_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
        }
    )
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    base: bool = False


def spans_to_arrow(
    spans_per_text: Iterable[Iterable[Span]], kinds: Sequence[str]
) -> pa.Array:
    """Convert each text's spans to an Arrow list, sorted by start offset and then by the order of ``kinds``."""
    sorted_spans = (
        sorted(spans, key=lambda span: (span.start, kinds.index(span.kind), span.end))
        for spans in spans_per_text
    )
    return pa.array(
        [[tuple(span) for span in spans] for spans in sorted_spans], _ARROW_SPANS_TYPE
    )


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact_spans(
    text: Column,
    detect_spans: Callable[[pa.Array], pa.Array],
    placeholder: str = "[REDACTED]",
) -> Column:
    """Replace detected spans with ``placeholder``. Overlapping spans are merged, and nulls are preserved."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, detect_spans(texts).to_pylist())
        return pa.array(
            [
                _replace_spans(original.as_py(), spans, placeholder) if spans else None
                for original, spans in pairs
            ],
            "str",
        )

    # The UDF returns null for unchanged texts, so only the few redacted ones are serialized back from Python.
    return coalesce(map_texts(text, redact_batch, "string"), text)


def _replace_spans(text: str, spans: list[dict], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], placeholder]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
