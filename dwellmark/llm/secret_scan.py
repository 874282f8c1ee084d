"""Detect credentials in text using regexes and by decoding candidates to validate their structure."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from dwellmark.llm.key_formats import decode_base64, is_private_key, is_signed_token
from dwellmark.llm.spans import SPANS_TYPE, Span, redact_spans, spans_to_arrow
from dwellmark.llm.texts import map_texts, contains_pattern

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "private_key", "signed_token", "basic_auth", "encoded")

# Regexes for the base kinds: an assignment to a credential-like name, a cloud access key, and a long hex string.
_SECRET_KEY_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=]"""
_ASSIGNMENT_RE = re.compile(
    _SECRET_KEY_PATTERN + r""" *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY_RE = re.compile("AKIA[A-Z0-9]{16,}")
_HEX_RE = re.compile("[0-9a-f]{24,}")

# Candidate patterns. Matches are reported only if their contents parse successfully.
_BASE64_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_LINE_BREAK_PATTERN = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*+"
_ARMOUR_RE = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----((?:[^-]++|-(?!----))*+)-----END \1-----"
)
# The shortest secret, "token=" plus six characters, encodes to 16 base64 characters.
_MIN_BLOB_PATTERN = f"{_BASE64_CHAR_PATTERN}{{16}}"
_BASE64_BLOB_RE = re.compile(
    rf"{_MIN_BLOB_PATTERN}{_BASE64_CHAR_PATTERN}*+(?:(?<={_MIN_BLOB_PATTERN}){_LINE_BREAK_PATTERN}{_BASE64_CHAR_PATTERN}++)*+={{0,2}}"
)
_JWT_RE = re.compile(r"(?<![\w-])e[wy][\w-]{14,}+(?:\.[\w-]*+){2,4}", re.ASCII)
_BASIC_AUTH_RE = re.compile(r"\b(?i:basic) ([A-Za-z0-9+/]{8,}+={0,2})", re.ASCII)

# Every match of the patterns above contains one of these alternatives.
_PREFILTER_PATTERN = f"{_SECRET_KEY_PATTERN}|AKIA|{_MIN_BLOB_PATTERN}|e[wy]{_BASE64_CHAR_PATTERN}{{14,}}[.]|(?i:basic) "

# Caches each blob's secret kind. Without it, decode attempts on wrapped lines would multiply with each encoding layer.
_BlobKindCache = dict[str, str | None]


def secret_spans(text: Column) -> Column:
    """Return the secret spans in a text, sorted by start and then ``KINDS`` order. Null text has no spans.

    Base spans are the leftmost non-overlapping matches of each regex. The other kinds are validated:

    - ``private_key``: ASCII-armoured, base64 or hex data that parses as a key, including all nested length fields;
    - ``signed_token``: a JSON Web Token whose header algorithm is consistent with its signature;
    - ``basic_auth``: HTTP Basic credentials that decode to a username and password;
    - ``encoded``: base64- or hex-encoded UTF-8 text containing an assignment, an access key or a validated secret,
      under any number of encoding layers.
    """
    return map_texts(text, _scan_texts, SPANS_TYPE)


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add a ``spans`` column computed by :func:`secret_spans`, without a shuffle.

    All rows are preserved, including duplicates. Texts are never truncated; null and empty texts get no spans.
    An existing ``spans`` column is replaced and other columns are unchanged. Empty input gives empty output.
    """
    return docs.withColumn("spans", secret_spans(col(text_col)))


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace each secret with ``[REDACTED]``. All other data, including null texts, is unchanged."""
    return docs.withColumn(text_col, redact_spans(col(text_col), _scan_texts))


def _scan_texts(texts: pa.Array) -> pa.Array:
    spans_by_row = [()] * len(texts)
    for row in np.flatnonzero(contains_pattern(texts, _PREFILTER_PATTERN)):
        text = texts[row].as_py()
        spans_by_row[row] = [*_find_regex_spans(text), *_find_validated_spans(text, {})]
    return spans_to_arrow(spans_by_row, KINDS)


def _find_regex_spans(text: str) -> Iterator[Span]:
    assignments = (
        match
        for match in _ASSIGNMENT_RE.finditer(text)
        if len(match[1]) >= _MIN_VALUE_LENGTH
    )
    for kind, matches in zip(
        BASE_KINDS, (assignments, _ACCESS_KEY_RE.finditer(text), _HEX_RE.finditer(text))
    ):
        yield from (Span(kind, *match.span(), base=True) for match in matches)


def _find_validated_spans(text: str, cache: _BlobKindCache) -> Iterator[Span]:
    search_start = 0
    for match in _ARMOUR_RE.finditer(text):
        if is_private_key(_decode_armour_body(match[2])):
            yield from _find_blob_spans(text, search_start, match.start(), cache)
            yield Span("private_key", *match.span())
            search_start = match.end()
    yield from _find_blob_spans(text, search_start, len(text), cache)

    for match in _JWT_RE.finditer(text):
        parts = match[0].split(".")
        if token_parts := next(filter(is_signed_token, (parts, parts[:3])), None):
            yield Span(
                "signed_token",
                match.start(),
                match.start() + len(".".join(token_parts)),
            )
    for match in _BASIC_AUTH_RE.finditer(text):
        if len(match[1]) % 4 == 0 and re.fullmatch(
            rb"[\w.@+-]{2,}:[ -~]{4,}", decode_base64(match[1])
        ):
            yield Span("basic_auth", *match.span(1))


def _decode_armour_body(body: str) -> bytes:
    """Decode an ASCII-armoured body, skipping headers and checksum. Line breaks may be escaped, as in JSON."""
    lines = (line.strip() for line in re.split(_LINE_BREAK_PATTERN, body))
    payload = "".join(
        line
        for line in lines
        if ":" not in line and not re.fullmatch(f"={_BASE64_CHAR_PATTERN}{{4}}", line)
    )
    return decode_base64("".join(payload.split()))


def _find_blob_spans(
    text: str, start: int, end: int, cache: _BlobKindCache
) -> Iterator[Span]:
    """Yield the spans of encoded blobs that contain secrets.

    Try each multiline blob whole, then without its last and/or first line (which may be prose), then line by line.
    """
    for match in _BASE64_BLOB_RE.finditer(text, start, end):
        breaks = [
            line_break.span()
            for line_break in re.finditer(_LINE_BREAK_PATTERN, match[0])
        ]
        bounds = [
            match.start() + bound
            for bound in (
                0,
                *(offset for span in breaks for offset in span),
                len(match[0]),
            )
        ]
        line_ranges = list(zip(bounds[::2], bounds[1::2]))
        candidates = line_ranges, line_ranges[:-1], line_ranges[1:], line_ranges[1:-1]
        multiline_spans = (
            _validate_blob(text, candidate, cache)
            for candidate in candidates
            if len(candidate) > 1
        )
        if multiline_span := next(filter(None, multiline_spans), None):
            yield multiline_span
        else:
            yield from filter(
                None,
                (
                    _validate_blob(text, [line_range], cache)
                    for line_range in line_ranges
                ),
            )


def _validate_blob(
    text: str, line_ranges: list[tuple[int, int]], cache: _BlobKindCache
) -> Span | None:
    blob = "".join(text[start:end] for start, end in line_ranges)
    if blob not in cache:
        cache[blob] = _classify_blob(blob, cache)
    return (
        Span(cache[blob], line_ranges[0][0], line_ranges[-1][1])
        if cache[blob]
        else None
    )


def _classify_blob(blob: str, cache: _BlobKindCache) -> str | None:
    """Recursively decode a blob and return its secret kind, if any. Terminates as each layer is at least 25% shorter."""
    hex_match = re.fullmatch("(?:0x)?((?:[0-9A-Fa-f]{2})++)", blob)
    data = bytes.fromhex(hex_match[1]) if hex_match else decode_base64(blob)
    if is_private_key(data):
        return "private_key"
    try:
        decoded = data.decode()
    except UnicodeDecodeError:
        return None
    return (
        "encoded"
        if any(span.kind != "hex" for span in _find_regex_spans(decoded))
        or any(_find_validated_spans(decoded, cache))
        else None
    )
