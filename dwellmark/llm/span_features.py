"""Candidate segment generation and span-level feature extraction for PII detection.

Tokens are represented only by shape and keyword list, never by their literal text, so a trained model
contains no PII. The keyword lists are English; number and address shapes are language-independent.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from dwellmark.llm.arrays import splitmix64_mix
from dwellmark.llm.semi_markov import CandidateSegments

MAX_SEGMENT_TOKENS = 16

# Keywords that precede a value, grouped by the kind of value they indicate.
CONTEXT_KEYWORDS = {
    "title": "mr mrs ms miss dr prof",
    "name": "name named dear signed sincerely regards patient customer attn",
    "mail": "email mail mailto write",
    "host": "ip ipv6 host server",
    "card": "card visa mastercard amex",
    "phone": "phone tel telephone mobile cell fax call",
    "home": "address lives living resides ship",
    "identity": "ssn social passport taxpayer",
    "birth": "born birth birthday birthdate dob",
    "thing": "order invoice version isbn serial ref ticket build page total tracking",
}

# Keywords that occur inside entities.
ENTITY_KEYWORDS = {
    "at": "at",
    "dot": "dot",
    "suffix": "com org net edu gov io info",
    "street": "street st avenue ave road rd lane ln drive boulevard blvd way court place square terrace",
    "unit": "apt suite unit flat",
    "month": "january february march april may june july august september october november december",
    "given": """
        adam ahmed alice amanda andrew anna anthony barbara bob brian carlos carol charles christopher daniel david
        elena elizabeth emily emma eric fatima george hannah hans helen isabel jack james jane jennifer jessica john
        joseph juan julia karen kevin laura linda lisa lucas maria marie mary matthew michael mohammed nancy olivia
        patricia paul peter pierre priya rachel richard robert sarah sofia stephen steven susan thomas wei william yuki
    """,
}

_WORD_LIST_IDS = {
    word: list_id
    for list_id, words in enumerate((CONTEXT_KEYWORDS | ENTITY_KEYWORDS).values(), 1)
    for word in words.split()
}
_LUHN_DOUBLED = str.maketrans("0123456789", "0246813579")
_MAX_PLAIN_WORDS = 5
_CONTEXT_WINDOW = 4
_START_BATCH_SIZE = 4096

# Non-keyword words differ only by letter case, so they are normalized to one placeholder per case.
_CASE_PLACEHOLDERS = {"I": "X", "A": "XX", "Aa": "Xx", "a": "x"}


class _TokenFeatures(NamedTuple):
    """Features of one token, or feature arrays for many. The defaults represent the padding between lines."""

    kind: int = 0
    shape: int = 0
    word_list: int = 0
    digits: int = 0
    luhn: int = 0
    shifted_luhn: int = 0
    beyond_byte: int = 0
    opens: int = 0
    closes: int = 0
    telling: int = 0
    plain: int = 0


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum, which is a multiple of ten for a valid card number."""
    return sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLED)))


def _get_letter_case(word: str) -> str:
    if word.isupper():
        return "I" if len(word) == 1 else "A"
    return "Aa" if word[0].isupper() else "a"


def _normalize_token(token: str) -> str:
    return (
        _CASE_PLACEHOLDERS[_get_letter_case(token)]
        if token.isalpha() and token.lower() not in _WORD_LIST_IDS
        else token
    )


def _extract_token_features(token: str) -> _TokenFeatures:
    word_list_id = _WORD_LIST_IDS.get(token.lower(), 0)
    digits = token if token.isascii() and token.isdigit() and len(token) < 20 else ""
    if digits:
        is_year = len(token) == 4 and token[:2] in ("19", "20")
        shape = "9"
        subtype = "year" if is_year else f"{len(token)}{token[0] == '0'}"
    elif token.isalpha():
        shape = _get_letter_case(token)
        subtype = word_list_id
    elif token.isalnum():
        shape = "a9"
        subtype = bool(re.fullmatch("[0-9a-fA-F]{1,4}", token))
    else:
        shape, subtype = token, ""
    return _TokenFeatures(
        kind=zlib.crc32(f"{shape} {subtype}".encode()),
        shape=zlib.crc32(shape.encode()),
        word_list=word_list_id,
        digits=len(digits),
        luhn=luhn_sum(digits),
        shifted_luhn=luhn_sum(digits + "0"),
        beyond_byte=int(digits or 0) > 255,
        opens=token.isalnum() or token in "+(",
        closes=token.isalnum(),
        telling=shape in ("9", "a9", "Aa", "@") or token.lower() == "dot",
        plain=token.isalpha() and not word_list_id,
    )


def _tokenize(text: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return tokens with start and end offsets. A token is an alphanumeric run or any other non-whitespace character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    char_table = np.zeros((3, code_points.max(initial=0) + 1), np.uint8)
    for char in map(chr, pa.array(code_points).unique().to_pylist()):
        char_table[:, ord(char)] = (
            char.isalnum(),
            not char.isspace(),
            len(char.strip().encode()),
        )
    is_alnum, non_space, byte_lengths = char_table.take(code_points, axis=1)
    continues_token = np.zeros(len(code_points) + 1, np.uint8)
    continues_token[1:-1] = is_alnum[:-1] & is_alnum[1:]
    begin = np.flatnonzero(non_space > continues_token[:-1])
    end = np.flatnonzero(non_space > continues_token[1:]) + 1
    offsets = np.append(
        0, np.add.reduceat(byte_lengths, begin, dtype=np.int64).cumsum()
    )
    token_bytes = code_points[non_space > 0].tobytes().decode("utf-32-le").encode()
    return (
        pa.LargeStringArray.from_buffers(
            len(begin), pa.py_buffer(offsets), pa.py_buffer(token_bytes)
        ),
        begin,
        end,
    )


class Tokens:
    """Tokens of multiple lines flattened into one sequence, with padding before, between and after the lines.

    ``line``, ``begin`` and ``end`` locate each token. Line ``i`` covers tokens ``first[i]`` to ``last[i]`` (exclusive).
    """

    def __init__(self, lines: Sequence[str]):
        tokens, begin, end = _tokenize("\n".join(lines))
        line_starts = np.cumsum([0, *(len(line) + 1 for line in lines)])
        token_counts = np.diff(np.searchsorted(begin, line_starts))
        line_ids = np.repeat(np.arange(len(lines)), token_counts)
        positions = np.arange(len(tokens)) + 2 * line_ids + 2
        self.line = np.repeat(
            np.arange(-1, len(lines), dtype=np.int32), np.append(0, token_counts) + 2
        )
        self.last = np.cumsum(token_counts + 2)
        self.first = self.last - token_counts
        self.begin, self.end = np.full((2, len(self.line)), -1, np.int32)
        self.begin[positions], self.end[positions] = (
            begin - line_starts[line_ids],
            end - line_starts[line_ids],
        )

        vocab = {"": 0}
        encoded = tokens.dictionary_encode()
        codes = [
            vocab.setdefault(_normalize_token(token), len(vocab))
            for token in encoded.dictionary.to_numpy(False)
        ]
        self._code = np.zeros(len(self.line), np.int32)
        self._code[positions] = np.array(codes, np.int32)[encoded.indices.to_numpy()]
        self._glued = (self.begin == np.roll(self.end, 1)).astype(np.uint64)
        self._known = np.array(
            [_TokenFeatures(), *map(_extract_token_features, list(vocab)[1:])],
            np.uint64,
        ).T.copy()
        self._kind = _TokenFeatures(*self._known).kind[self._code]

    def candidates(self) -> Iterator[CandidateSegments]:
        """Yield batches of candidate segments, each up to ``MAX_SEGMENT_TOKENS`` tokens within one line.

        A candidate has valid start and end tokens, at least one indicator token (such as a number,
        a capitalized word or ``@``) and at most ``_MAX_PLAIN_WORDS`` non-keyword words.
        """
        valid_starts = np.flatnonzero(_TokenFeatures(*self._known).opens[self._code])
        for starts in np.split(
            valid_starts, range(_START_BATCH_SIZE, len(valid_starts), _START_BATCH_SIZE)
        ):
            yield CandidateSegments(*map(np.concatenate, zip(*self._growing(starts))))

    def _at(self, positions: np.ndarray) -> _TokenFeatures:
        return _TokenFeatures(*self._known.take(self._code[positions], axis=1))

    def _growing(self, starts: np.ndarray) -> Iterator[CandidateSegments]:
        """Extend all segments one token at a time, updating running aggregates and yielding valid candidates."""
        aggregates = np.zeros((9, len(starts)), np.uint64)
        context_ids = self._cues(starts)
        for length in range(1, MAX_SEGMENT_TOKENS + 1):
            token = self._at(starts + length - 1)
            no_space_before = self._glued[starts + length - 1] * (length > 1)
            (
                kind_hash,
                shape_hash,
                content_mask,
                n_digits,
                luhn,
                shifted_luhn,
                exceeds_byte,
                has_indicator,
                n_plain,
            ) = aggregates
            has_odd_length = token.digits % 2 == 1
            aggregates = np.array(
                [
                    splitmix64_mix(kind_hash + token.kind + no_space_before),
                    splitmix64_mix(shape_hash + token.shape + no_space_before),
                    content_mask
                    | np.uint64(1) << token.word_list
                    | np.uint64(1) << (20 + token.shape % 43),
                    n_digits + token.digits,
                    np.where(has_odd_length, shifted_luhn, luhn) + token.luhn,
                    np.where(has_odd_length, luhn, shifted_luhn) + token.shifted_luhn,
                    exceeds_byte | token.beyond_byte,
                    has_indicator | token.telling,
                    n_plain + token.plain,
                ]
            )
            is_active = (token.kind != 0) & (aggregates[-1] <= _MAX_PLAIN_WORDS)
            is_candidate = is_active & (token.closes & aggregates[-2] == 1)
            if length == 1 or is_candidate.any():
                start = starts[is_candidate]
                yield self._described(
                    start,
                    start + length,
                    aggregates.compress(is_candidate, axis=1),
                    context_ids[is_candidate],
                )
            starts = starts[is_active]
            aggregates = aggregates.compress(is_active, axis=1)
            context_ids = context_ids[is_active]
            if not len(starts):
                break

    def _described(
        self,
        start: np.ndarray,
        end: np.ndarray,
        aggregates: np.ndarray,
        context_ids: np.ndarray,
    ) -> CandidateSegments:
        (
            kind_hash,
            shape_hash,
            content_mask,
            n_digits,
            luhn,
            _,
            exceeds_byte,
            _,
            n_plain,
        ) = aggregates
        first = self._kind[start]
        last = self._kind[end - 1]
        prev1, prev2 = (
            self._kind[start - offset] + self._glued[start - offset + 1]
            for offset in (1, 2)
        )
        next1, next2 = (
            self._kind[end + offset] + self._glued[end + offset] for offset in (0, 1)
        )
        length = (end - start).astype(np.uint64)
        luhn_valid = (luhn % 10 == 0) & (n_digits > 12)
        templates = (
            (),
            (length,),
            (n_plain,),
            (kind_hash,),
            (shape_hash,),
            (shape_hash, exceeds_byte),
            (content_mask,),
            (content_mask, length),
            (luhn_valid,),
            (content_mask, n_digits, luhn_valid),
            (first,),
            (last,),
            (content_mask, first, last),
            (prev1,),
            (next1,),
            (prev2, prev1),
            (next1, next2),
            (prev1, first),
            (last, next1),
            (context_ids,),
            (context_ids, shape_hash),
            (context_ids, n_digits),
        )
        features = np.empty((len(templates), len(start)), np.uint64)
        for template_id, parts in enumerate(templates):
            feature = np.array([(template_id + 1) << 56], np.uint64)
            for part in parts:
                feature = splitmix64_mix(feature) + part
            features[template_id] = feature
        return CandidateSegments(start, end, features.T)

    def _cues(self, start: np.ndarray) -> np.ndarray:
        """Return the word list id of the nearest context keyword before each start, or 0 if there is none.

        The search looks back up to ``_CONTEXT_WINDOW`` tokens and stops at a number or a line boundary.
        """
        context_ids = np.zeros(len(start), np.uint64)
        searching = np.ones(len(start), bool)
        for offset in range(1, _CONTEXT_WINDOW + 1):
            token = self._at(start - offset)
            found = (
                searching
                & (token.word_list > 0)
                & (token.word_list <= len(CONTEXT_KEYWORDS))
            )
            context_ids[found] = token.word_list[found]
            searching &= ~found & (token.kind != 0) & (token.digits == 0)
        return context_ids
