import itertools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dwellmark.llm import queries, tokens
from dwellmark.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_chunks,
    plan_sequences,
    tokenize_and_chunk,
)
from dwellmark.llm.tokens import TextEncoder, get_tokenizer_path
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *"aAÉéßJIİΣ.,!#'s1 \t\n\x0b\x1c\x85\xa0ǰ̇😀<|",
    "'S",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder_and_tokenizer(request):
    return TextEncoder(get_tokenizer_path(request.param)), Tokenizer.from_file(
        get_tokenizer_path(request.param)
    )


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.VOCABULARY_FILE))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def reference_packing(lengths, capacity: SequenceCapacity) -> list[list[int]]:
    sequences, residuals = [], []
    for length in sorted(lengths, reverse=True):
        demand = np.array([length, 1, length**2])
        candidates = [
            index
            for index, residual in enumerate(residuals)
            if (residual >= demand).all()
        ]
        if not candidates:
            candidates = [len(sequences)]
            sequences.append([])
            residuals.append(capacity.limits)
        best = min(
            candidates, key=lambda index: capacity.slack(residuals[index], demand)
        )
        sequences[best].append(length)
        residuals[best] = residuals[best] - demand
    return sequences


def assert_contiguous_within_capacity(placements, capacity: SequenceCapacity):
    """Assert that ``(sequence_id, offset, length)`` rows are contiguous and within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        assert (
            np.array([sum(lengths), len(lengths), np.dot(lengths, lengths)])
            <= capacity.limits
        ).all()
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encoder_matches_full_text_tokenization(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected


def test_encoding_is_correct_after_word_cache_reset(monkeypatch, ids_of):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 50)
    encoder = TextEncoder(get_tokenizer_path(queries.VOCABULARY_FILE))
    for text in map(prose, range(4)):
        assert encoder.encode(pa.array([text])).values.tolist() == ids_of(text)[:-1]


@settings(deadline=None)
@given(
    lengths=st.lists(st.integers(1, 24), max_size=80),
    most=st.integers(1, 8),
    attention=st.integers(24**2, 32**2),
    rule=st.sampled_from(["norm", "dot"]),
)
def test_plan_matches_reference_best_fit_decreasing(lengths, most, attention, rule):
    def compute_loads(sequences):
        return sorted(
            (
                sum(chunk_lengths),
                len(chunk_lengths),
                int(np.dot(chunk_lengths, chunk_lengths)),
            )
            for chunk_lengths in sequences
        )

    capacity = SequenceCapacity(32, most, attention, (1, 1 / math.pi, 1 / math.e), rule)
    plan = plan_sequences(Counter(lengths), capacity)
    planned = [
        list(Counter(dict(contents)).elements())
        for contents, count in plan
        for _ in range(count)
    ]
    assert compute_loads(planned) == compute_loads(reference_packing(lengths, capacity))


def test_plan_for_trillion_chunks_is_compact_and_near_optimal():
    histogram = {length: 10**12 // (length + 300) for length in range(20, 2049)}
    plan = plan_sequences(histogram, SequenceCapacity())
    assert len(plan) <= 2 * len(histogram)
    assert (
        sum(count for _, count in plan)
        < 1.001 * sum(length * count for length, count in histogram.items()) / 2048
    )


def test_query_packs_all_chunks_with_near_minimal_sequence_count(
    spark, small_dir, ids_of
):
    expected = [
        (
            doc_id,
            chunk_index,
            2048 * chunk_index,
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
        )
        for doc_id, text in read_stored_rows(small_dir, "documents", "doc_id", "text")
        for chunk_index, ids in enumerate(itertools.batched(ids_of(text), 2048))
    ]
    result = queries.build_packed_sequences(spark, small_dir)
    assert result.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert [dtype for _, dtype in result.dtypes] == ["bigint", "int", *["bigint"] * 5]
    assert_rows(result, expected, *result.columns[:5])
    num_sequences = assert_contiguous_within_capacity(
        collect_sorted_rows(result, "sequence_id", "offset", "length"),
        SequenceCapacity(),
    )
    assert num_sequences <= math.ceil(sum(row[3] for row in expected) / 2048) + 1


def test_edge_case_rows_round_trip_within_all_capacity_limits(spark, ids_of):
    rows = [*make_edge_case_rows(), (1, "a " * 255), (2, "a " * 256)]
    capacity = SequenceCapacity(512, documents=3, attention=80_000)
    docs = with_conflicting_columns(documents(spark, rows))
    chunks_df = tokenize_and_chunk(
        docs, TextEncoder(get_tokenizer_path(queries.VOCABULARY_FILE)), piece_tokens=256
    )
    packed_df = pack_chunks(with_conflicting_columns(chunks_df), capacity)
    assert_contiguous_within_capacity(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), capacity
    )

    assembled = collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4") for sequence_id, ids in assembled
    }
    placements = collect_sorted_rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    )
    actual = Counter(
        (
            doc_id,
            chunk_index,
            *sequences[sequence_id][offset : offset + length].tolist(),
        )
        for doc_id, chunk_index, sequence_id, offset, length in placements
    )
    expected_chunks = (
        (doc_id, itertools.batched(ids_of(text), 256)) for doc_id, text in rows
    )
    assert actual == Counter(
        (doc_id, chunk_index, *ids)
        for doc_id, chunks in expected_chunks
        for chunk_index, ids in enumerate(chunks)
    )


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="fits in no sequence"):
        plan_sequences({100: 1}, SequenceCapacity(attention=9999))


def test_empty_input_returns_no_sequences(spark):
    assert (
        collect_sorted_rows(
            assemble_sequences(
                pack_chunks(queries.build_checksummed_chunks(documents(spark, [])))
            )
        )
        == []
    )
