"""Helpers for applying vectorized functions to a text column in batches of a few megabytes."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from dwellmark.llm.arrays import (
    Ragged,
    concat_ranges,
    iter_batch_slices,
    splitmix64_mix,
)

BATCH_BYTES = 2 << 20

# Per-row overhead added to the text size, which caps the row count in a slice of very short texts.
_ROW_BYTES = 1024


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of each text: ``codes`` index into the ``vocabulary`` of distinct words."""

    vocabulary: pa.Array
    codes: Ragged


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to Arrow arrays of complete texts, producing one value per row.

    Nulls become empty strings, and invalid UTF-8 is replaced with U+FFFD. ``func`` receives about
    ``slice_bytes`` at a time, or a single longer text, so its memory use is independent of the batch size.
    Each call uses one Python worker per task, so combine all processing of a text into a single call.
    """

    @arrow_udf(return_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                pc.binary_length(batch).to_numpy() + _ROW_BYTES, slice_bytes
            ):
                yield func(pa.concat_arrays([batch[batch_slice]]).cast(pa.string()))
            # Python workers are reused across tasks, so release memory to keep idle ones from holding their peak.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()

    return map_batches(make_valid_utf8(coalesce(text.cast("string"), lit(""))))


def make_struct_array(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on runs of ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    encoded = word_lists.flatten().dictionary_encode()
    codes = Ragged.of_sizes(
        encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy()
    )
    non_empty = pc.binary_length(encoded.dictionary).to_numpy() > 0
    if not non_empty.all():
        is_word = non_empty[codes.values]
        codes = Ragged.of_sizes(codes.values[is_word], codes.sum_by_row(is_word))
    return EncodedWords(encoded.dictionary, codes)


def utf8_bytes(texts: pa.Array) -> Ragged:
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word by summing the hashes of its (position, byte) pairs."""
    word_bytes = utf8_bytes(words)
    positions = concat_ranges(
        np.ones(word_bytes.rows, np.int64), word_bytes.sizes
    ).astype(np.uint64)
    byte_hashes = splitmix64_mix(
        ((positions << np.uint64(8)) | word_bytes.values)
        * np.uint64(0x9E3779B97F4A7C15)
    )
    return word_bytes.sum_by_row(byte_hashes.view(np.int64)).view(np.uint64)


def contains_pattern(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return whether each text contains an RE2 pattern. Matching takes linear time, so it is a cheap prefilter."""
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
