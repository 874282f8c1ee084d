"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dwellmark.llm.arrays import Ragged, concat_ranges, splitmix64_mix
from dwellmark.llm.texts import hash_words, split_words, make_struct_array

_EMPTY_BIN = np.iinfo(np.uint64).max

# A sketch value stores its round number above these bits, so earlier rounds always take precedence in a bin.
_VALUE_BITS = 48


@dataclass(frozen=True)
class Sketcher:
    """Computes LSH signatures from shingles of ``shingle_words`` consecutive words, after ASCII lowercasing.

    Two sets with Jaccard similarity ``s`` share no band with probability about
    ``(1 - s ** band_width) ** bands``. With the defaults, the false negative rate is 8 per million at
    similarity 0.8, while unrelated texts at 0.05 collide fewer than 3 times per billion.
    """

    shingle_words: int = 5
    bands: int = 64
    band_width: int = 8

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_width) < 1
            or self.bands * self.band_width > 1 << 14
        ):
            raise ValueError(
                "shingle_words, bands and band_width must be positive, for a sketch of 16,384 at most"
            )

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A non-blank text with fewer than ``shingle_words`` words produces a single shingle.
        """
        vocabulary, codes = split_words(pc.ascii_lower(texts))
        word_hashes = hash_words(vocabulary)[codes.values]
        word_counts = codes.sizes
        shingle_counts = np.minimum(
            word_counts, np.maximum(word_counts - self.shingle_words + 1, 1)
        )
        starts = concat_ranges(codes.offsets[:-1], shingle_counts)
        ends = np.repeat(codes.offsets[1:], shingle_counts)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self.shingle_words):
            hashes = splitmix64_mix(
                hashes
                + word_hashes.take(starts + offset, mode="clip")
                * (starts + offset < ends)
            )
        shingles = Ragged.of_sizes(hashes, shingle_counts)
        for start, end in zip(shingles.offsets[:-1], shingles.offsets[1:]):
            hashes[start:end].sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[shingles.offsets[:-1][shingle_counts > 0]] = True
        return Ragged.of_sizes(
            hashes[is_first_occurrence].view(np.int64),
            shingles.sum_by_row(is_first_occurrence),
        )

    def describe(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_shingles``, 128-bit shingle set hash ``set_id``, and LSH ``buckets`` (one per band)."""
        sets = self.shingle_sets(texts)
        sketches = compute_similarity_sketches(
            sets, self.bands * self.band_width
        ).reshape(sets.rows, -1, self.bands)
        buckets = splitmix64_mix(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.band_width):
            buckets = splitmix64_mix(buckets + sketches[:, row])
        return make_struct_array(
            n_shingles=sets.sizes,
            set_id=[
                xxhash.xxh3_128_digest(shingles)
                for shingles in np.split(sets.values, sets.offsets[1:-1])
            ],
            buckets=Ragged.of_sizes(
                buckets.view(np.int64).ravel(), np.full(sets.rows, self.bands)
            ).to_lists(),
        )


def compute_similarity_sketches(sets: Ragged, num_bins: int) -> np.ndarray:
    """Compute a sketch of ``num_bins`` values per set.

    Two sketches match in a given bin with probability equal to the Jaccard similarity of their sets.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from
    the first round that fills it. The first ``num_bins`` rounds choose bins at random. The next
    ``num_bins`` rounds assign all elements to each bin in turn, so every bin of a non-empty set
    is filled. A set is skipped once its sketch is full, after about ``size + num_bins * log(num_bins)``
    insertions. The number of matching bins obeys the same Chernoff bounds as independent MinHash values.
    """
    sketches = np.full((sets.rows, num_bins), _EMPTY_BIN)
    seeds = splitmix64_mix(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    pending_rows = np.flatnonzero(sets.sizes)
    next_round = 0
    while len(pending_rows):
        # Process rounds in growing batches, since only small sets need many rounds.
        rounds = np.arange(
            next_round,
            min(next_round + 1 + next_round // 4, 2 * num_bins),
            dtype=np.uint64,
        )[:, None]
        elements = sets.take(pending_rows)
        hashes = splitmix64_mix(elements.values.view(np.uint64) ^ seeds[rounds])
        random_bins = (
            (hashes & np.uint64(0xFFFFFF)) * np.uint64(num_bins)
        ) >> np.uint64(24)
        bin_indices = np.where(rounds < num_bins, random_bins, rounds % num_bins).view(
            np.int64
        )
        flat_indices = np.repeat(pending_rows * num_bins, elements.sizes) + bin_indices
        values = (rounds << np.uint64(_VALUE_BITS)) | (
            hashes >> np.uint64(64 - _VALUE_BITS)
        )
        np.minimum.at(sketches.ravel(), flat_indices.ravel(), values.ravel())
        pending_rows = pending_rows[sketches[pending_rows].max(axis=1) == _EMPTY_BIN]
        next_round = next_round + len(rounds)
    return sketches
