"""NumPy helpers for ragged arrays within a task, stored as flat values plus row offsets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_PAIR_BATCH_SIZE = 1 << 20
_COLUMN_BATCH_SIZE = 1024

# Enumerating one pair costs about as much as processing this many cells in a matrix multiplication.
_CELLS_PER_PAIR = 256


class Ragged(NamedTuple):
    """Ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from an Arrow list column, treating null lists as empty rows."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(zero_copy_only=False), sizes)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(self.rows), self.sizes)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        sizes = self.sizes[row_indices]
        return self.of_sizes(
            self.values[concat_ranges(self.offsets[row_indices], sizes)], sizes
        )

    def sum_by_row(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one integer weight per value."""
        return np.diff(
            np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])[self.offsets]
        )


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``; an oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as zero-based integer codes, in order of first appearance."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def count_intersections(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the pairwise intersection sizes between the left and right sets.

    Rare values are counted with an inverted index, and frequent values with a matrix multiplication.
    """
    codes = factorize(np.concatenate([left.values, right.values]))
    left_codes, right_codes = np.split(codes, [len(left.values)])
    left_rows, right_rows = left.owners, right.owners
    num_codes = codes.max(initial=-1) + 1
    right_freqs = np.bincount(right_codes, minlength=num_codes)
    is_frequent = (
        np.bincount(left_codes, minlength=num_codes) * right_freqs * _CELLS_PER_PAIR
        > left.rows * right.rows
    )
    counts = np.zeros((left.rows, right.rows), np.int64)

    postings = Ragged.of_sizes(right_rows[np.argsort(right_codes)], right_freqs)
    rare_indices = np.flatnonzero(~is_frequent[left_codes])
    for batch in iter_batch_slices(
        right_freqs[left_codes[rare_indices]], _PAIR_BATCH_SIZE
    ):
        matches = postings.take(left_codes[rare_indices[batch]])
        flat_indices = (
            np.repeat(left_rows[rare_indices[batch]] * right.rows, matches.sizes)
            + matches.values
        )
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)

    code_to_col = np.where(is_frequent, np.cumsum(is_frequent) - 1, -1)
    num_cols = int(is_frequent.sum())
    for start in range(0, num_cols, _COLUMN_BATCH_SIZE):
        batch_size = min(_COLUMN_BATCH_SIZE, num_cols - start)
        left_matrix = _build_incidence_matrix(
            left_rows, code_to_col[left_codes] - start, (left.rows, batch_size)
        )
        right_matrix = _build_incidence_matrix(
            right_rows, code_to_col[right_codes] - start, (right.rows, batch_size)
        )
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _build_incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    in_bounds = (columns >= 0) & (columns < shape[1])
    matrix = np.zeros(shape, np.float32)
    matrix[rows[in_bounds], columns[in_bounds]] = 1
    return matrix


def find_component_roots(
    nodes: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component. Edges are given as indices into ``nodes``."""
    node_ids, inverse = np.unique(nodes, return_inverse=True)
    parent = np.arange(len(node_ids))
    sources = inverse[sources]
    targets = inverse[targets]
    while len(sources):
        np.minimum.at(
            parent, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
        roots_differ = parent[sources] != parent[targets]
        sources = parent[sources[roots_differ]]
        targets = parent[targets[roots_differ]]
    return node_ids[parent[inverse]]
