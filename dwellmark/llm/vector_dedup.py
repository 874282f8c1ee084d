"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's *signature* is its nearest pivots, ordered by distance. The vector is added to the posting
lists of the first few. Vectors in the same list whose signatures share enough pivots are candidate pairs,
which are verified by cosine similarity (Amato and Savino, 2008; Tellez, Chávez and Navarro, 2011).

Posting lists store int8-quantized vectors with their quantization error, which is enough to accept or
reject most candidates by the triangle inequality. Full-precision vectors are fetched only for borderline
pairs, so the result matches verification by exact cosine similarity.

Pivots are seeded random directions. Recall therefore depends only on cosine similarity, and a dense
cluster cannot attract extra pivots that would make its members' signatures unstable.

Each pivot is the sum of one direction from each of two small tables, and pivots are ranked by inner product.
The nearest sums consist of the nearest directions, so a billion pivots can be ranked without enumerating them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    rand,
)

from dwellmark.llm.arrays import Ragged, count_intersections
from dwellmark.llm.joins import salted_join
from dwellmark.llm.samples import bounded_sample
from dwellmark.llm.texts import make_struct_array
from dwellmark.llm.tiles import APART, LINKED, UNDECIDED, link_members
from dwellmark.operators.components import connected_components
from dwellmark.sources.scratch import materialize

_TABLE_DIRECTIONS = 1 << 15
_FEWEST_PIVOTS = 64
_MOST_PIVOTS = _TABLE_DIRECTIONS**2
_BLOCK_VECTORS = 1024
_CELLS_AT_ONCE = 1 << 21

# Pivots that share a direction are correlated. Add this many posting lists per doubling of pivots to maintain recall.
_LISTS_PER_DOUBLING = 3

# Above this candidate density in a tile, one matrix product is faster than verifying pairs individually.
_DENSE_CANDIDATES = 1 / 256

# Upper bound on the floating-point error in a distance between unit vectors.
_ARITHMETIC_ERROR = 1e-6


@dataclass(frozen=True)
class PivotIndex:
    """Configuration of the pivot-permutation index.

    A vector's signature holds the ``signature_length`` nearest of the ``pivots``, and the vector is added to
    the posting lists of the nearest ``lists``. Candidate pairs share a list and at least ``min_shared`` pivots.
    """

    pivots: int
    signature_length: int = 16
    lists: int = 8
    min_shared: int = 3
    seed: int = 0
    _tables: dict[int, list[np.ndarray]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self):
        if not all(
            1 <= setting <= self.signature_length <= self.pivots
            for setting in (self.lists, self.min_shared)
        ):
            raise ValueError(
                "lists and min_shared must lie from 1 to signature_length, and that at or below pivots"
            )
        if self.pivots > _MOST_PIVOTS or self.pivots % self.table_size:
            raise ValueError(
                f"over {_TABLE_DIRECTIONS} pivots must be a multiple of that, and at most {_MOST_PIVOTS}"
            )

    @classmethod
    def for_rows(cls, row_count: int, seed: int = 0) -> "PivotIndex":
        """Choose settings that give over 95% recall at cosine similarity 0.9 and nearly 100% at 0.95.

        Up to 20 billion rows, the average posting list fits in one block, so per-row cost grows only logarithmically.
        """
        pivots = min(max(8 * math.isqrt(row_count), _FEWEST_PIVOTS), _TABLE_DIRECTIONS)
        lists = cls.lists
        while row_count * lists > pivots * _BLOCK_VECTORS and pivots < _MOST_PIVOTS:
            pivots = 1 << pivots.bit_length()
            lists += _LISTS_PER_DOUBLING * (pivots > _TABLE_DIRECTIONS)
        return cls(pivots, 2 * lists, lists, seed=seed)

    @property
    def table_size(self) -> int:
        return min(self.pivots, _TABLE_DIRECTIONS)

    def tables(self, dimension: int) -> list[np.ndarray]:
        """Return two tables of unit vectors. Pivot ``i + j * table_size`` is row i of the first plus row j of the second."""
        if dimension not in self._tables:
            rng = np.random.default_rng([self.seed, dimension])
            sizes = self.table_size, self.pivots // self.table_size
            self._tables[dimension] = [
                _l2_normalize(rng.standard_normal((size, dimension), np.float32))
                for size in sizes
            ]
        return self._tables[dimension]

    def signatures(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the nearest pivots of each unit vector, nearest first."""
        (first_indices, first_distances), (second_indices, second_distances) = (
            _k_smallest(
                -unit_vectors.astype(np.float32) @ table.T, self.signature_length
            )
            for table in self.tables(unit_vectors.shape[1])
        )
        distances = (
            second_distances[:, :, None].astype(np.float64)
            + first_distances[:, None, :]
        )
        pivots = (
            second_indices[:, :, None] * self.table_size + first_indices[:, None, :]
        )
        nearest, _ = _k_smallest(
            distances.reshape(len(unit_vectors), -1), self.signature_length
        )
        return np.take_along_axis(pivots.reshape(len(unit_vectors), -1), nearest, 1)

    def candidates(self, pivot: int, left: Ragged, right: Ragged) -> np.ndarray:
        """Return the candidate pair mask for this pivot's list. A pair counts only in its lowest-numbered shared list."""

        def get_lower_lists(signatures: Ragged) -> Ragged:
            list_ids = signatures.values.reshape(-1, self.signature_length)[
                :, : self.lists
            ]
            return Ragged.of_sizes(
                list_ids[list_ids < pivot], (list_ids < pivot).sum(axis=1)
            )

        shares_lower_list = (
            count_intersections(get_lower_lists(left), get_lower_lists(right)) > 0
        )
        return (
            count_intersections(left, right) >= self.min_shared
        ) & ~shares_lower_list


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    index: PivotIndex | None = None,
    cluster_sample_size: int = 2048,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row: the id, ``n_links`` (the number of directly linked rows), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether its id equals ``component_id``).
    Every row is indexed, and no pair below the threshold is linked. Other columns are ignored.
    ``index`` defaults to :meth:`PivotIndex.for_rows`.

    Centroids of large clusters are estimated from ``cluster_sample_size`` sampled rows. All vectors within
    half the threshold angle of a centroid are linked by the triangle inequality, so these links are
    counted without pairwise comparison. Sampling is only a performance optimization.

    Null, empty and zero vectors, and those with a null or non-finite component, are never linked. Neither are
    vectors of different dimensions. Duplicate rows link to each other like any identical vectors.
    ``component_id`` is null only if every id in the component is null. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    vector_type = (
        "array<float>"
        if dict(vectors.dtypes).get(vector_col) == "array<float>"
        else "array<double>"
    )
    df = vectors.select(
        col(id_col).alias("id"), col(vector_col).cast(vector_type).alias("vector")
    )
    index = index or PivotIndex.for_rows(df.count())
    indexed = materialize(
        _index_vectors(df, index, threshold, cluster_sample_size), "pivot-index"
    )
    links = _find_posting_list_edges(indexed, index, threshold)

    clustered = indexed.filter(col("crowd") > 0)
    clusters = clustered.groupBy("crowd").agg(
        F.min("node").alias("first"), (count("*") - 1).alias("fellows")
    )
    clusters = broadcast(
        clusters
    )  # Safe to broadcast: at most one row per sampled vector
    edges = links.select("node", "root").union(
        clustered.join(clusters, "crowd").select("node", "first")
    )
    n_links = coalesce("links", lit(0)) + coalesce("fellows", lit(0))
    node_roots = (
        indexed.join(clusters, "crowd", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(edges.toDF("source", "target")), "node", "left")
        .select(
            "id",
            "node",
            n_links.alias("n_links"),
            coalesce("root", "node").alias("root"),
        )
    )
    node_roots = materialize(node_roots, "rooted")
    components = node_roots.groupBy("root").agg(F.min("id").alias("component_id"))
    return salted_join(node_roots, components, ["root"], col("node")).select(
        col("id").alias(id_col),
        "n_links",
        "component_id",
        col("id").eqNullSafe(col("component_id")).alias("kept"),
    )


def _index_vectors(
    df: DataFrame, index: PivotIndex, threshold: float, cluster_sample_size: int
) -> DataFrame:
    """Add a unique ``node`` id, the ``signature`` (empty for an invalid vector) and ``crowd`` (cluster id, 0 if none)."""
    half_angle_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
    sample = bounded_sample(
        df.select("vector"), cluster_sample_size, rand(index.seed)
    ).toArrow()["vector"]
    centroids_by_dim = _find_cluster_centroids(sample, half_angle_cosine)

    @arrow_udf("signature array<int>, crowd int")
    def index_batch(batch: pa.Array) -> pa.Array:
        signatures = np.full((len(batch), index.signature_length), -1, np.int32)
        assignments = np.zeros(len(batch), np.int32)
        for positions, unit_vectors in _iter_normalized_batches(
            batch, _CELLS_AT_ONCE // index.table_size
        ):
            signatures[positions] = index.signatures(unit_vectors)
            if unit_vectors.shape[1] in centroids_by_dim:
                cluster_ids, centroids = centroids_by_dim[unit_vectors.shape[1]]
                in_cluster = unit_vectors @ centroids.T >= half_angle_cosine
                assignments[positions] = cluster_ids[
                    in_cluster.argmax(axis=1)
                ] * in_cluster.any(axis=1)
        is_valid = signatures >= 0
        return make_struct_array(
            signature=Ragged.of_sizes(
                signatures[is_valid], is_valid.sum(axis=1)
            ).to_lists(),
            crowd=assignments,
        )

    indexed = df.withColumn("entry", index_batch("vector"))
    return indexed.select(
        "id", "vector", "entry.*", monotonically_increasing_id().alias("node")
    )


def _find_cluster_centroids(
    sample: pa.ChunkedArray, min_cosine: float
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimension to the positive ids and normalized centroids of the sample's clusters, largest first."""
    centroids_by_dim = {}
    for positions, unit_vectors in _iter_normalized_batches(
        sample, max(len(sample), 1)
    ):
        is_neighbor = unit_vectors @ unit_vectors.T >= min_cosine
        unassigned = np.ones(len(unit_vectors), bool)
        cluster_ids = []
        centroids = []
        for row in np.argsort(-is_neighbor.sum(axis=1), kind="stable"):
            in_cluster = is_neighbor[row] & unassigned
            if unassigned[row] and in_cluster.sum() >= 3:
                cluster_ids.append(positions[row] + 1)
                centroids.append(unit_vectors[in_cluster].mean(axis=0))
                unassigned &= ~in_cluster
        if cluster_ids:
            centroids_by_dim[unit_vectors.shape[1]] = np.array(
                cluster_ids
            ), _l2_normalize(np.array(centroids))
    return centroids_by_dim


def _find_posting_list_edges(
    indexed: DataFrame, index: PivotIndex, threshold: float
) -> DataFrame:
    """Build posting lists, one set per vector dimension, and verify the candidate pairs in each list."""

    def is_same_cluster(left_cluster: Column, right_cluster: Column) -> Column:
        return (left_cluster == right_cluster) & (left_cluster > 0)

    posting = _encode_posting(index).alias("posting")
    load = lit(1 / _BLOCK_VECTORS)
    entries = indexed.select(
        "node", col("crowd").alias("cohort"), posting, "signature", "vector"
    )
    group_key = F.size("vector").cast("long") * index.pivots + col("pivot")
    postings = entries.withColumn(
        "pivot", explode(F.slice("signature", 1, index.lists))
    )
    members = postings.select(group_key.alias("group"), "node", "cohort", "posting")
    links = materialize(
        link_members(
            members,
            load,
            is_same_cluster,
            partial(_compare_quantized_vectors, index, threshold),
        ),
        "links",
    )

    borderline_nodes = links.filter("undecided").select("group", "node")
    if borderline_nodes.isEmpty():
        return links
    borderline_vectors = materialize(
        borderline_nodes.distinct().join(indexed, "node"), "borderline-vectors"
    )
    members = borderline_vectors.select(
        "group", "node", col("crowd").alias("cohort"), posting, "vector"
    )
    verified_links = link_members(
        members,
        load,
        is_same_cluster,
        partial(_verify_borderline_pairs, index, threshold),
    )
    return links.union(materialize(verified_links, "borderline-links"))


def _posting_dtype(index: PivotIndex, dimension: int) -> np.dtype:
    """Return the dtype of a posting: ``signature``, quantization error (``blur``) and quantized vector (``code``)."""
    pivot_dtype = "<u2" if index.pivots <= 1 << 16 else "<u4"
    return np.dtype(
        [
            ("signature", pivot_dtype, (index.signature_length,)),
            ("blur", "<f4"),
            ("code", "i1", (dimension,)),
        ]
    )


def _encode_posting(index: PivotIndex) -> Column:
    """Encode each indexed vector as a binary posting, or null if the vector is invalid."""

    @arrow_udf("binary")
    def encode(vectors: pa.Array, signatures: pa.Array) -> pa.Array:
        encoded = np.full(len(vectors), None)
        for positions, unit_vectors in _iter_normalized_batches(
            vectors, _BLOCK_VECTORS
        ):
            codes = np.rint(
                unit_vectors
                * np.iinfo(np.int8).max
                / np.abs(unit_vectors).max(axis=1, keepdims=True)
            )
            postings = np.empty(
                len(unit_vectors), _posting_dtype(index, unit_vectors.shape[1])
            )
            postings["signature"] = (
                Ragged.of_lists(signatures)
                .take(positions)
                .values.reshape(len(unit_vectors), -1)
            )
            postings["blur"], postings["code"] = (
                np.linalg.norm(unit_vectors - _l2_normalize(codes), axis=1),
                codes,
            )
            encoded[positions] = postings.view(f"V{postings.itemsize}").astype(object)
        return pa.array(encoded, pa.binary())

    return encode("vector", "signature")


def _compare_quantized_vectors(
    index: PivotIndex, threshold: float, left: pa.Table, right: pa.Table
) -> np.ndarray:
    """Classify pairs from two blocks of a posting list as ``LINKED``, ``APART`` or ``UNDECIDED`` using quantized vectors."""
    statuses = np.full((len(left), len(right)), APART, np.int8)
    if not statuses.size:
        return statuses
    dimension, pivot = divmod(left["group"][0].as_py(), index.pivots)
    dtype = _posting_dtype(index, dimension)
    left_postings, right_postings = (
        np.frombuffer(b"".join(block["posting"].to_numpy()), dtype)
        for block in (left, right)
    )
    signatures = (
        Ragged.of_sizes(
            block["signature"].astype(np.int32).ravel(),
            np.full(len(block), index.signature_length),
        )
        for block in (left_postings, right_postings)
    )
    rows, columns = np.nonzero(index.candidates(pivot, *signatures))
    excess_distance = _cosine_to_euclidean(
        _compute_cosines(left_postings["code"], right_postings["code"], rows, columns)
    ) - _cosine_to_euclidean(threshold)
    error_bound = (
        left_postings["blur"][rows]
        + right_postings["blur"][columns]
        + _ARITHMETIC_ERROR
    )
    statuses[rows, columns] = np.select(
        [excess_distance > error_bound, excess_distance < -error_bound],
        [APART, LINKED],
        UNDECIDED,
    )
    return statuses


def _verify_borderline_pairs(
    index: PivotIndex, threshold: float, left: pa.Table, right: pa.Table
) -> np.ndarray:
    """Return a mask of the ``UNDECIDED`` pairs whose full-precision vectors meet the threshold."""
    links = _compare_quantized_vectors(index, threshold, left, right) == UNDECIDED
    if links.any():
        left_vectors, right_vectors = (
            Ragged.of_lists(block["vector"]).values.reshape(len(block), -1)
            for block in (left, right)
        )
        rows, columns = np.nonzero(links)
        links[rows, columns] = (
            _compute_cosines(left_vectors, right_vectors, rows, columns) >= threshold
        )
    return links


def _compute_cosines(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarities of ``left[rows]`` and ``right[columns]`` in double precision."""
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    if len(rows) > _DENSE_CANDIDATES * len(left) * len(right):
        dot_products = (left @ right.T)[rows, columns]
    else:
        dot_products = np.einsum("ij,ij->i", left[rows], right[columns])
    return dot_products / np.sqrt(
        (left * left).sum(axis=1)[rows] * (right * right).sum(axis=1)[columns]
    )


def _k_smallest(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of up to ``k`` smallest entries per row, in ascending order."""
    unsorted_columns = np.argpartition(values, min(k, values.shape[1]) - 1)[:, :k]
    columns = np.take_along_axis(
        unsorted_columns,
        np.lexsort((unsorted_columns, np.take_along_axis(values, unsorted_columns, 1))),
        1,
    )
    return columns, np.take_along_axis(values, columns, 1)


def _cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _iter_normalized_batches(
    lists: pa.Array | pa.ChunkedArray, most: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and L2-normalized values of valid vectors, in same-dimension batches of up to ``most``."""
    vectors = Ragged.of_lists(lists)
    is_valid = (vectors.sum_by_row(~np.isfinite(vectors.values)) == 0) & (
        vectors.sum_by_row(vectors.values != 0) > 0
    )
    for dimension in np.unique(vectors.sizes[is_valid]):
        dim_positions = np.flatnonzero(is_valid & (vectors.sizes == dimension))
        for positions in np.split(dim_positions, range(most, len(dim_positions), most)):
            yield positions, _l2_normalize(
                _rescale_vectors(vectors.take(positions).values.reshape(-1, dimension))
            )


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and scale by a power of two, which is exact and prevents overflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
