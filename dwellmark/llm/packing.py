"""Pack tokenized documents into training sequences using best-fit decreasing vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost, which is the sum of its
squared chunk lengths. A chunk's demand on each depends only on its length. Packing is therefore
planned on the histogram of chunk lengths, whose size is bounded by the sequence length, and chunks
are then assigned to sequences by their rank among chunks of equal length. The result matches a
single best-fit pass over the whole corpus, regardless of partitioning.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    struct,
    xxhash64,
)

from dwellmark.llm.arrays import Ragged, concat_ranges
from dwellmark.llm.joins import get_unused_column_name
from dwellmark.llm.ordering import number_rows_by_label, sort_into_partitions
from dwellmark.llm.texts import map_texts
from dwellmark.llm.tokens import TextEncoder
from dwellmark.sources.scratch import materialize

_ID_BYTES = 4
_TOKENIZE_BATCH_BYTES = 6 << 20
_PLAN_COLUMNS = (
    "planned_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)

# The chunks in one sequence, as (chunk length, chunk count) pairs.
SequenceContents = tuple[tuple[int, int], ...]


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits of a sequence, and the rule for choosing the best-fit sequence for a chunk.

    ``attention`` defaults to the cost of a single chunk that fills the sequence. Residual capacities and
    demands are normalized by the limits and weighted by ``weights``. The ``norm`` rule selects the
    sequence with the smallest residual after adding the chunk. The ``dot`` rule selects the one whose
    residual has the smallest dot product with the demand.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self):
        if (
            self.limits.min() < 1
            or min(self.weights) < 0
            or self.rule not in ("norm", "dot")
        ):
            raise ValueError(
                "capacities must be positive, weights not negative, and the rule 'norm' or 'dot'"
            )

    @property
    def limits(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    def slack(self, residuals: np.ndarray, demand: np.ndarray) -> np.ndarray:
        """Score a chunk's demand against each sequence's residual capacity. Lower scores mean a tighter fit."""
        weights = np.array(self.weights) / self.limits.astype(float) ** 2
        if self.rule == "dot":
            return residuals @ (weights * demand)
        return (residuals - demand).astype(float) ** 2 @ weights


def tokenize_and_chunk(
    docs_df: DataFrame,
    encoder: TextEncoder,
    piece_tokens: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split it into chunks only if it exceeds ``piece_tokens``.

    Returns the id, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32 token ids). A null or empty text produces one chunk containing only
    ``end_id``. Rows with null or duplicate ids get no special handling. Other columns are ignored.
    """

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        encoded = encoder.encode(texts)
        token_ids = Ragged.of_sizes(
            np.insert(encoded.values, encoded.offsets[1:], end_id).astype("<u4"),
            encoded.sizes + 1,
        )
        chunk_counts = -(-token_ids.sizes // piece_tokens)
        chunk_starts = np.repeat(
            token_ids.offsets[:-1], chunk_counts
        ) + piece_tokens * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        byte_offsets = (
            np.append(chunk_starts, len(token_ids.values)) * _ID_BYTES
        ).astype(np.int32)
        chunks = pa.Array.from_buffers(
            pa.binary(),
            len(chunk_starts),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids.values)],
        )
        return Ragged.of_sizes(chunks, chunk_counts).to_lists()

    chunks = map_texts(
        col(text_col), tokenize_batch, "array<binary>", _TOKENIZE_BATCH_BYTES
    )
    return docs_df.select(
        id_col, posexplode_outer(chunks).alias("piece", "ids")
    ).select(
        id_col,
        "piece",
        (col("piece").cast("long") * piece_tokens).alias("start"),
        (octet_length("ids") / _ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def pack_chunks(
    chunks_df: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``sequence_id`` and token ``offset``, both zero-based and gapless, to :func:`tokenize_and_chunk` output.

    No sequence exceeds a capacity limit, and ``ValueError`` is raised if a single chunk would. Chunks of
    equal length are ordered by a hash of id and chunk index, which mixes the documents deterministically.
    Duplicate rows are packed separately. Existing ``sequence_id`` and ``offset`` columns are overwritten,
    and other columns are preserved. Empty input produces an empty DataFrame.
    """
    row_id_col = get_unused_column_name(chunks_df, "row")
    indexed_df = chunks_df.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    materialized_df = materialize(indexed_df, "pieces")
    lengths_df = materialized_df.select(
        col(row_id_col).alias("row"), "length", xxhash64(id_col, "piece").alias("turn")
    )
    capped_length = least("length", lit(capacity.tokens + 1))
    plan = _build_plan_table(
        plan_sequences(
            dict(lengths_df.groupBy(capped_length).count().collect()), capacity
        )
    )

    sorted_df = sort_into_partitions(lengths_df, ["length", "turn"], "place")
    ranked_df = number_rows_by_label(
        sorted_df, "place", sorted_df.select("place.*", col("length").alias("label"))
    )
    rank = col("place.number")
    length = col("length")
    relative_rank = rank - col("first_rank")
    join_condition = (
        (length == col("planned_length"))
        & (relative_rank >= 0)
        & (rank < col("end_rank"))
    )
    assignments_df = ranked_df.join(
        broadcast(chunks_df.sparkSession.createDataFrame(plan)), join_condition
    ).select(
        col("row").alias(row_id_col),
        (
            col("first_sequence")
            + call_function("div", relative_rank, col("per_sequence"))
        ).alias("sequence_id"),
        (col("first_offset") + relative_rank % col("per_sequence") * length).alias(
            "offset"
        ),
    )
    return materialized_df.join(assignments_df, row_id_col).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Group :func:`pack_chunks` output by ``sequence_id`` into concatenated ``ids``, ``documents`` and ``lengths``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "length", id_col, "ids")))
    concatenated_ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces")[id_col].alias("documents"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: SequenceCapacity
) -> list[tuple[SequenceContents, int]]:
    """Run best-fit decreasing on a histogram of chunk lengths and return (sequence layout, sequence count) pairs.

    Sequences with the same layout are processed together: the best-fit sequence remains the best until no more
    chunks of that length fit, and identical sequences are filled next. Each length adds at most two layouts.
    """
    layouts: list[SequenceContents] = []
    sequence_counts = np.zeros(2 * len(histogram), np.int64)
    residuals = np.zeros((len(sequence_counts), 3), np.int64)

    for length, remaining_chunks in sorted(histogram.items(), reverse=True):
        demand = np.array([length, 1, length**2])
        if length < 1 or (demand > capacity.limits).any():
            raise ValueError(f"a piece of {length} tokens fits in no sequence")
        while remaining_chunks:
            candidates = np.flatnonzero(
                (residuals[: len(layouts)] >= demand).all(axis=1)
            )
            best_index = (
                candidates[capacity.slack(residuals[candidates], demand).argmin()]
                if len(candidates)
                else None
            )
            layout, residual = (
                ((), capacity.limits)
                if best_index is None
                else (layouts[best_index], residuals[best_index])
            )
            chunks_per_sequence = min(int((residual // demand).min()), remaining_chunks)
            num_sequences = (
                remaining_chunks // chunks_per_sequence
                if best_index is None
                else min(
                    remaining_chunks // chunks_per_sequence,
                    int(sequence_counts[best_index]),
                )
            )
            if best_index is not None:
                sequence_counts[best_index] -= num_sequences
            if best_index is None or sequence_counts[best_index]:
                best_index = len(layouts)
                layouts.append(())
            layouts[best_index], sequence_counts[best_index], residuals[best_index] = (
                (*layout, (length, chunks_per_sequence)),
                num_sequences,
                residual - chunks_per_sequence * demand,
            )
            remaining_chunks -= num_sequences * chunks_per_sequence
    return list(zip(layouts, sequence_counts.tolist()))


def _build_plan_table(plan: list[tuple[SequenceContents, int]]) -> pa.Table:
    """Build a table mapping each length's rank ranges to sequences. Its size depends on capacity, not corpus size."""
    rows, next_rank, first_sequence = [], {}, 0
    for layout, num_sequences in plan:
        offset = 0
        for length, chunks_per_sequence in layout:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + num_sequences * chunks_per_sequence
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    chunks_per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += length * chunks_per_sequence
        first_sequence += num_sequences
    return pa.table(
        dict(
            zip(
                _PLAN_COLUMNS,
                np.array(rows, np.int64).reshape(-1, len(_PLAN_COLUMNS)).T,
            )
        )
    )
