"""Confidence intervals for each category's median session duration, using a user-level bootstrap.

The Poisson bootstrap gives each user a Poisson(1) weight in each resample. Weights are derived from a hash of
the user, so any task can compute them and reruns are deterministic. All resamples are stored in one vector per
category and distinct duration, so session rows are never replicated.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when, xxhash64

from dwellmark.functions.labels import session_duration
from dwellmark.operators.order_statistics import (
    MEDIAN_PERCENTILE,
    compute_exact_percentiles,
)
from dwellmark.operators.partitioning import repartition_by_hash
from dwellmark.sources.scratch import materialize

RESAMPLES = 1000
MIN_USERS = 30

_USERS_PER_CHUNK = 1024
_ROWS_PER_BATCH = 256
_HASH_PARTS, _PART_BITS = 4, 10
_DRAW_RANGE = 1 << 16

# Sentinel for the row holding the negated resample sizes. It sorts before every real duration.
_INITIAL_BALANCE_DURATION = -1


def median_intervals(
    sessions: DataFrame,
    level: float = 0.95,
    resamples: int = RESAMPLES,
    min_users: int = MIN_USERS,
    seed: int = 0,
) -> DataFrame:
    """Return ``user_count``, the exact lower ``duration_median``, ``median_low`` and ``median_high`` per category.

    The two bounds enclose a fraction ``level`` of the resamples' lower medians. They are null for categories with
    fewer than ``min_users`` users, where the bootstrap is unreliable.
    """
    if not 0 < level < 1 or resamples < 1:
        raise ValueError(
            f"level must lie between 0 and 1 and resamples be positive, got {level} and {resamples}"
        )
    counts = sessions.groupBy(
        "category", "user_id", session_duration().alias("duration")
    ).agg(F.count("*").alias("sessions"))
    counts = materialize(counts, "user-durations")
    user_counts = counts.groupBy("category").agg(
        count_distinct("user_id").alias("user_count")
    )
    medians = compute_exact_percentiles(
        counts,
        ["category"],
        col("duration"),
        {"duration_median": MEDIAN_PERCENTILE},
        col("sessions"),
    )

    tail_size = max(round(resamples * (1 - level) / 2), 1)
    bound_ranks = {"median_low": tail_size, "median_high": resamples + 1 - tail_size}
    bounds = (
        F.min(when(col("medians") >= rank, col("duration"))).alias(name)
        for name, rank in bound_ranks.items()
    )
    intervals = (
        _cumulative_median_counts(counts, resamples, seed)
        .groupBy("category")
        .agg(*bounds)
    )
    masked_bounds = {
        name: when(col("user_count") >= min_users, col(name)) for name in bound_ranks
    }
    return (
        user_counts.join(medians, "category")
        .join(intervals, "category")
        .withColumns(masked_bounds)
    )


def _cumulative_median_counts(
    counts: DataFrame, resamples: int, seed: int
) -> DataFrame:
    """For each category and duration, count the resamples whose median is at or below it, as ``medians``.

    A resample reaches its median once its *balance* (2 * cumulative sessions - total sessions) is non-negative.
    The range partition key includes the user, to spread a skewed category or even a single duration across tasks.
    """

    def compute_balance_deltas(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for category, category_chunks in itertools.groupby(
            _resample_session_counts(batches, resamples, seed), itemgetter(0)
        ):
            resample_sizes = np.zeros(resamples)
            for duration, duration_chunks in itertools.groupby(
                category_chunks, itemgetter(1)
            ):
                resampled_counts = sum(map(itemgetter(2), duration_chunks))
                resample_sizes += resampled_counts
                yield category, duration, (2 * resampled_counts).tobytes()
            yield category, _INITIAL_BALANCE_DURATION, (-resample_sizes).tobytes()

    def count_medians(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for category, sorted_rows in itertools.groupby(rows, itemgetter(0)):
            balance = np.zeros(resamples)
            for _, duration, delta in sorted_rows:
                balance += np.frombuffer(delta)
                if duration != _INITIAL_BALANCE_DURATION:
                    yield category, duration, np.count_nonzero(balance >= 0)

    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = ("category", "duration")
    hashed_counts = counts.select(
        *sort_cols, xxhash64("category", "user_id").alias("user"), "sessions"
    )
    partitioned_counts = hashed_counts.repartitionByRange(
        num_partitions, *sort_cols, "user"
    ).sortWithinPartitions(*sort_cols)
    deltas = _map_to_rows(
        partitioned_counts, compute_balance_deltas, "change", "binary"
    )
    return _map_to_rows(
        repartition_by_hash(deltas, "category").sortWithinPartitions(*sort_cols),
        count_medians,
        "medians",
        "bigint",
    )


def _resample_session_counts(
    batches: Iterable[pa.RecordBatch], resamples: int, seed: int
) -> Iterator[tuple]:
    """Yield (category, duration, session count per resample) for each chunk of rows sharing a category and duration."""
    for batch in batches:
        categories, durations, user_hashes, session_counts = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        group_starts = (
            np.flatnonzero(
                (categories[1:] != categories[:-1]) | (durations[1:] != durations[:-1])
            )
            + 1
        )
        chunk_bounds = sorted(
            {
                *group_starts.tolist(),
                *range(0, len(batch), _USERS_PER_CHUNK),
                len(batch),
            }
        )
        for start, stop in itertools.pairwise(chunk_bounds):
            resampled_counts = session_counts[start:stop].astype(
                float
            ) @ _bootstrap_weights(user_hashes[start:stop], resamples, seed)
            yield categories[start], int(durations[start]), resampled_counts


def _bootstrap_weights(
    user_hashes: np.ndarray, resamples: int, seed: int
) -> np.ndarray:
    """Return each user's Poisson weight in each resample, derived from the user hash by tabulation hashing."""
    hash_tables, poisson_lookup = _build_hash_tables(resamples, seed)
    partial_hashes = (
        table[(user_hashes >> part_idx * _PART_BITS) % len(table)]
        for part_idx, table in enumerate(hash_tables)
    )
    return poisson_lookup.take(functools.reduce(np.bitwise_xor, partial_hashes))


@functools.lru_cache(maxsize=1)
def _build_hash_tables(resamples: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a table of uniform draws for each hash part, and a lookup from draw to Poisson(1) count."""
    shape = _HASH_PARTS, 1 << _PART_BITS, resamples
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(12)]
    )
    poisson_lookup = np.searchsorted(
        poisson_cdf, (np.arange(_DRAW_RANGE) + 0.5) / _DRAW_RANGE
    ).astype(np.uint8)
    return (
        np.random.default_rng(seed).integers(_DRAW_RANGE, size=shape, dtype=np.uint16),
        poisson_lookup,
    )


def _map_to_rows(
    df: DataFrame, func: Callable, value_col: str, data_type: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield (category, duration, value) tuples."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in itertools.batched(func(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*rows)],
                ["category", "duration", value_col],
            )

    return df.mapInArrow(
        map_partition, f"category string, duration bigint, {value_col} {data_type}"
    )
