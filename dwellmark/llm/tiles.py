"""Pairwise comparison within groups of any size, without materializing the pairs.

Each group is split into blocks of bounded load. A *tile* is a pair of blocks, or a block paired with
itself. Each tile is compared within a single task and outputs at most one row per member.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
)

from dwellmark.llm.arrays import find_component_roots
from dwellmark.llm.joins import BROADCAST_ROWS, salted_join, get_shuffle_partitions
from dwellmark.operators.partitioning import repartition_by_hash
from dwellmark.sources.scratch import materialize

# Possible results of comparing two members. APART and LINKED equal False and True.
APART, LINKED, UNDECIDED = range(3)

_COHORT_BITS = 32
_SUMMARY = "group long, node long, links long, root long, undecided boolean"

# Minimum block size, as a fraction of a full block. Blocks shrink when there are too few to occupy every task.
_SMALLEST_BLOCK = 1 / 8


def link_members(
    members: DataFrame,
    load: Column,
    settled: Callable[[Column, Column], Column],
    linked: Callable[[pa.Table, pa.Table], np.ndarray],
) -> DataFrame:
    """Find matching rows within each ``group``.

    ``members`` must have long ``group`` and ``node`` columns, an int ``cohort`` and any columns that ``linked``
    needs to return the match matrix for two blocks. ``settled`` identifies cohort pairs that can be skipped
    because their members are known to be connected or known not to match. This keeps the work linear for a
    huge group of duplicates. ``load`` is the fraction of a block's capacity that a row uses.

    Returns one row per tile and ``node`` with at least one matching or undecided pair: its ``group``, its match
    count (``links``), the smallest node connected to it (``root``), and whether any of its pairs is ``undecided``.
    """
    layout = materialize(_plan_tile_layout(members, load, settled), "tile-layout")
    join_keys = ["group", "cohort"]
    if (layout.agg(F.sum(size("partners"))).first()[0] or 0) <= BROADCAST_ROWS:
        with_layout = members.join(broadcast(layout), join_keys)
    else:
        with_layout = salted_join(members, layout, join_keys, col("node"))
    tile_members = (
        with_layout.withColumn(
            "block", _block(col("cohort"), pmod(F.hash("node"), col("blocks")))
        )
        .withColumn("partner", explode("partners"))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("cohort", "blocks", "partners", "partner")
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        left, right = (
            tile.filter(pc.equal(tile["block"], tile[side])) for side in ("low", "high")
        )
        match_matrix = linked(left, right)
        group = tile["group"][0].as_py()
        if tile["low"][0] == tile["high"][0]:
            return _summarize_matches(
                group, left["node"].to_numpy(), np.triu(match_matrix, 1)
            )
        return _summarize_matches(
            group, np.concatenate([left["node"], right["node"]]), match_matrix
        )

    tile_key = ("group", "low", "high")
    return (
        repartition_by_hash(tile_members, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(compare_tile, _SUMMARY)
    )


def _plan_tile_layout(
    members: DataFrame, load: Column, settled: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return the block count (``blocks``) and blocks to compare against (``partners``) per ``group`` and ``cohort``.

    Cohorts with nothing to compare are omitted.
    """
    loads = members.groupBy("group", "cohort").agg(F.sum(load).alias("load"))
    load_per_task = loads.agg(F.sum("load")).scalar() / get_shuffle_partitions(members)
    n_blocks = ceil(
        col("load") / least(greatest(load_per_task, lit(_SMALLEST_BLOCK)), lit(1))
    )
    cohorts = loads.withColumn("blocks", n_blocks).groupBy("group")
    cohorts = cohorts.agg(collect_list(struct("cohort", "blocks")).alias("cohorts"))
    candidate_cohorts = F.filter(
        "cohorts", lambda other: ~settled(col("cohort"), other.cohort)
    )
    candidate_blocks = transform(
        candidate_cohorts,
        lambda other: sequence(
            _block(other.cohort, lit(0)), _block(other.cohort, other.blocks - 1)
        ),
    )
    return (
        cohorts.select("group", "cohorts", inline("cohorts"))
        .select(
            "group", "cohort", "blocks", flatten(candidate_blocks).alias("partners")
        )
        .filter(size("partners") > 0)
    )


def _block(cohort: Column, block_index: Column) -> Column:
    return shiftleft(cohort.cast("long"), _COHORT_BITS) + block_index


def _summarize_matches(
    group: int, nodes: np.ndarray, match_matrix: np.ndarray
) -> pa.Table:
    """Aggregate ``match_matrix`` per node. Its rows map to the leading ``nodes``, its columns to the trailing ones."""
    rows, columns = np.nonzero(match_matrix)
    pairs = np.stack([rows, columns + len(nodes) - match_matrix.shape[1]])
    is_match = match_matrix[rows, columns] == LINKED
    n_matches, n_undecided = (
        np.bincount(pairs[:, mask].ravel(), minlength=len(nodes))
        for mask in (is_match, ~is_match)
    )
    summary = {
        "node": nodes,
        "links": n_matches,
        "root": find_component_roots(nodes, *pairs[:, is_match]),
        "undecided": n_undecided > 0,
    }
    return pa.table({"group": np.full(len(nodes), group)} | summary).filter(
        n_matches + n_undecided > 0
    )
