"""Exact session co-occurrence counts for product pairs, for sessions of any size.

A *basket* is the set of products in one session. Most are tiny, but a shared account's basket can
span the whole catalogue, so there are two strategies:

* A narrow basket is exploded into pairs, which multiplies its rows by at most a small constant.
* A wide basket is never exploded into pairs. Products with the same wide baskets and the same session
  count form a *family*, identified by its first product name. Families are hashed into blocks, and each
  pair of blocks is a *tile*, computed as a product of incidence matrices with one row per basket.

Blocks get smaller when there are many wide baskets, so a tile's counts are always complete, and
only the cells selected by the caller's predicate are emitted.
"""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dwellmark.columns import SESSION_START_COL
from dwellmark.operators.partitioning import repartition_by_hash
from dwellmark.sources.scratch import materialize

# Pickle this module by value so that executors can run the tile UDF without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASKET = ("user_id", SESSION_START_COL)

_SIDE = ("product", "session_count", "family")
_PAIR = ("product", "session_count", "other_product", "other_session_count")
_CELL = ("family", "other_family")
_BASKETS_AT_ONCE = 4096


@dataclass(frozen=True)
class TileLayout:
    """Tuning parameters that control how the work is partitioned. They do not affect the result.

    A block has about ``block_products`` families, or fewer if their wide-basket counts sum to over ``shard_items``.
    """

    narrow_products: int = 16
    block_products: int = 1024
    shard_items: int = 2_000_000


class Tile(NamedTuple):
    """Wide-basket co-occurrence counts between row families and column families, both sorted by name."""

    group: dict
    shared: np.ndarray
    row_sessions: np.ndarray
    column_sessions: np.ndarray


def count_pairs(
    items: DataFrame,
    group: Sequence[str],
    cell_filter: Callable[[Tile], np.ndarray],
    layout: TileLayout = TileLayout(),
    per_family: int | None = None,
    best: int | None = None,
) -> DataFrame:
    """Return exact co-occurrence counts for ordered pairs of different products in a ``group`` that share a session.

    ``items`` must contain distinct rows of the group columns, the basket columns and ``product``; it is
    scanned several times. The result has the group columns, ``product``, ``other_product``, their
    respective ``session_count`` and ``other_session_count``, and ``shared_sessions``.

    Every pair that shares a narrow basket is returned, so the caller must still filter the result. For the other
    pairs, ``cell_filter`` returns a mask of the cells to keep. A selected cell pairs each product of its row family
    with the first ``per_family`` products of its column family, and each product keeps the top ``best`` of these
    by count, then name. Both limits include the product itself, and None means no limit.
    """
    basket_keys = [*group, *BASKET]
    product_keys = [*group, "product"]
    basket_sizes = items.groupBy(*basket_keys).agg(count("*").alias("width"))
    wide_baskets = materialize(
        basket_sizes.filter(col("width") > layout.narrow_products), "wide-baskets"
    )
    flagged = items.join(wide_baskets, basket_keys, "left")
    catalogue = materialize(
        _build_product_catalogue(flagged, group, layout), "catalogue"
    )
    basket_items = flagged.join(catalogue, product_keys)
    narrow_pairs = materialize(
        _count_narrow_pairs(basket_items.filter(col("width").isNull()), group),
        "narrow-pairs",
    )
    wide_tiles = _build_wide_tiles(
        basket_items.filter(
            col("width").isNotNull() & (col("product") == col("family"))
        ),
        group,
    )
    cells = materialize(
        _count_tile_cells(wide_tiles, narrow_pairs, group, cell_filter), "cells"
    )

    products = catalogue.filter(col("family").isNotNull()).select(*group, *_SIDE)
    other_products = _top_n_per_group(
        products, [*group, "family"], per_family, "product"
    )
    other_products = other_products.toDF(*group, *(f"other_{name}" for name in _SIDE))
    candidates = cells.filter("selected").join(other_products, [*group, "other_family"])
    candidates = _top_n_per_group(
        candidates, [*group, "family"], best, desc("wide"), "other_product"
    )
    wide_pairs = products.join(candidates, [*group, "family"]).filter(
        col("product") != col("other_product")
    )
    return (
        narrow_pairs.join(cells, [*group, *_CELL], "left")
        .select(
            *group,
            *_PAIR,
            (col("narrow") + coalesce("wide", lit(0))).alias("shared_sessions"),
        )
        .union(wide_pairs.select(*group, *_PAIR, "wide"))
        .groupBy(*group, *_PAIR)
        .agg(F.max("shared_sessions").alias("shared_sessions"))
    )


def _top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int | None, *order: Column | str
) -> DataFrame:
    if n is None:
        return df
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n).drop("place")


def _build_product_catalogue(
    items: DataFrame, group: Sequence[str], layout: TileLayout
) -> DataFrame:
    """Return each product's session count and, if it is in a wide basket, its ``family`` and ``block``.

    A set of wide baskets is identified by its size and a 128-bit fingerprint.
    """
    hashes = (
        bit_xor(when(col("width").isNotNull(), xxhash64(lit(seed), *BASKET)))
        for seed in (1, 2)
    )
    products = items.groupBy(*group, "product").agg(
        count("*").alias("session_count"),
        struct(count("width").alias("size"), *hashes).alias("baskets"),
    )
    products = materialize(products, "products")
    family_keys = [*group, "session_count", "baskets"]
    families = products.filter(col("baskets.size") > 0).groupBy(*family_keys)
    families = families.agg(
        F.min("product").alias("family"), (count("*") == 1).alias("alone")
    )
    num_blocks = greatest(
        count("*") / layout.block_products, F.sum("baskets.size") / layout.shard_items
    )
    block_counts = families.groupBy(*group).agg(ceil(num_blocks).alias("blocks"))
    family_blocks = families.join(block_counts, list(group)).withColumn(
        "block", pmod(xxhash64("family"), "blocks")
    )
    return products.join(family_blocks, family_keys, "left").select(
        *group, *_SIDE, "alone", "block"
    )


def _count_narrow_pairs(basket_items: DataFrame, group: Sequence[str]) -> DataFrame:
    fields = (*_SIDE, "block")
    return (
        basket_items.groupBy(*group, *BASKET)
        .agg(collect_list(struct(*fields)).alias("members"))
        .withColumn("one", explode("members"))
        .withColumn("other", explode("members"))
        .filter(col("one.product") != col("other.product"))
        .groupBy(
            *group,
            *(col("one")[name].alias(name) for name in fields),
            *(col("other")[name].alias(f"other_{name}") for name in fields),
        )
        .agg(count("*").alias("narrow"))
    )


def _build_wide_tiles(basket_items: DataFrame, group: Sequence[str]) -> DataFrame:
    """List each wide basket's families in a tile's two blocks, collapsing identical rows into a ``baskets`` count."""
    basket_keys = [*group, *BASKET]
    row_blocks = (
        basket_items.groupBy(*basket_keys, "block")
        .agg(
            sort_array(collect_list(struct("family", "session_count", "alone"))).alias(
                "members"
            )
        )
        .withColumn(
            "other_block", collect_list("block").over(Window.partitionBy(*basket_keys))
        )
        .repartition(*basket_keys, "block")
        .withColumn("other_block", explode("other_block"))
    )
    column_blocks = row_blocks.select(
        *basket_keys,
        col("other_block").alias("block"),
        col("block").alias("other_block"),
        col("members").alias("other_members"),
    )
    tiles = row_blocks.join(column_blocks, [*basket_keys, "block", "other_block"])
    return tiles.groupBy(
        *group, "block", "other_block", "members", "other_members"
    ).agg(count("*").alias("baskets"))


def _count_tile_cells(
    wide_tiles: DataFrame,
    narrow_pairs: DataFrame,
    group: Sequence[str],
    cell_filter: Callable[[Tile], np.ndarray],
) -> DataFrame:
    """Count the ``wide`` baskets shared by two families, for cells that are ``selected`` or needed by a narrow pair."""
    tile_keys = [*group, "block", "other_block"]
    required_cells = (
        narrow_pairs.select(*tile_keys, *_CELL).dropna(subset=_CELL).distinct()
    )
    schema = (
        required_cells.select(*group, *_CELL).schema.toDDL()
        + ", wide bigint, selected boolean"
    )

    def count_tile(
        key: tuple, wide_table: pa.Table, required_table: pa.Table
    ) -> pa.Table:
        return _count_tile(
            dict(zip(group, key)), wide_table, required_table, cell_filter
        )

    # Both sides derive from the same DataFrame; re-alias the columns to avoid ambiguous references.
    grouped_tiles, required_cells = (
        repartition_by_hash(df.toDF(*df.columns), *tile_keys).groupBy(*tile_keys)
        for df in (wide_tiles, required_cells)
    )
    return grouped_tiles.cogroup(required_cells).applyInArrow(count_tile, schema)


class _TileAxis:
    """The families along one axis of a tile, indexed in name order."""

    def __init__(self, baskets: pa.ChunkedArray):
        names, session_counts, is_singleton = (
            pc.list_flatten(baskets).combine_chunks().flatten()
        )
        self.names = pc.unique(names).sort()
        first_indices = pc.index_in(self.names, names)
        self.sessions, self.alone = (
            values.take(first_indices).to_numpy(zero_copy_only=False)
            for values in (session_counts, is_singleton)
        )
        self._member_codes = self.codes(names)
        self._member_baskets = pc.list_parent_indices(baskets).to_numpy()

    def codes(self, names: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the index of each family, or -1 if it is not on this axis."""
        return pc.index_in(names, self.names).fill_null(-1).to_numpy()

    def incidence(self, offset: int, num_baskets: int) -> np.ndarray:
        """Return the 0/1 basket-by-family incidence matrix for ``num_baskets`` baskets starting at ``offset``."""
        batch = slice(
            *np.searchsorted(self._member_baskets, [offset, offset + num_baskets])
        )
        matrix = np.zeros((num_baskets, len(self.names)))
        matrix[self._member_baskets[batch] - offset, self._member_codes[batch]] = 1
        return matrix


def _count_tile(
    group: dict[str, pa.Scalar],
    wide_table: pa.Table,
    required_table: pa.Table,
    cell_filter: Callable[[Tile], np.ndarray],
) -> pa.Table:
    row_axis = _TileAxis(wide_table["members"])
    col_axis = _TileAxis(wide_table["other_members"])
    counts = np.zeros((len(row_axis.names), len(col_axis.names)), dtype=np.int64)
    for offset in range(0, len(wide_table), _BASKETS_AT_ONCE):
        basket_counts = wide_table["baskets"][
            offset : offset + _BASKETS_AT_ONCE
        ].to_numpy()
        weighted = row_axis.incidence(offset, len(basket_counts)).T * basket_counts
        counts += (weighted @ col_axis.incidence(offset, len(basket_counts))).astype(
            np.int64
        )

    diagonal_idx = col_axis.codes(row_axis.names)
    is_self_pair = row_axis.alone & (diagonal_idx >= 0)
    counts[is_self_pair, diagonal_idx[is_self_pair]] = 0

    is_selected = counts > 0
    is_required = np.zeros(counts.shape, dtype=bool)
    if counts.size:
        group_values = {name: value.as_py() for name, value in group.items()}
        is_selected &= cell_filter(
            Tile(
                group_values,
                counts,
                row_axis.sessions[:, None],
                col_axis.sessions[None, :],
            )
        )
    row_idx, col_idx = row_axis.codes(required_table["family"]), col_axis.codes(
        required_table["other_family"]
    )
    in_tile = (row_idx >= 0) & (col_idx >= 0)
    is_required[row_idx[in_tile], col_idx[in_tile]] = True
    row_idx, col_idx = np.nonzero(is_selected | (is_required & (counts > 0)))
    cell_arrays = (
        row_axis.names.take(row_idx),
        col_axis.names.take(col_idx),
        counts[row_idx, col_idx],
        is_selected[row_idx, col_idx],
    )
    key_arrays = (pa.repeat(value, len(row_idx)) for value in group.values())
    return pa.table(
        [*key_arrays, *cell_arrays], names=[*group, *_CELL, "wide", "selected"]
    )
