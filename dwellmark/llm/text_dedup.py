"""Near-duplicate detection using locality-sensitive hashing (LSH) with exact verification.

1. Compute a sketch of every text. Texts with identical shingle sets collapse into one *node*.
2. Bucket the nodes that match in an LSH band. A bucket's *leader* is its most central member.
3. Verify every member against its leader using the full shingle sets. This resolves a group of
   near-duplicates of any size with one comparison per member.
4. Compare members that fail verification with all other members under that leader, in tiles,
   pruning pairs with too many unique shingles to be similar. Every pair that shares a bucket is
   therefore verified, pruned or already connected.
5. Compute connected components over the verified edges.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    xxhash64,
)

from dwellmark.llm.arrays import Ragged, count_intersections
from dwellmark.llm.joins import (
    broadcast_if_small,
    hot_keys,
    sample_for_skew_estimation,
    salt,
    salted_join,
    get_unused_column_name,
    with_salt_counts,
)
from dwellmark.llm.sketches import Sketcher
from dwellmark.llm.texts import map_texts
from dwellmark.llm.tiles import link_members
from dwellmark.operators.components import connected_components
from dwellmark.sources.scratch import materialize

# Approximate limits on members and shingles per tile block. Whichever is reached first applies.
_BLOCK_MEMBERS = 1024
_BLOCK_SHINGLES = 1 << 18

# Number of quantization levels for a set's fraction of unique shingles, which is rounded down.
_GRADES = 32


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    sketcher: Sketcher = Sketcher(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the smallest id in the row's
    connected component) and ``kept`` (whether the id equals ``component_id``). Other columns are ignored.

    The threshold is inclusive, and texts are never truncated. Null texts and texts without words have
    no shingles and never match. Rows with duplicate ids are each grouped by their own text.
    ``component_id`` is null only if every id in the component is null. Empty input gives empty output.
    """
    groups = _find_duplicate_groups(
        docs.select(_row_key(id_col, text_col), col(text_col).alias("text")),
        threshold,
        sketcher,
    )
    doc_id = col("identity.id")
    component_id = col("keeper.id")
    return groups.select(
        doc_id.alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    sketcher: Sketcher = Sketcher(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate documents to one row per :func:`find_near_duplicates` group, preserving all columns.

    The row with the smallest id is kept. Exactly one row is kept even with ties, duplicate rows or null ids.
    """
    groups = _find_duplicate_groups(
        docs.select(_row_key(id_col, text_col), col(text_col).alias("text")),
        threshold,
        sketcher,
    )
    key_col = get_unused_column_name(docs, "identity")
    key_stats = groups.groupBy(col("identity").alias(key_col)).agg(
        bool_or(col("identity") == col("keeper")).alias("stays"),
        count("*").alias("rows"),
    )
    duplicate_keys = materialize(
        key_stats.filter(~col("stays") | (col("rows") > 1)), "affected"
    )
    keyed_docs = docs.withColumn(key_col, _row_key(id_col, text_col))
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicate_keys.select(key_col)), key_col, "left_anti"
    )
    tied_keys = duplicate_keys.filter("stays").select(key_col)
    if not tied_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(
                broadcast_if_small(tied_keys), key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that distinguishes null or duplicate ids by text hash and sorts by id, nulls last."""
    text_hash = xxhash64(col(text_col).cast("string"))
    key_fields = (
        col(id_col).isNull().alias("anonymous"),
        col(id_col).alias("id"),
        text_hash.alias("text_hash"),
    )
    return struct(*key_fields).alias("identity")


def _find_duplicate_groups(
    texts: DataFrame, threshold: float, sketcher: Sketcher
) -> DataFrame:
    """Return each row's key (``identity``), ``n_shingles`` and the smallest key in its group (``keeper``)."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    sketch = map_texts(
        col("text"),
        sketcher.describe,
        "n_shingles long, set_id binary, buckets array<long>",
    )
    sketches = texts.select("identity", sketch.alias("sketch"))
    row_id = monotonically_increasing_id().alias("row")  # stable only once materialized
    sketches = materialize(sketches.select("identity", "sketch.*", row_id), "sketches")
    non_empty_sketches = sketches.filter(col("n_shingles") > 0)
    nodes = non_empty_sketches.groupBy("set_id").agg(
        F.min("row").alias("node"),
        F.min("identity").alias("identity"),
        any_value("buckets").alias("buckets"),
    )

    candidate_pairs = materialize(
        _pair_with_bucket_leaders(_find_shared_buckets(nodes, non_empty_sketches)),
        "followers",
    )
    shingle_sets = materialize(
        _compute_candidate_shingles(candidate_pairs, sketches, texts, sketcher),
        "shingle-sets",
    )
    roots = connected_components(
        _find_verified_edges(
            candidate_pairs, shingle_sets, Fraction(threshold).limit_denominator(10_000)
        )
    )

    components = nodes.join(roots, "node", "left").select(
        "set_id", "identity", coalesce("root", "node").alias("root")
    )
    components = materialize(components, "rooted")
    canonical_keys = components.groupBy("root").agg(F.min("identity").alias("keeper"))
    canonical_by_set = salted_join(
        components, canonical_keys, ["root"], col("set_id")
    ).select("set_id", "keeper")
    return salted_join(
        sketches, canonical_by_set, ["set_id"], col("row"), "left"
    ).select("identity", "n_shingles", coalesce("keeper", "identity").alias("keeper"))


def _find_shared_buckets(nodes: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``. ``reach`` is the total size of the node's shared buckets.

    The bucket rows are the job's largest shuffle, so they are shuffled once and counted with a
    window. Hot buckets are salted and are known to be shared without an exact count.
    """
    bucket = explode("buckets").alias("bucket")
    hot_buckets = hot_keys(
        sample_for_skew_estimation(sketches).select(bucket), ["bucket"]
    )
    salted = with_salt_counts(
        nodes.select("node", bucket), hot_buckets, "salts"
    ).withColumn("salt", salt(col("node"), "salts"))
    with_sizes = salted.withColumn(
        "size", count("*").over(Window.partitionBy("bucket", "salt")) * col("salts")
    )
    centrality = F.sum("size").over(Window.partitionBy("node"))
    return materialize(
        with_sizes.filter(col("size") > 1).select(
            "bucket", "node", centrality.alias("reach")
        ),
        "shared-buckets",
    )


def _pair_with_bucket_leaders(members: DataFrame) -> DataFrame:
    """Return the distinct pairs of a ``node`` and the ``leader`` of each of its buckets, excluding self-pairs."""
    leaders = members.groupBy("bucket").agg(
        F.max(struct("reach", "node"))["node"].alias("leader")
    )
    pairs = salted_join(members, leaders, ["bucket"], col("node"))
    return (
        pairs.filter(col("node") != col("leader")).select("node", "leader").distinct()
    )


def _compute_candidate_shingles(
    candidate_pairs: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    sketcher: Sketcher,
) -> DataFrame:
    """Compute the full ``shingles`` of each ``node`` that needs verification. Other nodes' sets are never stored."""
    candidate_ids = candidate_pairs.select(
        explode(array("node", "leader")).alias("row")
    ).distinct()
    candidate_keys = sketches.join(candidate_ids, "row").select(
        "identity", col("row").alias("node")
    )
    shingles = map_texts(
        col("text"),
        lambda batch: sketcher.shingle_sets(batch).to_lists(),
        "array<long>",
    )
    candidate_texts = (
        texts.join(broadcast_if_small(candidate_keys), "identity")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return candidate_texts.select("node", shingles.alias("shingles"))


def _find_verified_edges(
    candidate_pairs: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return (``source``, ``target``) edges that connect all similar pairs under each leader.

    Each member is stored as its ``delta``, the symmetric difference from its leader. Two members have
    the same symmetric difference as their deltas, and the deltas of near-duplicates are small.
    """

    def meets_threshold(total_size, diff_size):
        return threshold.denominator * (
            total_size - diff_size
        ) >= threshold.numerator * (total_size + diff_size)

    def can_skip_comparison(cohort: Column, other: Column) -> Column:
        # Prune by upper bound: unique shingles add to the symmetric difference, and similar sets have similar sizes.
        max_level, min_level = (
            shiftright(func(cohort, other), 1) for func in (greatest, least)
        )
        below_threshold = threshold.numerator * (
            max_level + _GRADES
        ) > threshold.denominator * (_GRADES - min_level)
        return below_threshold | (cohort.bitwiseAND(other) % 2 == 1)

    def compare_blocks(left: pa.Table, right: pa.Table) -> np.ndarray:
        left_deltas = Ragged.of_lists(left["delta"])
        right_deltas = Ragged.of_lists(right["delta"])
        diff_size = np.add.outer(
            left_deltas.sizes, right_deltas.sizes
        ) - 2 * count_intersections(left_deltas, right_deltas)
        return meets_threshold(
            np.add.outer(left["size"].to_numpy(), right["size"].to_numpy()), diff_size
        )

    leader_sets = shingle_sets.select(
        col("node").alias("leader"), col("shingles").alias("leading")
    )
    with_shingles = salted_join(
        candidate_pairs, leader_sets, ["leader"], col("node")
    ).join(shingle_sets, "node")
    delta = concat(
        array_except("shingles", "leading"), array_except("leading", "shingles")
    )
    with_deltas = with_shingles.withColumns(
        {"size": size("shingles").cast("long"), "delta": delta}
    )
    matches_leader = meets_threshold(
        col("size") + size("leading"), size("delta")
    ).alias("follows")
    members = materialize(
        with_deltas.select(
            col("leader").alias("group"), "node", matches_leader, "size", "delta"
        ),
        "deltas",
    )

    load = 1 / _BLOCK_MEMBERS + size("delta") / _BLOCK_SHINGLES
    cohort = 2 * floor(_GRADES * col("own") / col("size")).cast("int") + col(
        "follows"
    ).cast("int")
    member_edges = link_members(
        _with_unique_shingle_counts(members, load).withColumn("cohort", cohort),
        load,
        can_skip_comparison,
        compare_blocks,
    )
    return (
        members.filter("follows")
        .select("node", "group")
        .union(member_edges.select("node", "root"))
        .toDF("source", "target")
    )


def _with_unique_shingle_counts(members: DataFrame, load: Column) -> DataFrame:
    """Add ``own``, a lower bound on how many shingles of a member's delta appear in no other delta of its group.

    Pages that only share a template or a long passage have many unique shingles, so they can be pruned without
    pairwise comparison. Counting is only worthwhile for groups where the members that do not match the leader
    exceed one block. All other groups get 0.
    """
    unmatched_loads = (
        members.filter(~col("follows")).groupBy("group").agg(F.sum(load).alias("load"))
    )
    large_groups = materialize(
        unmatched_loads.filter(col("load") > 1).select("group"), "large-groups"
    )
    if large_groups.isEmpty():
        return members.withColumn("own", lit(0))
    shingles = salted_join(members, large_groups, ["group"], col("node")).withColumn(
        "shingle", explode("delta")
    )
    shingle_counts = shingles.groupBy("group", "shingle").agg(
        count("*").alias("holders"), F.min("node").alias("node")
    )
    unique_counts = (
        shingle_counts.filter(col("holders") == 1)
        .groupBy("group", "node")
        .agg(count("*").alias("own"))
    )
    return members.join(
        materialize(unique_counts, "own-shingles"), ["group", "node"], "left"
    ).fillna({"own": 0})
