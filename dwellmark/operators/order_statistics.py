"""Exact quantiles and ranks of groups that may be far too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, rank, row_number, when

MEDIAN_PERCENTILE = 50
TOP_N = 10

_TIE_BUCKETS = 64


def compute_exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    percentiles: Mapping[str, int],
    weight: Column | int = 1,
    **totals: Column,
) -> DataFrame:
    """Compute ``totals`` and the named ``percentiles`` of ``value`` per group, one column each.

    For ``n`` non-null values in ascending order, percentile ``p`` is the value at position
    ``ceil(n * p / 100)`` (nearest rank): always an observed value, and the lower median for even ``n``.
    Rows are pre-aggregated by value, so the window sorts a group's distinct values (whole seconds)
    rather than its rows. Each row counts ``weight`` times. ``totals`` are additive aggregates, such as
    counts and sums, computed in the same pass.
    """
    weight_sum = F.sum(when(col("value").isNotNull(), weight))
    counts = df.withColumn("value", value).groupBy(*group_cols, "value")
    counts = counts.agg(
        weight_sum.alias("weight"),
        *(total.alias(name) for name, total in totals.items()),
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy("value")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_counts = counts.withColumns(
        {
            "place": F.sum("weight").over(cumulative_window),
            "size": F.sum("weight").over(full_window),
        }
    )
    return cumulative_counts.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in totals),
        *(
            F.min(
                when(col("place") * 100 >= col("size") * percentile, col("value"))
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )


def filter_top_ranked(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    rank_col: str,
    top_n: int = TOP_N,
) -> DataFrame:
    """Keep each group's rows ranked ``top_n`` or better by descending ``score_col``, adding ``rank_col``.

    Ties share a rank and are all kept; null scores sort last. Spark applies the limit before the
    shuffle, so only each task's top rows of a large group are shuffled.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(
        col(score_col).desc_nulls_last()
    )
    return df.withColumn(rank_col, rank().over(rank_window)).filter(
        col(rank_col) <= top_n
    )


def rank_distinct_scores(
    df: DataFrame, group_cols: Sequence[str], score_col: str, rank_col: str
) -> DataFrame:
    """Build a lookup table of the descending rank of each distinct score per group, with no top-N limit."""
    counts = df.groupBy(*group_cols, score_col).agg(count("*").alias("ties"))
    cumulative_count = F.sum("ties").over(
        Window.partitionBy(*group_cols).orderBy(col(score_col).desc_nulls_last())
    )
    return counts.select(
        *group_cols,
        score_col,
        (cumulative_count - col("ties") + 1).cast("int").alias(rank_col),
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    id_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group, ordered by the integer ``score_col`` descending.

    Ties are broken in an arbitrary but deterministic order based on ``id_cols``. Only a group's counts
    per score and hash bucket go to a single task, not its rows, so ``group_cols`` may even be empty.
    """
    bucket_keys = [*group_cols, score_col, "tie_bucket"]
    bucketed = df.withColumn("tie_bucket", pmod(F.hash(*id_cols), lit(_TIE_BUCKETS)))
    bucket_sizes = bucketed.groupBy(*bucket_keys).agg(count("*").alias("size"))
    cumulative_size = F.sum("size").over(
        Window.partitionBy(*group_cols).orderBy(desc(score_col), "tie_bucket")
    )
    offsets = bucket_sizes.select(
        *bucket_keys, (cumulative_size - col("size")).alias("ahead")
    )
    bucket_row_number = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(*id_cols)
    )
    return bucketed.join(offsets, bucket_keys).select(
        *df.columns, (col("ahead") + bucket_row_number).alias(output_col)
    )
