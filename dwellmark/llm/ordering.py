"""Assign globally ordered row numbers without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from dwellmark.llm.joins import get_shuffle_partitions
from dwellmark.sources.scratch import materialize

# monotonically_increasing_id() stores a row's position within its partition in the lower 33 bits.
_MAX_PARTITION_ROWS = 1 << 33


def sort_into_partitions(
    df: DataFrame, sort_cols: Sequence[Column], location_col: str
) -> DataFrame:
    """Sort and materialize ``df``, adding a ``location_col`` struct of partition id (``part``) and row ``position``.

    Rows are range-partitioned, with one range per shuffle partition. Ties are split by source partition id to
    prevent skew from frequent values. Materializing fixes the sampled range boundaries, so that downstream
    readers and retried tasks all see the same row locations.
    """
    partitioned_df = df.withColumn(
        location_col, spark_partition_id()
    ).repartitionByRange(get_shuffle_partitions(df), *sort_cols, location_col)
    position = monotonically_increasing_id() % _MAX_PARTITION_ROWS
    location = struct(spark_partition_id().alias("part"), position.alias("position"))
    return materialize(
        partitioned_df.sortWithinPartitions(*sort_cols).withColumn(
            location_col, location
        ),
        "sorted",
    )


def exclusive_cumsum(value_col: str, sort_col: str, *partition_cols: str) -> Column:
    """Return the cumulative sum of ``value_col``, excluding the current row."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - col(value_col)


def number_rows_by_label(
    sorted_df: DataFrame, location_col: str, labels_df: DataFrame
) -> DataFrame:
    """Replace ``location_col`` with a struct of each row's ``label`` and zero-based ``number`` within that label.

    ``sorted_df`` is the materialized output of :func:`sort_into_partitions`. ``labels_df`` must contain every row's
    ``part``, ``position`` and ``label``, with equal labels contiguous in sort order. Only the runs of equal labels
    are broadcast, and there are fewer runs than partitions and labels combined.
    """
    runs_df = labels_df.groupBy("part", "label").agg(
        F.min("position").alias("first"), count("*").alias("rows")
    )
    runs_df = runs_df.select(
        struct("*", exclusive_cumsum("rows", "part", "label").alias("before")).alias(
            "run"
        )
    )
    location = sorted_df[location_col]
    run = runs_df["run"]
    offset_in_run = location.position - run["first"]
    joined_df = sorted_df.join(
        broadcast(runs_df),
        (location.part == run.part) & (offset_in_run >= 0) & (offset_in_run < run.rows),
    )
    label_and_number = struct(
        run.label.alias("label"), (run.before + offset_in_run).alias("number")
    )
    return joined_df.withColumn(location_col, label_and_number).drop(run)
