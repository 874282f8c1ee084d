"""Explicit partitioning for cases where input size in bytes misleads the planner."""

from pyspark.sql import DataFrame


def repartition_by_hash(df: DataFrame, *columns: str, at_least: int = 1) -> DataFrame:
    """Hash-partition ``df`` across all shuffle partitions, ahead of a fan-out or expensive per-row work.

    The explicit partition count stops adaptive query execution from coalescing the small partitions.
    Callers that know the output size can set a minimum partition count with ``at_least``.
    """
    return df.repartition(
        max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), at_least),
        *columns
    )
