"""Bounded-size sampling for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

# Oversample by this factor so that the initial filter almost certainly retains enough rows.
OVERSAMPLING_FACTOR = 1.25


def hash_to_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*cols), 11) / (1 << 53)


def bounded_sample(df: DataFrame, max_rows: int, sample_key: Column) -> DataFrame:
    """Return at most ``max_rows`` rows with the lowest ``sample_key``.

    Filtering first keeps the total task output close to ``max_rows``, regardless of the number of tasks.
    """
    candidates_df = df.withColumn("draw", sample_key).filter(
        col("draw") * df.count() < OVERSAMPLING_FACTOR * max_rows
    )
    return candidates_df.orderBy("draw").limit(max_rows).drop("draw")
