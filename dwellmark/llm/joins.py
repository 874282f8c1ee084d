"""Skew-resistant joins that keep partitions balanced even when one key accounts for a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from dwellmark.sources.scratch import materialize

# Each salt bucket of a key targets this fraction of a task's rows or this row count, whichever is larger.
_TASK_SHARE_PER_SALT = 1 / 8
_ROWS_PER_SALT = 64
_SAMPLED_SHARE = 1 / 32

# About 100 MB as a hash table, assuming a few numeric columns per row.
BROADCAST_ROWS = 1_000_000


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sample_for_skew_estimation(df: DataFrame) -> DataFrame:
    """Sample rows to estimate key frequencies. The sample only affects partitioning, never the results."""
    return df.sample(_SAMPLED_SHARE, seed=0)


def hot_keys(sample_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the skewed keys that need more than one salt bucket, with the bucket count in ``salts``.

    ``sample_df`` should come from :func:`sample_for_skew_estimation`. There are at most eight hot keys per
    shuffle partition, so the result is broadcast.
    """
    key_counts_df = sample_df.groupBy(*join_keys).agg(count("*").alias("load"))
    num_partitions = get_shuffle_partitions(sample_df)
    target_rows = (
        key_counts_df.agg(F.sum("load")).scalar()
        * _TASK_SHARE_PER_SALT
        / num_partitions
    )
    rows_per_salt = greatest(target_rows, lit(_SAMPLED_SHARE * _ROWS_PER_SALT))
    salt_count = least(ceil(col("load") / rows_per_salt), lit(num_partitions))
    hot_keys_df = key_counts_df.select(
        *join_keys, salt_count.cast("int").alias("salts")
    ).filter(col("salts") > 1)
    return broadcast(materialize(hot_keys_df.repartition(1), "hot-keys"))


def with_salt_counts(df: DataFrame, hot_keys_df: DataFrame, name: str) -> DataFrame:
    """Add column ``name`` with the salt count of each row's key, defaulting to 1 for keys not in :func:`hot_keys`."""
    return df.join(
        hot_keys_df.withColumnRenamed("salts", name), hot_keys_df.columns[:-1], "left"
    ).fillna({name: 1})


def salt(salt_source: Column, salt_count_col: str) -> Column:
    return pmod(xxhash64(salt_source), col(salt_count_col)).cast("int")


def salted_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    salt_source: Column,
    how: str = "inner",
) -> DataFrame:
    """Compute ``df.join(table, join_keys, how)``, salting keys that are skewed in ``df``. Inner and left joins only.

    Rows with a hot key are salted by the hash of ``salt_source``, and only the hot-key rows of ``table`` are
    replicated. ``df`` is evaluated twice, so it should be cheap to compute.
    """
    hot_keys_df = hot_keys(sample_for_skew_estimation(df.select(*join_keys)), join_keys)
    salt_col = get_unused_column_name(df, "salt")
    replicated_df = with_salt_counts(table, hot_keys_df, salt_col).withColumn(
        salt_col, explode(sequence(lit(0), col(salt_col) - 1))
    )
    return (
        with_salt_counts(df, hot_keys_df, salt_col)
        .withColumn(salt_col, salt(salt_source, salt_col))
        .join(replicated_df, [*join_keys, salt_col], how)
        .drop(salt_col)
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame for a join. It is broadcast up to ``BROADCAST_ROWS`` rows, otherwise shuffled."""
    materialized_df = materialize(keys_df, "keys")
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
