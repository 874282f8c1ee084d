"""Contiguous shards of nearly equal bytes, from global prefix sums. Only built-in functions are used."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from dwellmark.llm.joins import get_unused_column_name
from dwellmark.llm.ordering import (
    number_rows_by_label,
    sort_into_partitions,
    exclusive_cumsum,
)


def assign_shards(
    docs: DataFrame,
    shards: int,
    order_by: Sequence[str | Column] = ("doc_id",),
    record_bytes: int = 8,
    text_col: str = "text",
) -> DataFrame:
    """Add each row's ``size``, its ``shard`` from 0 and its ``slot`` there, gapless from 0.

    The size is the text's UTF-8 bytes plus ``record_bytes``. Rows are laid end to end in the order
    ``order_by``, the line is cut into equal stretches, and a row belongs where its middle lies. A
    shard thus differs from the mean by at most the largest row. Order by a hash of the id to shuffle
    the corpus, or by a hash of the text to keep equal texts next to each other.

    A row's prefix sum is the total of the earlier partitions plus its running sum in its own. The texts
    are shuffled once, by the sort.

    A null text has no bytes, and null keys come first. Ties are ordered by a hash of the text.
    Repeated rows each get a slot. A text is never cut, so very long texts or too few rows leave
    shards empty. Other columns stay, and those with the three new names are replaced. No rows give no rows.
    """
    if shards < 1 or record_bytes < 1:
        raise ValueError("shards and record_bytes must be positive")
    text = col(text_col).cast("string")
    place = get_unused_column_name(docs, "place")
    sized = docs.withColumn(
        "size", coalesce(octet_length(text), lit(0)).cast("long") + record_bytes
    )
    parts = sort_into_partitions(sized, [*order_by, xxhash64(text)], place)

    sizes = parts.select(f"{place}.*", "size")
    totals = sizes.groupBy("part").agg(F.sum("size").alias("bytes"))
    whole = F.sum("bytes").over(Window.partitionBy())
    starts = totals.select(
        "part", exclusive_cumsum("bytes", "part").alias("start"), whole.alias("whole")
    )
    twice_middle = (
        col("start") + exclusive_cumsum("size", "position", "part")
    ) * 2 + col("size")
    shard = call_function(
        "div", twice_middle.cast("decimal(20, 0)") * shards, col("whole") * 2
    )
    labelled = sizes.join(broadcast(starts), "part").select(
        "part", "position", shard.cast("int").alias("label")
    )

    numbered = number_rows_by_label(parts, place, labelled)
    return numbered.withColumns(
        {"shard": col(place).label, "slot": col(place).number}
    ).drop(place)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, a folder ``shard=N`` per shard, without another shuffle.

    Many tasks share a large shard, and each file is in slot order. ``path`` must not exist yet.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
