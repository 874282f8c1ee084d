"""Canonicalize names that clients spell inconsistently, so variants do not split sessions and report rows.

A value's *normalized form* is its Unicode NFC form with leading and trailing spaces trimmed. Normalized forms
that match in lower case are variants of one name, and the most frequent one replaces the others. Values are
aggregated first, so only distinct spellings pass through Python and events are only joined to a lookup table.
"""

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    nullif,
    octet_length,
    spark_partition_id,
    struct,
    when,
)

from dwellmark.sources.scratch import materialized

NAME_COLUMNS = ("category", "product", "user_id", "event_type")

# A column's replacements are broadcast up to this size, counting each row's text and overhead.
BROADCAST_BYTES = 64 << 20
_ROW_BYTES = 64

# A spelling is a hot key if its row count exceeds this fraction of an average shuffle partition.
_HOT_SHARE = 1 / 4


def repair_spellings(
    events: DataFrame, path: str, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Write the repaired rows to ``path/events`` and the replacements to ``path/replacements``; return the rows.

    Every row is retained, valid or not, and gains ``repaired_fields``, the number of its ``columns`` that changed.
    Empty or space-only strings become null. Repairing the output again leaves the text unchanged. Neither output
    table may already exist.
    """
    with materialized(preferred_spellings(events, columns), "spellings") as spellings:
        spellings.filter(_is_replaced()).write.parquet(f"{path}/replacements")
        row_bytes = octet_length(concat_ws("", "spelling", "replacement")) + _ROW_BYTES
        repaired = events.withColumn("repaired_fields", lit(0))
        for column, total_bytes in sorted(
            spellings.filter(_is_replaced())
            .groupBy("column")
            .agg(F.sum(row_bytes))
            .collect()
        ):
            join_replacements = (
                _join_replacements_broadcast
                if total_bytes <= BROADCAST_BYTES
                else _join_replacements_skewed
            )
            joined, fix = join_replacements(
                repaired, column, spellings.filter(col("column") == column)
            ), col("fix")
            column_updates = {
                column: when(fix.isNull(), col(column)).otherwise(fix.replacement),
                "repaired_fields": col("repaired_fields") + fix.isNotNull().cast("int"),
            }
            repaired = joined.withColumns(column_updates).select(*repaired.columns)
        repaired.write.parquet(f"{path}/events")
    return events.sparkSession.read.schema(repaired.schema).parquet(f"{path}/events")


def preferred_spellings(
    events: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Return each ``spelling`` per ``column`` with its ``replacement``, which may be identical, and ``row_count``.

    Ties between equally frequent normalized forms are broken by taking the greatest in byte order.
    """

    @arrow_udf("clean string, name string")
    def normalize_spellings(spellings: pa.Array) -> pa.Array:
        normalized = [
            unicodedata.normalize("NFC", spelling).strip(" ")
            for spelling in spellings.to_pylist()
        ]
        fields = normalized, [form.lower() for form in normalized]
        return pa.StructArray.from_arrays(
            [pa.array(field, pa.string()) for field in fields], ["clean", "name"]
        )

    values = events.unpivot([], list(columns), "column", "spelling").filter(
        col("spelling").isNotNull()
    )
    counts = values.groupBy("column", "spelling").agg(count("*").alias("row_count"))
    normalized_counts = counts.withColumn(
        "forms", normalize_spellings("spelling")
    ).select(*counts.columns, "forms.*")
    name_window = Window.partitionBy("column", "name")
    form_window = name_window.orderBy("clean").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    canonical_form = F.max(struct("form_rows", "clean")).over(name_window).clean
    return (
        normalized_counts.withColumn("form_rows", F.sum("row_count").over(form_window))
        .withColumn("winner", canonical_form)
        .select(
            "column",
            "spelling",
            nullif("winner", lit("")).alias("replacement"),
            "row_count",
        )
    )


def _is_replaced() -> Column:
    return ~col("spelling").eqNullSafe(col("replacement"))


def _build_replacement_lookup(spellings: DataFrame, key: Column) -> DataFrame:
    """Select each spelling's join ``key`` and ``fix``: a struct holding its replacement, or null if unchanged."""
    return spellings.select(
        key, when(_is_replaced(), struct("replacement")).alias("fix")
    )


def _join_replacements_broadcast(
    events: DataFrame, column: str, spellings: DataFrame
) -> DataFrame:
    lookup = _build_replacement_lookup(
        spellings.filter(_is_replaced()), col("spelling").alias(column)
    )
    return events.join(broadcast(lookup), column, "left")


def _join_replacements_skewed(
    events: DataFrame, column: str, spellings: DataFrame
) -> DataFrame:
    """Join replacements using a broadcast join for hot keys and a sort-merge join for the rest.

    There are at most four hot keys per shuffle partition. To avoid skew, rows with hot or null keys are
    then shuffled on salted keys that match nothing.
    """
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_threshold = (
        spellings.agg(F.sum("row_count")).first()[0] * _HOT_SHARE / num_partitions
    )
    hot_lookup = _build_replacement_lookup(
        spellings.filter(col("row_count") > hot_threshold),
        col("spelling").alias(column),
    )
    shuffle_lookup = _build_replacement_lookup(
        spellings.filter(_is_replaced()), concat(lit("="), "spelling").alias("fix_key")
    )
    join_key = when(col("hot").isNull(), concat(lit("="), column))
    salted_key = F.hash(*events.columns, spark_partition_id()).cast("string")
    return (
        events.join(
            broadcast(hot_lookup.select(column, struct("fix").alias("hot"))),
            column,
            "left",
        )
        .withColumn("fix_key", coalesce(join_key, salted_key))
        .join(shuffle_lookup.hint("merge"), "fix_key", "left")
        .withColumn("fix", coalesce("hot.fix", "fix"))
    )
