"""Read and parse headerless delimited event files.

Each line holds the five event fields. A double-quoted field may contain the delimiter, and ``\\"`` for
a quote. Missing and empty fields are null, extra fields are dropped, and nothing is trimmed. Lines
are parsed independently, so large files are read in parallel and a malformed line does not affect others.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    nullif,
    regexp_replace,
    replace,
    rtrim,
    substring,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from dwellmark.columns import EVENT_COLUMNS
from dwellmark.operators.validation import evaluate_once, with_rejection_reason
from dwellmark.sources import folders
from dwellmark.sources.delimited import (
    NEWLINE,
    TAB,
    count_fields,
    decode_field,
    merge_multiline_records,
    split_raw_fields,
)

BLANK_LINE = "blank_line"
REJECTION_FIELDS = ("file_name", "line", "reason")


def read_events(
    spark: SparkSession, path: str, delimiter: str = TAB, multiline: bool = False
) -> DataFrame:
    """Read the five string fields of each non-blank line, from a file or recursively from a folder.

    With ``multiline``, quoted fields may contain line breaks. This adds a shuffle but preserves parallelism.
    """
    if multiline:
        records = merge_multiline_records(
            spark.read.text(path, lineSep=NEWLINE, recursiveFileLookup=True), delimiter
        )
        lines = records.select(rtrim("value", lit("\r")))
    else:
        lines = spark.read.text(path, recursiveFileLookup=True)
    return scan_lines(lines.toDF("line"), delimiter)


def read_lines(
    spark: SparkSession,
    path: str,
    reader: DataFrameReader | DataStreamReader | None = None,
) -> DataFrame:
    """Read each raw ``line`` with its ``file_name`` relative to ``path``, streaming if ``reader`` is a stream reader.

    A large input may arrive as a folder of ``part-`` files, in which case ``file_name`` is the folder's name.
    """
    root = folders.qualify_path(spark, path)
    lines = (reader or spark.read).text(root, recursiveFileLookup=True)
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    relative_path = nullif(substring(file_path, len(root) + 2, 2**31 - 1), lit(""))
    file_name = regexp_replace(
        coalesce(relative_path, lit(root.rpartition("/")[2])),
        r"(\.[ct]sv)/part-[^/]*$",
        "$1",
    )
    return lines.select(file_name.alias("file_name"), col("value").alias("line"))


def parse_lines(lines: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Add the five event fields to rows of ``file_name`` and ``line``.

    If ``delimiter`` is omitted, ``.csv`` files are split on commas and all others on tabs.
    """
    fields = _by_delimiter(
        lambda separator: split_raw_fields(col("line"), separator, len(EVENT_COLUMNS)),
        delimiter,
    )
    values = {
        name: decode_field(get("raw_fields", index))
        for index, name in enumerate(EVENT_COLUMNS)
    }
    return (
        lines.withColumn("raw_fields", evaluate_once(fields))
        .withColumns(values)
        .drop("raw_fields")
    )


def scan_lines(lines: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Return the file name and five event fields of each non-blank line, without validation."""
    return parse_lines(lines.filter(~_is_blank()), delimiter).drop("line")


def validate_lines(lines: DataFrame, delimiter: str | None = None) -> DataFrame:
    """Parse lines and add ``event_ts`` and a rejection ``reason``, which is null for valid lines."""
    validated = with_rejection_reason(parse_lines(lines, delimiter)).fillna(
        "", ["file_name", "line"]
    )
    return validated.withColumn(
        "reason", when(_is_blank(), BLANK_LINE).otherwise(col("reason"))
    )


def classify_lines(
    lines: DataFrame, fields: Sequence[str], delimiter: str | None = None
) -> DataFrame:
    """Return ``fields`` for valid lines and ``REJECTION_FIELDS`` for rejected ones, so both can be written in one pass.

    Columns that do not apply to a row are null, so they take no storage.
    """
    is_valid = col("reason").isNull()
    return validate_lines(lines, delimiter).select(
        *(when(is_valid, col(name)).alias(name) for name in fields),
        *(when(~is_valid, col(name)).alias(name) for name in REJECTION_FIELDS),
    )


def field_count(delimiter: str | None = None) -> Column:
    """Count the fields in ``line``, ignoring delimiters inside quoted fields."""
    return _by_delimiter(
        lambda separator: count_fields(col("line"), separator), delimiter
    )


def _is_blank() -> Column:
    return (col("line") < "!") & ~col("line").rlike(r"[^\x00-\x20]")


def _by_delimiter(build_expr: Callable[[str], Column], delimiter: str | None) -> Column:
    if delimiter is not None:
        return build_expr(delimiter)
    return when(col("file_name").endswith(".csv"), build_expr(",")).otherwise(
        build_expr(TAB)
    )
