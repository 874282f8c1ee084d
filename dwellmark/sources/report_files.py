"""Read and write reports as headerless TSV, and write tables as partitioned Parquet."""

import shutil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_format,
    get,
    lit,
    regexp_replace,
    substring,
    when,
)
from pyspark.sql.types import (
    DataType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from dwellmark.operators.validation import evaluate_once
from dwellmark.sources import folders
from dwellmark.sources.delimited import (
    NEWLINE,
    TAB,
    decode_field,
    encode_field,
    ends_in_quotes,
    merge_multiline_records,
    split_raw_fields,
)
from dwellmark.sources.scratch import has_mounted_scratch, temporary_folder

# Gzip files are not splittable, so keep compressed part files small.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 250_000,
}


def write_report(
    df: DataFrame,
    path: str,
    single_file: bool = True,
    trim: bool = True,
    gzip: bool = False,
) -> None:
    """Write a DataFrame as headerless TSV to the folder ``path``, overwriting existing output.

    Values containing a tab, quote or line break are quoted. ``trim`` strips leading and trailing
    spaces and control characters. On a mounted file system, tasks write a single file in parallel.
    Elsewhere it is written by one task, so pass ``single_file=False`` for large results.
    ``gzip`` compresses the output; the readers in this module accept both plain and gzipped files.
    """
    renamed_df = df.toDF(*(f"field_{index}" for index in range(len(df.columns))))
    lines = renamed_df.select(
        concat_ws(TAB, *(_format_field(field, trim) for field in renamed_df.schema))
    )
    spark = df.sparkSession
    options = _GZIP_OPTIONS if gzip else {}
    if not single_file:
        _write_lines(lines, path, options)
    elif folders.mounted_path(spark, path) and has_mounted_scratch(spark):
        _write_single_file_parallel(lines, path, options)
    else:
        _write_lines(lines.repartition(1), path, options | {"maxRecordsPerFile": 0})


def read_report(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a report written by :func:`write_report`, parsing empty values as null.

    Even a single file is read in parallel. Multiline values require a shuffle, and detecting them
    takes an extra scan of the report. Set ``multiline`` explicitly to skip that scan.
    """
    if multiline is None:
        multiline = has_multiline_values(spark, path)
    records = (
        merge_multiline_records(_read_report_lines(spark, path), TAB)
        if multiline
        else _read_report_lines(spark, path)
    )
    fields = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    split_df = records.select(
        evaluate_once(split_raw_fields(col("value"), TAB, len(fields))).alias("raw")
    )
    return split_df.select(
        *(
            decode_field(get("raw", index)).try_cast(field.dataType).alias(field.name)
            for index, field in enumerate(fields)
        )
    )


def has_multiline_values(spark: SparkSession, path: str) -> bool:
    """Return whether any value in the report at ``path`` contains a line break."""
    return (
        _read_report_lines(spark, path)
        .filter(ends_in_quotes(col("value"), TAB))
        .count()
        > 0
    )


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_col: str,
    mode: str = "overwrite",
    keep_others: bool = False,
    gather: bool = True,
) -> None:
    """Write a Parquet table partitioned by ``partition_col``.

    Overwrite mode replaces the whole table unless ``keep_others`` enables dynamic partition overwrite.
    ``gather`` rebalances the data so that a small partition gets one file and a large one is split
    across tasks. Otherwise, each task writes a file to every partition it has rows for.
    """
    overwrite_mode = "dynamic" if keep_others else "static"
    df = df.hint("rebalance", partition_col) if gather else df
    df.write.option("partitionOverwriteMode", overwrite_mode).parquet(
        path, mode=mode, partitionBy=partition_col
    )


def _write_lines(lines: DataFrame, path: str, options: dict) -> None:
    lines.write.options(**options).mode("overwrite").text(path, lineSep=NEWLINE)


def _write_single_file_parallel(lines: DataFrame, path: str, options: dict) -> None:
    """Write and concatenate part files in scratch storage, then replace an empty placeholder in ``path`` with the result."""
    spark = lines.sparkSession
    with temporary_folder(spark, "report-parts") as staging_dir:
        _write_lines(lines, f"{staging_dir}/parts", options)
        part_paths = _list_part_files(spark, f"{staging_dir}/parts")
        merged_path = (
            part_paths[0]
            if len(part_paths) == 1
            else _concat_part_files(spark, part_paths, f"{staging_dir}/whole")
        )
        _write_lines(lines.limit(0), path, options)
        (placeholder_path,) = _list_part_files(spark, path)
        file_system, hadoop_path = folders.resolve(spark, placeholder_path)
        if not (
            file_system.delete(hadoop_path, False)
            and file_system.rename(folders.resolve(spark, merged_path)[1], hadoop_path)
        ):
            raise OSError(f"cannot publish the report in {path}")


def _list_part_files(spark: SparkSession, folder: str) -> list[str]:
    return [
        f"{folder}/{name}"
        for name in folders.list_names(spark, folder)
        if name.startswith("part-")
    ]


def _concat_part_files(spark: SparkSession, part_paths: list[str], path: str) -> str:
    """Concatenate mounted files into a new file. Each task writes its own byte range, so task retries are idempotent."""
    merged_path = folders.mounted_path(spark, path)
    part_offsets = []
    total_bytes = 0
    for part_path in part_paths:
        part_offsets.append((folders.mounted_path(spark, part_path), total_bytes))
        total_bytes += folders.get_size_bytes(spark, part_path)
    with open(merged_path, "xb") as merged_file:
        merged_file.truncate(total_bytes)

    def copy_part(path_and_offset: tuple[str, int]) -> None:
        part_path, offset = path_and_offset
        with open(part_path, "rb") as source, open(merged_path, "r+b") as target:
            target.seek(offset)
            shutil.copyfileobj(source, target)

    spark.sparkContext.parallelize(part_offsets, len(part_offsets)).foreach(copy_part)
    return path


def _format_field(field: StructField, trim: bool) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, NumericType):
        return coalesce(value.cast("string"), lit(""))
    has_timezone = isinstance(field.dataType, TimestampType)
    text = (
        date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        if has_timezone
        else value.cast("string")
    )
    if trim:
        stripped = regexp_replace(
            text, r"\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z", ""
        )
        is_padded = (text < "!") | (substring(text.cast("binary"), -1, 1) < lit(b"!"))
        text = when(is_padded, stripped).otherwise(text)
    return encode_field(text, TAB)


def _read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep=NEWLINE)
