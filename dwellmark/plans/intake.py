"""Ingestion jobs that load raw deliveries and quarantine invalid rows with a rejection reason."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from dwellmark.columns import (
    CATEGORY_KEYS,
    GAP_SECONDS,
    SESSION_START_COL,
    EVENT_TS_COL,
)
from dwellmark.functions.times import to_utc_date
from dwellmark.operators.sessions import sessionize, with_session_id
from dwellmark.operators.validation import with_rejection_reason
from dwellmark.sources import folders
from dwellmark.sources.event_files import REJECTION_FIELDS, read_lines, classify_lines
from dwellmark.sources.report_files import write_partitioned
from dwellmark.sources.scratch import materialized
from dwellmark.sources.settings import concurrent_output_writers


class IngestResult(NamedTuple):
    """The accepted and rejected outputs of an ingestion job, read back from storage."""

    accepted: DataFrame
    rejected: DataFrame


def quarantine_events(raw_events: DataFrame, path: str) -> IngestResult:
    """Write usable events to ``path/status=accepted`` and the others to ``path/status=rejected``.

    Both folders are written in one pass without a shuffle or a sort. The job fails unless the stored
    rows add up to the input.
    """
    validated = with_rejection_reason(raw_events)
    labelled = validated.withColumn(
        "status", when(col("reason").isNull(), "accepted").otherwise("rejected")
    )
    with concurrent_output_writers(raw_events.sparkSession, open_files=2):
        labelled.write.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite", partitionBy="status"
        )

    stored = raw_events.sparkSession.read.schema(labelled.schema).parquet(path)
    is_accepted = col("status") == "accepted"
    is_rejected = col("status") == "rejected"
    accepted_count, rejected_count = stored.agg(
        count_if(is_accepted), count_if(is_rejected)
    ).first()
    input_count = raw_events.count()
    if accepted_count + rejected_count != input_count:
        raise RuntimeError(
            f"{accepted_count} accepted and {rejected_count} rejected rows do not add up to {input_count}"
        )
    return IngestResult(
        stored.filter(is_accepted).drop("status", "reason"),
        stored.filter(is_rejected).drop("status", EVENT_TS_COL),
    )


def build_session_table(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    quarantine_path: str,
    gap: int = GAP_SECONDS,
    delimiter: str | None = None,
) -> IngestResult:
    """Build category sessions from raw event files and overwrite the table, partitioned by ``session_date``.

    Invalid lines go to ``quarantine_path`` unchanged, with their file name and rejection reason. The files are
    read and parsed once, before either output is modified. Valid lines retain only their keys and timestamp.
    """
    folders.require_disjoint_paths(spark, input_path, table_path, quarantine_path)
    classified_lines = classify_lines(
        read_lines(spark, input_path), (*CATEGORY_KEYS, EVENT_TS_COL), delimiter
    )
    with materialized(classified_lines, "lines") as lines:
        rejected_lines = lines.filter(col("reason").isNotNull()).select(
            *REJECTION_FIELDS
        )
        rejected_lines.write.parquet(quarantine_path, mode="overwrite")

        sessions = with_session_id(
            sessionize(lines.filter(col("reason").isNull()), CATEGORY_KEYS, gap)
        )
        sessions = sessions.withColumn("session_date", to_utc_date(SESSION_START_COL))
        write_partitioned(sessions, table_path, "session_date")
    return IngestResult(
        spark.read.schema(sessions.schema).parquet(table_path),
        spark.read.schema(rejected_lines.schema).parquet(quarantine_path),
    )
