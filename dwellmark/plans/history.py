"""Process legacy session records whose source events are no longer available."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dwellmark.columns import (
    CATEGORY_KEYS,
    SESSION_END_COL,
    GAP_SECONDS,
    PRODUCT_KEYS,
    SESSION_START_COL,
    EVENT_TS_COL,
)
from dwellmark.operators.sessions import merge_sessions, with_session_id
from dwellmark.operators.validation import drop_missing_required, usable_events


def filter_valid_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the keys and session bounds, dropping records that lack any of them or end before they start."""
    return (
        drop_missing_required(records, keys)
        .filter(col(SESSION_START_COL) <= col(SESSION_END_COL))
        .select(*keys, SESSION_START_COL, SESSION_END_COL)
    )


def merge_partial_sessions(
    records: DataFrame, keys: Sequence[str] = CATEGORY_KEYS, gap: int = GAP_SECONDS
) -> DataFrame:
    """Merge partial sessions recorded by separate collectors into complete sessions."""
    partial_sessions = filter_valid_records(records, keys).withColumn(
        "piece_count", lit(1)
    )
    return with_session_id(
        merge_sessions(partial_sessions, keys, gap, piece_count=F.sum), keys
    )


def extend_session_history(
    records: DataFrame,
    raw_events: DataFrame,
    table_path: str,
    keys: Sequence[str] = PRODUCT_KEYS,
    gap: int = GAP_SECONDS,
) -> DataFrame:
    """Merge legacy records with new events, then write and return the resulting sessions.

    Each event is treated as a zero-length session, so sessions that were open at the cutover can be extended.
    """
    legacy_records = filter_valid_records(records, keys).withColumns(
        {"stored_records": lit(1), "new_events": lit(0)}
    )
    event_records = usable_events(raw_events, keys).withColumns(
        {
            SESSION_START_COL: col(EVENT_TS_COL),
            SESSION_END_COL: col(EVENT_TS_COL),
            "stored_records": lit(0),
            "new_events": lit(1),
        }
    )
    sessions = merge_sessions(
        legacy_records.union(event_records.select(*legacy_records.columns)),
        keys,
        gap,
        stored_records=F.sum,
        new_events=F.sum,
    )
    sessions.write.parquet(table_path, mode="overwrite")
    return records.sparkSession.read.schema(sessions.schema).parquet(table_path)
