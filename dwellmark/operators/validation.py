"""Validation of raw events for sessionization, with rejection reasons for invalid ones.

Empty strings are treated as null. Other strings are compared exactly, without trimming or case folding.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, when
from pyspark.sql.types import StringType

from dwellmark.columns import CATEGORY_KEYS, EVENT_TS_COL
from dwellmark.functions.times import to_epoch_seconds, to_local_timestamp


def empty_to_null(df: DataFrame, skip: Sequence[str] = ()) -> DataFrame:
    """Replace empty strings with null in every string column that is not in ``skip``."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {
            name: when(col(name) != "", col(name))
            for name in string_cols
            if name not in skip
        }
    )


def drop_missing_required(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null or empty value in any of ``required_cols``; other empty strings become null.

    The required columns are left unmodified, so this and any later filter on them are pushed down to the scan.
    """
    schema = df.schema
    for name in required_cols:
        is_string = isinstance(schema[name].dataType, StringType)
        df = df.filter(col(name) != "" if is_string else col(name).isNotNull())
    return empty_to_null(df, skip=required_cols)


def with_event_ts(
    events: DataFrame, time_column: str = "event_time", zone: str = "UTC"
) -> DataFrame:
    """Add ``event_ts``, the event time in whole epoch seconds; null if the time is invalid."""
    epoch_seconds = to_epoch_seconds(
        time_column, events.schema[time_column].dataType, zone
    )
    return events.withColumn(EVENT_TS_COL, evaluate_once(epoch_seconds))


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that downstream filters do not re-evaluate it."""
    return explode(array(expr))


def usable_events(
    events: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    time_column: str = "event_time",
    zone: str = "UTC",
) -> DataFrame:
    """Return the events that have every key and a valid time, with ``event_ts`` added.

    This is the input to all session operators. Duplicate rows are kept.
    """
    return with_event_ts(drop_missing_required(events, keys), time_column, zone).filter(
        col(EVENT_TS_COL).isNotNull()
    )


def with_rejection_reason(
    events: DataFrame,
    keys: Sequence[str] = CATEGORY_KEYS,
    time_column: str = "event_time",
) -> DataFrame:
    """Add ``event_ts`` and ``reason``, which is null if and only if the event is usable.

    The reason is the first match among ``missing_<key>`` (``missing_user`` for ``user_id``),
    ``missing_time`` and ``bad_time``.
    """
    reason = coalesce(
        *(
            when(col(key).isNull(), f"missing_{key.removesuffix('_id')}")
            for key in keys
        ),
        when(col(time_column).isNull(), "missing_time"),
        when(col(EVENT_TS_COL).isNull(), "bad_time"),
    )
    return with_event_ts(empty_to_null(events), time_column).withColumn(
        "reason", reason
    )


def is_on_time(allowed_lateness: int) -> Column:
    """Check whether a usable event arrived between 0 and ``allowed_lateness`` seconds after its event time, inclusive."""
    return col("landed_at").between(
        to_local_timestamp(EVENT_TS_COL),
        to_local_timestamp(col(EVENT_TS_COL) + allowed_lateness),
    )
