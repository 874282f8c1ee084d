"""Data quality reports on delivered files: line validity and event arrival delays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from dwellmark.columns import CATEGORY_KEYS, EVENT_COLUMNS, GAP_SECONDS, EVENT_TS_COL
from dwellmark.functions.times import DAY, HOUR, WEEK, timestamp_to_epoch_seconds
from dwellmark.operators.order_statistics import (
    MEDIAN_PERCENTILE,
    compute_exact_percentiles,
)
from dwellmark.operators.sequences import distinct_steps, with_preceding_aggregates
from dwellmark.operators.sessions import sessionize
from dwellmark.operators.validation import evaluate_once, is_on_time
from dwellmark.sources.event_files import BLANK_LINE, validate_lines, field_count

CANDIDATE_LATENESS_LIMITS = (600, HOUR, 6 * HOUR, DAY, WEEK)


def audit_lines(lines: DataFrame) -> DataFrame:
    """Summarize line validation per ``file_name``. Blank, accepted and rejected counts sum to ``line_count``."""
    is_accepted = col("reason").isNull()
    is_blank = col("reason").eqNullSafe(BLANK_LINE)
    accepted_ts = when(is_accepted, col(EVENT_TS_COL))
    return (
        validate_lines(lines)
        .withColumn("fields", evaluate_once(when(~is_blank, field_count())))
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            count_if(is_blank).alias("blank_lines"),
            count_if(col("fields") < len(EVENT_COLUMNS)).alias("short_lines"),
            count_if(col("fields") > len(EVENT_COLUMNS)).alias("long_lines"),
            count_if(is_accepted).alias("accepted_lines"),
            count_if(~is_accepted & ~is_blank).alias("rejected_lines"),
            F.min(accepted_ts).alias("first_event_ts"),
            F.max(accepted_ts).alias("last_event_ts"),
        )
    )


def arrival_delays(events: DataFrame, late_threshold: int = HOUR) -> DataFrame:
    """Compute early, late and out-of-order event counts and the median and p99 delay per landing date.

    An event is out of order if a later event for the same user and category landed before it.
    """
    steps = distinct_steps(events, CATEGORY_KEYS, ["landed_at"])
    # The timestamp is negated, so the "earlier" aggregates cover the key's later events.
    annotated_steps = with_preceding_aggregates(
        steps, CATEGORY_KEYS, -col(EVENT_TS_COL), landed_at=F.min
    )
    delay = timestamp_to_epoch_seconds("landed_at") - col(EVENT_TS_COL)

    def count_events_if(condition):
        return F.sum(when(condition, col("copies")).otherwise(0))

    return compute_exact_percentiles(
        annotated_steps.withColumns(
            {"load_date": col("landed_at").cast("date"), "delay": delay}
        ),
        ["load_date"],
        col("delay"),
        {"delay_median_sec": MEDIAN_PERCENTILE, "delay_p99_sec": 99},
        weight=col("copies"),
        event_count=F.sum("copies"),
        early_events=count_events_if(col("delay") < 0),
        late_events=count_events_if(col("delay") > late_threshold),
        out_of_order_events=count_events_if(
            col("earlier_landed_at") < col("landed_at")
        ),
    ).select(
        "load_date",
        "event_count",
        "early_events",
        "late_events",
        "delay_median_sec",
        "delay_p99_sec",
        "out_of_order_events",
    )


def losses_by_lateness(
    events: DataFrame,
    limits: Sequence[int] = CANDIDATE_LATENESS_LIMITS,
    gap: int = GAP_SECONDS,
) -> DataFrame:
    """Report the data a streaming job would drop per category under each allowed-lateness limit.

    An event is dropped if it lands before its event time or more than the limit after it. A session is
    ``damaged`` if only some of its events are dropped and ``lost`` if all are.
    """
    dropped_flags = {
        f"untimely_{limit}": (~is_on_time(limit)).cast("int") for limit in limits
    }
    sessions = sessionize(
        events.withColumns(dropped_flags),
        CATEGORY_KEYS,
        gap,
        **dict.fromkeys(dropped_flags, F.sum),
    )
    dropped_by_limit = map_from_arrays(lit(list(limits)), array(*dropped_flags))
    dropped_count = col("missed")
    event_count = col("event_count")
    return (
        sessions.select(
            "category",
            event_count,
            explode(dropped_by_limit).alias("lateness_sec", "missed"),
        )
        .groupBy("category", "lateness_sec")
        .agg(
            F.sum(event_count).alias("event_count"),
            F.sum(dropped_count).alias("untimely_events"),
            count("*").alias("session_count"),
            count_if((dropped_count > 0) & (dropped_count < event_count)).alias(
                "damaged_sessions"
            ),
            count_if(dropped_count == event_count).alias("lost_sessions"),
        )
    )
