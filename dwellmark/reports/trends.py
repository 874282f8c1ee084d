"""Hourly, daily and weekly session reports, all in UTC."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from dwellmark.columns import CATEGORY_KEYS, SESSION_END_COL, SESSION_START_COL
from dwellmark.functions.labels import BUCKET_COLUMNS, session_duration, duration_bucket
from dwellmark.functions.times import (
    DAY,
    HOUR,
    to_utc_date,
    to_epoch_day,
    floor_to_multiple,
    to_utc_week_start,
)
from dwellmark.operators.order_statistics import (
    TOP_N,
    rank_distinct_scores,
    filter_top_ranked,
)
from dwellmark.reports.categories import TIME_SPENT, duration_summary
from dwellmark.sources.scratch import materialize


def daily_summary(sessions: DataFrame) -> DataFrame:
    """Summarize sessions, users and durations per category and ``report_date`` (the session start date)."""
    group_keys = ["report_date", "category"]
    dated_sessions = sessions.withColumn("report_date", to_utc_date(SESSION_START_COL))
    user_counts = dated_sessions.groupBy(*group_keys).agg(
        count_distinct("user_id").alias("user_count")
    )
    return (
        duration_summary(dated_sessions, group_keys)
        .join(user_counts, group_keys)
        .select(
            *group_keys,
            "session_count",
            "user_count",
            "single_event_sessions",
            "total_duration_sec",
            "duration_median",
        )
    )


def totals_cube(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, distinct users and duration by category, date and duration bucket, with all subtotals."""
    return (
        sessions.withColumns(
            {
                "session_date": to_utc_date(SESSION_START_COL),
                "session_kind_code": duration_bucket(),
            }
        )
        .cube("category", "session_date", "session_kind_code")
        .agg(
            count("*").alias("session_count"),
            count_distinct("user_id").alias("user_count"),
            F.sum(session_duration()).alias("total_duration_sec"),
        )
    )


def weekly_product_ranking(
    product_sessions: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return the top products per week and category, with their previous week's rank even if outside ``top_n``."""
    group_keys = ["week_start", "category"]
    totals = product_sessions.groupBy(
        to_utc_week_start(SESSION_START_COL).alias("week_start"), "category", "product"
    )
    totals = materialize(
        totals.agg(F.sum(session_duration()).alias(TIME_SPENT)), "weekly-totals"
    )
    previous_totals = totals.select(
        date_add("week_start", 7).alias("week_start"),
        "category",
        "product",
        col(TIME_SPENT).alias("previous"),
    )
    return (
        filter_top_ranked(totals, group_keys, TIME_SPENT, "product_rank", top_n)
        .join(previous_totals, [*group_keys, "product"], "left")
        .join(
            rank_distinct_scores(
                previous_totals, group_keys, "previous", "previous_rank"
            ),
            [*group_keys, "previous"],
            "left",
        )
        .select(*group_keys, "product", TIME_SPENT, "product_rank", "previous_rank")
    )


def hourly_load(sessions: DataFrame) -> DataFrame:
    """Compute active sessions, peak concurrency, peak time and session seconds per category and hour.

    A session is active from its first through its last second, inclusive. It is clipped to each hour it
    overlaps and emits a +1 and a -1 delta. Deltas are pre-aggregated per second, so the running sum
    processes at most 3601 rows per category and hour.
    """
    group_keys = ["category", "hour_start_ts"]
    hour_start = col("hour_start_ts")
    boundaries = array(
        struct(
            greatest(col(SESSION_START_COL) - hour_start, lit(0)).alias("second"),
            lit(1).alias("change"),
        ),
        struct(
            least(col(SESSION_END_COL) - hour_start + 1, lit(HOUR)).alias("second"),
            lit(-1).alias("change"),
        ),
    )
    deltas = (
        sessions.withColumn(
            "hour_start_ts",
            explode(
                sequence(
                    floor_to_multiple(SESSION_START_COL, HOUR),
                    col(SESSION_END_COL),
                    lit(HOUR),
                )
            ),
        )
        .select(*group_keys, inline(boundaries))
        .groupBy(*group_keys, "second")
        .agg(
            count_if(col("change") > 0).alias("openings"),
            F.sum("change").alias("change"),
        )
    )
    concurrency = deltas.withColumn(
        "level", F.sum("change").over(Window.partitionBy(*group_keys).orderBy("second"))
    )
    concurrency = concurrency.withColumn(
        "peak", F.max("level").over(Window.partitionBy(*group_keys))
    )
    return concurrency.groupBy(*group_keys).agg(
        F.sum("openings").alias("open_sessions"),
        F.max("level").alias("peak_sessions"),
        F.min(when(col("level") == col("peak"), hour_start + col("second"))).alias(
            "peak_ts"
        ),
        F.sum(-col("change") * col("second")).alias("session_seconds"),
    )


def hourly_starts(sessions: DataFrame) -> DataFrame:
    """Count session starts per category and hour. Hours with no starts are omitted."""
    hourly_groups = sessions.groupBy(
        "category", floor_to_multiple(SESSION_START_COL, HOUR).alias("hour_start_ts")
    )
    return hourly_groups.agg(count("*").alias("session_count"))


def hourly_spikes(
    sessions: DataFrame, days_around: int = 3, factor: float = 3, min_sessions: int = 5
) -> DataFrame:
    """Flag hours whose session starts exceed ``factor`` times the baseline and reach ``min_sessions``.

    The baseline is the median for the same hour on that day and ``days_around`` days on either side.
    Hours without sessions count as 0; they are the missing tail of the descending array of counts.
    """
    baseline_window = (
        Window.partitionBy("category", pmod("hour_start_ts", lit(DAY)))
        .orderBy("hour_start_ts")
        .rangeBetween(-days_around * DAY, days_around * DAY)
    )
    session_count = col("session_count")
    counts_desc = sort_array(
        collect_list(session_count).over(baseline_window), asc=False
    )
    return (
        hourly_starts(sessions)
        .withColumn("usual_count", coalesce(get(counts_desc, days_around), lit(0)))
        .withColumn(
            "is_spike",
            (session_count >= min_sessions)
            & (session_count > factor * col("usual_count")),
        )
    )


def trailing_histogram(sessions: DataFrame, days: int = 7) -> DataFrame:
    """Compute the exact duration histogram over the trailing ``days`` for each date with a session start.

    A user is counted at their first session in each period, identified by the previous session starting before
    the period. This needs only counters per category and date, rather than a row per user and period.
    """
    preceding_window = (
        Window.partitionBy(*CATEGORY_KEYS)
        .orderBy(SESSION_START_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    conditions = {
        name: col("bucket") == bucket for bucket, name in enumerate(BUCKET_COLUMNS)
    }
    conditions["user_count"] = lit(True)
    day = col("day")
    period_end = col("day") + col("age")
    is_first = {
        name: coalesce(col(f"before_{name}") <= period_end - days, lit(True))
        for name in conditions
    }
    return (
        sessions.withColumns(
            {"day": to_epoch_day(SESSION_START_COL), "bucket": duration_bucket()}
        )
        .withColumns(
            {
                f"before_{name}": F.max(when(condition, day)).over(preceding_window)
                for name, condition in conditions.items()
            }
        )
        .withColumn("age", explode(lit(list(range(days)))))
        .groupBy("category", date_from_unix_date(period_end).alias("report_date"))
        .agg(
            *(
                count_if(condition & is_first[name]).alias(name)
                for name, condition in conditions.items()
            ),
            F.min("age").alias("age"),
        )
        .filter(col("age") == 0)
        .drop("age")
    )
