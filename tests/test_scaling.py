"""Tests for the query plan and partitioning properties needed to handle large, skewed datasets."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from dwellmark.columns import (
    CATEGORY_KEYS,
    SESSION_END_COL,
    GAP_SECONDS,
    SESSION_START_COL,
    EVENT_TS_COL,
)
from dwellmark.operators.intervals import close_intervals, join_intervals
from dwellmark.operators.sequences import (
    event_pauses,
    repeat_rows,
    with_neighbour,
    with_neighbours,
)
from dwellmark.operators.sessions import (
    cell_width,
    event_cells,
    sessionize,
    with_session_bounds,
)
from dwellmark.queries import behaviour, categories, sessions
from tests.support import (
    MONDAY_TS,
    assert_rows,
    configured,
    get_final_plan,
    collect_sorted_rows,
)

DAY = 86_400
HOT_KEY_EVENT_COUNT = 1_000_000


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain_query(query) -> str:
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def scaled_aqe_thresholds(spark):
    """Temporarily lower AQE size thresholds to suit test data and disable partition coalescing."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    return configured(spark, settings)


def count_rows_per_task(df) -> list[int]:
    """Return each task's output row count. Hashing all columns prevents the optimizer from pruning any work."""
    grouped_by_task = df.select(
        spark_partition_id().alias("task"), F.hash(*df.columns).alias("content")
    ).groupBy("task")
    with scaled_aqe_thresholds(df.sparkSession):
        return [
            row_count
            for _, row_count, _ in collect_sorted_rows(
                grouped_by_task.agg(count("*"), F.max("content"))
            )
        ]


def make_hot_key_events(spark, span_seconds: int):
    """Generate events for a single hot key, evenly distributed over `span_seconds`."""
    key_cols = (
        lit(value).alias(name) for name, value in zip(CATEGORY_KEYS, ("guest", "tea"))
    )
    return spark.range(HOT_KEY_EVENT_COUNT, numPartitions=8).select(
        *key_cols, (MONDAY_TS + col("id") % span_seconds).alias(EVENT_TS_COL)
    )


@pytest.mark.parametrize(
    "query", [sessions.sessions_user_category, sessions.hard_border_sessions]
)
def test_sessionization_uses_one_pruned_scan_and_aggregates_before_shuffle(
    plan_of, query
):
    plan = plan_of(query)
    operators = parse_plan_operators(plan)
    assert operators.count("Scan") == 1 and operators.count("Exchange") == 2
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"
    assert (
        "ReadSchema: struct<category:string,user_id:string,event_time:string>" in plan
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(user_id\)", plan)
    assert plan.count("try_cast(event_time") == 1


def test_interval_join_sessionization_uses_range_join(plan_of):
    plan = plan_of(sessions.sessions_interval_join)
    assert re.search(r"Join condition: .*session_start_ts#\w+ <= event_ts#\w+", plan)


@pytest.mark.parametrize(
    ("query", "tables"), [(sessions.event_gaps, 1), (sessions.borders_to_sessions, 2)]
)
def test_running_totals_scan_each_table_once(spark, small_dir, query, tables):
    assert get_final_plan(query(spark, small_dir)).count("FileScan") == tables


@pytest.mark.parametrize(
    "query", [behaviour.event_type_transitions, behaviour.top_products_by_runs]
)
def test_adjacent_event_queries_scan_events_once(spark, small_dir, query):
    assert get_final_plan(query(spark, small_dir)).count("FileScan") == 1


def test_ranking_applies_window_group_limit_before_shuffle(plan_of):
    operators = parse_plan_operators(plan_of(categories.top_products_by_category))
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


@pytest.mark.parametrize(
    "query",
    [
        sessions.sessionized_events_by_category,
        sessions.session_event_lists,
        sessions.event_gaps,
        categories.duration_histogram_by_category,
        categories.median_duration_exact,
        behaviour.entry_exit_products,
        behaviour.session_funnel,
    ],
)
def test_core_queries_avoid_python_udfs_broadcasts_cross_joins_and_single_partitions(
    plan_of, query
):
    assert not re.search(
        "Python|Pandas|Arrow|Broadcast|Cartesian|SinglePartition", plan_of(query)
    )


def test_hot_key_events_are_preaggregated_before_window(spark):
    events_df = make_hot_key_events(spark, DAY)
    assert event_cells(events_df, CATEGORY_KEYS, cell_width(GAP_SECONDS)).count() <= 289
    assert_rows(
        sessionize(events_df),
        [(MONDAY_TS, MONDAY_TS + DAY - 1, HOT_KEY_EVENT_COUNT)],
        SESSION_START_COL,
        SESSION_END_COL,
        "event_count",
    )


@pytest.mark.parametrize("operator", [with_session_bounds, event_pauses])
def test_long_session_is_distributed_across_tasks(spark, operator):
    row_counts = count_rows_per_task(operator(make_hot_key_events(spark, 3 * DAY)))
    assert (
        sum(row_counts) == HOT_KEY_EVENT_COUNT
        and max(row_counts) < HOT_KEY_EVENT_COUNT / 3
    )


def test_sort_of_hot_key_burst_is_distributed_across_tasks(spark):
    events_df = make_hot_key_events(spark, 3600).withColumn(
        "product", monotonically_increasing_id()
    )
    row_counts = count_rows_per_task(
        with_neighbours(events_df, CATEGORY_KEYS, ["product"])
    )
    assert (
        sum(row_counts) == HOT_KEY_EVENT_COUNT
        and max(row_counts) < HOT_KEY_EVENT_COUNT / 3
    )


@pytest.mark.parametrize("gap", [0, 7, 60, 300])
def test_with_neighbours_matches_unsliced_lag_and_lead(spark, gap):
    # Each user's events are four times sparser than the previous user's, and timestamps straddle the Unix epoch.
    ts_expr = (
        f"hash(id) % (100 * shiftleft(1L, CAST(id % 6 * 2 AS int))) AS {EVENT_TS_COL}"
    )
    events_df = (
        spark.range(6000)
        .selectExpr("id % 6 AS user_id", ts_expr, "nullif(id % 5, 0) AS product")
        .distinct()
    )
    event_struct = struct(EVENT_TS_COL, "product")
    user_window = Window.partitionBy("user_id").orderBy(EVENT_TS_COL, "product")
    neighbours = (
        window_fn(event_struct).over(user_window) for window_fn in (lag, lead)
    )
    expected_df = events_df.select(
        "*",
        *(
            when(F.abs(neighbour[EVENT_TS_COL] - col(EVENT_TS_COL)) <= gap, neighbour)
            for neighbour in neighbours
        ),
    )
    assert_rows(
        with_neighbours(events_df, ["user_id"], ["product"], gap),
        collect_sorted_rows(expected_df),
    )


@pytest.mark.parametrize("gap", [0, 7, 300])
@pytest.mark.parametrize(("side", "look"), [("previous", lag), ("next", lead)])
def test_with_neighbour_matches_unsliced_lag_or_lead_with_duplicates(
    spark, side, look, gap
):
    ts_expr = (
        f"hash(id) % (100 * shiftleft(1L, CAST(id % 6 * 2 AS int))) AS {EVENT_TS_COL}"
    )
    events_df = spark.range(6000).selectExpr(
        "id % 6 AS user_id", ts_expr, "nullif(id % 5, 0) AS product"
    )
    neighbour = look(struct(EVENT_TS_COL, "product")).over(
        Window.partitionBy("user_id").orderBy(EVENT_TS_COL, "product")
    )
    expected_df = events_df.select(
        "*", when(F.abs(neighbour[EVENT_TS_COL] - col(EVENT_TS_COL)) <= gap, neighbour)
    )
    assert_rows(
        with_neighbour(events_df, ["user_id"], ["product"], side, gap),
        collect_sorted_rows(expected_df),
    )


def test_with_neighbour_distributes_hot_key_burst_across_tasks(spark):
    row_counts = count_rows_per_task(
        with_neighbour(make_hot_key_events(spark, 3600), CATEGORY_KEYS, [], "next")
    )
    assert (
        sum(row_counts) == HOT_KEY_EVENT_COUNT
        and max(row_counts) < HOT_KEY_EVENT_COUNT / 3
    )


def test_duplicate_events_are_distributed_across_tasks(spark):
    gaps_df = event_pauses(make_hot_key_events(spark, 1))
    assert_rows(
        gaps_df.groupBy("gap_sec", "starts_session").count(),
        [(None, True, 1), (0, False, HOT_KEY_EVENT_COUNT - 1)],
    )
    for df in (
        gaps_df,
        with_session_bounds(make_hot_key_events(spark, 1)),
        repeat_rows(spark.range(1), lit(HOT_KEY_EVENT_COUNT)),
    ):
        assert max(count_rows_per_task(df)) < HOT_KEY_EVENT_COUNT / 3


def test_closing_many_open_intervals_on_hot_key_avoids_join_explosion(spark):
    events_df = make_hot_key_events(spark, HOT_KEY_EVENT_COUNT)
    intervals_df = events_df.where(col(EVENT_TS_COL) % 10 == 0).select(
        *CATEGORY_KEYS,
        col(EVENT_TS_COL).alias(SESSION_START_COL),
        lit(None).cast("long").alias(SESSION_END_COL),
    )
    closed_df = (
        close_intervals(events_df, intervals_df)
        .groupBy(SESSION_END_COL, col(SESSION_START_COL) + col("event_count"))
        .count()
    )
    assert_rows(
        closed_df,
        [
            (
                MONDAY_TS + HOT_KEY_EVENT_COUNT - 1,
                MONDAY_TS + HOT_KEY_EVENT_COUNT,
                HOT_KEY_EVENT_COUNT // 10,
            )
        ],
    )


def test_single_interval_per_key_is_not_replicated_across_salt_buckets(spark):
    events_df = spark.range(1000).selectExpr("id AS user_id", f"id AS {EVENT_TS_COL}")
    intervals_df = spark.range(1000).selectExpr(
        "id AS user_id",
        f"0L AS {SESSION_START_COL}",
        f"bigint(NULL) AS {SESSION_END_COL}",
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_intervals(events_df, intervals_df, ["user_id"])
        assert len(joined_df.collect()) == 1000
    with redirect_stdout(io.StringIO()) as plan_output:
        joined_df.explain("formatted")
    assert (
        max(map(float, re.findall(r"rowCount=([\d.E+]+)", plan_output.getvalue())))
        == 1000
    )
