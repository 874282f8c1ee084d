import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, explode, floor, lit, sqrt, when

from dwellmark.operators.order_statistics import (
    compute_exact_percentiles,
    with_row_number,
)
from dwellmark.operators.validation import usable_events
from dwellmark.queries import categories, estimates, users
from dwellmark.queries.behaviour import TOP_SESSION_PATHS_SQL
from dwellmark.queries.common import (
    CATEGORY_SESSIONS_SQL,
    HISTOGRAM_COLUMNS_SQL,
    shop_events,
    week_sql,
)
from dwellmark.reports.behaviour import cart_funnel, common_paths
from dwellmark.reports.categories import (
    approximate_median_duration,
    duration_histogram,
    median_duration,
    top_products,
)
from dwellmark.reports.sketches import (
    audience_overlap,
    daily_duration_sketches,
    daily_user_sketches,
    estimated_histogram,
    weekly_percentiles,
)
from dwellmark.reports.users import sample_users
from tests.support import (
    MONDAY_TS,
    assert_matches_sql,
    assert_rows,
    make_event,
    frame,
    collect_sorted_rows,
    fetch_sql_rows,
)


def make_sessions_df(spark, rows):
    """Build a single-category sessions DataFrame from (user, product, duration in seconds) tuples."""
    records = [
        (None, user, "tea", product, 0, duration) for user, product, duration in rows
    ]
    return frame(spark, records, "stored_sessions")


def test_top_products_includes_ties_at_cutoff_rank(spark):
    durations = [90, 80, 70, 60, 50, 40, 30, 20, 15, 10, 10, 5]
    sessions_df = make_sessions_df(
        spark,
        [("ann", f"p{index}", duration) for index, duration in enumerate(durations)],
    )
    assert sorted(
        rank
        for (rank,) in collect_sorted_rows(top_products(sessions_df), "product_rank")
    ) == [*range(1, 11), 10]
    assert_rows(top_products(sessions_df, top_n=1), [("tea", "p0", 90, 1)])


def test_histogram_handles_bucket_boundaries_and_users_in_multiple_buckets(spark):
    rows = [
        ("a", None, 59),
        ("b", None, 60),
        ("c", None, 299),
        ("d", None, 300),
        ("a", None, 0),
        ("a", None, 301),
    ]
    sessions_df = make_sessions_df(spark, rows)
    assert_rows(duration_histogram(sessions_df), [("tea", 1, 2, 2)])
    assert_rows(duration_histogram(sessions_df, limits=(300, 1000)), [("tea", 3, 2, 0)])


@pytest.mark.parametrize("median", [median_duration, approximate_median_duration])
def test_even_row_count_returns_lower_median(spark, median):
    assert_rows(
        median(
            make_sessions_df(
                spark, [("ann", None, duration) for duration in (4, 1, 3, 2)]
            )
        ),
        [("tea", 2)],
    )


def test_approx_median_is_exact_for_small_categories(spark, medium_dir):
    expected = [
        (category, median)
        for category, _, median in fetch_sql_rows(
            medium_dir, categories.MEDIAN_DURATION_EXACT_SQL
        )
    ]
    assert_rows(categories.median_duration_approx(spark, medium_dir), expected)


def test_percentiles_respect_weights_and_skip_nulls(spark):
    weighted_rows = [
        ("a", 1, 98),
        ("a", 5, 1),
        ("a", 9, 1),
        ("a", None, 500),
        ("b", None, 1),
    ]
    df = spark.createDataFrame(weighted_rows, ["g", "v", "w"])
    result_df = compute_exact_percentiles(
        df, ["g"], col("v"), {"p98": 98, "p99": 99, "p100": 100}, weight=col("w")
    )
    assert_rows(result_df, [("a", 1, 5, 9), ("b", None, None, None)])


def test_row_numbers_are_consecutive_in_descending_score_order(spark):
    df = spark.range(500).withColumn("score", floor(sqrt("id")))
    ranked_rows = sorted(
        collect_sorted_rows(
            with_row_number(df, [], "score", ["id"], "place"), "place", "score"
        )
    )
    assert [row_number for row_number, _ in ranked_rows] == list(range(1, 501))
    assert [score for _, score in ranked_rows] == sorted(
        (math.isqrt(row_id) for row_id in range(500)), reverse=True
    )


def test_funnel_requires_ordered_steps_but_allows_equal_timestamps(spark):
    journeys = {
        "at once": [(5, "cart_add"), (5, "stock_query"), (5, "page_open")],
        "backwards": [(1, "cart_add"), (2, "stock_query"), (3, "page_open")],
        "second try": [
            (0, "stock_query"),
            (59, "page_open"),
            (60, "cart_add"),
            (61, "stock_query"),
            (300, "cart_add"),
        ],
        "too slow": [(0, "page_open"), (1, "stock_query"), (302, "cart_add")],
    }
    rows = [
        make_event(ts, category=name, kind=event_type)
        for name, steps in journeys.items()
        for ts, event_type in steps
    ]
    expected = [
        ("at once", 1, 1, 1, 1, 0),
        ("backwards", 1, 1, 0, 0, None),
        ("second try", 1, 1, 1, 1, 241),
        ("too slow", 2, 1, 1, 0, None),
    ]
    assert_rows(cart_funnel(usable_events(frame(spark, rows))), expected)


@pytest.mark.parametrize("slice_seconds", [1, 7, 30])
def test_finds_all_paths_across_slice_boundaries(spark, slice_seconds):
    event_types = [f"action {ts // 3}" if ts % 11 else None for ts in range(200)]
    events_df = usable_events(
        frame(
            spark,
            [
                make_event(ts, kind=event_type)
                for ts, event_type in enumerate(event_types)
            ],
        )
    )
    distinct_types = list(dict.fromkeys(filter(None, event_types)))
    paths_df = common_paths(events_df, slice_seconds=slice_seconds)
    assert_rows(
        paths_df,
        zip(distinct_types, distinct_types[1:], distinct_types[2:]),
        "first_type",
        "second_type",
        "third_type",
    )


def test_path_counts_are_independent_of_slice_size(spark, awkward_dir):
    paths_df = common_paths(shop_events(spark, awkward_dir), slice_seconds=200)
    assert_matches_sql(paths_df, awkward_dir, TOP_SESSION_PATHS_SQL)


def test_sample_contains_all_sessions_for_about_ten_percent_of_users(spark, medium_dir):
    columns = "user_id, category, session_start_ts, session_end_ts, event_count"
    sessions = fetch_sql_rows(
        medium_dir, f"WITH {CATEGORY_SESSIONS_SQL} SELECT {columns} FROM sessions"
    )
    sample = collect_sorted_rows(users.sampled_user_sessions(spark, medium_dir))
    sampled_users = {row[0] for row in sample}
    all_users = {row[0] for row in sessions}
    assert sample == [row for row in sessions if row[0] in sampled_users]
    assert (
        abs(len(sampled_users) - len(all_users) / 10)
        <= 1.5 * math.sqrt(len(all_users)) + 1
    )


def test_sampling_is_deterministic_per_user(spark):
    def get_sampled_users(user_count, fraction):
        return set(
            collect_sorted_rows(
                sample_users(spark.range(user_count).toDF("user_id"), fraction)
            )
        )

    assert get_sampled_users(500, 0.1) == {
        row for row in get_sampled_users(2000, 0.1) if row[0] < 500
    }
    assert (
        set()
        == get_sampled_users(500, 0)
        < get_sampled_users(500, 0.1)
        < get_sampled_users(500, 0.5)
        < get_sampled_users(500, 1)
    )


def test_weekly_percentiles_are_observed_durations_within_rank_tolerance(
    spark, medium_dir
):
    sql = f"""WITH {CATEGORY_SESSIONS_SQL}
    SELECT category, {week_sql("session_start_ts")}, list(duration ORDER BY duration) FROM sessions GROUP BY ALL"""
    weekly_durations = {
        (category, week): durations
        for category, week, durations in fetch_sql_rows(medium_dir, sql)
    }
    rows = collect_sorted_rows(estimates.approx_duration_quantiles(spark, medium_dir))
    assert Counter(row[:2] for row in rows) == dict.fromkeys(weekly_durations, 5)
    for category, week, percentile, count, value in rows:
        durations = weekly_durations[category, week]
        target_rank = math.ceil(count * percentile / 100)
        assert count == len(durations)
        assert any(
            abs(rank - target_rank) <= count / 100 + 1
            for rank, d in enumerate(durations, 1)
            if d == value
        )


def test_approx_histogram_is_within_tolerance_per_category_and_overall(
    spark, medium_dir
):
    sql = f"WITH {CATEGORY_SESSIONS_SQL} SELECT category, {HISTOGRAM_COLUMNS_SQL} FROM sessions GROUP BY ROLLUP (1)"
    exact_counts = {
        category: counts for category, *counts in fetch_sql_rows(medium_dir, sql)
    }
    rows = collect_sorted_rows(estimates.approx_duration_histogram(spark, medium_dir))
    assert Counter(row[0] for row in rows) == dict.fromkeys(exact_counts, 1)
    for category, *counts in rows:
        for approx_count, exact_count in zip(counts, exact_counts[category]):
            assert abs(approx_count - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def test_audience_overlap_lists_every_pair_of_categories(spark, small_dir):
    audiences = defaultdict(set)
    for category, user in fetch_sql_rows(
        small_dir, f"WITH {CATEGORY_SESSIONS_SQL} SELECT category, user_id FROM kept"
    ):
        audiences[category].add(user)
    expected = [
        (a, b, len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
        for a in audiences
        for b in audiences
        if a < b
    ]
    assert_rows(estimates.approx_audience_overlap(spark, small_dir), expected)


def test_sketches_remain_accurate_at_high_cardinality(spark):
    user_count = 300_000
    start_ts = MONDAY_TS + col("id") % 7 * 86_400
    sessions_df = spark.range(user_count).select(
        col("id").cast("string").alias("user_id"),
        explode(when(col("id") < 100_000, lit(["a", "b"])).otherwise(lit(["b"]))).alias(
            "category"
        ),
        start_ts.alias("session_start_ts"),
        (start_ts + col("id") + 1).alias("session_end_ts"),
    )
    for *_, percentile, count, value in collect_sorted_rows(
        weekly_percentiles(daily_duration_sketches(sessions_df))
    ):
        assert value == pytest.approx(count * percentile / 100, abs=count / 100)
    total_row = (
        estimated_histogram(daily_user_sketches(sessions_df))
        .filter("category IS NULL")
        .first()
    )
    assert total_row[1:] == pytest.approx((59, 240, user_count - 299), rel=0.05)
    assert audience_overlap(sessions_df).first()[2:] == pytest.approx(
        (user_count, 100_000), abs=0.03 * user_count
    )


@pytest.mark.parametrize(
    "query",
    [
        estimates.approx_duration_quantiles,
        estimates.approx_duration_histogram,
        estimates.approx_audience_overlap,
    ],
)
def test_approx_queries_return_no_rows_for_empty_input(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []
