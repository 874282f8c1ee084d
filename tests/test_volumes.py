"""Tests for how often jobs shuffle, sort and materialize large datasets."""

import re

import pytest

from dwellmark.columns import PRODUCT_KEYS
from dwellmark.operators.sessions import (
    sessionized_events,
    sessionized_events_with_uuid,
)
from dwellmark.operators.validation import usable_events
from dwellmark.queries.catalogue import all_queries
from dwellmark.queries.common import shop_events
from dwellmark.reports.behaviour import session_products, top_products_by_attention
from dwellmark.reports.navigation import product_centrality
from dwellmark.sources import scratch
from tests.support import (
    MONDAY_TS,
    make_event,
    get_final_plan,
    frame,
    make_distinct_user_events,
    count_shuffled_rows,
    get_shuffle_columns,
)

QUERIES = all_queries()


def count_shuffles_with_columns(df, *columns) -> int:
    return sum(
        set(columns) <= shuffle_columns for shuffle_columns in get_shuffle_columns(df)
    )


@pytest.fixture
def stored(monkeypatch):
    """Capture the intermediate DataFrames materialized during a test, in order."""
    materialized_dfs = []
    original_store = scratch._stored
    monkeypatch.setattr(
        scratch,
        "_stored",
        lambda df, directory: materialized_dfs.append(df)
        or original_store(df, directory),
    )
    return materialized_dfs


def test_recommendation_candidates_are_shuffled_once_without_names(spark, small_dir):
    result_df = QUERIES["product_recommendations"](spark, small_dir)
    assert (
        count_shuffles_with_columns(result_df, "pull") == 1
        and count_shuffles_with_columns(result_df, "user_id", "product") == 0
    )


@pytest.mark.parametrize(
    "name", ["sessionized_events_by_category", "sessionized_events_by_product"]
)
def test_session_ids_are_not_shuffled(spark, small_dir, name):
    result_df = QUERIES[name](spark, small_dir)
    assert (
        count_shuffles_with_columns(result_df, "session_id") == 0
        and count_shuffles_with_columns(result_df, "event_type") == 1
    )


def test_rolling_histogram_does_not_group_by_user_after_explode(spark, small_dir):
    plan_after_explode = get_final_plan(
        QUERIES["rolling_duration_histogram"](spark, small_dir)
    ).partition("Generate")[0]
    grouping_keys = re.findall(r"Aggregate\(keys=\[(.*?)\]", plan_after_explode)
    assert grouping_keys and not any("user_id" in keys for keys in grouping_keys)


def test_cart_reach_probability_shuffles_events_and_minute_buckets_once_each(
    spark, small_dir, stored
):
    QUERIES["cart_reach_probability"](spark, small_dir)
    plan = get_final_plan(stored[0])
    assert "SortAggregate" not in plan and not re.search(
        r"hashpartitioning\([^)]*event_type", plan
    )
    assert len(re.findall(r"- Exchange hashpartitioning\([^)]*slice_ts", plan)) == 1


def test_session_paths_shuffle_events_once(spark, small_dir, stored):
    QUERIES["top_session_paths"](spark, small_dir)
    assert count_shuffles_with_columns(stored[0], "event_type") == 1


def assert_no_lag_lead_shuffles(df):
    plan = get_final_plan(df)
    assert len(re.findall(r"- Exchange hashpartitioning\(user_id", plan)) == 2
    assert (
        count_shuffles_with_columns(df, "previous")
        == count_shuffles_with_columns(df, "next")
        == 0
    )


def test_transitions_shuffle_events_and_minute_buckets_once_each(spark, small_dir):
    assert_no_lag_lead_shuffles(QUERIES["event_type_transitions"](spark, small_dir))


def test_events_are_shuffled_once_before_pagination(spark, small_dir):
    assert (
        count_shuffles_with_columns(
            QUERIES["session_event_lists"](spark, small_dir), "event_type"
        )
        == 1
    )


def test_product_centrality_shuffles_events_and_minute_buckets_once_each(
    spark, small_dir, stored
):
    product_centrality(shop_events(spark, small_dir, PRODUCT_KEYS), damping=0)
    assert_no_lag_lead_shuffles(stored[0])


def test_product_runs_shuffle_events_and_minute_buckets_once_each(spark, small_dir):
    assert_no_lag_lead_shuffles(QUERIES["top_products_by_runs"](spark, small_dir))


def test_dwell_time_shuffles_events_and_minute_buckets_once_each(
    spark, small_dir, stored
):
    QUERIES["product_dwell_time"](spark, small_dir)
    assert_no_lag_lead_shuffles(stored[0])


def test_cart_attribution_avoids_sort_aggregate_and_row_number(spark, small_dir):
    plan = get_final_plan(QUERIES["cart_attribution"](spark, small_dir))
    assert "SortAggregate" not in plan and "row_number" not in plan


def test_products_are_shuffled_only_for_sessionization_and_basket_aggregation(
    spark, small_dir
):
    assert (
        count_shuffles_with_columns(
            session_products(shop_events(spark, small_dir)), "product"
        )
        == 2
    )


def test_uuid_assignment_shuffles_only_sessions_near_slice_boundaries(spark):
    result_df = sessionized_events_with_uuid(
        usable_events(frame(spark, make_distinct_user_events(1000)))
    )
    assert count_shuffled_rows(spark, result_df.collect) < 2250


def test_sparse_session_events_are_not_all_shuffled_twice(spark):
    events_df = usable_events(
        frame(spark, [make_event(MONDAY_TS + 60 * minute) for minute in range(2000)]),
        PRODUCT_KEYS,
    )
    result_df = top_products_by_attention(events_df)
    assert count_shuffled_rows(spark, result_df.collect) < 2500
    assert result_df.collect() == [("tea", "pot", 1, 60 * 1999, 1)]


def test_only_product_sessions_near_slice_boundaries_are_shuffled(spark):
    result_df = sessionized_events(
        usable_events(frame(spark, make_distinct_user_events(1000)), PRODUCT_KEYS),
        PRODUCT_KEYS,
    )
    assert count_shuffled_rows(spark, result_df.collect) < 2250
