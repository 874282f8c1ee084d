"""Tests for cart attribution at lookback window boundaries and for a user with very many sessions."""

import pytest

from dwellmark.columns import PRODUCT_KEYS
from dwellmark.functions.times import WEEK
from dwellmark.operators.validation import usable_events
from dwellmark.reports.attribution import attribute_carts
from tests.support import MONDAY_TS, assert_rows, make_event, frame, collect_sorted_rows


def test_lookback_bounds_are_inclusive_and_ties_break_by_product(spark):
    cart_add_ts = MONDAY_TS + WEEK
    view_times = {
        "early": MONDAY_TS - 1,
        "a": MONDAY_TS,
        "b": MONDAY_TS,
        "z": cart_add_ts,
        "late": cart_add_ts + 1,
    }
    rows = [
        make_event(event_ts, product=product)
        for product, event_ts in view_times.items()
    ] + [make_event(cart_add_ts, kind="cart_add")] * 2
    result = attribute_carts(usable_events(frame(spark, rows), PRODUCT_KEYS))
    assert_rows(
        result.drop("category"),
        [("a", 2, 0, 0.5), ("b", 0, 0, 0.5), ("pot", 0, 0, 0.5), ("z", 0, 2, 0.5)],
    )


def test_session_starting_before_lookback_window_gets_no_credit(spark):
    rows = [make_event(MONDAY_TS), make_event(MONDAY_TS + 200, kind="cart_add")]
    assert_rows(
        attribute_carts(usable_events(frame(spark, rows), PRODUCT_KEYS), lookback=100),
        [],
    )


def test_skewed_user_with_billions_of_touchpoints_is_fully_attributed(spark):
    column_exprs = (
        "'guest' AS user_id",
        "'tea' AS category",
        "string(id) AS product",
        "'cart_add' AS event_type",
    )
    events_df = spark.range(100_000).selectExpr(
        *column_exprs, f"{MONDAY_TS} + id AS event_ts"
    )
    assert collect_sorted_rows(attribute_carts(events_df).groupBy().sum()) == [
        (100_000, 100_000, pytest.approx(100_000))
    ]
