import datetime as dt
import itertools

import pytest
from pyspark.sql.functions import expr, lit

from dwellmark.columns import PRODUCT_KEYS
from dwellmark.functions.times import (
    to_utc_date,
    format_epoch_seconds,
    parse_epoch_seconds,
    to_utc_week_start,
)
from dwellmark.operators.validation import usable_events, with_rejection_reason
from tests.awkward import INVALID_TIMES, EDGE_CASE_TIMES
from tests.support import (
    MONDAY_TS,
    assert_rows,
    epoch_to_datetime,
    make_event,
    frame,
    collect_sorted_rows,
    iso_to_epoch,
)


def make_events_with_times(spark, times):
    return frame(
        spark,
        [
            ("tea", "pot", "ann", time, "page_open", epoch_to_datetime(0))
            for time in times
        ],
    )


def test_invalid_timestamps_are_rejected_without_raising(spark):
    expected_reasons = [
        ("missing_time" if not time else "bad_time",) for time in INVALID_TIMES
    ]
    assert_rows(
        with_rejection_reason(make_events_with_times(spark, INVALID_TIMES)),
        expected_reasons,
        "reason",
    )
    assert usable_events(make_events_with_times(spark, INVALID_TIMES)).count() == 0


def test_timestamp_validation_matches_reference_with_up_to_three_mutated_characters(
    spark,
):
    def is_valid(time_str):
        try:
            return (
                time_str.isascii()
                and dt.datetime.strptime(time_str, "%Y-%m-%d %H:%M:%S").isoformat(" ")
                == time_str
            )
        except ValueError:
            return False

    def mutate_timestamp(positions, chars):
        replacements = dict(zip(positions, chars))
        return "".join(
            replacements.get(position, char)
            for position, char in enumerate("2021-11-11 11:11:11")
        )

    # Generate synthetic corruptions using characters that are significant to a timestamp parser.
    alphabet = ["", *"07-+:. TZ\t\x00é"]
    position_groups = [
        *itertools.combinations(range(19), 2),
        *(range(start, start + 3) for start in range(17)),
    ]
    mutated_times = {
        mutate_timestamp(positions, chars)
        for positions in position_groups
        for chars in itertools.product(alphabet, repeat=len(positions))
    }
    assert_rows(
        usable_events(make_events_with_times(spark, mutated_times)),
        [(time_str,) for time_str in mutated_times if is_valid(time_str)],
        "event_time",
    )


def test_valid_timestamps_round_trip_regardless_of_session_time_zone(spark):
    def make_expected_row(time_str):
        date = dt.date.fromisoformat(time_str[:10])
        return (
            iso_to_epoch(time_str),
            time_str,
            date,
            date - dt.timedelta(days=date.weekday()),
        )

    converted_df = usable_events(make_events_with_times(spark, EDGE_CASE_TIMES)).select(
        "event_ts",
        format_epoch_seconds("event_ts"),
        to_utc_date("event_ts"),
        to_utc_week_start("event_ts"),
    )
    assert_rows(converted_df, map(make_expected_row, EDGE_CASE_TIMES))


@pytest.mark.parametrize(
    ("local", "utc"),
    [
        ("2025-01-15 12:00:00", "2025-01-15 11:00:00"),
        ("2025-03-30 02:30:00", "2025-03-30 01:30:00"),
        ("2025-10-26 02:30:00", "2025-10-26 00:30:00"),
    ],
    ids=["winter", "skipped hour moves forward", "repeated hour is the earlier one"],
)
def test_local_times_are_converted_to_utc(spark, local, utc):
    assert collect_sorted_rows(
        make_events_with_times(spark, [local]),
        parse_epoch_seconds("event_time", "Europe/Berlin"),
    ) == [(iso_to_epoch(utc),)]


@pytest.mark.parametrize(
    "time",
    [
        "TIMESTAMP_NTZ '1969-12-31 23:59:58.5'",
        "TIMESTAMP '1969-12-31 23:59:58.5Z'",
        "-2",
        "'1969-12-31 23:59:58'",
    ],
)
def test_supported_time_column_types_are_floored_to_seconds(spark, time):
    events_df = spark.range(1).withColumn("at", expr(time))
    assert_rows(usable_events(events_df, ["id"], "at"), [(-2,)], "event_ts")


def test_unsupported_time_column_type_raises_type_error(spark):
    with pytest.raises(TypeError, match="boolean"):
        usable_events(spark.range(1).withColumn("at", lit(True)), ["id"], "at")


def test_first_matching_rejection_reason_is_reported(spark):
    events_df = frame(
        spark,
        [
            make_event(MONDAY_TS, user="", category=None, kind="1"),
            make_event(MONDAY_TS, category="", product=None, kind="2"),
            make_event(MONDAY_TS, product="", kind="3"),
            make_event(MONDAY_TS, user=" ", kind="4"),
        ],
    )
    expected = [
        ("1", "missing_user"),
        ("2", "missing_category"),
        ("3", "missing_product"),
        ("4", None),
    ]
    assert_rows(
        with_rejection_reason(events_df, PRODUCT_KEYS), expected, "event_type", "reason"
    )
