import itertools
import random
import uuid

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, sort_array

from dwellmark.columns import SESSION_END_COL, SESSION_START_COL
from dwellmark.operators.intervals import (
    close_intervals,
    join_intervals,
    get_valid_intervals,
)
from dwellmark.operators.length_limit import sessionize_with_limit
from dwellmark.operators.pages import paginate_sessions
from dwellmark.operators.sequences import cells_with_gaps, event_pauses, repeat_rows
from dwellmark.operators.sessions import (
    aggregate_sessions,
    hard_borders,
    merge_sessions,
    sessionize,
    sessionized_events,
    sessionized_events_with_uuid,
    slice_length,
    with_bounds_by_slice,
    with_session_bounds,
    with_session_id,
)
from dwellmark.operators.validation import usable_events
from tests.support import (
    MONDAY_TS,
    assert_rows,
    make_event,
    frame,
    reference_sessions,
    collect_sorted_rows,
)

SESSION_COLUMNS = (
    "user_id",
    "category",
    SESSION_START_COL,
    SESSION_END_COL,
    "event_count",
)


def make_events_at(spark, *timestamps):
    return usable_events(frame(spark, [make_event(ts) for ts in timestamps]))


@pytest.mark.parametrize("form", [sessionize, aggregate_sessions])
def test_gap_threshold_is_inclusive_regardless_of_time_bucket_alignment(spark, form):
    rows = [
        make_event(ts, user=f"{first_ts}+{event_gap}")
        for first_ts in range(-302, 303)
        for event_gap in (300, 301)
        for ts in (first_ts, first_ts + event_gap)
    ]
    sessions_df = form(usable_events(frame(spark, rows)))
    assert_rows(sessions_df, reference_sessions(rows))
    assert sessions_df.count() == 605 * 3


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    timelines=st.lists(
        st.lists(st.integers(-150, 150), min_size=1, max_size=60),
        min_size=5,
        max_size=12,
    ),
    gap=st.integers(0, 70),
    max_length=st.integers(0, 130),
)
def test_all_sessionization_methods_match_reference_implementation(
    spark, timelines, gap, max_length
):
    rows = [
        make_event(ts, user=f"u{index}")
        for index, timestamps in enumerate(timelines)
        for ts in timestamps
    ]
    events_df = usable_events(frame(spark, rows))
    expected = reference_sessions(rows, gap)

    assert_rows(sessionize(events_df, gap=gap), expected)
    assert_rows(aggregate_sessions(events_df, gap=gap), expected)
    assert_rows(
        with_session_bounds(events_df, gap=gap).groupBy(*SESSION_COLUMNS[:-1]).count(),
        expected,
    )
    limited_df = sessionize_with_limit(events_df, gap=gap, max_length=max_length)
    assert_rows(limited_df, reference_sessions(rows, gap, max_length), *SESSION_COLUMNS)


def test_merges_sessions_across_batches(spark):
    partial_sessions_df = sessionize(make_events_at(spark, 1000, 1600, 5000)).union(
        sessionize(make_events_at(spark, 1300, 5301))
    )
    expected = [(1000, 1600, 3), (5000, 5000, 1), (5301, 5301, 1)]
    assert_rows(
        merge_sessions(partial_sessions_df, event_count=F.sum),
        expected,
        SESSION_START_COL,
        SESSION_END_COL,
        "event_count",
    )


def test_merge_sessions_handles_nested_intervals(spark):
    bounds = [(0, 9000), (500, 600), (4000, 4001), (9300, 9400), (9701, 9800)]
    partial_sessions_df = frame(
        spark,
        [(None, "ann", "tea", None, *interval) for interval in bounds],
        "stored_sessions",
    )
    assert_rows(
        merge_sessions(partial_sessions_df),
        [(0, 9400), (9701, 9800)],
        SESSION_START_COL,
        SESSION_END_COL,
    )


def test_hard_borders_are_contiguous_and_non_overlapping(spark):
    expected = [
        ("#ann#tea#10", "ann", "tea", 10, 999),
        ("#ann#tea#1000", "ann", "tea", 1000, 4999),
        ("#ann#tea#5000", "ann", "tea", 5000, None),
    ]
    assert_rows(hard_borders(make_events_at(spark, 10, 20, 1000, 5000, 5000)), expected)


def test_session_id_uses_custom_key_columns_in_order(spark):
    keys = ["shop floor", "terminal"]
    df = spark.createDataFrame(
        [(7, "east", 5), (7, "east", 9)], ["terminal", "shop floor", "second"]
    )
    sessions_df = with_session_id(
        sessionize(usable_events(df, keys, "second"), keys), keys
    )
    assert_rows(sessions_df, [("east", 7, "#east#7#5", 5, 9, 2)])


def test_rejects_negative_gap(spark):
    with pytest.raises(ValueError, match="negative"):
        sessionize(make_events_at(spark, 1), gap=-1)


@pytest.fixture
def look_alikes(spark):
    rows = [make_event(MONDAY_TS + offset, "a#b", "c") for offset in (0, 0, 40)] + [
        make_event(MONDAY_TS, "a", "b#c")
    ]
    return usable_events(frame(spark, rows))


def test_keys_with_colliding_session_ids_keep_separate_end_times(look_alikes):
    shared_id, start = f"#a#b#c#{MONDAY_TS}", "2025-03-10 00:00:00"
    expected = [("a#b", shared_id, start, "2025-03-10 00:00:40")] * 3 + [
        ("a", shared_id, start, start)
    ]
    assert_rows(
        sessionized_events(look_alikes),
        expected,
        "user_id",
        "session_id",
        SESSION_START_COL,
        SESSION_END_COL,
    )


def test_uuids_are_deterministic_and_distinct_for_keys_containing_delimiter(
    look_alikes,
):
    id_rows = collect_sorted_rows(
        sessionized_events_with_uuid(look_alikes), "user_id", "session_id"
    )
    assert id_rows == collect_sorted_rows(
        sessionized_events_with_uuid(look_alikes.repartition(3)),
        "user_id",
        "session_id",
    )
    assert len(set(id_rows)) == len({session_id for _, session_id in id_rows}) == 2
    assert all(
        str(uuid.UUID(session_id)) == session_id and uuid.UUID(session_id).version == 3
        for _, session_id in id_rows
    )


def test_sessionized_event_reports_differ_only_in_session_ids(spark, awkward_dir):
    events_df = usable_events(spark.read.parquet(f"{awkward_dir}/shop_events.parquet"))
    uuid_df = sessionized_events_with_uuid(events_df)
    assert collect_sorted_rows(uuid_df.drop("session_id")) == collect_sorted_rows(
        sessionized_events(events_df).drop("session_id")
    )
    sessions = set(
        collect_sorted_rows(
            uuid_df, "session_id", "user_id", "category", SESSION_START_COL
        )
    )
    assert (
        len(sessions)
        == len({row[0] for row in sessions})
        == len({row[1:] for row in sessions})
    )


def test_duplicate_timestamps_have_zero_gap_after_first_event(spark):
    expected = [
        (5, None, None, True),
        (5, 5, 0, False),
        (90_000, 5, 89_995, True),
        (90_300, 90_000, 300, False),
    ]
    assert_rows(
        event_pauses(make_events_at(spark, 5, 5, 90_000, 90_300)).drop(
            "user_id", "category"
        ),
        expected,
    )


def test_time_buckets_capture_all_positive_gaps(spark):
    buckets_df = cells_with_gaps(
        make_events_at(spark, -1, 0, 1, 1, 2, 40, 59, 60, 119, 5000)
    )
    expected = [
        (-1, None, []),
        (0, -1, [1, 1, 19, 38]),
        (60, 59, [59]),
        (5000, 119, []),
    ]
    assert_rows(
        buckets_df, expected, "first_ts", "previous_ts", sort_array("inner_pauses")
    )


def test_repeat_rows_supports_counts_above_chunk_size(spark):
    repeated_df = repeat_rows(spark.range(1), lit(25_001), bundle_size=10_000)
    assert tuple(
        repeated_df.agg(count("*"), count_distinct("copy_no"), F.max("copy_no")).first()
    ) == (
        25_001,
        25_001,
        25_000,
    )


def test_length_limit_resets_for_each_session(spark):
    events_df = make_events_at(
        spark, *range(0, 1801, 300), *range(2050, 4200, 250), 9000
    )
    expected = [
        (0, 1800, "first"),
        (2050, 3800, "length"),
        (4050, 4050, "length"),
        (9000, 9000, "gap"),
    ]
    assert_rows(
        sessionize_with_limit(events_df),
        expected,
        SESSION_START_COL,
        SESSION_END_COL,
        "opened_by",
    )


def test_length_limit_splits_multi_week_session(spark):
    rows = [make_event(ts) for ts in range(0, 1_500_000, 67)]
    limited_df = sessionize_with_limit(usable_events(frame(spark, rows)))
    assert_rows(limited_df, reference_sessions(rows, max_length=1800), *SESSION_COLUMNS)


def test_pagination_returns_all_events_in_order(spark):
    ordered_events = [
        (0, None),
        (0, "B"),
        *[(0, "a")] * 7,
        (300, "a"),
        (600, "a"),
        (600, "b"),
        (900, "a"),
    ]
    events_df = usable_events(
        frame(
            spark,
            [
                make_event(ts, product=product)
                for ts, product in reversed(ordered_events)
            ],
        )
    )
    pages = paginate_sessions(events_df, page_size=4).orderBy("page_no").collect()
    assert [
        (page.page_no, page[SESSION_START_COL], page[SESSION_END_COL]) for page in pages
    ] == [(page_no, 0, 900) for page_no in (1, 2, 3, 4)]
    assert [tuple(event[:2] for event in page.event_list) for page in pages] == list(
        itertools.batched(ordered_events, 4)
    )


def test_intervals_of_any_length_match_only_events_within_inclusive_bounds(spark):
    start = MONDAY_TS - 17
    ends = [start + length for length in (0, 299, 2399, 2400, 153_599, 153_600, 10**9)]
    timestamps = [start - 1, *(end + offset for end in ends for offset in (0, 1))]
    intervals = [
        (str(end), "ann", "tea", start, end) for end in (*ends, None, start - 1)
    ]
    expected_matches = [
        (session_id, ts)
        for session_id, _, _, _, end in intervals
        for ts in timestamps
        if start <= ts and (end is None or ts <= end)
    ]
    events_df = make_events_at(spark, *timestamps)
    valid_intervals_df = get_valid_intervals(
        frame(spark, intervals * 2, "session_borders")
    )
    assert_rows(
        join_intervals(events_df, valid_intervals_df),
        expected_matches,
        "session_id",
        "event_ts",
    )

    times_by_session = {
        session_id: [ts for match_id, ts in expected_matches if match_id == session_id]
        for session_id, _ in expected_matches
    }
    expected = [
        (session_id, max(times), len(times))
        for session_id, times in times_by_session.items()
    ]
    assert_rows(
        close_intervals(events_df, valid_intervals_df),
        expected,
        "session_id",
        SESSION_END_COL,
        "event_count",
    )


@pytest.mark.parametrize("gap", [0, 7, 300])
@pytest.mark.parametrize("form", [sessionize, aggregate_sessions])
def test_sessions_are_merged_across_slice_boundaries(spark, form, gap):
    rng = random.Random(gap)
    slice_seconds = slice_length(gap)
    rows = [
        make_event(ts, "endless")
        for ts in range(-3 * slice_seconds, 3 * slice_seconds, max(gap, 1))
    ]
    rows += [
        make_event(
            rng.randrange(-2 * slice_seconds, 2 * slice_seconds), f"user {index % 9}"
        )
        for index in range(400)
    ]
    for first_ts, event_gap in itertools.product(
        (-gap - 1, -gap, -1, 0), (gap, gap + 1)
    ):
        rows += [
            make_event(ts, f"{first_ts} {event_gap}")
            for ts in (first_ts, first_ts + event_gap)
        ]
    sessionized_df = with_bounds_by_slice(
        usable_events(frame(spark, rows)), SESSION_COLUMNS[:2], gap, form
    )
    assert_rows(
        sessionized_df.groupBy(*SESSION_COLUMNS[:-1]).count(),
        reference_sessions(rows, gap),
    )


@pytest.mark.parametrize(
    "reading", [{"zone": "Asia/Tokyo"}, {"time_column": "landed_at"}]
)
def test_sessionized_events_preserve_raw_event_time(spark, reading):
    rows = [
        make_event(MONDAY_TS),
        make_event(0, landed=0),
        *(
            (*make_event(0)[:3], raw_time, *make_event(0)[4:])
            for raw_time in (None, "", "noon")
        ),
    ]
    events_df = usable_events(frame(spark, rows), **reading)
    assert collect_sorted_rows(
        sessionized_events_with_uuid(events_df), "event_time"
    ) == collect_sorted_rows(events_df, "event_time")
