"""Test how batch jobs handle reruns, interruptions and late-arriving data."""

import datetime as dt
import random

import pytest

from dwellmark.columns import SESSION_END_COL, SESSION_START_COL
from dwellmark.operators.validation import usable_events
from dwellmark.plans.backfill import DailyReport, plan_ranges
from dwellmark.plans.change_feed import (
    merge_by_date,
    session_changes,
    write_change_feed,
)
from dwellmark.plans.intake import build_session_table, quarantine_events
from dwellmark.plans.report_suite import REPORT_NAMES, ReportSuite, input_fingerprint
from dwellmark.queries.common import date_sql, sessions_sql
from dwellmark.queries.quality import LINES_SQL
from dwellmark.sources.committed import CommitLog
from tests.support import (
    MONDAY_TS,
    assert_matches_sql,
    assert_rows,
    list_data_files,
    make_event,
    get_final_plan,
    frame,
    collect_sorted_rows,
    fetch_sql_rows,
    stopping_before,
    write_raw_files,
)

DAY = 86_400


def march_date(day: int) -> dt.date:
    return dt.date(2025, 3, day)


def get_partition_files(df, partition: str) -> set[str]:
    return {path for path in df.inputFiles() if partition in path}


def test_quarantine_routes_every_row_to_accepted_or_rejected(spark, tmp_path):
    rows = [make_event(MONDAY_TS)] * 2 + [make_event(MONDAY_TS, user="")] * 3
    result = quarantine_events(frame(spark, rows), str(tmp_path))
    assert_rows(result.accepted, [(MONDAY_TS,)] * 2, "event_ts")
    assert_rows(result.rejected, [(None, "missing_user")] * 3, "user_id", "reason")
    assert {path.parent.name for path in list_data_files(tmp_path)} == {
        "status=accepted",
        "status=rejected",
    }


def test_session_table_is_built_from_raw_files_and_overwritten_on_rerun(
    spark, awkward_dir, tmp_path
):
    table_path = str(tmp_path / "table")
    quarantine_path = str(tmp_path / "quarantine")
    result = build_session_table(
        spark,
        write_raw_files(awkward_dir, tmp_path / "in"),
        table_path,
        quarantine_path,
    )
    accepted_sql = f"""WITH {LINES_SQL}, {sessions_sql("accepted")}
    SELECT * EXCLUDE (duration), {date_sql("session_start_ts")} AS session_date FROM sessions"""
    assert_matches_sql(result.accepted, awkward_dir, accepted_sql)
    rejected_sql = f"WITH {LINES_SQL} SELECT file_name, line FROM parsed ANTI JOIN accepted USING (line_id)"
    assert_rows(
        result.rejected, fetch_sql_rows(awkward_dir, rejected_sql), "file_name", "line"
    )
    assert {"blank_line", "missing_user", "bad_time"} <= {
        reason for (reason,) in collect_sorted_rows(result.rejected, "reason")
    }

    (tmp_path / "new.csv").write_text("tea,pot,ann,2031-01-01 00:00:00,page_open")
    build_session_table(spark, str(tmp_path / "new.csv"), table_path, quarantine_path)
    assert [path.parent.name for path in list_data_files(table_path)] == [
        "session_date=2031-01-01"
    ]


def test_interrupted_suite_stays_unpublished_and_resumes_unfinished_reports(
    spark, tmp_path
):
    def get_published_categories():
        return {
            name: collect_sorted_rows(report, "category")
            for name, report in suite.read().items()
        }

    suite = ReportSuite(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        suite.read()
    assert suite.publish(
        frame(spark, [make_event(0, category="old")]), "monday"
    ) == list(REPORT_NAMES)

    new_events = frame(spark, [make_event(0, category="new")])
    with stopping_before(CommitLog, "append", call_number=2):
        suite.publish(new_events, "tuesday")
    assert get_published_categories() == dict.fromkeys(REPORT_NAMES, [("old",)])

    assert suite.publish(new_events, "tuesday") == list(REPORT_NAMES[1:])
    assert get_published_categories() == dict.fromkeys(REPORT_NAMES, [("new",)])
    assert suite.publish(new_events, "tuesday") == []


def test_fingerprint_changes_with_input(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("one")
    before = input_fingerprint(spark, str(tmp_path))
    assert input_fingerprint(spark, str(tmp_path)) == before
    (tmp_path / "a.tsv").write_text("another")
    assert input_fingerprint(spark, str(tmp_path)) != before


def test_incremental_run_appends_corrections_to_change_feed(spark, tmp_path):
    on_time = [
        make_event(MONDAY_TS),
        make_event(MONDAY_TS + 600),
        make_event(MONDAY_TS + 9000),
        make_event(MONDAY_TS, "bo"),
    ]
    late = [
        make_event(MONDAY_TS + offset, landed=MONDAY_TS + DAY) for offset in (300, 8900)
    ]
    write_change_feed(frame(spark, on_time), str(tmp_path))
    feed = write_change_feed(
        frame(spark, on_time + late), str(tmp_path), since=march_date(11)
    )

    assert_rows(
        feed.filter(feed.load_date == march_date(10)), [("insert",)] * 4, "change_type"
    )
    corrections = [
        (0, 600, 3, "update"),
        (600, 600, 1, "delete"),
        (8900, 9000, 2, "insert"),
        (9000, 9000, 1, "delete"),
    ]
    expected = [
        (MONDAY_TS + start, MONDAY_TS + end, *rest) for start, end, *rest in corrections
    ]
    assert_rows(
        feed.filter(feed.load_date == march_date(11)),
        expected,
        SESSION_START_COL,
        SESSION_END_COL,
        "event_count",
        "change_type",
    )


def test_change_feed_scales_linearly_with_session_days(spark):
    num_days = 200_000
    fragments = ((day, day * DAY, (day + 1) * DAY - 1, 1) for day in range(num_days))
    *earlier, last = merge_by_date(fragments, 300)
    assert len(earlier) == num_days - 1 and last == (
        num_days - 1,
        0,
        num_days * DAY - 1,
        num_days,
        "update",
    )
    plan = get_final_plan(
        session_changes(
            usable_events(
                frame(
                    spark, [make_event(0), make_event(9, landed=DAY), make_event(900)]
                )
            )
        )
    )
    assert "Join" not in plan and "ReusedExchange" in plan


def test_backfill_does_not_split_sessions_at_range_boundaries(spark, tmp_path):
    timestamps = range(MONDAY_TS + DAY - 10, MONDAY_TS + 12 * DAY, 300)
    raw_events = frame(spark, [make_event(ts) for ts in timestamps])
    report = DailyReport(spark, str(tmp_path))
    report.backfill(
        raw_events,
        [(march_date(11), march_date(31)), (march_date(10), march_date(10))],
        "run",
    )
    duration = timestamps[-1] - timestamps[0]
    assert_rows(report.read(), [(march_date(10), "tea", 1, 1, 0, duration, duration)])


def test_backfill_resumes_and_rerun_overwrites_only_requested_dates(spark, tmp_path):
    raw_events = frame(spark, [make_event(MONDAY_TS + day * DAY) for day in range(4)])
    ranges = plan_ranges(raw_events, 2)
    assert ranges == [(dt.date.min, march_date(12)), (march_date(13), dt.date.max)]
    report = DailyReport(spark, str(tmp_path))
    with stopping_before(CommitLog, "append", call_number=2):
        report.backfill(raw_events, ranges, "first")
    assert report.backfill(raw_events, ranges, "first") == ranges[1:]

    corrected = frame(
        spark,
        [
            make_event(MONDAY_TS + day * DAY, user)
            for day in (0, 1)
            for user in ("ann", "bo")
        ],
    )
    report.backfill(corrected, [(march_date(11), march_date(12))], "second")
    assert_rows(
        report.read(),
        [(march_date(10), 1), (march_date(11), 2), (march_date(13), 1)],
        "report_date",
        "session_count",
    )
