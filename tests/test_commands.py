"""Tests that the CLI dispatches to each job with the correct arguments."""

import datetime as dt

import pytest

from dwellmark.columns import SESSION_END_COL, SESSION_START_COL
from dwellmark.commands import COMMANDS, main
from dwellmark.plans.backfill import DailyReport, split_range
from dwellmark.plans.report_suite import ReportSuite
from dwellmark.queries.catalogue import all_queries
from tests.support import MONDAY_TS, assert_rows, make_event, frame, write_tables

EVENTS = [
    make_event(MONDAY_TS),
    make_event(MONDAY_TS + 100),
    make_event(MONDAY_TS, user=""),
]


@pytest.fixture
def data_dir(spark, tmp_path):
    session_rows = [("r", "ann", "tea", "pot", MONDAY_TS - 50, MONDAY_TS - 1)]
    return write_tables(
        tmp_path / "data", shop_events=EVENTS, stored_sessions=session_rows
    )


@pytest.fixture
def deliveries(data_dir):
    return f"{data_dir}/shop_events.parquet"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_queries_are_listed_and_run_by_name(spark, data_dir, output, capsys):
    main(["list-queries"])
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_queries())
    main(["query", "median_duration_exact", data_dir, output])
    assert_rows(spark.read.parquet(output), [("tea", 1, 100)])


def test_batch_commands_write_parquet_tables(spark, data_dir, deliveries, output):
    main(["validate", deliveries, f"{output}/checked"])
    assert_rows(
        spark.read.parquet(f"{output}/checked/status=rejected"),
        [("missing_user",)],
        "reason",
    )
    main(["change-feed", deliveries, f"{output}/feed", "--since", "2025-03-10"])
    assert_rows(spark.read.parquet(f"{output}/feed"), [("insert",)], "change_type")
    main(
        [
            "take-over",
            f"{data_dir}/stored_sessions.parquet",
            deliveries,
            f"{output}/history",
        ]
    )
    assert_rows(
        spark.read.parquet(f"{output}/history"),
        [(MONDAY_TS - 50, MONDAY_TS + 100)],
        SESSION_START_COL,
        SESSION_END_COL,
    )


def test_report_commands_publish_reports(spark, deliveries, output):
    main(
        [
            "backfill",
            deliveries,
            f"{output}/daily",
            "2025-03-09",
            "2025-03-10",
            "run",
            "--days",
            "1",
        ]
    )
    assert_rows(
        DailyReport(spark, f"{output}/daily").read(),
        [(dt.date(2025, 3, 10), "tea", 1, 1, 0, 100, 100)],
    )
    main(["publish-reports", deliveries, f"{output}/suite"])
    assert_rows(
        ReportSuite(spark, f"{output}/suite").read()["median_duration"], [("tea", 100)]
    )


def test_raw_file_commands_process_csv_input(spark, tmp_path, output):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "tea,pot,ann,2025-03-10 00:00:00,x\ntea,pot,ann,2025-03-10 00:10:00,x\n"
    )
    main(
        [
            "session-table",
            str(tmp_path / "in"),
            f"{output}/table",
            f"{output}/unusable",
            "--gap",
            "600",
        ]
    )
    assert_rows(spark.read.parquet(f"{output}/table"), [(2,)], "event_count")
    main(["ingest", str(tmp_path / "in"), f"{output}/job"])
    assert spark.read.parquet(f"{output}/job/events").count() == 2


def test_end_stream_flushes_open_sessions(spark, tmp_path, output):
    landing_dir = str(tmp_path / "landing")
    frame(spark, EVENTS).write.parquet(landing_dir)
    main(["end-stream", landing_dir])
    main(["stream", "sessions", landing_dir, output])
    assert_rows(
        spark.read.parquet(f"{output}/sessions"),
        [(MONDAY_TS, MONDAY_TS + 100)],
        SESSION_START_COL,
        SESSION_END_COL,
    )


def test_rejects_output_path_that_would_overwrite_input(spark, data_dir, deliveries):
    with pytest.raises(ValueError, match="inside one another"):
        main(["validate", deliveries, data_dir])
    assert spark.read.parquet(deliveries).count() == len(EVENTS)


def test_split_range_returns_contiguous_chunks():
    def march(day):
        return dt.date(2025, 3, day)

    assert split_range((march(1), march(5)), 2) == [
        (march(1), march(2)),
        (march(3), march(4)),
        (march(5), march(5)),
    ]
    with pytest.raises(ValueError, match="cannot divide"):
        split_range((march(2), march(1)), 7)
