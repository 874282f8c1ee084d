"""Tests for event retention, retraction and spelling repair, including reruns and interrupted commits."""

from pathlib import Path

import pytest

from dwellmark.columns import SESSION_END_COL, SESSION_START_COL
from dwellmark.commands import main
from dwellmark.plans import spelling
from dwellmark.plans.retention import EventArchive
from dwellmark.plans.retraction import DeliveryLedger
from dwellmark.sources.committed import CommitLog
from tests.support import (
    MONDAY_TS,
    assert_rows,
    epoch_to_datetime,
    list_data_files,
    make_event,
    frame,
    reference_sessions,
    collect_sorted_rows,
    stopping_before,
    write_tables,
)

DAY = 86_400


def list_input_files(df) -> list[Path]:
    return sorted(Path(path.removeprefix("file://")) for path in df.inputFiles())


@pytest.mark.parametrize("cutoff", [MONDAY_TS + 3 * DAY, MONDAY_TS + 3 * DAY + 5000])
def test_retention_preserves_sessions_spanning_cutoff_and_leaves_one_file_per_partition(
    spark, tmp_path, cutoff
):
    retained_rows = [
        make_event(event_ts, "robot")
        for event_ts in range(cutoff - 2 * DAY, cutoff + 1, 300)
    ]
    retained_rows += [
        make_event(cutoff - 1),
        make_event(cutoff + 299),
        *[make_event(cutoff + 300, "bob")] * 2,
    ]
    expired_rows = [
        make_event(5),
        make_event(MONDAY_TS),
        make_event(cutoff - 302),
        make_event(cutoff - 1, "bob"),
    ]
    rows = retained_rows + expired_rows
    later_rows = [make_event(cutoff + 2 * DAY)]
    archive = EventArchive(spark, str(tmp_path))
    archive.apply("first", frame(spark, rows[::2] + later_rows))
    archive.apply("second", frame(spark, rows[1::2]))
    unaffected_files = [
        path
        for path in list_data_files(tmp_path)
        if path.parent.name == "event_date=2025-03-15"
    ]

    with stopping_before(CommitLog, "append"):
        archive.retain(cutoff)
    assert archive.read().count() == len(rows + later_rows)

    assert archive.retain(cutoff) == []
    assert_rows(
        archive.read().drop("event_date"),
        [row[:5] for row in retained_rows + later_rows],
    )
    files = list_data_files(tmp_path)
    assert files == list_input_files(archive.read())
    assert len(files) == len({path.parent.name for path in files}) == 4
    assert unaffected_files[0] in files
    archive.retain(cutoff)
    assert list_data_files(tmp_path) == files


def test_expired_partitions_from_previous_run_are_listed_but_not_deleted(
    spark, tmp_path, capsys
):
    data_dir = write_tables(
        tmp_path / "in",
        shop_events=[make_event(MONDAY_TS), make_event(MONDAY_TS + DAY)],
    )
    archive_dir = str(tmp_path / "archive")
    main(["archive-events", f"{data_dir}/shop_events.parquet", archive_dir, "monday"])
    main(["expire-events", archive_dir, "2025-03-11"])
    (expired_dir,) = map(Path, capsys.readouterr().out.splitlines())
    assert expired_dir.name == "event_date=2025-03-10" and expired_dir.exists()
    assert_rows(
        EventArchive(spark, archive_dir).read(),
        [("2025-03-11 00:00:00",)],
        "event_time",
    )


def test_withdraw_atomically_shrinks_splits_and_removes_sessions(spark, tmp_path):
    bad_ingest_ts = MONDAY_TS + 5 * DAY
    bad_rows = [
        make_event(MONDAY_TS, landed=bad_ingest_ts),
        make_event(MONDAY_TS, "bob", landed=bad_ingest_ts),
        make_event(MONDAY_TS, "cy", landed=bad_ingest_ts + DAY - 1),
    ]
    valid_rows = [
        make_event(MONDAY_TS - 200),
        make_event(MONDAY_TS + 200),
        make_event(MONDAY_TS, "bob", landed=bad_ingest_ts + DAY),
        make_event(MONDAY_TS + 2 * DAY),
    ]
    ledger = DeliveryLedger(spark, str(tmp_path))
    ledger.apply("sound", frame(spark, valid_rows))
    ledger.apply("faulty", frame(spark, bad_rows))
    unaffected_files = {
        path for path in list_data_files(tmp_path) if "2025-03-12" in path.parent.name
    }

    with stopping_before(CommitLog, "append"):
        ledger.withdraw(
            epoch_to_datetime(bad_ingest_ts), epoch_to_datetime(bad_ingest_ts + DAY)
        )
    tables = ledger.read()
    assert (tables["events"].count(), tables["quarantine"].count()) == (7, 0)
    assert_rows(
        tables["sessions"],
        reference_sessions(valid_rows + bad_rows),
        "user_id",
        "category",
        SESSION_START_COL,
        SESSION_END_COL,
        "event_count",
    )

    main(["withdraw", str(tmp_path), "2025-03-15", "2025-03-16T01:00+01:00"])
    tables = ledger.read()
    files = list_data_files(tmp_path)
    assert_rows(tables["events"].drop("event_ts", "event_date"), valid_rows)
    assert_rows(tables["quarantine"].drop("event_ts", "event_date"), bad_rows)
    expected = [
        ("ann", MONDAY_TS - 200, MONDAY_TS - 200, "split"),
        ("ann", MONDAY_TS + 200, MONDAY_TS - 200, "split"),
        ("ann", MONDAY_TS + 2 * DAY, MONDAY_TS + 2 * DAY, "none"),
        ("bob", MONDAY_TS, MONDAY_TS, "shrunk"),
    ]
    assert_rows(
        tables["sessions"],
        expected,
        "user_id",
        SESSION_START_COL,
        "previous_start_ts",
        "repair_kind",
    )
    assert unaffected_files <= {
        *list_input_files(tables["events"]),
        *list_input_files(tables["sessions"]),
    }
    ledger.withdraw(
        epoch_to_datetime(bad_ingest_ts), epoch_to_datetime(bad_ingest_ts + DAY)
    )
    assert list_data_files(tmp_path) == files


@pytest.mark.parametrize("broadcast_bytes", [spelling.BROADCAST_BYTES, 0])
def test_names_are_normalized_to_most_frequent_clean_spelling(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(spelling, "BROADCAST_BYTES", broadcast_bytes)
    # Synthetic misspellings as (original, replacement, row count).
    replacements = [
        ("cafe\u0301", "café", 2),
        (" café", "café", 2),
        ("CAFÉ", "café", 3),
        ("Pot", "pot", 40),
    ]
    replacements += [("", None, 1), ("  ", None, 1)]
    unchanged_products = ["pot"] * 40 + ["cafe", "pot\t", "p ot", None]
    products = unchanged_products + [
        original for original, _, count in replacements for _ in range(count)
    ]
    events_df = frame(
        spark, [make_event(MONDAY_TS, product=product) for product in products]
    )

    repaired_df = spelling.repair_spellings(events_df, str(tmp_path / "once"))
    expected = [(product, 0) for product in unchanged_products] + [
        (replacement, 1) for _, replacement, count in replacements for _ in range(count)
    ]
    assert_rows(repaired_df, expected, "product", "repaired_fields")
    assert_rows(
        spark.read.parquet(str(tmp_path / "once/replacements")),
        [("product", *row) for row in replacements],
    )
    rerun_df = spelling.repair_spellings(repaired_df, str(tmp_path / "twice"))
    assert set(collect_sorted_rows(rerun_df, "repaired_fields")) == {(0,)}
