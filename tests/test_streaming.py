"""Tests for streaming jobs: incremental output, state eviction and checkpoint recovery."""

import functools
import os

import pyarrow.parquet as pq

from dwellmark.columns import PRODUCT_KEYS
from dwellmark.operators.sessions import sessionize, sessionized_events
from dwellmark.operators.validation import usable_events
from dwellmark.reports.categories import top_products
from dwellmark.sources.committed import SnapshotTable
from dwellmark.streaming.events import (
    quarantined_lines,
    start_cart_matching,
    start_category_activity,
    start_deduplication,
    start_file_ingest,
    deduplicate_locally,
)
from dwellmark.streaming.landing import close_landing, read_deliveries
from dwellmark.streaming.reports import start_duration_histogram, start_top_products
from dwellmark.streaming.sessions import (
    start_long_session_alerts,
    start_sessionized_events,
    start_sessions,
)
from dwellmark.streaming.sinks import JobFolder, batch_state_folder
from tests.support import (
    MONDAY_TS,
    make_arrow_table,
    assert_rows,
    list_data_files,
    make_event,
    frame,
    collect_sorted_rows,
    get_shuffle_columns,
    stopping_before,
)


def at(offset, landed=None, **fields):
    return make_event(
        MONDAY_TS + offset,
        landed=MONDAY_TS + (offset if landed is None else landed),
        **fields,
    )


class StreamingJobHarness:
    """Writes one input file at a time and restarts the job for each, so every step also tests checkpoint recovery."""

    def __init__(self, spark, base_dir, start):
        self.spark = spark
        self.start = start
        self.landing = base_dir / "landing"
        self.folder = JobFolder(spark, str(base_dir / "job"))
        self.checkpoints = base_dir / "job" / "checkpoints"
        self.landing.mkdir()

    def land(self, *rows):
        pq.write_table(
            make_arrow_table("shop_events", rows),
            self.landing / f"{len(os.listdir(self.landing))}.parquet",
        )
        return self.catch_up()

    def close(self):
        close_landing(self.spark, str(self.landing))
        return self.catch_up()

    def catch_up(self):
        self.job = self.start(
            read_deliveries(self.spark, str(self.landing)), self.folder
        )
        return self.job.finish()

    def repeat_last_batch(self):
        """Replay the last micro-batch, simulating a crash between the sink write and the checkpoint commit."""
        for commits_dir in self.checkpoints.glob("*/commits"):
            last_batch_id = max(
                int(path.name)
                for path in commits_dir.glob("[0-9]*")
                if path.name.isdigit()
            )
            for path in (
                commits_dir / str(last_batch_id),
                *commits_dir.glob(f".{last_batch_id}.crc"),
            ):
                path.unlink()
        return self.catch_up()

    def state_rows(self):
        return sum(
            operator.numRowsTotal
            for operator in self.job.queries[0].lastProgress.stateOperators
        )

    def carried_seconds(self):
        state_dir = batch_state_folder(
            "recent", self.job.queries[0].lastProgress.batchId
        )
        events_df = self.folder.read(
            state_dir, "user_id string, event_ts bigint"
        ).dropna()
        return sorted(ts - MONDAY_TS for _, ts in collect_sorted_rows(events_df))


def test_finalized_sessions_are_emitted_and_evicted_from_state(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, start_sessions)
    assert (
        harness.land(
            at(0),
            at(600),
            at(3900, user="bo"),
            at(10**8, landed=3900, user="wrong clock"),
        ).count()
        == 0
    )

    emitted_df = harness.land(
        at(300, landed=3900), at(299, landed=3900, user="too late"), at(4501, user="bo")
    )
    assert_rows(
        emitted_df,
        [("ann", "tea", f"#ann#tea#{MONDAY_TS}", MONDAY_TS, MONDAY_TS + 600, 3)],
    )
    assert harness.state_rows() == 2
    assert harness.repeat_last_batch().count() == 1

    assert_rows(
        harness.close(), [("ann", 3), ("bo", 1), ("bo", 1)], "user_id", "event_count"
    )
    assert harness.state_rows() == 0
    assert_rows(
        harness.folder.read("untimely", "user_id string"),
        [("too late",), ("wrong clock",)],
    )


def test_job_with_trigger_interval_stays_active(spark, tmp_path):
    (tmp_path / "in").mkdir()
    job_folder = JobFolder(spark, str(tmp_path / "job"), every="1 second")
    job = start_deduplication(read_deliveries(spark, str(tmp_path / "in")), job_folder)
    try:
        frame(spark, [at(0), at(0)]).coalesce(1).write.parquet(
            str(tmp_path / "in"), mode="append"
        )
        job.queries[0].processAllAvailable()
        assert job.queries[0].isActive and job.read().count() == 1
    finally:
        job.stop()


def test_deduplicates_across_restarts_and_evicts_expired_state(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, start_deduplication)
    assert harness.land(at(0, product=None), at(0, product=""), at(3600)).count() == 2
    assert (
        harness.land(
            at(0, landed=3600, product=None),
            at(0, landed=3600, product="cup"),
            at(20_000),
        ).count()
        == 4
    )
    assert harness.state_rows() == 1


def test_local_deduplication_reduces_rows_before_shuffle(spark):
    duplicates_df = spark.range(200_000, numPartitions=4).selectExpr(
        "'tea' AS category", "string(NULL) AS product"
    )
    deduplicated_rows = collect_sorted_rows(deduplicate_locally(duplicates_df))
    assert set(deduplicated_rows) == {("tea", None)} and len(deduplicated_rows) <= 20


def test_sliding_windows_count_distinct_users_and_evict_expired_state(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, start_category_activity)
    assert harness.land(at(0), at(299, user="bo")).count() == 0
    windows_df = harness.land(at(300, kind="cart_add"), at(10_000))
    expected_counts = {-600: (2, 2, 0), -300: (3, 2, 1), 0: (3, 2, 1), 300: (1, 1, 1)}
    assert_rows(
        windows_df,
        [
            ("tea", MONDAY_TS + start, *counts)
            for start, counts in expected_counts.items()
        ],
    )
    assert harness.state_rows() == 3
    assert harness.close().count() == 7


def test_cart_adds_match_late_arriving_page_opens(spark, tmp_path):
    def make_cart_add(offset, **fields):
        return at(offset, kind="cart_add", **fields)

    harness = StreamingJobHarness(spark, tmp_path, start_cart_matching)
    first_batch = (
        at(710),
        make_cart_add(1000),
        make_cart_add(1000),
        make_cart_add(1199),
        make_cart_add(1200),
        make_cart_add(1200, product="cup"),
    )
    assert harness.land(*first_batch).count() == 0
    matches_df = harness.land(
        at(899, landed=4000),
        at(1200, landed=4000, product="cup"),
        at(9000),
        make_cart_add(9001),
    )
    assert_rows(
        matches_df,
        [("pot", 101), ("pot", 101), ("pot", 300), ("pot", None), ("cup", 0)],
        "product",
        "wait_sec",
    )
    assert harness.close().count() == 6
    assert harness.state_rows() == 0


def test_cart_adds_in_dense_windows_preserve_timestamps(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, start_cart_matching)
    offsets = [offset for offset in range(900) for _ in range(1 + offset % 7)]
    for _ in range(3):
        harness.land(*(at(offset, landed=900, kind="cart_add") for offset in offsets))
    assert_rows(
        harness.close(), [(MONDAY_TS + offset,) for offset in offsets] * 3, "cart_ts"
    )


def test_cart_matching_processes_backlog_and_retains_only_recent_events(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, start_cart_matching)
    offsets = range(0, 40_000, 250)
    matches_df = harness.land(
        *(
            at(offset, kind="cart_add" if offset % 500 else "page_open")
            for offset in offsets
        )
    )
    assert_rows(matches_df, [(250,)] * 72, "wait_sec")
    assert not any(
        progress.stateOperators for progress in harness.job.queries[0].recentProgress
    )
    assert harness.carried_seconds() == [
        offset for offset in offsets if offset >= offsets[-1] - 3900
    ]
    assert harness.repeat_last_batch().count() == 72
    assert_rows(harness.close(), [(250,)] * 80, "wait_sec")
    assert harness.carried_seconds() == []


def test_events_are_buffered_across_batches_until_session_closes(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, start_sessionized_events)
    bot_events = [at(offset, user="robot") for offset in range(0, 12_001, 300)]
    assert_rows(
        harness.land(at(0), at(40), *bot_events[:20]), [("ann",)] * 2, "user_id"
    )
    assert harness.land(at(5700, user=None)).count() == 2
    with stopping_before(JobFolder, "store", call_number=3):
        harness.land(at(6000), *bot_events[20:])
    assert harness.catch_up().count() == 3
    assert harness.repeat_last_batch().count() == 3

    all_events_df = usable_events(frame(spark, [at(0), at(40), at(6000), *bot_events]))
    assert collect_sorted_rows(harness.close()) == collect_sorted_rows(
        sessionized_events(all_events_df)
    )


def test_buffers_only_unemitted_events_and_spills_long_sessions_to_reused_dirs(
    spark, tmp_path
):
    def read_user_ids(subdir):
        tables = (
            pq.read_table(path, columns=["user_id"])
            for path in list_data_files(tmp_path / "job" / subdir)
        )
        return sorted(user for table in tables for user in table["user_id"].to_pylist())

    harness = StreamingJobHarness(
        spark, tmp_path, functools.partial(start_sessionized_events, carried_events=5)
    )
    bot_events = [at(offset, user="robot") for offset in range(0, 9000, 300)]
    batches = [
        [at(0), *bot_events[:20], at(5700, user="bo")],
        bot_events[20:],
        [at(20_000, user="cy")],
        [at(20_000 + offset, user="crawler") for offset in range(6)],
    ]
    harness.land(*batches[0])
    assert (
        read_user_ids("waiting") == ["bo"] and read_user_ids("parked") == ["robot"] * 20
    )
    first_spill_files = list_data_files(tmp_path / "job" / "parked" / "0")
    harness.land(*batches[1])
    assert (
        read_user_ids("parked") == ["robot"] * 30
        and list_data_files(tmp_path / "job" / "parked" / "0") == first_spill_files
    )

    assert (
        harness.land(*batches[2]).count() == harness.repeat_last_batch().count() == 32
    )
    harness.land(*batches[3])
    assert read_user_ids("parked/0") == ["crawler"] * 6 and set(
        read_user_ids("waiting")
    ) == {"cy"}
    assert collect_sorted_rows(harness.close()) == collect_sorted_rows(
        sessionized_events(usable_events(frame(spark, sum(batches, []))))
    )


def test_selects_events_without_shuffle_when_few_sessions_are_open(
    spark, tmp_path, monkeypatch
):
    shuffle_columns = {}
    original_store = JobFolder.store

    def spy_store(job_folder, df, name, *partition_by):
        shuffle_columns[name] = get_shuffle_columns(df)
        return original_store(job_folder, df, name, *partition_by)

    monkeypatch.setattr(JobFolder, "store", spy_store)
    harness = StreamingJobHarness(
        spark, tmp_path, functools.partial(start_sessionized_events, carried_events=2)
    )
    assert harness.land(at(0), at(9000), at(9001), at(9000, user="bo")).count() == 1
    assert shuffle_columns["waiting/slot-0"] == shuffle_columns["parked/0"] == []


def test_long_session_alert_fires_once_before_session_ends(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, start_long_session_alerts)
    assert harness.land(*(at(offset) for offset in range(300, 3001, 300))).count() == 0
    assert (
        harness.land(
            at(50, landed=3000), at(2100, landed=3000), *map(at, range(3300, 4801, 300))
        ).count()
        == 0
    )

    expected_alerts = [("ann", "tea", MONDAY_TS + 50, MONDAY_TS + 2100, 9)]
    assert_rows(harness.land(*map(at, range(5100, 6601, 300))), expected_alerts)
    assert_rows(harness.repeat_last_batch(), expected_alerts)
    assert_rows(harness.close(), expected_alerts)


def test_alerting_processes_backlog_and_retains_only_recent_events(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, start_long_session_alerts)
    alerts_df = harness.land(*map(at, range(0, 20_001, 200)), at(1800))
    assert_rows(alerts_df, [("ann", "tea", MONDAY_TS, MONDAY_TS + 1800, 11)])
    assert not any(
        progress.stateOperators for progress in harness.job.queries[0].recentProgress
    )
    assert harness.carried_seconds() == list(range(16_400, 20_001, 200))


def test_histogram_counts_distinct_users_by_final_duration(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, start_duration_histogram)
    assert_rows(harness.land(at(0), at(5000), at(5000, user="bo")), [("tea", 1, 0, 0)])
    assert_rows(harness.repeat_last_batch(), [("tea", 1, 0, 0)])
    harness.land(at(5100, user="bo"), at(5300, user="bo"))
    assert_rows(harness.close(), [("tea", 1, 0, 1)])
    state_operators = harness.job.queries[0].lastProgress.stateOperators
    assert state_operators and all(
        "rocksdbSstFileSize" in operator.customMetrics for operator in state_operators
    )


def test_ranking_includes_arbitrarily_late_events_and_recovers_from_crash(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, start_top_products)
    first_batch = [
        at(0),
        at(100),
        at(700),
        at(0, product="cup"),
        at(200, product="cup"),
    ]
    assert_rows(
        harness.land(*first_batch), [("tea", "cup", 200, 1), ("tea", "pot", 100, 2)]
    )

    late_event = at(400, landed=30 * 86_400)
    with stopping_before(SnapshotTable, "commit"):
        harness.land(late_event)
    assert_rows(harness.catch_up(), [("tea", "pot", 700, 1), ("tea", "cup", 200, 2)])
    all_events_df = usable_events(
        frame(spark, [*first_batch, late_event]), PRODUCT_KEYS
    )
    assert collect_sorted_rows(harness.repeat_last_batch()) == collect_sorted_rows(
        top_products(sessionize(all_events_df, PRODUCT_KEYS))
    )


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job_folder = JobFolder(spark, str(tmp_path / "job"))
    (landing_dir / "day 2").mkdir(parents=True)
    # Synthetic input; two lines are intentionally invalid.
    (landing_dir / "a.tsv").write_text(
        "tea\tpot\tann\t2025-03-10 00:00:00\tx\n" * 2 + "\n"
    )
    assert start_file_ingest(str(landing_dir), job_folder).finish().count() == 2

    (landing_dir / "day 2" / "b.csv").write_text(
        'tea,"a,b",bo,1970-01-01 00:00:07,x\ntea,pot,bo,never,x\n'
    )
    events_df = start_file_ingest(
        str(landing_dir), job_folder, files_per_batch=1
    ).finish()
    assert_rows(
        events_df,
        [("pot", MONDAY_TS), ("pot", MONDAY_TS), ("a,b", 7)],
        "product",
        "event_ts",
    )
    date_partitions = {
        path.parent.name
        for path in list_data_files(f"{job_folder.path}/events/status=accepted")
    }
    assert date_partitions == {"event_date=1970-01-01", "event_date=2025-03-10"}
    rejected_rows = [
        ("a.tsv", "", "blank_line"),
        ("day 2/b.csv", "tea,pot,bo,never,x", "bad_time"),
    ]
    assert_rows(quarantined_lines(job_folder), rejected_rows)


def test_ingest_reads_lines_once_and_handles_all_invalid_first_batch(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job_folder = JobFolder(spark, str(tmp_path / "job"))
    landing_dir.mkdir()
    assert collect_sorted_rows(quarantined_lines(job_folder)) == []
    (landing_dir / "a.tsv").write_text("\n" * 3)
    job = start_file_ingest(str(landing_dir), job_folder)
    events_df = job.finish()
    assert collect_sorted_rows(events_df) == [] and events_df.dtypes[-1] == (
        "event_date",
        "date",
    )
    assert (
        sum(
            progress.numInputRows
            for query in job.queries
            for progress in query.recentProgress
        )
        == 3
    )
    assert quarantined_lines(job_folder).count() == 3


def test_ingests_new_file_with_old_modification_time(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job_folder = JobFolder(spark, str(tmp_path / "job"))
    landing_dir.mkdir()
    (landing_dir / "new.tsv").write_text("tea\tpot\tann\t2025-03-10 00:00:00\tx\n")
    start_file_ingest(str(landing_dir), job_folder).finish()
    (landing_dir / "old.tsv").write_text("tea\tpot\tbo\t2025-03-10 00:00:00\tx\n")
    os.utime(landing_dir / "old.tsv", (86_400, 86_400))
    assert_rows(
        start_file_ingest(str(landing_dir), job_folder).finish(),
        [("ann",), ("bo",)],
        "user_id",
    )
