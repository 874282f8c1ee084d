import datetime as dt
import itertools
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from dwellmark.columns import EVENT_COLUMNS
from dwellmark.plans.intake import build_session_table
from dwellmark.queries.common import FIELDS_SQL
from dwellmark.queries.quality import LINES_SQL
from dwellmark.reports.deliveries import audit_lines
from dwellmark.sources import folders
from dwellmark.sources.committed import (
    RETAINED_VERSIONS,
    CommitLog,
    PartitionedTable,
    SnapshotTable,
)
from dwellmark.sources.event_files import read_events, read_lines, scan_lines
from dwellmark.sources.report_files import (
    has_multiline_values,
    read_report,
    write_report,
)
from dwellmark.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialized,
    scratch_folder,
)
from dwellmark.streaming.events import start_file_ingest
from dwellmark.streaming.sinks import JobFolder
from tests.support import (
    assert_matches_sql,
    assert_rows,
    configured,
    list_data_files,
    collect_sorted_rows,
    stopping_before,
    write_raw_files,
)

# Synthetic, intentionally malformed lines.
LINES = [
    "tea|pot|ann|t|open",
    "",
    "   ",
    'tea|"a|b \\"c\\""| ann |""|27" long',
    "# notice",
    'tea|"never closed|ann',
    "tea||ann|t|open|extra",
]


@pytest.mark.parametrize("delimiter", ["\t", ",", ";"])
def test_malformed_lines_are_parsed_permissively_without_affecting_other_rows(
    spark, tmp_path, delimiter
):
    path = tmp_path / "events.txt"
    path.write_text("\n".join(LINES).replace("|", delimiter))
    rows = collect_sorted_rows(read_events(spark, str(path), delimiter))
    assert len(rows) == 5
    assert set(rows) > {
        ("tea", "pot", "ann", "t", "open"),
        ("tea", f'a{delimiter}b "c"', " ann ", None, '27" long'),
        ("# notice", None, None, None, None),
        ("tea", None, "ann", "t", "open"),
    }
    assert_rows(
        scan_lines(read_lines(spark, str(path)), delimiter),
        [("events.txt", *row) for row in rows],
    )


@pytest.mark.parametrize(
    "read",
    [read_events, lambda spark, path: scan_lines(read_lines(spark, path))],
    ids=["events", "lines"],
)
def test_very_wide_line_is_truncated_to_first_five_fields(spark, tmp_path, read):
    # Simulate many records concatenated because of missing line terminators.
    wide_lines = (
        f"tea\t{product}\tann\tt\topen\t" * 250_000 for product in ("pot", '"mug"')
    )
    (tmp_path / "a.tsv").write_text("\n".join([*wide_lines, "tea\tcup\tbo\tt\topen"]))
    assert_rows(
        read(spark, str(tmp_path)),
        [(name, "open") for name in ("pot", "mug", "cup")],
        "product",
        "event_type",
    )


def test_uffff_does_not_truncate_fields_or_corrupt_later_lines(spark, tmp_path):
    # Inject U+FFFF, which some parsers treat as EOF, into each field in turn.
    clean_row, rows, lines = (
        ("garden tools", "rake", "ann", "2025-03-10 00:00:00", "open"),
        [],
        [],
    )
    for field_index, quote in itertools.product(range(5), ("", '"')):
        rows += [
            (*clean_row[:field_index], "p\uffffot", *clean_row[field_index + 1 :]),
            clean_row,
        ]
        lines += [
            "\t".join(f"{quote}{value}{quote}" for value in rows[-2]),
            "\t".join(clean_row),
        ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.tsv").write_text("\n".join(lines))
    path = str(tmp_path / "in")
    valid_rows = [row for row in rows if row[3] == clean_row[3]]

    assert_rows(read_events(spark, path), rows)
    assert_rows(scan_lines(read_lines(spark, path)), rows, *EVENT_COLUMNS)
    assert_rows(
        audit_lines(read_lines(spark, path)),
        [(len(valid_rows), 0)],
        "accepted_lines",
        "short_lines",
    )
    assert_rows(
        start_file_ingest(path, JobFolder(spark, str(tmp_path / "job"))).finish(),
        valid_rows,
        *EVENT_COLUMNS,
    )
    sessions = build_session_table(
        spark, path, str(tmp_path / "table"), str(tmp_path / "aside")
    ).accepted
    expected = [
        ("ann", "garden tools", 14),
        ("ann", "p\uffffot", 2),
        ("p\uffffot", "garden tools", 2),
    ]
    assert_rows(sessions, expected, "user_id", "category", "event_count")


def test_quotes_in_unquoted_values_do_not_start_multiline_field(spark, tmp_path):
    (tmp_path / "a.tsv").write_bytes(
        b'tea\t27" pot\tann\r\ntea\t"two\r\nlines"\tbo\r\n\r\ntea\t5"\t"c\ny"\r\n'
    )
    expected = [('27" pot', "ann"), ("two\r\nlines", "bo"), ('5"', "c\ny")]
    assert_rows(
        read_events(spark, str(tmp_path), multiline=True),
        expected,
        "product",
        "user_id",
    )


def test_mixed_format_folder_is_read_with_relative_file_names(
    spark, awkward_dir, tmp_path
):
    folder = write_raw_files(awkward_dir, tmp_path / "in box")
    sql = f"WITH {LINES_SQL} SELECT file_name, {FIELDS_SQL} FROM parsed WHERE NOT is_blank"
    assert_matches_sql(scan_lines(read_lines(spark, folder)), awkward_dir, sql)


def test_part_files_use_parent_folder_as_file_name(spark, tmp_path):
    (tmp_path / "big.csv").mkdir()
    for part in ("part-0", "part-1"):
        (tmp_path / "big.csv" / part).write_text("tea,pot\n")
    assert_rows(
        scan_lines(read_lines(spark, str(tmp_path))),
        [("big.csv", "pot")] * 2,
        "file_name",
        "product",
    )


@pytest.mark.parametrize("trim", [True, False])
@pytest.mark.parametrize(
    "alphabet", ['a "\\\t#é', 'a "\\\t\n\r'], ids=["single lines", "line breaks"]
)
def test_report_round_trips_all_short_strings(spark, tmp_path, alphabet, trim):
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(5)
            for chars in itertools.product(alphabet, repeat=length)
        ),
    ]
    schema = "first string, second string"
    write_report(
        spark.createDataFrame([(text, text) for text in texts], schema),
        str(tmp_path),
        trim=trim,
    )
    expected = [((text or "").strip() if trim else text) or None for text in texts]
    assert_rows(
        read_report(spark, str(tmp_path), schema), [(text, text) for text in expected]
    )
    assert has_multiline_values(spark, str(tmp_path)) == ("\n" in alphabet)


@pytest.mark.parametrize(
    "broken",
    ["one\nbreak", '"\n0\tlooks whole\n' * 300],
    ids=["short", "over many stretches"],
)
def test_report_with_multiline_values_is_read_in_parallel(spark, tmp_path, broken):
    rows = [
        (number, broken if number % 700 == 350 else f'row "{number}"')
        for number in range(1500)
    ]
    report = spark.createDataFrame(rows, "number int, note string")
    write_report(report, str(tmp_path), trim=False)
    conf = {
        "spark.sql.files.maxPartitionBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, conf):
        actual = collect_sorted_rows(
            read_report(spark, str(tmp_path), report.schema).withColumn(
                "task", spark_partition_id()
            )
        )
    assert (
        sorted(row[:2] for row in actual) == rows
        and len({row[2] for row in actual}) > 4
    )


def test_report_round_trips_typed_values(spark, tmp_path):
    timestamp = dt.datetime(2025, 11, 2, 6, 30, 0, 123456, dt.UTC)
    schema = "`a.b` double, flag boolean, day date, moment timestamp, nothing bigint"
    report = spark.createDataFrame(
        [(-1.5e-7, True, timestamp.date(), timestamp, None)], schema
    )
    write_report(report, str(tmp_path))
    assert collect_sorted_rows(
        read_report(spark, str(tmp_path), schema)
    ) == collect_sorted_rows(report)


def test_report_round_trips_non_printable_characters(spark, tmp_path):
    chars = "\x00\x1a\x7f\x85\xa0\u2028\ufeff\uffff"
    texts = [
        text
        for char in chars
        for text in (f"a{char}b", f"{char}a", f"a{char}", char, f'"{char}"')
    ]
    rows = [(text, text) for text in texts]
    schema = "first string, second string"
    write_report(
        spark.createDataFrame(rows, schema).coalesce(1),
        str(tmp_path),
        single_file=False,
        trim=False,
    )
    assert_rows(read_report(spark, str(tmp_path), schema), rows)


def test_report_overwrites_previous_output_with_single_text_file(spark, tmp_path):
    write_report(spark.range(100).repartition(4), str(tmp_path), single_file=False)
    assert len(list_data_files(tmp_path)) == 4
    write_report(
        spark.createDataFrame([("a\tb", None, 3)], "x string, y string, z int"),
        str(tmp_path),
    )
    assert [path.read_text() for path in list_data_files(tmp_path)] == ['"a\tb"\t\t3\n']


def test_single_file_is_written_without_repartition_or_coalesce(
    spark, tmp_path, monkeypatch
):
    df = spark.range(5000, numPartitions=4)
    for method_name in ("repartition", "coalesce"):
        monkeypatch.setattr(
            type(df), method_name, lambda *_: pytest.fail("the lines were gathered")
        )
    write_report(df, str(tmp_path))
    assert read_report(spark, str(tmp_path), "id bigint").count() == 5000
    assert [path.read_text() for path in list_data_files(tmp_path)] == [
        "".join(f"{n}\n" for n in range(5000))
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    materialized_df = materialize(spark.range(3), "numbers")
    assert_rows(materialized_df, [(0,), (1,), (2,)])
    assert all(
        folders.contains(spark, checkpoint_dir, path)
        for path in materialized_df.inputFiles()
    )


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark.range(3), "numbers") as materialized_df:
        files = materialized_df.inputFiles()
        assert materialized_df.count() == 3
    assert files and not any(folders.exists(spark, path) for path in files)


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer("numbers")
    first_df = checkpointer.store(spark.range(3))
    files = first_df.inputFiles()
    assert checkpointer.store(first_df.filter("id > 0")).count() == 2
    assert files and not any(folders.exists(spark, path) for path in files)


def test_run_deletes_own_expired_versions_and_lists_those_of_other_runs(
    spark, tmp_path
):
    def open_table():
        return PartitionedTable(
            spark, str(tmp_path / "parts"), "id bigint, part int", "part"
        )

    df = spark.range(1, numPartitions=1).selectExpr("id", "0 AS part")
    open_table().commit("earlier run", df, replacing=[])
    table = open_table()
    snapshot = SnapshotTable(spark, str(tmp_path / "whole"), "id bigint")
    for load_id in range(RETAINED_VERSIONS + 2):
        table.commit(str(load_id), df, replacing=["0"])
        snapshot.commit(str(load_id), df)
    assert len(list((tmp_path / "whole" / "data").iterdir())) == RETAINED_VERSIONS
    assert len(list((tmp_path / "parts" / "data").iterdir())) == RETAINED_VERSIONS + 1
    assert (
        len(table.superseded_folders())
        == table.read().count()
        == snapshot.read().count()
        == 1
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(fake_spark, "anything")


def test_commit_log_rejects_stale_writer(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    log.append(0, "week 1/2: a-b", {"n": 1})
    with pytest.raises(RuntimeError, match="another writer"):
        log.append(0, "other", {"n": 2})
    assert (log.next_version(), log.note()) == (1, {"n": 1})
    assert log.version_of("week 1/2: a-b") == 0 and not log.has_load("other")


def test_commit_log_finds_next_version_at_any_length(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for version in range(18):
        assert log.next_version() == version
        log.append(version, f"load {version}", {})
    assert [log.version_of(f"load {version}") for version in (0, 9, 17, 18)] == [
        0,
        9,
        17,
        None,
    ]


def test_failed_load_stays_uncommitted_when_its_version_is_reused(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    with stopping_before(folders, "publish_note"):
        log.append(0, "stopped", {})
    log.append(0, "other", {})
    assert not log.has_load("stopped")
    log.append(1, "stopped", {})
    assert log.version_of("stopped") == 1


def test_commit_rejects_undeclared_partition_overwrite(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "id bigint, part int", "part")
    table.commit("first", spark.range(2).selectExpr("id", "0 AS part"), replacing=[])
    with pytest.raises(ValueError, match="does not replace"):
        table.commit(
            "second", spark.range(5, 6).selectExpr("id", "0 AS part"), replacing=[]
        )
    assert_rows(table.read(), [(0, 0), (1, 0)])
