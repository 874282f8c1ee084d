import gzip
import subprocess
import sys
from pathlib import Path

import pytest

import dwellmark
from dwellmark.plans.report_job import main, run_report
from tests.support import list_data_files

# Synthetic events; the last three lines are intentionally invalid.
EVENTS = """\
tea|pot|ann|2025-03-10 09:00:00|page_open
tea|pot|ann|2025-03-10 09:05:00|cart_add
tea| cup |ann|2025-03-10 09:10:01|
tea||bo|2025-03-10 09:00:00|page_open
tea|lid|bo|2025-03-10 09:01:00|page_open
maps|atlas|bo|2025-03-10 09:00:30|page_open
tea|pot||2025-03-10 09:00:00|page_open
tea|pot|ann|yesterday|page_open
tea
"""

SESSIONIZED = [
    "maps|atlas|bo|2025-03-10 09:00:30|page_open|#bo#maps#1741597230|2025-03-10 09:00:30|2025-03-10 09:00:30",
    "tea| cup |ann|2025-03-10 09:10:01||#ann#tea#1741597801|2025-03-10 09:10:01|2025-03-10 09:10:01",
    "tea|lid|bo|2025-03-10 09:01:00|page_open|#bo#tea#1741597200|2025-03-10 09:00:00|2025-03-10 09:01:00",
    "tea|pot|ann|2025-03-10 09:00:00|page_open|#ann#tea#1741597200|2025-03-10 09:00:00|2025-03-10 09:05:00",
    "tea|pot|ann|2025-03-10 09:05:00|cart_add|#ann#tea#1741597200|2025-03-10 09:00:00|2025-03-10 09:05:00",
    "tea||bo|2025-03-10 09:00:00|page_open|#bo#tea#1741597200|2025-03-10 09:00:00|2025-03-10 09:01:00",
]


@pytest.fixture
def source(tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for index, line in enumerate(EVENTS.replace("|", "\t").splitlines()):
        (input_dir / f"{index}.tsv").write_text(line)
    return str(input_dir)


@pytest.fixture
def target(tmp_path):
    output_dir = tmp_path / "out"
    output_dir.mkdir()
    (output_dir / "part-old").write_text("earlier report\n")
    return str(output_dir)


def read_output_lines(output_dir) -> list[str]:
    return sorted(
        line.replace("\t", "|")
        for path in list_data_files(output_dir)
        for line in path.read_text().splitlines()
    )


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (
            "Top10ProductByCategory",
            ["maps|atlas|0|1", "tea| cup |0|2", "tea|lid|0|2", "tea|pot|300|1"],
        ),
        ("DurationHistogramByCategory", ["maps|1|0|0", "tea|1|1|1"]),
        ("MedianSessionDurationByCategory", ["maps|0", "tea|60"]),
    ],
)
def test_category_reports_overwrite_output_with_single_file(
    spark, source, target, mode, expected
):
    main([mode, source, target])
    assert read_output_lines(target) == expected
    assert len(list_data_files(target)) == 1


@pytest.mark.parametrize("options", [[], ["--single-file"]])
def test_sessionized_events_preserve_field_whitespace(spark, source, target, options):
    main(["SessionizedEvents", source, target, *options])
    assert read_output_lines(target) == SESSIONIZED
    assert not options or len(list_data_files(target)) == 1


@pytest.mark.parametrize("options", [[], ["--single-file"]])
def test_gzip_output_matches_uncompressed_output(spark, source, target, options):
    main(["SessionizedEvents", source, target, "--gzip", *options])
    text = b"".join(
        gzip.decompress(path.read_bytes()) for path in list_data_files(target)
    ).decode()
    assert sorted(text.replace("\t", "|").splitlines()) == SESSIONIZED
    assert spark.read.text(target).count() == len(SESSIONIZED)
    assert not options or len(list_data_files(target)) == 1


def test_aggregation_mode_differs_only_in_session_ids(spark, source, target):
    main(["SessionizedEventsViaSparkAgg", source, target])
    actual, expected = (
        [line.split("|") for line in lines]
        for lines in (read_output_lines(target), SESSIONIZED)
    )
    id_pairs = {
        (actual_row.pop(5), expected_row.pop(5))
        for actual_row, expected_row in zip(actual, expected, strict=True)
    }
    assert actual == expected
    assert len(id_pairs) == len(dict(id_pairs)) == 4


def test_applies_gap_delimiter_and_multiline_options(spark, tmp_path, target):
    source = tmp_path / "events.txt"
    source.write_text(
        'tea;"two\nlines";ann;2025-03-10 09:00:00;x\ntea;pot;ann;2025-03-10 09:10:00;x\n'
    )
    main(
        [
            "MedianSessionDurationByCategory",
            str(source),
            target,
            "--gap",
            "600",
            "--delimiter",
            ";",
            "--multiline",
        ]
    )
    assert read_output_lines(target) == ["tea|600"]


def test_unknown_mode_preserves_existing_output(source, target):
    with pytest.raises(ValueError, match="Wrong mode"):
        main(["sessionizedevents", source, target])
    assert read_output_lines(target) == ["earlier report"]


def test_missing_input_preserves_existing_output(spark, source, target):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_report(spark, "SessionizedEvents", f"{source}/absent", target)
    assert read_output_lines(target) == ["earlier report"]


@pytest.mark.parametrize("relative", ["", "/..", "/report"])
def test_rejects_overlapping_input_and_output_paths(spark, source, relative):
    with pytest.raises(ValueError, match="inside one another"):
        run_report(spark, "SessionizedEvents", source, source + relative)


def test_missing_arguments_print_usage_and_exit_with_status_one():
    command = [sys.executable, "-m", "dwellmark", "SessionizedEvents", "input"]
    result = subprocess.run(
        command,
        cwd=Path(dwellmark.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=60,
    )
    assert result.returncode == 1
    assert (
        result.stdout.startswith("usage:") and "Top10ProductByCategory" in result.stdout
    )


def test_job_stops_only_the_spark_session_it_created(spark, source, target):
    arguments = ["DurationHistogramByCategory", source, target]
    script = (
        "import sys, pyspark.sql, dwellmark.plans.report_job as job;"
        "job.main(sys.argv[1:]); sys.exit(pyspark.sql.SparkSession.getActiveSession() is not None)"
    )
    subprocess.run(
        [sys.executable, "-c", script, *arguments],
        cwd=Path(dwellmark.__file__).parents[1],
        check=True,
    )
    main(arguments)
    assert spark.range(1).count() == 1
