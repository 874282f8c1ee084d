"""The report job: read event files, compute one report chosen by name, and write it as text."""

import argparse
import os
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple, NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dwellmark.columns import CATEGORY_KEYS, GAP_SECONDS, PRODUCT_KEYS
from dwellmark.operators.sessions import (
    sessionize,
    sessionized_events,
    sessionized_events_with_uuid,
)
from dwellmark.operators.validation import usable_events
from dwellmark.reports.categories import (
    duration_histogram,
    median_duration,
    top_products,
)
from dwellmark.sources import folders
from dwellmark.sources.delimited import TAB
from dwellmark.sources.event_files import read_events
from dwellmark.sources.report_files import write_report


class UnknownModeError(ValueError):
    """Raised when the mode does not match a report name. Matching is case-sensitive."""

    def __init__(self, mode: str):
        super().__init__("Wrong mode")
        self.add_note(f"got {mode!r}, expected one of: {', '.join(MODES)}")


class ReportMode(NamedTuple):
    """A report's session keys, its transformation of valid events, and whether it defaults to one output file."""

    keys: Sequence[str]
    compute: Callable[[DataFrame, Sequence[str], int], DataFrame]
    single_file: bool


def _make_session_report(
    report_fn: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, Sequence[str], int], DataFrame]:
    return lambda events, keys, gap: report_fn(sessionize(events, keys, gap))


MODES = {
    "SessionizedEvents": ReportMode(
        CATEGORY_KEYS, sessionized_events, single_file=False
    ),
    "SessionizedEventsViaSparkAgg": ReportMode(
        CATEGORY_KEYS, sessionized_events_with_uuid, single_file=False
    ),
    "MedianSessionDurationByCategory": ReportMode(
        CATEGORY_KEYS, _make_session_report(median_duration), single_file=True
    ),
    "DurationHistogramByCategory": ReportMode(
        CATEGORY_KEYS, _make_session_report(duration_histogram), single_file=True
    ),
    "Top10ProductByCategory": ReportMode(
        PRODUCT_KEYS, _make_session_report(top_products), single_file=True
    ),
}


def build_report(mode: str, raw_events: DataFrame, gap: int = GAP_SECONDS) -> DataFrame:
    """Compute the report named ``mode`` from raw events, excluding invalid events."""
    report_mode = _find_mode(mode)
    return report_mode.compute(
        usable_events(raw_events, report_mode.keys), report_mode.keys, gap
    )


def run_report(
    spark: SparkSession,
    mode: str,
    input_path: str,
    output_path: str,
    *,
    gap: int = GAP_SECONDS,
    delimiter: str = TAB,
    multiline: bool = False,
    single_file: bool | None = None,
    gzip: bool = False,
) -> StructType:
    """Write the report named ``mode`` to ``output_path``, overwriting existing output, and return its schema.

    Category reports are written as a single file and event-level reports as multiple files, unless
    ``single_file`` overrides this. Values are not trimmed, since keys that differ only in whitespace
    are distinct. ``gzip`` compresses the output; compressed input is supported regardless.
    """
    if single_file is None:
        single_file = _find_mode(mode).single_file
    folders.require_disjoint_paths(spark, input_path, output_path)
    report = build_report(
        mode, read_events(spark, input_path, delimiter, multiline), gap
    )
    write_report(report, output_path, single_file, trim=False, gzip=gzip)
    return report.schema


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job from the command line. Print the usage and exit with status 1 if arguments are missing."""
    options = vars(_build_parser().parse_args(argv))
    _find_mode(options["mode"])
    with stopping_own_session():
        run_report(get_spark_session(), **options)


@contextmanager
def stopping_own_session() -> Iterator[None]:
    """Stop the SparkSession on exit if it was started in this context. A caller's existing session stays running."""
    was_running = SparkSession.getActiveSession() is not None
    try:
        yield
    finally:
        if not was_running and (spark := SparkSession.getActiveSession()):
            spark.stop()


def get_spark_session() -> SparkSession:
    """Return the active SparkSession, or create one with the ``spark-submit`` configuration.

    Without ``spark-submit``, the job runs locally with the Spark UI disabled.
    """
    builder = SparkSession.builder.appName("dwellmark")
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        builder = builder.config("spark.ui.enabled", "false")
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _find_mode(mode: str) -> ReportMode:
    if mode not in MODES:
        raise UnknownModeError(mode)
    return MODES[mode]


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.print_help(sys.stdout)
        self.exit(1, f"{self.prog}: {message}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(
        prog="dwellmark", description="Sessionize event files and write one report."
    )
    parser.add_argument("mode", help=f"one of: {', '.join(MODES)}")
    parser.add_argument(
        "input_path", help="a file or folder of headerless delimited events"
    )
    parser.add_argument(
        "output_path", help="folder for the report; its earlier content is replaced"
    )
    parser.add_argument(
        "--gap",
        type=int,
        default=GAP_SECONDS,
        help="longest pause inside a session, in seconds",
    )
    parser.add_argument(
        "--delimiter",
        default=TAB,
        type=lambda text: text.replace(r"\t", TAB),
        help="field delimiter; tab by default",
    )
    parser.add_argument(
        "--multiline",
        action="store_true",
        help="quoted input fields may hold line breaks",
    )
    parser.add_argument(
        "--single-file",
        action=argparse.BooleanOptionalAction,
        help="write one file; the default for category reports but not for events",
    )
    parser.add_argument(
        "--gzip", action="store_true", help="compress the files of the report"
    )
    return parser
