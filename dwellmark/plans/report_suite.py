"""Publish the three category reports for one input as a consistent set."""

import functools
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from dwellmark.columns import CATEGORY_KEYS, PRODUCT_KEYS
from dwellmark.operators.sessions import sessionize
from dwellmark.operators.validation import usable_events
from dwellmark.reports.categories import (
    duration_histogram,
    median_duration,
    top_products,
)
from dwellmark.sources.committed import CommitLog
from dwellmark.sources.scratch import materialize

REPORT_NAMES = ("top_products", "duration_histogram", "median_duration")


class ReportSuite:
    """A directory of report sets, one per input. Readers see the latest complete set.

    Each report is written to its own subdirectory and then recorded in a commit log. The set is
    published only once all reports are complete, so rerunning an interrupted job resumes it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._published = CommitLog(spark, path)

    def publish(self, raw_events: DataFrame, input_id: str) -> list[str]:
        """Compute any missing reports for ``input_id``, publish the set, and return the names of those computed."""

        def build_sessions(keys):
            return sessionize(usable_events(raw_events, keys), keys)

        get_category_sessions = functools.cache(
            lambda: materialize(build_sessions(CATEGORY_KEYS), "sessions")
        )
        builders = {
            "top_products": lambda: top_products(build_sessions(PRODUCT_KEYS)),
            "duration_histogram": lambda: duration_histogram(get_category_sessions()),
            "median_duration": lambda: median_duration(get_category_sessions()),
        }

        set_path = self._set_folder(input_id)
        progress_log = CommitLog(self._spark, set_path)
        metadata = {"input_id": input_id}
        missing_reports = [
            name for name in REPORT_NAMES if not progress_log.has_load(name)
        ]
        for version, name in enumerate(
            missing_reports, start=progress_log.next_version()
        ):
            builders[name]().write.parquet(f"{set_path}/{name}", mode="overwrite")
            progress_log.append(version, name, metadata)

        if self._published.note() != metadata:
            self._published.append(self._published.next_version(), input_id, metadata)
        return missing_reports

    def read(self) -> dict[str, DataFrame]:
        """Return the reports in the latest published set, keyed by name."""
        metadata = self._published.note()
        if not metadata:
            raise FileNotFoundError(f"no report set has been published in {self._path}")
        return {
            name: self._spark.read.parquet(
                f"{self._set_folder(metadata['input_id'])}/{name}"
            )
            for name in REPORT_NAMES
        }

    def _set_folder(self, input_id: str) -> str:
        return f"{self._path}/set-{quote(input_id, safe='')}"


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Return an input ID that changes when a file under ``path`` is added, removed or rewritten.

    Only file metadata is read.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_count, digest = files.agg(
        count("*"), F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    ).first()
    return f"{file_count}-{digest or 0}"
