"""Helpers for building small inputs and comparing results."""

import datetime as dt
import io
import itertools
import math
import re
import uuid
from collections import defaultdict
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dwellmark.sources.tables import TABLE_SCHEMAS

EPOCH = dt.datetime(1970, 1, 1)

# Monday, 2025-03-10 00:00:00 UTC.
MONDAY_TS = 1_741_564_800

_TEXT, _LONG = pa.string(), pa.int64()
_SESSION_BOUND_FIELDS = {"session_start_ts": _LONG, "session_end_ts": _LONG}
SCHEMAS = {
    "shop_events": pa.schema(
        dict.fromkeys(
            ["category", "product", "user_id", "event_time", "event_type"], _TEXT
        )
        | {"landed_at": pa.timestamp("us")}
    ),
    "event_lines": pa.schema({"line_id": _LONG, "file_name": _TEXT, "line": _TEXT}),
    "stored_sessions": pa.schema(
        dict.fromkeys(["session_id", "user_id", "category", "product"], _TEXT)
        | _SESSION_BOUND_FIELDS
    ),
    "session_borders": pa.schema(
        dict.fromkeys(["session_id", "user_id", "category"], _TEXT)
        | _SESSION_BOUND_FIELDS
    ),
    "gap_settings": pa.schema({"category": _TEXT, "gap_seconds": pa.int32()}),
    "events": pa.schema(
        {"event_id": _LONG, "ts": pa.timestamp("us"), "user_id": _LONG}
    ),
}


def epoch_to_datetime(epoch_seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=epoch_seconds)


def iso_to_epoch(text: str) -> int:
    return (dt.datetime.fromisoformat(text) - EPOCH) // dt.timedelta(seconds=1)


def make_event(
    event_ts, user="ann", category="tea", product="pot", kind="page_open", landed=None
):
    """Build a raw event row. The arrival time defaults to one minute after the event time."""
    return (
        category,
        product,
        user,
        epoch_to_datetime(event_ts).isoformat(" "),
        kind,
        epoch_to_datetime(event_ts + 60 if landed is None else landed),
    )


def make_arrow_table(table_name: str, rows) -> pa.Table:
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark, rows, table_name="shop_events"):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def connect(data_dir: str):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return sort_rows(connect(data_dir).sql(sql).fetchall())


def sort_rows(rows) -> list[tuple]:
    """Sort rows by a null-safe key that ignores floating-point values."""
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def collect_sorted_rows(df, *columns) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(row.values() for row in table.to_pylist())


def assert_rows(df, expected, *columns):
    assert collect_sorted_rows(df, *columns) == sort_rows(expected)


def assert_matches_sql(df, data_dir: str, sql: str):
    """Assert that ``df`` matches the DuckDB query's column names, types and rows, ignoring row order."""
    connection = connect(data_dir)
    table = df.toArrow()
    connection.register("actual", table)
    connection.execute(f"CREATE TEMP TABLE expected AS {sql}")
    actual_schema, expected_schema = (
        [column[:2] for column in connection.sql(f"DESCRIBE {name}").fetchall()]
        for name in ("actual", "expected")
    )
    assert actual_schema == expected_schema

    actual, expected = (
        sort_rows(connection.sql(f"FROM {name}").fetchall())
        for name in ("actual", "expected")
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _values_match(left, right) -> bool:
    both_float = isinstance(left, float) and isinstance(right, float)
    return (
        math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        if both_float
        else left == right
    )


def reference_sessions(events, gap_seconds=300, max_length=math.inf) -> list[tuple]:
    """Sessionize valid events in plain Python, returning (user, category, start, end, event count) tuples."""
    timestamps_by_key = defaultdict(list)
    for category, _, user, event_time, *_ in events:
        timestamps_by_key[user, category].append(iso_to_epoch(event_time))
    sessions = []
    for key, timestamps in timestamps_by_key.items():
        windows = []
        for event_ts in sorted(timestamps):
            if (
                not windows
                or event_ts - windows[-1][-1] > gap_seconds
                or event_ts - windows[-1][0] > max_length
            ):
                windows.append([])
            windows[-1].append(event_ts)
        sessions += [(*key, window[0], window[-1], len(window)) for window in windows]
    return sessions


def list_data_files(directory) -> list[Path]:
    return sorted(Path(directory).rglob("part-*"))


def write_raw_files(data_dir: str, output_dir: Path) -> str:
    """Export the ``event_lines`` table as one text file per ``file_name``."""
    for name, lines in fetch_sql_rows(
        data_dir,
        "SELECT file_name, list(line ORDER BY line_id) FROM event_lines GROUP BY 1",
    ):
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text("".join(f"{line}\n" for line in lines))
    return str(output_dir)


@contextmanager
def configured(spark, settings: dict):
    """Temporarily set Spark config keys. Use only for unset keys, as previous values are not restored."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def get_final_plan(df) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the input column names of each shuffle exchange in the query plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", stdout.getvalue(), re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def count_shuffled_rows(spark, action) -> int:
    """Run ``action`` and return the number of shuffle records written by its Spark jobs."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def make_distinct_user_events(count: int, start_ts: int = MONDAY_TS) -> list[tuple]:
    """Build events 37 seconds apart, each for a different user."""
    return [make_event(start_ts + 37 * i, f"user {i}") for i in range(count)]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before(owner, method: str, call_number: int = 1):
    """Inject a failure before the ``call_number``-th call to ``method`` and assert that the block raises."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call_number:
            raise SimulatedJobFailure("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, fail_on_nth_call)
        yield
