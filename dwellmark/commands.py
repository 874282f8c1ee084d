"""CLI for the scheduled jobs: ``python -m dwellmark.commands COMMAND --help``.

Each command is a function whose parameters define its CLI arguments. Tables are Parquet files or
directories on any file system accessible to Spark. The five text reports have a separate, simpler
CLI in :mod:`dwellmark.plans.report_job`.
"""

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from dwellmark.columns import GAP_SECONDS
from dwellmark.functions.times import date_to_epoch_seconds
from dwellmark.plans.backfill import DailyReport, split_range
from dwellmark.plans.change_feed import write_change_feed
from dwellmark.plans.history import extend_session_history
from dwellmark.plans.intake import build_session_table, quarantine_events
from dwellmark.plans.report_job import get_spark_session, stopping_own_session
from dwellmark.plans.report_suite import ReportSuite, input_fingerprint
from dwellmark.plans.retention import EventArchive
from dwellmark.plans.retraction import DeliveryLedger
from dwellmark.plans.spelling import repair_spellings
from dwellmark.plans.stores import EventStore, RecordStore, SessionStore
from dwellmark.queries.catalogue import all_queries
from dwellmark.sources import folders
from dwellmark.sources.tables import DELIVERY_SCHEMA, RECORD_SCHEMA
from dwellmark.streaming import events, reports, sessions
from dwellmark.streaming.landing import close_landing, read_deliveries
from dwellmark.streaming.sinks import JobFolder

STREAMS = {
    "distinct-events": events.start_deduplication,
    "category-activity": events.start_category_activity,
    "open-to-cart": events.start_cart_matching,
    "sessions": sessions.start_sessions,
    "sessionized-events": sessions.start_sessionized_events,
    "long-session-alerts": sessions.start_long_session_alerts,
    "top-products": reports.start_top_products,
    "duration-histogram": reports.start_duration_histogram,
}

# argparse settings for each command parameter. Parameters with a default become optional flags.
_ARGUMENTS = {
    "deliveries": {
        "help": "table of delivered events: the five text fields and landed_at"
    },
    "records": {"help": "table of session records from collectors"},
    "files": {
        "help": "folder of headerless event files; commas in .csv files, tabs in all others"
    },
    "landing": {"help": "folder in which Parquet files of delivered events arrive"},
    "data_dir": {"help": "folder of the shop's tables"},
    "output": {"help": "folder for the job's results and its record of progress"},
    "quarantine": {"help": "folder for unusable lines"},
    "load_id": {"help": "name of this load; a load that was applied before is skipped"},
    "run_id": {"help": "repeat an id to resume that run, or take a new one to rebuild"},
    "first": {"help": "first date, as yyyy-mm-dd", "type": dt.date.fromisoformat},
    "last": {"help": "last date, included", "type": dt.date.fromisoformat},
    "since": {
        "help": "first load date to write again; earlier ones are kept",
        "type": dt.date.fromisoformat,
    },
    "cutoff": {
        "help": "sessions that ended before this date expire",
        "type": dt.date.fromisoformat,
    },
    "start": {
        "help": "first landing time to withdraw, in UTC",
        "type": dt.datetime.fromisoformat,
    },
    "until": {
        "help": "landing time at which the withdrawal ends, excluded",
        "type": dt.datetime.fromisoformat,
    },
    "days": {"help": "dates that are computed and committed together", "type": int},
    "gap": {"help": "longest pause inside a session, in seconds", "type": int},
    "every": {
        "help": "run until stopped, one batch per interval such as '5 minutes'; else catch up and end"
    },
    "files_per_batch": {"help": "most files in one batch", "type": int},
    "job": {"help": "the streaming job to run", "choices": STREAMS},
    "name": {
        "help": "a name that list-queries shows",
        "choices": all_queries(),
        "metavar": "name",
    },
}


def validate(deliveries: str, output: str) -> None:
    """Split events into accepted and rejected rows, recording the reason for each rejection."""
    quarantine_events(_read_input_table(deliveries, DELIVERY_SCHEMA, output), output)


def session_table(
    files: str, output: str, quarantine: str, gap: int = GAP_SECONDS
) -> None:
    """Build a session table partitioned by start date from raw event files, quarantining invalid lines."""
    build_session_table(get_spark_session(), files, output, quarantine, gap)


def merge_events(deliveries: str, output: str, load_id: str) -> None:
    """Merge a load into the event table, deduplicating redelivered events."""
    EventStore(get_spark_session(), output).apply(
        load_id, _read_input_table(deliveries, DELIVERY_SCHEMA, output)
    )


def upsert_sessions(deliveries: str, output: str, load_id: str) -> None:
    """Upsert a load into the session table; late events extend existing sessions at either end or merge them."""
    SessionStore(get_spark_session(), output).apply(
        load_id, _read_input_table(deliveries, DELIVERY_SCHEMA, output)
    )


def upsert_records(records: str, output: str, load_id: str) -> None:
    """Upsert session records, keeping the most complete version of each."""
    RecordStore(get_spark_session(), output).apply(
        load_id, _read_input_table(records, RECORD_SCHEMA, output)
    )


def archive_events(deliveries: str, output: str, load_id: str) -> None:
    """Append a load to the date-partitioned event archive."""
    EventArchive(get_spark_session(), output).apply(
        load_id, _read_input_table(deliveries, DELIVERY_SCHEMA, output)
    )


def expire_events(output: str, cutoff: dt.date) -> None:
    """Expire old sessions from the event archive, compact small files and print the directories safe to delete."""
    for folder in EventArchive(get_spark_session(), output).retain(
        date_to_epoch_seconds(cutoff)
    ):
        print(folder)


def load_ledger(deliveries: str, output: str, load_id: str) -> None:
    """Add a load to the event and session ledger, which supports retracting it later."""
    DeliveryLedger(get_spark_session(), output).apply(
        load_id, _read_input_table(deliveries, DELIVERY_SCHEMA, output)
    )


def withdraw(output: str, start: dt.datetime, until: dt.datetime) -> None:
    """Move bad deliveries from the ledger to quarantine and repair the affected sessions."""
    DeliveryLedger(get_spark_session(), output).withdraw(start, until)


def repair_names(deliveries: str, output: str) -> None:
    """Normalize each name to its most frequent spelling, then write the events and the replacement mapping."""
    repair_spellings(_read_input_table(deliveries, DELIVERY_SCHEMA, output), output)


def take_over(records: str, deliveries: str, output: str) -> None:
    """Apply new events to legacy product sessions whose source events are no longer available."""
    extend_session_history(
        _read_input_table(records, RECORD_SCHEMA, output),
        _read_input_table(deliveries, DELIVERY_SCHEMA, output),
        output,
    )


def change_feed(deliveries: str, output: str, since: dt.date | None = None) -> None:
    """Write a change feed of the sessions inserted, updated or deleted by each day's deliveries."""
    write_change_feed(
        _read_input_table(deliveries, DELIVERY_SCHEMA, output), output, since
    )


def backfill(
    deliveries: str,
    output: str,
    first: dt.date,
    last: dt.date,
    run_id: str,
    days: int = 7,
) -> None:
    """Backfill the daily session report for a date range without splitting sessions."""
    date_ranges = split_range((first, last), days)
    DailyReport(get_spark_session(), output).backfill(
        _read_input_table(deliveries, DELIVERY_SCHEMA, output), date_ranges, run_id
    )


def publish_reports(deliveries: str, output: str) -> None:
    """Publish the three category reports as one consistent set, resuming an interrupted run."""
    raw_events = _read_input_table(deliveries, DELIVERY_SCHEMA, output)
    ReportSuite(get_spark_session(), output).publish(
        raw_events, input_fingerprint(get_spark_session(), deliveries)
    )


def ingest(
    files: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Append valid lines from new event files to an event table with exactly-once semantics."""
    folders.require_disjoint_paths(get_spark_session(), files, output)
    events.start_file_ingest(
        files, JobFolder(get_spark_session(), output, every), files_per_batch
    ).finish()


def stream(
    job: str,
    landing: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming job on live events, resuming from its last checkpoint."""
    spark = get_spark_session()
    folders.require_disjoint_paths(spark, landing, output)
    STREAMS[job](
        read_deliveries(spark, landing, files_per_batch),
        JobFolder(spark, output, every),
    ).finish()


def end_stream(landing: str) -> None:
    """Permanently mark the end of the input stream so that streaming jobs finalize their open sessions."""
    close_landing(get_spark_session(), landing)


def query(name: str, data_dir: str, output: str) -> None:
    """Write the result of a predefined query to a new Parquet directory."""
    all_queries()[name](get_spark_session(), data_dir).write.parquet(output)


def list_queries() -> None:
    """List the predefined queries with their descriptions."""
    for name, query_func in all_queries().items():
        print(f"{name}: {_get_docstring_summary(query_func)}")


COMMANDS = (
    validate,
    session_table,
    merge_events,
    upsert_sessions,
    upsert_records,
    archive_events,
    expire_events,
    load_ledger,
    withdraw,
    repair_names,
    take_over,
    change_feed,
    backfill,
    publish_reports,
    ingest,
    stream,
    end_stream,
    query,
    list_queries,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the CLI arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="dwellmark-job", description="Batch and streaming jobs on click events."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for command in COMMANDS:
        summary = _get_docstring_summary(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if parameter.default is parameter.empty:
                subparser.add_argument(name, **_ARGUMENTS[name])
            else:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    **_ARGUMENTS[name],
                )
    options = vars(parser.parse_args(argv))
    with stopping_own_session():
        options.pop("command")(**options)


def _read_input_table(path: str, schema: str, output: str) -> DataFrame:
    """Read an input table after checking that its path does not overlap ``output``."""
    spark = get_spark_session()
    folders.require_disjoint_paths(spark, path, output)
    return spark.read.schema(schema).parquet(path)


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]


if __name__ == "__main__":
    main()
