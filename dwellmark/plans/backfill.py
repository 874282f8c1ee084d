"""Backfill and rebuild the daily session report over date ranges."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dwellmark.columns import (
    CATEGORY_KEYS,
    SESSION_END_COL,
    GAP_SECONDS,
    SESSION_START_COL,
    EVENT_TS_COL,
)
from dwellmark.functions.times import (
    DAY,
    FIRST_SECOND,
    LAST_SECOND,
    to_utc_date,
    format_epoch_seconds,
    date_to_epoch_seconds,
)
from dwellmark.operators.sessions import sessionize
from dwellmark.operators.validation import usable_events
from dwellmark.reports.trends import daily_summary
from dwellmark.sources.committed import PartitionedTable
from dwellmark.sources.scratch import IterationCheckpointer

# Start and end dates, both inclusive.
DateRange = tuple[dt.date, dt.date]

_SCHEMA = (
    "report_date date, category string, session_count bigint, user_count bigint, "
    "single_event_sessions bigint, total_duration_sec bigint, duration_median bigint"
)
_LOOKAHEAD_GROWTH_FACTOR = 8


class DailyReport:
    """The daily report table, partitioned by ``report_date``. Each session is attributed entirely to its start date."""

    def __init__(self, spark: SparkSession, path: str, gap: int = GAP_SECONDS):
        self._gap = gap
        self.table = PartitionedTable(spark, path, _SCHEMA, "report_date")

    def read(self) -> DataFrame:
        return self.table.read()

    def backfill(
        self, raw_events: DataFrame, date_ranges: Iterable[DateRange], run_id: str
    ) -> list[DateRange]:
        """Overwrite the partitions of each date range, one range at a time; return the ranges that were computed.

        Ranges already committed under ``run_id`` are skipped. Use the same id to resume an
        interrupted run, and a new one to rebuild.
        """
        computed_ranges = []
        for start_date, end_date in date_ranges:
            if end_date < start_date:
                raise ValueError(
                    f"the range from {start_date} to {end_date} ends before it starts"
                )
            load_id = f"{run_id}_{start_date}_{end_date}"
            if not self.table.has_load(load_id):
                stale_partitions = [
                    date
                    for date in self.table.partitions()
                    if str(start_date) <= date <= str(end_date)
                ]
                sessions = sessions_starting_in(
                    raw_events, (start_date, end_date), self._gap
                )
                self.table.commit(
                    load_id, daily_summary(sessions), replacing=stale_partitions
                )
                computed_ranges.append((start_date, end_date))
        return computed_ranges


def sessions_starting_in(
    raw_events: DataFrame, date_range: DateRange, gap: int = GAP_SECONDS
) -> DataFrame:
    """Return the complete sessions that start in ``date_range``, reading surrounding events only as needed.

    A lookback of one gap identifies sessions already in progress. How far sessions run past the end of
    the range is not known in advance, so the lookahead grows until none of them can still be open.
    """
    start_ts = date_to_epoch_seconds(date_range[0])
    end_ts = date_to_epoch_seconds(date_range[1]) + DAY - 1
    lookahead = DAY
    checkpointer = IterationCheckpointer("range-sessions")
    while True:
        scan_end_ts = min(end_ts + lookahead, LAST_SECOND)
        # Valid time strings sort chronologically, so this filter is pushed down to the scan and skips files.
        scan_bounds = (
            format_epoch_seconds(lit(ts))
            for ts in (max(start_ts - gap, FIRST_SECOND), scan_end_ts)
        )
        events = usable_events(
            raw_events.filter(col("event_time").between(*scan_bounds))
        )
        sessions = sessionize(events, CATEGORY_KEYS, gap).filter(
            col(SESSION_START_COL).between(start_ts, end_ts)
        )
        sessions = checkpointer.store(sessions)
        if (
            scan_end_ts == LAST_SECOND
            or sessions.filter(col(SESSION_END_COL) > scan_end_ts - gap).count() == 0
        ):
            return sessions
        lookahead *= _LOOKAHEAD_GROWTH_FACTOR


def split_range(date_range: DateRange, days: int) -> list[DateRange]:
    """Split a date range into contiguous ranges of ``days`` days each; the last may be shorter."""
    start_ordinal, end_ordinal = (date.toordinal() for date in date_range)
    if days < 1 or end_ordinal < start_ordinal:
        raise ValueError(
            f"cannot divide the dates from {date_range[0]} to {date_range[1]} into ranges of {days}"
        )
    return [
        (
            dt.date.fromordinal(chunk_start),
            dt.date.fromordinal(min(chunk_start + days - 1, end_ordinal)),
        )
        for chunk_start in range(start_ordinal, end_ordinal + 1, days)
    ]


def plan_ranges(raw_events: DataFrame, num_ranges: int) -> list[DateRange]:
    """Split all possible dates into up to ``num_ranges`` contiguous ranges with similar numbers of active dates."""
    active_dates = (
        usable_events(raw_events).select(to_utc_date(EVENT_TS_COL)).distinct()
    )
    sorted_dates = sorted(date for (date,) in active_dates.collect())
    end_dates = (
        {
            sorted_dates[len(sorted_dates) * i // num_ranges]
            for i in range(1, num_ranges)
        }
        if sorted_dates
        else set()
    )
    end_dates = sorted(end_dates | {dt.date.max})
    return list(
        zip(
            [
                dt.date.min,
                *(end_date + dt.timedelta(days=1) for end_date in end_dates[:-1]),
            ],
            end_dates,
        )
    )
