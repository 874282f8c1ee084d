"""Event table retention: expire old events by whole session and compact small files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dwellmark.columns import (
    CATEGORY_KEYS,
    SESSION_END_COL,
    EVENT_COLUMNS,
    GAP_SECONDS,
    SESSION_START_COL,
    EVENT_TS_COL,
)
from dwellmark.functions.times import DAY, FIRST_SECOND, to_utc_date
from dwellmark.operators.sessions import attach_sessions, sessionize
from dwellmark.operators.validation import usable_events, with_event_ts
from dwellmark.plans.stores import days_near, spanning
from dwellmark.sources.committed import PartitionedTable
from dwellmark.sources.scratch import materialized
from dwellmark.sources.tables import EVENT_SCHEMA

SMALL_SIZE_THRESHOLD_BYTES = 64 << 20


class EventArchive:
    """A table of all valid events, including duplicates, partitioned by ``event_date``.

    Each change is a single commit and files are deleted only afterwards, so an interrupted job always
    leaves a complete table.
    """

    def __init__(self, spark: SparkSession, path: str, gap: int = GAP_SECONDS):
        self._gap = gap
        self.table = PartitionedTable(
            spark, path, f"{EVENT_SCHEMA}, event_date date", "event_date"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(self, load_id: str, deliveries: DataFrame) -> None:
        """Append a load unless it was already applied. Existing files are not rewritten."""
        if not self.table.has_load(load_id):
            self.table.append(
                load_id,
                usable_events(deliveries).select(
                    *EVENT_COLUMNS, to_utc_date(EVENT_TS_COL).alias("event_date")
                ),
            )

    def retain(
        self, cutoff: int, small_file_bytes: int = SMALL_SIZE_THRESHOLD_BYTES
    ) -> list[str]:
        """Expire old events, compact each day's small files, and delete superseded files written by this instance.

        Returns the superseded directories from earlier runs. They are never removed here, but are safe to delete.
        """
        self.expire(cutoff)
        self.table.merge_small_layers(small_file_bytes)
        self.table.free_superseded()
        return self.table.superseded_folders(kept_versions=1)

    def expire(self, cutoff: int) -> None:
        """Delete the events of all sessions that end before ``cutoff``, given in epoch seconds.

        Other sessions are retained in full, however early they began. Partitions later than ``cutoff + gap`` are
        not read, partitions with no expired events keep their files, and fully expired partitions are dropped.
        """
        scan_end_ts = cutoff + self._gap
        candidate_events = self._events(
            self.table.partitions(
                spanning(range(FIRST_SECOND // DAY, scan_end_ts // DAY + 1))
            )
        )
        with materialized(
            sessionize(
                candidate_events.filter(col(EVENT_TS_COL) <= scan_end_ts), gap=self._gap
            ),
            "early-sessions",
        ) as sessions:
            affected_partitions = self.table.partitions(
                spanning(days_near(sessions.filter(col(SESSION_END_COL) < cutoff), 0))
            )
            if not affected_partitions:
                return
            boundary_sessions = sessions.filter(
                (col(SESSION_START_COL) < cutoff) & (col(SESSION_END_COL) >= cutoff)
            )
            has_retained_events = spanning(
                sorted({*days_near(boundary_sessions, 0), cutoff // DAY})
            )
            events = self._events(
                list(filter(has_retained_events, affected_partitions))
            )
            boundary_events = attach_sessions(
                events.filter(col(EVENT_TS_COL) < cutoff),
                boundary_sessions,
                CATEGORY_KEYS,
                self._gap,
            )
            retained_events = events.filter(col(EVENT_TS_COL) >= cutoff).unionByName(
                boundary_events.select(*events.columns)
            )
            self.table.commit(
                f"expiry {cutoff}",
                retained_events.drop(EVENT_TS_COL),
                replacing=affected_partitions,
            )

    def _events(self, dates: list[str]) -> DataFrame:
        return with_event_ts(self.table.read(dates))
