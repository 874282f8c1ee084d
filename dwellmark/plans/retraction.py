"""Retract faulty deliveries after they have been loaded.

Sessions can be merged without their source events, but not split. Events and sessions are therefore both
stored, and are updated in the same commit as the quarantine table that receives the retracted events.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from dwellmark.columns import (
    CATEGORY_KEYS,
    SESSION_END_COL,
    EVENT_COLUMNS,
    GAP_SECONDS,
    SESSION_START_COL,
    EVENT_TS_COL,
)
from dwellmark.functions.times import to_utc_date, to_epoch_day
from dwellmark.operators.sessions import (
    FIRST,
    LAST,
    cell_width,
    event_cells,
    join_on_cells,
    sessionize,
    explode_sessions_to_cells,
    merge_cells_into_sessions,
)
from dwellmark.operators.validation import usable_events
from dwellmark.plans.stores import days_near, distinct_values, spanning, with_day_span
from dwellmark.sources.committed import TableGroup
from dwellmark.sources.scratch import materialized
from dwellmark.sources.tables import DELIVERY_SCHEMA

PREVIOUS_START = "previous_start_ts"

_EVENTS_TABLE_SPEC = (
    f"{DELIVERY_SCHEMA}, {EVENT_TS_COL} bigint, event_date date",
    "event_date",
)
_SESSIONS_TABLE_SPEC = (
    f"user_id string, category string, {SESSION_START_COL} bigint, {SESSION_END_COL} bigint, event_count bigint, "
    f"{PREVIOUS_START} bigint, repair_kind string, day_span string",
    "day_span",
)


class DeliveryLedger:
    """A store of all loaded valid events and their category sessions that supports retracting deliveries."""

    def __init__(self, spark: SparkSession, path: str, gap: int = GAP_SECONDS):
        self._gap = gap
        self._tables = TableGroup(
            spark,
            path,
            events=_EVENTS_TABLE_SPEC,
            quarantine=_EVENTS_TABLE_SPEC,
            sessions=_SESSIONS_TABLE_SPEC,
        )

    def read(self) -> dict[str, DataFrame]:
        """Return a consistent snapshot of the ``events``, ``sessions`` and ``quarantine`` tables.

        ``repair_kind`` is ``split`` if a retraction broke a session into several, ``shrunk`` if it left
        one, and ``none`` if no events were removed. ``previous_start_ts`` is the start time before that repair.
        """
        tables = self._tables.read_all()
        defaults = {
            PREVIOUS_START: coalesce(PREVIOUS_START, SESSION_START_COL),
            "repair_kind": coalesce("repair_kind", lit("none")),
        }
        return tables | {
            "sessions": tables["sessions"].withColumns(defaults).drop("day_span")
        }

    def apply(self, load_id: str, deliveries: DataFrame) -> None:
        """Append a load's events and merge them into adjacent sessions, unless the load was already applied."""
        if self._tables.has_load(load_id):
            return
        events = usable_events(deliveries).select(
            *EVENT_COLUMNS,
            "landed_at",
            EVENT_TS_COL,
            to_utc_date(EVENT_TS_COL).alias("event_date"),
        )
        with materialized(
            sessionize(events, gap=self._gap), "load-sessions"
        ) as new_sessions:
            affected_partitions = self._tables.partitions(
                "sessions", spanning(days_near(new_sessions, self._gap))
            )
            partial_sessions = self._tables.read(
                "sessions", affected_partitions
            ).unionByName(new_sessions, allowMissingColumns=True)
            aggregations = {
                "event_count": F.sum,
                PREVIOUS_START: F.min,
                "repair_kind": F.max,
            }
            partial_sessions = partial_sessions.withColumnsRenamed(
                {SESSION_START_COL: FIRST, SESSION_END_COL: LAST}
            )
            sessions = with_day_span(
                merge_cells_into_sessions(
                    partial_sessions, CATEGORY_KEYS, self._gap, **aggregations
                )
            )
            self._tables.commit(
                load_id,
                {"events": events, "sessions": sessions},
                dropping={"sessions": affected_partitions},
            )

    def withdraw(self, start: dt.datetime, end: dt.datetime) -> None:
        """Quarantine the events with ``landed_at`` in ``[start, end)`` and repair their sessions.

        Only sessions with a retracted event are rebuilt, and only the affected days are rewritten. If the range
        contains no events, for example because it was already retracted, nothing is written.
        """
        is_retracted = (col("landed_at") >= _to_utc_ntz(start)) & (
            col("landed_at") < _to_utc_ntz(end)
        )
        is_retained = ~is_retracted | col("landed_at").isNull()
        partition_filter = spanning(
            distinct_values(
                self._tables.read_all()["events"].filter(is_retracted),
                to_epoch_day(EVENT_TS_COL),
            )
        )
        affected_partitions = {
            table: self._tables.partitions(table, partition_filter)
            for table in ("events", "sessions")
        }
        if not affected_partitions["events"]:
            return
        events, sessions = (
            self._tables.read(table, partitions)
            for table, partitions in affected_partitions.items()
        )
        affected_bounds = (
            self._cells_in(sessions, events.filter(is_retracted))
            .select(*CATEGORY_KEYS, SESSION_START_COL, SESSION_END_COL)
            .distinct()
        )
        with materialized(affected_bounds, "damaged-sessions") as affected_sessions:
            dates = self._tables.partitions(
                "events", spanning(days_near(affected_sessions, 0))
            )
            rebuilt_sessions = self._rebuilt(
                affected_sessions,
                self._tables.read("events", dates).filter(is_retained),
            )
            unaffected_sessions = sessions.join(
                affected_sessions, [*CATEGORY_KEYS, SESSION_START_COL], "left_anti"
            )
            rows_by_table = {
                "events": events.filter(is_retained),
                "quarantine": events.filter(is_retracted),
                "sessions": unaffected_sessions.unionByName(
                    with_day_span(rebuilt_sessions)
                ),
            }
            self._tables.commit(
                f"withdrawal {start} {end}", rows_by_table, dropping=affected_partitions
            )

    def _rebuilt(
        self, affected_sessions: DataFrame, retained_events: DataFrame
    ) -> DataFrame:
        cells = self._cells_in(affected_sessions, retained_events).withColumnRenamed(
            SESSION_START_COL, PREVIOUS_START
        )
        rebuilt_sessions = merge_cells_into_sessions(
            cells, (*CATEGORY_KEYS, PREVIOUS_START), self._gap, event_count=F.sum
        )
        is_split = (
            count("*").over(Window.partitionBy(*CATEGORY_KEYS, PREVIOUS_START)) > 1
        )
        return rebuilt_sessions.withColumn(
            "repair_kind", when(is_split, "split").otherwise("shrunk")
        )

    def _cells_in(self, sessions: DataFrame, events: DataFrame) -> DataFrame:
        """Return the event cells that fall within one of ``sessions``, each with that session's bounds."""
        session_cells = explode_sessions_to_cells(
            sessions.select(*CATEGORY_KEYS, SESSION_START_COL, SESSION_END_COL),
            self._gap,
        )
        return join_on_cells(
            event_cells(events, CATEGORY_KEYS, cell_width(self._gap)),
            session_cells,
            CATEGORY_KEYS,
        )


def _to_utc_ntz(timestamp: dt.datetime) -> Column:
    """Convert a datetime to a UTC ``TIMESTAMP_NTZ`` literal. Naive datetimes are assumed to be in UTC."""
    utc_timestamp = timestamp.replace(tzinfo=None) - (
        timestamp.utcoffset() or dt.timedelta()
    )
    return lit(utc_timestamp.isoformat()).cast("timestamp_ntz")
