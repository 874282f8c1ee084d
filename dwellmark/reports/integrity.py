"""Integrity checks to run before downstream systems rely on session ids or supplied session boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count

from dwellmark.columns import CATEGORY_KEYS, GAP_SECONDS
from dwellmark.operators.intervals import count_covering_intervals
from dwellmark.operators.sessions import sessionize, with_session_id


def find_session_id_collisions(
    events: DataFrame, keys: Sequence[str] = CATEGORY_KEYS, gap: int = GAP_SECONDS
) -> DataFrame:
    """Return sessions whose human-readable ids collide, making a join on the id ambiguous.

    Ids can only collide if both keys contain the ``#`` separator, so only those keys are sessionized.
    """
    candidate_events = events.filter(concat_ws("", *keys).contains("#"))
    sessions = with_session_id(sessionize(candidate_events, keys, gap), keys)
    sessions_per_id = count("*").over(Window.partitionBy("session_id"))
    return sessions.withColumn("sessions_sharing", sessions_per_id).filter(
        col("sessions_sharing") > 1
    )


def coverage_by_borders(events: DataFrame, intervals: DataFrame) -> DataFrame:
    """Count the events per category that a join to the valid ``intervals`` would drop or duplicate."""

    def count_weighted_events(weight: Column) -> Column:
        return F.sum(col("copies") * weight.cast("long"))

    match_count = col("borders")
    return (
        count_covering_intervals(events, intervals)
        .groupBy("category")
        .agg(
            F.sum("copies").alias("event_count"),
            count_weighted_events(match_count == 0).alias("uncovered_events"),
            count_weighted_events(match_count > 1).alias("repeated_events"),
            count_weighted_events(match_count).alias("joined_rows"),
        )
    )
