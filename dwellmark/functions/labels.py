"""Column expressions for session ids, durations and duration buckets."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, lit, md5, octet_length, when

from dwellmark.columns import SESSION_END_COL, SESSION_START_COL

# Lower bounds (in seconds) of the second and third duration buckets, and the output column for each bucket.
BUCKET_LIMITS = (60, 300)
BUCKET_COLUMNS = (
    "session_less_1min_cnt",
    "session_less_5min_cnt",
    "session_more_5min_cnt",
)


def session_id(keys: Sequence[str]) -> Column:
    """Build a human-readable session id from the keys and start timestamp, each prefixed with ``#``.

    Ids can collide when key values contain ``#``, so the id is only a label: sessions are always
    identified by their key columns and start timestamp.
    """
    parts = [col(name).cast("string") for name in (*keys, SESSION_START_COL)]
    return concat(*(expr for part in parts for expr in (lit("#"), part)))


def session_uuid(keys: Sequence[str]) -> Column:
    """Build an opaque, name-based session UUID from the keys and start timestamp.

    Unlike a random UUID, a hash is deterministic across Spark task retries. Each component is
    length-prefixed, so keys whose readable ids collide still get different UUIDs.
    """
    parts = [col(name).cast("string") for name in (*keys, SESSION_START_COL)]
    digest = md5(
        concat_ws(":", *(expr for part in parts for expr in (octet_length(part), part)))
    )
    return concat(
        digest.substr(1, 8),
        lit("-"),
        digest.substr(9, 4),
        lit("-3"),
        digest.substr(14, 3),
        lit("-8"),
        digest.substr(18, 3),
        lit("-"),
        digest.substr(21, 12),
    )


def session_duration() -> Column:
    """Return the session duration in seconds: 0 for a single-event session, null for an open one."""
    return col(SESSION_END_COL) - col(SESSION_START_COL)


def duration_bucket(limits: tuple[int, int] = BUCKET_LIMITS) -> Column:
    """Return the bucket index: 0 below the first limit, 1 below the second, else 2 (including open sessions)."""
    return (
        when(session_duration() < limits[0], 0)
        .when(session_duration() < limits[1], 1)
        .otherwise(2)
    )
