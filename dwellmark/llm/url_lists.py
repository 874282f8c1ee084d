"""Point-in-time filtering of captured URLs against blocklists and allowlists.

Each list is a change log of timestamped entries. The log is converted to validity intervals, and an
as-of join finds, for every matching pattern, the interval that contains a capture's fetch time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    inline,
    lead,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_replace,
    rtrim,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    substring_index,
    timestamp_micros,
    transform,
    translate,
    unix_micros,
)
from pyspark.sql.types import NumericType, TimestampType

from dwellmark.llm.joins import salted_join, get_unused_column_name
from dwellmark.sources.scratch import materialize

# Supported actions in ascending precedence, which breaks ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Matches the scheme, credentials, host (group 1), port and path (group 2).
_URL_PATTERN = (
    r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]/]*+\]|[^/?#:\s]*+)(?::[0-9]*+)?+(?=[/?#]|\s*$)([^?#]*+)"
)

# Far-future sentinel, in epoch microseconds, for the end of an open-ended interval.
_OPEN_END_MICROS = 1 << 59
_RULE_COLUMNS = ("pattern", "action", "category", "valid_from")


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a log of ``pattern``, ``action``, ``category`` and ``listed_at`` to non-overlapping intervals.

    A pattern is a host, which also matches its subdomains, with an optional path, which also matches its
    subpaths. A ``block`` or ``allow`` applies from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    ``valid_to`` is the time of the pattern's next entry, or the entry's optional ``expires_at`` if that is
    earlier. It is null for an open-ended interval.

    Entries without a host, a timestamp or one of the ``ACTIONS`` are ignored. Ties on pattern and timestamp
    are broken by action (block over allow over remove), then by latest expiry, then by greatest category.
    """
    host, path = _parse_host_and_path(col("pattern"))
    expires = (
        _to_epoch_micros(entries, "expires_at")
        if "expires_at" in entries.columns
        else lit(None).cast("long")
    )
    valid_entries = entries.select(
        concat(nullif(regexp_replace(host, r"^\*?\.", ""), lit("")), path).alias(
            "pattern"
        ),
        _to_epoch_micros(entries, "listed_at").alias("start"),
        array_position(lit(list(ACTIONS)), lower("action")).alias("action"),
        coalesce(expires, lit(_OPEN_END_MICROS)).alias("expires"),
        col("category").cast("string"),
    ).filter(
        col("pattern").isNotNull() & col("start").isNotNull() & (col("action") > 0)
    )
    changes = valid_entries.groupBy("pattern", "start").agg(
        F.max(struct("action", "expires", "category")).alias("entry")
    )
    action = element_at(lit(list(ACTIONS)), col("entry.action").cast("int"))
    return (
        _with_next_start(changes)
        .withColumns({"end": least("next_start", "entry.expires"), "action": action})
        .filter((col("action") != "remove") & (col("start") < col("end")))
        .select(
            "pattern",
            "action",
            "entry.category",
            timestamp_micros("start").alias("valid_from"),
            timestamp_micros(nullif(col("end"), lit(_OPEN_END_MICROS))).alias(
                "valid_to"
            ),
        )
    )


def apply_url_rules(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
) -> DataFrame:
    """Add ``kept`` and the ``pattern``, ``action``, ``category`` and ``valid_from`` in effect at fetch time.

    ``entries`` is the change log described in :func:`build_validity_intervals`. If several active patterns
    match, the longest host takes precedence, then the longest path. Host matching ignores case, port and
    trailing dots, and paths match on whole segments. Timestamps without a time zone are treated as UTC.

    A capture with no matching rule, an unparseable URL or no timestamp is kept, with null rule columns.
    Duplicate rows are preserved, and URL length is not limited. Input columns are retained, except that
    those named like an output column are overwritten. They pass through a join, so drop large columns first
    if you only need the filter results. Empty input returns no rows, and an empty log keeps every capture.
    """
    host, path = _parse_host_and_path(col(url_col))
    key_col = get_unused_column_name(captures, "capture")
    rule_col = get_unused_column_name(captures, "verdict")
    keyed_captures = captures.withColumn(
        key_col, struct(host, path, _to_epoch_micros(captures, time_col).alias("time"))
    )
    capture_keys = materialize(
        keyed_captures.select(col(key_col).alias("capture")).distinct(), "captures"
    )
    active_rules = _join_active_intervals(
        capture_keys,
        materialize(build_validity_intervals(entries), "validity-intervals"),
    )

    most_specific_rule = F.max(
        struct(
            length("host").alias("host_length"),
            length("pattern").alias("length"),
            *_RULE_COLUMNS,
        )
    )
    effective_rules = active_rules.groupBy(col("capture").alias(key_col)).agg(
        most_specific_rule.alias(rule_col)
    )
    joined = salted_join(
        keyed_captures, effective_rules, [key_col], spark_partition_id(), "left"
    )
    is_allowed = ~col(rule_col).action.eqNullSafe("block")
    return joined.withColumns(
        {name: col(rule_col)[name] for name in _RULE_COLUMNS} | {"kept": is_allowed}
    ).drop(key_col, rule_col)


def _join_active_intervals(capture_keys: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each ``capture`` to every interval that matches its URL and contains its timestamp.

    Each interval is assigned the ``level`` whose time bins are just wider than its duration, so it overlaps
    at most two bins, and a bin holds at most 18 intervals per pattern. A capture looks up one bin for each
    level and path depth used by its host's patterns, so lookup cost does not grow with their history.
    """
    start = unix_micros("valid_from")
    end = coalesce(unix_micros("valid_to"), lit(_OPEN_END_MICROS))
    indexed_intervals = intervals.withColumns(
        {
            "host": substring_index("pattern", "/", 1),
            "depth": regexp_count("pattern", lit("/")),
            "level": length(F.hex(end - start)),
        }
    )
    depth_levels_by_host = indexed_intervals.groupBy("host").agg(
        collect_set(struct("depth", "level")).alias("shapes")
    )
    max_labels = (
        indexed_intervals.agg(F.max(_count_host_labels(col("host")))).head()[0] or 1
    )

    capture = col("capture")
    suffix_lengths = sequence(
        lit(1), least(_count_host_labels(capture.host), lit(max_labels))
    )
    host_suffixes = transform(
        suffix_lengths,
        lambda count: call_function("substring_index", capture.host, lit("."), -count),
    )
    host_matches = salted_join(
        capture_keys.withColumn("host", explode(host_suffixes)),
        depth_levels_by_host,
        ["host"],
        capture,
    )
    path_prefix = call_function(
        "substring_index", capture.path, lit("/"), col("depth") + 1
    )
    lookups = host_matches.select("capture", "host", inline("shapes")).select(
        "capture",
        concat("host", path_prefix).alias("pattern"),
        "level",
        _time_bin(capture.time).alias("bin"),
    )
    binned_intervals = indexed_intervals.withColumn(
        "bin", explode(sequence(_time_bin(start), _time_bin(end - 1)))
    )
    candidates = salted_join(
        materialize(lookups, "lookups"),
        binned_intervals,
        ["pattern", "level", "bin"],
        capture,
    )
    return candidates.filter((start <= capture.time) & (capture.time < end))


def _with_next_start(changes: DataFrame) -> DataFrame:
    """Add ``next_start`` per pattern, using 19-hour buckets to avoid sorting its full history in one partition."""
    bucket_keys = ["pattern", "stretch"]
    bucketed = changes.withColumn("stretch", shiftright("start", 36))
    bucket_starts = bucketed.groupBy(*bucket_keys).agg(F.min("start").alias("first"))
    next_bucket_start = lead("first").over(
        Window.partitionBy("pattern").orderBy("stretch")
    )
    next_start_in_bucket = lead("start").over(
        Window.partitionBy(*bucket_keys).orderBy("start")
    )
    joined = bucketed.join(
        bucket_starts.select(*bucket_keys, next_bucket_start.alias("next_start")),
        bucket_keys,
    )
    return joined.withColumn("next_start", coalesce(next_start_in_bucket, "next_start"))


def _time_bin(micros: Column) -> Column:
    return call_function("shiftright", micros, 4 * col("level"))


def _count_host_labels(host: Column) -> Column:
    return regexp_count(host, lit("[.]")) + 1


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the lowercase host and the path without trailing slashes. Both are empty for an unparseable URL."""
    host, path = (
        regexp_extract(translate(url.cast("string"), "\\", "/"), _URL_PATTERN, group)
        for group in (1, 2)
    )
    return rtrim(lower(host), lit(".")).alias("host"), rtrim(
        path, lit("/ \t\r\n")
    ).alias("path")


def _to_epoch_micros(df: DataFrame, col_name: str) -> Column:
    """Convert a column to epoch microseconds. Values without a time zone are UTC, regardless of the session time zone."""
    if isinstance(df.select(col_name).schema[0].dataType, (TimestampType, NumericType)):
        return unix_micros(col(col_name).try_cast("timestamp"))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return (
        (col(col_name).try_cast("timestamp_ntz") - epoch).cast("decimal(19, 6)")
        * 1_000_000
    ).cast("long")
