"""Parse and format delimited text with built-in expressions, so that no line can affect another.

A double-quoted field may contain the separator, line breaks, ``\\"`` for a quote and ``\\\\`` for a
backslash. Quotes anywhere else are treated as literal text.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lag,
    last,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    when,
)

from dwellmark.sources.scratch import IterationCheckpointer

TAB = "\t"
NEWLINE = "\n"

_QUOTED_CONTENT_PATTERN = r'(?:[^"\\]++|\\[\s\S])*+'
_QUOTED_FIELD_PATTERN = f'"{_QUOTED_CONTENT_PATTERN}"'

# Columns indicating whether text ends inside quotes, for each initial state: outside or inside quotes.
_INITIAL_QUOTE_STATES = ("from_outside", "from_inside")


def split_raw_fields(line: Column, separator: str, num_fields: int) -> Column:
    """Return an array starting with the first ``num_fields`` fields, quotes included. The remainder is not split."""
    sep_pattern = _separator_pattern(separator)
    field_pattern = rf"(?>{_QUOTED_FIELD_PATTERN}(?={sep_pattern}|\z)|{_unquoted_field_pattern(separator)})"
    prefix = regexp_extract(
        concat(lit(separator), line),
        rf"\A(?:{sep_pattern}{field_pattern}){{1,{num_fields}}}+",
        0,
    )
    quote_aware_fields = regexp_extract_all(
        prefix, lit(f"{sep_pattern}({field_pattern})"), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(
        split(line, sep_pattern, num_fields + 1)
    )


def count_fields(line: Column, separator: str) -> Column:
    """Count the fields in a line, ignoring separators inside quoted fields."""
    sep_pattern = _separator_pattern(separator)
    unquoted = regexp_replace(
        line,
        rf"(?:\A|(?<={sep_pattern})){_QUOTED_FIELD_PATTERN}(?={sep_pattern}|\z)",
        "",
    )
    return regexp_count(unquoted, lit(sep_pattern)) + 1


def decode_field(field: Column) -> Column:
    """Unquote and unescape a raw field. Empty fields become null."""
    unescaped = regexp_replace(
        substring(field, 2, length(field) - 2), r'\\(["\\])', "$1"
    )
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
    return when(field.isin("", '""'), None).when(is_quoted, unescaped).otherwise(field)


def encode_field(value: Column, separator: str) -> Column:
    """Encode a string as a field, quoting and escaping it if needed. Null becomes an empty field."""
    # Quote a leading byte order mark, since readers strip it at the start of a file.
    needs_quotes = (value == "") | value.startswith("\ufeff")
    for token in (separator, '"', NEWLINE, "\r"):
        needs_quotes |= value.contains(token)
    quoted = concat(lit('"'), regexp_replace(value, r'["\\]', r"\\$0"), lit('"'))
    return when(needs_quotes, quoted).otherwise(coalesce(value, lit("")))


def ends_in_quotes(line: Column, separator: str) -> Column:
    """Check whether the first line of a record ends inside an unclosed quoted field."""
    complete_fields_pattern = rf'(?:(?:{_QUOTED_FIELD_PATTERN}|(?!")){_unquoted_field_pattern(separator)}{_separator_pattern(separator)})*+'
    return line.contains('"') & line.rlike(
        rf'\A{complete_fields_pattern}"{_QUOTED_CONTENT_PATTERN}\\?\z'
    )


def merge_multiline_records(lines: DataFrame, separator: str) -> DataFrame:
    """Reassemble lines from the text source into records whose quoted fields may contain line breaks.

    A task cannot know whether its file split starts inside quotes, so each split is evaluated for both
    initial states. The actual state is then resolved from one summary row per split. Only the lines of
    multiline records are merged, first within each split and then across split boundaries.
    """
    value = col("value")
    split_keys = ["file", "stretch"]
    numbered_lines = lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("stretch"),
        monotonically_increasing_id().alias("position"),
        value,
        ends_in_quotes(value, separator).alias("from_outside"),
        (
            ~value.contains('"') | ends_in_quotes(concat(lit('"'), value), separator)
        ).alias("from_inside"),
    )
    split_window = Window.partitionBy(*split_keys).orderBy("position")
    file_window = Window.partitionBy("file").orderBy("stretch")
    checkpointer = IterationCheckpointer("records")
    line_states = _propagate_quote_state(
        checkpointer.store(numbered_lines), split_window
    )
    end_states = line_states.groupBy(*split_keys).agg(
        *(max_by(name, "position").alias(name) for name in _INITIAL_QUOTE_STATES)
    )
    start_states = _propagate_quote_state(end_states, file_window).select(
        *split_keys, lag("from_outside", 1, False).over(file_window).alias("inside")
    )
    resolved_lines = (
        line_states.join(start_states.hint("merge"), split_keys)
        .withColumn(
            "goes_on",
            when(col("inside"), col("from_inside")).otherwise(col("from_outside")),
        )
        .withColumn("continues", coalesce(lag("goes_on").over(split_window), "inside"))
    )
    is_fragment = col("continues") | col("goes_on")
    fragments = _merge_continuations(resolved_lines.filter(is_fragment), col("stretch"))
    records = _merge_continuations(fragments, when(~is_fragment, col("stretch")))
    return checkpointer.store(
        resolved_lines.filter(~is_fragment).select(value).union(records.select(value))
    )


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the per-row ``from_outside`` and ``from_inside`` quote state transitions cumulatively over ``window``."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outside = col("from_outside")
    inside = col("from_inside")
    flips = col("flips")
    # A row with the same end state for both initial states resets the state; until the next reset it can only flip.
    last_reset = last(
        when(outside == inside, outside.cast("int") + flips), ignorenulls=True
    ).over(running_window)
    with_flips = transitions.withColumn(
        "flips", count(when(outside & ~inside, 1)).over(running_window)
    )
    end_states = {
        name: (coalesce("settled", lit(initial_state)) + flips) % 2 == 1
        for initial_state, name in enumerate(_INITIAL_QUOTE_STATES)
    }
    return with_flips.withColumn("settled", last_reset).withColumns(end_states)


def _merge_continuations(fragments: DataFrame, scope: Column) -> DataFrame:
    """Append each fragment flagged ``continues`` to the previous one in the same file and ``scope``."""
    sort_key = struct("stretch", "position")
    record_id = count(when(~col("continues"), 1)).over(
        Window.partitionBy("file", "scope").orderBy(sort_key)
    )
    return (
        fragments.withColumn("scope", scope)
        .withColumn("record", record_id)
        .groupBy("file", "scope", "record")
        .agg(
            F.min(sort_key).alias("place"),
            array_join(
                sort_array(collect_list(struct(sort_key, "value")))["value"], NEWLINE
            ).alias("value"),
            bool_and("continues").alias("continues"),
            bool_and("goes_on").alias("goes_on"),
        )
        .select("file", "place.*", "value", "continues", "goes_on")
    )


def _separator_pattern(separator: str) -> str:
    """Escape the separator as a regex. Splitting on a single-character separator bypasses the regex engine."""
    return "".join(char if char.isalnum() else f"\\{char}" for char in separator)


def _unquoted_field_pattern(separator: str) -> str:
    return (
        f"[^{_separator_pattern(separator)}]*+"
        if len(separator) == 1
        else rf"(?:(?!{_separator_pattern(separator)})[\s\S])*+"
    )
