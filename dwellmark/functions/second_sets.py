"""BIGINT bitmaps of the active seconds in a time bucket of up to one minute.

A plain map-side aggregation reduces any number of events to one bitmap per minute, while still
recording exactly which seconds had an event.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    greatest,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract_all,
    transform,
    when,
)

MAX_WIDTH = 60


def collect_seconds(seconds: Column, width: int) -> Column:
    """Aggregate the non-null ``seconds`` in a bucket of ``width`` seconds into a bitmap."""
    return bit_or(_shift_left(1, pmod(seconds, lit(width))))


def first_second_at_or_after(
    bitmap: Column, bucket_start: Column, min_ts: Column
) -> Column:
    """Return the first active second at or after ``min_ts``; null if there is none or ``min_ts`` is null."""
    bit_offset = when(
        min_ts - bucket_start < MAX_WIDTH, greatest(min_ts - bucket_start, lit(0))
    )
    masked_bits = nullif(bitmap.bitwiseAND(_shift_left(-1, bit_offset)), lit(0))
    trailing_zeros = bit_count(masked_bits.bitwiseXOR(masked_bits - 1)) - 1
    return bucket_start + trailing_zeros


def gaps_between_seconds(bitmap: Column) -> Column:
    """Return an array of the gaps between consecutive active seconds in the bitmap."""
    # Each match is a 1 plus the zeros before the next 1 in the binary string, so its length equals the gap.
    runs = regexp_extract_all(F.bin(bitmap), lit("10*+(?=1)"), 0)
    return when(bit_count(bitmap) > 1, transform(runs, length)).otherwise(array())


def _shift_left(value: int, num_bits: Column) -> Column:
    return call_function("shiftleft", lit(value).cast("long"), num_bits.cast("int"))
