"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen and
let Catalyst push filters and prune columns down to the scan. Time helpers work on epoch
microseconds, so their result never depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracelake import schemas

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_root(parent: str | Column = "parent_span_id") -> Column:
    """A root span has no parent: NULL or exactly '' (white space is not empty)."""
    p = col(parent)
    return p.isNull() | (p == F.lit(""))


def duration_ms(
    start: str | Column = "start_time_unix_nano", end: str | Column = "end_time_unix_nano"
) -> Column:
    """(end - start) / 1e6, subtracting the nanosecond longs exactly before dividing."""
    return (col(end) - col(start)).cast("double") / F.lit(1e6)


def status_code(status: str | Column = "status") -> Column:
    return col(status).getField("code")


def is_error(status: str | Column = "status") -> Column:
    """True only for STATUS_CODE_ERROR; a NULL status is not an error."""
    return F.coalesce(status_code(status) == F.lit(schemas.STATUS_ERROR), F.lit(False))


def attr(key: str, attributes: str | Column = "attributes") -> Column:
    """Attribute lookup; a missing key gives NULL."""
    return col(attributes).getItem(key)


def to_long(c: str | Column) -> Column:
    """Integer text to bigint; NULL when missing, empty or not an integer."""
    return col(c).try_cast("bigint")


def to_long_or_zero(c: str | Column) -> Column:
    return F.coalesce(to_long(c), F.lit(0).cast("bigint"))


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(col(ts))


def whole(c: str | Column, width: int) -> Column:
    """A long divided by ``width`` without its remainder, exact at any size."""
    return F.call_function("div", col(c), F.lit(width).cast("bigint"))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_floor(ts: str | Column, micros: int) -> Column:
    """Timestamp truncated to a multiple of ``micros`` since the epoch (UTC aligned)."""
    m = epoch_micros(ts)
    width = F.lit(micros).cast("bigint")
    return F.timestamp_micros(m - F.pmod(m, width))


def nanos_to_timestamp(nanos: str | Column) -> Column:
    """Epoch nanoseconds to a timestamp truncated to microseconds."""
    return F.timestamp_micros(whole(nanos, 1000))


def nanos_to_day(nanos: str | Column) -> Column:
    return F.date_from_unix_date(whole(nanos, 1000 * MICROS_PER_DAY).cast("int"))


def interval_seconds(seconds: float) -> Column:
    return F.expr(f"INTERVAL {int(seconds * 1_000_000)} MICROSECONDS")
