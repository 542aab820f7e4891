"""UTC date and time helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_seconds,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

# Durations in microseconds, to match ``unix_micros``.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_utc_day(dt: datetime) -> date:
    return to_utc(dt).date()


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal that does not depend on the system time zone."""
    return lit(to_utc(dt))


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(time) / (DAY // SECOND)).cast("int"))


def week_start(time: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``time``."""
    return trunc(utc_date(time), "week")


def zoneless_as_utc(wall_clock: Column) -> Column:
    """Convert a ``timestamp_ntz`` value to a timestamp, interpreting it as UTC."""
    return timestamp_seconds((wall_clock - expr(_NTZ_EPOCH)).cast("decimal(19,6)"))


def iso_text(time: Column) -> Column:
    """``2026-01-05T07:30:00+00:00``, with a six-digit fraction unless that is zero."""
    wall_clock = expr(_NTZ_EPOCH) + unix_seconds(time).cast("interval second")
    micros = pmod(unix_micros(time), lit(SECOND))
    fraction = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    return concat(
        translate(wall_clock.cast("string"), " ", "T"),
        when(micros > 0, fraction).otherwise(""),
        lit("+00:00"),
    )
