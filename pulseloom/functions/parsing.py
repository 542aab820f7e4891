"""Strict parsing of strings to typed values. Invalid input returns null instead of raising.

Spark's built-in casts trim whitespace and accept values such as ``nan``, or a bare year as a
timestamp, so input is validated against the expected format before each cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_substr, substr, substring, when

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d(:\d\d(\.\d+)?)?"
_UTC_OFFSET = r"(Z|[+-]\d\d(:?\d\d)?)"
_MINUTES_END = len("2026-01-05T07:30")

_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?",
    "date": _DATE,
}


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a ``T`` or space separator. The offset defaults to UTC."""
    suffix = substr(text, lit(_MINUTES_END + 1))
    iso_ts = concat(
        substring(text, 1, _MINUTES_END),
        when(suffix.startswith(":"), "").otherwise(":00"),
        suffix,
        when(suffix.rlike("[Z+-]"), "").otherwise("Z"),
    )
    return when(
        matches(text, f"{_DATE}[T ]{_TIME}{_UTC_OFFSET}?"), iso_ts.try_cast("timestamp")
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse ``text`` as the scalar SQL type ``data_type``."""
    if data_type == "string":
        return text
    if data_type == "timestamp":
        return parse_time(text)
    if data_type == "boolean":
        return when(text == "True", True).when(text == "False", False)
    return when(matches(text, _TYPE_PATTERNS[data_type]), text.try_cast(data_type))


def parse_digits(text: Column) -> Column:
    """Parse ``text`` as a bigint if it contains only ASCII digits and fits in 64 bits."""
    return when(matches(text, r"\d++"), text.try_cast("bigint"))


def first_integer(text: Column) -> Column:
    """Extract the first unsigned integer, e.g. 8 from ``8-12``."""
    return regexp_substr(text, lit(r"\d+")).try_cast("bigint")


def first_decimal(text: Column) -> Column:
    """Extract the first unsigned number with any fraction, e.g. 2.5 from ``about 2.5 min``."""
    return regexp_substr(text, lit(r"\d+(\.\d+)?")).try_cast("double")
