"""Locale-independent string formatting for numbers and other values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    replace,
    rint,
    when,
)

# Null placeholder used in the wire format and in prompts.
NULL_TEXT = "None"

# Enough optional decimal places to represent the smallest double.
_FULL_PRECISION_PATTERN = "0.0" + "#" * 339

# Escape the ampersand first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def concat_text(*parts: Column | str) -> Column:
    """Concatenate string literals and column values."""
    return concat(*(lit(p) if isinstance(p, str) else p.cast("string") for p in parts))


def format_nullable(value: Column) -> Column:
    return coalesce(value.cast("string"), lit(NULL_TEXT))


def _format_with_pattern(number: Column, pattern: str) -> Column:
    return call_function("format_number", number, lit(pattern))


def plain_decimal(number: Column) -> Column:
    """Format a double in shortest exact form with at least one decimal, no exponent: ``70.0``."""
    text = number.cast("string")
    return when(
        text.contains("E"), _format_with_pattern(number, _FULL_PRECISION_PATTERN)
    ).otherwise(text)


def two_decimals(number: Column) -> Column:
    """Format a double's exact value to two decimal places (half to even), without separators."""
    return _format_with_pattern(number, "0.00")


def whole_number(number: Column) -> Column:
    """Format a double as an integer (half to even), without separators.

    Adding zero normalizes ``-0`` to ``0``.
    """
    return _format_with_pattern(rint(number) + 0.0, "0")


def escape_html(text: Column) -> Column:
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text
