"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    crc32,
    length,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # Even 26 byte-wise replacements are faster than ``translate``, which boxes every character.
    replaced = text
    for letter in string.ascii_uppercase:
        replaced = replace(replaced, lit(letter), lit(letter.lower()))
    return when(length(text) == octet_length(text), lower(text)).otherwise(replaced)


def document_key() -> Column:
    """Build a document key that tolerates null or reused ids. Duplicate rows share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def is_held_out(folds: int) -> Column:
    """Flag one in ``folds`` documents by the CRC-32 of the id string. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if used inside an array lambda."""
    return transform(array(value), lambda x: func(x))[0]


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan (e.g. cumulative sum or max) of an integer array in ``O(n log n)``.

    Each pass combines every element with an earlier one, at a stride that doubles per pass.
    Appending to an array in a fold would instead copy that array for every element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), ceil(log2(size(values) + 1)).cast("int"))
        return aggregate(levels, values.cast("array<int>"), scan_step)

    return bind(numbers, scan)
