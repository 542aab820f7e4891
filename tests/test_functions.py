import json
import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from pulseloom.functions import formatting, parsing, times
from pulseloom.functions.body import age_by_days, calendar_age
from pulseloom.sources.tables import create_small_table
from tests.support import utc, values


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on a list of inputs of the given SQL type."""

    def evaluate(column_fn, sql_type, inputs):
        df = create_small_table(
            spark, list(enumerate(inputs)), f"position int, given {sql_type}"
        )
        return values(
            df.withColumn("got", column_fn(col("given"))), "got", order="position"
        )

    return evaluate


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "bigint",
            {"7": 7, "-007": -7},
            ["", " 7", "7\n", "7.0", "nan", "٧", "9" * 20],
        ),
        (
            "double",
            {"1.5": 1.5, "-2": -2.0, "1e-05": 1e-5},
            ["", "nan", "inf", "1.5d", "1;5"],
        ),
        ("boolean", {"True": True, "False": False}, ["", "true", "1"]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2024", "2024-02-29T"],
        ),
        (
            "timestamp",
            {
                "2026-03-08T02:30:00": utc("2026-03-08 02:30"),
                "2026-01-05 07:30:00.000001Z": utc("2026-01-05 07:30:00.000001"),
                "2026-01-05T07:30-05:30": utc("2026-01-05 13:00"),
                "2026-01-05T07:30": utc("2026-01-05 07:30"),
            },
            [
                "",
                "soon",
                "now",
                "2026",
                "07:30:00",
                "2026-02-30T07:30:00",
                "2026-01-05T25:00:00",
            ],
        ),
    ],
)
def test_text_is_parsed_strictly(apply, kind, readable, unreadable):
    parsed = apply(
        lambda text: parsing.parse_as(text, kind), "string", [*readable, *unreadable]
    )
    assert parsed == [*readable.values(), *[None] * len(unreadable)]


def test_week_starts_on_monday_at_midnight_utc(apply):
    timestamps = [
        utc("2026-01-04 23:59:59.999999"),
        utc("2026-01-05"),
        utc("1969-12-31 23:00"),
        None,
    ]
    assert apply(times.week_start, "timestamp", timestamps) == [
        date(2025, 12, 29),
        date(2026, 1, 5),
        date(1969, 12, 29),
        None,
    ]


def test_timestamps_are_preserved_across_session_timezone_dst_transitions(apply):
    timestamp_strings = [
        "2026-03-08 02:30:00.00025",
        "2026-11-01 08:30",
        "1969-12-31 23:59:59.5",
    ]
    timestamps = [utc(text) for text in timestamp_strings]
    assert apply(times.iso_text, "timestamp", timestamps) == [
        ts.isoformat() for ts in timestamps
    ]
    naive_timestamps = [ts.replace(tzinfo=None) for ts in timestamps]
    assert apply(times.zoneless_as_utc, "timestamp_ntz", naive_timestamps) == timestamps


def test_leap_day_birthday_increments_calendar_age_on_march_first(apply):
    birth_dates = [date(2000, 2, 29), date(2000, 2, 28), None]
    assert apply(
        lambda dob: calendar_age(dob, date(2025, 2, 28)), "date", birth_dates
    ) == [24, 25, None]
    assert apply(
        lambda dob: calendar_age(dob, date(2025, 3, 1)), "date", birth_dates
    ) == [25, 25, None]
    assert apply(
        lambda dob: age_by_days(dob, date(2025, 2, 25)), "date", birth_dates
    ) == [25, 25, None]


def test_formatting_rounds_exact_value_half_to_even(apply):
    numbers = [0.125, 0.375, 0.005, 0.015, 0.615, 2.5, 3.5, 1234567.5, 0.0]
    assert apply(formatting.two_decimals, "double", numbers) == [
        f"{n:.2f}" for n in numbers
    ]
    assert apply(formatting.whole_number, "double", [*numbers, -0.4]) == [
        *(f"{n:.0f}" for n in numbers),
        "0",
    ]


def test_plain_decimal_avoids_scientific_notation(apply):
    assert apply(
        formatting.plain_decimal, "double", [70.0, 0.1 + 0.2, 1.5e-7, 2e10, None]
    ) == [
        "70.0",
        "0.30000000000000004",
        "0.00000015",
        "20000000000.0",
        None,
    ]
