"""Age, heart rate and workout formulas shared by several jobs."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    floor,
    greatest,
    lit,
    month,
    year,
)

# The usual estimate of the maximum heart rate is this number minus the age.
MAX_HR_INTERCEPT = 220


def calendar_age(dob: Column, as_of: date) -> Column:
    """Return age in completed years. A 29 February birthday falls on 1 March in non-leap years."""
    before_birthday = month(dob) * 100 + dayofmonth(dob) > as_of.month * 100 + as_of.day
    return (as_of.year - year(dob) - before_birthday.cast("int")).cast("bigint")


def age_by_days(dob: Column, as_of: date) -> Column:
    """Return age in completed 365-day years. Leap days put it slightly ahead of calendar age."""
    return floor(datediff(lit(as_of), dob) / 365)


def max_heart_rate(dob: Column, as_of: date) -> Column:
    return MAX_HR_INTERCEPT - age_by_days(dob, as_of)


def training_seconds() -> Column:
    """Return an event's ``duration_s``, or 0 if it is null or negative."""
    return greatest("duration_s", lit(0))
