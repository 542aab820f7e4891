"""Validate model responses and convert valid workout responses into typed plans.

Models deviate from the requested format: they use weekday names, add units to numbers and invent
field aliases. The field specs below define the accepted inputs for each field and how to parse
them. Everything compiles to column expressions, so validation needs no shuffle or Python UDF.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    coalesce,
    col,
    forall,
    from_json,
    isnull,
    lit,
    lower,
    map_contains_key,
    posexplode_outer,
    regexp_extract,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from pulseloom.functions.json_values import (
    accept_repeated_members,
    as_number,
    as_string,
    as_whole_number,
    is_missing,
    is_string,
    opens_array,
)
from pulseloom.functions.parsing import first_decimal, first_integer
from pulseloom.plans.recovery import recover_json
from pulseloom.plans.requests import WORKOUT, read_answers
from pulseloom.sources.schemas import ddl
from pulseloom.sources.tables import DataDir

ERRORS = PARSE, SHAPE, VALIDATION = "parse", "shape", "validation"

WEEKDAYS = [
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
]


@dataclass(frozen=True)
class Field:
    """Parsing rules for a plan field. ``read`` parses the JSON value, returning null if invalid.

    If ``from_text`` is set, any string is also valid and is parsed by that function. A missing or
    null field falls back to ``alias``, and is valid only if it is ``optional``.
    """

    name: str
    read: Callable[[Column], Column]
    from_text: Callable[[Column], Column] | None = None
    optional: bool = False
    alias: "Field | None" = None

    def value(self, parent: Column) -> Column:
        """Return the first successful parse, so a well-formed field is parsed only once."""
        raw_value = parent[self.name]
        candidates = [self.read(raw_value)]
        if self.from_text:
            candidates.append(
                when(is_string(raw_value), self.from_text(raw_value.cast("string")))
            )
        if_missing = self.alias.value(parent) if self.alias else None
        return when(is_missing(raw_value), if_missing).otherwise(coalesce(*candidates))

    def may_be_null(self, parent: Column) -> Column:
        """Return whether the field is valid even if its parsed ``value`` is null."""
        raw_value = parent[self.name]
        if_missing = (
            self.alias.may_be_null(parent) if self.alias else lit(self.optional)
        )
        if_present = is_string(raw_value) if self.from_text else lit(False)
        return when(is_missing(raw_value), if_missing).otherwise(if_present)


def _parse_day_number(text: Column) -> Column:
    """Map a weekday name to 1-7, falling back to the first integer in the text, then to 0."""
    name = lower(regexp_extract(text, r"(?U)\A\s*+(\S*+)\s*+\z", 1))
    weekday = array_position(lit(WEEKDAYS), name)
    return coalesce(when(weekday > 0, weekday), first_integer(text), lit(0))


DAY_FIELDS = (
    Field("day", as_whole_number, _parse_day_number),
    Field("type", as_string),
    Field("total_time", as_whole_number),
)

EXERCISE_FIELDS = (
    Field("name", as_string),
    Field("sets", as_whole_number),
    Field("reps", as_whole_number, first_integer, optional=True),
    Field(
        "duration_min",
        as_number,
        first_decimal,
        alias=Field("duration", as_number, first_decimal, optional=True),
    ),
    Field(
        "rest_sec",
        as_whole_number,
        alias=Field("rest", as_whole_number, first_integer, optional=True),
    ),
)

WORKOUT_PLAN_TYPE = (
    "array<struct<day bigint, type string, total_time bigint, exercises array<struct<"
    "name string, sets bigint, reps bigint, duration_min double, rest_sec bigint>>>>"
)


def _variant_ddl(fields: tuple[Field, ...]) -> str:
    names = [spec.name for field in fields for spec in (field, field.alias) if spec]
    return ddl(dict.fromkeys(names, "variant"))


_RAW_PLAN_TYPE = (
    f"array<struct<{_variant_ddl(DAY_FIELDS)},"
    f" exercises array<struct<{_variant_ddl(EXERCISE_FIELDS)}>>>>"
)


def validate_answers(answers: DataFrame) -> DataFrame:
    """Add ``recover_json``'s columns, ``error``, and a valid workout's ``days`` and ``day_count``.

    ``PARSE``: no JSON was found. ``SHAPE``: a workout is not an array of days with exercise arrays.
    ``VALIDATION``: a workout has an invalid field. Any JSON is accepted as a meal plan.
    """
    accept_repeated_members(answers.sparkSession)
    text = col("json_text")
    days = col("_raw_days")
    is_workout = col("route") == WORKOUT
    parsed = when(is_workout & opens_array(text), from_json(text, _RAW_PLAN_TYPE))
    is_valid = _is_valid(days, col("_typed_days"))
    workout_error = when(~_has_valid_shape(days, text), SHAPE).when(
        ~is_valid, VALIDATION
    )
    return (
        recover_json(answers)
        .withColumn("_raw_days", parsed)
        .withColumn("_typed_days", transform(days, _cast_day))
        .withColumn("error", when(text.isNull(), PARSE).when(is_workout, workout_error))
        .withColumn("days", when(isnull("error"), col("_typed_days")))
        .withColumn("day_count", when(isnull("error"), array_size(days).cast("bigint")))
        .drop("_raw_days", "_typed_days")
    )


def _exercises(day: Column) -> Column:
    return coalesce(day["exercises"], array())


def _has_valid_shape(days: Column, text: Column) -> Column:
    all_objects = forall(
        days,
        lambda day: day.isNotNull() & forall(_exercises(day), lambda e: e.isNotNull()),
    )
    # The typed parse returns null whether exercises is missing (valid) or not an array (invalid).
    # Only responses containing such a day are reparsed to distinguish the two cases.
    array_count = size(F.filter(days, lambda day: day["exercises"].isNotNull()))
    day_maps = from_json(text, "array<map<string,string>>")
    key_count = size(F.filter(day_maps, lambda day: map_contains_key(day, "exercises")))
    all_arrays = (array_count == size(days)) | (array_count == key_count)
    return when(all_objects, all_arrays).otherwise(False)


def _is_valid(raw_days: Column, typed_days: Column) -> Column:
    """Return whether every field is non-null or allowed to be null. Only nulls are rechecked."""

    def are_fields_valid(
        fields: tuple[Field, ...], raw: Column, typed: Column
    ) -> Column:
        return reduce(
            and_, (typed[f.name].isNotNull() | f.may_be_null(raw) for f in fields)
        )

    def is_exercise_valid(raw: Column, typed: Column) -> Column:
        return are_fields_valid(EXERCISE_FIELDS, raw, typed)

    def is_day_valid(raw: Column, typed: Column) -> Column:
        exercise_checks = zip_with(
            _exercises(raw), typed["exercises"], is_exercise_valid
        )
        return are_fields_valid(DAY_FIELDS, raw, typed) & ~array_contains(
            exercise_checks, False
        )

    return ~array_contains(zip_with(raw_days, typed_days, is_day_valid), False)


def _cast_day(day: Column) -> Column:
    def parse_fields(fields: tuple[Field, ...], parent: Column) -> list[Column]:
        return [field.value(parent).alias(field.name) for field in fields]

    exercises = transform(
        _exercises(day), lambda e: struct(*parse_fields(EXERCISE_FIELDS, e))
    )
    return struct(*parse_fields(DAY_FIELDS, day), exercises.alias("exercises"))


def explode_plan_days(validated: DataFrame, *columns: str) -> DataFrame:
    """Return one row per day of each valid workout plan, with ``columns`` and index ``day_pos``."""
    # A non-outer explode makes the optimizer infer a filter on the array, which reruns validation.
    return (
        validated.select(
            *columns, posexplode_outer("days").alias("position", "plan_day")
        )
        .filter("position IS NOT NULL")
        .selectExpr(*columns, "position + 1L AS day_pos", "plan_day.*")
    )


def explode_plan_exercises(validated: DataFrame) -> DataFrame:
    """Return one row per exercise of each valid workout plan. Empty days get ``exercise_pos`` 0."""
    return (
        explode_plan_days(validated, "request_id", "user_id")
        .select("*", posexplode_outer("exercises").alias("position", "exercise"))
        .selectExpr(
            "request_id",
            "day_pos",
            "coalesce(position + 1L, 0) AS exercise_pos",
            "user_id",
            "day AS plan_day",
            "type AS day_type",
            "total_time",
            "exercise.name AS exercise_name",
            "exercise.sets",
            "exercise.reps",
            "exercise.duration_min",
            "exercise.rest_sec",
        )
    )


def validate_plans(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each workout response's validation result. One invalid field fails the whole plan."""
    return validate_answers(read_answers(spark, data_dir, WORKOUT)).selectExpr(
        "request_id", "error IS NULL AS valid", "error", "day_count"
    )


def normalize_plans(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Flatten valid workout plans into typed rows, one per exercise."""
    return explode_plan_exercises(
        validate_answers(read_answers(spark, data_dir, WORKOUT))
    )
