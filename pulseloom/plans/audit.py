"""Audit logging and failure rates for model answers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from pulseloom.defaults import AS_OF
from pulseloom.functions.times import week_start
from pulseloom.plans.prompts import with_prompts
from pulseloom.plans.requests import (
    HISTORY_LENGTH,
    NUTRITION,
    WORKOUT,
    list_recent_plans,
    read_answers,
    read_responses,
)
from pulseloom.plans.validation import ERRORS, WORKOUT_PLAN_TYPE, validate_answers
from pulseloom.profiles.context import read_context
from pulseloom.sources.schemas import ddl
from pulseloom.sources.sinks import AppendTable
from pulseloom.sources.tables import DataDir
from pulseloom.workspace import new_scratch_path, materialize

_PLAN_ID_COLUMNS = {"request_id": "bigint", "user_id": "string"}

AUDIT_COLUMNS = {
    **_PLAN_ID_COLUMNS,
    "plan_type": "string",
    "plan_ts": "timestamp",
    "profile_line": "string",
    "prompt": "string",
    "response": "string",
    "valid": "boolean",
    "error": "string",
}

VALID_PLAN_COLUMNS = {
    WORKOUT: {**_PLAN_ID_COLUMNS, "days": WORKOUT_PLAN_TYPE},
    NUTRITION: {**_PLAN_ID_COLUMNS, "json_text": "string"},
}


def log_answers(answers: DataFrame, context: DataFrame, output_dir: str) -> DataFrame:
    """Validate and append the answers not yet in ``plan_audit``, and return the full audit log.

    Valid plans are also appended to ``workout_plans`` and ``nutrition_plans``. The log is written
    last, so every valid plan it records is already in one of those tables.
    """
    spark = answers.sparkSession

    def get_table(name: str, columns: dict[str, str]) -> AppendTable:
        return AppendTable(spark, f"{output_dir}/{name}", ddl(columns), ["request_id"])

    audit_log = get_table("plan_audit", AUDIT_COLUMNS)
    validated = validate_answers(audit_log.missing(answers)).withColumn(
        "valid", isnull("error")
    )
    # Valid workout plans are stored in typed form, so only meal plans need their JSON text.
    meal_json = when(col("route") == NUTRITION, col("json_text"))
    validated = materialize(
        validated.withColumn("json_text", meal_json), "judged-answers"
    )
    for route, columns in VALID_PLAN_COLUMNS.items():
        valid_plans = validated.filter(col("valid") & (col("route") == route))
        get_table(f"{route}_plans", columns).append(valid_plans.select(*columns))
    audit_log.append_unchecked(
        with_prompts(validated, context)
        .withColumnsRenamed({"route": "plan_type", "received_ts": "plan_ts"})
        .select(*AUDIT_COLUMNS)
    )
    return audit_log.read()


def count_failures(requests: DataFrame) -> DataFrame:
    """Count plan request outcomes by week and plan type, labeling totals over either as ``all``."""
    # Pre-aggregate before the cube expands the rows, so that each answer is validated only once.
    outcomes = (
        validate_answers(requests)
        .groupBy(week_start("received_ts").alias("week"), "route", "method", "error")
        .count()
    )
    conditions = {
        "requests": "true",
        "unanswered": "method IS NULL",
        "recovered": "method = 'recovered'",
        **{
            f"{error}_errors": f"method IS NOT NULL AND error = '{error}'"
            for error in ERRORS
        },
        "valid_plans": "error IS NULL",
    }
    return (
        outcomes.cube("week", "route")
        .agg(
            *(
                expr(f"sum(IF({condition}, count, 0)) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .selectExpr(
            "coalesce(CAST(week AS STRING), 'all') AS week_label",
            "coalesce(route, 'all') AS plan_type",
            *conditions,
            "try_divide(valid_plans, requests - unanswered) AS valid_rate",
        )
    )


def plan_audit_log(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Log each model answer once, with its prompt and validation result, and store the valid plans.

    The result includes only the first line of each prompt; the stored log has the full text.
    """
    output_dir = output_dir or new_scratch_path(spark, "plans")
    answers = read_answers(spark, data_dir)
    return log_answers(answers, read_context(spark, data_dir, as_of), output_dir).drop(
        "prompt"
    )


def audit_history(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    audit_table: str | None = None,
    user_id: str | None = None,
    plan_type: str | None = None,
    length: int = HISTORY_LENGTH,
) -> DataFrame:
    """Return each user's latest ``length`` logged plans, overall and by plan type.

    Each plan includes its prompt and validation result. ``audit_table`` is the path of a
    ``plan_audit`` table and, if given, is the only input read. Otherwise, the answers in the data
    folders are logged first. ``user_id`` and ``plan_type`` (a route or ``all``) filter the result
    to one user or one ranking.
    """
    if audit_table is None:
        scratch_dir = new_scratch_path(spark, "plans")
        plan_audit_log(spark, data_dir, scratch_dir)
        audit_table = f"{scratch_dir}/plan_audit"
    audit_log = (
        spark.read.schema(ddl(AUDIT_COLUMNS))
        .parquet(audit_table)
        .select(*AUDIT_COLUMNS)
    )
    if user_id is not None:
        audit_log = audit_log.filter(col("user_id") == user_id)
    recent_plans = list_recent_plans(audit_log, length)
    return (
        recent_plans.filter(col("type_filter") == plan_type)
        if plan_type
        else recent_plans
    )


def plan_failure_rates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report how often model answers are missing, recovered or invalid, by week and plan type."""
    return count_failures(read_responses(spark, data_dir))
