"""Exercise frequency and user adherence for valid workout plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, expr, inline, try_sum

from pulseloom.functions.body import training_seconds
from pulseloom.functions.times import utc_date
from pulseloom.operators.skew import salted_lookup_join
from pulseloom.plans.requests import WORKOUT, read_answers
from pulseloom.plans.validation import (
    validate_answers,
    normalize_plans,
    explode_plan_days,
)
from pulseloom.sources.schemas import FITNESS_EVENTS
from pulseloom.sources.tables import DataDir, select_valid_entries, read_table


def compare_with_training(answers: DataFrame, events: DataFrame) -> DataFrame:
    """Compare planned and actual training for each plan day in the seven days after its request."""
    requests = answers.withColumn("asked_on", utc_date("received_ts"))
    planned = (
        explode_plan_days(
            validate_answers(requests), "request_id", "user_id", "asked_on"
        )
        .filter("day BETWEEN 1 AND 7")
        .withColumn(
            "days_ahead", expr("CAST(pmod(day - weekday(asked_on) - 2, 7) + 1 AS INT)")
        )
        .groupBy(
            "request_id",
            col("day").alias("plan_day"),
            "user_id",
            date_add("asked_on", "days_ahead").alias("plan_date"),
        )
        .agg(try_sum("total_time").alias("planned_min"))
    )
    actual = (
        select_valid_entries(events, FITNESS_EVENTS)
        .groupBy("user_id", utc_date("event_ts").alias("plan_date"))
        .agg(
            count("*").alias("workout_count"),
            F.sum(training_seconds()).alias("actual_s"),
        )
    )
    candidate_dates = requests.selectExpr(
        "user_id", "explode(sequence(asked_on + 1, asked_on + 7)) AS plan_date"
    )
    joined = salted_lookup_join(
        planned,
        actual,
        ["user_id", "plan_date"],
        spread_by="request_id",
        like=candidate_dates,
    )
    return joined.fillna(0, ["workout_count", "actual_s"]).selectExpr(
        *planned.columns,
        "workout_count",
        "actual_s",
        "actual_s div 60 >= planned_min AS is_met",
    )


def find_frequent_exercises(exercises: DataFrame, min_share: float) -> DataFrame:
    """Return all exercises with at least ``min_share`` of the rows, and none below half that share.

    Names have unbounded cardinality, so each task keeps a fixed-size frequent-items sketch instead
    of a count per name. The sketch's error is at most 4 / max_tracked of all rows, or
    ``min_share`` / 25, and the threshold is midway between the inclusion and exclusion bounds.
    """
    threshold = 0.75 * min_share
    top_k = int(2 / min_share)
    max_tracked = int(100 / min_share)
    sketch = f"approx_top_k(lower(trim(exercise_name)), {top_k}, {max_tracked})"
    return (
        exercises.filter("exercise_pos > 0")
        .agg(expr(sketch).alias("top"), count("*").alias("total"))
        .select("total", inline("top"))
        .filter(col("count") >= threshold * col("total"))
        .selectExpr("item AS exercise", "count AS estimated_count")
    )


def plan_adherence(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Report whether the user met the planned duration on each day of each valid workout plan."""
    answers = read_answers(spark, data_dir, WORKOUT)
    return compare_with_training(answers, read_table(spark, data_dir, FITNESS_EVENTS))


def frequent_exercises_approx(
    spark: SparkSession, data_dir: DataDir, *, min_share: float = 0.01
) -> DataFrame:
    """Return the exercises that the model prescribes most often, with estimated counts."""
    return find_frequent_exercises(normalize_plans(spark, data_dir), min_share)
