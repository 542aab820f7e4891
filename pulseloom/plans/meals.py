"""Daily nutrient totals for generated meal plans."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    posexplode,
    size,
    when,
)

from pulseloom.functions.evaluation import with_pushdown_barrier
from pulseloom.functions.json_values import (
    accept_repeated_members,
    as_number,
    is_object,
    member,
    opens_object,
)
from pulseloom.operators.skew import salted_lookup_join
from pulseloom.plans.recovery import recover_json
from pulseloom.plans.requests import NUTRITION, read_answers
from pulseloom.profiles.profile import current_profiles
from pulseloom.sources.schemas import USERS, ddl
from pulseloom.sources.tables import DataDir, read_table

PLAN_DAYS = ("day1", "day2", "day3")
MAIN_MEALS = ("breakfast", "lunch", "dinner")
MEALS = (*MAIN_MEALS, "snacks")
ITEM_NUTRIENTS = ("calories", "protein", "carbs", "fat")

_PLAN_SCHEMA = ddl(
    dict.fromkeys(PLAN_DAYS, f"struct<{ddl(dict.fromkeys(MEALS, 'variant'))}>")
)


def aggregate_meal_days(answers: DataFrame, users: DataFrame) -> DataFrame:
    """Return three rows of daily totals per answer that contains JSON, even if days are missing."""
    accept_repeated_members(answers.sparkSession)
    plan_text = col("plan_text")
    daily_totals = (
        recover_json(answers)
        .select(
            "request_id",
            "user_id",
            with_pushdown_barrier(col("json_text")).alias("plan_text"),
        )
        .filter(plan_text.isNotNull())
        .withColumn(
            "plan", when(opens_object(plan_text), from_json(plan_text, _PLAN_SCHEMA))
        )
        .select(
            "request_id",
            "user_id",
            posexplode(array(*(f"plan.{day}" for day in PLAN_DAYS))).alias(
                "position", "day"
            ),
        )
        .withColumns({meal: _parse_meal_items(col(f"day.{meal}")) for meal in MEALS})
        .withColumn("items", concat(*MEALS))
        .select(
            "request_id",
            expr("position + 1L AS plan_day"),
            "user_id",
            size("items").cast("bigint").alias("item_count"),
            sum((size(meal) == 0).cast("bigint") for meal in MAIN_MEALS).alias(
                "empty_meals"
            ),
            *(_sum_nutrient(nutrient).alias(nutrient) for nutrient in ITEM_NUTRIENTS),
        )
    )
    calorie_targets = current_profiles(users, "calorie_target")
    return salted_lookup_join(
        daily_totals, calorie_targets, ["user_id"], spread_by="request_id", like=answers
    ).selectExpr(
        *daily_totals.columns,
        "IF(item_count > 0, calories - calorie_target, NULL) AS target_gap",
    )


def _parse_meal_items(meal: Column) -> Column:
    """Return the JSON objects in a meal's array, treating a single object as a one-item array."""
    items = coalesce(meal.try_cast("array<variant>"), array(meal))
    return F.filter(items, is_object)


def _sum_nutrient(nutrient: str) -> Column:
    def add_item(total: Column, item: Column) -> Column:
        return total + coalesce(as_number(member(item, nutrient)), lit(0.0))

    return aggregate("items", lit(0.0), add_item)


def meal_plan_days(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each plan day's nutrient totals, empty meal count and gap to the calorie target."""
    answers = read_answers(spark, data_dir, NUTRITION)
    return aggregate_meal_days(answers, read_table(spark, data_dir, USERS))
