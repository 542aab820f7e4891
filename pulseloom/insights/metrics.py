"""Per-record derived metrics: speed, calories, sleep stages and meal nutrients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode_outer,
    struct,
    try_divide,
    try_multiply,
    try_sum,
    unix_micros,
    when,
)

from pulseloom.functions.json_values import (
    array_elements,
    as_integer,
    as_string,
    is_missing,
    member,
)
from pulseloom.functions.times import MINUTE
from pulseloom.operators.selection import deduplicate_by_id
from pulseloom.sources.csv_layout import NUTRITION_CSV, load_records
from pulseloom.sources.schemas import (
    CSV_LINES,
    FITNESS_EVENTS,
    FOODS,
    MINUTE_EVENTS,
    NUTRIENTS,
    NUTRITION_LOGS,
    SLEEP_SESSIONS,
)
from pulseloom.sources.tables import DataDir, read_table

# Metabolic equivalents (METs) by activity, and the body weight assumed for calorie estimates.
METS = {"walking": 3.5, "running": 8.0, "cycling": 6.0, "strength": 5.0, "yoga": 2.5}
BODY_WEIGHT_KG = 70
KCAL_PER_MET_KG_HOUR = 1.05

ACTIVITIES_WITH_DISTANCE = ("running", "cycling")

# Per-step conversion factors.
METRES_PER_STEP = 0.78
KCAL_PER_STEP = 0.04

# Nominal (start, end) of each sleep stage, as fractions of the session duration.
NOMINAL_STAGES = {"light": (0.0, 0.6), "deep": (0.6, 0.8), "rem": (0.8, 1.0)}

KCAL_PER_GRAM = {"protein_g": 4, "carbs_g": 4, "fat_g": 9}


def derive_workout_metrics(events_df: DataFrame) -> DataFrame:
    activity = col("activity_type")
    hours = col("duration_s") / 3600
    met = coalesce(*(when(activity == name, value) for name, value in METS.items()))
    speed = try_divide(col("distance_m") / 1000, hours)
    calories = met * BODY_WEIGHT_KG * hours * KCAL_PER_MET_KG_HOUR
    return deduplicate_by_id(events_df, "seq").select(
        "seq",
        "event_id",
        "user_id",
        "activity_type",
        when(activity.isin(*ACTIVITIES_WITH_DISTANCE), speed).alias("speed_kmh"),
        calories.try_cast("bigint").alias("met_calories"),
    )


def derive_step_metrics(minute_events_df: DataFrame) -> DataFrame:
    steps = col("step_increment")
    return deduplicate_by_id(minute_events_df, "event_id").select(
        "event_id",
        "user_id",
        bround(steps * METRES_PER_STEP, 2).alias("step_distance_m"),
        bround(steps * KCAL_PER_STEP, 3).alias("step_kcal"),
        steps.alias("cadence_spm"),
        col("activity_type").eqNullSafe("rest").alias("sedentary_flag"),
    )


def derive_sleep_stages(sessions_df: DataFrame) -> DataFrame:
    duration_micros = unix_micros("end_ts") - unix_micros("start_ts")
    light = col("sleep_stage_breakdown.light")
    deep = col("sleep_stage_breakdown.deep")
    stage_percentages = {"light": light, "deep": deep, "rem": 100 - light - deep}
    stages = [
        struct(
            lit(stage).alias("stage"),
            (start * col("minutes")).alias("start_min"),
            (end * col("minutes")).alias("end_min"),
            stage_percentages[stage].alias("stage_pct"),
        )
        for stage, (start, end) in NOMINAL_STAGES.items()
    ]
    return (
        sessions_df.withColumn(
            "minutes", when(duration_micros > 0, duration_micros / MINUTE)
        )
        .select(
            "seq",
            "user_id",
            expr("minutes / 60 AS hours_slept"),
            inline(array(*stages)),
        )
        .select(
            "seq",
            "stage",
            "user_id",
            "hours_slept",
            "start_min",
            "end_min",
            "stage_pct",
        )
    )


def estimate_meal_fat(meals_df: DataFrame) -> DataFrame:
    non_fat_kcal = sum(
        col(name) * KCAL_PER_GRAM[name] for name in ("protein_g", "carbs_g")
    )
    fat_expr = f"IF(leftover < 0, 0, leftover div {KCAL_PER_GRAM['fat_g']})"
    return meals_df.withColumn("leftover", col("calories") - non_fat_kcal).selectExpr(
        "seq",
        "log_id",
        "user_id",
        f"{fat_expr} AS derived_fat_g",
        f"coalesce(fat_g, {fat_expr}) AS filled_fat_g",
    )


def sum_meal_nutrients(meals_df: DataFrame, foods_df: DataFrame) -> DataFrame:
    """Sum the nutrients of each meal's ``food_items``. A missing quantity defaults to one serving.

    No join hint is used: Spark broadcasts the food table automatically if it is small enough.
    """
    item = col("item")
    quantity = member(item, "qty")
    exploded = posexplode_outer(array_elements(col("food_items"))).alias(
        "position", "item"
    )
    items_df = meals_df.select(
        "log_id", "user_id", "calories_kcal", exploded
    ).withColumns(
        {
            "food_name": as_string(member(item, "name")),
            "servings": when(is_missing(quantity), 1).otherwise(as_integer(quantity)),
        }
    )
    return (
        items_df.join(foods_df, "food_name", "left")
        .groupBy("log_id", "user_id")
        .agg(
            count("position").alias("item_count"),
            expr("count(servings, calories) AS matched_count"),
            *(
                try_sum(try_multiply("servings", name)).alias(name)
                for name in NUTRIENTS
            ),
            F.max("calories_kcal").alias("logged_calories"),
        )
    )


def workout_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each workout event's estimated calories and, for distance activities, its speed."""
    return derive_workout_metrics(read_table(spark, data_dir, FITNESS_EVENTS))


def step_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Derive step-based distance, calories and cadence, and a sedentary flag, per minute event."""
    return derive_step_metrics(read_table(spark, data_dir, MINUTE_EVENTS))


def sleep_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return one row per sleep session and stage, with its percentage and nominal start and end."""
    return derive_sleep_stages(read_table(spark, data_dir, SLEEP_SESSIONS))


def meal_macros(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate each meal's fat from the calories not accounted for by protein and carbohydrate."""
    return estimate_meal_fat(read_table(spark, data_dir, NUTRITION_LOGS))


def meal_nutrients(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute seven nutrient totals per meal in the CSV export, using the food lookup table."""
    lines_df = read_table(spark, data_dir, CSV_LINES)
    df = load_records(
        lines_df, NUTRITION_CSV, "log_id", "user_id", "food_items", "calories_kcal"
    )
    return sum_meal_nutrients(df, read_table(spark, data_dir, FOODS))
