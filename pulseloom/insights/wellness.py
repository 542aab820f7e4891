"""Analyze relationships between training, sleep, nutrition and self-reported feedback."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    expr,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from pulseloom.functions.body import training_seconds
from pulseloom.functions.statistics import variance
from pulseloom.functions.times import DAY, utc_date
from pulseloom.operators.as_of import RangeSum, as_of_join, range_join
from pulseloom.operators.timeline import running_last, running_max
from pulseloom.profiles.profile import current_profiles
from pulseloom.sources.schemas import (
    FACTS,
    FEEDBACK_EVENTS,
    FITNESS_EVENTS,
    NUTRITION_LOGS,
    SLEEP_SESSIONS,
    USERS,
    StreamedTable,
)
from pulseloom.sources.tables import (
    DataDir,
    Facts,
    select_valid_entries,
    read_facts,
    read_table,
    union_all,
)

MACROS = ("protein", "carbs", "fat")

# Fact columns to correlate, mapped to their daily aggregate functions.
DAILY_MEASURES = {
    FITNESS_EVENTS: {"duration_s": "sum", "step_increment": "sum"},
    SLEEP_SESSIONS: {"quality": "avg"},
    NUTRITION_LOGS: {"calories": "sum"},
    FEEDBACK_EVENTS: {"energy": "avg", "perceived_exertion": "avg"},
}
CORRELATED_PAIRS = {
    "duration_exertion": ("duration_s", "perceived_exertion"),
    "sleep_energy": ("quality", "energy"),
    "steps_calories": ("step_increment", "calories"),
}
MIN_CORRELATED_DAYS = 3


def _with_entry_date(df: DataFrame, table: StreamedTable, date_col: str) -> DataFrame:
    return select_valid_entries(df, table).withColumn(date_col, utc_date(table.time))


def compute_energy_balance(
    meals_df: DataFrame, events_df: DataFrame, users_df: DataFrame
) -> DataFrame:
    intake_df = _with_entry_date(meals_df, NUTRITION_LOGS, "log_date").withColumn(
        "meal", lit(1)
    )
    expenditure_df = _with_entry_date(events_df, FITNESS_EVENTS, "log_date")
    sum_cols = {
        "meals": "meal",
        "calories_in": "calories",
        "calories_out": "calories_burned",
    }
    sum_cols |= {macro: f"{macro}_g" for macro in MACROS}
    daily_df = (
        union_all([intake_df, expenditure_df])
        .groupBy("user_id", "log_date")
        .agg(
            *(
                zeroifnull(F.sum(column)).alias(name)
                for name, column in sum_cols.items()
            )
        )
    )
    window_3d = Window.partitionBy("user_id").orderBy("day").rangeBetween(-2, 0)
    return (
        daily_df.join(current_profiles(users_df, "calorie_target"), "user_id", "left")
        .withColumn("day", unix_date("log_date"))
        .select(
            "user_id",
            "log_date",
            "meals",
            "calories_in",
            "calories_out",
            expr("calories_in - calories_out AS net_calories"),
            expr("IF(meals > 0, calories_in - calorie_target, NULL) AS target_gap"),
            *(F.sum(macro).over(window_3d).alias(f"{macro}_3d") for macro in MACROS),
        )
    )


def enrich_sleep_sessions(
    sleep_df: DataFrame, events_df: DataFrame, feedback_df: DataFrame
) -> DataFrame:
    """Enrich sessions with the prior 24 hours' training and the next day's first energy rating."""
    valid_df = sleep_df.filter("user_id IS NOT NULL AND end_ts > start_ts")
    return _aggregate_prior_training(valid_df, events_df).join(
        _get_next_day_energy(valid_df, feedback_df), "seq"
    )


def _aggregate_prior_training(sleep_df: DataFrame, events_df: DataFrame) -> DataFrame:
    # End the range one microsecond early to exclude the sleep start timestamp.
    probe_df = sleep_df.selectExpr(
        "seq", "user_id", "quality", "unix_micros(start_ts) - 1 AS at"
    )
    workouts_df = events_df.filter("user_id IS NOT NULL").select(
        "seq",
        "user_id",
        unix_micros("event_ts").alias("at"),
        lit(1).alias("workout"),
        training_seconds().alias("seconds"),
        "step_increment",
    )
    sum_cols = {
        "workout_count": "workout",
        "training_s": "seconds",
        "steps": "step_increment",
    }
    joined_df = range_join(
        probe_df,
        workouts_df,
        ["user_id"],
        sums={name: RangeSum(column, DAY - 1) for name, column in sum_cols.items()},
        as_of={"last_at": running_max(when(isnotnull("workout"), col("at")))},
        drop_copies=True,
    )
    last_workout_expr = (
        "IF(workout_count > 0, timestamp_micros(last_at), NULL) AS last_workout_ts"
    )
    return joined_df.selectExpr(
        "seq", "user_id", "quality", *sum_cols, last_workout_expr
    )


def _get_next_day_energy(sleep_df: DataFrame, feedback_df: DataFrame) -> DataFrame:
    probe_df = sleep_df.selectExpr("seq", "user_id", "-unix_micros(end_ts) AS at")
    energy_df = feedback_df.filter(
        "user_id IS NOT NULL AND energy IS NOT NULL"
    ).selectExpr(
        "-seq AS seq",
        "user_id",
        "-unix_micros(event_ts) AS at",
        "struct(-unix_micros(event_ts) AS at, energy) AS report",
    )
    joined_df = as_of_join(
        probe_df, energy_df, ["user_id"], {"next": running_last(col("report"))}
    )
    next_energy_expr = f"IF(at - next.at < {DAY}, next.energy, NULL)"
    return joined_df.selectExpr("seq", f"{next_energy_expr} AS next_energy")


def correlate_daily_measures(facts: Facts) -> DataFrame:
    """Compute the Pearson correlation per user and measure pair, over days with both values."""
    daily_aggs = [
        expr(f"double({agg_func}({column})) AS {column}")
        for measures in DAILY_MEASURES.values()
        for column, agg_func in measures.items()
    ]
    pairs = ", ".join(
        f"'{name}', {x}, {y}" for name, (x, y) in CORRELATED_PAIRS.items()
    )
    # Unlike ``corr``, this returns null instead of raising an error when a measure is constant.
    pearson = try_divide(covar_pop("x", "y"), sqrt(variance("x") * variance("y")))
    return (
        union_all([_with_entry_date(facts[table], table, "day") for table in FACTS])
        .groupBy("user_id", "day")
        .agg(*daily_aggs)
        .selectExpr(
            "user_id", f"stack({len(CORRELATED_PAIRS)}, {pairs}) AS (pair_name, x, y)"
        )
        .filter("x IS NOT NULL AND y IS NOT NULL")
        .groupBy("user_id", "pair_name")
        .agg(
            count("*").alias("day_count"),
            when(count("*") >= MIN_CORRELATED_DAYS, F.round(pearson, 9)).alias(
                "correlation"
            ),
        )
    )


def daily_energy_balance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each user's daily intake to workout calories and target, with 3-day macro totals."""
    tables = (NUTRITION_LOGS, FITNESS_EVENTS, USERS)
    return compute_energy_balance(
        *(read_table(spark, data_dir, table) for table in tables)
    )


def sleep_after_training(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each sleep session with the training before it and the energy reported after it."""
    tables = (SLEEP_SESSIONS, FITNESS_EVENTS, FEEDBACK_EVENTS)
    return enrich_sleep_sessions(
        *(read_table(spark, data_dir, table) for table in tables)
    )


def wellness_correlations(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Correlate each user's daily training, sleep, nutrition and feedback measures."""
    return correlate_daily_measures(read_facts(spark, data_dir))
