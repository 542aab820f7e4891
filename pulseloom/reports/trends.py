"""Week-over-week trends in the weekly measures."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, lag, nullifzero, try_divide, unix_date, when

from pulseloom.reports.weekly import WEEK_KEY, weekly_summary
from pulseloom.sources.tables import DataDir


def compare_weeks(weeks: DataFrame) -> DataFrame:
    """Compute changes from the previous calendar week and four-week rolling averages.

    The weekly summary can have gaps, so both use day offsets instead of row offsets.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    four_week_window = user_window.rangeBetween(-21, 0)
    is_consecutive = lag("day").over(user_window) == col("day") - 7

    def lag_week(measure: str) -> Column:
        return when(is_consecutive, lag(measure).over(user_window))

    def diff(measure: str) -> Column:
        return col(measure) - lag_week(measure)

    return weeks.withColumn("day", unix_date("week_start")).select(
        *WEEK_KEY,
        "step_increment",
        diff("step_increment").alias("step_change"),
        diff("workout_count").alias("workout_change"),
        diff("calories").alias("calorie_change"),
        try_divide(diff("step_increment"), lag_week("step_increment")).alias(
            "step_growth"
        ),
        avg("step_increment").over(four_week_window).alias("steps_4w"),
        avg(nullifzero("avg_sleep_quality"))
        .over(four_week_window)
        .alias("sleep_quality_4w"),
    )


def weekly_trends(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return week-over-week changes in steps, workouts and calories, plus four-week averages."""
    return compare_weeks(weekly_summary(spark, data_dir))
