"""Approximate population-level statistics, computed from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)

from pulseloom.functions.times import utc_date
from pulseloom.sources.schemas import FITNESS_EVENTS
from pulseloom.sources.tables import (
    DataDir,
    Facts,
    read_facts,
    read_table,
    union_all,
    write_table,
)
from pulseloom.workspace import new_scratch_path

ACTIVE_WINDOW_DAYS = (1, 7, 28)

# A HyperLogLog sketch with 2**14 buckets uses at most 16 KB and has about 0.8% relative error.
SKETCH_PRECISION = 14

VITAL_SIGNS = (
    "heart_rate_bpm",
    "hr_variability",
    "spo2_pct",
    "respiration_rate",
    "skin_temp_c",
    "gsr_us",
)
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def sketch_daily_users(facts: Facts) -> DataFrame:
    """Compute a daily row count and mergeable HLL sketch of active users across all fact tables."""
    activity_df = union_all(
        [
            df.dropna(subset=["user_id", table.time]).select(
                "user_id", utc_date(table.time).alias("activity_date")
            )
            for table, df in facts.items()
        ]
    )
    # Hash the ID first, because the sketch ignores empty strings.
    user_sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_PRECISION)
    return activity_df.groupBy("activity_date").agg(
        count("*").alias("row_count"), user_sketch.alias("users")
    )


def estimate_active_users(sketch_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users in the windows ending on each active day."""
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col("users")))).alias(
            f"users_{days}d"
        )
        for days in ACTIVE_WINDOW_DAYS
    ]
    return (
        sketch_df.withColumn(
            "age", explode(sequence(lit(0), lit(max(ACTIVE_WINDOW_DAYS) - 1)))
        )
        .groupBy(date_add("activity_date", age).alias("activity_date"))
        .agg(F.max(when(age == 0, col("row_count"))).alias("row_count"), *estimates)
        .filter("row_count IS NOT NULL")
    )


def estimate_vital_quantiles(events_df: DataFrame) -> DataFrame:
    """Estimate quantiles of all vital signs per activity in a single pass, then unpivot them."""
    summaries = [
        struct(
            count(vital).alias("value_count"),
            percentile_approx(
                col(vital).cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        ).alias(vital)
        for vital in VITAL_SIGNS
    ]
    return (
        events_df.groupBy(coalesce("activity_type", lit("unknown")).alias("activity"))
        .agg(*summaries)
        .unpivot("activity", list(VITAL_SIGNS), "vital", "summary")
        .filter("summary.value_count > 0")
        .selectExpr(
            "activity",
            "vital",
            "summary.value_count",
            *(
                f"summary.quantiles[{index}] AS {name}"
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def active_users_approx(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Write ``daily_user_sketches`` and use it to estimate daily, 7-day and 28-day active users."""
    output_dir = output_dir or new_scratch_path(spark, "population")
    sketch_df = sketch_daily_users(read_facts(spark, data_dir))
    return estimate_active_users(
        write_table(sketch_df, output_dir, "daily_user_sketches")
    )


def vitals_percentiles_approx(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of six vital signs for each activity."""
    return estimate_vital_quantiles(read_table(spark, data_dir, FITNESS_EVENTS))
