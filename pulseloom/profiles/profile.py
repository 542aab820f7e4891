"""Current users and devices. Both tables store every version; the highest ``seq`` is current."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    try_divide,
    when,
)

from pulseloom.defaults import AS_OF
from pulseloom.functions.body import age_by_days, calendar_age, max_heart_rate
from pulseloom.functions.times import to_utc_day
from pulseloom.operators.selection import latest_per_key
from pulseloom.sources.schemas import DEVICES, USERS
from pulseloom.sources.tables import DataDir, read_table

# Coaching defaults for null profile fields.
DEFAULT_GENDER = "unspecified"
DEFAULT_FITNESS_LEVEL = "moderate"
DEFAULT_GOAL = "maintain weight"
DEFAULT_MINUTES = 30


def current_profiles(users: DataFrame, *columns: str) -> DataFrame:
    """Return ``user_id`` and ``columns`` from each user's latest version, excluding empty ids."""
    return _get_latest_versions(users, "user_id", columns)


def current_devices(devices: DataFrame, *columns: str) -> DataFrame:
    """Return ``device_id`` and ``columns`` from each device's latest version."""
    return _get_latest_versions(devices, "device_id", columns)


def _get_latest_versions(
    versions: DataFrame, key: str, columns: tuple[str, ...]
) -> DataFrame:
    valid_versions = versions.filter(col(key) != "").select(
        *dict.fromkeys([key, "seq", *columns])
    )
    return latest_per_key(valid_versions, [key], ["seq"]).select(key, *columns)


def coaching_profiles(users: DataFrame, as_of: datetime) -> DataFrame:
    """Return current profiles with age added and nulls filled with coaching defaults."""
    profiles = current_profiles(
        users,
        "date_of_birth",
        "gender",
        "height_cm",
        "weight_kg_start",
        "fitness_level",
        "goal",
        "goal_type",
        "time_available_minutes",
        "calorie_target",
    )
    return profiles.select(
        "user_id",
        calendar_age(col("date_of_birth"), to_utc_day(as_of)).alias("age"),
        coalesce("gender", lit(DEFAULT_GENDER)).alias("gender"),
        "height_cm",
        col("weight_kg_start").alias("weight_kg"),
        coalesce("fitness_level", lit(DEFAULT_FITNESS_LEVEL)).alias("fitness_level"),
        coalesce("goal", "goal_type", lit(DEFAULT_GOAL)).alias("goal"),
        coalesce("time_available_minutes", lit(DEFAULT_MINUTES)).alias(
            "time_available"
        ),
        "calorie_target",
    )


def heart_rate_limits(users: DataFrame, as_of: datetime) -> DataFrame:
    """Return each user's ``max_hr_estimate``, which is null if the date of birth is missing."""
    max_hr = max_heart_rate(col("date_of_birth"), to_utc_day(as_of))
    profiles = current_profiles(users, "date_of_birth")
    return profiles.select("user_id", max_hr.alias("max_hr_estimate"))


def derive_physiology(users: DataFrame, as_of: datetime) -> DataFrame:
    profiles = current_profiles(users, "date_of_birth", "height_cm", "weight_kg_start")
    birth_date = col("date_of_birth")
    as_of_date = to_utc_day(as_of)
    height_m = when(col("height_cm") > 0, col("height_cm") / 100)
    height_m_squared = height_m * height_m
    return profiles.select(
        "user_id",
        age_by_days(birth_date, as_of_date).alias("age"),
        max_heart_rate(birth_date, as_of_date).alias("max_hr_estimate"),
        try_divide("weight_kg_start", height_m_squared).alias("bmi"),
        bround(25 * height_m_squared, 1).alias("weight_at_bmi_25"),
    )


def list_owned_devices(devices: DataFrame) -> DataFrame:
    return (
        current_devices(devices, "user_id")
        .filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            sort_array(collect_list("device_id")).alias("device_ids"),
            count("*").alias("device_count"),
        )
    )


def user_profile(
    spark: SparkSession, data_dir: DataDir, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user's current profile, with their age and coaching defaults filled in."""
    return coaching_profiles(read_table(spark, data_dir, USERS), as_of)


def user_physiology(
    spark: SparkSession, data_dir: DataDir, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each user's age in 365-day years, estimated maximum heart rate and BMI metrics."""
    return derive_physiology(read_table(spark, data_dir, USERS), as_of)


def user_devices(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the sorted ids of the devices that each user currently owns."""
    return list_owned_devices(read_table(spark, data_dir, DEVICES))
