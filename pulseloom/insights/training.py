"""Training analytics: workout sessions, step streaks, heart rate zones and peer rankings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    expr,
    lag,
    lit,
    max_by,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from pulseloom.defaults import AS_OF
from pulseloom.functions.body import training_seconds
from pulseloom.functions.times import MINUTE, SECOND, to_utc_day, utc_date, week_start
from pulseloom.operators.skew import salted_lookup_join
from pulseloom.operators.timeline import Timeline, running_max, running_sum
from pulseloom.profiles.profile import current_profiles, heart_rate_limits
from pulseloom.sources.schemas import FITNESS_EVENTS, USERS
from pulseloom.sources.tables import DataDir, select_valid_entries, read_table
from pulseloom.workspace import materialize

MAX_SESSION_GAP_MINUTES = 30
DAILY_STEP_GOAL = 5000

# Lower bounds of zones 1 to 5, as percentages of the maximum heart rate.
ZONE_THRESHOLDS = (50, 60, 70, 80, 90)
UNKNOWN_ZONE = -1


def sessionize_events(
    events_df: DataFrame, max_pause_minutes: int = MAX_SESSION_GAP_MINUTES
) -> DataFrame:
    """Group events that overlap or are at most ``max_pause_minutes`` apart into sessions.

    The running maximum end time of the preceding events determines both whether an event starts
    a new session and how much non-overlapping time it adds.
    """
    start = unix_micros("event_ts")
    intervals_df = events_df.dropna(subset=["user_id", "event_ts"]).withColumns(
        {"start": start, "end": start + training_seconds() * SECOND}
    )
    is_new_session = expr(
        f"covered IS NULL OR start > covered + {max_pause_minutes * MINUTE}"
    )
    sessionized_df = (
        Timeline.of(intervals_df, ["user_id"], ["start", "seq"], drop_copies=True)
        .running(covered=running_max(col("end")), include_current=False)
        .running(opened=running_max(when(is_new_session, col("start"))))
        .to_frame()
    )
    return sessionized_df.groupBy(
        "user_id", timestamp_micros("opened").alias("session_start")
    ).agg(
        timestamp_micros(F.max("end")).alias("session_end"),
        count("*").alias("event_count"),
        zeroifnull(F.sum("step_increment")).alias("steps"),
        expr(
            f"sum(greatest(end - greatest(start, covered), 0)) / {SECOND} AS active_s"
        ),
        F.max("heart_rate_bpm").alias("peak_hr"),
    )


def find_step_streaks(
    events_df: DataFrame, as_of: datetime, goal: int = DAILY_STEP_GOAL
) -> DataFrame:
    """Compute each user's number of days meeting ``goal``, longest streak and current streak.

    The current streak is measured through the day before ``as_of``.
    """
    daily_df = (
        select_valid_entries(events_df, FITNESS_EVENTS)
        .groupBy("user_id", utc_date("event_ts").alias("day"))
        .agg((zeroifnull(F.sum("step_increment")) >= goal).alias("at_goal"))
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    goal_day = when(col("at_goal"), col("day"))
    continues_streak = lag(goal_day).over(user_window).eqNullSafe(date_sub("day", 1))
    is_last_full_day = col("day") == lit(to_utc_day(as_of) - timedelta(days=1))
    return (
        daily_df.withColumn("opens", when(~continues_streak, goal_day))
        .withColumn("since", when(col("at_goal"), F.max("opens").over(user_window)))
        .withColumn("streak", expr("coalesce(datediff(day, since) + 1L, 0)"))
        .groupBy("user_id")
        .agg(
            count("*").alias("active_days"),
            count_if("at_goal").alias("goal_days"),
            F.max("streak").alias("longest_streak"),
            max_by("since", struct("streak", "day")).alias("longest_start"),
            F.max(when(is_last_full_day, col("streak")).otherwise(0)).alias(
                "current_streak"
            ),
        )
    )


def split_time_by_zone(
    events_df: DataFrame, users_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute weekly training time per heart rate zone.

    Events are pre-aggregated by heart rate, so even the most active user contributes only a few
    hundred rows per week to the profile join.
    """
    heart_rate_totals_df = (
        select_valid_entries(events_df, FITNESS_EVENTS)
        .groupBy(
            "user_id", week_start("event_ts").alias("week_start"), "heart_rate_bpm"
        )
        .agg(count("*").alias("events"), F.sum(training_seconds()).alias("seconds"))
    )
    zone_flags = [
        f"bigint(heart_rate_bpm * 100 >= max_hr_estimate * {t})"
        for t in ZONE_THRESHOLDS
    ]
    zone = expr(f"coalesce({' + '.join(zone_flags)}, {UNKNOWN_ZONE})")
    weekly_seconds = F.sum("zone_s").over(Window.partitionBy("user_id", "week_start"))
    return (
        heart_rate_totals_df.join(heart_rate_limits(users_df, as_of), "user_id", "left")
        .groupBy("user_id", "week_start", zone.alias("hr_zone"))
        .agg(F.sum("events").alias("event_count"), F.sum("seconds").alias("zone_s"))
        .withColumn("time_share", try_divide("zone_s", weekly_seconds))
    )


def rank_among_peers(events_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Compute exact rank, percentile rank and median of weekly steps within each goal type.

    A single peer group can contain most users, so a window partitioned by group would be skewed.
    Ranks are instead derived from a cumulative histogram of step totals and joined back.
    """
    keys = ["week_start", "peer_group"]
    peer_group = coalesce("goal_type", lit("unknown")).alias("peer_group")
    weekly_df = materialize(
        select_valid_entries(events_df, FITNESS_EVENTS)
        .groupBy("user_id", week_start("event_ts").alias("week_start"))
        .agg(zeroifnull(F.sum("step_increment")).alias("steps"))
        .join(current_profiles(users_df, "goal_type"), "user_id", "left")
        .select("user_id", "week_start", peer_group, "steps"),
        "weekly-steps",
    )
    histogram_df = weekly_df.groupBy(*keys, "steps").agg(count("*").alias("tied"))
    cumulative_df = (
        Timeline.of(histogram_df, keys, ["steps"], like=weekly_df)
        .running(up_to=running_sum(col("tied")))
        .to_frame()
    )
    sizes_df = weekly_df.groupBy(*keys).agg(count("*").alias("peer_count"))
    ranks_df = salted_lookup_join(
        cumulative_df, sizes_df, keys, spread_by="steps", like=weekly_df
    )
    medians_df = (
        ranks_df.filter("peer_count BETWEEN 2 * (up_to - tied) AND 2 * up_to")
        .groupBy(*keys)
        .agg(avg("steps").alias("peer_median"))
    )
    stats_df = salted_lookup_join(
        ranks_df, medians_df, keys, spread_by="steps", like=weekly_df
    )
    return salted_lookup_join(
        weekly_df, stats_df, [*keys, "steps"], spread_by="user_id"
    ).selectExpr(
        *weekly_df.columns,
        "peer_count",
        "peer_count - up_to + 1 AS step_rank",
        "(up_to - tied) / peer_count AS share_below",
        "peer_median",
    )


def workout_sessions(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    max_pause_minutes: int = MAX_SESSION_GAP_MINUTES,
) -> DataFrame:
    """Sessionize fitness events into workouts, counting overlapping time only once."""
    return sessionize_events(
        read_table(spark, data_dir, FITNESS_EVENTS), max_pause_minutes
    )


def step_goal_streaks(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    as_of: datetime = AS_OF,
    goal: int = DAILY_STEP_GOAL,
) -> DataFrame:
    """Count the total and consecutive days on which each user met the daily step goal."""
    return find_step_streaks(read_table(spark, data_dir, FITNESS_EVENTS), as_of, goal)


def heart_rate_zones(
    spark: SparkSession, data_dir: DataDir, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute weekly training time per user and zone, based on estimated maximum heart rate."""
    events_df = read_table(spark, data_dir, FITNESS_EVENTS)
    return split_time_by_zone(events_df, read_table(spark, data_dir, USERS), as_of)


def peer_benchmarks(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank each user's weekly steps among that week's active users with the same goal type."""
    events_df = read_table(spark, data_dir, FITNESS_EVENTS)
    return rank_among_peers(events_df, read_table(spark, data_dir, USERS))
