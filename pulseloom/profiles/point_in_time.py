"""Point-in-time user context for each plan request, with no leakage of future data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_set,
    date_add,
    datediff,
    explode,
    min_by,
    sequence,
    timestamp_micros,
    when,
)

from pulseloom.functions.times import DAY, utc_date
from pulseloom.operators.as_of import RangeSum, range_join
from pulseloom.operators.skew import salted_lookup_join
from pulseloom.operators.timeline import running_last
from pulseloom.plans.requests import filter_plan_requests
from pulseloom.profiles.context import (
    ACTIVITY_DAYS,
    MEAL_DAYS,
    RECENT_RATINGS,
    favorite_first,
)
from pulseloom.sources.schemas import (
    API_REQUESTS,
    FEEDBACK_EVENTS,
    FITNESS_EVENTS,
    NUTRITION_LOGS,
)
from pulseloom.sources.tables import DataDir, read_table, union_all
from pulseloom.workspace import materialize


def rebuild_context(
    requests: DataFrame, events: DataFrame, feedback: DataFrame, meals: DataFrame
) -> DataFrame:
    """Compute recent steps, favorite activity, ratings and meals as of each ``received_ts``."""
    probes = requests.selectExpr(
        "user_id", "unix_micros(received_ts) AS at", "request_id AS seq"
    )
    ratings_expr = f"struct({', '.join(RECENT_RATINGS.values())}) AS ratings"

    def to_timeline(df: DataFrame, time_col: str, *exprs: str) -> DataFrame:
        return df.selectExpr("user_id", f"unix_micros({time_col}) AS at", "seq", *exprs)

    facts = union_all(
        [
            to_timeline(events, "event_ts", "step_increment"),
            to_timeline(meals, "log_ts", "1 AS meal", "calories"),
            to_timeline(feedback, "event_ts", ratings_expr),
        ]
    )
    totals = range_join(
        probes,
        facts.filter("user_id IS NOT NULL"),
        ["user_id"],
        sums={
            "steps": RangeSum("step_increment", ACTIVITY_DAYS * DAY),
            "recent_meals": RangeSum("meal", MEAL_DAYS * DAY),
            "recent_calories": RangeSum("calories", MEAL_DAYS * DAY),
        },
        as_of={"last_ratings": running_last(col("ratings"))},
    )
    return totals.join(
        _find_favorite_activities(probes, events), "seq", "left"
    ).selectExpr(
        "seq AS request_id",
        "user_id",
        "timestamp_micros(at) AS received_ts",
        f"steps div {ACTIVITY_DAYS} AS recent_steps_avg",
        "favorite_activity",
        *(
            f"last_ratings.{rating} AS {name}"
            for name, rating in RECENT_RATINGS.items()
        ),
        "recent_meals",
        "recent_calories",
    )


def _find_favorite_activities(probes: DataFrame, events: DataFrame) -> DataFrame:
    """Find the most frequent activity in each probe's window, using exact counts of candidates."""
    dated_probes = probes.withColumn("day", utc_date(timestamp_micros("at")))
    lookup = _find_favorite_candidates(events, dated_probes)
    joined = salted_lookup_join(
        dated_probes, lookup, ["user_id", "day"], spread_by="seq", how="inner"
    )
    candidates = materialize(joined.drop("day"), "possible-favorites")
    occurrences = events.filter("user_id IS NOT NULL").selectExpr(
        "user_id", "activity_type", "unix_micros(event_ts) AS at", "seq", "1 AS event"
    )
    counts = range_join(
        candidates,
        occurrences,
        ["user_id", "activity_type"],
        sums={"events": RangeSum("event", ACTIVITY_DAYS * DAY)},
    )
    favorite = min_by("activity_type", favorite_first(col("events")))
    return (
        counts.filter("events > 0")
        .groupBy("seq")
        .agg(favorite.alias("favorite_activity"))
    )


def _find_favorite_candidates(events: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the candidate favorite activities for each user and ``day`` in ``probes``.

    Activity types have unbounded cardinality, so pairing each request with each type could grow
    quadratically. A window ending on ``day`` covers six full days and two partial days, which gives
    lower and upper bounds on each activity's count. An activity is pruned if its upper bound ranks
    behind another's lower bound.
    """
    is_full_day = datediff("day", "event_date").between(1, ACTIVITY_DAYS - 1)
    probe_days = probes.groupBy("user_id").agg(collect_set("day").alias("days"))
    window_end_dates = sequence("event_date", date_add("event_date", ACTIVITY_DAYS))
    daily = (
        events.dropna(subset=["user_id", "event_ts"])
        .groupBy("user_id", "activity_type", utc_date("event_ts").alias("event_date"))
        .count()
    )
    # Pre-aggregation leaves one row per user, day and activity, regardless of event volume.
    daily = materialize(daily, "daily-activities")
    bounds = (
        salted_lookup_join(
            daily, probe_days, ["user_id"], spread_by="activity_type", how="inner"
        )
        .withColumn("day", explode(array_intersect("days", window_end_dates)))
        .groupBy("user_id", "day", "activity_type")
        .agg(
            favorite_first(F.sum(when(is_full_day, col("count")).otherwise(0))).alias(
                "at_worst"
            ),
            favorite_first(F.sum("count")).alias("at_best"),
        )
    )
    pruning_threshold = F.min("at_worst").over(Window.partitionBy("user_id", "day"))
    return (
        bounds.withColumn("to_beat", pruning_threshold)
        .filter("at_best <= to_beat")
        .select("user_id", "day", "activity_type")
    )


def context_at_request(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rebuild the recent-activity context of each historical plan request as of its timestamp."""
    return rebuild_context(
        filter_plan_requests(read_table(spark, data_dir, API_REQUESTS)),
        read_table(spark, data_dir, FITNESS_EVENTS),
        read_table(spark, data_dir, FEEDBACK_EVENTS),
        read_table(spark, data_dir, NUTRITION_LOGS),
    )
