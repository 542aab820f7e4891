"""Plan requests to the coaching service: user resolution and per-user plan history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull, lit, when

from pulseloom.operators.selection import top_n_per_key, latest_per_key
from pulseloom.operators.skew import salted_lookup_join
from pulseloom.profiles.profile import current_profiles
from pulseloom.sources.schemas import API_REQUESTS, USERS, Table
from pulseloom.sources.tables import (
    DataDir,
    find_table,
    read_table,
    read_table_or_empty,
    repartition_small_scan,
    union_all,
    write_table,
)
from pulseloom.workspace import cached, new_scratch_path

PLAN_ROUTES = WORKOUT, NUTRITION = "workout", "nutrition"
HISTORY_LENGTH = 10

# ``generate_plans`` appends one row per model call, with either a response or a failure.
PLAN_ANSWERS = Table(
    "plan_answers",
    {
        "request_id": "bigint",
        "user_id": "string",
        "route": "string",
        "received_ts": "timestamp",
        "prompt": "string",
        "response": "string",
        "failure": "string",
    },
)


def filter_plan_requests(requests: DataFrame, *routes: str) -> DataFrame:
    """Filter requests to the given routes, defaulting to all plan routes."""
    return requests.filter(col("route").isin(*(routes or PLAN_ROUTES))).drop("payload")


def select_final_attempts(attempts: DataFrame) -> DataFrame:
    """Deduplicate ``PLAN_ANSWERS`` rows by request, preferring a response over a failure."""
    return latest_per_key(attempts, ["request_id"], ["response", "failure"])


def _read_plan_requests(
    spark: SparkSession, data_dir: DataDir, *routes: str
) -> DataFrame:
    if not find_table(spark, data_dir, PLAN_ANSWERS):
        return filter_plan_requests(read_table(spark, data_dir, API_REQUESTS), *routes)
    logged = read_table_or_empty(spark, data_dir, API_REQUESTS).withColumn(
        "origin", lit(0)
    )
    generated = read_table(spark, data_dir, PLAN_ANSWERS).withColumn("origin", lit(1))
    combined = filter_plan_requests(
        union_all([logged, generated.drop("prompt", "failure")]), *routes
    )
    prioritized = combined.withColumn(
        "origin", when(isnotnull("response"), col("origin"))
    )
    return latest_per_key(prioritized, ["request_id"], ["origin", "response"]).drop(
        "origin"
    )


def read_responses(spark: SparkSession, data_dir: DataDir, *routes: str) -> DataFrame:
    """Read all plan requests and their ``response``, if any, partitioned for parallel parsing.

    An answer that ``generate_plans`` wrote to a data folder overrides the service's own response.
    """
    requests = _read_plan_requests(spark, data_dir, *routes)
    return (
        requests
        if find_table(spark, data_dir, PLAN_ANSWERS)
        else repartition_small_scan(requests)
    )


def read_answers(spark: SparkSession, data_dir: DataDir, *routes: str) -> DataFrame:
    """Read the plan requests with a non-null response, including empty strings."""
    return read_responses(spark, data_dir, *routes).filter("response IS NOT NULL")


def join_user_data(requests: DataFrame, user_data: DataFrame) -> DataFrame:
    """Left join ``user_data`` on ``user_id`` and flag matched requests with ``is_known``."""
    known_users = user_data.withColumn("is_known", lit(True))
    joined = salted_lookup_join(
        requests, known_users, ["user_id"], spread_by="request_id"
    )
    return joined.fillna({"is_known": False})


def resolve_requests(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Join each request to its user's current profile version. User IDs must match exactly."""
    profiles = current_profiles(users, "seq").withColumnRenamed("seq", "profile_seq")
    resolved = join_user_data(requests, profiles)
    return resolved.select("request_id", "user_id", "route", "is_known", "profile_seq")


def list_recent_plans(answers: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Return each user's latest plans per type and across ``all`` types, including invalid plans.

    The overall ranking is derived from the per-type top N, so the full history is ranked only once.
    """
    newest_first = [desc("plan_ts"), desc("request_id")]
    plans = answers.withColumnsRenamed({"route": "plan_type", "received_ts": "plan_ts"})
    by_type = top_n_per_key(
        plans, ["user_id", "plan_type"], newest_first, length, "in_type"
    )
    ranked = top_n_per_key(
        by_type, ["user_id"], newest_first, length * len(PLAN_ROUTES), "overall"
    )
    return ranked.selectExpr(
        "user_id",
        "stack(2, 'all', overall, plan_type, in_type) AS (type_filter, recency)",
        *(name for name in plans.columns if name != "user_id"),
    ).filter(col("recency") <= length)


def resolve_users(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Split plan requests into ``known_requests`` and ``unknown_requests``; return their union."""
    output_dir = output_dir or new_scratch_path(spark, "requests")
    requests = filter_plan_requests(read_table(spark, data_dir, API_REQUESTS))
    with cached(
        resolve_requests(requests, read_table(spark, data_dir, USERS))
    ) as resolved:
        known = write_table(resolved.filter("is_known"), output_dir, "known_requests")
        unknown = write_table(
            resolved.filter("NOT is_known"), output_dir, "unknown_requests"
        )
    return known.unionByName(unknown)


def plan_history(
    spark: SparkSession, data_dir: DataDir, *, length: int = HISTORY_LENGTH
) -> DataFrame:
    """Return each user's latest ``length`` plans, overall and by plan type."""
    answers = _read_plan_requests(spark, data_dir).filter("response IS NOT NULL")
    return list_recent_plans(answers, length)
