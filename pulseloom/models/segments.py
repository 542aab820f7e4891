"""K-means segmentation of users by workout frequency, duration, intensity and activity mix."""

import math
from dataclasses import asdict, dataclass, replace
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    expr,
    get,
    sqrt,
)

from pulseloom.functions.statistics import variance
from pulseloom.functions.times import utc_date
from pulseloom.sources.documents import load_document, save_document
from pulseloom.sources.schemas import FITNESS_EVENTS
from pulseloom.sources.tables import DataDir, select_valid_entries, read_table
from pulseloom.workspace import cached, new_scratch_path, materialize

# Features averaged over a user's events, mapped to their per-event SQL expressions.
EVENT_MEANS = {
    "mean_duration_s": "duration_s",
    "mean_hr": "heart_rate_bpm",
    "run_share": "int(activity_type = 'running')",
    "cycle_share": "int(activity_type = 'cycling')",
    "gym_share": "int(activity_type IN ('strength', 'yoga'))",
}
HABIT_FEATURES = ("events_per_day", *EVENT_MEANS)

USERS_PER_TASK = 25_000
MAX_TASKS = 10_000

# Maximum number of k-means attempts. A fit with an empty cluster is retried with a new seed.
MAX_STARTS = 5


@dataclass(frozen=True)
class Segmentation:
    """Per-feature scale factors (0 for constant features) and centroids in the scaled space."""

    scales: list[float]
    centres: list[list[float]]

    def point(self) -> Column:
        """Return a user's scaled features as an array column."""
        return array(
            *(
                col(n) * scale
                for n, scale in zip(HABIT_FEATURES, self.scales, strict=True)
            )
        )

    def distances(self) -> Column:
        """Return a user's Euclidean distance to each centroid as an array column."""

        def distance_to(centroid: list[float]) -> Column:
            terms = zip(HABIT_FEATURES, self.scales, centroid, strict=True)
            squares = [
                f"pow({name} * {scale:.17e} - {coord:.17e}, 2)"
                for name, scale, coord in terms
            ]
            return expr(f"sqrt({' + '.join(squares)})")

        return array(*map(distance_to, self.centres))

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Assign each user to the ``segment`` with the nearest centroid."""
        return features_df.withColumn("distances", self.distances()).selectExpr(
            *features_df.columns,
            "array_position(distances, array_min(distances)) - 1 AS segment",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_document(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**load_document(spark, path))


def build_habit_features(events: DataFrame) -> DataFrame:
    """Aggregate events into one row of ``HABIT_FEATURES`` per user. Missing values count as 0."""
    return (
        select_valid_entries(events, FITNESS_EVENTS)
        .groupBy("user_id")
        .agg(
            (count("*") / count_distinct(utc_date("event_ts"))).alias("events_per_day"),
            *(
                expr(f"avg(coalesce({sql}, 0)) AS {name}")
                for name, sql in EVENT_MEANS.items()
            ),
        )
    )


def fit_segments(features_df: DataFrame, k: int) -> tuple[Segmentation, DataFrame]:
    """Fit k-means and return the model and ``features_df`` with a ``segment`` column.

    Each centroid is the mean of its assigned users. There are fewer than ``k`` segments only if
    there are fewer than ``k`` distinct feature vectors.
    """
    num_users, *stddevs = features_df.agg(
        count("*"), *(sqrt(variance(name)) for name in HABIT_FEATURES)
    ).first()
    model = Segmentation(
        [1 / sd if sd else 0.0 for sd in stddevs], [[0.0] * len(HABIT_FEATURES)]
    )
    if not num_users:
        return model, model.assign(features_df)

    # k-means samples its initial centroids per partition. Repartitioning and sorting by user id
    # makes the initialization, and therefore the result, independent of the input partitioning.
    num_partitions = min(math.ceil(num_users / USERS_PER_TASK), MAX_TASKS)
    partitioned_df = features_df.repartition(
        num_partitions, "user_id"
    ).sortWithinPartitions("user_id")
    # Only the row solver handles having fewer distinct points than clusters.
    k_means = KMeans(k=k, initSteps=k, maxIter=200, tol=1e-3, solver="row")
    with cached(
        partitioned_df.select(array_to_vector(model.point()).alias("features"))
    ) as points:
        for seed in range(MAX_STARTS):
            fitted = k_means.setSeed(seed).fit(points)
            centroids = sorted(
                centroid.tolist() for centroid in fitted.clusterCenters()
            )
            assignments = replace(model, centres=centroids).assign(features_df)
            means = _compute_centroids(assignments, model)
            if len(means) == len(centroids):
                break
    return (
        replace(model, centres=[means.get(i, c) for i, c in enumerate(centroids)]),
        assignments,
    )


def _compute_centroids(
    assignments: DataFrame, model: Segmentation
) -> dict[int, list[float]]:
    means = assignments.groupBy("segment").agg(
        *(avg(name).alias(name) for name in HABIT_FEATURES)
    )
    return dict(means.select("segment", model.point()).collect())


def user_segments(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    segments: int = 4,
) -> DataFrame:
    """Cluster users by behaviour and save the ``user_segments`` model for assigning new users."""
    output_dir = output_dir or new_scratch_path(spark, "models")
    features_df = materialize(
        build_habit_features(read_table(spark, data_dir, FITNESS_EVENTS)), "habits"
    )
    model, assignments = fit_segments(features_df, segments)
    model.save(spark, f"{output_dir}/user_segments")
    centroid_distance = get(model.distances(), col("segment").cast("int"))
    return assignments.withColumn("centre_distance", centroid_distance)
