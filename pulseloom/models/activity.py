"""Classify the activity of a workout event from its sensor readings.

The model is naive Bayes over binned features. It trains in one pass from integer counts, so the
result is independent of partitioning, and it predicts using table lookups in the scan stage.
Missing values get their own bin, and outliers fall into the underflow or overflow bin.
"""

from dataclasses import asdict, dataclass
from datetime import datetime
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, element_at, expr, lit, posexplode

from pulseloom.defaults import TRAINING_CUTOFF
from pulseloom.functions.times import timestamp_literal
from pulseloom.operators.selection import deduplicate_by_id
from pulseloom.sources.documents import load_document, save_document
from pulseloom.sources.schemas import FITNESS_EVENTS
from pulseloom.sources.tables import DataDir, read_table, write_table
from pulseloom.workspace import new_scratch_path

# Class labels. The first is the most common, and the default when there is no training data.
ACTIVITIES = ("walking", "running", "cycling", "strength", "yoga")


class BinnedFeature(NamedTuple):
    """A feature's SQL expression and the range to divide into equal-width bins."""

    value: str
    low: float
    high: float


BINNED_FEATURES = (
    BinnedFeature("duration_s", 0, 2400),
    BinnedFeature("try_divide(60D * step_increment, duration_s)", 0, 200),
    BinnedFeature("heart_rate_bpm", 50, 210),
    BinnedFeature("hr_variability", 10, 74),
    BinnedFeature("spo2_pct", 92, 100),
    BinnedFeature("respiration_rate", 8, 24),
    BinnedFeature("skin_temp_c", 35.2, 38.4),
    BinnedFeature("gsr_us", 0, 5),
    BinnedFeature("int(indoor)", 0, 1),
)

# In addition to its in-range bins, each feature has a missing-value, underflow and overflow bin.
NUM_INNER_BINS = 16
NUM_BINS = NUM_INNER_BINS + 3

# Additive smoothing, so that a bin unseen in training does not give an activity zero probability.
SMOOTHING = 0.2


def _bin_features() -> Column:
    bin_exprs = [
        f"width_bucket({f.value}, {f.low}, {f.high}, {NUM_INNER_BINS})"
        for f in BINNED_FEATURES
    ]
    return array(*(expr(f"int(coalesce({bin_expr} + 1, 0))") for bin_expr in bin_exprs))


def _is_labelled() -> Column:
    return col("activity_type").isin(*ACTIVITIES)


@dataclass(frozen=True)
class ActivityModel:
    """A naive Bayes classifier. ``counts[activity][feature][bin]`` is the training event count."""

    counts: dict[str, list[list[int]]]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Count events per known activity, feature and bin, collecting fewer than 1,000 rows."""
        binned = train_df.filter(_is_labelled()).select(
            "activity_type", posexplode(_bin_features())
        )
        counts = {}
        for activity, feature_idx, bin_idx, count in (
            binned.groupBy(*binned.columns).count().collect()
        ):
            counts.setdefault(activity, [[0] * NUM_BINS for _ in BINNED_FEATURES])[
                feature_idx
            ][bin_idx] = count
        return cls(counts)

    def classify(self, events: DataFrame) -> DataFrame:
        """Add ``predicted_activity``, ignoring any existing labels."""
        scores = [self._log_probability(activity) for activity in ACTIVITIES]
        argmax = expr("int(array_position(scores, array_max(scores)))")
        return (
            events.withColumn("bands", _bin_features())
            .withColumn("scores", array(*scores))
            .withColumn("predicted_activity", element_at(lit(list(ACTIVITIES)), argmax))
            .drop("bands", "scores")
        )

    def _log_probability(self, activity: str) -> Column:
        if activity not in self.counts:
            return lit(-np.inf)
        counts = np.array(self.counts[activity]) + SMOOTHING
        log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True))
        lookups = [
            f"get(array({', '.join(f'{value:.17e}' for value in by_bin)}), get(bands, {feature_idx}))"
            for feature_idx, by_bin in enumerate(log_likelihoods)
        ]
        return expr(" + ".join(lookups)) + float(np.log(counts[0].sum()))

    def save(self, spark: SparkSession, path: str) -> None:
        save_document(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**load_document(spark, path))


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Compute per-activity recall and overall accuracy (the ``all`` row) on labelled events."""
    return (
        predictions.filter(_is_labelled())
        .selectExpr(
            "activity_type", "double(predicted_activity = activity_type) AS is_right"
        )
        .rollup("activity_type")
        .agg(F.count("*").alias("events"), avg("is_right").alias("share_right"))
        .fillna({"activity_type": "all"})
    )


def activity_classifier(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on labelled events before ``cutoff`` and predict the activity of all other events.

    Saves ``activity_model``, ``activity_predictions`` and the held-out ``activity_scores``.
    """
    output_dir = output_dir or new_scratch_path(spark, "models")
    events = read_table(spark, data_dir, FITNESS_EVENTS)
    is_train = _is_labelled() & (col("event_ts") < timestamp_literal(cutoff))
    model_path = f"{output_dir}/activity_model"
    ActivityModel.fit(deduplicate_by_id(events.filter(is_train), "seq")).save(
        spark, model_path
    )

    inference_df = events.filter(~is_train.eqNullSafe(True))
    scored_df = ActivityModel.load(spark, model_path).classify(inference_df)
    result = scored_df.select("seq", "user_id", "activity_type", "predicted_activity")
    predictions = write_table(
        deduplicate_by_id(result, "seq"), output_dir, "activity_predictions"
    )
    write_table(evaluate_predictions(predictions), output_dir, "activity_scores")
    return predictions
