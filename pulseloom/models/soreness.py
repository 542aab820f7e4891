"""Predict from recent training load whether a user will be sore enough to need rest days."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    lit,
    log1p,
    timestamp_micros,
    unix_micros,
    when,
)

from pulseloom.defaults import TRAINING_CUTOFF
from pulseloom.functions.body import training_seconds
from pulseloom.functions.times import HOUR, timestamp_literal
from pulseloom.operators.as_of import RangeSum, range_join
from pulseloom.plans.prompts import REST_SORENESS
from pulseloom.sources.files import replacing
from pulseloom.sources.schemas import FEEDBACK_EVENTS, FITNESS_EVENTS
from pulseloom.sources.tables import (
    DataDir,
    read_table,
    create_small_table,
    write_table,
)
from pulseloom.workspace import new_scratch_path, materialize

HIGH_INTENSITY_ACTIVITIES = ("running", "cycling", "strength")

# Training load over the trailing day and week: workout count, total and high-intensity seconds.
LOAD_FEATURES = {
    f"{column}_{hours}h": RangeSum(column, hours * HOUR)
    for hours in (24, 168)
    for column in ("workouts", "seconds", "hard_seconds")
}


def with_recent_load(feedback: DataFrame, events: DataFrame) -> DataFrame:
    """Return each feedback event's ``needs_rest`` label and point-in-time ``LOAD_FEATURES``.

    Feedback ratings are never used as features.
    """
    labels = feedback.dropna(subset=["user_id", "event_ts"]).selectExpr(
        "seq",
        "user_id",
        "unix_micros(event_ts) AS at",
        f"soreness_level >= {REST_SORENESS} AS needs_rest",
    )
    is_high_intensity = col("activity_type").isin(*HIGH_INTENSITY_ACTIVITIES)
    workouts = events.filter("user_id IS NOT NULL").select(
        "seq",
        "user_id",
        unix_micros("event_ts").alias("at"),
        lit(1).alias("workouts"),
        training_seconds().alias("seconds"),
        when(is_high_intensity, training_seconds()).alias("hard_seconds"),
    )
    features_df = range_join(
        labels, workouts, ["user_id"], LOAD_FEATURES, drop_copies=True
    )
    return features_df.withColumn("event_ts", timestamp_micros("at")).drop("at")


def _with_features_and_label(df: DataFrame) -> DataFrame:
    features = array_to_vector(array(*(log1p(name) for name in LOAD_FEATURES)))
    return df.withColumns(
        {"features": features, "label": col("needs_rest").cast("double")}
    )


def fit_rest_model(train_df: DataFrame) -> LogisticRegressionModel:
    return LogisticRegression(regParam=0.01, tol=1e-4).fit(
        _with_features_and_label(train_df)
    )


def predict_rest(
    model: LogisticRegressionModel | None, features_df: DataFrame
) -> DataFrame:
    """Predict ``rest_probability`` for each row. Predictions are null without a model.

    Rounding to six decimals masks floating-point noise from the gradient aggregation order.
    """
    if model is None:
        scored_df = features_df
        probability = lit(None).cast("double")
    else:
        scored_df = model.transform(_with_features_and_label(features_df))
        probability = F.round(vector_to_array("probability")[1], 6)
    return scored_df.select(
        "seq",
        "user_id",
        "event_ts",
        "needs_rest",
        probability.alias("rest_probability"),
    )


def compute_roc_auc(predictions: DataFrame) -> float | None:
    """Return the ROC AUC on labelled rows, or None unless both classes are present."""
    labelled_df = predictions.selectExpr(
        "rest_probability", "double(needs_rest) AS label"
    ).dropna()
    if labelled_df.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="rest_probability").evaluate(
        labelled_df
    )


def soreness_model(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on feedback before ``cutoff`` and predict the need for rest for all later feedback.

    Saves ``soreness_model`` and the held-out ``soreness_scores``.
    """
    output_dir = output_dir or new_scratch_path(spark, "models")
    feedback = read_table(spark, data_dir, FEEDBACK_EVENTS)
    events = read_table(spark, data_dir, FITNESS_EVENTS)
    features_df = materialize(with_recent_load(feedback, events), "training-load")
    before_cutoff = col("event_ts") < timestamp_literal(cutoff)
    train_df = features_df.filter(before_cutoff & isnotnull("needs_rest"))
    inference_df = features_df.filter(~before_cutoff)
    if train_df.isEmpty():
        return predict_rest(None, inference_df)
    model_path = f"{output_dir}/soreness_model"
    with replacing(spark, model_path) as staging_dir:
        fit_rest_model(train_df).save(staging_dir)
    predictions = predict_rest(LogisticRegressionModel.load(model_path), inference_df)
    metrics = create_small_table(
        spark, [(compute_roc_auc(predictions),)], "area_under_roc double"
    )
    write_table(metrics, output_dir, "soreness_scores")
    return predictions
