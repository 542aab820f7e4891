"""Predict sleep quality on the 100-point scale, including sessions with no score or a 0-1 score."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    unix_micros,
)

from pulseloom.defaults import TRAINING_CUTOFF
from pulseloom.functions.times import HOUR, timestamp_literal
from pulseloom.models.linear import LinearModel, fit_ridge
from pulseloom.sources.schemas import SLEEP_SESSIONS
from pulseloom.sources.tables import DataDir, read_table, write_table
from pulseloom.workspace import new_scratch_path

MAX_NAP_HOURS = 3
MAX_NIGHT_HOURS = 12
L2_PENALTY = 0.0001

# Duration is a feature for nights but not for naps. Missing values are filled with 0 and flagged by
# an indicator feature, so the model learns what to impute for them.
FEATURE_EXPRESSIONS = {
    "is_nap": f"double(hours <= {MAX_NAP_HOURS})",
    "night_hours": f"IF(hours > {MAX_NAP_HOURS}, least(hours, {MAX_NIGHT_HOURS}), 0)",
    "times_awake": "coalesce(awakenings, 0)",
    "no_times_awake": "double(awakenings IS NULL)",
    "deep_share": "coalesce(sleep_stage_breakdown.deep, 0)",
    "no_deep_share": "double(sleep_stage_breakdown.deep IS NULL)",
    "rem_share": "coalesce(sleep_stage_breakdown.rem, 0)",
    "no_rem_share": "double(sleep_stage_breakdown.rem IS NULL)",
}


def _is_labelled() -> Column:
    return col("quality") > 1


def _with_features(sessions: DataFrame) -> DataFrame:
    hours = (unix_micros("end_ts") - unix_micros("start_ts")) / HOUR
    features = {name: expr(sql) for name, sql in FEATURE_EXPRESSIONS.items()}
    return sessions.withColumn("hours", hours).withColumns(features)


def fit_quality_model(train_df: DataFrame) -> LinearModel | None:
    return fit_ridge(
        _with_features(train_df), list(FEATURE_EXPRESSIONS), ["quality"], L2_PENALTY
    ).get("quality")


def predict_quality(model: LinearModel | None, sessions: DataFrame) -> DataFrame:
    """Return each session's actual and predicted quality. Predictions are null without a model."""
    prediction = (
        least(greatest(model.predict(), lit(0)), lit(100)) if model else lit(None)
    )
    return _with_features(sessions).select(
        "seq",
        "user_id",
        "quality",
        prediction.cast("double").alias("predicted_quality"),
    )


def evaluate_predictions(predictions: DataFrame, training_mean: float) -> DataFrame:
    """Compute RMSE on labelled sessions for the model and for a training-mean baseline."""

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((prediction - col("quality")) ** 2))

    return predictions.filter(_is_labelled()).agg(
        count("*").alias("sessions"),
        rmse(col("predicted_quality")).alias("rmse"),
        rmse(lit(training_mean)).alias("baseline_rmse"),
    )


def sleep_quality_model(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on 100-point scores before ``cutoff`` and predict the quality of all other sessions.

    Saves ``sleep_quality_model`` and the held-out ``sleep_quality_scores``.
    """
    output_dir = output_dir or new_scratch_path(spark, "models")
    sessions = read_table(spark, data_dir, SLEEP_SESSIONS).filter("end_ts > start_ts")
    is_train = (
        _is_labelled() & (col("end_ts") < timestamp_literal(cutoff))
    ).eqNullSafe(True)
    inference_df = sessions.filter(~is_train)
    model = fit_quality_model(sessions.filter(is_train))
    if model is None:
        return predict_quality(None, inference_df)
    model_path = f"{output_dir}/sleep_quality_model"
    model.save(spark, model_path)
    predictions = predict_quality(LinearModel.load(spark, model_path), inference_df)
    write_table(
        evaluate_predictions(predictions, model.intercept),
        output_dir,
        "sleep_quality_scores",
    )
    return predictions
