"""Tests that evaluate the models on held-out rows and check for label leakage."""

import numpy as np
import pandas as pd
import pytest

from pulseloom.defaults import TRAINING_CUTOFF
from pulseloom.models.activity import ACTIVITIES, activity_classifier
from pulseloom.models.linear import fit_ridge
from pulseloom.models.segments import HABIT_FEATURES, Segmentation, user_segments
from pulseloom.models.sleep import sleep_quality_model
from pulseloom.models.soreness import soreness_model
from pulseloom.sources.schemas import FEEDBACK_EVENTS, FITNESS_EVENTS, SLEEP_SESSIONS
from pulseloom.sources.tables import read_output
from tests.support import (
    assert_same_rows,
    append_table_file,
    records,
    read_arrow_table,
    utc,
    values,
)

LONG_AGO = utc("2000-01-01")


def write_with_overwritten_future_labels(output_dir, data_dir, table, **labels):
    """Copy ``table`` with a different file layout, overwriting labels at or after the training cutoff."""
    rows = [
        row | labels if row[table.time] and row[table.time] >= TRAINING_CUTOFF else row
        for row in read_arrow_table(data_dir, table).to_pylist()
    ]
    append_table_file(output_dir, table, rows[1::2])
    append_table_file(output_dir, table, rows[::2])
    return str(output_dir)


def test_activity_classifier_is_accurate_without_label_leakage(
    spark, small_dir, tmp_path
):
    result_df = activity_classifier(spark, small_dir, str(tmp_path))
    predictions = pd.DataFrame(records(result_df))
    labelled = predictions[predictions["activity_type"].isin(ACTIVITIES)]
    is_correct = labelled["activity_type"] == labelled["predicted_activity"]
    recalls = is_correct.groupby(labelled["activity_type"]).mean()
    assert (
        predictions["seq"].is_unique
        and predictions["predicted_activity"].isin(ACTIVITIES).all()
    )
    assert len(labelled) > 500 and is_correct.mean() > 0.93 and recalls.mean() > 0.8

    scores_df = read_output(spark, str(tmp_path), "activity_scores")
    reported_scores = dict(
        values(scores_df, "activity_type", "share_right", order="activity_type")
    )
    assert reported_scores == pytest.approx({"all": is_correct.mean(), **recalls})

    relabelled_dir = write_with_overwritten_future_labels(
        tmp_path / "in", small_dir, FITNESS_EVENTS, activity_type="yoga"
    )
    rerun_df = activity_classifier(spark, relabelled_dir)
    assert_same_rows(rerun_df.drop("activity_type"), result_df.drop("activity_type"))


def test_sleep_quality_model_beats_mean_baseline_without_label_leakage(
    spark, small_dir, tmp_path
):
    result_df = sleep_quality_model(spark, small_dir, str(tmp_path))
    predictions = pd.DataFrame(records(result_df))
    labelled = predictions[predictions["quality"] > 1]
    rmse = np.sqrt(np.mean((labelled["predicted_quality"] - labelled["quality"]) ** 2))
    assert predictions["predicted_quality"].between(0, 100).all()
    assert len(labelled) > 100 and rmse < 0.7 * labelled["quality"].std()
    [scores] = records(read_output(spark, str(tmp_path), "sleep_quality_scores"))
    assert scores["rmse"] == pytest.approx(rmse) and rmse < scores["baseline_rmse"]

    relabelled_dir = write_with_overwritten_future_labels(
        tmp_path / "in", small_dir, SLEEP_SESSIONS, quality=2.0
    )
    assert_same_rows(
        sleep_quality_model(spark, relabelled_dir).drop("quality"),
        result_df.drop("quality"),
    )


def test_soreness_model_auc_beats_chance_without_label_leakage(
    spark, small_dir, tmp_path
):
    result_df = soreness_model(spark, small_dir, str(tmp_path))
    predictions = pd.DataFrame(records(result_df))
    positive_probs, negative_probs = (
        predictions[predictions["needs_rest"].eq(label)]["rest_probability"].to_numpy()
        for label in (True, False)
    )
    auc = np.mean(np.sign(positive_probs[:, None] - negative_probs) + 1) / 2
    assert predictions["rest_probability"].between(0, 1).all() and auc > 0.63
    [scores] = records(read_output(spark, str(tmp_path), "soreness_scores"))
    assert scores["area_under_roc"] == pytest.approx(auc)

    relabelled_dir = write_with_overwritten_future_labels(
        tmp_path / "in", small_dir, FEEDBACK_EVENTS, soreness_level=1
    )
    append_table_file(
        tmp_path / "in", FITNESS_EVENTS, read_arrow_table(small_dir, FITNESS_EVENTS)
    )
    rerun_df = soreness_model(spark, relabelled_dir)
    assert_same_rows(rerun_df.drop("needs_rest"), result_df.drop("needs_rest"))


@pytest.mark.parametrize(
    ("job", "column", "answer"),
    [
        (activity_classifier, "predicted_activity", "walking"),
        (sleep_quality_model, "predicted_quality", None),
        (soreness_model, "rest_probability", None),
    ],
)
def test_models_return_default_prediction_without_training_data(
    spark, tiny_dir, job, column, answer
):
    assert set(values(job(spark, tiny_dir, cutoff=LONG_AGO), column, order="seq")) == {
        answer
    }


def test_ridge_assigns_zero_weight_to_constant_feature(spark):
    columns = ("id AS x", "0.1D AS fixed", "3 * id + 2 AS y", "1 AS one")
    training_df = spark.range(100).selectExpr(*columns)
    models = fit_ridge(training_df, ["x", "fixed"], ["y", "one"], penalty=1e-12)
    predictions_df = training_df.withColumn("predicted", models["y"].predict())
    assert values(predictions_df, "predicted", order="x") == pytest.approx(
        range(2, 302, 3)
    )
    assert models["y"].weights[1] == 0 and models["one"].explained_variance is None


def test_segments_are_compact_converged_and_independent_of_file_layout(
    spark, small_dir, tmp_path
):
    result_df = user_segments(spark, small_dir, str(tmp_path))
    users = pd.DataFrame(records(result_df))
    scaled_features = users[list(HABIT_FEATURES)] / users[list(HABIT_FEATURES)].std(
        ddof=0
    )
    centroids = scaled_features.groupby(users["segment"]).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(
        distances[users.index, users["segment"]], users["centre_distance"]
    )
    assert np.mean(distances.argmin(axis=1) == users["segment"]) >= 0.99
    assert np.mean(users["centre_distance"] ** 2) < 0.6 * len(HABIT_FEATURES)

    saved_model = Segmentation.load(spark, str(tmp_path / "user_segments"))
    assigned_df = saved_model.assign(result_df.select("user_id", *HABIT_FEATURES))
    assert_same_rows(assigned_df, result_df.drop("centre_distance"))
    reordered_dir = write_with_overwritten_future_labels(
        tmp_path / "in", small_dir, FITNESS_EVENTS
    )
    assert_same_rows(user_segments(spark, reordered_dir), result_df)


@pytest.mark.parametrize("rates", [[70], [70, 70, 90], [*[70] * 30, 71, 72, 250]])
def test_segment_count_matches_distinct_feature_vectors_up_to_four(
    spark, tmp_path, rates
):
    events = [
        {"user_id": str(user_id), "heart_rate_bpm": heart_rate, "event_ts": LONG_AGO}
        for user_id, heart_rate in enumerate(rates)
    ]
    append_table_file(tmp_path, FITNESS_EVENTS, events)
    segments = values(user_segments(spark, str(tmp_path)), "segment", order="segment")
    assert sorted(set(segments)) == list(range(len(set(rates))))
