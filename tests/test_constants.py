"""Tests that constant columns are detected even when their rows span many partitions."""

from datetime import timedelta

import pytest

from pulseloom.agent.scaling import compute_column_stats
from pulseloom.insights.wellness import correlate_daily_measures
from pulseloom.models.linear import fit_ridge
from tests.support import make_facts, utc, values


@pytest.fixture(autouse=True)
def many_tasks(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    yield
    spark.conf.unset(config_key)


def test_constant_column_has_zero_variance_zero_weight_and_null_explained_variance(
    spark,
):
    df = spark.range(1000).repartition(37, "id")
    df = df.selectExpr(
        "0.9D AS flat", "double(id) AS x", "sin(id) AS y", "0.7D AS level"
    )
    assert compute_column_stats(df, ("flat",))["flat"].variance == 0
    models = fit_ridge(df, ["flat", "x"], ["y", "level"], penalty=0.01)
    assert models["y"].weights[0] == 0 and models["level"].explained_variance is None


def test_constant_column_has_null_correlation(spark):
    user_days = [
        (f"u{u}", utc("2026-01-05") + timedelta(d), d)
        for u in range(40)
        for d in range(20)
    ]
    tables = make_facts(
        spark,
        sleep_sessions=[
            {"user_id": u, "end_ts": ts, "quality": 0.9} for u, ts, _ in user_days
        ],
        feedback_events=[
            {"user_id": u, "event_ts": ts, "energy": d % 5, "mood": d % 3}
            for u, ts, d in user_days
        ],
    )
    assert set(
        values(correlate_daily_measures(tables), "correlation", order="user_id")
    ) == {None}
