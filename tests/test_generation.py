"""Tests for batch model inference. All prompts and responses in this file are synthetic."""

import os
import time
import uuid
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulseloom.plans.answer_files import RUNNING, store_shelf
from pulseloom.plans.generation import answer_prompts
from pulseloom.plans.model_client import answer_batches


def make_prompts(spark, count):
    return spark.range(count).selectExpr(
        "id AS request_id",
        "'u1' AS user_id",
        "'workout' AS route",
        "timestamp_micros(id * 3600000001) AS received_ts",
        "concat('plan ', id) AS prompt",
    )


def make_logging_model(log_path, before_call=lambda prompt: None):
    def model(prompt):
        before_call(prompt)
        with open(log_path, "a") as log_file:
            log_file.write(f"{prompt}\n")
        return prompt.upper()

    return model


def assert_all_answered(answers_df, prompts_df):
    expected_df = prompts_df.selectExpr(
        "*", "upper(prompt) AS response", "NULL AS failure"
    )
    assert sorted(answers_df.collect()) == sorted(expected_df.collect())


def test_job_and_file_counts_do_not_grow_with_group_count(spark, tmp_path):
    prompts_df = make_prompts(spark, 400)
    output_dir = tmp_path / "été 100%"
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        answers_df = answer_prompts(
            prompts_df, str.upper, str(output_dir), tasks=2, group_size=4
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert_all_answered(answers_df, prompts_df)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id)) < 20
    assert len([path for path in output_dir.rglob("*") if path.is_file()]) == 2


def test_worker_crash_loses_only_in_flight_group(spark, tmp_path):
    prompts_df = make_prompts(spark, 40)
    log_path = tmp_path / "calls"
    output_dir = str(tmp_path / "out")
    crashing_model = make_logging_model(
        log_path, lambda prompt: prompt == "plan 30" and os._exit(1)
    )
    with pytest.raises(Exception, match="exited unexpectedly"):
        answer_prompts(prompts_df, crashing_model, output_dir, tasks=1, group_size=4)
    assert spark.read.parquet(f"{output_dir}/plan_answers").count() == 28

    answers_df = answer_prompts(
        prompts_df, make_logging_model(log_path), output_dir, tasks=3, group_size=5
    )
    assert_all_answered(answers_df, prompts_df)
    assert 40 <= len(log_path.read_text().splitlines()) < 40 + 4


def test_task_failure_stops_other_tasks_after_in_flight_groups_finish(spark, tmp_path):
    prompts_df = make_prompts(spark, 200)
    log_path = tmp_path / "calls"
    output_dir = str(tmp_path / "out")

    def delay_and_fail_first_prompt(prompt):
        time.sleep(2 if prompt == "plan 0" else 0.2)
        if prompt == "plan 0":
            raise SystemExit("stopped")

    with pytest.raises(Exception, match="stopped"):
        answer_prompts(
            prompts_df,
            make_logging_model(log_path, delay_and_fail_first_prompt),
            output_dir,
            tasks=2,
            group_size=1,
        )
    stored_count = spark.read.parquet(f"{output_dir}/plan_answers").count()
    assert stored_count == len(log_path.read_text().splitlines()) < 60


def test_task_retry_skips_already_written_groups(tmp_path):
    signal_dir = tmp_path / "signals"
    answers_dir = tmp_path / "answers"
    log_path = tmp_path / "calls"
    signal_dir.mkdir()
    (signal_dir / RUNNING).touch()
    prompt_table = pa.table({"prompt": list("eacbd"), "group": [2, 0, 1, 0, 1]})

    def run_task(model):
        answer_fn = partial(answer_batches, model, 2)
        return list(
            store_shelf(
                answer_fn,
                answers_dir.as_uri(),
                signal_dir.as_uri(),
                prompt_table.to_batches(3),
            )
        )

    def fail_last_prompt(prompt):
        if prompt == "e":
            raise SystemExit

    with pytest.raises(SystemExit):
        run_task(make_logging_model(log_path, fail_last_prompt))
    assert run_task(make_logging_model(log_path)) and run_task(
        make_logging_model(log_path)
    )
    assert sorted(log_path.read_text().split()) == list("abcde")
    [merged_file] = answers_dir.iterdir()
    assert sorted(pq.read_table(merged_file)["response"].to_pylist()) == list("ABCDE")


def test_spark_only_filesystem_stores_each_answer_once(spark, tmp_path):
    prompts_df = make_prompts(spark, 10)
    log_path = tmp_path / "calls"
    storage_dir = tmp_path / "store"
    storage_dir.mkdir()
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.answers.link./store", storage_dir.as_uri())
    for _ in range(2):
        with pytest.warns(UserWarning, match="every group takes a Spark job"):
            answers_df = answer_prompts(
                prompts_df,
                make_logging_model(log_path),
                "viewfs://answers/store/out",
                tasks=2,
                group_size=4,
            )
        assert_all_answered(answers_df, prompts_df)
    assert len(log_path.read_text().splitlines()) == 10
