"""Generate plans with resumable batch LLM inference, to avoid paying for an answer twice."""

import math
import uuid
import warnings
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, row_number, xxhash64

from pulseloom.defaults import AS_OF
from pulseloom.plans import answer_files, model_client
from pulseloom.plans.answer_files import RUNNING, AnswerFunction, can_write, store_shelf
from pulseloom.plans.model_client import HttpModel, LanguageModel, answer_batches
from pulseloom.plans.prompts import with_prompts
from pulseloom.plans.requests import (
    PLAN_ANSWERS,
    select_final_attempts,
    filter_plan_requests,
)
from pulseloom.profiles.context import read_context
from pulseloom.sources import files
from pulseloom.sources.schemas import API_REQUESTS
from pulseloom.sources.tables import DataDir, read_table, read_table_or_empty
from pulseloom.workspace import new_scratch_path, materialize, run_concurrently

cloudpickle.register_pickle_by_value(answer_files)
cloudpickle.register_pickle_by_value(model_client)

_PROMPT_COLUMNS = ("request_id", "user_id", "route", "received_ts", "prompt")

# Approximate maximum number of pending prompts per shard. Each shard is processed by one task.
_SHARD_SIZE = 20_000

# Maps each shard's output path to its prompts.
_Shards = Mapping[str, DataFrame]


def answer_prompts(
    prompts: DataFrame,
    model: LanguageModel,
    output_dir: str,
    *,
    tasks: int,
    group_size: int,
) -> DataFrame:
    """Send every prompt without a stored answer to ``model``; return one row per attempted request.

    Each of ``tasks`` tasks sends a group of ``group_size`` prompts concurrently and checkpoints the
    answers independently, so an interruption loses only the in-flight groups. A failed call records
    a ``failure`` instead of a ``response`` and is retried on the next run.
    """
    spark = prompts.sparkSession
    answered = read_table_or_empty(spark, output_dir, PLAN_ANSWERS).filter(
        "response IS NOT NULL"
    )
    pending = materialize(
        prompts.join(answered, "request_id", "left_anti"), "pending-prompts"
    )
    run_prefix = f"{output_dir}/{PLAN_ANSWERS.name}/calls={uuid.uuid4().hex}"
    shards = {
        f"{run_prefix}_{shard_id}": shard
        for shard_id, shard in _shard_prompts(pending, tasks, group_size)
    }
    answer_fn = partial(answer_batches, model, group_size)

    with files.scratch_folder(spark, output_dir) as signals_dir:
        files.write_text(spark, f"{signals_dir}/{RUNNING}", "")
        write_check = spark.sparkContext.parallelize(
            [files.qualify_path(spark, signals_dir)], 1
        ).map(can_write)
        if all(write_check.collect()):
            _run_inference_by_shard(spark, shards, answer_fn, tasks, signals_dir)
        else:
            message = (
                f"Arrow cannot write to {output_dir}, so every group takes a Spark job."
            )
            warnings.warn(message, stacklevel=2)
            _run_inference_by_group(spark, shards, answer_fn, tasks)
    return select_final_attempts(read_table_or_empty(spark, output_dir, PLAN_ANSWERS))


def _shard_prompts(
    pending: DataFrame, tasks: int, group_size: int
) -> Iterator[tuple[int, DataFrame]]:
    """Hash-partition prompts into an equal number of shards per task, with stable ``group`` IDs."""
    spark = pending.sparkSession
    num_shards = tasks * math.ceil(pending.count() / (tasks * _SHARD_SIZE)) or 1
    shards_dir = new_scratch_path(spark, "shelves")
    row_index = row_number().over(Window.partitionBy("shelf").orderBy("request_id")) - 1
    sharded = pending.withColumn("shelf", pmod(xxhash64("request_id"), lit(num_shards)))
    sharded = sharded.withColumn("group", floor(row_index / group_size))
    sharded.write.parquet(shards_dir, partitionBy="shelf")
    schema = sharded.select(*_PROMPT_COLUMNS, "group").schema
    for (shard_id,) in sharded.select("shelf").distinct().collect():
        yield shard_id, spark.read.schema(schema).parquet(
            f"{shards_dir}/shelf={shard_id}"
        )


def _run_inference_by_shard(
    spark: SparkSession,
    shards: _Shards,
    answer_fn: AnswerFunction,
    tasks: int,
    signals_dir: str,
) -> None:
    """Run one Spark job per shard, whose task checkpoints each group directly.

    After a failure, in-flight groups are still written but no new groups are started.
    """

    def process_shard(output_path: str, shard: DataFrame) -> bool:
        uris = files.qualify_path(spark, output_path), files.qualify_path(
            spark, signals_dir
        )
        store_fn = partial(store_shelf, answer_fn, *uris)
        try:
            return bool(
                shard.coalesce(1).mapInArrow(store_fn, "finished boolean").collect()
            )
        except Exception:
            files.write_text(spark, f"{signals_dir}/failed-{uuid.uuid4().hex}", "")
            raise

    jobs = (
        partial(process_shard, output_path, shard)
        for output_path, shard in shards.items()
    )
    if not all(run_concurrently(spark, jobs, at_once=tasks)):
        raise RuntimeError(
            f"Some prompts were not asked, as their tasks did not find {signals_dir}."
        )


def _run_inference_by_group(
    spark: SparkSession, shards: _Shards, answer_fn: AnswerFunction, tasks: int
) -> None:
    """Run one Spark job per group, as a fallback for storage only Spark's writer can access."""

    def process_group(output_path: str, shard: DataFrame, group_id: int) -> None:
        group_df = (
            shard.filter(col("group") == group_id).select(*_PROMPT_COLUMNS).coalesce(1)
        )
        group_df.mapInArrow(answer_fn, PLAN_ANSWERS.schema).write.parquet(
            f"{output_path}_{group_id}"
        )

    def iter_jobs() -> Iterator[Callable[[], None]]:
        for output_path, shard in shards.items():
            for group_id in range(shard.agg(F.max("group")).first()[0] + 1):
                yield partial(process_group, output_path, shard, group_id)

    run_concurrently(spark, iter_jobs(), at_once=tasks)


def generate_plans(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    model: HttpModel | LanguageModel,
    as_of: datetime = AS_OF,
    tasks: int | None = None,
    group_size: int = 16,
) -> DataFrame:
    """Call the model for every plan request from a known user and store the raw answers.

    ``model`` is any picklable, thread-safe function from a prompt to an answer. It receives up to
    ``tasks * group_size`` concurrent calls, and ``tasks`` defaults to one per cluster core. To
    validate and audit these answers, include ``output_dir`` in those jobs' data folders.
    """
    output_dir = output_dir or new_scratch_path(spark, "plans")
    requests = filter_plan_requests(read_table(spark, data_dir, API_REQUESTS)).drop(
        "response"
    )
    prompts = with_prompts(requests, read_context(spark, data_dir, as_of)).filter(
        "is_known"
    )
    return answer_prompts(
        prompts.select(*_PROMPT_COLUMNS),
        model,
        output_dir,
        tasks=tasks or spark.sparkContext.defaultParallelism,
        group_size=group_size,
    )
