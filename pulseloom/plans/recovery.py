"""Extract JSON from model answers that are wrapped in code fences or prose."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    col,
    get,
    instr,
    isnotnull,
    lit,
    regexp_extract,
    when,
)

from pulseloom.functions.json_values import is_json
from pulseloom.plans.requests import read_answers
from pulseloom.sources.tables import DataDir

_FENCE_CHARACTERS = "`\n"


def recover_json(answers: DataFrame) -> DataFrame:
    """Add ``json_text`` and its extraction ``method``: ``direct``, ``recovered`` or ``failed``.

    JSON is extracted from ``response`` but never repaired. Both columns are null if ``response``
    is null.
    """
    response = col("response")
    candidate = col("_candidate")
    is_direct = col("_direct")
    method = (
        when(is_direct, "direct")
        .when(isnotnull("json_text"), "recovered")
        .when(response.isNotNull(), "failed")
    )
    return (
        answers.withColumn("_direct", is_json(response))
        .withColumn(
            "_unfenced", when(~is_direct, btrim(response, lit(_FENCE_CHARACTERS)))
        )
        .withColumn("_candidate", _extract_json_candidate(col("_unfenced")))
        .withColumn(
            "json_text", when(is_direct, response).when(is_json(candidate), candidate)
        )
        .withColumn("method", method)
        .drop("_direct", "_unfenced", "_candidate")
    )


def _extract_json_candidate(text: Column) -> Column:
    """Extract the outermost ``{...}`` or ``[...]`` span, whichever starts first, or else ``text``.

    Each regex tries only the first opening delimiter of its type, so matching takes linear time
    even on text full of unclosed brackets.
    """
    object_match = regexp_extract(text, r"(?s)\A[^{]*+(\{.*\})", 1)
    array_match = regexp_extract(text, r"(?s)\A[^\[]*+(\[.*\])", 1)
    is_object_first = instr(text, "{") < instr(text, "[")
    candidates = when(is_object_first, array(object_match, array_match)).otherwise(
        array(array_match, object_match)
    )
    return coalesce(get(array_remove(candidates, ""), 0), text)


def extract_plan_json(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the JSON text and extraction method for each answer to a plan request."""
    return recover_json(read_answers(spark, data_dir)).select(
        "request_id", "method", "json_text"
    )
