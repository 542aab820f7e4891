"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.types import StructType

from pulseloom.llm.arrays import BATCH_BYTES, rebatch_by_bytes
from pulseloom.workspace import materialize

# Broadcasting this many rows of fixed-width keys takes a few tens of megabytes.
MAX_BROADCAST_ROWS = 250_000

TextFunction = Callable[[pa.Array], Sequence[pa.Array]]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_lookup(df: DataFrame, join_key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df``, which has one row per ``key``, overwriting same-named columns.

    The join key is computed before the shuffle, so text that is only hashed is not shuffled.
    ``lookup_df`` is materialized first because adaptive query execution cannot split a skewed key
    when the other side of the join ends in an aggregate.
    """
    key_col = unique_column_name(df, "key")
    lookup_col = unique_column_name(df, "found")
    struct_df = materialize(lookup_df, "lookup").select(struct("*").alias(lookup_col))
    joined_df = df.withColumn(key_col, join_key).join(
        struct_df, col(key_col) == col(lookup_col)["key"], "left"
    )
    new_columns = {
        name: col(lookup_col)[name] for name in lookup_df.columns if name != "key"
    }
    return joined_df.withColumns(new_columns).drop(key_col, lookup_col)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if small, to avoid a shuffle."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the byte size of the Arrow batches the session sends to Python. Results are unaffected.

    With the default limit, copies of a single text batch use hundreds of megabytes off-heap.
    Plans are evaluated lazily, so the setting must remain in place.
    """
    current_limit = spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
    spark.conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", min(current_limit, BATCH_BYTES)
    )


def make_text_udf(
    spark: SparkSession, transform_factory: Callable[[], TextFunction], schema: str
) -> Callable[[Column], Column]:
    """Build a vectorised Arrow UDF that maps texts to structs of ``schema``.

    ``transform_factory`` runs once per task. The function it returns is called on batches of
    bounded byte size and must return one array per field.
    """
    limit_arrow_batches(spark)
    return_type = StructType.fromDDL(schema)
    field_names = return_type.names

    def transform_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for batch in rebatch_by_bytes(
            (pa.record_batch({"text": b}) for b in batches), "text"
        ):
            yield pa.StructArray.from_arrays(transform(batch["text"]), field_names)

    text_udf = arrow_udf(transform_batches, return_type)
    return lambda text: text_udf(make_valid_utf8(coalesce(text, lit(""))))
