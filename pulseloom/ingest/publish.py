"""Publish the typed tables as a single wire-format feed for replay into another deployment."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    map_values,
    size,
    to_json,
    when,
)

from pulseloom.functions.formatting import NULL_TEXT
from pulseloom.sources.schemas import STREAMED_TABLES, WIRE_ENTRIES, StreamedTable
from pulseloom.sources.tables import (
    DataDir,
    deduplicate_entries,
    read_table,
    union_all,
    write_table,
)
from pulseloom.sources.wire import encode_rows
from pulseloom.workspace import new_scratch_path


def build_feed(tables: Mapping[StreamedTable, DataFrame]) -> DataFrame:
    """Deduplicate, encode and union ``tables``, tagging each entry with its stream name."""
    return union_all(
        [encode_rows(deduplicate_entries(df, t), t) for t, df in tables.items()]
    )


def describe_entries(entries_df: DataFrame) -> DataFrame:
    """Return each wire entry's user, timestamp, field counts and fields as JSON."""
    fields = col("entry_fields")
    time_cols = [
        when(col("stream_name") == t.stream, fields[t.time]) for t in STREAMED_TABLES
    ]
    non_null_values = array_remove(map_values(fields), NULL_TEXT)
    return entries_df.select(
        "stream_name",
        "seq",
        fields["user_id"].alias("user_text"),
        coalesce(*time_cols).alias("time_text"),
        size(fields).cast("bigint").alias("field_count"),
        (size(fields) - size(non_null_values)).cast("bigint").alias("none_count"),
        to_json(fields).alias("entry_json"),
    )


def publish_streams(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Publish the six typed tables as a ``wire_entries`` feed and summarize each entry.

    The feed is partitioned by stream, so consumers can read a single stream or all of them.
    """
    output_dir = output_dir or new_scratch_path(spark, "feed")
    feed_df = build_feed(
        {table: read_table(spark, data_dir, table) for table in STREAMED_TABLES}
    )
    return describe_entries(
        write_table(feed_df, output_dir, WIRE_ENTRIES.name, "stream_name")
    )
