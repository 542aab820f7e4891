"""Profile the raw streams to detect schema drift and blank fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, lit

from pulseloom.functions.formatting import NULL_TEXT
from pulseloom.sources.schemas import WIRE_ENTRIES, ddl
from pulseloom.sources.sinks import KeyedTable
from pulseloom.sources.tables import DataDir, stream_table
from pulseloom.streaming.runner import StreamSettings, run_stream
from pulseloom.workspace import new_scratch_path

_FIELD_KEY = ["stream_name", "field_name"]
_STAT_COLUMNS = (
    "present_count",
    "absent_count",
    "blank_count",
    "max_chars",
    "first_seq",
    "last_seq",
)
_PROFILE_COLUMNS = {
    **dict.fromkeys(_FIELD_KEY, "string"),
    **dict.fromkeys(_STAT_COLUMNS, "bigint"),
}


def count_fields(entries: DataFrame) -> DataFrame:
    """Aggregate statistics per stream and field over all delivered entries. Supports streaming.

    Each entry is also counted under a null field name, which gives the stream's total in the same
    aggregation.
    """
    fields = entries.selectExpr(
        "stream_name", "seq", "inline(array_append(map_entries(entry_fields), NULL))"
    )
    text = coalesce("value", lit(""))
    return fields.groupBy("stream_name", col("key").alias("field_name")).agg(
        count("*").alias("present_count"),
        count_if(text.isin("", NULL_TEXT)).alias("blank_count"),
        F.max(length(text)).cast("bigint").alias("max_chars"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def compute_absent_counts(counts: DataFrame) -> DataFrame:
    """Derive each field's ``absent_count`` from the stream totals returned by ``count_fields``."""
    totals = counts.filter("field_name IS NULL").selectExpr(
        "stream_name", "present_count AS total"
    )
    return (
        counts.filter("field_name IS NOT NULL")
        .join(totals, "stream_name")
        .withColumn("absent_count", col("total") - col("present_count"))
        .select(*_PROFILE_COLUMNS)
    )


def wire_profile_stream(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    pace: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Update ``wire_profile`` with how often each field is present, absent or blank."""
    output_dir = output_dir or new_scratch_path(spark, "live")
    profile = KeyedTable(
        spark, f"{output_dir}/wire_profile", ddl(_PROFILE_COLUMNS), _FIELD_KEY
    )

    def overwrite_profile(counts: DataFrame) -> None:
        profile.replace(compute_absent_counts(counts))

    entries = stream_table(spark, data_dir, WIRE_ENTRIES, pace.files_per_batch)
    run_stream(
        count_fields(entries),
        overwrite_profile,
        output_dir,
        "wire_profile",
        pace,
        "complete",
    )
    return profile.read()
