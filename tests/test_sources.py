from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, upper

from pulseloom.sources import sinks
from pulseloom.sources.browse import filter_match, sample_n
from pulseloom.sources.schemas import FITNESS_EVENTS, USERS
from pulseloom.sources.sinks import AppendTable, KeyedTable
from pulseloom.sources.tables import (
    QuarantineSpec,
    read_output,
    read_table,
    create_small_table,
    write_table,
)
from pulseloom.workspace import shared_root
from tests.support import (
    assert_same_rows,
    index_by_key,
    append_table_file,
    records,
    run_sql,
    read_arrow_table,
    values,
)

SCHEMA = "seq bigint, note string"


def notes(spark, *rows):
    return create_small_table(spark, rows, SCHEMA)


def content(df):
    return values(df, "seq", "note", order="seq")


def test_read_table_unions_files_across_data_directories(spark, tmp_path):
    append_table_file(tmp_path / "history", USERS, [{"seq": 1}])
    append_table_file(tmp_path / "ingested", USERS, [{"seq": 2}])
    data_dirs = [str(tmp_path / name) for name in ("history", "ingested", "unrelated")]
    assert values(read_table(spark, data_dirs, USERS), "seq", order="seq") == [1, 2]
    with pytest.raises(FileNotFoundError, match="fitness_events"):
        read_table(spark, data_dirs, FITNESS_EVENTS)


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_append_table_keeps_first_write_per_key(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(sinks, "MAX_BROADCAST_KEYS", broadcast_keys)
    table = AppendTable(
        spark, str(tmp_path / "t"), f"{SCHEMA}, day date", partition_by="day"
    )
    assert table.read().count() == 0
    table.append(create_small_table(spark, [], table.schema))
    table.append(
        create_small_table(
            spark, [(1, "a", date(2026, 1, 1)), (3, "c", None)], table.schema
        )
    )
    table.append(
        create_small_table(spark, [(1, "changed", None), (2, "b", None)], table.schema)
    )
    table.append(create_small_table(spark, [], table.schema))
    assert content(table.read()) == [(1, "a"), (2, "b"), (3, "c")]


def test_keyed_table_keeps_last_write_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_CHANGE_SETS", 2)
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["seq"])
    table.upsert(notes(spark, (1, "a"), (2, "b")))
    table.upsert(notes(spark, (2, None)))
    table.upsert(notes(spark, (3, "c")))
    table.upsert(notes(spark, (1, "z")))
    assert content(table.read()) == [(1, "z"), (2, None), (3, "c")]
    assert content(table.read(keys=notes(spark, (1, ""), (1, "")).select("seq"))) == [
        (1, "z")
    ]
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2


def test_append_table_lookup_prunes_files_by_id_range(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "t"), SCHEMA)
    for min_seq in (-100, 1000, 2000, 3000):
        table.append(notes(spark, (min_seq, "a"), (min_seq + 9, "b")).coalesce(1))
    missing_df = table.missing(
        notes(spark, (-100, ""), (-99, ""), (3009, ""), (4000, ""))
    )
    assert values(missing_df, "seq", order="seq") == [-99, 4000]
    assert len(missing_df.inputFiles()) == 2
    assert table.missing(notes(spark, (4000, ""))).inputFiles() == []


def test_large_keyed_table_avoids_full_scan_and_full_rewrite(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_CHANGE_SETS", 2)
    monkeypatch.setattr(sinks, "BUCKET_BYTES", 30_000)
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["seq"])
    table.replace(spark.range(5000).selectExpr("id AS seq", "md5(string(id)) AS note"))
    snapshot_files = set(table.read().inputFiles())
    for note in "abcd":
        table.upsert(notes(spark, (7, note), (-ord(note), note)))
    matched_df = table.read(keys=notes(spark, (7, "")).select("seq"))
    assert content(matched_df) == [(7, "d")]
    assert len(snapshot_files & set(matched_df.inputFiles())) == 1 < len(snapshot_files)
    assert (
        snapshot_files < set(table.read().inputFiles()) and table.read().count() == 5004
    )


def test_failed_upsert_does_not_commit_rows_or_mark_entries_processed(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), SCHEMA, ["seq"])
    entries_df = spark.range(4).selectExpr("id AS entry")
    table.upsert(notes(spark, (1, "a")), counting=entries_df.filter("entry < 2"))
    failing_df = spark.range(1).select(
        col("id").alias("seq"), expr("string(1 div id) AS note")
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, counting=entries_df.filter("entry = 2"))
    table.upsert(notes(spark, (2, "b")), counting=entries_df.filter("entry = 3"))
    assert content(table.read()) == [(1, "a"), (2, "b")]
    assert values(table.uncounted(entries_df, ["entry"]), "entry", order="entry") == [2]


def test_overwrite_replaces_table_only_on_success_and_archives_previous_version(
    spark, tmp_path
):
    original_df = write_table(notes(spark, (1, "a")), str(tmp_path), "t")
    with pytest.raises(PySparkException):
        write_table(spark.range(1).selectExpr("1 div id"), str(tmp_path), "t")
    assert content(read_output(spark, str(tmp_path), "t")) == [(1, "a")]

    write_table(original_df.withColumn("note", upper("note")), str(tmp_path), "t")
    assert content(read_output(spark, str(tmp_path), "t")) == [(1, "A")]
    assert content(spark.read.parquet(str(tmp_path / "_replaced/t/1"))) == [(1, "a")]


@pytest.mark.parametrize(
    ("condition", "kept", "flagged"),
    [("note = 'b'", [1], [2]), ("true", [], [1, 2]), ("false", [1, 2], [])],
)
def test_write_table_quarantines_flagged_rows(
    spark, tmp_path, condition, kept, flagged
):
    df = notes(spark, (1, "a"), (2, "b")).withColumn("is_odd", expr(condition))
    quarantine = QuarantineSpec("is_odd", str(tmp_path / "aside"))
    assert write_table(df, str(tmp_path), "t", set_aside=quarantine).columns == [
        "seq",
        "note",
    ]
    assert values(read_output(spark, str(tmp_path), "t"), "seq", order="seq") == kept
    assert (
        values(spark.read.schema(SCHEMA).parquet(quarantine.folder), "seq", order="seq")
        == flagged
    )


def test_write_table_refuses_to_overwrite_input_table(spark, tmp_path):
    append_table_file(tmp_path, USERS, [{"seq": 1}])
    with pytest.raises(FileExistsError):
        write_table(notes(spark), str(tmp_path), USERS.name)
    assert read_table(spark, str(tmp_path), USERS).count() == 1


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_root(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_cluster_session({}))


def test_empty_filter_returns_all_rows_of_given_table(spark, tiny_dir):
    result_df = filter_match(spark, tiny_dir, table="devices", equalities={})
    assert_same_rows(
        result_df, run_sql(tiny_dir, "SELECT * EXCLUDE (seq) FROM devices")
    )


def test_sample_has_exact_size_and_is_uniform_and_independent_of_file_layout(
    spark, small_dir, tmp_path
):
    sample = index_by_key(sample_n(spark, small_dir), "seq")
    running_events_sql = (
        "SELECT DISTINCT * FROM fitness_events WHERE activity_type = 'running'"
    )
    candidates = index_by_key(run_sql(small_dir, running_events_sql), "seq")
    assert len(sample) == 500 < len(candidates)
    assert all(row.items() <= candidates[seq].items() for seq, row in sample.items())
    for rank, seq in enumerate(sorted(candidates)):
        assert (
            abs(
                sum(sampled_seq < seq for sampled_seq in sample) / 500
                - rank / len(candidates)
            )
            < 0.06
        )

    reordered = read_arrow_table(small_dir, FITNESS_EVENTS).sort_by("event_id")
    append_table_file(tmp_path, FITNESS_EVENTS, reordered[:4000])
    append_table_file(tmp_path, FITNESS_EVENTS, reordered[4000:])
    assert index_by_key(sample_n(spark, str(tmp_path)), "seq") == sample
    assert index_by_key(sample_n(spark, small_dir, seed=1), "seq") != sample
    assert len(records(sample_n(spark, small_dir, size=10**4))) == len(candidates)
