"""Test operators against brute-force results on data skewed toward one hot key and the null key."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pulseloom.operators.as_of import RangeSum, as_of_join, range_join
from pulseloom.operators.selection import (
    latest_per_key,
    filter_rows,
    since,
    top_n_distinct,
)
from pulseloom.operators.skew import MAX_SLICES, SAMPLES_PER_SLICE, salted_lookup_join
from pulseloom.operators.timeline import (
    Timeline,
    running_last,
    running_max,
    running_sum,
)
from pulseloom.sources.schemas import NUTRITION_LOGS, Table
from pulseloom.sources.tables import create_small_table
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_df,
    plan_text,
    utc,
    values,
)

READINGS = Table(
    "readings", {"seq": "bigint", "key": "string", "at": "bigint", "value": "bigint"}
)

UNSLICED = 10**6
SOME_SLICES = 60
ONE_ROW_SLICES = 1


def make_random_readings(count, seed):
    rng = random.Random(seed)
    return [
        {
            "seq": seq,
            "key": rng.choice(["heavy"] * 5 + [None] * 3 + ["a", "b"]),
            "at": rng.choice([None, 50, 50, *range(0, 200, 7)]),
            "value": (
                rng.choice([None, None, *range(-3, 6)]) if seq % 200 < 130 else None
            ),
        }
        for seq in rng.sample(range(count * 2), count)
    ]


def sort_readings(rows):
    return sorted(
        rows, key=lambda row: (row["at"] is not None, row["at"] or 0, row["seq"])
    )


@pytest.mark.parametrize("rows_per_slice", [UNSLICED, SOME_SLICES, ONE_ROW_SLICES])
@pytest.mark.parametrize("copies_of_one_row", [3, 300])
def test_timeline_matches_sequential_scan_per_key(
    spark, slice_rows, rows_per_slice, copies_of_one_row
):
    slice_rows(rows_per_slice)
    rows = make_random_readings(600, seed=1)
    duplicated_df = make_df(
        spark, READINGS, rows + rows[:40] + rows[:1] * copies_of_one_row
    )
    value = col("value")
    result_df = (
        Timeline.of(duplicated_df, ["key"], ["at", "seq"], drop_copies=True)
        .trailing_sums(70, "position", recent=value)
        .running(total=running_sum(value), last=running_last(value))
        .running(record=running_max(col("total")), include_current=False)
        .to_frame()
        .select("seq", "position", "recent", "total", "last", "record")
    )

    expected = []
    for key in {row["key"] for row in rows}:
        seen, totals = [], []
        for row in sort_readings(row for row in rows if row["key"] == key):
            seen.append(row["value"])
            non_null = [value for value in seen if value is not None]
            expected.append(
                {
                    "seq": row["seq"],
                    "position": len(seen),
                    "recent": sum(filter(None, seen[-70:])),
                    "total": sum(non_null) if non_null else None,
                    "last": non_null[-1] if non_null else None,
                    "record": max(totals, default=None),
                }
            )
            totals += [sum(non_null)] if non_null else []
    assert_same_rows(result_df, expected)


def test_slice_size_is_bounded_when_all_timestamps_tie(spark, slice_rows):
    slice_rows(2000)
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 500) AS key", "0 AS at", "id"
    )
    sliced_df = Timeline.of(df, ["key"], ["at", "id"]).rows
    sizes_df = sliced_df.groupBy("key", "_slice").count()
    assert sizes_df.agg(F.max("count")).first()[0] < 4000
    assert sizes_df.filter("key >= 0").count() == 500


def test_hot_key_can_be_split_into_max_slices(spark, slice_rows):
    slice_rows(1)
    df = spark.range(MAX_SLICES * SAMPLES_PER_SLICE).selectExpr("'heavy' AS key", "id")
    timeline = Timeline.of(df, ["key"], ["id"])
    assert len(timeline.cuts.first()["_cuts"]) == MAX_SLICES
    numbered_df = timeline.running(position=running_sum(lit(1))).to_frame()
    assert numbered_df.filter("position = id + 1").count() == df.count()


def test_timeline_without_hot_keys_uses_single_shuffle(spark):
    df = make_df(spark, READINGS, make_random_readings(50, seed=2))
    timeline = Timeline.of(df, ["key"], ["seq"], drop_copies=True)
    chained = timeline.trailing_sums(3, "n", a=col("value")).running(
        b=running_max(col("a"))
    )
    plan = plan_text(chained.to_frame())
    assert (plan.count("Exchange"), plan.count("Sort "), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_deduplication_adds_no_columns_to_shuffle(spark):
    df = spark.range(9).selectExpr("id % 2 AS key", "id % 3 AS at", "id AS seq")
    plan = plan_text(
        Timeline.of(df, ["key"], ["at", "seq"], drop_copies=True).to_frame()
    )
    assert re.findall(r" AS (\w+)", plan.partition("Exchange")[2]) == df.columns


def test_rows_with_nulls_are_deduplicated_per_key(spark):
    distinct_rows = [
        (key, at, seq) for key in ("a", None) for at in (None, 1) for seq in (None, 1)
    ]
    schema = "key string, at bigint, seq bigint"
    df = create_small_table(spark, distinct_rows * 2, schema)
    timeline = Timeline.of(df, ["key"], ["at", "seq"], drop_copies=True)
    assert_same_rows(
        timeline.to_frame(), create_small_table(spark, distinct_rows, schema)
    )


@pytest.mark.parametrize("rows_per_slice", [UNSLICED, SOME_SLICES])
def test_as_of_and_range_joins_match_brute_force(spark, slice_rows, rows_per_slice):
    slice_rows(rows_per_slice)
    facts = make_random_readings(400, seed=3)
    probes = make_random_readings(120, seed=4)
    facts_df = make_df(spark, READINGS, facts)
    probes_df = make_df(spark, READINGS, probes)
    latest = {"latest": running_last(col("value"))}
    sums = {"now": RangeSum("value", 0), "lately": RangeSum("value", 21)}
    range_results = index_by_key(
        range_join(probes_df.drop("value"), facts_df, ["key"], sums, latest), "seq"
    )
    as_of_results = index_by_key(
        as_of_join(probes_df.drop("value"), facts_df, ["key"], latest), "seq"
    )

    assert len(range_results) == len(as_of_results) == len(probes)
    for probe in probes:
        prior_facts = sort_readings(
            fact
            for fact in facts
            if fact["key"] == probe["key"]
            and None not in (fact["at"], probe["at"], fact["value"])
            and fact["at"] <= probe["at"]
        )
        actual = range_results[probe["seq"]]
        assert actual["latest"] == (prior_facts[-1]["value"] if prior_facts else None)
        assert actual["latest"] == as_of_results[probe["seq"]]["latest"]
        for name, (_, span) in sums.items():
            assert actual[name] == sum(
                f["value"] for f in prior_facts if f["at"] >= probe["at"] - span
            )


@pytest.mark.parametrize("rows_per_slice", [UNSLICED, SOME_SLICES])
def test_as_of_self_join_matches_two_dataframe_join(spark, slice_rows, rows_per_slice):
    slice_rows(rows_per_slice)
    readings = make_random_readings(400, seed=7)
    df = make_df(spark, READINGS, readings + readings[:50])
    is_probe = when(col("seq") % 11 > 0, col("seq") % 3 == 0)
    aggregates = {
        "total": running_sum(col("value")),
        "latest": running_last(col("value")),
    }
    probes_df = df.filter(is_probe).drop("value")
    facts_df = df.filter(~is_probe)
    assert_same_rows(
        as_of_join(is_probe, df, ["key"], aggregates, drop_copies=True).drop("value"),
        as_of_join(probes_df, facts_df, ["key"], aggregates, drop_copies=True),
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_join_matches_unsalted_join(spark, slice_rows, how):
    slice_rows(SOME_SLICES)
    df = make_df(spark, READINGS, make_random_readings(500, seed=5))
    lookup_df = create_small_table(
        spark,
        [("heavy", 1), ("heavy", 2), ("a", 3), (None, 4)],
        "key string, found int",
    )
    salted_df = salted_lookup_join(df, lookup_df, ["key"], spread_by="seq", how=how)
    assert "_salt" in plan_text(salted_df)
    assert_same_rows(salted_df, df.join(lookup_df, "key", how))


@pytest.mark.parametrize("count", [0, 1, 7, 500])
def test_top_n_distinct_ignores_duplicates(spark, count):
    rows = make_random_readings(100, seed=6)
    rows_desc = sorted(rows, key=lambda row: -row["seq"])
    duplicated_df = make_df(spark, READINGS, rows + rows_desc[:3] * 50)
    assert_same_rows(
        top_n_distinct(duplicated_df, col("seq"), count), rows_desc[:count]
    )


def test_latest_per_key_returns_entire_row_and_sorts_null_timestamps_first(spark):
    rows = [
        {"seq": 1, "key": "a", "at": 5, "value": 1},
        {"seq": 2, "key": "a", "at": 5, "value": None},
        {"seq": 3, "key": "a", "at": None, "value": 3},
        {"seq": 4, "key": "b", "at": None, "value": 4},
    ]
    latest_df = latest_per_key(make_df(spark, READINGS, rows), ["key"], ["at", "seq"])
    assert values(latest_df, "seq", "value", order="key") == [(2, None), (4, 4)]


def test_filter_rows_accepts_dict_predicate_or_none(spark):
    df = make_df(
        spark, READINGS, [{"key": "a", "value": 1}, {"key": "a"}, {"key": "A"}]
    )
    for condition, expected_seqs in [
        ({"key": "a", "value": 1}, [1]),
        ({"value": None}, [2, 3]),
        (col("seq") > 2, [3]),
        ({}, [1, 2, 3]),
        (None, [1, 2, 3]),
    ]:
        assert values(filter_rows(df, condition), "seq", order="seq") == expected_seqs


def test_since_has_inclusive_start_and_optional_upper_bound(spark):
    times = ["2026-01-06 23:59:59.999999", "2026-01-07", "2026-01-10", "2026-01-11"]
    meals_df = make_df(
        spark, NUTRITION_LOGS, [{"log_ts": utc(time)} for time in times] + [{}]
    )
    as_of = utc("2026-01-10")
    assert values(since(meals_df, "log_ts", as_of, 3), "seq", order="seq") == [2, 3, 4]
    bounded_df = since(meals_df, "log_ts", as_of, 3, stop_at_as_of=True)
    assert values(bounded_df, "seq", order="seq") == [2, 3]
