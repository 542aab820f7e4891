import bisect
from collections import defaultdict
from datetime import date, timedelta

from pulseloom.insights.metrics import (
    estimate_meal_fat,
    derive_workout_metrics,
    sum_meal_nutrients,
)
from pulseloom.insights.population import (
    ACTIVE_WINDOW_DAYS,
    QUANTILES,
    VITAL_SIGNS,
    active_users_approx,
    estimate_active_users,
    sketch_daily_users,
    vitals_percentiles_approx,
)
from pulseloom.insights.quality import audit_facts
from pulseloom.insights.training import (
    find_step_streaks,
    sessionize_events,
    rank_among_peers,
)
from pulseloom.insights.wellness import correlate_daily_measures, enrich_sleep_sessions
from pulseloom.sources.csv_layout import NUTRITION_CSV
from pulseloom.sources.schemas import (
    FACTS,
    FEEDBACK_EVENTS,
    FITNESS_EVENTS,
    FOODS,
    NUTRIENTS,
    NUTRITION_LOGS,
    SLEEP_SESSIONS,
    USERS,
)
from tests.support import (
    index_by_key,
    make_facts,
    make_df,
    records,
    read_arrow_table,
    utc,
    values,
)


def event(time, user="u", **columns):
    return {"user_id": user, "event_ts": utc(time), **columns}


def test_speed_and_calories_require_known_activity_and_duration(spark):
    cases = [
        ("running", 1800),
        ("running", 0),
        ("Running", 1800),
        ("yoga", -3600),
        ("cycling", None),
    ]
    events = [
        {"activity_type": activity, "duration_s": duration, "distance_m": 3000.0}
        for activity, duration in cases
    ]
    metrics_df = derive_workout_metrics(make_df(spark, FITNESS_EVENTS, events))
    assert values(metrics_df, "speed_kmh", "met_calories", order="seq") == [
        (6.0, 294),
        (None, 0),
        (None, None),
        (None, -183),
        (None, None),
    ]


def test_derived_fat_is_non_negative_and_null_for_missing_inputs(spark):
    meals = [
        {"calories": kcal, "protein_g": 40, "carbs_g": 80} for kcal in (200, 497, None)
    ]
    derived_df = estimate_meal_fat(make_df(spark, NUTRITION_LOGS, meals))
    assert values(derived_df, "derived_fat_g", order="seq") == [0, 1, None]


def test_nutrient_totals_include_only_known_foods_with_integer_quantities(spark):
    quantities = ["", ', "qty": null', ', "qty": 3', ', "qty": 1.5', ', "qty": "2"']
    items = ", ".join(
        [*(f'{{"name": "é"{qty}}}' for qty in quantities), '{"name": "e"}', "null"]
    )
    meals = [
        {"log_id": "a", "food_items": f"[{items}]"},
        {"log_id": "b", "food_items": f"[{items}"},
    ]
    foods_df = make_df(
        spark, FOODS, [{"food_name": "é", **dict.fromkeys(NUTRIENTS, 10)}]
    )
    totals_df = sum_meal_nutrients(make_df(spark, NUTRITION_CSV, meals), foods_df)
    columns = ("item_count", "matched_count", "calories")
    assert values(totals_df, *columns, order="log_id") == [(7, 3, 50), (0, 0, None)]


def test_long_event_extends_session_and_overlapping_time_counts_once(spark):
    events = [
        event("2026-01-05 23:00", duration_s=7200),
        event("2026-01-05 23:10", duration_s=60),
        event("2026-01-06 01:30", duration_s=-60),
        event("2026-01-06 02:00:00.000001", duration_s=10),
        event("2026-01-06 02:00:05.500001", duration_s=10),
    ]
    sessions_df = sessionize_events(make_df(spark, FITNESS_EVENTS, events))
    actual = values(sessions_df, "event_count", "active_s", order="session_start")
    assert actual == [(3, 7200), (2, 15.5)]


def test_streak_ties_resolve_to_latest_and_current_streak_ignores_future_events(spark):
    steps_by_day = {
        1: 5000,
        2: 5000,
        3: 5000,
        4: 4999,
        6: 5000,
        7: 5000,
        8: 5000,
        10: None,
    }
    events = [
        event(f"2026-01-{day:02}", step_increment=count)
        for day, count in steps_by_day.items()
    ]
    [streaks] = records(
        find_step_streaks(make_df(spark, FITNESS_EVENTS, events), utc("2026-01-08"))
    )
    assert list(streaks.values()) == ["u", 8, 6, 3, date(2026, 1, 6), 2]


def test_tied_peers_share_rank_and_median_is_interpolated_for_even_sized_group(spark):
    steps_by_user = {"a": 0, "b": 0, "c": 0, "d": 5, "e": 9, "f": 9}
    events = [
        event("2026-01-05", user, step_increment=count)
        for user, count in steps_by_user.items()
    ]
    ranked_df = rank_among_peers(
        make_df(spark, FITNESS_EVENTS, events), make_df(spark, USERS)
    )
    assert values(ranked_df, "step_rank", "peer_median", order="user_id") == [
        (rank, 2.5) for rank in (4, 4, 4, 3, 1, 1)
    ]


def test_sleep_enrichment_windows_include_start_and_exclude_end(spark):
    def make_sleep_session(user):
        return dict(
            user_id=user,
            start_ts=utc("2026-01-05 22:00"),
            end_ts=utc("2026-01-06 06:00"),
        )

    workout_times = [
        "2026-01-04 21:59:59.999999",
        "2026-01-04 22:00",
        "2026-01-05 22:00",
    ]
    feedback = [event("2026-01-06 06:00", energy=energy) for energy in (None, 4, 5)]
    feedback += [
        event("2026-01-06 05:59", "v", energy=1),
        event("2026-01-07 06:00", "v", energy=2),
    ]
    enriched_df = enrich_sleep_sessions(
        make_df(
            spark, SLEEP_SESSIONS, [make_sleep_session("u"), make_sleep_session("v")]
        ),
        make_df(
            spark,
            FITNESS_EVENTS,
            [*map(event, workout_times), event(workout_times[0], "v")],
        ),
        make_df(spark, FEEDBACK_EVENTS, feedback),
    )
    assert values(
        enriched_df, "workout_count", "last_workout_ts", "next_energy", order="seq"
    ) == [
        (1, utc("2026-01-04 22:00"), 4),
        (0, None, None),
    ]


def test_constant_measure_has_null_correlation(spark):
    days = {f"2026-01-0{day}": day for day in (1, 2, 3)}
    tables = make_facts(
        spark,
        fitness_events=[event(day, duration_s=10 * n) for day, n in days.items()],
        sleep_sessions=[
            {"user_id": "u", "end_ts": utc(day), "quality": 0.1} for day in days
        ],
        feedback_events=[
            event(day, energy=n, perceived_exertion=-n) for day, n in days.items()
        ],
    )
    assert values(
        correlate_daily_measures(tables), "pair_name", "correlation", order="pair_name"
    ) == [
        ("duration_exertion", -1.0),
        ("sleep_energy", None),
    ]


def test_audit_counts_data_quality_issues_and_includes_empty_tables(spark):
    latest_event = event("2026-01-10", seq=1, event_id="a")
    events = [
        latest_event,
        latest_event,
        event("2026-01-08", seq=2, event_id="a"),
        event("2026-01-07 23:59", seq=3),
        event("2026-01-01", None, seq=4),
        {"seq": 5, "user_id": "stranger"},
    ]
    users_df = make_df(spark, USERS, [{"user_id": "u"}] * 2)
    audit_df = audit_facts(
        make_facts(spark, fitness_events=events), users_df, utc("2026-01-08")
    )
    counts = {
        name: list(row.values())[1:]
        for name, row in index_by_key(audit_df, "table_name").items()
    }
    assert counts.pop("fitness_events") == [6, 1, 1, 1, 1, 1, 1, 1]
    assert list(counts.values()) == [[0] * 8] * 3


def test_active_user_estimates_are_close_to_exact_counts(spark, small_dir):
    user_ids_by_date = defaultdict(list)
    for table in FACTS:
        for row in read_arrow_table(small_dir, table).to_pylist():
            if row["user_id"] is not None and row[table.time]:
                user_ids_by_date[row[table.time].date()].append(row["user_id"])

    estimates = index_by_key(active_users_approx(spark, small_dir), "activity_date")
    assert estimates.keys() == user_ids_by_date.keys()
    for day, row in estimates.items():
        assert row["row_count"] == len(user_ids_by_date[day])
        for window_days in ACTIVE_WINDOW_DAYS:
            users = {
                user
                for offset in range(window_days)
                for user in user_ids_by_date.get(day - timedelta(offset), ())
            }
            assert abs(row[f"users_{window_days}d"] - len(users)) <= max(
                2, 0.05 * len(users)
            )


def test_daily_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    events_df = spark.range(600_000).selectExpr(
        "string(id div 2) AS user_id", "timestamp_seconds(id % 3 * 86400) AS event_ts"
    )
    sketches_df = sketch_daily_users({FITNESS_EVENTS: events_df})
    assert all(len(row["users"]) < 17_000 for row in records(sketches_df))
    estimates_df = estimate_active_users(sketches_df)
    daily_users, weekly_users = values(
        estimates_df, "users_1d", "users_7d", order="activity_date"
    )[-1]
    assert (
        abs(daily_users / 200_000 - 1) < 0.03 and abs(weekly_users / 300_000 - 1) < 0.03
    )


def test_vital_percentiles_are_within_rank_error_tolerance(spark, small_dir):
    readings = defaultdict(list)
    for row in read_arrow_table(small_dir, FITNESS_EVENTS).to_pylist():
        activity = "unknown" if row["activity_type"] is None else row["activity_type"]
        for vital in VITAL_SIGNS:
            if row[vital] is not None:
                bisect.insort(readings[activity, vital], row[vital])

    percentiles = index_by_key(
        vitals_percentiles_approx(spark, small_dir), "activity", "vital"
    )
    assert percentiles.keys() == readings.keys()
    for key, sorted_readings in readings.items():
        count = len(sorted_readings)
        assert percentiles[key]["value_count"] == count
        for name, quantile in QUANTILES.items():
            min_rank = sorted_readings.index(percentiles[key][name]) + 1
            max_rank = bisect.bisect_right(sorted_readings, percentiles[key][name])
            assert (
                max(min_rank - quantile * count, quantile * count - max_rank)
                <= 0.01 * count + 1
            )
