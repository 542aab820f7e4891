import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pulseloom.profiles.point_in_time import rebuild_context
from pulseloom.profiles.profile import derive_physiology, list_owned_devices
from pulseloom.sources.schemas import (
    API_REQUESTS,
    DEVICES,
    FEEDBACK_EVENTS,
    FITNESS_EVENTS,
    NUTRITION_LOGS,
    USERS,
)
from tests.support import make_df, records, utc, values

AS_OF = utc("2025-06-10")


@pytest.mark.parametrize("activities", [3, 200])
def test_point_in_time_favorite_activity_matches_brute_force(spark, activities):
    rng = random.Random(activities)
    names = [None, "", *(f"sport {number}" for number in range(activities))]

    def random_timestamp():
        return AS_OF + timedelta(hours=6 * rng.randrange(120))

    def random_user_id():
        return rng.choice(["heavy"] * 20 + ["light"])

    events = [
        {
            "user_id": random_user_id(),
            "activity_type": rng.choice(names),
            "event_ts": random_timestamp(),
        }
        for _ in range(300)
    ]
    requests = [
        {
            "user_id": rng.choice([random_user_id(), "light"]),
            "received_ts": random_timestamp(),
        }
        for _ in range(150)
    ]
    context_df = rebuild_context(
        make_df(spark, API_REQUESTS, requests),
        make_df(spark, FITNESS_EVENTS, events),
        make_df(spark, FEEDBACK_EVENTS),
        make_df(spark, NUTRITION_LOGS),
    )

    def get_expected_favorite(request):
        counts = Counter(
            event["activity_type"]
            for event in events
            if event["user_id"] == request["user_id"]
            and timedelta()
            <= request["received_ts"] - event["event_ts"]
            <= timedelta(days=7)
        )
        return min(
            counts, key=lambda name: (-counts[name], name is None, name), default=None
        )

    favorites = values(context_df, "favorite_activity", order="request_id")
    assert favorites == [get_expected_favorite(request) for request in requests]


def test_device_is_listed_only_for_latest_owner(spark):
    versions = [
        ("b", "ann"),
        ("a", "bo"),
        ("a", "ann"),
        ("c", "bo"),
        ("c", None),
        ("", "bo"),
    ]
    devices_df = make_df(
        spark, DEVICES, [{"device_id": d, "user_id": owner} for d, owner in versions]
    )
    assert records(list_owned_devices(devices_df)) == [
        {"user_id": "ann", "device_ids": ["a", "b"], "device_count": 2}
    ]


def test_bmi_requires_positive_height(spark):
    users = [
        {"user_id": user_id, "height_cm": height, "weight_kg_start": 90.0}
        for user_id, height in [("a", 150.0), ("b", 0.0), ("c", -150.0), ("d", None)]
    ]
    physiology_df = derive_physiology(make_df(spark, USERS, users), AS_OF)
    assert values(physiology_df, "bmi", "weight_at_bmi_25", order="user_id") == [
        (40.0, 56.2),
        *[(None, None)] * 3,
    ]
