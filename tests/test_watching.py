"""Time played, audience retention and related titles on hand-worked rows."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from conftest import rows

from cinelake.operators import watching

SESSIONS = "session_id string, user_id bigint, movie_id bigint, segments array<struct<from_second: bigint, to_second: bigint>>"


@pytest.fixture(scope="module")
def sessions(spark):
    return spark.createDataFrame(
        [
            ("a", 1, 1, [(0, 90), (60, 120)]),
            ("a", 1, 1, [(0, 90)]),  # interim report of the same session
            ("a", 1, 1, [(0, 90), (60, 120)]),
            ("b", 2, 1, [(60, 61), (7199, 7200), (50, 50), (9, 3), (-1, 5), (0, 86400), (5, None), None]),
            ("c", None, 1, [(0, 10)]),
            ("a", 1, 2, [(3540, 3660)]),
            ("d", 3, 2, None),
            ("e", 3, 2, []),
            ("f", 4, 99, [(0, 10)]),
        ],
        SESSIONS,
    )


def test_seconds_count_once_per_session(edge_tables, sessions):
    found = rows(watching.title_watch_time(edge_tables["movies"], sessions))
    assert found == [(1, 3, 2, 120 + 2 + 10), (2, 1, 1, 120), (3, 0, 0, 0), (4, 0, 0, 0)]


def test_minutes_count_once_per_viewer(edge_tables, sessions):
    found = rows(watching.audience_retention(edge_tables["movies"], sessions))
    assert found == [(1, 0, 1, 0.5), (1, 1, 2, 1.0), (1, 119, 1, 0.5), (2, 59, 1, 1.0), (2, 60, 1, 1.0)]


def test_whole_title_fills_every_minute(spark, edge_tables):
    whole = spark.createDataFrame([("a", 1, 1, [(0, 7200)])], SESSIONS)
    assert rows(watching.audience_retention(edge_tables["movies"], whole)) == [(1, m, 1, 1.0) for m in range(120)]


def test_user_with_thousands_of_titles_is_counted_in_parts(spark):
    r = random.Random(6)
    watched = {0: set(range(2000))} | {u: set(r.sample(range(2000), 6)) for u in range(1, 40)}
    finished = spark.createDataFrame([(u, m) for u, own in watched.items() for m in own], "user_id bigint, movie_id bigint")
    shared = watching.count_shared_users(finished)
    assert shared.count() == 2000 * 1999 // 2
    expected = {}
    for u in range(1, 40):
        for pair in combinations(sorted(watched[u]), 2):
            expected[pair] = expected.get(pair, 1) + 1
    assert {(a, b): n for a, b, n in shared.where("shared_users > 1").collect()} == expected


def test_pairs_of_titles_are_counted_where_they_are_built(spark):
    finished = spark.range(100).selectExpr("id % 3 AS user_id", "id AS movie_id")
    plan = watching.count_shared_users(finished)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("Generate")]


def test_no_sessions_and_no_events(spark, edge_tables):
    movies, none = edge_tables["movies"], spark.createDataFrame([], SESSIONS)
    assert rows(watching.title_watch_time(movies, none)) == [(i, 0, 0, 0) for i in (1, 2, 3, 4)]
    assert watching.audience_retention(movies, none).count() == 0
    assert watching.related_titles(watching.finished_titles(movies, edge_tables["playback_events"].limit(0))).count() == 0
