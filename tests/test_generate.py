"""Generator properties: counts, domains, distinct ids, same rows for any partition count."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cinelake.plans.generate import generate_events


def _movies(spark, ids):
    return spark.createDataFrame([(i, f"T{i}", None) for i in ids] + [(None, "junk", None)], "movieId bigint, title string, genres string")


def test_counts_domains_and_days(spark):
    df = generate_events(spark, _movies(spark, [1, 2, 3]), dt.date(2024, 1, 1), days=3, per_day=100, users=(10, 11), seed=42)
    got = df.collect()
    assert len(got) == 300
    assert {r.user_id for r in got} <= {10, 11}
    assert {r.movie_id for r in got} == {1, 2, 3}
    assert {r.event_type for r in got} == {"play", "pause", "seek", "complete"}
    assert {r.device for r in got} == {"tv", "mobile", "web", "tablet"}
    assert all(0 <= r.position_seconds <= 7200 for r in got)
    assert all(r.event_ts.date() == r.date and r.event_ts.microsecond == 0 for r in got)
    assert len({r.event_id for r in got}) == 300
    assert all(len(r.event_id) == 36 and r.event_id == r.event_id.lower() for r in got)
    per_day = df.groupBy("date").count().collect()
    assert sorted((r.date, r["count"]) for r in per_day) == [
        (dt.date(2024, 1, 1), 100),
        (dt.date(2024, 1, 2), 100),
        (dt.date(2024, 1, 3), 100),
    ]


def test_same_rows_whatever_partitioning(spark):
    movies = _movies(spark, [5, 9])
    a = generate_events(spark, movies, days=2, per_day=50, users=(10, 11), seed=7, partitions=1)
    b = generate_events(spark, movies, days=2, per_day=50, users=(10, 11), seed=7, partitions=13)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = generate_events(spark, movies, days=2, per_day=50, users=(10, 11), seed=8)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_choices_are_roughly_uniform(spark):
    df = generate_events(spark, _movies(spark, range(1, 11)), days=1, per_day=20000, users=(1, 4), seed=3)
    counts = [r["count"] for r in df.groupBy("movie_id").count().collect()]
    assert min(counts) > 1700 and max(counts) < 2300
    secs = df.select(F.hour("event_ts").alias("h")).groupBy("h").count().collect()
    assert len(secs) == 24
