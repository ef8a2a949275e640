"""Quality checks pass on clean rows and report exactly the violating rows on dirty ones."""

from __future__ import annotations

import datetime as dt

from conftest import rows
from pyspark.sql import functions as F

from cinelake.operators import quality
from cinelake.sources.raw import EVENT_SCHEMA


def _events(spark, extra=()):
    base = [
        ("a", 1, 1, "play", dt.datetime(2024, 1, 1, 1), "tv", 10, dt.date(2024, 1, 1)),
        ("b", 2, 1, "complete", dt.datetime(2024, 1, 1, 2), "web", 7200, dt.date(2024, 1, 1)),
    ]
    return spark.createDataFrame(base + list(extra), EVENT_SCHEMA)


def test_single_checks_on_dirty_rows(spark):
    day, ts = dt.date(2024, 1, 2), dt.datetime(2024, 1, 2)
    dirty = _events(
        spark,
        [
            ("a", None, 1, "PLAY", ts, "tv", -1, day),
            (None, 3, 1, "play ", ts, None, 7201, day),
            ("c", 3, 1, "", ts, "tv", None, day),
        ],
    )
    assert dirty.transform(lambda d: quality.check_not_null(d, "user_id")).count() == 1
    assert rows(quality.check_unique(dirty, "event_id")) == [("a", 2)]
    assert rows(quality.check_accepted_values(dirty, "event_type", ("play", "pause", "seek", "complete"))) == [
        ("", 1),
        ("PLAY", 1),
        ("play ", 1),
    ]
    outside = quality.check_between(dirty, "position_seconds", 0, 7200)
    assert sorted(r.position_seconds for r in outside.collect()) == [-1, 7201]


def test_between_counts_nan_outside_and_null_inside(spark):
    df = spark.createDataFrame([(0.5,), (5.0,), (float("nan"),), (None,), (5.5,)], "rating double")
    assert df.transform(lambda d: quality.check_between(d, "rating", 0.5, 5.0)).count() == 2
    mostly = quality.check_mostly(df, quality.Check("between", "rating", min_value=0.5, max_value=5.0), 0.5).first()
    assert (mostly.evaluated, mostly.failures, mostly.success) == (4, 2, True)
    empty = quality.check_mostly(df.where("false"), quality.Check("between", "rating", min_value=0.5, max_value=5.0))
    assert tuple(empty.first()) == (0, 0, 1.0, True)


def test_relationships_and_row_count(spark, edge_tables):
    orphans = quality.check_relationships(edge_tables["ratings"], "movieId", edge_tables["movies"], "movieId")
    assert [r.movieId for r in orphans.collect()] == [99]
    assert tuple(quality.check_row_count(edge_tables["movies"].where("false")).first()) == (0, False)


def test_suite_one_pass_verdicts(spark):
    ts, day = dt.datetime(2024, 1, 3), dt.date(2024, 1, 3)
    dirty = _events(spark, [("a", 5, 2, "rewind", ts, "tv", 9000, day)])
    res = quality.validate_suite(dirty, quality.event_table_suite()).collect()
    assert [(r.seq, r.check_name, r.failures) for r in res] == [
        (1, "row_count", 0),
        (2, "not_null", 0),
        (3, "unique", 2),
        (4, "accepted_values", 1),
        (5, "between", 1),
    ]
    assert all(r.suite_success is False for r in res)
    clean = quality.validate_suite(_events(spark), quality.event_table_suite()).collect()
    assert all(r.success and r.suite_success for r in clean)


def test_gate_skips_nan_ratings(spark):
    df = spark.createDataFrame(
        [(1, 0.5, float("nan")), (2, 1.0, None)], "movie_id bigint, completion_rate double, avg_rating double"
    )
    gate = quality.gate_engagement(df.withColumn("title", F.lit("t"))).collect()
    assert all(r.success for r in gate)


def test_batch_quality(spark):
    late = dt.datetime(2024, 1, 1, 23)
    df = _events(
        spark,
        [
            ("a", None, 1, "PLAY", late, "tv", None, dt.date(2024, 1, 2)),
            ("a", 1, 1, "play", late, "tv", 5, dt.date(2024, 1, 2)),
            (None, 1, 1, "play", late, "tv", 5, dt.date(2024, 1, 2)),
        ],
    )
    got = rows(quality.batch_quality(df))
    assert got == [
        (dt.date(2024, 1, 1), 2, 0, 0, 0, 0, 0, 0),
        (dt.date(2024, 1, 2), 3, 1, 2, 1, 1, 1, 3),
    ]


def test_empty_table_fails_a_least_row_count(spark):
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    verdicts = quality.validate_suite(empty, quality.event_table_suite()).collect()
    assert [r["success"] for r in verdicts if "row_count" in tuple(map(str, r))] == [False]
