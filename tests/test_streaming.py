"""Stream jobs over small built files, stopped and restarted from their checkpoints."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import rows
from pyspark.sql import functions as F

from cinelake.operators import silver
from cinelake.operators.quarantine import split_events
from cinelake.sources.raw import EVENT_SCHEMA
from cinelake.streaming import events as streams


def _arrivals(spark):
    """Three batch days; e1 is delivered again a day later and e3 twice in its own batch."""
    ts = dt.datetime
    d = dt.date
    data = [
        ("e1", 1, 7, "play", ts(2024, 1, 1, 10), "tv", 5, d(2024, 1, 1)),
        ("e2", 2, 7, "complete", ts(2024, 1, 1, 11), "web", 5, d(2024, 1, 1)),
        ("e3", 1, 8, "PLAY", ts(2024, 1, 1, 23), "tv", 5, d(2024, 1, 2)),
        ("e3", 1, 8, "PLAY", ts(2024, 1, 1, 23), "tv", 5, d(2024, 1, 2)),
        ("e1", 1, 7, "play", ts(2024, 1, 1, 10), "tv", 5, d(2024, 1, 2)),
        (None, 3, 7, "play", ts(2024, 1, 2, 9), "tv", 5, d(2024, 1, 2)),
        ("e4", 3, 9, "complete", ts(2024, 1, 3, 9), None, 9000, d(2024, 1, 3)),
        ("e5", None, 7, "seek", ts(2024, 1, 3, 9), "tv", 5, d(2024, 1, 3)),
    ]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def _run_twice(spark, tmp_path, run):
    events = _arrivals(spark)
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    days = [r[0] for r in events.select("date").distinct().orderBy("date").collect()]
    for part in (days[:1], days[1:]):
        for day in part:
            events.where(F.col("date") == day).coalesce(1).write.mode("append").parquet(landing)
        run(landing, out, ck)
    run(landing, out, ck)
    return events, out


def test_ingest_exactly_once(spark, tmp_path):
    events, out = _run_twice(spark, tmp_path, lambda l, o, c: streams.ingest_stream(spark, l, o, c, 1))
    assert rows(streams.read_streamed_bronze(spark, out)) == rows(events)


def test_dedup_keeps_first_delivery(spark, tmp_path):
    events, out = _run_twice(spark, tmp_path, lambda l, o, c: streams.dedup_stream(spark, l, o, c, 1))
    got = {r.event_id: r.date for r in streams.read_deduplicated(spark, out).collect()}
    assert got == {
        "e1": dt.date(2024, 1, 1),
        "e2": dt.date(2024, 1, 1),
        "e3": dt.date(2024, 1, 2),
        "e4": dt.date(2024, 1, 3),
        "e5": dt.date(2024, 1, 3),
    }


def test_dedup_moves_only_the_rows_of_a_micro_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "KEPT_APART", 1)
    events, out = _run_twice(spark, tmp_path, lambda l, o, c: streams.dedup_stream(spark, l, o, c, 1))
    ids = [r.event_id for r in streams.read_deduplicated(spark, out).collect()]
    assert sorted(ids) == ["e1", "e2", "e3", "e4", "e5"]
    emitted = streams._EmittedIds()
    for _ in range(2):
        emitted.add(events, 5)
    known = emitted.all().groupBy(*streams.ID_KEYS).count()
    known.collect()
    plan = known._jdf.queryExecution().executedPlan().toString().split("InMemoryTableScan")[0]
    emitted.forget()
    assert "Exchange" not in plan


def test_quarantine_and_quality(spark, tmp_path):
    events, out = _run_twice(spark, tmp_path, lambda l, o, c: streams.quarantine_stream(spark, l, o, c, 1))
    clean, bad = split_events(events)
    assert rows(streams.read_quarantined(spark, out)) == rows(bad)
    assert rows(streams.read_clean(spark, out)) == rows(clean)
    _, qout = _run_twice(spark, tmp_path / "q", lambda l, o, c: streams.batch_quality_stream(spark, l, o, c, 1))
    report = {r.date.isoformat(): tuple(r)[1:] for r in streams.read_batch_quality(spark, qout).collect()}
    assert report["2024-01-02"] == (4, 1, 2, 2, 0, 0, 3)
    assert report["2024-01-03"] == (2, 0, 0, 0, 1, 1, 0)


def test_top_titles_replaced_each_update(spark, tmp_path, edge_tables):
    dim = spark.createDataFrame([(7, "Seven"), (8, "Eight")], "movie_id bigint, title string")
    ratings = silver.fact_rating(edge_tables["ratings"])
    _, out = _run_twice(
        spark, tmp_path, lambda l, o, c: streams.top_titles_stream(spark, l, o, c, dim, ratings, 100, 1)
    )
    assert [(r.movie_id, r.unique_viewers, r.play_events) for r in streams.read_stream_top_titles(spark, out).collect()] == [
        (7, 2, 4),
        (8, 1, 2),
    ]


def test_file_with_wrong_schema_fails_the_stream(spark, tmp_path):
    events = _arrivals(spark)
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    events.coalesce(1).write.mode("append").parquet(landing)
    # A made-up file whose user_id is text, as a broken upstream export would write it.
    wrong = events.withColumn("user_id", F.concat(F.lit("u"), F.col("user_id").cast("string")))
    wrong.coalesce(1).write.mode("append").parquet(landing)
    with pytest.raises(Exception):
        streams.ingest_stream(spark, landing, out, ck)


def test_file_without_a_declared_column_stops_ingestion(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    events = _arrivals(spark)
    events.coalesce(1).write.parquet(landing)
    streams.ingest_stream(spark, landing, out, ck)
    events.select("event_id", "date").coalesce(1).write.mode("append").parquet(landing)
    with pytest.raises(Exception, match="declared columns"):
        streams.ingest_stream(spark, landing, out, ck)
    assert rows(streams.read_streamed_bronze(spark, out)) == rows(events)
