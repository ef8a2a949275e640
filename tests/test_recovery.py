"""Repairs of a lake: damaged event batches, a bad delete of ratings, and releases that must not go out."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import rows
from pyspark.sql import functions as F

from cinelake.plans import marts, releases, upkeep
from cinelake.sources import catalog, rewrite


def stored(spark) -> dict[str, list[tuple]]:
    """The rows of every model."""
    return {name: rows(spark.table(table)) for name, table in marts.model_tables().items()}


def test_only_damaged_batches_are_reloaded(spark, lake, edge_tables):
    events = edge_tables["playback_events"]
    day = lambda d: dt.date(2024, 1, d)
    third = events.where(F.col("date") == day(3))
    # one row lost, one doubled, and a value moved to the column beside it
    moved = events.where("event_id = 'e5'").withColumn("position_seconds", F.lit(None).cast("bigint")).withColumn("user_id", F.lit(0).cast("bigint"))
    rewrite.load_batches(spark, upkeep.EVENTS, third.where("event_id <> 'e2'").union(third.where("event_id = 'e3'")))
    rewrite.load_batches(spark, upkeep.EVENTS, events.where(F.col("date") == day(4)).where("event_id IS NULL OR event_id <> 'e5'").union(moved))
    rewrite.load_batches(spark, upkeep.EVENTS, third.where("event_id = 'e3'").withColumn("date", F.lit(day(9))))
    expected = [(day(2), 1, 1, 0, 0, False), (day(3), 3, 3, 1, 1, True), (day(4), 3, 3, 1, 1, True), (day(9), 0, 1, 0, 1, True)]
    assert rows(upkeep.reconcile_events(spark, lake, events)) == expected
    assert rows(catalog.read_table(spark, upkeep.EVENTS)) == rows(events)
    assert rows(upkeep.reconcile_events(spark, lake, events)) == [(day(2), 1, 1, 0, 0, False), (day(3), 3, 3, 0, 0, False), (day(4), 3, 3, 0, 0, False)]


def test_bad_delete_is_undone(spark, lake, edge_tables):
    before = stored(spark)
    version = rewrite.keep_version(spark, upkeep.RATINGS)
    rewrite.delete_rows(spark, upkeep.RATINGS, F.col("rating") <= 3.0)
    marts.build_marts(spark, lake)
    assert stored(spark) != before
    for expected in ([(1, 1, 2.25, 4.0, 2), (99, 1, 3.0, None, 1)], []):
        assert rows(upkeep.restore_ratings(spark, lake, version).select("movie_id", "lost_rows", "avg_before", "avg_after", "restored_rows")) == expected
        assert rows(spark.table(upkeep.RATINGS)) == rows(edge_tables["ratings"]) and stored(spark) == before
    marts.store_bronze(edge_tables["ratings"].limit(2), "ratings")
    assert spark.table(upkeep.RATINGS).count() == 2
    upkeep.erase_users(spark, lake, lambda user: user == 10)
    with pytest.raises(ValueError, match="forgotten"):
        rewrite.read_version(spark, upkeep.RATINGS, version)


def test_restored_events_lose_days_that_came_later(spark, lake, edge_tables):
    version = rewrite.keep_version(spark, upkeep.EVENTS)
    late = edge_tables["playback_events"].limit(1).withColumn("event_ts", F.expr("TIMESTAMP_NTZ '2030-01-01 00:00:00'"))
    rewrite.load_batches(spark, upkeep.EVENTS, late.withColumn("date", F.lit(dt.date(2030, 1, 1))))
    rewrite.restore_version(spark, upkeep.EVENTS, version)
    assert rows(catalog.read_table(spark, upkeep.EVENTS)) == rows(edge_tables["playback_events"])


def test_releases_go_out_whole_or_not_at_all(spark, tmp_path, edge_tables, monkeypatch):
    root = str(tmp_path / "lake")
    movies, ratings, events = (edge_tables[n] for n in ("movies", "ratings", "playback_events"))
    few = events.where("event_id <> 'e6'")
    first = {r.table_name: tuple(r)[1:] for r in releases.publish(spark, root, movies, ratings, few).collect()}
    assert first["dim_movie"] == (4, 4, True) and first["fact_playback_event"] == (5, 5, True) and len(first) == 7
    live = stored(spark)
    refused = {r.table_name: tuple(r)[1:] for r in releases.publish(spark, root, movies.where("movieId < 3"), ratings, events).collect()}
    assert refused["dim_movie"] == (2, 4, False) and refused["fact_playback_event"] == (6, 5, False) and stored(spark) == live

    replace, done = catalog.replace_table, []

    def stop(df, name, *args, **options):
        if len(done) == 3:
            raise KeyboardInterrupt
        done.append(name)
        replace(df, name, *args, **options)

    with monkeypatch.context() as m:
        m.setattr(catalog, "replace_table", stop)
        with pytest.raises(KeyboardInterrupt):
            releases.publish(spark, root, movies, ratings, events)
    marts.create_namespaces(spark, root)
    switched = stored(spark)
    again = releases.publish(spark, root, movies, ratings, events)
    assert again.where("published").count() == 7 and stored(spark) == switched != live
