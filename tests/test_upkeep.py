"""Changes to stored tables in place: erasing users, merging files, replacing batches, and stops half-way."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import rows
from pyspark.sql import functions as F

from cinelake import cli
from cinelake.plans import marts, title_history, upkeep
from cinelake.sources import catalog, rewrite
from cinelake.sources.raw import EVENT_SCHEMA, read_csv, write_csv


def everything_stored(spark, root: str) -> list[tuple]:
    """User ids found in any data file below a lake's folder, whatever table it belongs to."""
    found = []
    for name in ("user_id", "userId"):
        files = spark.read.option("recursiveFileLookup", True).schema(f"{name} bigint").parquet(root)
        found += [r[0] for r in files.where(f"{name} IS NOT NULL").distinct().collect()]
    return sorted(set(found))


def test_erased_users_leave_no_row_in_any_file(spark, lake, edge_tables, tmp_path):
    erased = lambda user: user.isin(10, 21)
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in upkeep.erase_users(spark, lake, erased).collect()}
    assert counts == {
        "movies": (5, 5), "links": (1, 1), "ratings": (5, 3), "tags": (1, 0), "playback_events": (7, 4),
        "dim_movie": (4, 4), "dim_user": (8, 6), "fact_rating": (4, 2), "fact_playback_event": (6, 3),
        "movie_engagement": (4, 4), "daily_active_users": (3, 2), "top_titles": (2, 2),
    }
    assert everything_stored(spark, lake) == [11, 12, 13, 20, 22]
    left = edge_tables["playback_events"].where("user_id IS NULL OR user_id NOT IN (10, 21)")
    assert rows(catalog.read_table(spark, upkeep.EVENTS)) == rows(left)
    after = rows(spark.table("gold.movie_engagement"))

    again = upkeep.erase_users(spark, lake, erased).collect()
    assert all(r.rows_before == r.rows_after for r in again)
    raw = tmp_path / "left"
    for name, df in edge_tables.items():
        column = upkeep.USER_COLUMNS.get(name)
        (df.where(F.coalesce(~erased(F.col(column)), F.lit(True))) if column else df).write.parquet(f"{raw}/{name}.parquet")
    marts.ingest_bronze(spark, str(raw), str(tmp_path / "fresh"))
    marts.build_marts(spark, str(tmp_path / "fresh"))
    assert rows(spark.table("gold.movie_engagement")) == after


@pytest.mark.parametrize("table", ["ratings", "playback_events"])
def test_stopped_change_is_completed_when_the_lake_is_opened(spark, lake, edge_tables, monkeypatch, table):
    def stop(*_, **__):
        raise KeyboardInterrupt

    column = upkeep.USER_COLUMNS[table]
    with monkeypatch.context() as m:
        m.setattr(rewrite, "_replace_days", stop)
        m.setattr(catalog, "replace_table", stop)
        with pytest.raises(KeyboardInterrupt):
            rewrite.delete_rows(spark, f"bronze.{table}", F.col(column) == 10)
    assert catalog.read_table(spark, f"bronze.{table}").where(F.col(column) == 10).count() > 0
    marts.create_namespaces(spark, lake)
    left = edge_tables[table].where(f"{column} IS NULL OR {column} <> 10")
    assert rows(catalog.read_table(spark, f"bronze.{table}")) == rows(left)


def test_deleting_does_not_deal_rows_out_anew(spark, lake, edge_tables, monkeypatch):
    """The rows that stay lie together by day already, so a shuffle of the whole table would be for nothing."""
    monkeypatch.setattr(rewrite, "day_files", None)
    rewrite.delete_rows(spark, upkeep.EVENTS, F.col("user_id") == 10)
    left = edge_tables["playback_events"].where("user_id IS NULL OR user_id <> 10")
    assert rows(catalog.read_table(spark, upkeep.EVENTS)) == rows(left)
    rewrite.delete_rows(spark, upkeep.EVENTS, F.lit(True))
    assert catalog.read_table(spark, upkeep.EVENTS).isEmpty()


def test_merging_leaves_rows_and_one_file_a_day(spark, lake, edge_tables):
    events = edge_tables["playback_events"].repartition(3)
    late = dt.date(2024, 1, 9)
    for i in range(3):
        rewrite.load_batches(spark, upkeep.EVENTS, events.withColumn("date", F.lit(late + dt.timedelta(days=i))))
    before = rows(catalog.read_table(spark, upkeep.EVENTS))
    assert len(before) == 28
    merged = rows(upkeep.merge_event_files(spark, lake))
    assert [(str(r[0]), r[1], r[3]) for r in merged] == [("2024-01-02", 4, 1), ("2024-01-03", 12, 1), ("2024-01-04", 12, 1)]
    assert all(r[2] >= 4 for r in merged)
    assert rows(catalog.read_table(spark, upkeep.EVENTS)) == before
    assert [r[2] for r in rows(upkeep.merge_event_files(spark, lake))] == [1, 1, 1]

    # a corrected batch replaces its rows, also on days where it has none left
    corrected = events.where("event_id = 'e1'").withColumn("date", F.lit(late))
    for _ in range(2):
        rewrite.load_batches(spark, upkeep.EVENTS, corrected)
        stored = catalog.read_table(spark, upkeep.EVENTS)
        assert stored.count() == 22 and rows(stored.where(F.col("date") == late)) == rows(corrected)


def test_batch_leaves_days_that_only_it_held(spark, lake):
    far = dt.datetime(2031, 5, 5, 1)
    row = ("x", 1, 1, "play", far, "tv", 0, dt.date(2024, 1, 9))
    rewrite.load_batches(spark, upkeep.EVENTS, spark.createDataFrame([row], EVENT_SCHEMA))
    fixed = (*row[:4], dt.datetime(2024, 1, 3, 1), *row[5:])
    rewrite.load_batches(spark, upkeep.EVENTS, spark.createDataFrame([fixed], EVENT_SCHEMA))
    stored = catalog.read_table(spark, upkeep.EVENTS)
    assert rows(stored.where("event_id = 'x'")) == [fixed] and stored.count() == 8


def test_range_read_touches_only_matching_days(spark, lake, edge_tables):
    day = rewrite.read_time_range(spark, upkeep.EVENTS, dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 4))
    assert rows(day) == rows(edge_tables["playback_events"].where("to_date(event_ts) = '2024-01-03'"))
    assert {f.split("event_ts__day=")[1][:10] for f in day.select("event_id").inputFiles()} >= {"2024-01-03"}
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_ts__day" in plan and "2024-01-03" in plan


def test_stored_marts_are_checked_as_they_are(spark, tmp_path, edge_tables):
    root = str(tmp_path / "lake")
    for name, df in edge_tables.items():
        if name == "ratings":
            df = df.where("movieId <> 99")
        df.where("user_id IS NOT NULL" if name == "playback_events" else "true").write.parquet(f"{tmp_path}/clean/{name}.parquet")
    marts.ingest_bronze(spark, f"{tmp_path}/clean", root)
    marts.build_marts(spark, root)
    assert cli.main(["check", root]) == 0
    spark.sql("INSERT INTO gold.movie_engagement VALUES (NULL, 'damaged', 0, 0, 1.5, 9.0, 0)")
    found = [tuple(r) for r in marts.check_stored(marts.stored_models(spark)).where("NOT success").collect()]
    measured = [("not_null", "movie_id", 1, False), ("between", "completion_rate", 1, False), ("between", "avg_rating", 1, False)]
    assert sorted(found) == sorted((suite, "movie_engagement", *m) for suite in ("models", "gate") for m in measured)
    assert cli.main(["check", root]) == 1


def test_tables_of_others_keep_their_names(spark, lake, tmp_path, edge_tables):
    edge_tables["tags"].write.option("path", str(tmp_path / "mine")).saveAsTable("bronze.mine")
    marts.create_namespaces(spark, str(tmp_path / "other"))
    assert rows(spark.table("bronze.mine")) == rows(edge_tables["tags"])
    assert not spark.catalog.tableExists("bronze.ratings")
    spark.sql("DROP TABLE bronze.mine")


def test_exports_keep_text_as_it_was(spark, tmp_path):
    texts = ['a "b", c', "two\nlines", "two\r\nlines", "\r", " spaces ", "", None, '"', '""', ",", "\\", '\\"', "#x", "NULL", "ë中\t", "'", "\n"]
    tags = spark.createDataFrame([(i, i, t, None if i % 2 else i) for i, t in enumerate(texts)], "userId bigint, movieId bigint, tag string, timestamp bigint")
    write_csv(tags, str(tmp_path / "tags.csv"))
    read = read_csv(spark, str(tmp_path / "tags.csv"), tags.schema)
    assert rows(read) == rows(tags)
    profile = {r.column_name: tuple(r)[2:] for r in upkeep.profile_table(read, "tags").collect()}
    assert profile["tag"] == (17, 16, 16, sum(len(t or "") for t in texts)) and profile["timestamp"] == (17, 9, 9, None)


def test_history_has_a_run_for_each_unbroken_state(spark, tmp_path):
    day = lambda month: dt.date(2024, month, 1)
    movies = lambda *lines: spark.createDataFrame(lines, "movieId bigint, title string, genres string")
    exports = [
        movies((1, "One", "Drama"), (2, "Two", None), (3, "Three", "War"), (None, "Lost", None), (4, "B", "x"), (4, "A", None), (4, "A", "y")),
        movies((1, "One", "Drama"), (2, "Two", "War"), (4, "A", "y"), (4, None, "a")),
        movies((1, "One", "Drama"), (2, "Two", None), (3, "Three", "War"), (5, None, None)),
    ]
    root = str(tmp_path / "history")
    assert title_history.read_history(spark, root).count() == 0
    for month, export in enumerate(exports, start=1):
        for _ in range(2):
            title_history.merge_export(spark, export, day(month), root)
    expected = [
        (1, "One", "Drama", day(1), None), (2, "Two", None, day(1), day(2)), (2, "Two", "War", day(2), day(3)), (2, "Two", None, day(3), None),
        (3, "Three", "War", day(1), day(2)), (3, "Three", "War", day(3), None), (4, "A", "y", day(1), day(3)), (5, None, None, day(3), None),
    ]
    key = lambda r: (r[0], r[3])
    assert sorted((tuple(r) for r in title_history.read_history(spark, root).collect()), key=key) == sorted(expected, key=key)
    assert rows(title_history.titles_as_of(spark, root, dt.date(2024, 2, 20))) == [(1, "One", "Drama"), (2, "Two", "War"), (4, "A", "y")]
    with pytest.raises(ValueError):
        title_history.merge_export(spark, exports[0], day(2), root)
