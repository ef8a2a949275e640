"""Versioned tables: snapshots, delete, time travel, rollback, column add and expiry."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import rows
from pyspark.sql import functions as F

from cinelake.plans import history


def _low():
    return F.col("rating") < 1.0


def test_undo_a_bad_delete(spark, tmp_path, edge_tables):
    ratings = edge_tables["ratings"]
    root = str(tmp_path / "v")
    s1 = history.load_version(ratings, root, "replace")
    history.delete_where(spark, root, _low())
    assert history.read_current(spark, root).count() == 4
    assert history.read_current(spark, root).where(F.col("rating").isNull()).count() == 1
    assert rows(history.read_as_of(spark, root, s1)) == rows(ratings)
    history.rollback_to_snapshot(spark, root, s1)
    assert rows(history.read_current(spark, root)) == rows(ratings)
    ops = [r.operation for r in history.snapshot_history(spark, root).collect()]
    assert ops == ["replace", "delete"]


def test_repeated_rows_stay_distinct(spark, tmp_path):
    df = spark.createDataFrame([(1, 1, 4.0, 0), (1, 1, 4.0, 0), (2, 1, 0.5, 0)], "userId long, movieId long, rating double, timestamp long")
    root = str(tmp_path / "v")
    history.load_version(df, root, "replace")
    history.load_version(df.where("rating = 4.0"), root, "append")
    assert history.read_current(spark, root).count() == 5
    history.delete_where(spark, root, _low())
    counts = [r.row_count for r in history.snapshot_history(spark, root).collect()]
    assert counts == [3, 5, 4]


def test_rollback_rejects_non_ancestor(spark, tmp_path, edge_tables):
    root = str(tmp_path / "v")
    s1 = history.load_version(edge_tables["ratings"], root, "replace")
    s2 = history.delete_where(spark, root, _low())
    history.rollback_to_snapshot(spark, root, s1)
    with pytest.raises(ValueError):
        history.rollback_to_snapshot(spark, root, s2)


def test_add_column_reads_null_and_rejects_duplicates(spark, tmp_path, edge_tables):
    root = str(tmp_path / "v")
    history.load_version(edge_tables["ratings"], root, "replace")
    history.add_column(spark, root, "source", "string")
    cur = history.read_current(spark, root)
    assert cur.columns[-1] == "source"
    assert cur.where(F.col("source").isNull()).count() == 5
    with pytest.raises(ValueError):
        history.add_column(spark, root, "Source", "string")


def test_expire_keeps_current_and_drops_expired(spark, tmp_path, edge_tables):
    root = str(tmp_path / "v")
    s1 = history.load_version(edge_tables["ratings"], root, "replace")
    history.delete_where(spark, root, _low())
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(seconds=5)
    dest = history.expire_snapshots(spark, root, str(tmp_path / "e"), later, retain_last=1)
    assert [r.operation for r in history.snapshot_history(spark, dest).collect()] == ["delete"]
    assert rows(history.read_current(spark, dest)) == rows(history.read_current(spark, root))
    with pytest.raises(history.SnapshotNotFound):
        history.read_as_of(spark, dest, s1)
    stored = spark.read.parquet(f"{dest}/data").count()
    assert stored == 4


def test_expire_after_rollback_keeps_branch_rows(spark, tmp_path, edge_tables):
    ratings = edge_tables["ratings"]
    root = str(tmp_path / "v")
    s1 = history.load_version(ratings, root, "replace")
    s2 = history.delete_where(spark, root, _low())
    history.rollback_to_snapshot(spark, root, s1)
    history.delete_where(spark, root, F.col("rating") > 4.5)
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(seconds=5)
    dest = history.expire_snapshots(spark, root, str(tmp_path / "e"), later, retain_last=2)
    assert rows(history.read_as_of(spark, dest, s1)) == rows(ratings)
    assert history.read_current(spark, dest).count() == 4
    with pytest.raises(history.SnapshotNotFound):
        history.read_as_of(spark, dest, s2)


def test_failed_load_leaves_no_visible_change(spark, tmp_path, edge_tables):
    ratings = edge_tables["ratings"]
    root = str(tmp_path / "v")
    history.load_version(ratings, root, "replace")
    before = history.read_log(spark, root)
    # A load whose tasks fail part-way: the data write aborts before the log row is written.
    poisoned = ratings.withColumn(
        "rating", F.when(F.col("userId") == 13, F.raise_error(F.lit("load failed"))).otherwise(F.col("rating"))
    )
    with pytest.raises(Exception):
        history.load_version(poisoned, root, "append")
    assert history.read_log(spark, root) == before
    assert rows(history.read_current(spark, root)) == rows(ratings)


def test_snapshots_keep_their_own_columns_through_replacement_expiry_and_rollback(spark, tmp_path):
    root = str(tmp_path / "v")
    s1 = history.load_version(spark.createDataFrame([(1, "x"), (2, "y")], "a int, b string"), root, "replace")
    s2 = history.load_version(spark.createDataFrame([(3, 0.5)], "a int, c double"), root, "replace")
    history.add_column(spark, root, "d", "string")
    dest = history.expire_snapshots(spark, root, str(tmp_path / "e"), dt.datetime(2020, 1, 1), retain_last=2)
    again = history.expire_snapshots(spark, dest, str(tmp_path / "f"), dt.datetime(2020, 1, 1), retain_last=2)
    for place in (root, dest, again):
        first = history.read_as_of(spark, place, s1)
        assert first.columns == ["a", "b"] and rows(first) == [(1, "x"), (2, "y")]
        assert rows(history.read_as_of(spark, place, s2)) == [(3, 0.5)]
        assert rows(history.read_current(spark, place)) == [(3, 0.5, None)]
    history.rollback_to_snapshot(spark, again, s1)
    assert rows(history.read_current(spark, again)) == [(1, "x"), (2, "y")]


def test_append_takes_only_columns_of_the_table(spark, tmp_path):
    root = str(tmp_path / "v")
    history.load_version(spark.createDataFrame([(1, "x")], "a int, b string"), root, "replace")
    for wrong in ("a int, c string", "a int, b int"):
        with pytest.raises(ValueError):
            history.load_version(spark.createDataFrame([], wrong), root, "append")
    history.load_version(spark.createDataFrame([(2,)], "A int"), root, "append")
    assert rows(history.read_current(spark, root)) == [(1, "x"), (2, None)]


def test_expiry_keeps_rows_that_only_some_kept_snapshots_delete(spark, tmp_path):
    root = str(tmp_path / "v")
    history.load_version(spark.createDataFrame([(i,) for i in range(6)], "a int"), root, "replace")
    history.delete_where(spark, root, F.col("a") == 0)
    before = history.delete_where(spark, root, F.col("a") == 1)
    history.delete_where(spark, root, F.col("a") == 2)
    history.delete_where(spark, root, F.col("a") < 4)
    dest = history.expire_snapshots(spark, root, str(tmp_path / "e"), dt.datetime(2100, 1, 1), retain_last=3)
    assert rows(history.read_as_of(spark, dest, before)) == [(2,), (3,), (4,), (5,)]
    assert rows(history.read_current(spark, dest)) == [(4,), (5,)]
    assert sorted(r.a for r in spark.read.parquet(f"{dest}/data").collect()) == [2, 3, 4, 5]
