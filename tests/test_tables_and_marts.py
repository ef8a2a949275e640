"""Catalog tables and the layered flow: replace, append, describe, drop, add column, build, refresh."""

from __future__ import annotations

import os
import subprocess
import sys
import uuid

import pytest
from conftest import rows
from pyspark.sql import functions as F

from cinelake import cli
from cinelake.operators import quarantine
from cinelake.plans import marts
from cinelake.sources import catalog
from cinelake.sources.raw import write_csv, write_event_batches


@pytest.fixture()
def namespace(spark, tmp_path):
    name = f"t_{uuid.uuid4().hex[:8]}"
    catalog.ensure_namespace(spark, name, str(tmp_path))
    return name


def test_replace_is_idempotent_and_append_keeps_rows(spark, namespace, edge_tables):
    ratings = edge_tables["ratings"]
    table = f"{namespace}.ratings"
    catalog.replace_table(ratings, table)
    catalog.replace_table(ratings.where(F.col("rating") >= 3.0), table)
    assert rows(catalog.read_table(spark, table)) == rows(ratings.where(F.col("rating") >= 3.0))
    appended = f"{namespace}.appended"
    catalog.append_table(spark, ratings, appended, ratings.schema)
    catalog.append_table(spark, ratings, appended, ratings.schema)
    assert spark.table(appended).count() == 10


def test_describe_and_add_column_without_rewrite(spark, namespace, edge_tables):
    table = f"{namespace}.events"
    catalog.replace_table(edge_tables["playback_events"], table, "event_ts")
    described = [tuple(r) for r in catalog.describe_table(spark, table).collect()]
    assert described[4] == (5, "event_ts", "timestamp_ntz", "day")
    assert [r[1] for r in described] == edge_tables["playback_events"].columns
    files = {r[0] for r in spark.table(table).select(F.input_file_name()).distinct().collect()}
    catalog.add_column(spark, table, "bitrate_kbps", "INT")
    after = catalog.read_table(spark, table)
    assert after.columns[-1] == "bitrate_kbps"
    assert after.where(F.col("bitrate_kbps").isNull()).count() == 7
    assert {r[0] for r in spark.table(table).select(F.input_file_name()).distinct().collect()} == files
    with pytest.raises(ValueError):
        catalog.add_column(spark, table, "bitrate_kbps", "INT")


def test_drop_namespace_only_when_empty(spark, namespace, edge_tables):
    catalog.replace_table(edge_tables["tags"], f"{namespace}.tags")
    catalog.replace_table(edge_tables["links"], f"{namespace}.links")
    catalog.drop_table(spark, f"{namespace}.tags")
    assert [r.table_name for r in catalog.list_tables(spark, [namespace]).collect()] == ["links"]
    with pytest.raises(Exception):
        catalog.drop_namespace(spark, namespace)
    catalog.drop_table(spark, f"{namespace}.links")
    catalog.drop_namespace(spark, namespace)


def test_refresh_stops_at_failed_assertions(spark, tmp_path, raw_dir):
    outcome = marts.refresh_all_layers(spark, raw_dir, str(tmp_path / "lake"))
    counts = {r.table_name: r.row_count for r in outcome.tables.collect()}
    assert counts["playback_events"] == 7 and counts["fact_playback_event"] == 6 and counts["top_titles"] == 2
    assert len(counts) == 12
    assert not outcome.ok and outcome.dashboard_path is None
    failed = sorted((r.table_name, r.check_name) for r in outcome.assertions.collect() if not r.success)
    assert failed == [("dim_user", "not_null"), ("fact_rating", "relationships")]


def test_refresh_on_clean_input_exports_dashboard(spark, tmp_path, edge_tables):
    clean = dict(edge_tables)
    clean["ratings"] = edge_tables["ratings"].where("movieId <> 99")
    clean["playback_events"] = edge_tables["playback_events"].where("user_id IS NOT NULL")
    raw = tmp_path / "raw"
    for name, df in clean.items():
        df.write.parquet(str(raw / f"{name}.parquet"))
    outcome = marts.refresh_all_layers(spark, str(raw), str(tmp_path / "lake"))
    assert outcome.ok
    dash = spark.read.schema(marts.DASHBOARD_SCHEMA).json(outcome.dashboard_path)
    kpis = {r.label: r.value for r in dash.where("dataset = 'kpis'").collect()}
    assert kpis == {"movies": 5.0, "ratings": 4.0, "events": 6.0, "partitions": 3.0, "tests": 19.0, "ge": 4.0}
    assert [r.label for r in dash.where("dataset = 'dau'").orderBy("seq").collect()] == [
        "2024-01-02",
        "2024-01-03",
        "2024-01-04",
    ]


def test_gold_layer_needs_silver(spark, tmp_path, raw_dir):
    root = str(tmp_path / "lake")
    marts.ingest_bronze(spark, raw_dir, root)
    marts.build_marts(spark, root, "silver")
    spark.sql("DROP TABLE IF EXISTS silver.fact_rating")
    with pytest.raises(RuntimeError):
        marts.build_marts(spark, root, "gold")
    marts.build_marts(spark, root, "silver")
    counts = {r.table_name: r.row_count for r in marts.build_marts(spark, root, "gold").collect()}
    assert counts == {"movie_engagement": 4, "daily_active_users": 3, "top_titles": 2}


def _clean_exports(edge_tables, raw: str) -> None:
    """The edge tables without the rows that fail an assertion."""
    clean = dict(edge_tables)
    clean["ratings"] = edge_tables["ratings"].where("movieId <> 99")
    clean["playback_events"] = edge_tables["playback_events"].where("user_id IS NOT NULL")
    for name, df in clean.items():
        df.write.parquet(f"{raw}/{name}.parquet")


def test_refresh_runs_again_after_another_process(spark, tmp_path, edge_tables):
    raw, lake = str(tmp_path / "raw"), str(tmp_path / "lake")
    _clean_exports(edge_tables, raw)
    options = f"--conf spark.ui.enabled=false --conf spark.checkpoint.dir={tmp_path} --master local[2] pyspark-shell"
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": options, "PYTHONPATH": os.pathsep.join(sys.path)}
    command = [sys.executable, "-m", "cinelake.cli", "refresh", raw, lake]
    assert subprocess.run(command, env=env, cwd=tmp_path, timeout=300).returncode == 0
    assert cli.main(["gate", lake]) == 0 and cli.main(["validate-marts", lake]) == 0
    before = rows(spark.table("gold.movie_engagement"))
    assert spark.table("bronze.playback_events").count() == 6
    assert cli.main(["refresh", raw, lake]) == 0
    assert rows(spark.table("gold.movie_engagement")) == before


def test_lakes_stay_separate_and_failed_checks_exit_nonzero(spark, tmp_path, edge_tables, raw_dir):
    clean = str(tmp_path / "clean")
    _clean_exports(edge_tables, clean)
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    assert cli.main(["refresh", raw_dir, one]) == 1
    assert cli.main(["refresh", clean, two]) == 0
    assert cli.main(["validate-marts", one]) == 1
    assert spark.table("bronze.ratings").count() == 5
    assert cli.main(["validate-marts", two]) == 0
    assert spark.table("bronze.ratings").count() == 4


def test_delivered_exports_give_the_same_bronze_tables(spark, tmp_path, edge_tables, raw_dir):
    exports = str(tmp_path / "exports")
    for name, df in edge_tables.items():
        if name == "playback_events":
            write_event_batches(df, f"{exports}/{name}")
        else:
            write_csv(df, f"{exports}/{name}.csv")
    for source, lake in ((raw_dir, "a"), (exports, "b")):
        marts.ingest_bronze(spark, source, str(tmp_path / lake))
        for name, df in edge_tables.items():
            stored = catalog.read_table(spark, f"bronze.{name}")
            assert stored.dtypes == df.dtypes and rows(stored) == rows(df)


def test_clean_and_quarantined_events_are_both_stored(spark, tmp_path, edge_tables):
    events = edge_tables["playback_events"]
    clean, quarantined = (spark.read.parquet(p) for p in quarantine.store_split(events, str(tmp_path)))
    assert rows(clean) == rows(events.where("event_id IS NOT NULL"))
    assert [(r.user_id, r.reason) for r in quarantined.collect()] == [(22, "null_event_id")]
