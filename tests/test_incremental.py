"""Batch ingestion and incremental marts equal the full-rebuild marts, and reruns change nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import rows
from pyspark.sql import functions as F

from cinelake.operators import silver
from cinelake.plans import incremental
from cinelake.session import run_dir


def test_batch_ingest_replaces_on_rerun(spark, tmp_path, edge_tables):
    events = edge_tables["playback_events"]
    root = str(tmp_path / "bronze")
    for day in incremental.batch_dates(events):
        incremental.ingest_event_batch(events.where(F.col("date") == day), root)
    first = incremental.batch_dates(events)[0]
    incremental.ingest_event_batch(events.where(F.col("date") == first), root)
    assert rows(incremental.read_bronze_events(spark, root)) == rows(events)


def test_late_rows_restate_earlier_days(spark, tmp_path, edge_tables):
    events = edge_tables["playback_events"]
    late = events.where(F.col("event_id") == "e1").withColumn("date", F.lit("2024-01-09").cast("date"))
    late = late.withColumn("event_id", F.lit("e1-late")).withColumn("user_id", F.lit(99).cast("bigint"))
    every = events.unionByName(late)
    base = str(tmp_path)
    for day in incremental.batch_dates(every):
        incremental.upsert_daily_active_users(spark, f"{base}/s", f"{base}/dau", every.where(F.col("date") == day), day)
    got = {r.activity_date.isoformat(): (r.active_users, r.total_events) for r in incremental.read_daily_active_users(spark, f"{base}/dau").collect()}
    assert got["2024-01-02"] == (2, 2)


def test_batch_folders_replace_only_rewritten_days(spark, tmp_path, edge_tables):
    from cinelake.sources.raw import read_event_batches, write_event_batches

    events = edge_tables["playback_events"]
    path = str(tmp_path / "batches")
    write_event_batches(events, path)
    day = events.where(F.col("event_id") == "e3").first().date
    write_event_batches(events.where((F.col("date") == day) & (F.col("event_type") == "complete")), path)
    expected = events.where((F.col("date") != day) | (F.col("event_type") == "complete"))
    assert rows(read_event_batches(spark, path)) == rows(expected)


def test_daily_state_is_laid_out_and_read_by_event_day(spark, tmp_path, edge_tables):
    import datetime as dt

    events = edge_tables["playback_events"]
    state = str(tmp_path / "s")
    days = incremental.batch_dates(events)
    for day in days:
        incremental.upsert_daily_active_users(spark, state, str(tmp_path / "dau"), events.where(F.col("date") == day), day)
    event_days = {r[0].isoformat() for r in events.where("event_id IS NOT NULL").selectExpr("to_date(event_ts)").collect()}
    folders = {p.name for b in (tmp_path / "s" / "pairs").iterdir() if b.is_dir() for p in b.iterdir() if p.is_dir()}
    assert folders <= {f"_part={d}" for d in event_days}
    one_day = (
        spark.read.schema("_key date, user_id bigint, batch string, _part date")
        .parquet(f"{state}/pairs")
        .where(incremental._in_parts([dt.date(2024, 1, 3)]))
    )
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_part" in plan
    assert {r._key for r in one_day.collect()} == {dt.date(2024, 1, 3)}


def test_corrected_batch_leaves_no_earlier_row(spark, tmp_path, edge_tables):
    events = edge_tables["playback_events"].withColumn("date", F.lit("2024-01-05").cast("date"))
    other = events.withColumn("date", F.lit("2024-01-06").cast("date"))
    root = str(tmp_path / "bronze")
    incremental.ingest_event_batch(events, root)
    incremental.ingest_event_batch(other, root)
    corrected = events.where("event_ts >= '2024-01-04'")  # two event days fewer
    incremental.ingest_event_batch(corrected, root)
    assert rows(incremental.read_bronze_events(spark, root)) == rows(corrected.union(other))


def test_events_without_a_batch_date_are_not_dropped_silently(edge_tables):
    events = edge_tables["playback_events"].withColumn("date", F.lit(None).cast("date"))
    with pytest.raises(ValueError):
        incremental.batch_dates(events)


def test_a_daily_batch_lists_only_the_state_of_its_days(spark, tmp_path):
    state = str(tmp_path / "s")
    days = [dt.date(2024, 1, n) for n in (1, 2, 3)]
    for day in days:
        batch = spark.createDataFrame([(day, 1, "play")], "day date, user_id bigint, event_type string")
        incremental.record_batch(spark, state, batch, day, F.col("day"), part=lambda key: key)
    stats = incremental.key_stats(spark, state, "date", "date", days[:1])
    assert [tuple(r) for r in stats.collect()] == [(days[0], 1, 0, 1)]
    assert all("_part=2024-01-01" in name for name in stats.inputFiles())


def test_counts_per_key_are_summed_in_few_tasks(spark, edge_tables):
    """However many partitions the pairs are dealt to, only as many tasks as there are cores sum them up."""
    sc, before = spark.sparkContext, spark.conf.get("spark.sql.shuffle.partitions")
    counts = incremental.running_title_counts(spark, run_dir(spark, "few-tasks"))
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    sc.setJobGroup("few-tasks", "counting")
    try:
        now = counts.add(silver.fact_playback_event(edge_tables["playback_events"]), F.col("movie_id"), "1")
        jobs = [sc.statusTracker().getJobInfo(job) for job in sc.statusTracker().getJobIdsForGroup("few-tasks")]
        assert rows(now.select("key", "events", "completes", "viewers")) == [(1, 4, 1, 2), (2, 1, 1, 1), (99, 1, 0, 1)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        sc.setLocalProperty("spark.jobGroup.id", None)
        counts.forget()
    stages = [sc.statusTracker().getStageInfo(stage) for stage in {s for job in jobs for s in job.stageIds}]
    assert [s.numCompletedTasks for s in stages if s and s.numCompletedTasks > sc.defaultParallelism] == [40]


def test_kept_pairs_do_not_build_on_those_of_earlier_batches(spark, edge_tables):
    """Else the plan would double with every batch, and planning would soon take longer than counting."""
    counts = incremental.running_title_counts(spark, run_dir(spark, "flat-plans"))
    facts = silver.fact_playback_event(edge_tables["playback_events"])
    try:
        for batch in range(4):
            now = counts.add(facts, F.col("movie_id"), str(batch))
        plans = [kept._jdf.queryExecution().analyzed().toString().splitlines() for kept in counts.pairs.kept[1:]]
        assert rows(now.select("key", "events", "completes", "viewers")) == [(1, 16, 4, 2), (2, 4, 4, 1), (99, 4, 0, 1)]
        assert [len(plan) for plan in plans] == [len(plans[0])] * 3
    finally:
        counts.forget()
