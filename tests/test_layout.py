"""Day layout: hidden day column, pruned range reads, evolving layout, stats and compaction."""

from __future__ import annotations

import datetime as dt

from conftest import rows
from pyspark.sql import functions as F

from cinelake.functions.files import deal_to_files
from cinelake.plans import layout
from cinelake.sources.raw import EVENT_SCHEMA


def _events(spark):
    ts = dt.datetime
    data = [
        ("e1", 10, 1, "play", ts(2024, 1, 2, 23, 59, 59), "tv", 0, dt.date(2024, 1, 2)),
        ("e2", 10, 1, "complete", ts(2024, 1, 3, 0, 0, 0), None, 0, dt.date(2024, 1, 3)),
        ("e3", 20, 1, "pause", ts(2024, 1, 3, 12, 0, 0), "", 0, dt.date(2024, 1, 3)),
        ("e4", None, 1, "seek", ts(2024, 1, 3, 23, 59, 59), "tv", 0, dt.date(2024, 1, 4)),
        ("e5", 20, 2, "complete", ts(2024, 1, 4, 0, 0, 0), "web", 0, dt.date(2024, 1, 4)),
        ("e6", 21, 99, "play", ts(1970, 1, 1, 0, 0, 0), "tv", 0, dt.date(2024, 1, 4)),
    ]
    return spark.createDataFrame(data, EVENT_SCHEMA)


def test_round_trip_hides_day_column(spark, tmp_path):
    events = _events(spark)
    root = str(tmp_path / "t")
    layout.write_partitioned(events, root)
    back = layout.read_partitioned(spark, root)
    assert back.columns == events.columns
    assert rows(back) == rows(events)
    stats = layout.file_stats(spark, root).collect()
    assert sum(r.row_count for r in stats) == 6
    assert all(r.file_size > 0 for r in stats)
    per_day = {r.event_day: (r.row_count, r.file_count) for r in layout.partition_stats(spark, root).collect()}
    assert per_day[dt.date(2024, 1, 3)] == (3, 1)
    assert per_day[dt.date(1970, 1, 1)] == (1, 1)


def test_time_range_reads_only_matching_days(spark, tmp_path):
    root = str(tmp_path / "t")
    layout.write_partitioned(_events(spark), root)
    df = layout.read_time_range(spark, root, dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 4))
    assert sorted(r.event_id for r in df.collect()) == ["e2", "e3", "e4"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_ts__day" in plan
    files = {r[0] for r in df.select(F.input_file_name()).collect()}
    assert files and all("event_ts__day=2024-01-03" in f for f in files)


def test_added_partition_field_spans_both_layouts(spark, tmp_path):
    events = _events(spark)
    root = str(tmp_path / "t")
    layout.write_partitioned(events, root)
    old_files = {r.file_path for r in layout.file_stats(spark, root).collect()}
    layout.add_partition_field(spark, root, "device")
    layout.append_partitioned(events, root)
    back = layout.read_partitioned(spark, root)
    assert back.count() == 12
    assert rows(back) == sorted(rows(events) * 2, key=lambda r: tuple((v is not None, v) for v in r))
    assert back.where(F.col("device").isNull()).count() == 2
    assert back.where(F.col("device") == "").count() == 2
    new_files = {r.file_path for r in layout.file_stats(spark, root).collect()} - old_files
    assert new_files and all("device__value=" in f for f in new_files)
    assert old_files <= {r.file_path for r in layout.file_stats(spark, root).collect()}
    ranged = layout.read_time_range(spark, root, dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 4))
    assert ranged.count() == 6


def test_compaction_keeps_rows_and_cuts_files(spark, tmp_path):
    events = _events(spark)
    root = str(tmp_path / "t")
    layout.create_partitioned(spark, root, events.schema)
    for r in events.collect():
        layout.append_partitioned(events.where(F.col("event_id") == r.event_id), root)
    before = layout.count_files(spark, root)
    dest = layout.compact(spark, root, str(tmp_path / "c"))
    assert before == 6
    assert layout.count_files(spark, dest) == 4
    assert rows(layout.read_partitioned(spark, dest)) == rows(events)
    per_day = layout.partition_stats(spark, dest).collect()
    assert all(r.file_count == 1 for r in per_day)


def test_compaction_splits_large_partitions(spark, tmp_path):
    big = spark.range(20000).select(
        F.col("id").cast("string").alias("event_id"),
        F.col("id").alias("user_id"),
        F.lit(1).cast("bigint").alias("movie_id"),
        F.lit("play").alias("event_type"),
        F.lit(dt.datetime(2024, 1, 1, 5)).cast("timestamp_ntz").alias("event_ts"),
        F.lit("tv").alias("device"),
        F.col("id").alias("position_seconds"),
        F.lit(dt.date(2024, 1, 1)).alias("date"),
    )
    root = str(tmp_path / "t")
    layout.write_partitioned(big, root)
    total = sum(r.file_size for r in layout.file_stats(spark, root).collect())
    dest = layout.compact(spark, root, str(tmp_path / "c"), target_bytes=total // 3)
    assert layout.count_files(spark, dest) >= 3
    assert layout.read_partitioned(spark, dest).count() == 20000


def test_no_task_gets_the_rows_of_two_files(spark):
    days = spark.range(40).select(F.col("id").alias("day"), F.when(F.col("id") == 7, 3).otherwise(1).alias("files"))
    rows_of = spark.range(4000).select((F.col("id") % 40).alias("day"), "id")
    tasks = deal_to_files(rows_of, days, "files").groupBy(F.spark_partition_id().alias("task")).agg(F.collect_set("day").alias("days"), F.count("*").alias("n"))
    dealt = tasks.orderBy("task").collect()
    assert [r.days for r in dealt] == [[day] for day in sorted([*range(40), 7, 7])]
    assert sum(r.n for r in dealt) == 4000
