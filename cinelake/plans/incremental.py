"""Batch-at-a-time ingestion and incremental marts.

Bronze event batches are stored under ``date=<batch day>``, in order of event time.
Ingesting a batch uses dynamic partition overwrite: Spark writes the batch to a staging
folder and swaps in only that batch's folder at commit, so a stopped write never
shows, and a rerun replaces the batch instead of appending it twice.

Daily active users keep small per-batch state instead of rescanning history:

* ``pairs/batch=<b>/_part=<day>``  the distinct (day, user) pairs of batch ``b``;
* ``stats/batch=<b>/_part=<day>``  per day: events and completions of batch ``b``.

Events are sums over the batches and viewers distinct users over their pairs, so a corrected
batch only replaces its own folders, and the mart restates the days its old or new version touches.
A daily batch with a few late rows reads the pairs of two or three days, not of every day ever
ingested. Nearly every batch touches most titles, so their counts are carried along from batch to
batch instead (see ``running_counts``).

Batch labels are text that sorts in processing order (ISO dates, zero-padded ids).

A batch writes its own folders only, so processing it again gives the same state.  A mart row is recomputed from the state for the keys a
batch touches and merged into the stored mart by dynamic partition overwrite.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.columns import day_of
from cinelake.operators import gold, silver
from cinelake.plans.running_counts import RunningCounts
from cinelake.session import matching_paths, path_exists, run_dir
from cinelake.sources.raw import EVENT_SCHEMA, read_event_batches, read_raw, write_event_batches
from cinelake.sources.rewrite import NO_DAY


# --- bronze batches ---------------------------------------------------------


def ingest_event_batch(batch: DataFrame, bronze_root: str) -> None:
    """Add one batch (all rows share one batch ``date``) to the bronze events folder.

    All or nothing: the batch's folder is swapped in at commit.  Running it again, or with
    corrected rows, replaces the whole batch; other batches are untouched.
    """
    (
        batch.select(*EVENT_SCHEMA.fieldNames())
        .hint("rebalance", "date")
        .sortWithinPartitions("date", "event_ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .partitionBy("date")
        .parquet(bronze_root)
    )


def read_bronze_events(spark: SparkSession, bronze_root: str) -> DataFrame:
    """All ingested events, with the batch date."""
    return spark.read.schema(EVENT_SCHEMA).parquet(bronze_root)


def batch_dates(events: DataFrame) -> list[dt.date]:
    """The batch dates present, in order (one small row per batch); events without one are an error."""
    dates = [r[0] for r in events.select("date").distinct().orderBy("date").collect()]
    if None in dates:
        raise ValueError("some events have no batch date, so no batch would take them in")
    return dates


# --- incremental distinct counts -------------------------------------------


def batch_label(value) -> str:
    """Text label of a batch that sorts in processing order: ISO date or zero-padded number."""
    return value.isoformat() if isinstance(value, dt.date) else f"{int(value):020d}"


BUCKETS = 16


def _bucket(col: Column) -> Column:
    """Hash bucket of a title id: the state and mart partition of that title."""
    return F.pmod(F.xxhash64(col), F.lit(BUCKETS)).cast("int")


def record_batch(
    spark: SparkSession, state_root: str, batch: DataFrame, label, key: Column, part=_bucket
) -> list:
    """Store a batch's events, completions and (key, user) pairs, in place of an earlier version of it.

    ``part`` maps the key column to its state partition. Returns the partitions that the batch or
    its earlier version touches.
    """
    day = batch_label(label)
    keyed = batch.withColumn("_key", key).withColumn("_part", part(F.col("_key")))
    part_type = _type(keyed, "_part")
    touched = keyed.select("_part")
    if path_exists(spark, f"{state_root}/stats/batch={day}"):
        touched = touched.union(spark.read.schema(f"_part {part_type}").parquet(f"{state_root}/stats/batch={day}"))
    touched_parts = [r[0] for r in touched.distinct().collect()]
    pairs = keyed.where(F.col("user_id").isNotNull()).select("_part", "_key", "user_id").distinct()
    pairs.write.mode("overwrite").partitionBy("_part").parquet(f"{state_root}/pairs/batch={day}")
    counts = keyed.groupBy("_part", "_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == F.lit("complete")).alias("completes"),
    )
    counts.write.mode("overwrite").partitionBy("_part").parquet(f"{state_root}/stats/batch={day}")
    return touched_parts


def _in_parts(parts: list) -> Column:
    """Partition filter for the given ``_part`` values, NULL included when listed."""
    known = [p for p in parts if p is not None]
    cond = F.col("_part").isin(known) if known else F.lit(False)
    return cond | F.col("_part").isNull() if len(known) < len(parts) else cond


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def _read_state(spark: SparkSession, root: str, schema: str, days: list | None) -> DataFrame:
    """Recorded state; with ``days``, only their folders are listed, not those of every batch ever taken in."""
    if days is None:
        return spark.read.schema(schema).parquet(root)
    names = ",".join(NO_DAY if day is None else str(day) for day in days)
    folders = matching_paths(spark, f"{root}/batch=*/_part={{{names}}}")
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*folders)


def key_stats(
    spark: SparkSession, state_root: str, key_type: str, part_type: str = "int", parts: list | None = None
) -> DataFrame:
    """Per key over all recorded batches: events, completes and distinct viewers.

    With ``parts``, only those state partitions are read.
    """
    chosen = F.lit(True) if parts is None else _in_parts(parts)
    days = parts if part_type == "date" else None  # a batch touches few days, but nearly every title bucket
    stats = _read_state(spark, f"{state_root}/stats", f"_key {key_type}, events bigint, completes bigint, batch string, _part {part_type}", days)
    pairs = _read_state(spark, f"{state_root}/pairs", f"_key {key_type}, user_id bigint, batch string, _part {part_type}", days)
    none = F.lit(None).cast("bigint")
    every = stats.where(chosen).select("_key", "events", "completes", none.alias("user_id")).union(
        pairs.where(chosen).select("_key", none, none, "user_id")
    )
    return every.groupBy("_key").agg(
        F.sum("events").alias("events"), F.sum("completes").alias("completes"), F.count_distinct("user_id").alias("viewers")
    ).where("events > 0")


# --- daily active users, merged per day ---------------------------------------


def upsert_daily_active_users(spark: SparkSession, state_root: str, dau_root: str, batch: DataFrame, batch_date) -> None:
    """Fold one batch into the stored daily active users, replacing only the days it touches."""
    facts = silver.fact_playback_event(batch)
    days = record_batch(spark, state_root, facts, batch_date, day_of("event_ts"), part=lambda day: day)
    if not days:
        return
    rows = key_stats(spark, state_root, "date", "date", days).select(
        F.col("_key").alias("activity_date"),
        F.col("viewers").alias("active_users"),
        F.col("events").alias("total_events"),
    )
    rows = rows.checkpoint()
    store_daily_active_users(rows, dau_root)
    left = {r[0] for r in rows.select("activity_date").collect()}
    for day in set(days) - left:  # a corrected batch took the day's last event away
        rows.drop("activity_date").limit(0).write.mode("overwrite").parquet(f"{dau_root}/activity_date={day or NO_DAY}")


def store_daily_active_users(rows: DataFrame, dau_root: str) -> None:
    """Put days with their active users in place of the stored ones; other days stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("activity_date").parquet(
        dau_root
    )


def read_daily_active_users(spark: SparkSession, dau_root: str) -> DataFrame:
    return (
        spark.read.schema("active_users bigint, total_events bigint, activity_date date")
        .parquet(dau_root)
        .select("activity_date", "active_users", "total_events")
    )


# --- title engagement, merged per title bucket ---------------------------------


def _store_engagement(dim: DataFrame, plays: DataFrame, rating_stats: DataFrame, engagement_root: str) -> None:
    """Store the engagement of some catalog titles; buckets without them stay as they are."""
    rows = gold.engagement_from_stats(dim, plays, rating_stats).withColumn("movie_bucket", _bucket(F.col("movie_id")))
    rows.hint("rebalance", "movie_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "movie_bucket"
    ).parquet(engagement_root)


def start_engagement(spark: SparkSession, engagement_root: str, dim: DataFrame, rating_stats: DataFrame) -> None:
    """Store every catalog title with no events yet, laid out by title bucket.

    ``rating_stats`` is per title ``avg_rating`` and ``rating_count``
    (``gold.title_rating_stats`` of the rating facts), computed once for all batches.
    """
    none = spark.createDataFrame([], "movie_id bigint, play_events bigint, unique_viewers bigint, completes bigint")
    _store_engagement(dim, none, rating_stats, engagement_root)


def upsert_movie_engagement(
    spark: SparkSession,
    state_root: str,
    engagement_root: str,
    batch: DataFrame,
    batch_date,
    dim: DataFrame,
    rating_stats: DataFrame,
    counts: RunningCounts | None = None,
) -> None:
    """Fold one batch into stored title engagement, rewriting only the buckets of touched titles.

    A job with many batches passes ``running_title_counts`` to each call, so that the earlier ones are not counted again.
    """
    running = counts or running_title_counts(spark, state_root)
    now = running.add(silver.fact_playback_event(batch), F.col("movie_id"), batch_label(batch_date))
    if running.counted_anew:  # a corrected batch may have taken a title's last event away
        buckets = list(range(BUCKETS))
    else:
        buckets = [r[0] for r in now.where("changed").select(_bucket(F.col("key"))).distinct().collect()]
    if buckets:
        plays = title_plays(now).where(_bucket(F.col("movie_id")).isin(buckets))
        _store_engagement(dim.where(_bucket(F.col("movie_id")).isin(buckets)), plays, rating_stats, engagement_root)
    if counts is None:
        running.forget()


def read_engagement(spark: SparkSession, engagement_root: str) -> DataFrame:
    return spark.read.parquet(engagement_root).select(*gold.ENGAGEMENT_COLUMNS)


TITLE_COUNT_COLUMNS = ("movie_id", "play_events", "unique_viewers", "completes", "completion_rate")


def running_title_counts(spark: SparkSession, state_root: str) -> RunningCounts:
    """The counts per title of the batches recorded under ``state_root``."""
    return RunningCounts(spark, f"{state_root}/counts")


def title_plays(counts: DataFrame) -> DataFrame:
    """Running counts per title id under the names of the engagement mart."""
    return counts.select(
        F.col("key").alias("movie_id"),
        F.col("events").alias("play_events"),
        F.col("viewers").alias("unique_viewers"),
        "completes",
    )


def store_title_counts(counts: DataFrame, out_root: str) -> None:
    """Store running counts per title id, rewriting only the buckets of titles whose counts changed."""
    buckets = [r[0] for r in counts.where("changed").select(_bucket(F.col("key"))).distinct().collect()]
    rows = title_plays(counts).select(
        "*",
        (F.col("completes").cast("double") / F.col("play_events").cast("double")).alias("completion_rate"),
        _bucket(F.col("movie_id")).alias("movie_bucket"),
    )
    rows = rows.where(F.col("movie_bucket").isin(buckets)).hint("rebalance", "movie_bucket")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("movie_bucket").parquet(
        out_root
    )


def upsert_title_counts(spark: SparkSession, state_root: str, out_root: str, batch: DataFrame, label) -> None:
    """Fold one batch into per-title counts for every title id seen, catalog or not."""
    counts = running_title_counts(spark, state_root)
    store_title_counts(counts.add(silver.fact_playback_event(batch), F.col("movie_id"), batch_label(label)), out_root)
    counts.forget()


def read_title_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(out_root).select(*TITLE_COUNT_COLUMNS)


# --- jobs over a raw folder -------------------------------------------------


def write_event_batches_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write all events per batch date, then rewrite 2024-01-05 with only its 'complete' rows."""
    events = read_raw(spark, raw_dir, "playback_events")
    path = f"{run_dir(spark, 'batches')}/playback_events"
    write_event_batches(events, path)
    rewrite = events.where((F.col("date") == F.lit(dt.date(2024, 1, 5))) & (F.col("event_type") == "complete"))
    write_event_batches(rewrite, path)
    return read_event_batches(spark, path)


def _land_batches(spark: SparkSession, raw_dir: str, base: str) -> DataFrame:
    """The raw events laid out once as ``date=`` batch folders, as batches arrive in practice.

    Each batch is then read from its own folder (partition pruning) instead of filtering
    a scan of the whole events table once per batch.
    """
    write_event_batches(read_raw(spark, raw_dir, "playback_events"), f"{base}/landing")
    return read_event_batches(spark, f"{base}/landing")


def upsert_daily_active_users_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Process the event batches in date order, merging each into the stored daily active users."""
    base = run_dir(spark, "dau-incremental")
    events = _land_batches(spark, raw_dir, base)
    for day in batch_dates(events):
        upsert_daily_active_users(spark, f"{base}/state", f"{base}/dau", events.where(F.col("date") == F.lit(day)), day)
    return read_daily_active_users(spark, f"{base}/dau")


def upsert_movie_engagement_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Process the event batches in date order, merging touched titles into stored engagement."""
    base = run_dir(spark, "engagement-incremental")
    events = _land_batches(spark, raw_dir, base)
    dim = silver.dim_movie(read_raw(spark, raw_dir, "movies"))
    gold.title_rating_stats(silver.fact_rating(read_raw(spark, raw_dir, "ratings"))).write.parquet(
        f"{base}/rating_stats"
    )
    rates = spark.read.parquet(f"{base}/rating_stats")
    start_engagement(spark, f"{base}/engagement", dim, rates)
    counts = running_title_counts(spark, f"{base}/state")
    for day in batch_dates(events):
        batch = events.where(F.col("date") == F.lit(day))
        upsert_movie_engagement(spark, f"{base}/state", f"{base}/engagement", batch, day, dim, rates, counts)
    counts.forget()
    return read_engagement(spark, f"{base}/engagement")


# Reference SQL (DuckDB dialect) for the jobs above.
WRITE_EVENT_BATCHES_SQL = """
SELECT * FROM playback_events
WHERE "date" <> DATE '2024-01-05' OR event_type = 'complete'
"""
