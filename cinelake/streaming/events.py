"""Structured Streaming jobs over playback event files as they arrive.

Sources read the landing folder with the declared event schema (no inference), so a
file that does not match fails the query instead of being skipped.  Progress lives in a
checkpoint folder; a stopped query restarts where it left off.

Exactly once:

* ingestion uses Spark's file sink, whose commit log lists the files of every finished
  micro-batch, so readers never see a half-written batch and a replayed batch is not
  written twice;
* the stateful jobs run in ``foreachBatch``: micro-batch ``b`` writes only folders named
  after ``b`` (overwriting them) and reads only state of earlier micro-batches, so a
  micro-batch replayed after a restart replaces its own output.

Distinct counts are exact: each micro-batch finds the (key, user) pairs not seen before,
shuffled on both columns, so a title or day holding a third of all events is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions.columns import day_of
from cinelake.functions.kept import KeptRows
from cinelake.operators import gold, quality, silver
from cinelake.operators.quarantine import split_events
from cinelake.plans import incremental
from cinelake.plans.running_counts import RunningCounts
from cinelake.session import path_exists, run_dir
from cinelake.sources.raw import EVENT_SCHEMA

EVENT_DAY = "event_ts__day"
BATCH = "batch_id"


def event_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving event files (eight columns, declared schema), oldest first."""
    reader = spark.readStream.schema(EVENT_SCHEMA).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run_until_caught_up(writer) -> None:
    """Process everything that has arrived, then stop; raise if the query failed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _for_each_batch(stream: DataFrame, checkpoint: str, fold) -> None:
    run_until_caught_up(stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint))


def _label(batch_id: int) -> str:
    return incremental.batch_label(batch_id)


def _read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField(BATCH, T.StringType())])
    return spark.read.schema(full).parquet(root)


# --- ingestion ---------------------------------------------------------------


def check_columns(spark: SparkSession, landing: str, files: list[str]) -> None:
    """Raise an error if one of the files lacks a declared column or types it differently.

    Reading with a declared schema would fill such a column with NULL. Only footers are read.
    """
    declared = {(f.name, f.dataType) for f in EVENT_SCHEMA}
    for file in files:
        held = spark.read.option("basePath", landing).parquet(file).schema
        wrong = sorted(name for name, _ in declared - {(f.name, f.dataType) for f in held})
        if wrong:
            raise ValueError(f"{file} does not hold the declared columns {wrong}")


def ingest_stream(spark: SparkSession, landing: str, bronze_root: str, checkpoint: str, max_files=None) -> None:
    """Add every arriving event to the bronze folder, laid out by day of event time.

    Each micro-batch has a folder of its own, which a replay replaces. A file without all declared
    columns stops the run before its micro-batch is written.
    """
    events = event_stream(spark, landing, max_files).select("*", F.col("_metadata.file_path").alias("_file"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        check_columns(spark, landing, [r[0] for r in batch.select("_file").distinct().collect()])
        laid_out = batch.drop("_file").withColumn(EVENT_DAY, day_of("event_ts"))
        laid_out.write.mode("overwrite").partitionBy(EVENT_DAY).parquet(f"{bronze_root}/{BATCH}={_label(batch_id)}")

    _for_each_batch(events, checkpoint, fold)


def read_streamed_bronze(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Rows that the ingestion stream has written, hidden columns dropped."""
    schema = T.StructType(EVENT_SCHEMA.fields + [T.StructField(EVENT_DAY, T.DateType())])
    return _read_batches(spark, bronze_root, schema).select(*EVENT_SCHEMA.fieldNames())


# --- daily active users and title counts -------------------------------------


def _count_stream(spark: SparkSession, landing: str, out_root: str, checkpoint: str, max_files, key: Column, publish) -> None:
    """Keep events, completions and distinct viewers per key current; ``publish`` gets them after each micro-batch."""
    counts = RunningCounts(spark, f"{out_root}/counts")

    def fold(batch: DataFrame, batch_id: int) -> None:
        if batch_id and not path_exists(spark, counts.root):
            raise ValueError(f"{counts.root} lacks the micro-batches before {batch_id}; start with a new checkpoint")
        publish(counts.add(silver.fact_playback_event(batch), key, _label(batch_id)))

    try:
        _for_each_batch(event_stream(spark, landing, max_files), checkpoint, fold)
    finally:
        counts.forget()


def daily_active_users_stream(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, max_files=None
) -> None:
    """Keep daily active users current: each micro-batch restates the event days it touches."""

    def publish(counts: DataFrame) -> None:
        incremental.store_daily_active_users(
            counts.where("changed").select(
                F.date_from_unix_date(F.col("key").cast("int")).alias("activity_date"),
                F.col("viewers").alias("active_users"),
                F.col("events").alias("total_events"),
            ),
            f"{out_root}/dau",
        )

    day = F.unix_date(day_of("event_ts")).cast("bigint")
    _count_stream(spark, landing, out_root, checkpoint, max_files, day, publish)


def read_stream_daily_active_users(spark: SparkSession, out_root: str) -> DataFrame:
    return incremental.read_daily_active_users(spark, f"{out_root}/dau")


def title_play_counts_stream(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, max_files=None
) -> None:
    """Keep per-title events, distinct viewers and completions current, for every title id seen."""

    def publish(counts: DataFrame) -> None:
        incremental.store_title_counts(counts, f"{out_root}/titles")

    _count_stream(spark, landing, out_root, checkpoint, max_files, F.col("movie_id"), publish)


def read_stream_title_play_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return incremental.read_title_counts(spark, f"{out_root}/titles")


def top_titles_stream(
    spark: SparkSession,
    landing: str,
    out_root: str,
    checkpoint: str,
    dim: DataFrame,
    ratings: DataFrame,
    n: int = 100,
    max_files=None,
) -> None:
    """Keep the top ``n`` titles by distinct viewers current; the whole result is replaced each time.

    Ratings are summarised once per run and stored, not again for every micro-batch. Only the ids of the
    catalog meet the counts of all titles; names and ratings are looked up for the best ``n`` ids.
    """
    path = run_dir(spark, "title-ratings")
    gold.title_rating_stats(ratings).write.parquet(path)
    rates = spark.read.parquet(path)

    def publish(counts: DataFrame) -> None:
        plays = incremental.title_plays(counts).join(dim.select("movie_id"), "movie_id", "semi")
        best = plays.orderBy(F.desc("unique_viewers"), F.desc("play_events"), F.asc("movie_id")).limit(n).checkpoint()
        ids = F.broadcast(best.select("movie_id"))
        engagement = gold.engagement_from_stats(dim.join(ids, "movie_id", "semi"), best, rates.join(ids, "movie_id", "semi"))
        gold.top_titles(engagement, n).write.mode("overwrite").parquet(f"{out_root}/top")

    _count_stream(spark, landing, out_root, checkpoint, max_files, F.col("movie_id"), publish)


def read_stream_top_titles(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/top").orderBy(
        F.desc("unique_viewers"), F.desc("play_events"), F.asc("movie_id"), F.asc("title")
    )


# --- dedup, quarantine and batch quality -------------------------------------


ID_KEYS = ("_id_1", "_id_2")
KEPT_APART = 16


def _with_id_keys(events: DataFrame) -> DataFrame:
    """Add 128 bits of hash that stand for the event id; two ids share them about once in 10^22 streams of 10^8 ids."""
    return events.withColumns({ID_KEYS[0]: F.xxhash64("event_id"), ID_KEYS[1]: F.xxhash64(F.lit(1), "event_id")})


class _EmittedIds(KeptRows):
    """Keys of the ids emitted so far, dealt out by key once and kept that way, so that a micro-batch moves only its own rows."""

    def __init__(self):
        super().__init__(KEPT_APART)

    def add(self, emitted: DataFrame, partitions: int) -> None:
        self.keep(_with_id_keys(emitted).select(*ID_KEYS).repartition(partitions, *ID_KEYS))


def dedup_stream(spark: SparkSession, landing: str, out_root: str, checkpoint: str, max_files=None) -> None:
    """Emit each event id once: the copy with the earliest batch date; later copies are dropped.

    Within a micro-batch the earliest copy per id is kept (partial aggregation collapses
    a repeated id before the shuffle); ids emitted by earlier micro-batches are removed
    with an anti join. A restarted stream reads them from its output.
    """
    columns = EVENT_SCHEMA.fieldNames()
    emitted = _EmittedIds()

    def fold(batch: DataFrame, batch_id: int) -> None:
        label = _label(batch_id)
        partitions = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        first = (
            _with_id_keys(batch.where(F.col("event_id").isNotNull()))
            .groupBy(*ID_KEYS)
            .agg(F.min_by(F.struct(*columns), F.col("date")).alias("r"))
        )
        if not emitted.kept and path_exists(spark, out_root):
            emitted.add(_read_batches(spark, out_root, EVENT_SCHEMA).where(F.col(BATCH) < F.lit(label)), partitions)
        if emitted.kept:
            first = first.join(emitted.all(), list(ID_KEYS), "left_anti")
        path = f"{out_root}/{BATCH}={label}"
        first.select("r.*").write.mode("overwrite").parquet(path)
        emitted.add(spark.read.schema(EVENT_SCHEMA).parquet(path), partitions)

    try:
        _for_each_batch(event_stream(spark, landing, max_files), checkpoint, fold)
    finally:
        emitted.forget()


def read_deduplicated(spark: SparkSession, out_root: str) -> DataFrame:
    return _read_batches(spark, out_root, EVENT_SCHEMA).select(*EVENT_SCHEMA.fieldNames())


def quarantine_stream(spark: SparkSession, landing: str, out_root: str, checkpoint: str, max_files=None) -> None:
    """Route each event to the clean table or to quarantine with a reason."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        label = _label(batch_id)
        clean, quarantined = split_events(batch)
        clean.write.mode("overwrite").parquet(f"{out_root}/clean/{BATCH}={label}")
        quarantined.write.mode("overwrite").parquet(f"{out_root}/quarantine/{BATCH}={label}")

    _for_each_batch(event_stream(spark, landing, max_files), checkpoint, fold)


def read_quarantined(spark: SparkSession, out_root: str) -> DataFrame:
    schema = T.StructType(EVENT_SCHEMA.fields + [T.StructField("reason", T.StringType())])
    return _read_batches(spark, f"{out_root}/quarantine", schema).drop(BATCH)


def read_clean(spark: SparkSession, out_root: str) -> DataFrame:
    return _read_batches(spark, f"{out_root}/clean", EVENT_SCHEMA).drop(BATCH)


def batch_quality_stream(spark: SparkSession, landing: str, out_root: str, checkpoint: str, max_files=None) -> None:
    """Report quality counts per batch date as batches land.

    Tallies per event id are kept by batch date, so when a date's files span micro-batches its report
    row is restated from all of that date's tallies and replaced.
    """
    counts = ", ".join(f"{c} bigint" for c in quality.ID_TALLIES)
    schema = T.StructType.fromDDL(f"event_id string, {counts}, date date")

    def fold(batch: DataFrame, batch_id: int) -> None:
        label = _label(batch_id)
        (
            quality.tally_ids(batch)
            .withColumn(BATCH, F.lit(label))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date", BATCH)
            .parquet(f"{out_root}/tallies")
        )
        dates = [r[0] for r in batch.select("date").distinct().collect()]
        tallies = _read_batches(spark, f"{out_root}/tallies", schema).where(F.col("date").isin(dates))
        if not tallies.where(F.col(BATCH) != F.lit(label)).isEmpty():
            tallies = tallies.groupBy("date", "event_id").agg(*[F.sum(c).alias(c) for c in quality.ID_TALLIES])
        (
            quality.quality_of_tallies(tallies)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(f"{out_root}/report")
        )

    _for_each_batch(event_stream(spark, landing, max_files), checkpoint, fold)


REPORT_COLUMNS = (
    "date",
    "rows",
    "null_event_id",
    "repeated_event_id",
    "bad_event_type",
    "null_user",
    "bad_position",
    "late_rows",
)


def read_batch_quality(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/report").select(*REPORT_COLUMNS)
