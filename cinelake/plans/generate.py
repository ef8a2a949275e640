"""Seeded synthetic playback events, generated as a Spark job.

Row ``r`` of day ``i`` draws each field from a 64-bit hash of (seed + i, r, field), so
every choice is uniform and independent, and the same parameters give the same rows
whatever the number of partitions or executors.  Titles are indexed once (sorted
distinct catalog ids, numbered in order) and joined on the drawn index.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.columns import DEVICES, EVENT_TYPES
from cinelake.session import run_dir
from cinelake.sources.raw import read_event_batches, read_raw, write_event_batches

SECONDS_PER_DAY = 86_400
MAX_POSITION = 7_200


def _draw(day_seed: Column, row: Column, field: str) -> Column:
    """A 64-bit hash of (day seed, row, field name)."""
    return F.xxhash64(day_seed, row, F.lit(field))


def _uniform(day_seed: Column, row: Column, field: str, n) -> Column:
    """A uniform integer in [0, n)."""
    return F.pmod(_draw(day_seed, row, field), F.lit(n) if isinstance(n, int) else n)


def _mix(x: Column) -> Column:
    """A bijection on 64-bit integers: a four-round Feistel network over the 32-bit halves.

    Distinct inputs stay distinct whatever the round function, so ids built from it are
    unique, while the output looks random.
    """
    mask = F.lit(0xFFFFFFFF).cast("bigint")
    left, right = F.shiftrightunsigned(x, 32), x.bitwiseAND(mask)
    for k in range(4):
        left, right = right, left.bitwiseXOR(F.xxhash64(right, F.lit(k)).bitwiseAND(mask))
    return F.shiftleft(left, 32).bitwiseOR(right)


def _hex16(x: Column) -> Column:
    return F.lpad(F.lower(F.hex(x)), 16, "0")


def _uuid_text(day_seed: Column, global_row: Column) -> Column:
    """Lower-case 36-character UUID text; the low half encodes the row bijectively, so ids are distinct."""
    h = F.concat(_hex16(_draw(day_seed, global_row, "event_id")), _hex16(_mix(global_row)))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def indexed_titles(movies: DataFrame) -> DataFrame:
    """Distinct non-NULL catalog ids numbered 0..n-1 in ascending id order."""
    ids = movies.where(F.col("movieId").isNotNull()).select(F.col("movieId").cast("bigint").alias("movie_id")).distinct()
    ordered = ids.orderBy("movie_id")
    indexed = ordered.rdd.zipWithIndex().map(lambda p: (p[0][0], p[1]))
    return ordered.sparkSession.createDataFrame(indexed, "movie_id bigint, title_index bigint")


def generate_events(
    spark: SparkSession,
    movies: DataFrame,
    start: dt.date = dt.date(2024, 1, 1),
    days: int = 7,
    per_day: int = 2000,
    users: tuple[int, int] = (1, 500),
    seed: int = 1000,
    partitions: int | None = None,
) -> DataFrame:
    """``per_day`` events for each of ``days`` days from ``start``; day ``i`` uses ``seed + i``.

    User ids are uniform in the inclusive ``users`` range; titles uniform over the
    catalog's distinct ids; type, device, second of day and position uniform.
    """
    titles = indexed_titles(movies)
    n_titles = titles.count()
    if n_titles == 0:
        raise ValueError("the catalog has no titles to generate events for")
    lo, hi = users
    total = days * per_day
    base = spark.range(0, total, 1, partitions) if partitions else spark.range(total)
    day = (F.col("id") / per_day).cast("bigint")
    row = F.pmod(F.col("id"), F.lit(per_day))
    day_seed = F.lit(seed).cast("bigint") + day
    types = F.array(*[F.lit(t) for t in EVENT_TYPES])
    devices = F.array(*[F.lit(d) for d in DEVICES])
    drawn = base.select(
        F.col("id"),
        F.date_add(F.lit(start), day.cast("int")).alias("date"),
        _uuid_text(day_seed, F.col("id")).alias("event_id"),
        (F.lit(lo) + _uniform(day_seed, row, "user", hi - lo + 1)).cast("bigint").alias("user_id"),
        _uniform(day_seed, row, "movie", n_titles).alias("title_index"),
        F.element_at(types, (_uniform(day_seed, row, "type", len(EVENT_TYPES)) + 1).cast("int")).alias("event_type"),
        _uniform(day_seed, row, "second", SECONDS_PER_DAY).cast("int").alias("_second"),
        F.element_at(devices, (_uniform(day_seed, row, "device", len(DEVICES)) + 1).cast("int")).alias("device"),
        _uniform(day_seed, row, "position", MAX_POSITION + 1).cast("bigint").alias("position_seconds"),
    )
    return drawn.join(titles, "title_index").select(
        "event_id",
        "user_id",
        "movie_id",
        "event_type",
        (F.col("date").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("_second"))).alias("event_ts"),
        "device",
        "position_seconds",
        "date",
    )


def generate_playback_events_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seven days of 2,000 seeded events over the catalog and users 1..500, written per day."""
    events = generate_events(spark, read_raw(spark, raw_dir, "movies"))
    path = f"{run_dir(spark, 'generated')}/playback_events"
    write_event_batches(events, path)
    return read_event_batches(spark, path)
