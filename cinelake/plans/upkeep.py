"""Upkeep of a lake that ingestion filled: privacy requests, small files, lost rows, and a profile of its tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.plans import marts
from cinelake.session import run_dir
from cinelake.sources import catalog, rewrite
from cinelake.sources.raw import RAW_TABLES

USER_COLUMNS = {"ratings": "userId", "tags": "userId", "playback_events": "user_id"}
EVENTS = f"{marts.BRONZE}.playback_events"
RATINGS = f"{marts.BRONZE}.ratings"


def erase_users(spark: SparkSession, root: str, is_erased: Callable[[Column], Column]) -> DataFrame:
    """Remove every row of some users from the lake at ``root``, and bring its models up to date.

    ``is_erased`` gets a user id column and tells whom to erase; rows without a user stay. Returns
    ``(table_name, rows_before, rows_after)`` for the bronze tables and the models. No stored file
    holds an erased row afterwards. Erasing the same users again changes nothing, and completes a run
    that was stopped. Kept versions of the changed tables are given up, as they hold erased rows.
    """
    marts.create_namespaces(spark, root)
    tables = {name: f"{marts.BRONZE}.{name}" for name in RAW_TABLES}
    tables |= marts.model_tables()
    before = {r["table_name"]: r["row_count"] for r in catalog.table_counts(spark, tables).collect()}
    for name, column in USER_COLUMNS.items():
        rewrite.delete_rows(spark, tables[name], is_erased(F.col(column)))
        rewrite.forget_versions(spark, tables[name])
    rewrite.forget_candidates(spark, root, list(marts.model_tables().values()))
    marts.build_marts(spark, root)
    counts = catalog.table_counts(spark, tables).collect()
    changes = [(r["table_name"], before[r["table_name"]], r["row_count"]) for r in counts]
    return spark.createDataFrame(changes, "table_name string, rows_before bigint, rows_after bigint")


def merge_event_files(spark: SparkSession, root: str) -> DataFrame:
    """Merge the small files that daily batches left in the bronze events of the lake at ``root``.

    Returns ``(event_day, row_count, files_before, files_after)`` for each day of event time.
    """
    marts.create_namespaces(spark, root)
    before = rewrite.day_files(spark, EVENTS).select("day", F.col("files").alias("files_before")).checkpoint()
    rewrite.merge_small_files(spark, EVENTS)
    after = rewrite.day_files(spark, EVENTS).select(F.col("day").alias("same_day"), F.col("files").alias("files_after"))
    (hidden,) = catalog.partition_columns(spark, EVENTS)
    rows = spark.table(EVENTS).groupBy(F.col(hidden).alias("event_day")).agg(F.count("*").alias("row_count"))
    counted = rows.join(before, F.col("event_day").eqNullSafe(F.col("day"))).join(after, F.col("event_day").eqNullSafe(F.col("same_day")))
    return counted.select("event_day", "row_count", "files_before", "files_after")


def compare_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Each distinct row of two tables with the same columns, and how often they hold it: ``n_expected``, ``n_actual``."""
    sides = [df.select("*", F.lit(a).alias("n_expected"), F.lit(b).alias("n_actual")) for df, a, b in ((expected, 1, 0), (actual, 0, 1))]
    counts = [F.sum(n).alias(n) for n in ("n_expected", "n_actual")]
    return sides[0].unionByName(sides[1]).groupBy(*expected.columns).agg(*counts)


def _surplus(more: str, less: str) -> Column:
    return F.sum(F.greatest(F.col(more) - F.col(less), F.lit(0)))


def _batch_sums(events: DataFrame, side: str) -> DataFrame:
    """Rows of each batch and sums of their hashes, which don't depend on the order of rows."""
    columns = sorted(events.columns)
    row = F.xxhash64(*columns, *[F.isnull(c) for c in columns])  # the hash alone skips nulls
    pieces = [F.shiftrightunsigned(row, bits).bitwiseAND(F.lit(2**22 - 1)) for bits in (0, 22, 44)]
    sums = F.struct(F.count("*").alias("n"), *[F.sum(p).alias(f"sum_{i}") for i, p in enumerate(pieces)])
    return events.groupBy(F.col("date").alias(f"{side}_date")).agg(sums.alias(side))


def audit_events(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare stored events with the delivered batches, as ``reconcile_events`` reports it; changes nothing.

    Batches whose row counts and hash sums agree are taken as equal; that errs about once in 10^18. Only
    the rows of the others are shuffled and compared one by one.
    """
    sides = _batch_sums(delivered, "delivered").join(_batch_sums(stored, "stored"), F.col("delivered_date") == F.col("stored_date"), "full")
    batches = sides.select(
        F.coalesce("delivered_date", "stored_date").alias("date"),
        F.coalesce("delivered.n", F.lit(0)).alias("delivered_rows"), F.coalesce("stored.n", F.lit(0)).alias("stored_rows"),
        (~F.col("delivered").eqNullSafe(F.col("stored"))).alias("differs"),
    ).checkpoint()
    dates = F.col("date").isin([r["date"] for r in batches.where("differs").collect()])
    rows = compare_rows(delivered.where(dates), stored.where(dates)).groupBy("date")
    found = rows.agg(_surplus("n_expected", "n_actual").alias("missing_rows"), _surplus("n_actual", "n_expected").alias("extra_rows"))
    report = batches.drop("differs").join(found, "date", "left").fillna(0, ["missing_rows", "extra_rows"])
    return report.withColumn("reloaded", F.expr("missing_rows > 0 OR extra_rows > 0"))


def reconcile_events(spark: SparkSession, root: str, delivered: DataFrame) -> DataFrame:
    """Make the bronze events of the lake at ``root`` equal the delivered batches, reloading only those that differ.

    Returns ``(date, delivered_rows, stored_rows, missing_rows, extra_rows, reloaded)`` per batch date, as
    found before the repair. A stored batch that was never delivered is removed. After a stop, a new
    run repairs what is left.
    """
    marts.create_namespaces(spark, root)
    report = audit_events(delivered, catalog.read_table(spark, EVENTS)).checkpoint()
    wrong = report.where("reloaded").select("date", "delivered_rows").collect()
    again = [r["date"] for r in wrong if r["delivered_rows"]]
    never = [r["date"] for r in wrong if not r["delivered_rows"]]
    if again:
        rewrite.load_batches(spark, EVENTS, delivered.where(F.col("date").isin(again)))
    if never:
        rewrite.delete_rows(spark, EVENTS, F.col("date").isin(never))
    return report


def restore_ratings(spark: SparkSession, root: str, version: int) -> DataFrame:
    """Bring the bronze ratings of the lake at ``root`` back to a kept version, and rebuild the models.

    Returns ``(movie_id, lost_rows, avg_before, avg_after, restored_rows)`` for each title that had lost
    rows since: how many, its mean rating in the version and before the repair, and its rows now.
    """
    marts.create_namespaces(spark, root)

    def mean_rating(n: str) -> Column:
        return F.try_divide(F.sum(F.col("rating") * F.col(n)), F.sum(F.when(F.col("rating").isNotNull(), F.col(n))))

    titles = compare_rows(rewrite.read_version(spark, RATINGS, version), spark.table(RATINGS)).groupBy(F.col("movieId").alias("movie_id"))
    lost = titles.agg(
        _surplus("n_expected", "n_actual").alias("lost_rows"), mean_rating("n_expected").alias("avg_before"), mean_rating("n_actual").alias("avg_after")
    ).where("lost_rows > 0").checkpoint()
    rewrite.restore_version(spark, RATINGS, version)
    marts.build_marts(spark, root)
    now = spark.table(RATINGS).groupBy(F.col("movieId").alias("movie_id")).agg(F.count("*").alias("restored_rows"))
    return lost.join(now, "movie_id")


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """Per column of a table: all rows, non-null values, how many of them differ, and characters if it is text."""
    measures = []
    for i, field in enumerate(df.schema.fields):
        column = F.col(f"`{field.name}`")
        text = F.sum(F.length(column)) if isinstance(field.dataType, T.StringType) else F.lit(None)
        measures += [F.count(column).alias(f"filled_{i}"), F.count_distinct(column).alias(f"distinct_{i}"), text.cast("bigint").alias(f"characters_{i}")]
    one = df.agg(F.count("*").alias("row_count"), *measures)
    rows = [
        F.struct(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.col("row_count"), F.col(f"filled_{i}").alias("filled"),
            F.col(f"distinct_{i}").alias("distinct_values"), F.col(f"characters_{i}").alias("characters"),
        )
        for i, column in enumerate(df.columns)
    ]
    return one.select(F.inline(F.array(*rows)))


def profile_bronze(spark: SparkSession) -> DataFrame:
    """The profile of every bronze table of the open lake."""
    return reduce(DataFrame.unionByName, [profile_table(catalog.read_table(spark, f"{marts.BRONZE}.{name}"), name) for name in RAW_TABLES])


def erase_user_data_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build a lake, then erase every user whose id leaves 1 on division by 100."""
    root = run_dir(spark, "lakehouse")
    marts.ingest_bronze(spark, raw_dir, root)
    marts.build_marts(spark, root)
    return erase_users(spark, root, lambda user: F.pmod(user, F.lit(100)) == 1)


_USER_KEPT = "AND coalesce(({0} % 100 + 100) % 100 <> 1, true)"
# Reference SQL (DuckDB dialect) over the raw tables: bronze tables and users before and after an erasure.
ERASED_BRONZE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE true {_USER_KEPT.format(USER_COLUMNS[t]) if t in USER_COLUMNS else ''}) AS rows_after FROM {t}"
    for t in RAW_TABLES
)

# Reference SQL (DuckDB dialect) over the raw tables: the profile of bronze tables that equal them.
_COLUMNS = {
    "movies": ("movieId", "title*", "genres*"), "ratings": ("userId", "movieId", "rating", "timestamp"),
    "tags": ("userId", "movieId", "tag*", "timestamp"), "links": ("movieId", "imdbId*", "tmdbId"),
    "playback_events": ("event_id*", "user_id", "movie_id", "event_type*", "event_ts", "device*", "position_seconds", "date"),
}
PROFILE_BRONZE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{c.strip("*")}' AS column_name, count(*) AS row_count, count("{c.strip("*")}") AS filled,
    count(DISTINCT "{c.strip("*")}") AS distinct_values, {f'CAST(sum(length("{c[:-1]}")) AS BIGINT)' if c.endswith("*") else "NULL"} AS characters FROM {table}"""
    for table, columns in _COLUMNS.items()
    for c in columns
)
