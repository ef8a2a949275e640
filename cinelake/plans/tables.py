"""Table-management jobs on the session catalog: replace, append, describe, drop, add a column.

Each job works in its own fresh namespace stored under the shared folder, so it never
touches the bronze, silver and gold namespaces or another run's tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import run_dir
from cinelake.sources import catalog
from cinelake.sources.raw import RATING_SCHEMA, RAW_TABLES, read_raw


def sample_order() -> list:
    """The stated sample order: user, title, time, then rating with NULL first."""
    return [F.asc("userId"), F.asc("movieId"), F.asc("timestamp"), F.asc_nulls_first("rating")]


def fresh_namespace(spark: SparkSession, label: str) -> str:
    """Create a uniquely named namespace under the shared folder and return its name."""
    name = f"{label}_{uuid.uuid4().hex[:12]}"
    catalog.ensure_namespace(spark, name, run_dir(spark, label))
    return name


def replace_table_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store all ratings, replace the table with ratings of 3.0 or more, read it by name."""
    ns = fresh_namespace(spark, "replace")
    ratings = read_raw(spark, raw_dir, "ratings")
    catalog.replace_table(ratings, f"{ns}.ratings")
    catalog.replace_table(ratings.where(F.col("rating") >= 3.0), f"{ns}.ratings")
    return catalog.read_table(spark, f"{ns}.ratings")


def append_table_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Create a typed ratings table if absent, append all ratings twice, read it back."""
    ns = fresh_namespace(spark, "append")
    ratings = read_raw(spark, raw_dir, "ratings")
    catalog.append_table(spark, ratings, f"{ns}.ratings", RATING_SCHEMA)
    catalog.append_table(spark, ratings, f"{ns}.ratings", RATING_SCHEMA)
    return spark.table(f"{ns}.ratings")


def export_sample_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export the first 5,000 ratings in a stated order to a plain folder and read it back."""
    path = f"{run_dir(spark, 'sample')}/ratings"
    catalog.export_sample(read_raw(spark, raw_dir, "ratings"), path, 5000, sample_order())
    return spark.read.parquet(path)


def describe_table_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store events laid out by day of event time and list the table's columns."""
    ns = fresh_namespace(spark, "describe")
    catalog.replace_table(read_raw(spark, raw_dir, "playback_events"), f"{ns}.playback_events", "event_ts")
    return catalog.describe_table(spark, f"{ns}.playback_events")


def drop_table_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the raw tables in a fresh namespace, drop tags, list what remains.

    Dropping the namespace is then attempted: it must fail while tables remain; after
    every table is dropped it succeeds.
    """
    ns = fresh_namespace(spark, "drop")
    for name in RAW_TABLES:
        catalog.replace_table(read_raw(spark, raw_dir, name), f"{ns}.{name}")
    catalog.drop_table(spark, f"{ns}.tags")
    remaining = [tuple(r) for r in catalog.list_tables(spark, [ns]).select("table_name").collect()]
    try:
        catalog.drop_namespace(spark, ns)
        raise RuntimeError(f"namespace {ns} was dropped while holding tables")
    except Exception as exc:
        if "was dropped while holding" in str(exc):
            raise
    for (name,) in remaining:
        catalog.drop_table(spark, f"{ns}.{name}")
    catalog.drop_namespace(spark, ns)
    return spark.createDataFrame(remaining, "table_name string")


def add_column_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store events, add a nullable bitrate_kbps INT, read all rows (old rows read NULL)."""
    ns = fresh_namespace(spark, "evolve")
    table = f"{ns}.playback_events"
    catalog.replace_table(read_raw(spark, raw_dir, "playback_events"), table)
    catalog.add_column(spark, table, "bitrate_kbps", "INT")
    return catalog.read_table(spark, table)


def evolve_event_schema_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Add bitrate_kbps to the stored events; one row: total rows and rows reading it as NULL."""
    table = add_column_job(spark, raw_dir)
    return table.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("bitrate_kbps").isNull()).alias("null_bitrate"),
    )


# Reference SQL (DuckDB dialect) for the jobs above.
REPLACE_TABLE_SQL = "SELECT * FROM ratings WHERE rating >= 3.0"
APPEND_TABLE_SQL = "SELECT * FROM ratings UNION ALL SELECT * FROM ratings"
EXPORT_SAMPLE_SQL = """
SELECT * FROM ratings ORDER BY userId, movieId, "timestamp", rating NULLS FIRST LIMIT 5000
"""
DESCRIBE_TABLE_SQL = """
SELECT * FROM (VALUES
  (1, 'event_id', 'string', NULL),
  (2, 'user_id', 'bigint', NULL),
  (3, 'movie_id', 'bigint', NULL),
  (4, 'event_type', 'string', NULL),
  (5, 'event_ts', 'timestamp_ntz', 'day'),
  (6, 'device', 'string', NULL),
  (7, 'position_seconds', 'bigint', NULL),
  (8, 'date', 'date', NULL)
) AS t(ordinal, col_name, data_type, partition_transform)
"""
DROP_TABLE_SQL = """
SELECT * FROM (VALUES ('links'), ('movies'), ('playback_events'), ('ratings')) AS t(table_name)
"""
ADD_COLUMN_SQL = "SELECT *, CAST(NULL AS INTEGER) AS bitrate_kbps FROM playback_events"
EVOLVE_EVENT_SCHEMA_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS null_bitrate FROM playback_events
"""
