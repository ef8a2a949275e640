"""Shared fixtures: one local Spark session, the given data folders, small built tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession

from cinelake.plans import marts
from cinelake.sources.raw import EVENT_SCHEMA, RATING_SCHEMA


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("cinelake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture()
def raw_dir(tmp_path, spark, edge_tables) -> str:
    """The hand-built edge tables written as a raw folder of ``<name>.parquet`` files."""
    for name, df in edge_tables.items():
        df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


@pytest.fixture()
def lake(spark, tmp_path, raw_dir) -> str:
    root = str(tmp_path / "lake")
    marts.ingest_bronze(spark, raw_dir, root)
    marts.build_marts(spark, root)
    return root


@pytest.fixture(scope="session")
def edge_tables(spark) -> dict:
    """Small catalog, ratings and events with the awkward cases worked out by hand."""
    movies = spark.createDataFrame(
        [
            (1, "Alpha (1995)", "Comedy|Drama"),
            (2, "Beta (1984) (2001)", "Action"),
            (3, "Gamma", "(none)"),
            (4, '"Delta, The (2006-2007)"', None),
            (None, "Lost (2000)", "Drama"),
        ],
        "movieId bigint, title string, genres string",
    )
    ratings = spark.createDataFrame(
        [
            (10, 1, 4.0, 0),
            (11, 1, 0.5, 86400),
            (10, 3, 5.0, 1704067200),
            (12, 2, None, 1704067200),
            (13, 99, 3.0, 1704067200),
        ],
        RATING_SCHEMA,
    )
    ts = dt.datetime
    rows = [
        ("e1", 10, 1, "play", ts(2024, 1, 2, 23, 59, 59)),
        ("e2", 10, 1, "complete", ts(2024, 1, 3, 0, 0, 0)),
        ("e3", 20, 1, "pause", ts(2024, 1, 3, 12, 0, 0)),
        ("e4", None, 1, "seek", ts(2024, 1, 3, 23, 59, 59)),
        ("e5", 20, 2, "complete", ts(2024, 1, 4, 0, 0, 0)),
        ("e6", 21, 99, "play", ts(2024, 1, 4, 1, 0, 0)),
        (None, 22, 2, "play", ts(2024, 1, 4, 2, 0, 0)),
    ]
    events = spark.createDataFrame(
        [(e, u, m, t, when, "tv", 0, when.date()) for e, u, m, t, when in rows], EVENT_SCHEMA
    )
    tags = spark.createDataFrame([(10, 1, "  Slow Burn ", 0)], "userId bigint, movieId bigint, tag string, timestamp bigint")
    links = spark.createDataFrame([(1, "0000001", None)], "movieId bigint, imdbId string, tmdbId bigint")
    return {"movies": movies, "ratings": ratings, "playback_events": events, "tags": tags, "links": links}


def rows(df, *order) -> list[tuple]:
    """Collected rows as tuples, sorted (NULLs first) unless an order is given."""
    out = [tuple(r) for r in df.collect()]
    return out if order else sorted(out, key=lambda r: tuple((v is not None, v) for v in r))
