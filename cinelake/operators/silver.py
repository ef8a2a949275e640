"""Silver models: conformed dimensions and facts, built from bronze with native expressions.

Every model is a narrow projection and filter, so it runs in one scan stage with the
filter pushed into the Parquet reader; only ``dim_user`` shuffles (a distinct on the
user id, with partial aggregation before the shuffle so a hot user collapses early).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.columns import release_year, split_genres


def dim_movie(movies: DataFrame) -> DataFrame:
    """One row per catalog line with an id: id, title as given, release year, genre list.

    Repeated catalog lines stay repeated; the year is the first parenthesised four-digit
    group of the title.
    """
    return movies.where(F.col("movieId").isNotNull()).select(
        F.col("movieId").cast("bigint").alias("movie_id"),
        F.col("title"),
        release_year("title").alias("release_year"),
        split_genres("genres").alias("genres"),
    )


def dim_user(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Every user id seen in raw ratings or raw playback events, once; a NULL id counts once."""
    return (
        ratings.select(F.col("userId").cast("bigint").alias("user_id"))
        .unionByName(events.select(F.col("user_id").cast("bigint").alias("user_id")))
        .distinct()
    )


def fact_rating(ratings: DataFrame) -> DataFrame:
    """Ratings with a value, renamed and typed; epoch seconds become an instant."""
    return ratings.where(F.col("rating").isNotNull()).select(
        F.col("userId").cast("bigint").alias("user_id"),
        F.col("movieId").cast("bigint").alias("movie_id"),
        F.col("rating").cast("double").alias("rating"),
        F.timestamp_seconds(F.col("timestamp")).alias("rated_at"),
    )


def fact_playback_event(events: DataFrame) -> DataFrame:
    """Events with an id, seven typed columns, the batch day dropped; nothing deduplicated."""
    return events.where(F.col("event_id").isNotNull()).select(
        F.col("event_id").cast("string").alias("event_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("movie_id").cast("bigint").alias("movie_id"),
        F.col("event_type").cast("string").alias("event_type"),
        F.col("event_ts").cast("timestamp_ntz").alias("event_ts"),
        F.col("device").cast("string").alias("device"),
        F.col("position_seconds").cast("int").alias("position_seconds"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, used to test the models above.
DIM_MOVIE_SQL = r"""
SELECT CAST(movieId AS BIGINT) AS movie_id,
       title,
       TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS release_year,
       string_split(genres, '|') AS genres
FROM movies
WHERE movieId IS NOT NULL
"""

DIM_USER_SQL = """
SELECT CAST(userId AS BIGINT) AS user_id FROM ratings
UNION
SELECT CAST(user_id AS BIGINT) AS user_id FROM playback_events
"""

FACT_RATING_SQL = """
SELECT CAST(userId AS BIGINT) AS user_id,
       CAST(movieId AS BIGINT) AS movie_id,
       CAST(rating AS DOUBLE) AS rating,
       make_timestamp(CAST("timestamp" AS BIGINT) * 1000000) AS rated_at
FROM ratings
WHERE rating IS NOT NULL
"""

FACT_PLAYBACK_EVENT_SQL = """
SELECT event_id, user_id, movie_id, event_type, event_ts, device,
       CAST(position_seconds AS INTEGER) AS position_seconds
FROM playback_events
WHERE event_id IS NOT NULL
"""
