"""Analyst queries and dashboard series over the gold marts and raw events.

All top-k reports end their ordering with ``movie_id`` so ties resolve the same way on
every run; Spark plans each as a top-k (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.columns import day_of, round_half_even, strip_quotes_prefix
from cinelake.operators.gold import DAILY_ACTIVE_USERS_SQL

MAX_DAYS_LATE = 30


def most_watched(engagement: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` titles with events and the most distinct viewers (ties by movie id)."""
    return (
        engagement.where(F.col("play_events") > 0)
        .orderBy(F.desc("unique_viewers"), F.asc("movie_id"), F.asc("title"))
        .limit(n)
        .select("title", "unique_viewers", "completion_rate", "avg_rating")
    )


def dau_trend(dau: DataFrame) -> DataFrame:
    """The daily active user series in date order."""
    return dau.select("activity_date", "active_users", "total_events").orderBy("activity_date")


def dashboard_kpis(movies: DataFrame, ratings: DataFrame, events: DataFrame) -> DataFrame:
    """One row of headline counts: catalog lines, ratings, events and event-day partitions.

    The three tables are tagged and unioned so a single aggregate counts them all; the
    row counts read no columns, and only ``event_ts`` is read for the day count.
    """
    tagged = (
        movies.select(F.lit(1).alias("_t"), F.lit(None).cast("date").alias("_d"))
        .unionByName(ratings.select(F.lit(2).alias("_t"), F.lit(None).cast("date").alias("_d")))
        .unionByName(events.select(F.lit(3).alias("_t"), day_of("event_ts").alias("_d")))
    )
    return tagged.agg(
        F.count_if(F.col("_t") == 1).alias("movies"),
        F.count_if(F.col("_t") == 2).alias("ratings"),
        F.count_if(F.col("_t") == 3).alias("events"),
        F.count_distinct("_d").alias("partitions"),
    )


def top_titles_series(engagement: DataFrame, n: int = 10, width: int = 30) -> DataFrame:
    """Chart series of the most-watched titles: a shortened, unquoted label and the viewers."""
    return (
        engagement.where(F.col("play_events") > 0)
        .orderBy(F.desc("unique_viewers"), F.asc("movie_id"), F.asc("title"))
        .limit(n)
        .select(strip_quotes_prefix("title", width).alias("label"), F.col("unique_viewers").alias("value"))
    )


def dau_series(dau: DataFrame) -> DataFrame:
    """Chart series: each activity date as YYYY-MM-DD text with its active users, in date order."""
    return dau.orderBy("activity_date").select(
        F.date_format("activity_date", "yyyy-MM-dd").alias("label"), F.col("active_users").alias("value")
    )


def engagement_scatter(engagement: DataFrame, n: int = 300) -> DataFrame:
    """Completion rate (4 places) against mean rating (3 places) for titles with events and ratings."""
    return (
        engagement.where((F.col("play_events") > 0) & F.col("avg_rating").isNotNull())
        .orderBy(F.asc("movie_id"), F.asc("title"))
        .limit(n)
        .select(
            round_half_even("completion_rate", 4).alias("x"),
            round_half_even("avg_rating", 3).alias("y"),
        )
    )


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Events per (batch date, event day), with how many days late the batch was."""
    return (
        events.groupBy("date", day_of("event_ts").alias("event_day"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(
            "date",
            "event_day",
            F.datediff("date", "event_day").cast("int").alias("days_late"),
            "events",
        )
    )


def rating_drift(ratings: DataFrame) -> DataFrame:
    """Per title and calendar month (UTC) of rating: mean rating, count, and the change from
    the title's previous month with ratings, to spot titles whose reception shifts.

    Ratings timed at or before 1970-01-01 00:00 have no usable clock.  They share one row per
    title whose month is NULL, and no month is compared with it.

    Ratings are aggregated per (title, month) before the look-back window, so the window
    shuffle carries one row per title and month however many ratings a title holds.
    """
    seconds = F.unix_seconds("rated_at")
    utc_day = F.when(seconds > 0, F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int")))
    monthly = ratings.groupBy("movie_id", F.trunc(utc_day, "month").alias("month")).agg(
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("rating_count"),
    )
    prev = F.lag("avg_rating").over(Window.partitionBy("movie_id", F.isnull("month")).orderBy("month"))
    return monthly.select(
        "movie_id",
        "month",
        "avg_rating",
        "rating_count",
        prev.alias("prev_avg_rating"),
        (F.col("avg_rating") - prev).alias("rating_change"),
    )


def genre_engagement(dim: DataFrame, events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per catalog genre: titles, events, distinct viewers, completion share, mean rating, ratings.

    A title belongs to each genre its catalog line lists (as spelled there; empty entries
    are skipped) and counts once per genre even if its id repeats in the catalog.  Events
    and ratings of titles outside the catalog are left out, as in the title mart.

    Events are first reduced to one row per (title, viewer) with partial counts, the
    aggregate that the title mart's distinct count shuffles on anyway; only those pairs
    meet the genre list (one row per title and genre, broadcast when Spark measures it
    small).  The second aggregate groups by (genre, viewer), so a genre holding most
    events is still spread by viewer before the final per-genre count.
    """
    members = (
        dim.select("movie_id", F.explode("genres").alias("genre"))
        .where(F.col("genre").isNotNull() & (F.col("genre") != ""))
        .distinct()
    )
    pairs = events.groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == F.lit("complete")).alias("completes"),
    )
    by_viewer = (
        pairs.join(members, "movie_id")
        .groupBy("genre", "user_id")
        .agg(F.sum("events").alias("events"), F.sum("completes").alias("completes"))
    )
    plays = by_viewer.groupBy("genre").agg(
        F.sum("events").alias("play_events"),
        F.count("user_id").alias("unique_viewers"),
        F.sum("completes").alias("completes"),
    )
    rates = (
        ratings.groupBy("movie_id")
        .agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count"))
        .join(members, "movie_id")
        .groupBy("genre")
        .agg(F.sum("rating_sum").alias("rating_sum"), F.sum("rating_count").alias("rating_count"))
    )
    titles = members.groupBy("genre").agg(F.count(F.lit(1)).alias("titles"))
    plays_n = F.coalesce(F.col("play_events"), F.lit(0).cast("bigint"))
    return (
        titles.join(plays, "genre", "left")
        .join(rates, "genre", "left")
        .select(
            "genre",
            F.col("titles").cast("bigint").alias("titles"),
            plays_n.cast("bigint").alias("play_events"),
            F.coalesce(F.col("unique_viewers"), F.lit(0)).cast("bigint").alias("unique_viewers"),
            F.when(plays_n == 0, F.lit(0.0))
            .otherwise(F.col("completes").cast("double") / plays_n.cast("double"))
            .alias("completion_rate"),
            (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"),
            F.coalesce(F.col("rating_count"), F.lit(0)).cast("bigint").alias("rating_count"),
        )
    )


def viewer_funnel(dim: DataFrame, events: DataFrame) -> DataFrame:
    """Per catalog title id: distinct viewers, how many of them started (a 'play' event)
    and finished (a 'complete' event) it, and the finished share of viewers.

    Unlike the mart's completion rate, which divides events, this counts people.  Event
    types match exactly, as in the mart; events without a user are left out; a title
    without viewers has zeros, and a repeated catalog id has one row.

    Each (title, viewer) pair is reduced to two flags with partial aggregation before its
    shuffle, the same pair stage the distinct-viewer count uses, so a hot title is spread
    by viewer; the per-title counts that follow are partial too.
    """
    pairs = (
        events.where(F.col("user_id").isNotNull())
        .groupBy("movie_id", "user_id")
        .agg(
            F.bool_or(F.col("event_type") == F.lit("play")).alias("started"),
            F.bool_or(F.col("event_type") == F.lit("complete")).alias("finished"),
        )
    )
    per_title = pairs.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if("started").alias("started"),
        F.count_if("finished").alias("finished"),
    )
    viewers = F.coalesce(F.col("viewers"), F.lit(0)).cast("bigint")
    return (
        dim.select("movie_id")
        .distinct()
        .join(per_title, "movie_id", "left")
        .select(
            "movie_id",
            viewers.alias("viewers"),
            F.coalesce(F.col("started"), F.lit(0)).cast("bigint").alias("started"),
            F.coalesce(F.col("finished"), F.lit(0)).cast("bigint").alias("finished"),
            F.when(viewers == 0, F.lit(0.0))
            .otherwise(F.col("finished").cast("double") / viewers.cast("double"))
            .alias("finish_share"),
        )
    )


def user_retention(events: DataFrame) -> DataFrame:
    """Cohort retention: users grouped by their first active day, and how many of each
    cohort are active again ``day_offset`` calendar days later (offset 0 is the cohort).

    Takes raw events.  Columns: cohort_date, day_offset, cohort_users, active_users, retention
    (active share of the cohort).  Events without an id or a user are left out; an offset on
    which nobody of the cohort was active has no row.  Where a device clock is off, that is
    more than ``MAX_DAYS_LATE`` days before the event's batch or over a day after it, the
    batch date stands in for the event's day.

    Events are first reduced to distinct (user, day) pairs with partial aggregation, so a
    shared account holding a third of all events becomes one row per day before any
    further shuffle.  The first day per user is a window over those pairs (no join), and
    the final count per (cohort, offset) is partial before its shuffle.
    """
    late = F.datediff("date", day_of("event_ts"))
    day = F.when(late.between(-1, MAX_DAYS_LATE), day_of("event_ts")).otherwise(F.coalesce("date", day_of("event_ts")))
    active = (
        events.where(F.col("event_id").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", day.alias("day"))
        .distinct()
    )
    cohorts = active.withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_id")))
    counts = cohorts.groupBy(
        "cohort_date", F.datediff("day", "cohort_date").cast("int").alias("day_offset")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("day_offset") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return counts.select(
        "cohort_date",
        "day_offset",
        size.cast("bigint").alias("cohort_users"),
        F.col("active_users").cast("bigint").alias("active_users"),
        (F.col("active_users") / size).alias("retention"),
    )


# Reference SQL (DuckDB dialect), built on the gold SQL, used to test the reports above.

DAU_TREND_SQL = f"""
SELECT activity_date, active_users, total_events FROM ({DAILY_ACTIVE_USERS_SQL}) d ORDER BY activity_date
"""

DASHBOARD_KPIS_SQL = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM movies) AS movies,
       (SELECT CAST(count(*) AS BIGINT) FROM ratings) AS ratings,
       (SELECT CAST(count(*) AS BIGINT) FROM playback_events) AS events,
       (SELECT CAST(count(DISTINCT CAST(event_ts AS DATE)) AS BIGINT) FROM playback_events) AS partitions
"""


DAU_SERIES_SQL = f"""
SELECT strftime(activity_date, '%Y-%m-%d') AS label, active_users AS value
FROM ({DAILY_ACTIVE_USERS_SQL}) d ORDER BY activity_date
"""


LATE_ARRIVAL_PROFILE_SQL = """
SELECT "date", CAST(event_ts AS DATE) AS event_day,
       CAST(date_diff('day', CAST(event_ts AS DATE), "date") AS INTEGER) AS days_late,
       CAST(count(*) AS BIGINT) AS events
FROM playback_events
GROUP BY 1, 2
"""

RATING_DRIFT_SQL = """
WITH m AS (
  SELECT CAST(movieId AS BIGINT) AS movie_id,
         CASE WHEN "timestamp" > 0 THEN
           CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER)) AS DATE)
         END AS month,
         avg(CAST(rating AS DOUBLE)) AS avg_rating,
         CAST(count(*) AS BIGINT) AS rating_count
  FROM ratings
  WHERE rating IS NOT NULL
  GROUP BY 1, 2
)
SELECT movie_id, month, avg_rating, rating_count,
       lag(avg_rating) OVER w AS prev_avg_rating,
       avg_rating - lag(avg_rating) OVER w AS rating_change
FROM m WINDOW w AS (PARTITION BY movie_id, month IS NULL ORDER BY month)
"""

GENRE_ENGAGEMENT_SQL = """
WITH m AS (
  SELECT DISTINCT CAST(movieId AS BIGINT) AS movie_id, g AS genre
  FROM (SELECT movieId, unnest(string_split(genres, '|')) AS g FROM movies WHERE movieId IS NOT NULL)
  WHERE g IS NOT NULL AND g <> ''
), ev AS (
  SELECT m.genre, e.user_id, e.event_type
  FROM playback_events e JOIN m ON e.movie_id = m.movie_id
  WHERE e.event_id IS NOT NULL
), p AS (
  SELECT genre, count(*) AS play_events, count(DISTINCT user_id) AS unique_viewers,
         count(*) FILTER (WHERE event_type = 'complete') AS completes
  FROM ev GROUP BY genre
), r AS (
  SELECT m.genre, avg(CAST(x.rating AS DOUBLE)) AS avg_rating, count(*) AS rating_count
  FROM ratings x JOIN m ON CAST(x.movieId AS BIGINT) = m.movie_id
  WHERE x.rating IS NOT NULL
  GROUP BY m.genre
), t AS (
  SELECT genre, count(*) AS titles FROM m GROUP BY genre
)
SELECT t.genre, CAST(t.titles AS BIGINT) AS titles,
       CAST(coalesce(p.play_events, 0) AS BIGINT) AS play_events,
       CAST(coalesce(p.unique_viewers, 0) AS BIGINT) AS unique_viewers,
       CASE WHEN coalesce(p.play_events, 0) = 0 THEN 0.0
            ELSE CAST(p.completes AS DOUBLE) / p.play_events END AS completion_rate,
       r.avg_rating,
       CAST(coalesce(r.rating_count, 0) AS BIGINT) AS rating_count
FROM t LEFT JOIN p USING (genre) LEFT JOIN r USING (genre)
"""

USER_RETENTION_SQL = f"""
WITH a AS (
  SELECT DISTINCT user_id,
         CASE WHEN date_diff('day', CAST(event_ts AS DATE), "date") BETWEEN -1 AND {MAX_DAYS_LATE}
              THEN CAST(event_ts AS DATE) ELSE coalesce("date", CAST(event_ts AS DATE)) END AS d
  FROM playback_events WHERE event_id IS NOT NULL AND user_id IS NOT NULL
), f AS (
  SELECT user_id, min(d) AS c FROM a GROUP BY user_id
), r AS (
  SELECT f.c AS cohort_date, CAST(date_diff('day', f.c, a.d) AS INTEGER) AS day_offset, count(*) AS active_users
  FROM a JOIN f USING (user_id) GROUP BY 1, 2
), s AS (
  SELECT c, count(*) AS n FROM f GROUP BY c
)
SELECT r.cohort_date, r.day_offset, CAST(s.n AS BIGINT) AS cohort_users,
       CAST(r.active_users AS BIGINT) AS active_users,
       CAST(r.active_users AS DOUBLE) / s.n AS retention
FROM r JOIN s ON r.cohort_date = s.c
"""

VIEWER_FUNNEL_SQL = """
WITH d AS (
  SELECT DISTINCT CAST(movieId AS BIGINT) AS movie_id FROM movies WHERE movieId IS NOT NULL
), p AS (
  SELECT movie_id, user_id, bool_or(event_type = 'play') AS s, bool_or(event_type = 'complete') AS f
  FROM playback_events WHERE event_id IS NOT NULL AND user_id IS NOT NULL
  GROUP BY 1, 2
), t AS (
  SELECT movie_id, count(*) AS v, count(*) FILTER (WHERE s) AS sv, count(*) FILTER (WHERE f) AS fv
  FROM p GROUP BY 1
)
SELECT d.movie_id, CAST(coalesce(t.v, 0) AS BIGINT) AS viewers,
       CAST(coalesce(t.sv, 0) AS BIGINT) AS started,
       CAST(coalesce(t.fv, 0) AS BIGINT) AS finished,
       CASE WHEN coalesce(t.v, 0) = 0 THEN 0.0 ELSE CAST(t.fv AS DOUBLE) / t.v END AS finish_share
FROM d LEFT JOIN t USING (movie_id)
"""
