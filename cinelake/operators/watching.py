"""What people watch and finish: time played, where audiences stop, and titles watched by the same people.

Player reports list the stretches of a title that a session played. Reports repeat, overlap and
arrive in between, so every measure here counts a second or a minute once, however often it is told.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST_SECOND = 7200
MINUTES = LONGEST_SECOND // 60
PAIRS_PER_BLOCK = 1_000_000


def catalog_ids(movies: DataFrame) -> DataFrame:
    """``movie_id`` of every catalog title, once."""
    return movies.select(F.col("movieId").alias("movie_id")).where("movie_id IS NOT NULL").distinct()


def played_stretches(sessions: DataFrame) -> DataFrame:
    """One row per valid stretch ``[from_second, to_second)`` of ``segments``, with the report's other columns."""
    others = [c for c in sessions.columns if c != "segments"]
    return sessions.select(*others, F.inline("segments")).where(
        (F.col("from_second") >= 0) & (F.col("from_second") < F.col("to_second")) & (F.col("to_second") <= LONGEST_SECOND)
    )


def title_watch_time(movies: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per catalog title: sessions, distinct viewers and seconds played; all 0 if nobody watched.

    A second counts once per session. Stretches are first reduced to the longest one from each
    second on, so a session has at most 7,200 of them however many reports it sent.
    """
    stretches = played_stretches(sessions.select("session_id", "movie_id", "user_id", "segments"))
    longest = stretches.groupBy("movie_id", "session_id", "from_second").agg(F.max("to_second").alias("to_second"))
    earlier = Window.partitionBy("movie_id", "session_id").orderBy("from_second").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("from_second", F.max("to_second").over(earlier))
    seconds = longest.withColumn("new_seconds", F.greatest(F.col("to_second") - covered, F.lit(0)))
    played = seconds.groupBy("movie_id", "session_id").agg(F.sum("new_seconds").alias("seconds")).groupBy("movie_id").agg(
        F.count("*").alias("sessions"), F.sum("seconds").alias("watched_seconds")
    )
    viewers = stretches.groupBy("movie_id").agg(F.count_distinct("user_id").alias("viewers"))
    measures = ("sessions", "viewers", "watched_seconds")
    return catalog_ids(movies).join(played, "movie_id", "left").join(viewers, "movie_id", "left").select(
        "movie_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in measures]
    )


def _minutes_seen(first_minute: int) -> F.Column:
    """Bits of the 60 minutes from ``first_minute`` on that a stretch touches."""
    start = F.greatest(F.floor(F.col("from_second") / 60), F.lit(first_minute)) - first_minute
    stop = F.least(F.floor((F.col("to_second") - 1) / 60) + 1, F.lit(first_minute + 60)) - first_minute
    up_to = lambda n: F.call_function("shiftleft", F.lit(1).cast("bigint"), n.cast("int")) - 1
    return F.when(start < stop, up_to(stop) - up_to(start)).otherwise(0)


def audience_retention(movies: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per catalog title and minute that anyone saw: how many viewers did, and their share of all its viewers.

    A viewer's minutes are two bitmaps, merged where the reports are read, so each viewer of a title
    is shuffled as one short row and a minute seen again adds nothing.
    """
    stretches = played_stretches(sessions.select("movie_id", "user_id", "segments").where("user_id IS NOT NULL"))
    halves = [F.bit_or(_minutes_seen(first)).alias(f"from_{first}") for first in range(0, MINUTES, 60)]
    seen = stretches.groupBy("movie_id", "user_id").agg(*halves).join(catalog_ids(movies), "movie_id", "semi")
    # minute -1 stands for any minute, and counts all viewers of the title
    minutes = seen.withColumn("minute", F.explode(F.sequence(F.lit(-1), F.lit(MINUTES - 1))))
    bits = F.when(F.col("minute") < 60, F.col("from_0")).otherwise(F.col("from_60"))
    saw = (F.col("minute") < 0) | (F.call_function("shiftright", bits, F.pmod("minute", F.lit(60))).bitwiseAND(1) == 1)
    counted = minutes.where(saw).groupBy("movie_id", "minute").agg(F.count("*").alias("viewers"))
    everyone = F.max(F.when(F.col("minute") < 0, F.col("viewers"))).over(Window.partitionBy("movie_id"))
    return counted.withColumn("retention", F.col("viewers") / everyone).where("minute >= 0")


def finished_titles(movies: DataFrame, events: DataFrame) -> DataFrame:
    """``(user_id, movie_id)``, once for each user who finished a catalog title."""
    finished = events.where((F.col("event_type") == "complete") & F.col("user_id").isNotNull())
    return finished.select("user_id", "movie_id").distinct().join(catalog_ids(movies), "movie_id", "semi")


def count_shared_users(finished: DataFrame) -> DataFrame:
    """``(a, b, shared_users)`` for every two titles ``a < b`` that at least one user finished.

    Titles, which may be of any type that sorts, are dealt to parts. Every two parts meet in a block
    of their own, which gets the titles of each user in both. Pairs are built and counted there, so
    short lists are shuffled instead of pairs, whose number grows with the square of a list. There
    are as many blocks as keep the pairs of one in a task's reach.
    """
    n = F.count("*").cast("double")
    pairs = finished.groupBy("user_id").agg((n * (n - 1) / 2).alias("pairs")).agg(F.sum("pairs")).first()[0] or 0
    parts = math.ceil(math.sqrt(2 * pairs / PAIRS_PER_BLOCK))
    part = F.pmod(F.xxhash64("movie_id"), F.lit(max(parts, 1))).cast("int").alias("part")
    lists = finished.groupBy("user_id", part).agg(F.collect_list("movie_id").alias("titles"))
    whole = lists.groupBy("user_id").agg(F.collect_list(F.struct("part", "titles")).alias("lists"))
    two = whole.select("lists", F.explode("lists").alias("one")).select("one", F.explode("lists").alias("two"))
    met = two.where("one.part < two.part OR one.part = two.part AND size(one.titles) > 1").select(
        F.col("one.part").alias("p"), F.col("two.part").alias("q"), F.col("one.titles").alias("ones"), F.col("two.titles").alias("twos")
    )
    met = met.repartition(max(parts * (parts + 1) // 2, 1), "p", "q")
    sides = met.select("p", "q", "twos", F.explode("ones").alias("x")).select("p", "q", "x", F.explode("twos").alias("y"))
    ordered = sides.where("p < q OR x < y").select("p", "q", F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
    return ordered.groupBy("p", "q", "a", "b").agg(F.count("*").alias("shared_users")).drop("p", "q")


def related_titles(finished: DataFrame, n: int = 10, least_shared: int = 2) -> DataFrame:
    """For each title the ``n`` others whose finishers overlap most with its own.

    Similarity is the users who finished both over those who finished either. Pairs shared by fewer
    than ``least_shared`` users relate nothing. Ties go to the pair with more shared users, then to
    the lower id.
    """
    finishers = finished.groupBy("movie_id").agg(F.count("*").alias("n"))
    sized = finished.join(finishers, "movie_id").select("user_id", F.struct("movie_id", "n").alias("movie_id"))
    pairs = count_shared_users(sized).where(F.col("shared_users") >= least_shared)
    pairs = pairs.select(F.col("a.movie_id").alias("a"), F.col("b.movie_id").alias("b"), "shared_users", F.col("a.n").alias("n_a"), F.col("b.n").alias("n_b"))
    pairs = pairs.withColumn("similarity", F.col("shared_users") / (F.col("n_a") + F.col("n_b") - F.col("shared_users")))
    both = F.array(*[F.struct(F.col(x).alias("movie_id"), F.col(y).alias("other_movie_id")) for x, y in ("ab", "ba")])
    sided = pairs.select("shared_users", "similarity", F.inline(both))
    best = Window.partitionBy("movie_id").orderBy(F.desc("similarity"), F.desc("shared_users"), "other_movie_id")
    ranked = sided.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select("movie_id", "rank", "other_movie_id", "shared_users", "similarity")


# Reference SQL (DuckDB dialect) over the raw tables, used to test the measures above.

_VALID_STRETCHES = """
stretches AS (
    SELECT session_id, movie_id, user_id, s.from_second, s.to_second
    FROM (SELECT *, unnest(segments) AS s FROM watch_sessions)
    WHERE s.from_second >= 0 AND s.from_second < s.to_second AND s.to_second <= 7200
),
titles AS (SELECT DISTINCT movieId AS movie_id FROM movies WHERE movieId IS NOT NULL)
"""

# Lists every second of every stretch.
TITLE_WATCH_TIME_SQL = f"""
WITH {_VALID_STRETCHES},
seconds AS (
    SELECT DISTINCT session_id, movie_id, unnest(range(from_second, to_second)) AS second FROM stretches
)
SELECT movie_id,
       (SELECT count(DISTINCT session_id) FROM stretches s WHERE s.movie_id = t.movie_id) AS sessions,
       (SELECT count(DISTINCT user_id) FROM stretches s WHERE s.movie_id = t.movie_id) AS viewers,
       (SELECT count(*) FROM seconds s WHERE s.movie_id = t.movie_id) AS watched_seconds
FROM titles t
"""

AUDIENCE_RETENTION_SQL = f"""
WITH {_VALID_STRETCHES},
seen AS (
    SELECT DISTINCT movie_id, user_id, CAST(unnest(range(from_second, to_second)) // 60 AS INTEGER) AS minute
    FROM stretches SEMI JOIN titles USING (movie_id)
    WHERE user_id IS NOT NULL
),
everyone AS (SELECT movie_id, count(DISTINCT user_id) AS n FROM seen GROUP BY movie_id)
SELECT movie_id, minute, count(*) AS viewers, count(*) / max(n) AS retention
FROM seen JOIN everyone USING (movie_id)
GROUP BY movie_id, minute
"""

RELATED_TITLES_SQL = """
WITH finished AS (
    SELECT DISTINCT user_id, movie_id FROM playback_events
    WHERE event_type = 'complete' AND user_id IS NOT NULL AND movie_id IN (SELECT movieId FROM movies)
),
finishers AS (SELECT movie_id, count(*) AS n FROM finished GROUP BY movie_id),
shared AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_users
    FROM finished a JOIN finished b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING count(*) >= 2
),
rated AS (
    SELECT shared.*, shared_users / (a.n + b.n - shared_users) AS similarity
    FROM shared JOIN finishers a USING (movie_id) JOIN finishers b ON b.movie_id = other_movie_id
)
SELECT movie_id,
       CAST(row_number() OVER (
           PARTITION BY movie_id ORDER BY similarity DESC, shared_users DESC, other_movie_id
       ) AS INTEGER) AS rank,
       other_movie_id, shared_users, similarity
FROM rated
QUALIFY rank <= 10
"""
