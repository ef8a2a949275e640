"""Shelves and figures about the audience: what to resume, what trends, what is liked, and who watches how much."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.columns import day_of, is_known_event_type, split_genres
from cinelake.operators.silver import dim_user
from cinelake.operators.watching import LONGEST_SECOND, catalog_ids

USUAL_DAYS = 7
MAX_DAYS_LATE = 30
#: Ratings at the overall mean that every title gets besides its own.
PRIOR_RATINGS = 10
NO_GENRE = "(no genres listed)"


def title_genres(movies: DataFrame) -> DataFrame:
    """``(movie_id, genre)``: each genre in lower case that any catalog line of a title names, once."""
    named = movies.where("movieId IS NOT NULL").select(F.col("movieId").alias("movie_id"), F.explode(split_genres(F.lower("genres"))).alias("genre"))
    return named.where((F.col("genre") != "") & (F.col("genre") != NO_GENRE)).distinct()


def continue_watching(movies: DataFrame, events: DataFrame) -> DataFrame:
    """Per user and begun but unfinished title: where to resume and when it was last watched.

    The latest event decides; of equally late ones a completion, then the furthest position. Events
    dated after the batch they came in are ignored, as are unknown types and impossible positions.
    """
    finished = F.col("event_type") == "complete"
    counted = events.where(
        F.col("event_id").isNotNull() & F.col("user_id").isNotNull() & is_known_event_type("event_type")
        & (day_of("event_ts") <= F.col("date")) & (finished | F.col("position_seconds").between(0, LONGEST_SECOND))
    ).join(catalog_ids(movies), "movie_id", "semi")
    latest = F.max(F.struct("event_ts", finished.alias("finished"), "position_seconds")).alias("latest")
    return counted.groupBy("user_id", "movie_id").agg(latest).where("NOT latest.finished").select(
        "user_id", "movie_id", F.col("latest.position_seconds").alias("resume_second"), F.col("latest.event_ts").alias("last_watched")
    )


def trending_titles(movies: DataFrame, events: DataFrame, n: int = 10) -> DataFrame:
    """For each day the ``n`` titles with the greatest growth of viewers over their past week's mean.

    The first week has no rows. Events from clocks that are ahead, or over 30 days behind, are ignored.
    """
    day = day_of("event_ts")
    counted = events.where(
        F.col("event_id").isNotNull() & F.col("user_id").isNotNull() & (day <= F.col("date")) & (F.datediff("date", day) <= MAX_DAYS_LATE)
    ).join(catalog_ids(movies), "movie_id", "semi")
    daily = counted.groupBy(day.alias("activity_date"), "movie_id").agg(F.count_distinct("user_id").alias("viewers"))
    week = Window.partitionBy("movie_id").orderBy(F.datediff("activity_date", F.lit("1970-01-01").cast("date"))).rangeBetween(-USUAL_DAYS, -1)
    grown = daily.withColumn("before", F.coalesce(F.sum("viewers").over(week), F.lit(0)))
    gain = USUAL_DAYS * F.col("viewers") - F.col("before")  # whole numbers, so that ties are ties
    begun = daily.agg(F.date_add(F.min("activity_date"), USUAL_DAYS).alias("begun"))
    best = Window.partitionBy("activity_date").orderBy(gain.desc(), F.desc("viewers"), "movie_id")
    ranked = grown.join(begun, F.col("activity_date") >= F.col("begun")).where(gain > 0).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= n).select(
        "activity_date", "rank", "movie_id", "viewers", (F.col("before") / USUAL_DAYS).alias("usual_viewers"), (gain / USUAL_DAYS).alias("growth")
    )


def top_rated_by_genre(movies: DataFrame, ratings: DataFrame, n: int = 20) -> DataFrame:
    """Per genre the ``n`` titles with the best mean rating, each drawn to the overall mean as by ten more ratings.

    A user's latest valid rating of a title counts.
    """
    valid = ratings.where(F.col("rating").between(0.5, 5.0)).withColumnRenamed("movieId", "movie_id").join(catalog_ids(movies), "movie_id", "semi")
    latest = valid.groupBy("userId", "movie_id").agg(F.max(F.struct("timestamp", "rating")).alias("latest"))
    titles = latest.groupBy("movie_id").agg(F.sum("latest.rating").alias("stars"), F.count("*").alias("rating_count"))
    overall = titles.agg((F.sum("stars") / F.sum("rating_count")).alias("overall"))
    score = F.round((F.col("stars") + PRIOR_RATINGS * F.col("overall")) / (F.col("rating_count") + PRIOR_RATINGS), 6)
    scored = titles.join(overall, F.lit(True)).select("movie_id", score.alias("score"), (F.col("stars") / F.col("rating_count")).alias("avg_rating"), "rating_count")
    best = Window.partitionBy("genre").orderBy(F.desc("score"), F.desc("rating_count"), "movie_id")
    ranked = scored.join(title_genres(movies), "movie_id").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    return ranked.select("genre", "rank", "movie_id", "score", "avg_rating", "rating_count")


def _second_of(ts: str) -> Column:
    """Seconds from 1970 to a timestamp without zone, whatever zone the session shows."""
    days = F.datediff(F.col(ts).cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))


def _at_second(seconds: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'1970-01-01' + make_dt_interval(0, 0, 0, {seconds})")


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Per clock hour: sessions playing, the most at the same second, the first such second, and seconds played.

    A session plays from its earliest start for as long as its fullest report lasts. Starts and ends
    are added up by second first, so an hour has at most 3,600 of them however many sessions it sees.
    """
    rows = sessions.select("session_id", _second_of("started_at").alias("start"), "segments")
    length = F.aggregate(
        F.filter("segments", lambda s: (s.from_second >= 0) & (s.from_second < s.to_second) & (s.to_second <= LONGEST_SECOND)),
        F.lit(0).cast("bigint"), lambda total, s: total + s.to_second - s.from_second,
    )
    played = rows.groupBy("session_id").agg(F.min("start").alias("start"), F.max(length).alias("length")).where("length > 0")
    hours = played.select("start", (F.col("start") + F.col("length")).alias("stop")).withColumn(
        "hour", F.explode(F.sequence(F.floor(F.col("start") / 3600), F.floor((F.col("stop") - 1) / 3600)))
    )
    inside = hours.select(
        "hour", F.greatest("start", F.col("hour") * 3600).alias("start"), F.least("stop", (F.col("hour") + 1) * 3600).alias("stop")
    )
    change = lambda at, by: F.struct(F.col(at).alias("second"), F.lit(by).alias("change"))
    changes = inside.select("hour", (F.col("stop") - F.col("start")).alias("length"), F.inline(F.array(change("start", 1), change("stop", -1))))
    begins = F.col("change") > 0
    by_second = changes.groupBy("hour", "second").agg(
        F.sum("change").alias("change"), F.count_if(begins).alias("begun"), F.sum(F.when(begins, F.col("length")).otherwise(0)).alias("length")
    )
    so_far = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    at_once = by_second.withColumn("playing", F.sum("change").over(so_far))
    peak = at_once.groupBy("hour").agg(
        F.sum("begun").alias("sessions"), F.max(F.struct("playing", (-F.col("second")).alias("back"))).alias("peak"), F.sum("length").alias("played_seconds")
    )
    return peak.withColumns({"first": F.col("hour") * 3600, "peak_second": -F.col("peak.back")}).select(
        _at_second("first").alias("hour_start"), "sessions", F.col("peak.playing").alias("peak_sessions"), _at_second("peak_second").alias("peak_at"), "played_seconds"
    )


def user_engagement(movies: DataFrame, ratings: DataFrame, tags: DataFrame, events: DataFrame) -> DataFrame:
    """Per user with a rating or an event: what they watch, finish, rate and tag, their usual genre, and when last seen."""
    facts = events.where("event_id IS NOT NULL AND user_id IS NOT NULL")
    by_title = facts.groupBy("user_id", "movie_id").agg(
        F.count("*").alias("n"), F.bool_or(F.coalesce(F.col("event_type") == "complete", F.lit(False))).alias("finished"), F.max("date").alias("seen")
    )
    watched = by_title.groupBy("user_id").agg(
        F.sum("n").alias("play_events"), F.count("movie_id").alias("titles_watched"),
        F.count_if(F.col("finished") & F.col("movie_id").isNotNull()).alias("titles_finished"), F.max("seen").alias("last_seen"),
    )
    days = facts.groupBy("user_id").agg(F.count_distinct(day_of("event_ts")).alias("active_days"))
    genres = by_title.join(title_genres(movies), "movie_id").groupBy("user_id", "genre").agg(F.count("*").alias("titles"))
    favourite = genres.groupBy("user_id").agg(F.min_by("genre", F.struct(-F.col("titles"), "genre")).alias("favourite_genre"))
    rated = ratings.where("rating IS NOT NULL").groupBy(F.col("userId").alias("user_id")).agg(F.count("*").alias("rating_count"), F.avg("rating").alias("avg_rating"))
    tagged = tags.groupBy(F.col("userId").alias("user_id")).agg(F.count("*").alias("tag_count"))
    users = dim_user(ratings, events).where("user_id IS NOT NULL")
    for measures in (watched, days, rated, tagged, favourite):
        users = users.join(measures, "user_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return users.select(
        "user_id", *map(count, ("play_events", "titles_watched", "titles_finished", "active_days")), "last_seen",
        count("rating_count"), "avg_rating", count("tag_count"), "favourite_genre",
    )


# Reference SQL (DuckDB dialect) over the raw tables, used to test the above.

CONTINUE_WATCHING_SQL = """
SELECT user_id, movie_id, position_seconds AS resume_second, event_ts AS last_watched
FROM (
    SELECT *, event_type = 'complete' AS finished FROM playback_events
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND movie_id IN (SELECT movieId FROM movies)
      AND event_type IN ('play', 'pause', 'seek', 'complete') AND CAST(event_ts AS DATE) <= "date"
      AND (event_type = 'complete' OR position_seconds BETWEEN 0 AND 7200)
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY event_ts DESC, finished DESC, position_seconds DESC) = 1
)
WHERE NOT finished
"""

TRENDING_TITLES_SQL = """
WITH daily AS (
    SELECT CAST(event_ts AS DATE) AS activity_date, movie_id, count(DISTINCT user_id) AS viewers FROM playback_events
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND movie_id IN (SELECT movieId FROM movies)
      AND CAST(event_ts AS DATE) BETWEEN "date" - 30 AND "date"
    GROUP BY ALL
),
grown AS (
    SELECT *, coalesce((
        SELECT sum(p.viewers) FROM daily p
        WHERE p.movie_id = d.movie_id AND p.activity_date BETWEEN d.activity_date - 7 AND d.activity_date - 1
    ), 0) AS before
    FROM daily d
    WHERE activity_date >= (SELECT min(activity_date) + 7 FROM daily)
)
SELECT activity_date,
       CAST(row_number() OVER (PARTITION BY activity_date ORDER BY 7 * viewers - before DESC, viewers DESC, movie_id) AS INTEGER) AS rank,
       movie_id, viewers, before / 7 AS usual_viewers, viewers - before / 7 AS growth
FROM grown WHERE 7 * viewers > before
QUALIFY rank <= 10
"""

_GENRES = """
genres AS (
    SELECT DISTINCT movieId AS movie_id, unnest(string_split(lower(genres), '|')) AS genre FROM movies WHERE movieId IS NOT NULL
)
"""

TOP_RATED_BY_GENRE_SQL = f"""
WITH {_GENRES},
counted AS (
    SELECT movieId AS movie_id, rating FROM ratings
    WHERE rating BETWEEN 0.5 AND 5.0 AND movieId IN (SELECT movieId FROM movies)
    QUALIFY row_number() OVER (PARTITION BY userId, movieId ORDER BY timestamp DESC, rating DESC) = 1
),
titles AS (
    SELECT movie_id, round((sum(rating) + 10 * (SELECT avg(rating) FROM counted)) / (count(*) + 10), 6) AS score,
           avg(rating) AS avg_rating, count(*) AS rating_count
    FROM counted GROUP BY movie_id
)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY score DESC, rating_count DESC, movie_id) AS INTEGER) AS rank,
       movie_id, score, avg_rating, rating_count
FROM titles JOIN genres USING (movie_id)
WHERE genre NOT IN ('', '(no genres listed)')
QUALIFY rank <= 20
"""

# Lists every second that a session plays.
PEAK_CONCURRENT_SESSIONS_SQL = """
WITH reports AS (
    SELECT session_id, date_trunc('second', started_at) AS started_at, list_sum(list_transform(
        list_filter(segments, lambda s: s.from_second >= 0 AND s.from_second < s.to_second AND s.to_second <= 7200),
        lambda s: s.to_second - s.from_second)) AS length
    FROM watch_sessions
),
played AS (SELECT session_id, min(started_at) AS start, max(length) AS length FROM reports GROUP BY session_id HAVING max(length) > 0),
seconds AS (SELECT session_id, start + to_seconds(unnest(range(CAST(length AS BIGINT)))) AS second FROM played),
at_once AS (SELECT date_trunc('hour', second) AS hour_start, second, count(*) AS playing FROM seconds GROUP BY second)
SELECT hour_start,
       (SELECT count(DISTINCT session_id) FROM seconds WHERE date_trunc('hour', second) = hour_start) AS sessions,
       max(playing) AS peak_sessions, arg_min(second, (-playing, second)) AS peak_at, CAST(sum(playing) AS BIGINT) AS played_seconds
FROM at_once GROUP BY hour_start
"""

USER_ENGAGEMENT_SQL = f"""
WITH {_GENRES},
facts AS (SELECT * FROM playback_events WHERE event_id IS NOT NULL),
watched AS (
    SELECT user_id, count(*) AS play_events, count(DISTINCT movie_id) AS titles_watched,
           count(DISTINCT movie_id) FILTER (WHERE event_type = 'complete') AS titles_finished,
           count(DISTINCT CAST(event_ts AS DATE)) AS active_days, max("date") AS last_seen
    FROM facts GROUP BY user_id
),
liked AS (
    SELECT user_id, genre FROM facts JOIN genres USING (movie_id) WHERE genre NOT IN ('', '(no genres listed)')
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(DISTINCT movie_id) DESC, genre) = 1
)
SELECT u.user_id, coalesce(play_events, 0) AS play_events, coalesce(titles_watched, 0) AS titles_watched,
       coalesce(titles_finished, 0) AS titles_finished, coalesce(active_days, 0) AS active_days, last_seen,
       coalesce(r.n, 0) AS rating_count, r.mean AS avg_rating, coalesce(t.n, 0) AS tag_count, genre AS favourite_genre
FROM (SELECT userId AS user_id FROM ratings UNION SELECT user_id FROM playback_events) u
LEFT JOIN watched USING (user_id)
LEFT JOIN liked USING (user_id)
LEFT JOIN (SELECT userId AS user_id, count(*) AS n, avg(rating) AS mean FROM ratings WHERE rating IS NOT NULL GROUP BY 1) r USING (user_id)
LEFT JOIN (SELECT userId AS user_id, count(*) AS n FROM tags GROUP BY 1) t USING (user_id)
WHERE u.user_id IS NOT NULL
"""
