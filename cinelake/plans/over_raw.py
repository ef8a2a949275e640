"""Read-only jobs over the raw tables in a folder: ``job(spark, raw_dir) -> DataFrame``.

Each job reads ``<raw_dir>/<table>.parquet`` lazily and returns a DataFrame plan; Spark
prunes columns and pushes filters into the scans.  Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import approx, audience, catalog_profile, gold, quality, quarantine, reports, silver, watching
from cinelake.session import run_dir
from cinelake.sources.raw import read_raw


def _silver(spark: SparkSession, raw_dir: str):
    movies = read_raw(spark, raw_dir, "movies")
    ratings = read_raw(spark, raw_dir, "ratings")
    events = read_raw(spark, raw_dir, "playback_events")
    return (
        silver.dim_movie(movies),
        silver.fact_playback_event(events),
        silver.fact_rating(ratings),
    )


def _engagement(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold.movie_engagement(*_silver(spark, raw_dir))


def _dau(spark: SparkSession, raw_dir: str) -> DataFrame:
    return gold.daily_active_users(silver.fact_playback_event(read_raw(spark, raw_dir, "playback_events")))


# --- silver -----------------------------------------------------------------


def dim_movie(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The conformed catalog."""
    return silver.dim_movie(read_raw(spark, raw_dir, "movies"))


def dim_user(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every user seen in raw ratings or raw events, once."""
    return silver.dim_user(read_raw(spark, raw_dir, "ratings"), read_raw(spark, raw_dir, "playback_events"))


def fact_rating(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Conformed ratings."""
    return silver.fact_rating(read_raw(spark, raw_dir, "ratings"))


def fact_playback_event(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Conformed playback events."""
    return silver.fact_playback_event(read_raw(spark, raw_dir, "playback_events"))


# --- gold -------------------------------------------------------------------


def movie_engagement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per catalog title: events, distinct viewers, completion share, mean rating, rating count."""
    return _engagement(spark, raw_dir)


def daily_active_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per event day: exact distinct users and events."""
    return _dau(spark, raw_dir)


def top_titles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 100 titles with the most distinct viewers."""
    return gold.top_titles(_engagement(spark, raw_dir))


# --- analyst and dashboard queries --------------------------------------------


def most_watched(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten most-watched titles with completion rate and mean rating."""
    return reports.most_watched(_engagement(spark, raw_dir))


def dau_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily active users in date order."""
    return reports.dau_trend(_dau(spark, raw_dir))


def dashboard_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Headline counts of the raw tables."""
    return reports.dashboard_kpis(
        read_raw(spark, raw_dir, "movies"),
        read_raw(spark, raw_dir, "ratings"),
        read_raw(spark, raw_dir, "playback_events"),
    )


def top_titles_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Chart series of the ten most-watched titles."""
    return reports.top_titles_series(_engagement(spark, raw_dir))


def dau_series(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Chart series of daily active users."""
    return reports.dau_series(_dau(spark, raw_dir))


def engagement_scatter(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Completion rate against mean rating, rounded for plotting."""
    return reports.engagement_scatter(_engagement(spark, raw_dir))


def late_arrival_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Events per batch date and event day."""
    return reports.late_arrival_profile(read_raw(spark, raw_dir, "playback_events"))


def genre_engagement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per catalog genre: titles, events, distinct viewers, completion share and ratings."""
    return reports.genre_engagement(*_silver(spark, raw_dir))


def viewer_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per catalog title: distinct viewers, how many started and finished it."""
    dim, events, _ = _silver(spark, raw_dir)
    return reports.viewer_funnel(dim, events)


def user_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Users by first active day, and how many of each cohort return on later days."""
    return reports.user_retention(read_raw(spark, raw_dir, "playback_events"))


def rating_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean rating per title and month, with the change from the previous rated month."""
    return reports.rating_drift(silver.fact_rating(read_raw(spark, raw_dir, "ratings")))


def title_watch_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per catalog title: sessions, viewers and seconds really played."""
    return watching.title_watch_time(read_raw(spark, raw_dir, "movies"), read_raw(spark, raw_dir, "watch_sessions"))


def audience_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per title and minute: how many of its viewers saw that minute."""
    return watching.audience_retention(read_raw(spark, raw_dir, "movies"), read_raw(spark, raw_dir, "watch_sessions"))


def related_titles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each title, the ten titles most often finished by the same people."""
    finished = watching.finished_titles(read_raw(spark, raw_dir, "movies"), read_raw(spark, raw_dir, "playback_events"))
    return watching.related_titles(finished.checkpoint())


def continue_watching(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For every user, the titles they began but have not finished, and where to resume."""
    return audience.continue_watching(read_raw(spark, raw_dir, "movies"), read_raw(spark, raw_dir, "playback_events"))


def trending_titles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each day, the ten titles whose audience grew most over their past week."""
    return audience.trending_titles(read_raw(spark, raw_dir, "movies"), read_raw(spark, raw_dir, "playback_events"))


def top_rated_by_genre(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each genre, the 20 best-rated titles."""
    return audience.top_rated_by_genre(read_raw(spark, raw_dir, "movies"), read_raw(spark, raw_dir, "ratings"))


def peak_concurrent_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For every hour, how many sessions played at the same moment at most."""
    return audience.peak_concurrent_sessions(read_raw(spark, raw_dir, "watch_sessions"))


# --- quality ----------------------------------------------------------------


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw events without a user."""
    return quality.check_not_null(read_raw(spark, raw_dir, "playback_events"), "user_id")


def check_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Event ids held by more than one raw event row."""
    return quality.check_unique(read_raw(spark, raw_dir, "playback_events"), "event_id")


def check_accepted_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Event types other than the four player types."""
    return quality.check_accepted_values(
        read_raw(spark, raw_dir, "playback_events"), "event_type", ("play", "pause", "seek", "complete")
    )


def check_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rated rows naming a title that is not in the catalog."""
    ratings = read_raw(spark, raw_dir, "ratings")
    return quality.check_relationships(
        ratings.where(F.col("rating").isNotNull()), "movieId", read_raw(spark, raw_dir, "movies"), "movieId"
    )


def check_between(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ratings outside 0.5 to 5.0 stars."""
    return quality.check_between(read_raw(spark, raw_dir, "ratings"), "rating", 0.5, 5.0)


def check_row_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether the catalog holds between 1 and 100,000 lines."""
    return quality.check_row_count(read_raw(spark, raw_dir, "movies"), 1, 100000)


def check_mostly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether at least 99.9% of ratings lie in 0.5 to 5.0 stars."""
    check = quality.Check("between", "rating", min_value=0.5, max_value=5.0)
    return quality.check_mostly(read_raw(spark, raw_dir, "ratings"), check, mostly=0.999)


def validate_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw event table's declared suite, in one pass."""
    return quality.validate_suite(read_raw(spark, raw_dir, "playback_events"), quality.event_table_suite())


def validate_gold_engagement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The four expectations on title engagement."""
    return quality.gate_engagement(_engagement(spark, raw_dir))


def quarantine_playback_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store clean and quarantined raw events apart; the quarantined ones, with the reason."""
    events = read_raw(spark, raw_dir, "playback_events")
    _, quarantined = quarantine.store_split(events, run_dir(spark, "split-events"))
    return spark.read.parquet(quarantined)


# --- estimates --------------------------------------------------------------


def approx_movie_engagement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Title engagement with sketched distinct viewers."""
    return approx.approx_movie_engagement(*_silver(spark, raw_dir))


def approx_daily_active_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily active users by sketch."""
    return approx.approx_daily_active_users(silver.fact_playback_event(read_raw(spark, raw_dir, "playback_events")))


def approx_top_titles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """About the 100 most-watched titles by sketched viewers."""
    dim, events, _ = _silver(spark, raw_dir)
    return approx.approx_top_titles(dim, events)


SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 20240101


def sample_fraction_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Headline event counts estimated from a seeded 5% Bernoulli sample.

    A row's draw hashes the seed with its file name and row index, so the sample does
    not depend on how the scan is split into tasks.
    """
    events = read_raw(spark, raw_dir, "playback_events")
    row_key = F.struct(F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    sample = approx.bernoulli_sample(events, SAMPLE_FRACTION, SAMPLE_SEED, row_key)
    return approx.sample_fraction_kpis(sample, SAMPLE_FRACTION)


# --- catalog profiles ---------------------------------------------------------


def tag_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per title and normalized tag: uses, distinct taggers and the most used spelling."""
    return catalog_profile.tag_profile(read_raw(spark, raw_dir, "tags"))


def link_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How much of the catalog carries external ids, and links naming no catalog title."""
    return catalog_profile.link_coverage(read_raw(spark, raw_dir, "movies"), read_raw(spark, raw_dir, "links"))
