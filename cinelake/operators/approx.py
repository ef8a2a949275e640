"""Estimated marts for very large event volumes.

Distinct viewers are estimated with HyperLogLog sketches (``hll_sketch_agg``): each task
merges its rows into one sketch per key before the shuffle, so the shuffle carries at
most one bounded sketch per key and task instead of every (key, user) pair, and a key
holding a third of all rows costs no more than any other.  These sketches start as a
short list of hashed values and grow into the full register array only when a key has
many distinct users in a task, so the many keys with few users per task ship a few
bytes each (Spark's ``approx_count_distinct`` ships its full register array for every
key and task, which made it slower than the exact count at high key cardinality).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.gold import (
    daily_active_users,
    engagement_from_stats,
    title_play_stats,
    title_rating_stats,
)

# Log2 of the sketch's register count.  2^14 registers give a relative standard error
# of about 0.8%, so the allowed 5% error is six standard errors; small counts are kept
# as lists of hashed values and are near exact.
SKETCH_LG_K = 14


def estimated_viewers(column: str) -> Column:
    """HyperLogLog estimate of the distinct non-NULL values of a column (0 when none)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_LG_K))


def approx_movie_engagement(dim: DataFrame, events: DataFrame, ratings: DataFrame) -> DataFrame:
    """Title engagement with an estimated distinct viewer count; every other column exact."""
    return engagement_from_stats(dim, title_play_stats(events, viewers=estimated_viewers), title_rating_stats(ratings))


def approx_daily_active_users(events: DataFrame) -> DataFrame:
    """Daily active users estimated by sketch, with exact event counts."""
    return daily_active_users(events, viewers=estimated_viewers)


def approx_top_titles(dim: DataFrame, events: DataFrame, n: int = 100) -> DataFrame:
    """About the ``n`` most-watched catalog titles by estimated distinct viewers.

    Sketches are merged per title, joined to the catalog, and the top ``n`` taken by
    estimate (ties by movie id) without a full sort.
    """
    est = events.groupBy("movie_id").agg(
        estimated_viewers("user_id").alias("est_viewers"), F.count(F.lit(1)).alias("_events")
    )
    return (
        dim.select("movie_id", "title")
        .join(est.where(F.col("_events") > 0), "movie_id", "inner")
        .orderBy(F.desc("est_viewers"), F.asc("movie_id"), F.asc("title"))
        .limit(n)
        .select("movie_id", "title", "est_viewers")
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, row_key: Column | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    With a ``row_key`` that identifies a row in its source (such as file name and row
    index), the draw is a hash of seed and key, so the same input and seed give the same
    sample whatever the partitioning or cluster size.  Without one, Spark's seeded
    per-partition sampler is used.
    """
    if row_key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    span = 1 << 53
    u = F.pmod(F.xxhash64(F.lit(seed), row_key), F.lit(span)).cast("double") / F.lit(float(span))
    return df.where(u < F.lit(fraction))


def sample_fraction_kpis(sample: DataFrame, fraction: float) -> DataFrame:
    """Scale counts of a Bernoulli sample of events back up by ``1 / fraction``.

    One row: est_events, est_completes and est_top_share (the share of sampled rows held
    by the sample's most frequent title).  Per-title counts are aggregated first, so the
    final aggregate sees one row per title.
    """
    per_title = sample.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_type") == F.lit("complete")).alias("c"),
    )
    scale = 1.0 / fraction
    return per_title.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("_n"),
        F.coalesce(F.sum("c"), F.lit(0)).alias("_c"),
        F.max("n").alias("_top"),
    ).select(
        F.round(F.col("_n") * F.lit(scale)).cast("bigint").alias("est_events"),
        F.round(F.col("_c") * F.lit(scale)).cast("bigint").alias("est_completes"),
        F.coalesce(F.try_divide(F.col("_top").cast("double"), F.col("_n")), F.lit(0.0)).alias("est_top_share"),
    )
