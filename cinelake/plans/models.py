"""Rating prediction and title recommendations with Spark's distributed ALS.

User and title ids may exceed 32 bits, while ALS needs int ids: each distinct id is
numbered once (a distributed sort, then each partition counts on from the ones before it) and mapped back afterwards.

Recommendations exclude titles a user has already seen (rated or played).  Each user
first gets a short candidate list from ALS; when at least ten unseen titles remain in it
they are exactly the user's best ten unseen (every title outside the list scores no
higher).  Users who have seen most of their candidates are scored again with a list
long enough to hold ten unseen titles, so the result is exact without a fixed cap.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.operators import silver
from cinelake.sources.raw import read_raw

VALID_RATING = (0.5, 5.0)
HOLDOUT_SHARE = 0.2
SEED = 7


def id_index(ids: DataFrame, column: str, index: str) -> DataFrame:
    """Number the distinct non-NULL values of a column 0..n-1 in ascending order."""
    ordered = ids.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)
    place = F.monotonically_increasing_id()  # the partition, then the row's place in it
    placed = ordered.select(column, F.shiftright(place, 33).cast("int").alias("_part"), place.bitwiseAND(F.lit(2**33 - 1)).alias("_row")).checkpoint()
    before, parts = 0, []
    for part, n in sorted(tuple(r) for r in placed.groupBy("_part").count().collect()):
        parts.append((part, before))
        before += n
    firsts = placed.sparkSession.createDataFrame(parts, "_part int, _before bigint")
    return placed.join(F.broadcast(firsts), "_part").select(column, (F.col("_before") + F.col("_row")).cast("int").alias(index))


def latest_valid_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (user, title): the latest, among ratings in 0.5..5.0 stars."""
    lo, hi = VALID_RATING
    valid = ratings.where(F.col("rating").between(lo, hi) & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    return valid.groupBy("user_id", "movie_id").agg(F.max_by("rating", "rated_at").alias("rating"))


def _holdout(df: DataFrame) -> DataFrame:
    """A stable 0..1 draw per (user, title), so the split does not depend on partitioning."""
    span = 1 << 53
    return df.withColumn(
        "_u", F.pmod(F.xxhash64(F.lit(SEED), "user_id", "movie_id"), F.lit(span)).cast("double") / F.lit(float(span))
    )


def _indexed(df: DataFrame, users: DataFrame, titles: DataFrame) -> DataFrame:
    return df.join(users, "user_id").join(titles, "movie_id")


def fit_ratings(train: DataFrame, rank: int = 8, reg: float = 1.0, iterations: int = 10) -> ALSModel:
    """Explicit ALS on int user ``u`` and title ``i`` ids."""
    als = ALS(
        rank=rank,
        regParam=reg,
        maxIter=iterations,
        userCol="u",
        itemCol="i",
        ratingCol="rating",
        coldStartStrategy="drop",
        nonnegative=False,
        seed=SEED,
    )
    return als.fit(train)


def rating_baseline(train: DataFrame, title_shrink: float = 25.0, user_shrink: float = 25.0):
    """Global mean plus shrunken title and user offsets, each a grouped aggregate.

    Returns (mean, title offsets (i, b_i), user offsets (u, b_u)).
    """
    mean = train.agg(F.avg("rating")).first()[0]
    b_i = train.groupBy("i").agg(
        (F.sum(F.col("rating") - F.lit(mean)) / (F.count(F.lit(1)) + F.lit(title_shrink))).alias("b_i")
    )
    b_u = (
        train.join(b_i, "i")
        .groupBy("u")
        .agg(
            (F.sum(F.col("rating") - F.lit(mean) - F.col("b_i")) / (F.count(F.lit(1)) + F.lit(user_shrink))).alias(
                "b_u"
            )
        )
    )
    return mean, b_i, b_u


def _with_baseline(df: DataFrame, mean: float, b_i: DataFrame, b_u: DataFrame) -> DataFrame:
    return (
        df.join(b_i, "i", "left")
        .join(b_u, "u", "left")
        .withColumn("baseline", F.lit(mean) + F.coalesce("b_i", F.lit(0.0)) + F.coalesce("b_u", F.lit(0.0)))
    )


REG_CHOICES = (0.05, 0.2, 1.0)


def choose_reg(residual: DataFrame, rank: int, iterations: int) -> float:
    """The regularisation whose factors best predict training ratings kept back from the fit."""
    kept_back = F.col("_u") >= 0.9
    errors = {}
    for reg in REG_CHOICES:
        model = fit_ratings(residual.where(~kept_back), rank, reg, iterations)
        scored = model.transform(residual.where(kept_back))
        errors[reg] = scored.agg(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).first()[0]
    return min(errors, key=lambda reg: (errors[reg] is None, errors[reg] or 0.0, -reg))


def rating_predictions(
    ratings: DataFrame, rank: int = 8, reg: float | None = None, iterations: int = 10
) -> DataFrame:
    """Train on about 80% of (user, title) ratings and predict the held-out 20%.

    The model is a global mean, shrunken title and user offsets, and ALS factors fitted
    to what the offsets leave unexplained.  Returns user_id, movie_id, rating (the
    held-out truth) and prediction, clipped to 0.5..5.0 stars.  Held-out users or titles
    unseen in training fall back to the offsets they have.  Without ``reg`` the value is
    chosen that predicts a tenth of the training ratings best when fitted to the others.
    """
    clean = _holdout(latest_valid_ratings(ratings))
    users, titles = id_index(clean, "user_id", "u"), id_index(clean, "movie_id", "i")
    indexed = _indexed(clean, users, titles).checkpoint()  # each fit and each score below reads it
    train = indexed.where(F.col("_u") >= HOLDOUT_SHARE)
    test = indexed.where(F.col("_u") < HOLDOUT_SHARE)
    mean, b_i, b_u = rating_baseline(train)
    residual = _with_baseline(train, mean, b_i, b_u).select(
        "u", "i", "_u", (F.col("rating") - F.col("baseline")).alias("rating")
    ).checkpoint()
    if reg is None:
        reg = choose_reg(residual, rank, iterations)
    model = fit_ratings(residual, rank, reg, iterations)
    scored = model.setColdStartStrategy("nan").transform(_with_baseline(test, mean, b_i, b_u))
    factor = F.when(F.isnan("prediction"), F.lit(0.0)).otherwise(F.col("prediction").cast("double"))
    lo, hi = VALID_RATING
    return scored.select(
        "user_id",
        "movie_id",
        "rating",
        F.least(F.greatest(F.col("baseline") + factor, F.lit(lo)), F.lit(hi)).alias("prediction"),
    )


def rmse(predictions: DataFrame, truth: str = "rating", guess: str = "prediction") -> DataFrame:
    """One row: the root mean squared error and the number of predictions."""
    return predictions.agg(
        F.sqrt(F.avg(F.pow(F.col(truth) - F.col(guess), 2))).alias("rmse"), F.count(F.lit(1)).alias("n")
    )


# --- recommendations ----------------------------------------------------------

TOP_N = 10
CANDIDATES = 50


def preference_signals(ratings: DataFrame, events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Implicit preference per (user, catalog title): plays, with completions and good ratings weighing more."""
    plays = events.where(F.col("user_id").isNotNull()).groupBy("user_id", "movie_id").agg(
        (F.count(F.lit(1)) + 2 * F.count_if(F.col("event_type") == "complete")).cast("double").alias("w")
    )
    rated = latest_valid_ratings(ratings).select("user_id", "movie_id", (F.col("rating") - 2.5).alias("w"))
    return (
        plays.unionByName(rated)
        .groupBy("user_id", "movie_id")
        .agg(F.sum("w").alias("strength"))
        .join(catalog.select("movie_id").distinct(), "movie_id", "left_semi")
    )


def _top_unseen(recs: DataFrame, seen: DataFrame, n: int) -> DataFrame:
    """Explode ALS candidate lists, drop seen titles, keep the best ``n`` per user."""
    flat = recs.select("u", F.explode("recommendations").alias("r")).select(
        "u", F.col("r.i").alias("i"), F.col("r.rating").alias("score")
    )
    unseen = flat.join(seen, ["u", "i"], "left_anti")
    best_first = Window.partitionBy("u").orderBy(F.desc("score"), F.asc("i"))
    ranked = unseen.withColumn("rank", F.row_number().over(best_first))
    return ranked.where(F.col("rank") <= n)


def fit_preferences(ratings: DataFrame, events: DataFrame, catalog: DataFrame):
    """Implicit ALS over preference signals: (model, user index, title index, seen pairs)."""
    signals = preference_signals(ratings, events, catalog)
    signals = signals.checkpoint()
    users, titles = id_index(signals, "user_id", "u"), id_index(catalog, "movie_id", "i")
    indexed = _indexed(signals, users, titles).checkpoint()
    model = ALS(
        rank=8,
        regParam=0.1,
        maxIter=10,
        implicitPrefs=True,
        alpha=1.0,
        userCol="u",
        itemCol="i",
        ratingCol="strength",
        nonnegative=True,
        seed=SEED,
    ).fit(indexed)
    return model, users, titles, indexed.select("u", "i").distinct()


def recommend_from_model(
    model: ALSModel, users: DataFrame, titles: DataFrame, seen: DataFrame, n: int = TOP_N
) -> DataFrame:
    """The ``n`` best unseen titles per user: user_id, rank, movie_id, score."""
    first = _top_unseen(model.recommendForAllUsers(n + CANDIDATES), seen, n).checkpoint()  # scoring every pair is the bulk of the work
    full = first.groupBy("u").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= n).select("u")
    needy = users.select("u").join(full, "u", "left_anti")
    seen_most = seen.join(needy, "u", "left_semi").groupBy("u").count().agg(F.max("count")).first()[0]
    result = first.join(full, "u", "left_semi")
    if seen_most is not None:
        deep = _top_unseen(model.recommendForUserSubset(needy, n + int(seen_most)), seen, n)
        result = result.unionByName(deep)
    return (
        result.join(users, "u")
        .join(titles, "i")
        .select(
            "user_id", F.col("rank").cast("int").alias("rank"), "movie_id", F.col("score").cast("double").alias("score")
        )
    )


def recommend(ratings: DataFrame, events: DataFrame, catalog: DataFrame, n: int = TOP_N) -> DataFrame:
    """For each user, the ``n`` best catalog titles they have not seen: user_id, rank, movie_id, score."""
    model, users, titles, seen = fit_preferences(ratings, events, catalog)
    return recommend_from_model(model, users, titles, seen, n)


# --- jobs over a raw folder -------------------------------------------------------


def rating_prediction_model_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Held-out ratings with the model's predicted stars."""
    return rating_predictions(silver.fact_rating(read_raw(spark, raw_dir, "ratings")))


def recommend_titles_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten unseen catalog titles per user from ratings and playback."""
    ratings = silver.fact_rating(read_raw(spark, raw_dir, "ratings"))
    events = silver.fact_playback_event(read_raw(spark, raw_dir, "playback_events"))
    catalog = silver.dim_movie(read_raw(spark, raw_dir, "movies"))
    return recommend(ratings, events, catalog)
