"""Models: held-out accuracy on ratings with planted structure; recommendations against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cinelake.plans import models


def _planted_ratings(spark, users=120, titles=60, per_user=30, seed=1):
    """Ratings from planted user and title factors plus noise (made up for the test)."""
    rng = np.random.default_rng(seed)
    u = rng.normal(size=(users, 2))
    v = rng.normal(size=(titles, 2))
    rows = []
    for i in range(users):
        for j in rng.choice(titles, size=per_user, replace=False):
            r = float(np.clip(np.round((3.0 + u[i] @ v[j] + rng.normal(scale=0.3)) * 2) / 2, 0.5, 5.0))
            rows.append((int(i) + 2**40, int(j), r, 1_700_000_000 + int(j)))
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    return df.select("user_id", "movie_id", "rating", F.timestamp_seconds("ts").alias("rated_at"))


def test_ids_are_numbered_in_order(spark):
    ids = spark.range(500).select((F.col("id") * 7919 % 211 + 2**40).alias("k")).union(spark.range(1).select(F.lit(None).cast("bigint")))
    numbered = sorted(tuple(r) for r in models.id_index(ids.repartition(9), "k", "n").collect())
    assert numbered == [(2**40 + i, i) for i in range(211)]


def test_held_out_accuracy_beats_the_mean(spark):
    preds = models.rating_predictions(_planted_ratings(spark))
    model_rmse = models.rmse(preds).first()["rmse"]
    mean = preds.agg(F.avg("rating")).first()[0]
    mean_rmse = models.rmse(preds.withColumn("m", F.lit(mean)), guess="m").first()["rmse"]
    assert preds.count() > 400
    assert model_rmse < 0.8 * mean_rmse
    assert preds.where((F.col("prediction") < 0.5) | (F.col("prediction") > 5.0)).count() == 0


def test_recommendations_exclude_seen_and_match_brute_force(spark):
    ratings = _planted_ratings(spark, users=40, titles=30, per_user=15)
    # One user has rated all but three titles, so the short candidate list cannot serve it.
    heavy = spark.createDataFrame(
        [(7, j, 4.0, 1_700_000_000) for j in range(27)], "user_id long, movie_id long, rating double, ts long"
    ).select("user_id", "movie_id", "rating", F.timestamp_seconds("ts").alias("rated_at"))
    ratings = ratings.unionByName(heavy)
    catalog = spark.createDataFrame([(j, f"T{j}") for j in range(30)], "movie_id long, title string")
    events = spark.createDataFrame([], "event_id string, user_id long, movie_id long, event_type string")
    model, users, titles, seen = models.fit_preferences(ratings, events, catalog)
    got = models.recommend_from_model(model, users, titles, seen, n=5).collect()

    index_of = {r.u: r.user_id for r in users.collect()}
    title_of = {r.i: r.movie_id for r in titles.collect()}
    uf = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    itf = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    seen_pairs = {(r.u, r.i) for r in seen.collect()}
    expected = {}
    for u, vec in uf.items():
        scored = sorted(((-float(vec @ itf[i]), i) for i in itf if (u, i) not in seen_pairs))[:5]
        expected[index_of[u]] = [title_of[i] for _, i in scored]
    actual = {}
    for r in sorted(got, key=lambda r: (r.user_id, r.rank)):
        actual.setdefault(r.user_id, []).append(r.movie_id)
    assert actual == {u: v for u, v in expected.items() if v}
    assert len(actual[7]) == 3
