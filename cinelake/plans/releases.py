"""Releases of the models: built aside, compared with the published ones, then switched all together or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators import gold, quality
from cinelake.plans import marts
from cinelake.sources import catalog, rewrite

LEAST_PERCENT = 90


def build_candidates(spark: SparkSession, root: str, movies: DataFrame, ratings: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """Store the seven models beside the published ones, which stay as they are."""
    tables, built = marts.model_tables(), {}

    def store(name: str, model: DataFrame) -> None:
        folder = rewrite.candidate_folder(root, tables[name])
        model.write.mode("overwrite").parquet(folder)
        built[name] = spark.read.parquet(folder)

    for name, model in marts.silver_models(movies, ratings, events).items():
        store(name, model)
    store("movie_engagement", gold.movie_engagement(built["dim_movie"], built["fact_playback_event"], built["fact_rating"]))
    store("daily_active_users", gold.daily_active_users(built["fact_playback_event"]))
    store("top_titles", gold.top_titles(built["movie_engagement"]))
    return built


def _failures(engagement: DataFrame) -> int:
    return quality.gate_engagement(engagement).where("NOT success").count()


def publish(
    spark: SparkSession, root: str, movies: DataFrame, ratings: DataFrame, events: DataFrame, least_percent: int = LEAST_PERCENT
) -> DataFrame:
    """Build the models from bronze-like tables and publish them in the lake at ``root`` if they look sound.

    They do if each has at least ``least_percent`` of the rows of its published table and title engagement
    fails no more expectations than the published one; the first release has nothing to be held against.
    Returns ``(table_name, built_rows, live_rows, published)``, with the rows of the published tables
    after the decision. A switch that is stopped is completed when the lake is next opened.
    """
    marts.create_namespaces(spark, root)
    tables = marts.model_tables()
    built = build_candidates(spark, root, movies, ratings, events)
    live = {name: spark.table(table) for name, table in tables.items() if spark.catalog.tableExists(table)}
    built_rows, live_rows = ({name: df.count() for name, df in models.items()} for models in (built, live))
    sound = all(100 * built_rows[name] >= least_percent * n for name, n in live_rows.items())
    if sound and "movie_engagement" in live:
        sound = _failures(built["movie_engagement"]) <= _failures(live["movie_engagement"])
    if sound:
        rewrite.replace_together(spark, root, list(tables.values()))
        live_rows = {r["table_name"]: r["row_count"] for r in catalog.table_counts(spark, tables).collect()}
    rewrite.forget_candidates(spark, root, list(tables.values()))
    report = [(name, built_rows[name], live_rows.get(name, 0), sound) for name in tables]
    return spark.createDataFrame(report, "table_name string, built_rows bigint, live_rows bigint, published boolean")
