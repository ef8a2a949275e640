"""The layered flow: raw files → bronze tables → silver models → gold marts → checks → dashboard.

Every step fully replaces its tables, so a run stopped at any point is recovered by
running it again, with nothing appended twice.  Gold models read the *stored* silver
tables, so each layer is computed once and later steps scan Parquet, not plans.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.columns import round_half_even, strip_quotes_prefix
from cinelake.operators import audience, gold, quality, reports, silver
from cinelake.session import run_dir
from cinelake.sources import catalog
from cinelake.sources.raw import RAW_TABLES, read_export, read_raw
from cinelake.sources.rewrite import finish_rewrites, finish_switch

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
LAYERS = (BRONZE, SILVER, GOLD)
SILVER_MODELS = ("dim_movie", "dim_user", "fact_rating", "fact_playback_event")
GOLD_MODELS = ("movie_engagement", "daily_active_users", "top_titles")


def create_namespaces(spark: SparkSession, root: str) -> None:
    """Make bronze, silver and gold name the tables stored under ``root``, creating what is missing.

    Changes to stored tables that were stopped part-way are completed first.
    """
    for ns in LAYERS:
        catalog.open_namespace(spark, ns, root)
        finish_rewrites(spark, ns)
    finish_switch(spark, root)


def ingest_bronze(spark: SparkSession, raw_dir: str, root: str) -> DataFrame:
    """Load the five raw tables, as Parquet or as delivered exports, unchanged into bronze.

    Earlier loads under ``root`` are replaced. Events keep their batch ``date`` column and are laid out by the day of ``event_ts``.
    Returns (table_name, row_count) per bronze table.
    """
    create_namespaces(spark, root)
    for name in RAW_TABLES:
        store_bronze(read_export(spark, raw_dir, name), name)
    return catalog.table_counts(spark, {name: f"{BRONZE}.{name}" for name in RAW_TABLES})


def store_bronze(df: DataFrame, name: str) -> None:
    """Replace one bronze table of the open lake; events are laid out by the day of ``event_ts``."""
    catalog.replace_table(df, f"{BRONZE}.{name}", "event_ts" if name == "playback_events" else None, keep_files=True)


def _bronze(spark: SparkSession, name: str) -> DataFrame:
    return catalog.read_table(spark, f"{BRONZE}.{name}")


def _stored(spark: SparkSession, layer: str, name: str) -> DataFrame:
    table = f"{layer}.{name}"
    if not spark.catalog.tableExists(table):
        raise RuntimeError(f"{table} is missing; build the layer below first")
    return spark.table(table)


def silver_models(movies: DataFrame, ratings: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """The four silver models by name, not stored yet."""
    return {
        "dim_movie": silver.dim_movie(movies),
        "dim_user": silver.dim_user(ratings, events),
        "fact_rating": silver.fact_rating(ratings),
        "fact_playback_event": silver.fact_playback_event(events),
    }


def build_silver(spark: SparkSession, movies: DataFrame, ratings: DataFrame, events: DataFrame) -> dict[str, str]:
    for name, df in silver_models(movies, ratings, events).items():
        catalog.replace_table(df, f"{SILVER}.{name}", keep_files=True)
    return {name: f"{SILVER}.{name}" for name in SILVER_MODELS}


def build_gold(spark: SparkSession) -> dict[str, str]:
    dim = _stored(spark, SILVER, "dim_movie")
    events = _stored(spark, SILVER, "fact_playback_event")
    ratings = _stored(spark, SILVER, "fact_rating")
    engagement = f"{GOLD}.movie_engagement"
    catalog.replace_table(gold.movie_engagement(dim, events, ratings), engagement, keep_files=True)
    catalog.replace_table(gold.daily_active_users(events), f"{GOLD}.daily_active_users", keep_files=True)
    catalog.replace_table(gold.top_titles(spark.table(engagement)), f"{GOLD}.top_titles", keep_files=True)
    return {name: f"{GOLD}.{name}" for name in GOLD_MODELS}


def model_tables() -> dict[str, str]:
    """The stored table of each of the seven models."""
    return {n: f"{SILVER}.{n}" for n in SILVER_MODELS} | {n: f"{GOLD}.{n}" for n in GOLD_MODELS}


def build_marts(spark: SparkSession, root: str, layer: str | None = None) -> DataFrame:
    """Rebuild silver and gold (or one layer) as stored tables; (table_name, row_count) per model."""
    create_namespaces(spark, root)
    built: dict[str, str] = {}
    if layer in (None, SILVER):
        built.update(build_silver(spark, *(_bronze(spark, n) for n in ("movies", "ratings", "playback_events"))))
    if layer in (None, GOLD):
        built.update(build_gold(spark))
    if layer not in (None, SILVER, GOLD):
        raise ValueError(f"unknown layer {layer}")
    return catalog.table_counts(spark, built)


def stored_models(spark: SparkSession) -> dict[str, DataFrame]:
    """The seven stored models by name."""
    out = {n: _stored(spark, SILVER, n) for n in SILVER_MODELS}
    out.update({n: _stored(spark, GOLD, n) for n in GOLD_MODELS})
    return out


def store_models(spark: SparkSession, raw_dir: str, root: str) -> dict[str, DataFrame]:
    """Compute the seven models from raw tables once, store them under ``root`` and return them."""
    create_namespaces(spark, root)
    build_silver(spark, *(read_raw(spark, raw_dir, n) for n in ("movies", "ratings", "playback_events")))
    build_gold(spark)
    return stored_models(spark)


def check_stored(models: dict[str, DataFrame]) -> DataFrame:
    """All checks on the models as they are stored: the assertions (suite 'models') and the gate (suite 'gate')."""
    gate = quality.gate_engagement(models["movie_engagement"]).select(
        F.lit("gate").alias("suite"), F.lit("movie_engagement").alias("table_name"), F.col("expectation").alias("check_name"),
        "column_name", "failures", "success",
    )
    return quality.validate_tables(models).select(F.lit("models").alias("suite"), "*").unionByName(gate)


def _numbered(df: DataFrame, order, dataset: str, label, value, value2=None) -> DataFrame:
    """Rows of one dashboard dataset numbered from 1 in the given order (bounded inputs only)."""
    return df.select(
        F.lit(dataset).alias("dataset"),
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("seq"),
        label.cast("string").alias("label"),
        value.cast("double").alias("value"),
        (value2 if value2 is not None else F.lit(None)).cast("double").alias("value2"),
    )


def dashboard_frame(
    models: dict[str, DataFrame], kpis: DataFrame, assertions: DataFrame, expectations: DataFrame
) -> DataFrame:
    """The dashboard's datasets as (dataset, seq, label, value, value2) rows.

    kpis: the four headline counts, then assertions passed and expectations passed;
    top_titles, dau and engagement: the chart series.  Each series is a top-k or a
    per-day series, so numbering its rows works on bounded data.
    """
    counts = kpis.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("seq"), F.lit(k).alias("label"), F.col(k).cast("double").alias("value"))
                    for i, k in enumerate(("movies", "ratings", "events", "partitions"), start=1)
                ]
            )
        )
    )
    passed = assertions.agg(F.count_if("success").alias("value")).select(
        F.lit(5).alias("seq"), F.lit("tests").alias("label"), F.col("value").cast("double")
    )
    ge = expectations.agg(F.count_if("success").alias("value")).select(
        F.lit(6).alias("seq"), F.lit("ge").alias("label"), F.col("value").cast("double")
    )
    kpi_rows = counts.unionByName(passed).unionByName(ge).select(
        F.lit("kpis").alias("dataset"),
        F.col("seq").cast("int"),
        "label",
        "value",
        F.lit(None).cast("double").alias("value2"),
    )
    engagement = models["movie_engagement"]
    top_order = [F.desc("unique_viewers"), F.asc("movie_id"), F.asc("title")]
    top = engagement.where(F.col("play_events") > 0).orderBy(*top_order).limit(10)
    top_rows = _numbered(
        top,
        top_order,
        "top_titles",
        strip_quotes_prefix("title", 30),
        F.col("unique_viewers"),
    )
    dau_rows = _numbered(
        models["daily_active_users"],
        [F.asc("activity_date")],
        "dau",
        F.date_format("activity_date", "yyyy-MM-dd"),
        F.col("active_users"),
    )
    scatter = (
        engagement.where((F.col("play_events") > 0) & F.col("avg_rating").isNotNull())
        .orderBy(F.asc("movie_id"), F.asc("title"))
        .limit(300)
    )
    scatter_rows = _numbered(
        scatter,
        [F.asc("movie_id"), F.asc("title")],
        "engagement",
        F.lit(None),
        round_half_even("completion_rate", 4),
        round_half_even("avg_rating", 3),
    )
    return reduce(DataFrame.unionByName, [kpi_rows, top_rows, dau_rows, scatter_rows])


DASHBOARD_SCHEMA = "dataset string, seq int, label string, value double, value2 double"


def export_dashboard(df: DataFrame, path: str) -> None:
    """Write the dashboard datasets as one JSON-lines file (the data is a few hundred rows)."""
    df.coalesce(1).write.mode("overwrite").json(path)


@dataclass
class RefreshOutcome:
    """What a full refresh produced; ``ok`` is False when a check failed."""

    tables: DataFrame
    assertions: DataFrame
    expectations: DataFrame | None
    dashboard_path: str | None
    ok: bool


def refresh_all_layers(spark: SparkSession, raw_dir: str, root: str) -> RefreshOutcome:
    """Ingest, build, assert, gate and export, in that order.

    The gate runs only if all nineteen assertions pass, and the export only if the gate
    passes.  Every step replaces what it writes, so rerunning after a stop gives the same
    tables and counts.
    """
    bronze_counts = ingest_bronze(spark, raw_dir, root)
    model_counts = build_marts(spark, root)
    tables = bronze_counts.unionByName(model_counts)
    models = stored_models(spark)
    assertions = spark.createDataFrame(
        [tuple(r) for r in quality.validate_tables(models).collect()],
        "table_name string, check_name string, column_name string, failures bigint, success boolean",
    )
    if assertions.where(~F.col("success")).count() > 0:
        return RefreshOutcome(tables, assertions, None, None, False)
    expectations = spark.createDataFrame(
        [tuple(r) for r in quality.gate_engagement(models["movie_engagement"]).collect()],
        "expectation string, column_name string, failures bigint, success boolean",
    )
    if expectations.where(~F.col("success")).count() > 0:
        return RefreshOutcome(tables, assertions, expectations, None, False)
    kpis = reports.dashboard_kpis(_bronze(spark, "movies"), _bronze(spark, "ratings"), _bronze(spark, "playback_events"))
    path = f"{root.rstrip('/')}/dashboard"
    export_dashboard(dashboard_frame(models, kpis, assertions, expectations), path)
    return RefreshOutcome(tables, assertions, expectations, path, True)


# --- jobs over a raw folder, each in a fresh location under the shared folder ---


def ingest_bronze_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the raw tables into bronze; row count per table."""
    return ingest_bronze(spark, raw_dir, run_dir(spark, "lakehouse"))


def build_marts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ingest, then rebuild silver and gold; row count per model."""
    root = run_dir(spark, "lakehouse")
    ingest_bronze(spark, raw_dir, root)
    return build_marts(spark, root)


def build_layer_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ingest, rebuild silver alone, then gold alone; row count per model of either run."""
    root = run_dir(spark, "lakehouse")
    ingest_bronze(spark, raw_dir, root)
    silver_counts = build_marts(spark, root, SILVER)
    gold_counts = build_marts(spark, root, GOLD)
    return silver_counts.unionByName(gold_counts)


def list_tables_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ingest and build, then list the tables of each layer."""
    root = run_dir(spark, "lakehouse")
    ingest_bronze(spark, raw_dir, root)
    build_marts(spark, root)
    rows = [tuple(r) for r in catalog.list_tables(spark, LAYERS).collect()]
    return spark.createDataFrame(rows, "namespace string, table_name string")


def validate_marts_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store the seven models, then check the stored tables; one verdict row for each of 19 assertions."""
    return quality.validate_tables(store_models(spark, raw_dir, run_dir(spark, "lakehouse")))


def user_engagement_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the gold table of users and read it back."""
    create_namespaces(spark, run_dir(spark, "lakehouse"))
    tables = (read_raw(spark, raw_dir, n) for n in ("movies", "ratings", "tags", "playback_events"))
    catalog.replace_table(audience.user_engagement(*tables), f"{GOLD}.user_engagement", keep_files=True)
    return spark.table(f"{GOLD}.user_engagement")


def export_dashboard_data_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and store the models, write the dashboard datasets as one file and read them back."""
    models = store_models(spark, raw_dir, run_dir(spark, "lakehouse"))
    kpis = reports.dashboard_kpis(*(read_raw(spark, raw_dir, n) for n in ("movies", "ratings", "playback_events")))
    assertions = quality.validate_tables(models)
    expectations = quality.gate_engagement(models["movie_engagement"])
    path = f"{run_dir(spark, 'dashboard')}/data"
    export_dashboard(dashboard_frame(models, kpis, assertions, expectations), path)
    return spark.read.schema(DASHBOARD_SCHEMA).json(path)


def refresh_all_layers_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole flow; returns the row count of every stored table."""
    return refresh_all_layers(spark, raw_dir, run_dir(spark, "lakehouse")).tables


# --- reference SQL (DuckDB dialect) over the raw tables, used to test the jobs above ---


INGEST_BRONZE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in RAW_TABLES
)


LIST_TABLES_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS namespace, '{t}' AS table_name" for t in RAW_TABLES]
    + [f"SELECT 'silver', '{t}'" for t in SILVER_MODELS]
    + [f"SELECT 'gold', '{t}'" for t in GOLD_MODELS]
)
