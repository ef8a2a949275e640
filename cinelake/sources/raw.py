"""Raw inputs: the catalog export, user feedback exports and daily playback batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinelake.session import path_exists

RAW_TABLES = ("movies", "ratings", "tags", "links", "playback_events")

# Declared schema of one playback event as delivered; ``date`` is the batch day.
EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "movie_id",
    "event_type",
    "event_ts",
    "device",
    "position_seconds",
)
EVENT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.TimestampNTZType()),
        T.StructField("device", T.StringType()),
        T.StructField("position_seconds", T.LongType()),
    ]
)
EVENT_SCHEMA = T.StructType(EVENT_FILE_SCHEMA.fields + [T.StructField("date", T.DateType())])

RATING_SCHEMA = T.StructType(
    [
        T.StructField("userId", T.LongType()),
        T.StructField("movieId", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

CSV_SCHEMAS = {
    "movies": "movieId bigint, title string, genres string",
    "ratings": RATING_SCHEMA,
    "tags": "userId bigint, movieId bigint, tag string, timestamp bigint",
    "links": "movieId bigint, imdbId string, tmdbId bigint",
}


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw table stored as ``<raw_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")


def read_raw_tables(spark: SparkSession, raw_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """The raw tables by name; reading is lazy, so unused ones cost nothing."""
    return {name: read_raw(spark, raw_dir, name) for name in names}


def read_export(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw table in the form it was delivered in.

    ``<name>.parquet`` if there is one; else events come from the batch folders
    ``playback_events/date=YYYY-MM-DD`` and other tables from ``<name>.csv``.
    """
    if path_exists(spark, f"{raw_dir.rstrip('/')}/{name}.parquet"):
        return read_raw(spark, raw_dir, name)
    if name == "playback_events":
        return read_event_batches(spark, f"{raw_dir.rstrip('/')}/{name}")
    return read_csv(spark, f"{raw_dir.rstrip('/')}/{name}.csv", CSV_SCHEMAS[name])


# A field that is empty and not quoted reads as this, then as NULL; no text consists of this one character.
_NOTHING = "\x00"


def _free_text(schema: T.StructType | str | None) -> bool:
    """Whether a table may hold line breaks inside quotes: not if all its text is ids."""
    fields = T.StructType.fromDDL(schema).fields if isinstance(schema, str) else schema.fields if schema else None
    return fields is None or any(isinstance(f.dataType, T.StringType) and not f.name.endswith("Id") for f in fields)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a UTF-8 CSV export with a header row.

    Types are inferred unless a schema is given. Quoted fields keep commas, line breaks and doubled
    quotes; spaces around text are kept. A field with nothing in it reads as NULL, two double quotes
    as empty text. One task reads a whole file if its fields may hold line breaks; exports without
    free text are split.
    """
    reader = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", _free_text(schema))
        .option("lineSep", "\n")
        .option("nullValue", _NOTHING)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV export with a header row, quoting fields that need it and doubling inner quotes."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_event_batches(events: DataFrame, path: str) -> None:
    """Write events as one ``date=YYYY-MM-DD`` folder per batch day.

    Only the batch days present in ``events`` are replaced; other days stay as they are.
    Timestamps are stored with microsecond precision.  Rows are rebalanced by day so each
    day gets few, evenly sized files even when one day holds most rows.
    """
    (
        events.hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .partitionBy("date")
        .parquet(path)
    )


def read_event_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all batch folders at once; the folder name supplies the ``date`` column as a DATE."""
    return spark.read.schema(EVENT_SCHEMA).parquet(path)
