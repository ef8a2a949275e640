"""Day-partitioned event tables on plain Parquet folders, with an evolvable layout.

A table folder holds one sub-folder per partition spec (``spec-0``, ``spec-1``, ...)
and a small ``_specs`` record of each spec's fields and schema.  The first spec lays
rows out by the calendar day of a timestamp column; later specs may add identity
fields (such as ``device``) for new writes only, so existing files are never touched.

Partition values live in hidden columns derived by the writer (``<col>__day``,
``<col>__value``); the data columns stay in the files unchanged, so NULL and empty
values read back exactly, and readers drop the hidden columns again.  A time-range read
adds day bounds on the hidden column, which Spark turns into partition filters: only
the folders of matching days are listed and scanned.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions.columns import day_of
from cinelake.functions.files import deal_to_files
from cinelake.operators import gold, silver
from cinelake.session import run_dir
from cinelake.sources.raw import read_raw

DAY, IDENTITY = "day", "identity"
SPEC_SCHEMA = "spec_id int, fields string, schema_json string"
TARGET_FILE_BYTES = 128 * 1024 * 1024


def _hidden(source: str, transform: str) -> str:
    return f"{source}__day" if transform == DAY else f"{source}__value"


def _is_hidden(name: str) -> bool:
    return name.endswith("__day") or name.endswith("__value")


class Spec:
    """One partition spec: an id, its fields as (source column, transform), the table schema."""

    def __init__(self, spec_id: int, fields: list[tuple[str, str]], schema: T.StructType):
        self.spec_id = spec_id
        self.fields = [tuple(f) for f in fields]
        self.schema = schema

    @property
    def hidden(self) -> list[str]:
        return [_hidden(src, tr) for src, tr in self.fields]

    def derive(self, df: DataFrame) -> DataFrame:
        """Add the hidden partition columns of this spec."""
        cols = {}
        for src, tr in self.fields:
            cols[_hidden(src, tr)] = day_of(src) if tr == DAY else F.col(src)
        return df.withColumns(cols)

    def read_schema(self) -> T.StructType:
        extra = []
        for src, tr in self.fields:
            kind = T.DateType() if tr == DAY else self.schema[src].dataType
            extra.append(T.StructField(_hidden(src, tr), kind))
        return T.StructType(self.schema.fields + extra)


def _specs_path(root: str) -> str:
    return f"{root.rstrip('/')}/_specs"


def _spec_path(root: str, spec_id: int) -> str:
    return f"{root.rstrip('/')}/spec-{spec_id}"


def load_specs(spark: SparkSession, root: str) -> list[Spec]:
    """The table's partition specs in order (a few metadata rows)."""
    rows = spark.read.schema(SPEC_SCHEMA).json(_specs_path(root)).collect()
    specs = [Spec(r.spec_id, json.loads(r.fields), T.StructType.fromJson(json.loads(r.schema_json))) for r in rows]
    return sorted(specs, key=lambda s: s.spec_id)


def _record_spec(spark: SparkSession, root: str, spec: Spec) -> None:
    row = (spec.spec_id, json.dumps(spec.fields), json.dumps(spec.schema.jsonValue()))
    spark.createDataFrame([row], SPEC_SCHEMA).coalesce(1).write.mode("append").json(_specs_path(root))


def _write(df: DataFrame, root: str, spec: Spec, mode: str) -> None:
    laid_out = spec.derive(df.select(*spec.schema.fieldNames()))
    (
        laid_out.hint("rebalance", *spec.hidden)
        .write.mode(mode)
        .option("parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .partitionBy(*spec.hidden)
        .parquet(_spec_path(root, spec.spec_id))
    )


def create_partitioned(spark: SparkSession, root: str, schema: T.StructType, ts_column: str = "event_ts") -> None:
    """Declare an empty table at ``root`` laid out by the calendar day of ``ts_column``."""
    if ts_column not in schema.fieldNames():
        raise ValueError(f"{ts_column} is not a column of the table")
    _record_spec(spark, root, Spec(0, [(ts_column, DAY)], schema))


def write_partitioned(df: DataFrame, root: str, ts_column: str = "event_ts") -> None:
    """Create a new table at ``root`` laid out by the calendar day of ``ts_column``.

    Every stored file holds rows of one day; rows are rebalanced by day before the
    write, so a day holding most rows is split over several tasks and files.
    """
    spec = Spec(0, [(ts_column, DAY)], df.schema)
    _write(df, root, spec, "errorifexists")
    _record_spec(df.sparkSession, root, spec)


def append_partitioned(df: DataFrame, root: str) -> None:
    """Append rows under the table's current spec."""
    spec = load_specs(df.sparkSession, root)[-1]
    _write(df, root, spec, "append")


def add_partition_field(spark: SparkSession, root: str, column: str) -> int:
    """Extend the layout with an identity field for future writes; existing files stay as they are.

    Returns the new spec id.  Adding a field already in the layout is rejected.
    """
    current = load_specs(spark, root)[-1]
    if any(src == column and tr == IDENTITY for src, tr in current.fields):
        raise ValueError(f"{column} is already a partition field")
    if column not in current.schema.fieldNames():
        raise ValueError(f"{column} is not a column of the table")
    spec = Spec(current.spec_id + 1, current.fields + [(column, IDENTITY)], current.schema)
    _record_spec(spark, root, spec)
    return spec.spec_id


def _read_spec(spark: SparkSession, root: str, spec: Spec, with_file: bool = False) -> DataFrame:
    df = spark.read.schema(spec.read_schema()).parquet(_spec_path(root, spec.spec_id))
    if with_file:
        df = df.withColumn("_file_path", F.col("_metadata.file_path")).withColumn(
            "_file_size", F.col("_metadata.file_size")
        )
    return df


def _written_specs(spark: SparkSession, root: str) -> list[Spec]:
    """Specs that hold files; a spec folder exists once rows were written under it."""
    specs = load_specs(spark, root)
    out = []
    for spec in specs:
        try:
            spark.read.schema(spec.read_schema()).parquet(_spec_path(root, spec.spec_id)).schema
            out.append(spec)
        except Exception as exc:  # only a spec never written to has no folder
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    return out


def read_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the table across every spec, in the table's column order, hidden columns dropped."""
    specs = _written_specs(spark, root)
    columns = specs[-1].schema.fieldNames()
    frames = [_read_spec(spark, root, s).select(*columns) for s in specs]
    return reduce(DataFrame.unionByName, frames)


def naive_ts(value: dt.datetime):
    """A wall-clock timestamp literal with no zone, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_bounds(start: dt.datetime, end: dt.datetime) -> tuple[dt.date, dt.date]:
    """First and last calendar day touched by the half-open range [start, end)."""
    last = end - dt.timedelta(microseconds=1)
    return start.date(), last.date()


def read_time_range(
    spark: SparkSession, root: str, start: dt.datetime, end: dt.datetime, ts_column: str = "event_ts"
) -> DataFrame:
    """Rows with ``start <= ts < end``, scanning only the day folders in that range.

    The exact timestamp filter is kept; the day bounds only prune folders.
    """
    first, last = day_bounds(start, end)
    hidden = _hidden(ts_column, DAY)
    specs = _written_specs(spark, root)
    columns = specs[-1].schema.fieldNames()
    ts = F.col(ts_column)
    frames = [
        _read_spec(spark, root, s)
        .where(F.col(hidden).between(F.lit(first), F.lit(last)))
        .where((ts >= naive_ts(start)) & (ts < naive_ts(end)))
        .select(*columns)
        for s in specs
    ]
    return reduce(DataFrame.unionByName, frames)


def file_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row per data file: file_path, file_size (bytes), row_count."""
    frames = [
        _read_spec(spark, root, s, with_file=True)
        .groupBy("_file_path", "_file_size")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.col("_file_path").alias("file_path"), F.col("_file_size").alias("file_size"), "row_count")
        for s in _written_specs(spark, root)
    ]
    return reduce(DataFrame.unionByName, frames)


def partition_stats(spark: SparkSession, root: str, ts_column: str = "event_ts") -> DataFrame:
    """One row per stored day partition: event_day, row_count and file_count."""
    hidden = _hidden(ts_column, DAY)
    frames = [
        _read_spec(spark, root, s, with_file=True).select(F.col(hidden).alias("event_day"), "_file_path")
        for s in _written_specs(spark, root)
    ]
    return (
        reduce(DataFrame.unionByName, frames)
        .groupBy("event_day")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("_file_path").alias("file_count"))
    )


def compact(spark: SparkSession, root: str, dest: str, target_bytes: int = TARGET_FILE_BYTES) -> str:
    """Rewrite the table into ``dest`` with about ``target_bytes`` per file, per partition.

    Each partition gets ``ceil(bytes / target)`` files (at least one); rows are spread
    over them by a hash of the row, so the layout and every row stay as they were. Each file is
    written by a task of its own, which bounds what a task reads.
    Returns ``dest``.  The old folder is left for the caller to remove.
    """
    for spec in _written_specs(spark, root):
        files = _read_spec(spark, root, spec, with_file=True)
        plan = (
            files.groupBy(*spec.hidden, "_file_path", "_file_size")
            .count()
            .groupBy(*spec.hidden)
            .agg(F.sum("_file_size").alias("_bytes"))
            .select(
                *spec.hidden,
                F.greatest(F.lit(1), F.ceil(F.col("_bytes") / F.lit(float(target_bytes)))).cast("int").alias("_files"),
            )
        )
        (
            deal_to_files(_read_spec(spark, root, spec), plan, "_files")
            .write.mode("errorifexists")
            .option("parquet.outputTimestampType", "TIMESTAMP_MICROS")
            .partitionBy(*spec.hidden)
            .parquet(_spec_path(dest, spec.spec_id))
        )
    for spec in load_specs(spark, root):
        _record_spec(spark, dest, spec)
    return dest


def count_files(spark: SparkSession, root: str) -> int:
    """Number of data files of the table."""
    return file_stats(spark, root).count()


# --- jobs over a raw folder, each writing to a fresh location under the shared folder ---

RANGE_START = dt.datetime(2024, 1, 3)
RANGE_END = dt.datetime(2024, 1, 4)
APPENDED_BATCH = dt.date(2024, 1, 28)


def _events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "playback_events")


def _stored_by_day(spark: SparkSession, raw_dir: str) -> str:
    root = run_dir(spark, "events-by-day")
    write_partitioned(_events(spark, raw_dir), root)
    return root


def write_partitioned_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the events by day of event time and read them back."""
    return read_partitioned(spark, _stored_by_day(spark, raw_dir))


def read_time_range_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Events of 2024-01-03, read from the day layout touching only that day."""
    return read_time_range(spark, _stored_by_day(spark, raw_dir), RANGE_START, RANGE_END)


def partition_stats_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row and file counts per day partition of the stored events."""
    return partition_stats(spark, _stored_by_day(spark, raw_dir))


def file_stats_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per data file of the stored events."""
    return file_stats(spark, _stored_by_day(spark, raw_dir))


def add_partition_field_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Add device to the layout, append the 2024-01-28 batch again, read both layouts."""
    events = _events(spark, raw_dir)
    root = _stored_by_day(spark, raw_dir)
    add_partition_field(spark, root, "device")
    append_partitioned(events.where(F.col("date") == F.lit(APPENDED_BATCH)), root)
    return read_partitioned(spark, root)


def prune_and_evolve_partitions_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count one day by pruned read, evolve the layout, append a batch; one row of counts."""
    events = _events(spark, raw_dir)
    root = _stored_by_day(spark, raw_dir)
    range_rows = read_time_range(spark, root, RANGE_START, RANGE_END).count()
    add_partition_field(spark, root, "device")
    append_partitioned(events.where(F.col("date") == F.lit(APPENDED_BATCH)), root)
    total_rows = read_partitioned(spark, root).count()
    return spark.createDataFrame([(range_rows, total_rows)], "range_rows bigint, total_rows bigint")


def load_batches_by_day(spark: SparkSession, events: DataFrame, root: str) -> None:
    """Append events to a day-partitioned table one batch date at a time, as they would arrive."""
    create_partitioned(spark, root, events.schema)
    dates = [r[0] for r in events.select("date").distinct().orderBy("date").collect()]
    for day in dates:
        batch = events.where(F.col("date").isNull()) if day is None else events.where(F.col("date") == F.lit(day))
        append_partitioned(batch, root)


def compact_files_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load events batch by batch, then compact to 128 MB files; counts before and after."""
    events = _events(spark, raw_dir)
    root = run_dir(spark, "events-incremental")
    load_batches_by_day(spark, events, root)
    before = file_stats(spark, root).agg(F.count(F.lit(1)), F.sum("row_count")).first()
    dest = compact(spark, root, run_dir(spark, "events-compacted"))
    after = file_stats(spark, dest).agg(F.count(F.lit(1)), F.sum("row_count")).first()
    return spark.createDataFrame(
        [(before[0], after[0], before[1], after[1])],
        "files_before bigint, files_after bigint, rows_before bigint, rows_after bigint",
    )


def movie_engagement_for_range_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Title engagement over 2024-01-08 to 2024-01-15 only, read from the day layout."""
    root = _stored_by_day(spark, raw_dir)
    events = read_time_range(spark, root, dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 15))
    dim = silver.dim_movie(read_raw(spark, raw_dir, "movies"))
    ratings = silver.fact_rating(read_raw(spark, raw_dir, "ratings"))
    return gold.movie_engagement(dim, silver.fact_playback_event(events), ratings)


# Reference SQL (DuckDB dialect) for the jobs above whose result is fixed by the data.
_ALL_EVENTS = "SELECT * FROM playback_events"
WRITE_PARTITIONED_SQL = _ALL_EVENTS
READ_TIME_RANGE_SQL = """
SELECT * FROM playback_events
WHERE event_ts >= TIMESTAMP '2024-01-03 00:00:00' AND event_ts < TIMESTAMP '2024-01-04 00:00:00'
"""
ADD_PARTITION_FIELD_SQL = """
SELECT * FROM playback_events
UNION ALL
SELECT * FROM playback_events WHERE "date" = DATE '2024-01-28'
"""
PRUNE_AND_EVOLVE_PARTITIONS_SQL = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM playback_events
        WHERE event_ts >= TIMESTAMP '2024-01-03 00:00:00'
          AND event_ts < TIMESTAMP '2024-01-04 00:00:00') AS range_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM playback_events)
       + (SELECT CAST(count(*) AS BIGINT) FROM playback_events WHERE "date" = DATE '2024-01-28') AS total_rows
"""
