"""Versioned tables on plain Parquet: snapshots, deletes, time travel, rollback and expiry.

A versioned table at ``root`` is three ordinary datasets:

* ``data``    the user columns plus ``_row_id``, partitioned by ``_added_in``, the
              snapshot that added the rows;
* ``deletes`` ``(_added_in, _row_id)`` of deleted rows, partitioned by ``_deleted_in``;
* ``log``     one row per commit: seq, snapshot_id, parent_id, committed_at (epoch
              microseconds), operation, ``visible`` (the snapshot ids whose additions
              and deletes apply) and the table schema.

Reading a snapshot keeps the data partitions named in ``visible`` (partition pruning)
and anti-joins the delete markers of those snapshots.  A replace starts a new
``visible`` list, an append or delete extends its parent's; a rollback or a column
add appends a log row that reuses an existing snapshot id.  The current state is the
log row with the highest seq.

Commits write data first and the log row last, so a stopped write stays invisible.
New snapshot ids are random 63-bit numbers, so leftovers of a stopped write are never
adopted.  Limits: one writer per table, no isolation between concurrent writers; deleted
rows stay on storage until snapshots are expired.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.session import remove_run_folder, run_dir
from cinelake.sources import catalog
from cinelake.sources.raw import read_raw

LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("committed_at", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("visible", T.ArrayType(T.LongType())),
        T.StructField("schema_json", T.StringType()),
    ]
)
DELETE_SCHEMA = T.StructType(
    [
        T.StructField("_added_in", T.LongType()),
        T.StructField("_row_id", T.LongType()),
        T.StructField("_deleted_in", T.LongType()),
    ]
)


class SnapshotNotFound(LookupError):
    """The requested snapshot is not (or no longer) part of the table's history."""


@dataclass(frozen=True)
class Commit:
    seq: int
    snapshot_id: int
    parent_id: int | None
    committed_at: int
    operation: str
    visible: tuple
    schema: T.StructType


def _path(root: str, part: str) -> str:
    return f"{root.rstrip('/')}/{part}"


def _new_snapshot_id() -> int:
    return uuid.uuid4().int >> 65


def _now_micros() -> int:
    return int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)


def read_log(spark: SparkSession, root: str) -> list[Commit]:
    """The commit log in seq order (a handful of metadata rows); empty for a new table."""
    try:
        rows = spark.read.schema(LOG_SCHEMA).parquet(_path(root, "log")).collect()
    except Exception as exc:  # a table with no commit yet has no log folder
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    commits = [
        Commit(
            r.seq,
            r.snapshot_id,
            r.parent_id,
            r.committed_at,
            r.operation,
            tuple(r.visible),
            T.StructType.fromJson(json.loads(r.schema_json)),
        )
        for r in rows
    ]
    return sorted(commits, key=lambda c: c.seq)


def _commit(
    spark: SparkSession,
    root: str,
    log: list[Commit],
    snapshot_id: int,
    parent_id: int | None,
    operation: str,
    visible,
    schema: T.StructType,
) -> Commit:
    last = log[-1] if log else None
    committed = max(_now_micros(), (last.committed_at + 1) if last else 0)
    commit = Commit(
        (last.seq + 1) if last else 1, snapshot_id, parent_id, committed, operation, tuple(visible), schema
    )
    row = (
        commit.seq,
        commit.snapshot_id,
        commit.parent_id,
        commit.committed_at,
        commit.operation,
        list(commit.visible),
        json.dumps(schema.jsonValue()),
    )
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(_path(root, "log"))
    return commit


def _current(log: list[Commit]) -> Commit:
    if not log:
        raise SnapshotNotFound("the table has no snapshot yet")
    return log[-1]


def _first_commits(log: list[Commit]) -> dict[int, Commit]:
    """Each snapshot id's own commit (later rows reusing the id are rollbacks or column adds)."""
    out: dict[int, Commit] = {}
    for c in log:
        out.setdefault(c.snapshot_id, c)
    return out


def current_snapshot_id(spark: SparkSession, root: str) -> int:
    return _current(read_log(spark, root)).snapshot_id


def _data_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(
        schema.fields + [T.StructField("_row_id", T.LongType()), T.StructField("_added_in", T.LongType())]
    )


def load_version(df: DataFrame, root: str, mode: str = "append") -> int:
    """Add the rows of ``df`` as a new snapshot, replacing (``mode='replace'``) or appending.

    Earlier snapshots stay readable.  Each row gets a row id unique within its snapshot,
    so repeated rows stay distinct rows.  Appended rows may lack columns of the table (they
    read NULL); columns that the table lacks or types differently are an error, see
    ``add_column``.  Returns the new snapshot id.
    """
    spark = df.sparkSession
    log = read_log(spark, root)
    parent = log[-1] if log else None
    if mode == "replace" or parent is None:
        schema, visible = df.schema, []
    elif mode == "append":
        schema, visible = parent.schema, list(parent.visible)
        known = {f.name.lower(): f.dataType for f in schema}
        strange = [f.name for f in df.schema if known.get(f.name.lower()) != f.dataType]
        if strange:
            raise ValueError(f"columns {strange} do not match those of the table")
    else:
        raise ValueError(f"unknown mode {mode}")
    sid = _new_snapshot_id()
    given = {name.lower() for name in df.columns}
    cols = [(F.col(f.name) if f.name.lower() in given else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema]
    (
        df.select(*cols)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .withColumn("_added_in", F.lit(sid).cast("bigint"))
        .write.mode("append")
        .partitionBy("_added_in")
        .parquet(_path(root, "data"))
    )
    _commit(
        spark,
        root,
        log,
        sid,
        parent.snapshot_id if parent else None,
        "replace" if mode == "replace" or parent is None else "append",
        visible + [sid],
        schema,
    )
    return sid


def _rows(spark: SparkSession, root: str, commit: Commit) -> DataFrame:
    """Rows visible in a commit, with ``_added_in`` and ``_row_id``."""
    visible = [int(v) for v in commit.visible]
    data = (
        spark.read.schema(_data_schema(commit.schema))
        .parquet(_path(root, "data"))
        .where(F.col("_added_in").isin(visible))
    )
    deletes = _deletes(spark, root)
    if deletes is None:
        return data
    applied = deletes.where(F.col("_deleted_in").isin(visible)).select("_added_in", "_row_id")
    return data.join(applied, ["_added_in", "_row_id"], "left_anti")


def _deletes(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        df = spark.read.schema(DELETE_SCHEMA).parquet(_path(root, "deletes"))
        df.schema
        return df
    except Exception as exc:  # no delete was ever committed
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def _commit_for(log: list[Commit], snapshot_id: int | None) -> Commit:
    if snapshot_id is None:
        return _current(log)
    first = _first_commits(log)
    if snapshot_id not in first:
        raise SnapshotNotFound(f"snapshot {snapshot_id} is not in the table's history")
    return first[snapshot_id]


def read_as_of(spark: SparkSession, root: str, snapshot_id: int | None = None) -> DataFrame:
    """The table as it was at a snapshot (the current state when none is given).

    A snapshot has the columns it was committed with, whatever was added or replaced later.
    """
    commit = _commit_for(read_log(spark, root), snapshot_id)
    return _rows(spark, root, commit).select(*commit.schema.fieldNames())


def _stored_schema(log: list[Commit], added_in: int) -> T.StructType:
    """Every column that a commit showing the rows of one snapshot gives them, oldest commit first."""
    fields: dict[str, T.StructField] = {}
    for commit in log:
        if added_in in commit.visible:
            for field in commit.schema:
                fields.setdefault(field.name.lower(), field)
    return T.StructType(list(fields.values()))


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The table's current rows."""
    return read_as_of(spark, root, None)


def delete_where(spark: SparkSession, root: str, predicate: Column) -> int:
    """Delete the current rows where ``predicate`` is true, as one new snapshot.

    Rows where the predicate is NULL stay.  Returns the new snapshot id.
    """
    log = read_log(spark, root)
    parent = _current(log)
    sid = _new_snapshot_id()
    (
        _rows(spark, root, parent)
        .where(F.coalesce(predicate, F.lit(False)))
        .select("_added_in", "_row_id", F.lit(sid).cast("bigint").alias("_deleted_in"))
        .write.mode("append")
        .partitionBy("_deleted_in")
        .parquet(_path(root, "deletes"))
    )
    _commit(spark, root, log, sid, parent.snapshot_id, "delete", list(parent.visible) + [sid], parent.schema)
    return sid


def ancestors(log: list[Commit]) -> list[int]:
    """The current snapshot and its ancestors by parent id, newest first."""
    first = _first_commits(log)
    chain, sid = [], _current(log).snapshot_id
    while sid is not None and sid in first and sid not in chain:
        chain.append(sid)
        sid = first[sid].parent_id
    return chain


def rollback_to_snapshot(spark: SparkSession, root: str, snapshot_id: int) -> None:
    """Make an ancestor snapshot current again, restoring its rows; no data is rewritten.

    Columns added to those rows since then stay; columns of a later replacement go.
    A snapshot that is not an ancestor of the current one is rejected.
    """
    log = read_log(spark, root)
    if snapshot_id not in ancestors(log):
        raise ValueError(f"snapshot {snapshot_id} is not an ancestor of the current snapshot")
    target = _first_commits(log)[snapshot_id]
    schema = _stored_schema(log, target.visible[0])
    _commit(spark, root, log, target.snapshot_id, target.parent_id, "rollback", target.visible, schema)


def add_column(spark: SparkSession, root: str, name: str, data_type: str) -> None:
    """Add a nullable column without rewriting data; every existing row reads it as NULL."""
    log = read_log(spark, root)
    cur = _current(log)
    if name.lower() in {f.name.lower() for f in cur.schema}:
        raise ValueError(f"column {name} already exists")
    wider = T.StructType(cur.schema.fields + [T.StructField(name, T.DataType.fromDDL(data_type))])
    _commit(spark, root, log, cur.snapshot_id, cur.parent_id, "add_column", cur.visible, wider)


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per snapshot in commit order: seq, snapshot_id, committed_at, operation, row_count.

    Row counts come from two aggregates (rows added per snapshot, delete markers per
    snapshot pair) joined to the few log rows, so no snapshot is re-read row by row.
    """
    log = read_log(spark, root)
    own = [c for c in log if _first_commits(log)[c.snapshot_id] is c]
    snaps = spark.createDataFrame(
        [(i, c.snapshot_id, c.committed_at, c.operation, [int(v) for v in c.visible]) for i, c in enumerate(own, 1)],
        "seq int, snapshot_id bigint, committed_micros bigint, operation string, visible array<bigint>",
    )
    schema = _current(log).schema
    added = (
        spark.read.schema(_data_schema(schema))
        .parquet(_path(root, "data"))
        .groupBy("_added_in")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    plus = (
        snaps.select("seq", F.explode("visible").alias("_added_in"))
        .join(added, "_added_in")
        .groupBy("seq")
        .agg(F.sum("n").alias("added"))
    )
    deletes = _deletes(spark, root)
    if deletes is not None:
        removed_by = deletes.groupBy("_deleted_in", "_added_in").agg(F.count(F.lit(1)).alias("n"))
        minus = (
            snaps.select("seq", "visible", F.explode("visible").alias("_deleted_in"))
            .join(removed_by, "_deleted_in")
            .where(F.array_contains("visible", F.col("_added_in")))
            .groupBy("seq")
            .agg(F.sum("n").alias("removed"))
        )
    else:
        minus = snaps.select("seq", F.lit(0).cast("bigint").alias("removed")).where(F.lit(False))
    return (
        snaps.join(plus, "seq", "left")
        .join(minus, "seq", "left")
        .select(
            F.col("seq").cast("int"),
            "snapshot_id",
            F.timestamp_micros("committed_micros").alias("committed_at"),
            "operation",
            (F.coalesce(F.col("added"), F.lit(0)) - F.coalesce(F.col("removed"), F.lit(0)))
            .cast("bigint")
            .alias("row_count"),
        )
        .orderBy("seq")
    )


def retained_snapshots(log: list[Commit], older_than_micros: int, retain_last: int) -> set[int]:
    """Snapshots committed at or after the cutoff, plus the newest ``retain_last`` of the
    current snapshot's ancestry (the current snapshot always stays)."""
    first = _first_commits(log)
    keep = {sid for sid, c in first.items() if c.committed_at >= older_than_micros}
    keep.update(ancestors(log)[: max(1, retain_last)])
    return keep


def expire_snapshots(
    spark: SparkSession, root: str, dest: str, older_than: dt.datetime, retain_last: int = 1
) -> str:
    """Forget snapshots committed before ``older_than`` and write the kept history to ``dest``.

    A row is kept when it is live in some retained snapshot, which the delete markers alone
    tell, so the cost beyond copying follows the deletes; delete markers are kept
    when a retained snapshot applies them to a kept row.  Rows only expired snapshots
    needed are not copied, which reclaims their storage once the caller drops ``root``.
    Expired snapshots cannot be read from ``dest``.  Returns ``dest``.
    """
    cutoff = int(older_than.replace(tzinfo=older_than.tzinfo or dt.timezone.utc).timestamp() * 1_000_000)
    log = read_log(spark, root)
    keep = retained_snapshots(log, cutoff, retain_last)
    first = _first_commits(log)
    kept_visible = {sid: [int(v) for v in first[sid].visible] for sid in keep}
    current = _current(log)
    kept_visible[current.snapshot_id] = [int(v) for v in current.visible]

    views = spark.createDataFrame(
        [(sid, vis) for sid, vis in kept_visible.items()], "_view bigint, visible array<bigint>"
    )
    deletes = _deletes(spark, root)
    dead = applied = None
    if deletes is not None:
        applied = views.select("_view", "visible", F.explode("visible").alias("_deleted_in")).join(
            deletes, "_deleted_in"
        ).where(F.array_contains("visible", F.col("_added_in")))
        # A row is dead once markers hide it in every retained snapshot that shows its addition.
        showing = views.select(F.explode("visible").alias("_added_in")).groupBy("_added_in").agg(F.count("*").alias("views"))
        hidden = applied.groupBy("_added_in", "_row_id").agg(F.count_distinct("_view").alias("hidden_in"))
        dead = hidden.join(showing, "_added_in").where("hidden_in = views").select("_added_in", "_row_id").checkpoint()
    all_added = sorted({v for vis in kept_visible.values() for v in vis})
    # Rows are copied with all columns their snapshots had: one pass for each set of columns.
    same_columns: dict[str, list[int]] = {}
    for added_in in all_added:
        same_columns.setdefault(_stored_schema(log, added_in).json(), []).append(added_in)
    for i, (columns, added) in enumerate(same_columns.items()):
        stored = spark.read.schema(_data_schema(T.StructType.fromJson(json.loads(columns)))).parquet(_path(root, "data"))
        kept_rows = stored.where(F.col("_added_in").isin(added))
        if dead is not None:
            kept_rows = kept_rows.join(dead, ["_added_in", "_row_id"], "left_anti")
        kept_rows.write.mode("append" if i else "errorifexists").partitionBy("_added_in").parquet(_path(dest, "data"))
    if applied is not None:
        kept_deletes = (
            applied.select("_deleted_in", "_added_in", "_row_id")
            .distinct()
            .join(dead, ["_added_in", "_row_id"], "left_anti")
        )
        kept_deletes.write.mode("errorifexists").partitionBy("_deleted_in").parquet(_path(dest, "deletes"))
    kept_log = [c for c in log if c.snapshot_id in kept_visible]
    rows = [
        (c.seq, c.snapshot_id, c.parent_id if c.parent_id in kept_visible else None, c.committed_at, c.operation,
         [int(v) for v in c.visible], json.dumps(c.schema.jsonValue()))
        for c in kept_log
    ]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(_path(dest, "log"))
    return dest


# --- jobs over a raw folder, each on a fresh versioned table under the shared folder ---


def _ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "ratings")


def _versioned(spark: SparkSession, label: str = "ratings-versioned") -> str:
    return run_dir(spark, label)


def _low() -> Column:
    return F.col("rating") < F.lit(1.0)


def _high() -> Column:
    return F.col("rating") > F.lit(4.5)


def _five() -> Column:
    return F.col("rating") == F.lit(5.0)


def load_version_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Snapshot 1 replaces with all ratings, snapshot 2 appends the 5-star ones; current rows."""
    ratings, root = _ratings(spark, raw_dir), _versioned(spark)
    load_version(ratings, root, "replace")
    load_version(ratings.where(_five()), root, "append")
    return read_current(spark, root)


def _three_snapshots(spark: SparkSession, raw_dir: str) -> tuple[str, list[int]]:
    ratings, root = _ratings(spark, raw_dir), _versioned(spark)
    s1 = load_version(ratings, root, "replace")
    s2 = delete_where(spark, root, _low())
    s3 = load_version(ratings.where(_five()), root, "append")
    return root, [s1, s2, s3]


def snapshot_history_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replace, delete, append; the three snapshots with their row counts."""
    root, _ = _three_snapshots(spark, raw_dir)
    return snapshot_history(spark, root)


def delete_where_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load ratings, delete those under 1.0 star; current rows."""
    root = _versioned(spark)
    load_version(_ratings(spark, raw_dir), root, "replace")
    delete_where(spark, root, _low())
    return read_current(spark, root)


def read_as_of_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replace, delete, append; the table as of the delete."""
    root, (_, s2, _) = _three_snapshots(spark, raw_dir)
    return read_as_of(spark, root, s2)


def rollback_to_snapshot_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load, delete under 1.0, roll back to the load, delete over 4.5; current rows."""
    root = _versioned(spark)
    s1 = load_version(_ratings(spark, raw_dir), root, "replace")
    delete_where(spark, root, _low())
    rollback_to_snapshot(spark, root, s1)
    delete_where(spark, root, _high())
    return read_current(spark, root)


def _expired_copy(spark: SparkSession, root: str, retain_last: int) -> str:
    cutoff = dt.datetime.now(dt.timezone.utc) + dt.timedelta(seconds=1)
    last = read_log(spark, root)[-1].committed_at
    cutoff = max(cutoff, dt.datetime.fromtimestamp((last + 1) / 1_000_000, dt.timezone.utc))
    return expire_snapshots(spark, root, _versioned(spark, "ratings-expired"), cutoff, retain_last)


def expire_snapshots_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load, delete, expire all but the last snapshot; remaining snapshots and row counts."""
    root = _versioned(spark)
    load_version(_ratings(spark, raw_dir), root, "replace")
    delete_where(spark, root, _low())
    dest = _expired_copy(spark, root, 1)
    remove_run_folder(spark, root)
    return snapshot_history(spark, dest).select("operation", "row_count")


def expire_after_rollback_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load, delete, roll back, delete again, expire keeping two; current rows."""
    root = _versioned(spark)
    s1 = load_version(_ratings(spark, raw_dir), root, "replace")
    delete_where(spark, root, _low())
    rollback_to_snapshot(spark, root, s1)
    delete_where(spark, root, _high())
    dest = _expired_copy(spark, root, 2)
    remove_run_folder(spark, root)
    return read_current(spark, dest)


def undo_bad_delete_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load, note the snapshot, delete under 1.0, read as of the note, roll back; four counts."""
    root = _versioned(spark)
    noted = load_version(_ratings(spark, raw_dir), root, "replace")
    before = read_current(spark, root).count()
    delete_where(spark, root, _low())
    after_delete = read_current(spark, root).count()
    as_of = read_as_of(spark, root, noted).count()
    rollback_to_snapshot(spark, root, noted)
    restored = read_current(spark, root).count()
    return spark.createDataFrame(
        [(before, after_delete, as_of, restored)], "before bigint, after_delete bigint, as_of bigint, restored bigint"
    )


def sample_table_lifecycle_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Export a 5,000-row sample, load it versioned, delete, add a column, read, drop."""
    from cinelake.plans.tables import sample_order

    folder = f"{run_dir(spark, 'sample')}/ratings"
    catalog.export_sample(_ratings(spark, raw_dir), folder, 5000, sample_order())
    root = _versioned(spark, "sample-versioned")
    load_version(spark.read.parquet(folder), root, "replace")
    delete_where(spark, root, _low())
    add_column(spark, root, "source", "string")
    counts = read_current(spark, root).agg(
        F.count(F.lit(1)).alias("table_rows"), F.count_if(F.col("source").isNull()).alias("null_source")
    ).first()
    remove_run_folder(spark, root)
    exported = spark.read.parquet(folder).count()
    return spark.createDataFrame(
        [(exported, counts["table_rows"], counts["null_source"])],
        "exported bigint, table_rows bigint, null_source bigint",
    )


def compact_and_expire_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compact an incrementally loaded events table, then expire the ratings history."""
    from cinelake.plans import layout

    events = read_raw(spark, raw_dir, "playback_events")
    events_root = run_dir(spark, "events-incremental")
    layout.load_batches_by_day(spark, events, events_root)
    files_before = layout.count_files(spark, events_root)
    compacted = layout.compact(spark, events_root, run_dir(spark, "events-compacted"))
    remove_run_folder(spark, events_root)
    files_after = layout.count_files(spark, compacted)
    event_rows = layout.read_partitioned(spark, compacted).count()

    root = _versioned(spark)
    load_version(_ratings(spark, raw_dir), root, "replace")
    delete_where(spark, root, _low())
    snapshots_before = snapshot_history(spark, root).count()
    dest = _expired_copy(spark, root, 1)
    remove_run_folder(spark, root)
    snapshots_after = snapshot_history(spark, dest).count()
    rating_rows = read_current(spark, dest).count()
    return spark.createDataFrame(
        [(files_before, files_after, event_rows, snapshots_before, snapshots_after, rating_rows)],
        "files_before bigint, files_after bigint, event_rows bigint, snapshots_before bigint, "
        "snapshots_after bigint, rating_rows bigint",
    )


# Reference SQL (DuckDB dialect) for the jobs above whose result is fixed by the data.
LOAD_VERSION_SQL = "SELECT * FROM ratings UNION ALL SELECT * FROM ratings WHERE rating = 5.0"
DELETE_WHERE_SQL = "SELECT * FROM ratings WHERE rating IS NULL OR rating >= 1.0"
READ_AS_OF_SQL = DELETE_WHERE_SQL
ROLLBACK_TO_SNAPSHOT_SQL = "SELECT * FROM ratings WHERE rating IS NULL OR rating <= 4.5"
EXPIRE_AFTER_ROLLBACK_SQL = ROLLBACK_TO_SNAPSHOT_SQL
EXPIRE_SNAPSHOTS_SQL = """
SELECT 'delete' AS operation, CAST(count(*) AS BIGINT) AS row_count FROM ratings
WHERE rating IS NULL OR rating >= 1.0
"""
UNDO_BAD_DELETE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS before,
       CAST(count(*) FILTER (WHERE rating IS NULL OR rating >= 1.0) AS BIGINT) AS after_delete,
       CAST(count(*) AS BIGINT) AS as_of,
       CAST(count(*) AS BIGINT) AS restored
FROM ratings
"""
SAMPLE_TABLE_LIFECYCLE_SQL = """
WITH s AS (SELECT * FROM ratings ORDER BY userId, movieId, "timestamp", rating NULLS FIRST LIMIT 5000)
SELECT CAST(count(*) AS BIGINT) AS exported,
       CAST(count(*) FILTER (WHERE rating IS NULL OR rating >= 1.0) AS BIGINT) AS table_rows,
       CAST(count(*) FILTER (WHERE rating IS NULL OR rating >= 1.0) AS BIGINT) AS null_source
FROM s
"""
