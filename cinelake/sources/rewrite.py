"""Changes to rows of stored tables in place, safe to stop at any point.

New rows are first written aside, then they replace the table's, then the copy is emptied. A change
that stops while writing aside has changed nothing; one that stops later is completed from the copy
by ``finish_rewrites``, which every job calls when it opens the lake. Old files are deleted by the
write that replaces them, so no earlier version stays behind.

A table laid out by day is changed day by day: only days with new rows are touched.

A table can be kept as a numbered version before a risky change, read back and restored. Several
tables can be replaced by candidates stored beside them, all or none: once their names are written
down, a switch that stops is completed by ``finish_switch``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.columns import day_of
from cinelake.session import finished_folders, matching_paths, path_exists
from cinelake.sources import catalog

FILE_BYTES = 128 * 1024 * 1024
DONE = "done"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def _aside(spark: SparkSession, name: str) -> str:
    namespace, table = name.split(".")
    return f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}-rewrites/{table}"


def day_files(spark: SparkSession, name: str) -> DataFrame:
    """``(day, files, bytes)`` for each day of a table laid out by day. Reads no data columns."""
    (hidden,) = catalog.partition_columns(spark, name)
    files = spark.table(name).select(F.col(hidden).alias("day"), "_metadata.file_path", "_metadata.file_size").distinct()
    return files.groupBy("day").agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))


def _files_needed(column: str = "bytes") -> Column:
    return F.greatest(F.ceil(F.coalesce(column, F.lit(0)) / FILE_BYTES), F.lit(1)).cast("int")


def _deal_by_day(rows: DataFrame, name: str, hidden: str) -> DataFrame:
    """Deal rows out so that each day of a table gets files of about ``FILE_BYTES``."""
    spark = rows.sparkSession
    needed = day_files(spark, name).select(F.col("day"), _files_needed().alias("n"))
    days = rows.select(F.col(hidden).alias("new_day")).distinct().join(needed, F.col("new_day").eqNullSafe(F.col("day")), "left")
    days = days.select("new_day", F.coalesce("n", F.lit(1)).alias("n")).checkpoint()
    total = days.agg(F.sum("n")).first()[0]
    data = [c for c in rows.columns if c != hidden]
    salted = rows.join(F.broadcast(days), F.col(hidden).eqNullSafe(F.col("new_day"))).withColumn("salt", F.pmod(F.xxhash64(*data), "n"))
    return salted.repartition(int(total), hidden, "salt").select(*data, hidden)


def _replace_days(rows: DataFrame, name: str, hidden: str) -> None:
    """Put ``rows`` in place of the days they hold."""
    spark = rows.sparkSession
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", catalog.COMPRESSION)
    writer.partitionBy(hidden).parquet(catalog.table_folder(spark, name))
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def finish_rewrite(spark: SparkSession, name: str) -> None:
    """Complete a change of a table that was stopped after its rows were written aside."""
    path = _aside(spark, name)
    if not finished_folders(spark, path):
        return
    rows = spark.read.parquet(path)
    if rows.columns == [DONE]:
        return
    hidden = [c for c in rows.columns if catalog.is_hidden(c)]
    if hidden and matching_paths(spark, f"{path}/{hidden[0]}=*"):  # in day folders, so its files hold few days each
        _replace_days(spark.read.schema(spark.table(name).schema).parquet(path), name, *hidden)
    elif hidden and not rows.isEmpty():
        _replace_days(_deal_by_day(rows, name, *hidden), name, *hidden)
    elif not hidden:
        catalog.replace_table(rows, name, keep_files=True)
    spark.createDataFrame([], f"{DONE} int").write.mode("overwrite").parquet(path)


def finish_rewrites(spark: SparkSession, namespace: str) -> None:
    """Complete every stopped change to tables of a namespace."""
    for folder in finished_folders(spark, _aside(spark, f"{namespace}.*")):
        finish_rewrite(spark, f"{namespace}.{folder.rsplit('/', 1)[1]}")


def rewrite(spark: SparkSession, name: str, rows: DataFrame, by_day: str | None = None) -> None:
    """Put ``rows`` in place of a table's rows, or of the days they hold if it is laid out by day.

    ``rows`` may read the table itself, and must have all its columns, hidden ones included. With ``by_day``,
    the table's hidden column, they are stored as they come, without a shuffle: for rows, at least one, that are
    read from the table and so lie together by day.
    """
    writer = rows.select(*spark.table(name).columns).write.mode("overwrite").option("compression", catalog.COMPRESSION)
    if by_day:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(by_day)
    writer.parquet(_aside(spark, name))
    finish_rewrite(spark, name)


def _empty_day(spark: SparkSession, name: str, hidden: str, day: dt.date | None) -> None:
    none = spark.table(name).drop(hidden).schema
    spark.createDataFrame([], none).write.mode("overwrite").parquet(f"{catalog.table_folder(spark, name)}/{hidden}={day or NO_DAY}")
    spark.catalog.refreshTable(name)


def delete_rows(spark: SparkSession, name: str, condition: Column) -> None:
    """Delete the rows that meet a condition from a stored table, and the files that held them.

    Rows for which the condition is null stay. Days without such rows are not touched.
    """
    rows = spark.table(name)
    doomed = F.coalesce(condition, F.lit(False))
    if rows.where(doomed).isEmpty():
        return
    parts = catalog.partition_columns(spark, name)
    if not parts:
        return rewrite(spark, name, rows.where(~doomed))
    (hidden,) = parts
    hit = rows.groupBy(F.col(hidden).alias("day")).agg(F.count_if(doomed).alias("gone"), F.count("*").alias("n")).where("gone > 0").checkpoint()
    for row in hit.where("gone = n").select("day").collect():
        _empty_day(spark, name, hidden, row["day"])
    left = hit.where("gone < n")
    if not left.isEmpty():
        kept = spark.table(name).join(F.broadcast(left), F.col(hidden).eqNullSafe(F.col("day")), "semi").where(~doomed)
        rewrite(spark, name, kept, by_day=hidden)


def merge_small_files(spark: SparkSession, name: str) -> None:
    """Merge the files of each day that has more than its size needs; rows and layout stay."""
    (hidden,) = catalog.partition_columns(spark, name)
    scattered = day_files(spark, name).where(F.col("files") > _files_needed()).checkpoint()
    if not scattered.isEmpty():
        rewrite(spark, name, spark.table(name).join(scattered, F.col(hidden).eqNullSafe(F.col("day")), "semi"))


def load_batches(spark: SparkSession, name: str, batches: DataFrame, batch_column: str = "date") -> None:
    """Add whole batches to a table laid out by day; a batch that it holds already is replaced.

    A new batch only adds files. To replace one, the days that held or now hold its rows are written anew.
    """
    (hidden,) = catalog.partition_columns(spark, name)
    stored = spark.table(name)
    new = batches.withColumn(hidden, day_of(hidden.removesuffix(catalog.DAY_SUFFIX))).select(*stored.columns)
    known = stored.join(batches.select(batch_column).distinct(), batch_column, "semi")
    if known.isEmpty():
        new.hint("rebalance", hidden).write.mode("append").insertInto(name)
        return
    dates = batches.select(batch_column).distinct()
    days = known.select(F.col(hidden).alias("day")).union(new.select(hidden)).distinct().checkpoint()
    others = stored.join(dates, batch_column, "anti").join(days, F.col(hidden).eqNullSafe(F.col("day")), "semi")
    kept = others.select(*stored.columns).union(new).checkpoint()
    emptied = days.join(kept.select(F.col(hidden).alias("kept_day")).distinct(), F.col("day").eqNullSafe(F.col("kept_day")), "anti")
    for row in emptied.collect():
        _empty_day(spark, name, hidden, row["day"])
    rewrite(spark, name, kept)


def read_time_range(spark: SparkSession, name: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows of a table laid out by day with ``start <= timestamp < end``; only the days in between are read."""
    (hidden,) = catalog.partition_columns(spark, name)
    at = F.col(hidden.removesuffix(catalog.DAY_SUFFIX))
    bounds = [F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (start, end)]
    last = (end - dt.timedelta(microseconds=1)).date()
    rows = spark.table(name).where(F.col(hidden).between(F.lit(start.date()), F.lit(last)) & (at >= bounds[0]) & (at < bounds[1]))
    return rows.select(*[c for c in rows.columns if not catalog.is_hidden(c)])


def _version(spark: SparkSession, name: str, number: int | str) -> str:
    namespace, table = name.split(".")
    return f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}-versions/{table}/{number}"


def kept_versions(spark: SparkSession, name: str) -> list[int]:
    """Numbers of the versions kept of a table, oldest first; forgotten ones count too."""
    return sorted(int(folder.rsplit("/", 1)[1]) for folder in finished_folders(spark, _version(spark, name, "*")))


def keep_version(spark: SparkSession, name: str) -> int:
    """Keep a copy of a table as it is now; returns the version's number."""
    number = max(kept_versions(spark, name), default=0) + 1
    spark.table(name).write.mode("overwrite").parquet(_version(spark, name, number))
    return number


def read_version(spark: SparkSession, name: str, number: int) -> DataFrame:
    """A table as it was when the version was kept, hidden columns included."""
    rows = spark.read.parquet(_version(spark, name, number))
    if rows.columns == [DONE]:
        raise ValueError(f"version {number} of {name} was forgotten")
    return rows


def restore_version(spark: SparkSession, name: str, number: int) -> None:
    """Make a table hold exactly the rows of a version again; restoring once more changes nothing."""
    rows = read_version(spark, name, number)
    for hidden in catalog.partition_columns(spark, name):
        held = rows.select(F.col(hidden).alias("day")).distinct()
        newer = spark.table(name).select(hidden).distinct().join(held, F.col(hidden).eqNullSafe(F.col("day")), "anti")
        for row in newer.collect():
            _empty_day(spark, name, hidden, row[hidden])
    rewrite(spark, name, rows)


def _forget(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        spark.createDataFrame([], f"{DONE} int").write.mode("overwrite").parquet(path)


def forget_versions(spark: SparkSession, name: str) -> None:
    """Give up all versions of a table, and what a stopped run wrote of the next, so that no file holds their rows."""
    kept = kept_versions(spark, name)
    for number in [*kept, max(kept, default=0) + 1]:
        _forget(spark, _version(spark, name, number))


def candidate_folder(root: str, name: str) -> str:
    """Where the rows that may replace a table of the lake at ``root`` are stored."""
    return f"{root.rstrip('/')}/candidates/{name}"


def replace_together(spark: SparkSession, root: str, names: list[str]) -> None:
    """Replace several tables by their stored candidates, all or none."""
    switch = spark.createDataFrame([(name,) for name in names], "name string").coalesce(1)
    switch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/switch")
    finish_switch(spark, root)


def finish_switch(spark: SparkSession, root: str) -> None:
    """Complete a switch to candidates that was stopped after its tables were written down."""
    for path in finished_folders(spark, f"{root.rstrip('/')}/switch"):
        names = [row["name"] for row in spark.read.schema("name string").parquet(path).collect()]
        for name in names:
            catalog.replace_table(spark.read.parquet(candidate_folder(root, name)), name, keep_files=True)
        if names:
            spark.createDataFrame([], "name string").write.mode("overwrite").parquet(path)


def forget_candidates(spark: SparkSession, root: str, names: list[str]) -> None:
    """Empty the candidates of tables, so that no file holds their rows."""
    for name in names:
        _forget(spark, candidate_folder(root, name))
