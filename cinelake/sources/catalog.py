"""Stored Parquet tables in the session catalog, one namespace (database) per layer.

A table may be laid out by the calendar day of a timestamp column without the user
managing a day column: the writer derives a hidden partition column named
``<column>__day`` and every reader here drops it again.  Filters on the timestamp can
then be given day bounds, so Spark reads only the matching day folders.

Limits: one writer per table; ``replace_table`` drops and recreates the table, so a
reader running at that moment may see it missing.  Nothing here claims ACID isolation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.functions.columns import day_of
from cinelake.session import finished_folders, path_exists

DAY_SUFFIX = "__day"
COMPRESSION = "zstd"  # packs random text such as event ids tighter than snappy


def day_column(column: str) -> str:
    """Name of the hidden partition column holding the day of ``column``."""
    return f"{column}{DAY_SUFFIX}"


def is_hidden(name: str) -> bool:
    return name.endswith(DAY_SUFFIX)


def ensure_namespace(spark: SparkSession, namespace: str, root: str) -> None:
    """Create a namespace stored under ``root`` unless it exists."""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{root.rstrip('/')}/{namespace}.db'")


def open_namespace(spark: SparkSession, namespace: str, root: str) -> None:
    """Make a namespace name the tables stored under ``root``, also those of earlier sessions.

    Within a session's own catalog, a namespace that named another lake's folder is pointed at this
    one; that lake's tables keep their files, and tables stored elsewhere keep their names too. A
    metastore that others share is never pointed elsewhere: there, a second lake raises an error.
    Tables whose last write was stopped are left out until they are written again.
    """
    location = f"{root.rstrip('/')}/{namespace}.db"
    if spark.catalog.databaseExists(namespace):
        before = spark.catalog.getDatabase(namespace).locationUri
        if _same_path(spark, before, location):
            return
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            raise RuntimeError(f"{namespace} names the tables in {before}; use another metastore for {location}")
        for table in spark.catalog.listTables(namespace):
            name = f"`{namespace}`.`{table.name}`"
            if table.tableType == "EXTERNAL" and _same_path(spark, table_folder(spark, name), f"{before}/{table.name}"):
                spark.sql(f"DROP TABLE {name}")
        spark.sql(f"ALTER NAMESPACE `{namespace}` SET LOCATION '{location}'")
    ensure_namespace(spark, namespace, root)
    for folder in finished_folders(spark, f"{location}/*"):
        name = f"`{namespace}`.`{folder.rsplit('/', 1)[1]}`"
        if spark.catalog.tableExists(name):
            raise RuntimeError(f"{name} names a table in {table_folder(spark, name)}, not the one in {folder}")
        spark.catalog.createTable(name, folder, "parquet")
        if partition_columns(spark, name):
            spark.catalog.recoverPartitions(name)


def _same_path(spark: SparkSession, one: str, other: str) -> bool:
    """Whether two paths are the same folder; either may leave out the file system it is on."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(one).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(path(one)).equals(files.makeQualified(path(other)))


def table_folder(spark: SparkSession, name: str) -> str:
    """The folder that holds a stored table's files."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'")
    return described.first()["data_type"].rstrip("/")


def with_day_layout(df: DataFrame, day_of_column: str | None) -> tuple[DataFrame, list[str]]:
    """Add the hidden day column for a day layout; return the frame and its partition columns."""
    if not day_of_column:
        return df, []
    hidden = day_column(day_of_column)
    return df.withColumn(hidden, day_of(day_of_column)).hint("rebalance", hidden), [hidden]


def replace_table(df: DataFrame, name: str, day_of_column: str | None = None, keep_files: bool = False) -> None:
    """Create or fully replace a table, optionally laid out by the day of a timestamp column.

    Rerunning with the same input gives the same table, so a stopped load is recovered by
    running it again.  The input must not read the table it replaces.  With ``keep_files``
    the files outlive the table's name, as do those of a table an earlier session stored.
    """
    spark = df.sparkSession
    namespace, table = name.split(".")
    folder = f"{spark.catalog.getDatabase(namespace).locationUri.rstrip('/')}/{table}"
    managed = spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED"
    laid_out, parts = with_day_layout(df, day_of_column)
    writer = laid_out.write.mode("overwrite").format("parquet").option("compression", COMPRESSION)
    if parts:
        writer = writer.partitionBy(*parts)
    if keep_files or (not managed and path_exists(spark, folder)):
        writer = writer.option("path", folder)
    writer.saveAsTable(name)


def append_table(spark: SparkSession, df: DataFrame, name: str, schema: T.StructType | str) -> None:
    """Create a typed table if absent, then append the rows of ``df`` to it."""
    ddl = schema if isinstance(schema, str) else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet")
    target_cols = spark.table(name).columns
    df.select(*target_cols).write.mode("append").insertInto(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A stored table without its hidden layout columns."""
    df = spark.table(name)
    return df.select(*[c for c in df.columns if not is_hidden(c)])


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Columns of a stored table in order, with simple type names and partition transforms.

    ``partition_transform`` is 'day' for a column laid out by day, 'identity' for a plain
    partition column and NULL otherwise.  Hidden layout columns are not listed.
    """
    parts = set(partition_columns(spark, name))
    rows = []
    visible = [f for f in spark.table(name).schema.fields if not is_hidden(f.name)]
    for i, f in enumerate(visible, start=1):
        transform = "day" if day_column(f.name) in parts else ("identity" if f.name in parts else None)
        rows.append((i, f.name, f.dataType.simpleString(), transform))
    schema = "ordinal int, col_name string, data_type string, partition_transform string"
    return spark.createDataFrame(rows, schema)


def list_tables(spark: SparkSession, namespaces) -> DataFrame:
    """One row per table of each namespace: namespace, table_name."""
    frames = [
        spark.sql(f"SHOW TABLES IN `{ns}`").where(~F.col("isTemporary")).select(
            F.lit(ns).alias("namespace"), F.col("tableName").alias("table_name")
        )
        for ns in namespaces
    ]
    return reduce(DataFrame.unionByName, frames)


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a table and, for a managed table, its data."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_namespace(spark: SparkSession, namespace: str) -> None:
    """Remove an empty namespace; fails while it still holds tables."""
    spark.sql(f"DROP NAMESPACE `{namespace}` RESTRICT")


def add_column(spark: SparkSession, name: str, column: str, data_type: str) -> None:
    """Add a nullable column without rewriting data files; old rows read it as NULL.

    A column whose name exists (case-insensitively) is rejected.
    """
    existing = {c.lower() for c in spark.table(name).columns}
    if column.lower() in existing:
        raise ValueError(f"column {column} already exists in {name}")
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS (`{column}` {data_type})")


def export_sample(df: DataFrame, path: str, n: int, order_by) -> None:
    """Overwrite a plain Parquet folder with the first ``n`` rows in the stated order.

    Spark takes a distributed top-n (each task keeps at most ``n`` rows), so ``n`` bounds
    what reaches the final task.
    """
    df.orderBy(*order_by).limit(n).write.mode("overwrite").parquet(path)


def table_counts(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """Row counts of stored tables, counted once now: ``{label: table}`` → (table_name, row_count)."""
    frames = [
        spark.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("table_name"), "row_count"
        )
        for label, table in names.items()
    ]
    rows = [tuple(r) for r in reduce(DataFrame.unionByName, frames).collect()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")
