"""How rows are dealt to the files of a write."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deal_to_files(rows: DataFrame, files: DataFrame, count: str) -> DataFrame:
    """Deal rows to one task per file, so that no task gets more than one file's rows.

    ``files`` has one row per group of rows: its key columns, also found in ``rows``, and the number of
    files it gets in ``count``. A group's rows are spread over its files by hash. Tasks, and with
    them file names, follow the order of the keys. The groups pass through the driver, so they must be few.
    """
    keys = [c for c in files.columns if c != count]
    numbered, first = [], 0
    for group in files.orderBy(*keys).collect():
        numbered.append((*[group[k] for k in keys], first, group[count]))
        first += group[count]
    kinds = [f"`_of_{k}` {files.schema[k].dataType.simpleString()}" for k in keys]
    groups = rows.sparkSession.createDataFrame(numbered, ", ".join([*kinds, "_first int", "_files int"]))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    file = F.col("_first") + F.pmod(F.xxhash64(*[c for c in rows.columns if c not in keys]), F.col("_files"))
    return rows.join(F.broadcast(groups), same).repartitionById(max(first, 1), file.cast("int")).select(*rows.columns)
