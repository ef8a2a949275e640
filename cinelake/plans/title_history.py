"""The history of catalog titles over successive full exports: what each was called, and when.

Each merged export has a folder of its own, named by its date. It holds the runs that ended with
that export and all runs still open after it, so a merge reads and writes one catalog's worth of
rows however long the history is, and merging the latest export again replaces its folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import finished_folders

RUN = "movie_id bigint, title string, genres string, valid_from date, valid_to date"


def _merges(spark: SparkSession, root: str) -> dict[dt.date, str]:
    folders = finished_folders(spark, f"{root.rstrip('/')}/export=*")
    return {dt.date.fromisoformat(f.rsplit("=", 1)[1]): f for f in folders}


def one_line_per_title(movies: DataFrame) -> DataFrame:
    """``(movie_id, title, genres)``: of several lines for one id the first title, then the first genres; nulls last."""
    nulls_last = F.struct(F.col("title").isNull(), "title", F.col("genres").isNull(), "genres")
    first = F.min_by(F.struct("title", "genres"), nulls_last)
    lines = movies.where("movieId IS NOT NULL").groupBy(F.col("movieId").alias("movie_id")).agg(first.alias("line"))
    return lines.select("movie_id", "line.*")


def merge_export(spark: SparkSession, movies: DataFrame, exported: dt.date, root: str) -> None:
    """Merge a full catalog export of a given date into the history stored at ``root``.

    A title keeps its run while its title and genres stay the same. A changed or missing title ends
    it; a changed or returning one begins another. Exports are merged in the order of their dates;
    only the latest may be merged again.
    """
    merges = _merges(spark, root)
    if merges and exported < max(merges):
        raise ValueError(f"the export of {max(merges)} is merged already; {exported} comes too late")
    earlier = [folder for date, folder in sorted(merges.items()) if date < exported]
    runs = spark.read.schema(RUN).parquet(earlier[-1]) if earlier else spark.createDataFrame([], RUN)
    open_runs = runs.where("valid_to IS NULL").select("movie_id", F.struct("title", "genres").alias("was"), "valid_from")
    lines = one_line_per_title(movies).select("movie_id", F.struct("title", "genres").alias("now"))

    both = open_runs.join(lines, "movie_id", "full")
    same = F.col("was").eqNullSafe(F.col("now"))
    today, never = F.lit(exported), F.lit(None).cast("date")
    run = lambda state, since, until: F.struct(f"{state}.title", f"{state}.genres", since.alias("valid_from"), until.alias("valid_to"))
    kept = F.when(F.col("was").isNotNull(), run("was", F.col("valid_from"), F.when(~same, today)))
    begun = F.when(F.col("now").isNotNull() & ~same, run("now", today, never))
    after = both.select("movie_id", F.explode(F.array_compact(F.array(kept, begun))).alias("run")).select("movie_id", "run.*")
    after.write.mode("overwrite").parquet(f"{root.rstrip('/')}/export={exported}")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All runs: ``(movie_id, title, genres, valid_from, valid_to)``; ``valid_to`` is null while a run is open."""
    merges = _merges(spark, root)
    if not merges:
        return spark.createDataFrame([], RUN)
    latest = spark.read.schema(RUN).parquet(merges[max(merges)]).where("valid_to IS NULL")
    return spark.read.schema(RUN).parquet(*merges.values()).where("valid_to IS NOT NULL").union(latest)


def titles_as_of(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    """``(movie_id, title, genres)`` as they were on a day."""
    held = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return read_history(spark, root).where(held).select("movie_id", "title", "genres")
