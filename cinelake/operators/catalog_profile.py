"""Profiles of the user tags and external links that the catalog export ships with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalized_tag(tag: Column | str) -> Column:
    """Tag text compared case-insensitively, with runs of white space collapsed and ends trimmed."""
    col = F.col(tag) if isinstance(tag, str) else tag
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))


def tag_profile(tags: DataFrame) -> DataFrame:
    """Per title and normalized tag: uses, distinct taggers and the most used spelling.

    Spellings are counted per (title, tag, spelling) first, so one title holding most tags
    is aggregated in parts before its rows meet; ties between spellings go to the
    alphabetically first.
    """
    spelled = (
        tags.where(F.col("tag").isNotNull() & F.col("movieId").isNotNull())
        .withColumn("norm", normalized_tag("tag"))
        .where(F.col("norm") != "")
        .groupBy("movieId", "norm", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    taggers = (
        tags.where(F.col("tag").isNotNull() & F.col("movieId").isNotNull())
        .withColumn("norm", normalized_tag("tag"))
        .groupBy("movieId", "norm")
        .agg(F.count_distinct("userId").alias("taggers"))
    )
    best = spelled.groupBy("movieId", "norm").agg(
        F.sum("n").alias("uses"),
        F.min_by("tag", F.struct(-F.col("n"), F.col("tag"))).alias("label"),
    )
    return best.join(taggers, ["movieId", "norm"]).select(
        F.col("movieId").alias("movie_id"),
        F.col("norm").alias("tag"),
        "label",
        F.col("uses").cast("bigint").alias("uses"),
        F.col("taggers").cast("bigint").alias("taggers"),
    )


def link_coverage(movies: DataFrame, links: DataFrame) -> DataFrame:
    """One row: catalog titles, titles with a link row, titles with a second external id, links to no title."""
    titles = movies.where(F.col("movieId").isNotNull()).select("movieId").distinct().withColumn("_in_catalog", F.lit(True))
    linked = links.select("movieId", F.col("tmdbId").isNotNull().alias("_has_tmdb"), F.lit(True).alias("_linked"))
    both = titles.join(linked, "movieId", "full_outer")
    return both.agg(
        F.count_if(F.col("_in_catalog")).alias("catalog_titles"),
        F.count_if(F.col("_in_catalog") & F.col("_linked")).alias("linked_titles"),
        F.count_if(F.col("_in_catalog") & F.col("_has_tmdb")).alias("with_tmdb"),
        F.count_if(F.col("_in_catalog").isNull() & F.col("_linked")).alias("orphan_links"),
    )


# Reference SQL (DuckDB dialect) for the profiles above.
TAG_PROFILE_SQL = r"""
WITH t AS (
  SELECT movieId, userId, tag, lower(trim(regexp_replace(tag, '\s+', ' ', 'g'))) AS norm
  FROM tags WHERE tag IS NOT NULL AND movieId IS NOT NULL
), s AS (
  SELECT movieId, norm, tag, count(*) AS n FROM t WHERE norm <> '' GROUP BY 1, 2, 3
), b AS (
  SELECT movieId, norm, sum(n) AS uses, arg_min(tag, (-n, tag)) AS label FROM s GROUP BY 1, 2
), u AS (
  SELECT movieId, norm, count(DISTINCT userId) AS taggers FROM t GROUP BY 1, 2
)
SELECT b.movieId AS movie_id, b.norm AS tag, b.label,
       CAST(b.uses AS BIGINT) AS uses, CAST(u.taggers AS BIGINT) AS taggers
FROM b JOIN u USING (movieId, norm)
"""

LINK_COVERAGE_SQL = """
WITH c AS (SELECT DISTINCT movieId FROM movies WHERE movieId IS NOT NULL)
SELECT CAST((SELECT count(*) FROM c) AS BIGINT) AS catalog_titles,
       CAST((SELECT count(*) FROM c JOIN links l USING (movieId)) AS BIGINT) AS linked_titles,
       CAST((SELECT count(*) FROM c JOIN links l USING (movieId) WHERE l.tmdbId IS NOT NULL) AS BIGINT) AS with_tmdb,
       CAST((SELECT count(*) FROM links l WHERE l.movieId NOT IN (SELECT movieId FROM c)) AS BIGINT) AS orphan_links
"""
