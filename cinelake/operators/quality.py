"""Declarative data-quality checks that run on Spark.

Single checks return the violating rows or keys (a check passes when there are none).
A suite evaluates a list of checks on one table in one pass: every row-level check
becomes a ``count_if`` inside one aggregate, folded into the grouped aggregate of the
first uniqueness check when there is one.  Only one summary row per check reaches the
driver; the table itself is never collected.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.functions.columns import day_of, is_known_event_type

ROW_LEVEL = ("not_null", "accepted_values", "between")


@dataclass(frozen=True)
class Check:
    """One declared check.

    kind is one of row_count, not_null, unique, accepted_values, between, relationships.
    ``row_condition`` limits a between check to rows where it is true; ``parent`` and
    ``field`` name the parent side of a relationships check.
    """

    kind: str
    column: str | None = None
    values: tuple = ()
    min_value: float | None = None
    max_value: float | None = None
    row_condition: Column | None = field(default=None, compare=False)
    parent: DataFrame | None = field(default=None, compare=False)
    field: str | None = None


def _col(name: str) -> Column:
    return F.col(name)


def _outside(column: Column, lo, hi) -> Column:
    """True when a non-NULL value lies outside the inclusive range; NaN is outside."""
    inside = F.lit(True)
    if lo is not None:
        inside = inside & (column >= F.lit(lo))
    if hi is not None:
        inside = inside & (column <= F.lit(hi))
    return ~inside | F.isnan(column.cast("double"))


def evaluated_condition(check: Check) -> Column:
    """Rows a row-level check looks at."""
    c = _col(check.column)
    if check.kind == "not_null":
        return F.lit(True)
    base = c.isNotNull()
    if check.row_condition is not None:
        base = base & F.coalesce(check.row_condition, F.lit(False))
    return base


def failing_condition(check: Check) -> Column:
    """Rows that violate a row-level check."""
    c = _col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "accepted_values":
        return evaluated_condition(check) & ~c.isin(*check.values)
    if check.kind == "between":
        return evaluated_condition(check) & _outside(c, check.min_value, check.max_value)
    raise ValueError(f"{check.kind} is not a row-level check")


# ---------------------------------------------------------------------------
# Single checks, returning what violates them.


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.where(_col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value held by more than one row, with its row count ``n``."""
    return (
        df.where(_col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each distinct non-NULL value outside the accepted list (exact match), with its count ``n``."""
    return (
        df.where(failing_condition(Check("accepted_values", column, tuple(values))))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_field: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row.

    An anti join: Spark broadcasts the parent keys when the runtime size check allows it,
    and otherwise shuffles both sides, with adaptive execution splitting a hot child key.
    """
    keys = parent.select(F.col(parent_field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(_col(column).isNotNull()).join(
        keys, _col(column) == F.col("_parent_key"), "left_anti"
    )


def check_between(
    df: DataFrame, column: str, min_value=None, max_value=None, row_condition: Column | None = None
) -> DataFrame:
    """Rows meeting the condition whose non-NULL value lies outside the inclusive range."""
    return df.where(failing_condition(Check("between", column, (), min_value, max_value, row_condition)))


def check_row_count(df: DataFrame, min_value: int = 1, max_value: int = 100000) -> DataFrame:
    """One row: the table's row count and whether it lies in the inclusive range."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", F.col("row_count").between(min_value, max_value).alias("success")
    )


def check_mostly(df: DataFrame, check: Check, mostly: float = 1.0) -> DataFrame:
    """Pass a row-level check when at least ``mostly`` of the evaluated rows conform.

    One row: evaluated, failures, conforming_fraction (1.0 when nothing is evaluated)
    and success.
    """
    return df.agg(
        F.count_if(evaluated_condition(check)).alias("evaluated"),
        F.count_if(failing_condition(check)).alias("failures"),
    ).select(
        "evaluated",
        "failures",
        F.coalesce(
            F.try_divide((F.col("evaluated") - F.col("failures")).cast("double"), F.col("evaluated")),
            F.lit(1.0),
        ).alias("conforming_fraction"),
    ).withColumn("success", F.col("conforming_fraction") >= F.lit(mostly))


# ---------------------------------------------------------------------------
# Suites.


def _check_row(seq: int, check: Check, failures: Column, name: str) -> Column:
    return F.struct(
        F.lit(seq).cast("int").alias("seq"),
        F.lit(name).alias("check_name"),
        F.lit(check.column).cast("string").alias("column_name"),
        F.coalesce(failures, F.lit(0)).cast("bigint").alias("failures"),
    )


def suite_results(df: DataFrame, checks: Sequence[Check], names: Sequence[str] | None = None) -> DataFrame:
    """Evaluate checks on one table: one row per check (seq, check_name, column_name, failures, success).

    Row-level checks and the row count share one aggregate.  The first uniqueness check
    groups by its column and carries the row-level counts along as partial sums, so the
    table is scanned once; further uniqueness and relationship checks add one aggregate
    or anti join each.
    """
    names = list(names) if names is not None else [c.kind for c in checks]
    row_level = [(i, c) for i, c in enumerate(checks) if c.kind in ROW_LEVEL]
    uniques = [(i, c) for i, c in enumerate(checks) if c.kind == "unique"]
    partial = [F.count_if(failing_condition(c)).alias(f"_f{i}") for i, c in row_level]

    if uniques:
        first_i, first = uniques[0]
        key = first.column
        grouped = df.groupBy(_col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"), *partial)
        summary = grouped.agg(
            F.sum("_n").alias("_rows"),
            F.sum(F.when(F.col("_k").isNotNull() & (F.col("_n") > 1), F.col("_n")).otherwise(0)).alias(
                f"_f{first_i}"
            ),
            *[F.sum(f"_f{i}").alias(f"_f{i}") for i, _ in row_level],
        )
        in_summary = {first_i} | {i for i, _ in row_level}
    else:
        summary = df.agg(F.count(F.lit(1)).alias("_rows"), *partial)
        in_summary = {i for i, _ in row_level}

    structs = []
    for i, c in enumerate(checks):
        if c.kind == "row_count":
            lo = c.min_value if c.min_value is not None else 0
            hi = c.max_value
            rows = F.coalesce("_rows", F.lit(0))
            ok = rows >= F.lit(lo)
            if hi is not None:
                ok = ok & (rows <= F.lit(hi))
            structs.append(_check_row(i + 1, c, F.when(ok, 0).otherwise(1), names[i]))
        elif i in in_summary:
            structs.append(_check_row(i + 1, c, F.col(f"_f{i}"), names[i]))
    parts = [summary.select(F.inline(F.array(*structs)))] if structs else []

    for i, c in uniques[1:]:
        dup = check_unique(df, c.column).agg(F.sum("n").alias("_f"))
        parts.append(dup.select(F.inline(F.array(_check_row(i + 1, c, F.col("_f"), names[i])))))
    for i, c in enumerate(checks):
        if c.kind == "relationships":
            orphans = check_relationships(df, c.column, c.parent, c.field).agg(F.count(F.lit(1)).alias("_f"))
            parts.append(orphans.select(F.inline(F.array(_check_row(i + 1, c, F.col("_f"), names[i])))))

    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("success", F.col("failures") == 0)


def validate_suite(df: DataFrame, checks: Sequence[Check], names: Sequence[str] | None = None) -> DataFrame:
    """Suite results plus ``suite_success``, true on every row when all checks pass."""
    everything = Window.partitionBy()
    return suite_results(df, checks, names).withColumn(
        "suite_success", F.bool_and("success").over(everything)
    ).orderBy("seq")


def event_table_suite() -> list[Check]:
    """The declared checks of the raw playback events table."""
    return [
        Check("row_count", min_value=1, max_value=10**12),
        Check("not_null", "event_id"),
        Check("unique", "event_id"),
        Check("accepted_values", "event_type", ("play", "pause", "seek", "complete")),
        Check("between", "position_seconds", min_value=0, max_value=7200),
    ]


def engagement_expectations() -> list[Check]:
    """The four expectations gating the gold engagement table."""
    rated = F.col("avg_rating").isNotNull() & ~F.isnan(F.col("avg_rating"))
    return [
        Check("row_count", min_value=1, max_value=100000),
        Check("not_null", "movie_id"),
        Check("between", "completion_rate", min_value=0, max_value=1),
        Check("between", "avg_rating", min_value=0.5, max_value=5.0, row_condition=rated),
    ]


def gate_engagement(engagement: DataFrame) -> DataFrame:
    """One row per expectation: expectation, column_name, failures, success."""
    return suite_results(engagement, engagement_expectations()).select(
        F.col("check_name").alias("expectation"), "column_name", "failures", "success", "seq"
    ).orderBy("seq").drop("seq")


def mart_assertions(tables: dict[str, DataFrame]) -> list[tuple[str, Check]]:
    """The nineteen declared assertions over the silver and gold tables."""
    event_types = ("play", "pause", "seek", "complete")
    return [
        ("dim_movie", Check("not_null", "movie_id")),
        ("dim_movie", Check("unique", "movie_id")),
        ("dim_movie", Check("between", "release_year", min_value=1900, max_value=2030)),
        ("dim_user", Check("not_null", "user_id")),
        ("dim_user", Check("unique", "user_id")),
        ("fact_rating", Check("between", "rating", min_value=0.5, max_value=5.0)),
        (
            "fact_rating",
            Check("relationships", "movie_id", parent=tables["dim_movie"], field="movie_id"),
        ),
        ("fact_playback_event", Check("not_null", "event_id")),
        ("fact_playback_event", Check("unique", "event_id")),
        ("fact_playback_event", Check("accepted_values", "event_type", event_types)),
        ("movie_engagement", Check("not_null", "movie_id")),
        ("movie_engagement", Check("unique", "movie_id")),
        ("movie_engagement", Check("between", "completion_rate", min_value=0, max_value=1)),
        ("movie_engagement", Check("between", "avg_rating", min_value=0.5, max_value=5.0)),
        ("daily_active_users", Check("not_null", "activity_date")),
        ("daily_active_users", Check("unique", "activity_date")),
        ("daily_active_users", Check("not_null", "active_users")),
        ("top_titles", Check("not_null", "movie_id")),
        ("top_titles", Check("unique", "movie_id")),
    ]


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Run the nineteen assertions: one row per (table_name, check_name, column_name)."""
    assertions = mart_assertions(tables)
    by_table: dict[str, list[Check]] = {}
    for table, check in assertions:
        by_table.setdefault(table, []).append(check)
    out = None
    for table, checks in by_table.items():
        res = suite_results(tables[table], checks).select(
            F.lit(table).alias("table_name"), "check_name", "column_name", "failures", "success"
        )
        out = res if out is None else out.unionByName(res)
    return out


ID_TALLIES = ("n", "bad_type", "null_user", "bad_position", "late")


def tally_ids(events: DataFrame) -> DataFrame:
    """Per batch date and event id: rows, and how many of them have each fault."""
    return events.groupBy("date", "event_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_type").isNotNull() & ~is_known_event_type("event_type")).alias("bad_type"),
        F.count_if(F.col("user_id").isNull()).alias("null_user"),
        F.count_if(
            F.col("position_seconds").isNull() | ~F.col("position_seconds").between(0, 7200)
        ).alias("bad_position"),
        F.count_if(day_of("event_ts") < F.col("date")).alias("late"),
    )


def batch_quality(events: DataFrame) -> DataFrame:
    """Quality counts per batch date of raw events.

    rows; null_event_id; repeated_event_id (rows whose non-NULL id occurs more than once
    in the batch); bad_event_type (non-NULL type outside the four); null_user;
    bad_position (NULL or outside 0..7200); late_rows (event day before the batch date).
    Rows are first counted per (date, event id), so a repeated id collapses before the
    shuffle.
    """
    return quality_of_tallies(tally_ids(events))


def quality_of_tallies(per_id: DataFrame) -> DataFrame:
    """The report of ``batch_quality`` from one row per batch date and event id."""
    zero = F.lit(0).cast("bigint")
    return per_id.groupBy("date").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("event_id").isNull(), F.col("n")).otherwise(zero)).cast("bigint").alias("null_event_id"),
        F.sum(F.when(F.col("event_id").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(zero))
        .cast("bigint")
        .alias("repeated_event_id"),
        F.sum("bad_type").cast("bigint").alias("bad_event_type"),
        F.sum("null_user").cast("bigint").alias("null_user"),
        F.sum("bad_position").cast("bigint").alias("bad_position"),
        F.sum("late").cast("bigint").alias("late_rows"),
    )


# Reference SQL (DuckDB dialect) for the single checks as applied to the raw tables.
CHECK_NOT_NULL_SQL = "SELECT * FROM playback_events WHERE user_id IS NULL"

CHECK_UNIQUE_SQL = """
SELECT event_id, CAST(count(*) AS BIGINT) AS n FROM playback_events
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT event_type, CAST(count(*) AS BIGINT) AS n FROM playback_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('play', 'pause', 'seek', 'complete')
GROUP BY event_type
"""

CHECK_RELATIONSHIPS_SQL = """
SELECT r.* FROM ratings r
WHERE r.rating IS NOT NULL AND r.movieId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.movieId = r.movieId)
"""

CHECK_BETWEEN_SQL = """
SELECT * FROM ratings
WHERE rating IS NOT NULL AND (isnan(rating) OR rating < 0.5 OR rating > 5.0)
"""

CHECK_ROW_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, count(*) BETWEEN 1 AND 100000 AS success FROM movies
"""

CHECK_MOSTLY_SQL = """
WITH c AS (
  SELECT CAST(count(*) FILTER (WHERE rating IS NOT NULL) AS BIGINT) AS evaluated,
         CAST(count(*) FILTER (WHERE rating IS NOT NULL
                               AND (isnan(rating) OR rating < 0.5 OR rating > 5.0)) AS BIGINT) AS failures
  FROM ratings
)
SELECT evaluated, failures,
       CASE WHEN evaluated = 0 THEN 1.0
            ELSE CAST(evaluated - failures AS DOUBLE) / evaluated END AS conforming_fraction,
       (CASE WHEN evaluated = 0 THEN 1.0
             ELSE CAST(evaluated - failures AS DOUBLE) / evaluated END) >= 0.999 AS success
FROM c
"""

BATCH_QUALITY_SQL = """
WITH k AS (SELECT "date", event_id, count(*) AS n FROM playback_events GROUP BY 1, 2)
SELECT e."date",
       CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE e.event_id IS NULL) AS BIGINT) AS null_event_id,
       CAST(count(*) FILTER (WHERE e.event_id IS NOT NULL AND k.n > 1) AS BIGINT) AS repeated_event_id,
       CAST(count(*) FILTER (WHERE e.event_type IS NOT NULL
            AND e.event_type NOT IN ('play', 'pause', 'seek', 'complete')) AS BIGINT) AS bad_event_type,
       CAST(count(*) FILTER (WHERE e.user_id IS NULL) AS BIGINT) AS null_user,
       CAST(count(*) FILTER (WHERE e.position_seconds IS NULL
            OR e.position_seconds < 0 OR e.position_seconds > 7200) AS BIGINT) AS bad_position,
       CAST(count(*) FILTER (WHERE CAST(e.event_ts AS DATE) < e."date") AS BIGINT) AS late_rows
FROM playback_events e
LEFT JOIN k ON k."date" = e."date" AND k.event_id IS NOT DISTINCT FROM e.event_id
GROUP BY e."date"
"""

VALIDATE_SUITE_SQL = """
WITH k AS (SELECT event_id, count(*) AS n FROM playback_events GROUP BY event_id),
f AS (
  SELECT 1 AS seq, 'row_count' AS check_name, CAST(NULL AS VARCHAR) AS column_name,
         CAST(CASE WHEN (SELECT count(*) FROM playback_events) BETWEEN 1 AND 1000000000000
                   THEN 0 ELSE 1 END AS BIGINT) AS failures
  UNION ALL
  SELECT 2, 'not_null', 'event_id',
         CAST((SELECT count(*) FROM playback_events WHERE event_id IS NULL) AS BIGINT)
  UNION ALL
  SELECT 3, 'unique', 'event_id',
         CAST((SELECT coalesce(sum(n), 0) FROM k WHERE event_id IS NOT NULL AND n > 1) AS BIGINT)
  UNION ALL
  SELECT 4, 'accepted_values', 'event_type',
         CAST((SELECT count(*) FROM playback_events WHERE event_type IS NOT NULL
               AND event_type NOT IN ('play', 'pause', 'seek', 'complete')) AS BIGINT)
  UNION ALL
  SELECT 5, 'between', 'position_seconds',
         CAST((SELECT count(*) FROM playback_events WHERE position_seconds IS NOT NULL
               AND (position_seconds < 0 OR position_seconds > 7200)) AS BIGINT)
)
SELECT CAST(seq AS INTEGER) AS seq, check_name, column_name, failures, failures = 0 AS success,
       bool_and(failures = 0) OVER () AS suite_success
FROM f
"""
