"""Split raw playback events into rows fit for the fact table and quarantined rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions.columns import is_known_event_type


def quarantine_reason() -> Column:
    """Why an event cannot enter the fact table, or NULL when it can.

    A NULL event id wins over a bad event type; event types must match exactly.
    """
    return (
        F.when(F.col("event_id").isNull(), F.lit("null_event_id"))
        .when(~F.coalesce(is_known_event_type("event_type"), F.lit(False)), F.lit("bad_event_type"))
        .otherwise(F.lit(None).cast("string"))
    )


def with_reason(events: DataFrame) -> DataFrame:
    """Events with a ``reason`` column (NULL for clean rows)."""
    return events.withColumn("reason", quarantine_reason())


def split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reason); together they are exactly the input."""
    tagged = with_reason(events)
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return clean, quarantined


def store_split(events: DataFrame, root: str) -> tuple[str, str]:
    """Write clean rows to ``root/clean`` and quarantined rows to ``root/quarantined``; both paths."""
    paths = f"{root.rstrip('/')}/clean", f"{root.rstrip('/')}/quarantined"
    for part, path in zip(split_events(events), paths, strict=True):
        part.write.mode("overwrite").parquet(path)
    return paths


# Reference SQL (DuckDB dialect) for the quarantined rows of the raw events.
QUARANTINE_PLAYBACK_EVENTS_SQL = """
SELECT *, CASE WHEN event_id IS NULL THEN 'null_event_id' ELSE 'bad_event_type' END AS reason
FROM playback_events
WHERE event_id IS NULL OR event_type IS NULL
   OR event_type NOT IN ('play', 'pause', 'seek', 'complete')
"""
