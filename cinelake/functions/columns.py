"""Native Column expressions; none of them runs Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four player event types and the four device classes, as the player emits them.
EVENT_TYPES = ("play", "pause", "seek", "complete")
DEVICES = ("tv", "mobile", "web", "tablet")

# A release year is four ASCII digits directly inside parentheses, as in "Name (1995)".
YEAR_IN_PARENS = r"\(([0-9]{4})\)"


def release_year(title: Column | str) -> Column:
    """First parenthesised four-digit group of a title as an int, else NULL.

    "Name (1984) (2001)" gives 1984; "Name (2006-2007)" and titles without a group give NULL.
    """
    return F.regexp_extract(F.col(title) if isinstance(title, str) else title, YEAR_IN_PARENS, 1).try_cast(
        "int"
    )


def split_genres(genres: Column | str) -> Column:
    """Genre list cut at every pipe character, pieces unchanged; NULL stays NULL."""
    return F.split(F.col(genres) if isinstance(genres, str) else genres, r"\|", -1)


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp (for naive timestamps, the wall-clock day)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def round_half_even(x: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties of the scaled value to the even neighbour."""
    scale = float(10**places)
    col = F.col(x) if isinstance(x, str) else x
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def strip_quotes_prefix(title: Column | str, width: int) -> Column:
    """Drop every leading and trailing double quote, then keep the first ``width`` characters."""
    col = F.col(title) if isinstance(title, str) else title
    return F.substring(F.btrim(col, F.lit('"')), 1, width)


def is_known_event_type(event_type: Column | str) -> Column:
    """True when the event type is exactly one of the four player types (case and spaces matter)."""
    col = F.col(event_type) if isinstance(event_type, str) else event_type
    return col.isin(*EVENT_TYPES)
