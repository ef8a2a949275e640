"""Column expressions shared by the models, reports and checks."""

from cinelake.functions.columns import (
    DEVICES,
    EVENT_TYPES,
    day_of,
    is_known_event_type,
    release_year,
    round_half_even,
    split_genres,
    strip_quotes_prefix,
)

__all__ = [
    "DEVICES",
    "EVENT_TYPES",
    "day_of",
    "is_known_event_type",
    "release_year",
    "round_half_even",
    "split_genres",
    "strip_quotes_prefix",
]
