"""Column-level functions: instant parsing, local calendar parts, safe numbers, names."""

from quaystar.functions.numeric import clamp_lower_bound, percentage, try_number
from quaystar.functions.text import normalised_name
from quaystar.functions.timeparse import (
    INSTANT_TEXT_FORMAT,
    INSTANT_TEXT_PATTERN,
    LOCAL_ZONE,
    calendar_parts,
    hours_between,
    is_valid_instant_text,
    local_day,
    local_wall_clock,
    parse_instant,
    text_day,
)

__all__ = [
    "INSTANT_TEXT_FORMAT",
    "INSTANT_TEXT_PATTERN",
    "LOCAL_ZONE",
    "calendar_parts",
    "clamp_lower_bound",
    "hours_between",
    "is_valid_instant_text",
    "local_day",
    "local_wall_clock",
    "normalised_name",
    "parse_instant",
    "percentage",
    "text_day",
    "try_number",
]
