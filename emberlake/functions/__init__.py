"""Scalar and aggregate column expressions, all JVM-side built-ins."""

from emberlake.functions.measures import NUMBER_TEXT, SPECIAL_NUMBER_TEXT, is_number_text, parse_measure
from emberlake.functions.timeparts import (
    ISO_INSTANT_TEXT,
    day_folders,
    day_start,
    iso_instant,
    is_iso_instant_text,
    key_date,
    utc_date,
)

__all__ = [
    "ISO_INSTANT_TEXT",
    "NUMBER_TEXT",
    "SPECIAL_NUMBER_TEXT",
    "day_folders",
    "day_start",
    "is_iso_instant_text",
    "is_number_text",
    "iso_instant",
    "key_date",
    "parse_measure",
    "utc_date",
]
