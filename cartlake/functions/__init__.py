"""Column expressions shared by every layer."""

from cartlake.functions.calendar import calendar_attributes, date_key, date_of_key, is_real_time
from cartlake.functions.parse import (
    is_amount,
    parse_amount,
    parse_count,
    parse_timestamp,
    parse_whole_number,
)
from cartlake.functions.text import (
    blank_to_null,
    greatest_spelling,
    match_key,
    normalized_label,
    trimmed,
    utf16_length,
)

__all__ = [
    "blank_to_null",
    "calendar_attributes",
    "date_key",
    "date_of_key",
    "greatest_spelling",
    "is_amount",
    "is_real_time",
    "match_key",
    "normalized_label",
    "parse_amount",
    "parse_count",
    "parse_timestamp",
    "parse_whole_number",
    "trimmed",
    "utf16_length",
]
