"""Column expressions used across the package."""

from pagetally.functions.hours import (
    hour_label,
    hour_label_from_clean_file,
    hour_label_from_file,
    hour_number,
    is_page_dump,
    next_hour_label,
    padded_hour,
    parse_hour,
    try_parse_hour,
)
from pagetally.functions.text import (
    EXCLUDED_WORDS,
    contains_any,
    is_int64,
    language_of,
    tokens,
)

__all__ = [
    "EXCLUDED_WORDS",
    "contains_any",
    "hour_label",
    "hour_label_from_clean_file",
    "hour_label_from_file",
    "hour_number",
    "is_int64",
    "is_page_dump",
    "language_of",
    "next_hour_label",
    "padded_hour",
    "parse_hour",
    "tokens",
    "try_parse_hour",
]
