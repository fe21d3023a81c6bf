"""Column expressions: durations, typed parsing of text leaves and text normalisation."""

from vidlake.functions.durations import duration_clock, duration_seconds, is_clock_duration
from vidlake.functions.parsing import date_prefix, parse_int, parse_int_strict, utc_instant
from vidlake.functions.text import (
    normalize_name,
    normalize_spaced_text,
    strip_space,
    unescape_comment_html,
    words,
)

__all__ = [
    "date_prefix",
    "duration_clock",
    "duration_seconds",
    "is_clock_duration",
    "normalize_name",
    "normalize_spaced_text",
    "parse_int",
    "parse_int_strict",
    "strip_space",
    "unescape_comment_html",
    "utc_instant",
    "words",
]
