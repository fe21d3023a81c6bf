"""ISO 8601 video durations as clock text and as seconds, as column expressions.

Only text starting with ``PT`` (case-sensitive) is read.  From the start it takes
optional ``<digits>H``, ``<digits>M`` and ``<digits>S`` in that order; a missing
part is 0 and anything after the last matched part is ignored.  Parts do not
carry: ``PT90M`` is ``00:90:00`` and ``PT100H`` is ``100:00:00``.  Any other text
(``P0D``, ``P1DT2H``, ``pt1m``, empty, null) gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored at the start only: trailing text after the matched parts is ignored.
ISO_DURATION_PATTERN = r"^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?"


def _parts(duration: Column) -> tuple[Column, Column, Column]:
    def part(group: int) -> Column:
        text = F.regexp_extract(duration, ISO_DURATION_PATTERN, group)
        return F.coalesce(F.when(text != "", text.try_cast("bigint")), F.lit(0).cast("bigint"))

    return part(1), part(2), part(3)


def is_clock_duration(duration: Column) -> Column:
    """True when the text is a readable ``PT...`` duration."""
    return F.coalesce(duration.startswith("PT"), F.lit(False))


def duration_clock(duration: Column) -> Column:
    """``HH:MM:SS`` with each part padded to at least two digits, without carry."""
    h, m, s = _parts(duration)
    return F.when(is_clock_duration(duration), F.format_string("%02d:%02d:%02d", h, m, s))


def duration_seconds(duration: Column) -> Column:
    """Total seconds ``3600*h + 60*m + s``."""
    h, m, s = _parts(duration)
    return F.when(is_clock_duration(duration), h * 3600 + m * 60 + s)
