"""Typed readings of text leaves: integers, dates and UTC instants.

Lake and landing leaves are all text.  Each reader here is a pure column
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def parse_int(text: Column) -> Column:
    """Base-10 integer with an optional sign; null, other text or overflow give null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_int_strict(text: Column, what: str) -> Column:
    """Like :func:`parse_int`, but non-integer text fails the job that evaluates it."""
    parsed = parse_int(text)
    return F.when(text.isNull(), F.lit(None).cast("bigint")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), text)).cast("bigint")
    )


def date_prefix(text: Column) -> Column:
    """The calendar date written in the first ten characters (``yyyy-MM-dd``), else null."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(DATE_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def utc_instant(text: Column) -> Column:
    """An instant from ``yyyy-MM-ddTHH:mm:ssZ`` text, read as UTC whatever the session time zone."""
    return F.when(
        text.rlike(INSTANT_PATTERN),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def epoch_seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)
