"""Text rules shared by the comment and name jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java regex with the UNICODE_CHARACTER_CLASS flag).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"
# A word: a maximal run of Unicode letters, combining marks and decimal digits.
WORD_SPLIT = r"[^\p{L}\p{M}\p{Nd}]+"

# HTML fragments the platform leaves in comment text, with what they stand for.
HTML_REPLACEMENTS = [("<br>", " "), ("&quot;", '"'), ("&#39;", "'"), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")]


def strip_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def fold_case(text: Column) -> Column:
    """Locale-independent lower case."""
    return F.lower(text)


def normalize_name(text: Column) -> Column:
    """Trimmed, lower-cased name; the key under which name-grouped reports merge channels."""
    return fold_case(strip_space(text))


def normalize_spaced_text(text: Column) -> Column:
    """Trimmed, with inner white-space runs collapsed to one space, lower-cased."""
    return fold_case(F.regexp_replace(strip_space(text), _SPACE_RUN, " "))


def unescape_comment_html(text: Column) -> Column:
    """Replace ``<br>`` with a space and decode the five entities the platform emits."""
    out = F.coalesce(text, F.lit(""))
    for raw, plain in HTML_REPLACEMENTS:
        out = F.replace(out, F.lit(raw), F.lit(plain))
    return out


def words(text: Column) -> Column:
    """Array of the words of a text, in order, empty strings removed."""
    return F.filter(F.split(text, WORD_SPLIT), lambda w: w != "")


def nonempty(text: Column) -> Column:
    """The text when it is neither null nor empty, else null."""
    return F.when(text != "", text)
