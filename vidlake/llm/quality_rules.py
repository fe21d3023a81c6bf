"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

Measures are columns over a text; a ``Rule`` bounds one measure, or its ratio to another, for
texts of at least so many words.  ``apply_rules`` adds the measures, the names of the failed
rules and the verdict.  There is no join, shuffle or user function, so the job runs at scan
speed and each row stands alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.llm.words import words

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Swedish, Polish, Turkish,
# Indonesian and Vietnamese.
STOP_WORDS = (
    "the of and to in is that it for was on are with be by at or from this an a as "
    "der die und den von zu das mit ist im für auf ein eine nicht des dem sich auch "
    "la le les et est pour dans au qui sur que une un du par plus "
    "el en y los se del las por con una no su lo como más de "
    "il di che è e per non sono i della nel "
    "o os do da em um uma não para ao "
    "het een van te dat zijn op voor "
    "och att det som är av på inte "
    "w z na nie się że jest "
    "ve bir bu için ile çok "
    "yang dan di ini itu dengan untuk "
    "và của là có không được cho"
).split()


@dataclass(frozen=True)
class Rule:
    """``low <= measure / per <= high`` must hold in texts of at least ``from_words`` words."""

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0


#: Texts that fail one of these are rejected whatever the other rules say.
BASE_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeats_itself", "n_repeat_words", per="n_words", high=0.2),
)

RULES = (
    Rule("long_words", "word_chars", per="n_words", low=2, high=15),
    Rule("symbols", "n_symbols", per="n_words", high=0.1),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    # Only words in Latin letters count: the list holds none of other scripts.
    Rule("few_stop_words", "n_stop_words", per="n_latin_words", low=0.04, from_words=50),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_latin_words", "n_stop_words")


def _repeat_words(found: Column) -> Column:
    """Words lying in a run of five words that the text holds twice or more.

    Each run becomes a 64-bit hash, built up from word pairs.  Only texts whose hashes aren't
    all different sort them, which brings equal runs together in O(n log n).
    """
    last = F.lit(2**30)

    # A one-element array binds a value to a name inside the expression, so it is computed once.
    def once(value: Column, use) -> Column:
        return F.transform(F.array(value), use)[0]

    def join(left: Column, right: Column, shift: int) -> Column:
        return F.zip_with(left, F.slice(right, shift + 1, last), lambda a, b: F.xxhash64(a, b))

    def repeats(runs: Column) -> Column:
        rows = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(
            once(once(rows, equal_neighbours), covered)
        )

    def equal_neighbours(rows: Column) -> Column:
        after = F.zip_with(rows, F.slice(rows, 2, last), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))
        at = once(after, lambda e: F.zip_with(rows, F.zip_with(e, F.concat(F.array(F.lit(False)), e), lambda x, y: x | y), _where))
        return F.sort_array(F.array_compact(at))

    def covered(at: Column) -> Column:
        steps = F.zip_with(at, F.slice(at, 2, last), lambda a, b: F.least(F.coalesce(b - a, F.lit(5)), F.lit(5)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    runs = once(found, lambda w: once(join(w, w, 1), lambda two: join(join(two, two, 2), w, 4)))
    return F.when(F.size(found) < 5, F.lit(0).cast("long")).otherwise(once(F.slice(runs, 1, F.size(found) - 4), repeats))


def _where(row: Column, equal: Column) -> Column:
    return F.when(equal, row["i"])


def measure(docs: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """Add the ``MEASURES`` of every whole text as long columns; a null text counts as empty.

    Columns of these names already in ``docs`` are replaced, so pass a ``prefix`` to keep them.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    kept = [c for c in docs.columns if c not in {prefix + m for m in MEASURES}]
    found, lines = "_found_words", "_found_lines"
    split = docs.withColumns(
        {found: words(F.col(text)), lines: F.filter(F.split(own, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))}
    )
    values = {
        "n_words": F.size(found),
        "word_chars": F.length(F.array_join(found, "")),
        "n_symbols": F.regexp_count(own, F.lit(f"[{SYMBOLS}]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(F.col(lines))),
        "n_repeat_words": _repeat_words(F.col(found)),
        "n_latin_words": F.regexp_count(own, F.lit(r"(?<![^\x20\x09-\x0D])[A-Za-z\u00C0-\u024F]")),
        "n_stop_words": F.size(F.filter(found, lambda w: w.isin([*STOP_WORDS, *map(str.capitalize, STOP_WORDS)]))),
    }
    # As one generated row the measures are computed once, also where a filter on the verdict follows.
    return split.select(*kept, F.inline(F.array(F.struct(*(v.cast("long").alias(prefix + k) for k, v in values.items())))))


def failed(rules: tuple[Rule, ...], prefix: str = "") -> Column:
    """Names of the rules that a measured text fails, in table order.

    A ratio to zero can't fail: bounds are compared as ``measure`` against ``bound * per``.
    """

    def breaks(rule: Rule) -> Column:
        value, per = F.col(prefix + rule.measure), F.col(prefix + rule.per) if rule.per else F.lit(1)
        out = F.lit(False)
        if rule.low is not None:
            out = out | (value < F.lit(rule.low) * per)
        if rule.high is not None:
            out = out | (value > F.lit(rule.high) * per)
        return out & (F.col(prefix + "n_words") >= rule.from_words)

    return F.array_compact(F.array(*(F.when(breaks(rule), F.lit(rule.name)) for rule in rules)))


def apply_rules(
    docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES, base: tuple[Rule, ...] = BASE_RULES, prefix: str = ""
) -> DataFrame:
    """Every row with its measures, ``base_failed``, ``failed_rules`` and ``kept``.

    Repeated rows each get the same verdict; a null or empty text has no words and is rejected
    as too short; an empty table gives an empty result.
    """
    out = measure(docs.drop(*(prefix + c for c in ("base_failed", "failed_rules", "kept"))), text, prefix)
    verdicts = out.withColumns({prefix + "base_failed": F.size(failed(base, prefix)) > 0, prefix + "failed_rules": failed(base + rules, prefix)})
    return verdicts.withColumn(prefix + "kept", F.size(prefix + "failed_rules") == 0)
