"""Repeated passages: words lying in a run of 50 that an earlier document holds too.

A relative Lempel-Ziv parse writes a text as factors copied from reference texts.  Here all
documents with a smaller key are the reference, and a factor counts once it has ``window`` words.
The reference index is spread over the cluster by content:

1. Every window has an anchor, the smallest hash of a phrase in it.  Equal windows have equal
   anchors, and neighbouring windows mostly share theirs, so a text gives few of them.
2. Windows whose anchor occurs in one document alone can't be copies.  The others enter
   the index, which knows for each window the smallest key that holds it, and where.
3. Each document is parsed greedily: a factor begins at the first window found in an earlier
   document and grows while the next window continues the same reference.  Windows across the boundary of two
   factors are looked up like all others, so a passage may mix several references.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlake.llm.words import hash_words, map_rows, mix, utf8
from vidlake.session import new_scratch_dir

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` word hashes, from differences of running sums."""
    n = len(words)
    if n < size:
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.full(n, _BASE, np.uint64))
    back = np.cumprod(np.full(n - size + 1, _INVERSE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    return mix((sums[size:] - sums[:-size]) * back)


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor values with the first and last of the neighbouring windows that they stand for."""
    phrase = max(1, window // 5)
    phrases = run_hashes(words, phrase)
    width = window - phrase + 1
    if len(phrases) < width:
        return phrases[:0], np.zeros(0, int), np.zeros(0, int)
    least = np.lib.stride_tricks.sliding_window_view(phrases, width).min(axis=1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first], first, np.concatenate([first[1:], [len(least)]]) - 1


def copied_windows(texts: DataFrame, window: int) -> DataFrame:
    """(id, own, copies) for rows of an id, a text and ``own``: the windows that a text with a smaller id holds too.

    ``own`` tells texts with one id apart.  A copy has the window's first word, and the id and first word of its source.
    """

    def find_anchors(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, own, content in rows:
            values, first, last = anchors(hash_words(content.split()), window)
            if len(values):
                yield doc, own, [{"anchor": a, "first": f, "last": l} for a, f, l in zip(values.view(np.int64).tolist(), first.tolist(), last.tolist())]

    def index_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, own, content, ranges in rows:
            hashes = run_hashes(hash_words(content.split()), window).view(np.int64)
            at = np.unique(np.concatenate([np.arange(r["first"], r["last"] + 1) for r in ranges]))
            at = at[at < len(hashes)]
            yield from zip(hashes[at].tolist(), [doc] * len(at), [own] * len(at), at.tolist())

    spark, place = texts.sparkSession, new_scratch_dir(texts.sparkSession, "anchors")
    key, text, own = texts.columns
    content = [F.col(key), F.col(own), utf8(text)]
    found = map_rows(texts.select(*content), find_anchors, "id long, own int, found array<struct<anchor:long,first:int,last:int>>")
    found.select("id", "own", F.inline("found")).write.parquet(place)
    found = spark.read.parquet(place)
    shared = found.groupBy("anchor").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("anchor")
    ranges = found.join(shared, "anchor").groupBy("id", "own").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    ranges = ranges.withColumnsRenamed({"id": key, "own": own}).hint("shuffle_hash")
    suspects = texts.join(ranges, [key, own]).select(*content, "ranges")
    index = map_rows(suspects, index_windows, "hash long, id long, own int, at int", rows=20_000)
    earlier = Window.partitionBy("hash").orderBy("id", "own", "at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    copies = index.withColumns({"source": F.first("id").over(earlier), "source_at": F.first("at").over(earlier)}).where("source < id")
    return copies.groupBy("id", "own").agg(F.collect_list(F.struct("at", "source", "source_at")).alias("copies"))


def parse_factors(at: np.ndarray, source: np.ndarray, source_at: np.ndarray, window: int) -> list[dict]:
    """Copied windows as factors that don't overlap: (at, length) in the text, and where the source holds the same words."""
    order = np.argsort(at)
    at, source, source_at = at[order], source[order], source_at[order]
    goes_on = (np.diff(at) == 1) & (np.diff(source) == 0) & (np.diff(source_at) == 1)
    breaks = np.flatnonzero(~goes_on) + 1
    factors, end = [], 0
    for first, last in zip([0, *breaks], [*breaks, len(at)]):
        start, stop = max(int(at[first]), end), int(at[last - 1]) + window
        factors.append({"at": start, "length": stop - start, "source": int(source[first]), "source_at": int(source_at[first]) + start - int(at[first])})
        end = stop
    return factors


def cut_factors(content: bytes, factors: list[dict]) -> bytes:
    """The text without its factors.  What stays keeps its white space; a cut takes the space behind its last word along."""
    edges = [*(m.start() for m in _WORD.finditer(content)), len(content)]
    kept, at = [], 0
    for factor in factors:
        kept.append(content[at : max(at, edges[factor["at"]])])
        at = edges[factor["at"] + factor["length"]]
    return b"".join([*kept, content[at:]])


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50, prefix: str = "") -> DataFrame:
    """Every row with ``text`` cut, and new columns ``n_words``, ``n_removed`` and ``factors``, named with ``prefix``.

    ``factors`` lists the removed runs: ``at`` and ``length`` in words of the whole text, and the ``source`` document that holds
    the same words from ``source_at`` on.  The document with the smallest key keeps a passage; repeats inside one document
    stay, and so do those between rows of one key, which are cut each by its own text.  A null text stays null and has no
    words.  Rows with a null key are kept whole and serve as no reference.  Columns named like the new ones are
    replaced, all others stay.  An empty table gives an empty result.
    """
    kinds = "text string, n_words long, n_removed long, factors array<struct<at:int,length:int,source:long,source_at:int>>"

    @F.pandas_udf(kinds)
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, copies in batches:
            rows = []
            for content, own in zip(texts, copies):
                factors = parse_factors(*(np.array([c[n] for c in own], np.int64) for n in ("at", "source", "source_at")), window) if own is not None and len(own) else []
                left = cut_factors(content, factors) if factors else content
                rows.append((None if content is None else left.decode(), len((content or b"").split()), sum(f["length"] for f in factors), factors))
            yield pd.DataFrame(rows, columns=["text", "n_words", "n_removed", "factors"])

    # Names that no column has.  Both joins read the documents from one exchange if they need the same columns of them, in one order.
    own, copies, done = (name + "_" * max(map(len, docs.columns)) for name in ("own", "copies", "done"))
    marked = docs.withColumn(own, F.hash(text))
    keyed = marked.where(F.col(key).isNotNull())
    found = copied_windows(keyed.select(key, text, own), window).withColumnsRenamed({"id": key, "own": own, "copies": copies})
    joined = keyed.join(found.hint("shuffle_hash"), [key, own], "left").select(*marked.columns, copies)
    joined = joined.unionByName(marked.where(F.col(key).isNull()), allowMissingColumns=True)
    new = [prefix + c for c in ("n_words", "n_removed", "factors")]
    kept = [F.col(f"{done}.text").alias(c) if c == text else F.col(c) for c in docs.columns if c not in new]
    joined = joined.withColumn(done, cut(F.col(text).cast("binary"), copies))
    return joined.select(*kept, *(F.col(f"{done}.{c.removeprefix(prefix)}").alias(c) for c in new))
