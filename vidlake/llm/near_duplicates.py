"""Near-duplicate documents: an exact Jaccard join of shingle sets through parity sketches.

A document's set holds its distinct shingles (runs of ``size`` words, A-Z lower-cased).  Two
documents link when their Jaccard similarity is at least ``percent`` / 100.

**Sketch.**  Hashes split a set into K blocks, and each block keeps the XOR of its shingles' hashes.
A shingle in one set only changes one block, so the number of differing blocks never exceeds
the symmetric difference.  Linked sets of a size band differ in at most d shingles, so with
K = d + 1 at least one block is equal.  Joining on (band, block, value) therefore misses no link.
Blocks with hardly a shingle say little and don't join.  Instead there are m further blocks: if only weak blocks of
a linked pair are equal, both sets have more than m of them, and such rare sets go on to a second sketch.

**Common passages.**  Texts that merely quote the same passage share a few blocks too, and would tie most
of a corpus together.  So there are e more blocks still: linked sets then have more than e equal blocks, and each set leaves out
the e that the most sets share.  As all sets rank blocks alike, the rarest equal block of a linked pair stays in both.

**Verification.**  Equal blocks lead each set to the smallest one that shares the block, never
to all pairs.  The connected groups of these leads hold every link.  Small groups share tasks,
large ones are cut into tiles of bounded size, and each task counts exact intersections there.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp, floor, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlake.llm.words import hash_words, map_rows, mix, utf8
from vidlake.operators.graph import link_components
from vidlake.session import new_scratch_dir

#: Shingles that one verification task compares at most, but for a single larger set.
TASK_SHINGLES = 2_000_000
_REMEMBERED_SETS = 200_000
_SKETCHES = 6


def shingles(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word runs; a shorter text is one run."""
    found = hash_words(text.lower().split())
    if len(found) == 0:
        return found
    runs = max(1, len(found) - size + 1)
    total = np.full(runs, min(len(found), size), np.uint64)
    for i in range(min(size, len(found))):
        total = mix(total * np.uint64(0x100000001B3) + found[i : i + runs])
    return np.unique(total)


def _blocks(hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """XOR and number of the hashes in each of ``count`` equal ranges of the hash space."""
    hashes = np.sort(hashes)
    edges = (np.arange(1, count, dtype=np.float64) * (2.0**64 / count)).astype(np.uint64)
    ends = np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])
    running = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(hashes)])
    return running[ends[1:]] ^ running[ends[:-1]], np.diff(ends)


def _salted(values: np.ndarray, *salts: int) -> np.ndarray:
    for salt in salts:
        values = mix(values + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64))
    return values


def _digest(found: np.ndarray) -> int | None:
    """A number for the whole set, null for the empty one."""
    if not len(found):
        return None
    return int(_salted(np.bitwise_xor.reduce(found, keepdims=True), len(found)).view(np.int64)[0])


def join_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Values of which any two linked, different sets share at least one.

    Bands grow by 100 / percent, so linked sets lie in one band or in neighbours.  A set gives the
    blocks of its own band and of the one below.  A value's lowest byte tells its band and sketch apart from the set's
    others (4 bits) and how many values of that kind a set may leave out (4 bits, see ``may_leave_out``).
    """
    size, ratio = len(found), 100 / percent
    if size == 0:
        return found
    own = floor(log(size) / log(ratio) + 1e-9)
    keys = []
    for band in (own - 1, own):
        smaller = ratio ** (band + 1) * (1 + 1e-6)
        # |A| + |B| bounds the difference of linked sets: (1 - J) / (1 + J) of it at most.
        apart = floor((smaller + smaller * ratio) * (100 - percent) / (100 + percent) + 1e-6)
        code = min(15, ((apart + 1) // 5).bit_length())
        needed = apart + 1 + ((1 << code) >> 1)
        held_on_average = smaller / ratio / needed
        least = 2 if held_on_average >= 6 else 1
        weak = needed * exp(-held_on_average) * (1 + held_on_average * (least - 1))
        spare = ceil(weak + 4 * sqrt(weak))
        for sketch in range(_SKETCHES):
            values, held = _blocks(_salted(found, sketch + 1), needed + spare)
            values = _salted(values + mix(np.arange(1, len(values) + 1, dtype=np.uint64)), 100 * (band + 10) + sketch)
            values = values >> np.uint64(8) << np.uint64(8) | np.uint64(code << 4 | (band & 1) << 3 | sketch)
            keys.append(values[held >= least])
            if np.count_nonzero(held < least) <= spare:
                break
        else:
            keys.append(values[held < least])
    return np.unique(np.concatenate(keys))


def may_leave_out(key: Column) -> Column:
    """How many of a set's values of this one's kind are more than linked sets need."""
    code = F.shiftright(key, 4).bitwiseAND(F.lit(15)).cast("int")
    return F.floor(F.pow(F.lit(2.0), code - 1))


def sketches(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """(id, n, set_id) of each document; equal sets have equal ids."""

    def sketch(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, content in rows:
            found = shingles(content, size)
            yield doc, len(found), _digest(found)

    return map_rows(docs.select(F.col(key), utf8(text)), sketch, "id long, n long, set_id long")


def set_keys(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    """(set_id, keys) of the documents' sets; a task gives equal sets only once."""

    def give(rows: Iterator[tuple]) -> Iterator[tuple]:
        seen: set[int] = set()
        for (content,) in rows:
            found = shingles(content, size)
            digest = _digest(found)
            if digest is not None and digest not in seen:
                if len(seen) >= _REMEMBERED_SETS:
                    seen.clear()
                seen.add(digest)
                yield digest, join_keys(found, percent).view(np.int64)

    return map_rows(docs.select(utf8(text)), give, "set_id long, keys array<long>")


def _grouped_links(percent: int):
    """Links within one task's sets: (set_id, root, links) for every set that has some."""

    def compare(sets: list[np.ndarray], ids: np.ndarray, copies: np.ndarray, sides: np.ndarray) -> Iterator[tuple]:
        """Intersections come from the differences to the sets' majority.

        A shingle that most sets hold is turned round: the sets without it count as holding
        it.  Symmetric differences stay as they are, and near copies are left with few shingles.
        """
        m, sizes = len(sets), np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(m), sizes)
        values, token = np.unique(np.concatenate(sets), return_inverse=True)
        held = np.bincount(token, minlength=len(values))
        common = np.flatnonzero(held * 2 > m)
        place = np.full(len(values), -1)
        place[common] = np.arange(len(common))
        lacks = np.ones((len(common), m), bool)
        usual = place[token] >= 0
        lacks[place[token[usual]], owner[usual]] = False
        odd, who = np.nonzero(lacks)
        token, owner = np.concatenate([token[~usual], common[odd]]), np.concatenate([owner[~usual], who])
        apart = np.bincount(owner, minlength=m)
        shared = np.bincount(token, minlength=len(values))[token] > 1
        token, owner = token[shared], owner[shared]
        by_token = np.argsort(token, kind="stable")
        holders, starts = owner[by_token], np.searchsorted(token[by_token], np.arange(len(values) + 1))
        by_owner = np.argsort(owner, kind="stable")
        own_tokens, own_starts = token[by_owner], np.searchsorted(owner[by_owner], np.arange(m + 1))
        root, links = np.arange(m), np.zeros(m, np.int64)
        for i in range(m):
            mine = own_tokens[own_starts[i] : own_starts[i + 1]]
            both = np.bincount(np.concatenate([holders[starts[t] : starts[t + 1]] for t in mine]), minlength=m) if len(mine) else 0
            total = sizes + sizes[i]
            same = (total - (apart + apart[i] - 2 * both)) // 2
            near = 100 * same >= percent * (total - same)
            near &= (sides != sides[i]) if sides.any() else (np.arange(m) != i)
            near = np.flatnonzero(near)
            if len(near):
                links[i] = copies[near].sum()
                merged = np.unique(np.append(root[near], root[i]))
                if len(merged) > 1:
                    root[np.isin(root, merged)] = merged[0]
        for i in np.flatnonzero(links):
            yield int(ids[i]), int(ids[root[i]]), int(links[i])

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, group in rows.drop_duplicates("set_id").groupby("cluster", sort=False):
            if len(group) > 1:
                sets = [np.frombuffer(s, np.uint64) for s in group["found"]]
                out += compare(sets, group["set_id"].to_numpy(), group["copies"].to_numpy(), group["side"].to_numpy())
        return pd.DataFrame(out, columns=["set_id", "root", "links"]).astype("int64")

    return run


def find_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """(key, n_shingles, component_id, n_links) of every document.

    ``component_id`` is the smallest key that links lead to, its own included; ``n_links`` counts
    the other documents within the similarity.  Repeated rows are copies and link with each other.  A
    null text, or one without words, has an empty set and links with nothing.  Rows with a null
    key are left out, for nothing could refer to them.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    docs = docs.where(F.col(key).isNotNull())
    place = new_scratch_dir(spark, "sketches")
    sketches(docs, key, text, size).write.parquet(place)
    sketch = spark.read.parquet(place)
    sets = sketch.where("set_id is not null").groupBy("set_id").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n")
    )

    # Each set points to the smallest one with an equal block; groups of these hold all links.
    in_block = Window.partitionBy("key")
    keys = set_keys(docs, text, size, percent).select("set_id", F.explode("keys").alias("key"))
    shared = keys.withColumns({"low": F.min("set_id").over(in_block), "high": F.max("set_id").over(in_block), "times": F.count("key").over(in_block)})
    commonest = Window.partitionBy("set_id", F.col("key").bitwiseAND(F.lit(15))).orderBy(F.desc("times"), "key")
    ranked = shared.where("low < high").select("set_id", "key", F.dense_rank().over(commonest).alias("place"))
    kept = ranked.where(F.col("place") > may_leave_out(F.col("key")))
    leads = kept.select(F.col("set_id").alias("a"), F.min("set_id").over(in_block).alias("b"))
    groups = link_components(leads.where("a <> b")).withColumnRenamed("node", "set_id").withColumnRenamed("component", "cluster")
    near = groups.join(sets, "set_id")
    parts = near.groupBy("cluster").agg(F.ceil(F.sum("n") * 2 / TASK_SHINGLES).cast("int").alias("parts"))
    near = near.join(parts, "cluster").checkpoint()
    bins = int((near.agg(F.sum("n")).first()[0] or 0) * 4 / TASK_SHINGLES) + spark.sparkContext.defaultParallelism

    def reread(rows: Iterator[tuple]) -> Iterator[tuple]:
        for content, *rest in rows:
            found = shingles(content, size)
            if rest[0] == _digest(found):  # else another text under the same key
                yield (found.tobytes(), *rest)

    chosen = near.select("set_id", F.col("first").alias(key), "copies", "cluster", "parts").hint("shuffle_hash")
    found = map_rows(
        docs.select(key, text).join(chosen, key).select(utf8(text), "set_id", "copies", "cluster", "parts"),
        reread,
        "found binary, set_id long, copies long, cluster long, parts int",
    )
    part = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    tiles = found.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = tiles.select(
        "found", "set_id", "copies", "cluster",
        F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2).alias("side"),
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bins))).otherwise(
            F.xxhash64("cluster", F.least("part", "other"), F.greatest("part", "other"))
        ).alias("task"),
    )
    links = tiles.groupBy("task").applyInPandas(_grouped_links(percent), "set_id long, root long, links long").checkpoint()
    members = link_components(links.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    linked = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    joined = sets.join(members.withColumnRenamed("node", "set_id"), "set_id", "left").join(linked, "set_id", "left")
    joined = joined.withColumn("component", F.coalesce("component", "set_id"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = joined.join(smallest, "component").select("set_id", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketch.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "set_id").join(classes, "set_id", "left").select(
        key, "n_shingles", F.coalesce("component_id", key).alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )

