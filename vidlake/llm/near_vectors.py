"""Approximate nearest neighbours by angle, with forests of hash prefixes.

Every tree gives each vector a hash string of 64 bits, most telling bits first, and keeps the strings as a sorted array, in
which vectors with a common prefix stand side by side.  A query goes down each tree to the longest prefix that it shares with
any vector, then up all trees at the same pace, one bit at a time, until the nodes reached hold enough candidates.  Their
cosines are computed exactly.

Three symbols begin a string, each naming the axis nearest to the vector after a random turn.  The signs of the turned
entries follow, which part close vectors.  Equal vectors share one place in the trees, so copies don't crowd others out.

Vectors are dealt into shards of bounded size, each with a forest of its own, and every query visits all shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 30_000
QUERY_BLOCK = 20_000
BITS = 64
SYMBOLS = 3


class PrefixForest:
    """Trees of hash strings over different vectors of length 1."""

    def __init__(self, vectors: np.ndarray, trees: int) -> None:
        self.size, r = len(vectors), np.random.default_rng(7)
        width = vectors.shape[1]
        self.turns = [[np.linalg.qr(r.normal(size=(width, width)))[0].astype(np.float32) for _ in range(SYMBOLS)] for _ in range(trees)]
        self.trees = []
        for turns in self.turns:
            strings = self.strings(vectors, turns)
            order = np.argsort(strings, kind="stable")
            self.trees.append((strings[order], order))

    @staticmethod
    def strings(vectors: np.ndarray, turns: list[np.ndarray]) -> np.ndarray:
        rows, width = np.arange(len(vectors)), vectors.shape[1]
        symbol_bits = (2 * width - 1).bit_length()
        found, used = np.zeros(len(vectors), np.uint64), 0
        for turn in turns:
            turned = vectors @ turn
            nearest = np.abs(turned).argmax(axis=1)
            symbol = 2 * nearest + (turned[rows, nearest] < 0)
            if used + symbol_bits <= BITS:
                found, used = (found << np.uint64(symbol_bits)) | symbol.astype(np.uint64), used + symbol_bits
        for sign in (turned < 0).T[: BITS - used]:
            found, used = (found << np.uint64(1)) | sign.astype(np.uint64), used + 1
        return found << np.uint64(BITS - used)

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query, the vectors in the deepest nodes that hold ``wanted`` ones over all trees together."""
        tails = np.array([(1 << (BITS - depth)) - 1 for depth in range(BITS + 1)], np.uint64)[:, None]
        first, end = np.empty((2, len(self.trees), BITS + 1, len(queries)), np.int64)
        for n, ((strings, _), turns) in enumerate(zip(self.trees, self.turns)):
            own = self.strings(queries, turns)
            first[n] = np.searchsorted(strings, own & ~tails)
            end[n] = np.searchsorted(strings, own | tails, side="right")
        reached = (end - first).sum(axis=0) >= min(wanted, self.size * len(self.trees))
        depths = BITS - reached[::-1].argmax(axis=0)
        for q, depth in enumerate(depths):
            nodes = [order[a:b] for (_, order), a, b in zip(self.trees, first[:, depth, q], end[:, depth, q])]
            found = np.zeros(self.size, bool)
            found[np.concatenate(nodes)] = True
            yield np.flatnonzero(found)


def _scaled(vectors: pd.Series) -> np.ndarray:
    """The vectors as doubles, each times a power of two that keeps its squares within range."""
    v = np.stack(vectors).astype(float) + 0.0
    return np.ldexp(v, -np.frexp(np.abs(v).max(axis=1))[1][:, None])


def search_shard(stored: pd.DataFrame, asked: pd.DataFrame, k: int, trees: int, share: float, least: int) -> Iterator[tuple[int, int, int, float]]:
    """(query row, row, place, cosine) of the ``k`` nearest candidates of each query; ``place`` is the row's in ``stored``."""
    stored = stored.sort_values(["id", "row"], ignore_index=True)
    every, rows = _scaled(stored["v"]), stored["row"].to_numpy()
    _, one, group = np.unique(every.view(f"V{every.itemsize * every.shape[1]}").ravel(), return_index=True, return_inverse=True)
    members = np.argsort(group, kind="stable")  # each group's rows, smallest id first
    starts = np.searchsorted(group[members], np.arange(len(one) + 1))
    different = every[one]
    lengths = np.linalg.norm(different, axis=1)
    forest = PrefixForest((different / lengths[:, None]).astype(np.float32), trees)
    wanted = max(least, ceil(share * len(one)))
    for at in range(0, len(asked), 256):
        part = asked.iloc[at : at + 256]
        queries = _scaled(part["v"])
        norms = np.linalg.norm(queries, axis=1)
        for own, query, norm, found in zip(part["row"], queries, norms, forest.candidates((queries / norms[:, None]).astype(np.float32), wanted)):
            cosines = different[found] @ query / (lengths[found] * norm)
            if len(found) > k + 1:
                near = cosines >= np.partition(cosines, -k - 1)[-k - 1]
                found, cosines = found[near], cosines[near]
            places = np.concatenate([members[starts[g] : min(starts[g] + k + 1, starts[g + 1])] for g in found])
            cosines = np.repeat(cosines, np.minimum(starts[found + 1] - starts[found], k + 1))
            others = rows[places] != own
            places, cosines = places[others], cosines[others]
            for i in np.lexsort((places, -cosines))[:k]:
                yield own, int(rows[places[i]]), int(places[i]), float(cosines[i])


def nearest_by_angle(
    vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", trees: int = 40, share: float = 0.2, least: int = 10_000
) -> DataFrame:
    """(query_id, rank, key, score): for rows where ``queries`` holds, the ``k`` other rows with the largest cosines found.

    In each shard a query looks at nodes that hold ``share`` of its different vectors, ``least`` at least; more finds more of
    the true neighbours and takes longer.  ``trees`` does the same for memory.  Ties go to the smaller key.

    Vectors that are null, empty or zero, or hold a null or non-finite entry, take no part; others meet those of their own length.
    Rows that repeat a key are rows of their own: each is a candidate, and each that asks gets its own ranks.  Rows with a
    null key take no part.  Other columns are ignored.  An empty table, or one without queries, gives an empty result.
    """
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists("v", lambda x: x != 0)
    usable = vectors.select(F.col(key).cast("long").alias("id"), F.coalesce(queries, F.lit(False)).alias("asks"), F.col(vector).alias("v"))
    usable = usable.where(F.col("id").isNotNull() & finite).withColumns({"row": F.monotonically_increasing_id(), "size": F.size("v")}).checkpoint()
    total, asking = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = max(1, ceil(total / SHARD_VECTORS)), max(1, ceil(asking / QUERY_BLOCK))
    dealt = lambda parts, seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    held = usable.select("row", "id", "v", "size", dealt(shards, 0).alias("shard"), each(blocks).alias("block"))
    asked = usable.where("asks").select("row", "v", "size", dealt(blocks, 1).alias("block"), each(shards).alias("shard"))

    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [*search_shard(stored, asked, k, trees, share, least)] if len(stored) and len(asked) else []
        rows = pd.DataFrame(found, columns=["asking", "row", "id", "score"])
        rows["id"] = np.sort(stored["id"].to_numpy())[rows["id"].to_numpy(np.int64)] if found else rows["id"]
        return rows.astype({"asking": "int64", "row": "int64", "id": "int64", "score": float})

    group = ["size", "shard", "block"]
    found = held.groupBy(*group).cogroup(asked.groupBy(*group)).applyInPandas(search, "asking long, row long, id long, score double")
    best = Window.partitionBy("asking").orderBy(F.desc("score"), "id", "row")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = usable.where("asks").select(F.col("row").alias("asking"), F.col("id").alias("query_id"))
    return ranked.join(names, "asking").select("query_id", "rank", F.col("id").alias(key), "score")
