"""Exact search for the largest inner products with ball trees.

Vectors are dealt into shards of bounded size, and each shard's vectors form a ball tree.  A query q
bounds every node from above by q . center + |q| * radius.  Nodes are opened in falling order of that bound, and a query
leaves out those below its current kth score: nothing further down can enter its result.  Queries go through a tree
together, so a leaf's scores are one matrix product for all queries that still need it.

The search runs in two waves.  First each query looks through one shard, which gives it k candidates.  The
worst of them is shared with all other shards, which then open only nodes that can beat it.
"""

from __future__ import annotations

from heapq import heappop, heappush
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 30_000
QUERY_BLOCK = 20_000
LEAF = 512


class BallTree:
    """Balls around the halves of halves of a set of vectors."""

    def __init__(self, vectors: np.ndarray, rows: np.ndarray) -> None:
        order, self.nodes = np.arange(len(rows)), []  # (first, end, left, right)
        centers, radii = [], []
        todo = [(0, len(rows), None)]
        while todo:
            first, end, parent = todo.pop()
            part = vectors[order[first:end]]
            center = part.mean(axis=0)
            apart = np.linalg.norm(part - center, axis=1)
            node = len(self.nodes)
            self.nodes.append([first, end])
            centers.append(center)
            radii.append(apart.max())
            if parent is not None:
                self.nodes[parent].append(node)
            if end - first > LEAF and radii[-1] > 0:
                # Cut between the vector far from the center and the one far from that.
                one = part[apart.argmax()]
                two = part[np.linalg.norm(part - one, axis=1).argmax()]
                along, middle = (part @ (one - two)).argsort(kind="stable"), (end - first) // 2
                order[first:end] = order[first:end][along]
                todo += [(first, first + middle, node), (first + middle, end, node)]
        self.vectors, self.rows, self.places = vectors[order], rows[order], order
        self.centers, self.radii = np.array(centers), np.array(radii)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, place, score) of each query's k best vectors that reach its ``floor``, its ``own`` row apart.

        Ties go to the first place; ``place`` counts the vectors as they were given.
        """
        bounds = queries @ self.centers.T + np.outer(np.linalg.norm(queries, axis=1), self.radii)
        bounds += 1e-6 * (1 + np.abs(bounds))  # above any rounding
        most, floor = bounds.max(axis=0), floor.copy()
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        waiting = [(-most[0], 0)]
        while waiting:
            _, node = heappop(waiting)
            asking = np.flatnonzero(bounds[:, node] >= floor)
            if not len(asking):
                continue
            first, end, *halves = self.nodes[node]
            for half in halves:
                heappush(waiting, (-most[half], half))
            if halves:
                continue
            scores = queries[asking] @ self.vectors[first:end].T
            query, at = np.nonzero((scores >= floor[asking, None]) & (self.rows[first:end] != own[asking, None]))
            if not len(query):
                continue
            found = asking[query], self.places[first:end][at], scores[query, at]
            query, place, score = (np.concatenate(x) for x in zip(best, found))
            order = np.lexsort((place, -score, query))
            query, place, score = query[order], place[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            full = rank == k - 1
            floor[query[full]] = np.maximum(floor[query[full]], score[full])
            best = query[rank < k], place[rank < k], score[rank < k]
        return best


def scaled(vector: Column, scale: int) -> Column:
    """Components as floor(scale * x); null for vectors that are null or hold a null or non-finite component."""
    finite = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x)
    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """(query_id, rank, key, score): for rows where ``queries`` holds, the k other rows with the largest products.

    Ties go to the smaller key.  Vectors that are null, or hold a null or non-finite component, take no part, nor do
    rows with a null key; vectors meet those of their own length.  Rows that repeat a key are rows of their own: each is a
    candidate, and each that asks gets its own ranks.  Scores are exact below 2**53.  Other columns are ignored.  An empty
    table, or one without queries, gives an empty result.
    """
    usable = vectors.select(F.col(key).alias("id"), F.coalesce(queries, F.lit(False)).alias("asks"), scaled(F.col(vector), scale).alias("v"))
    usable = usable.where("id is not null and v is not null").withColumns({"row": F.monotonically_increasing_id(), "size": F.size("v")}).checkpoint()
    total, asking = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, blocks = max(1, ceil(total / SHARD_VECTORS)), max(1, ceil(asking / QUERY_BLOCK))
    dealt = lambda parts, seed: F.pmod(F.xxhash64("row", F.lit(seed)), F.lit(parts)).cast("int")
    each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    held = usable.select("row", "id", "v", "size", dealt(shards, 0).alias("shard"), each(blocks).alias("block"))
    renamed = [F.col(c).alias(c) for c in ("row", "v", "size")]  # else a cogroup with ``held`` finds them ambiguous
    asked = usable.where("asks").select(*renamed, dealt(shards, 0).alias("home"), dealt(blocks, 1).alias("block"))
    group = ["size", "shard", "block"]

    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(stored) and len(asked):
            stored = stored.sort_values(["id", "row"], ignore_index=True)
            tree = BallTree(np.stack(stored["v"]), stored["row"].to_numpy())
            for at in range(0, len(asked), 512):
                part = asked.iloc[at : at + 512]
                query, place, score = tree.search(np.stack(part["v"]), part["row"].to_numpy(), k, part["floor"].to_numpy())
                found.append(pd.DataFrame({"asking": part["row"].to_numpy()[query], "row": stored["row"].to_numpy()[place], "id": stored["id"].to_numpy()[place], "score": score}))
        rows = pd.concat(found) if found else pd.DataFrame(columns=["asking", "row", "id", "score"])
        return rows.astype("int64")

    def wave(questions: DataFrame) -> DataFrame:
        """Each block of questions against each shard it names."""
        return held.groupBy(*group).cogroup(questions.groupBy(*group)).applyInPandas(search, "asking long, row long, id long, score long")

    lowest = F.lit(-1e300)
    first = wave(asked.withColumn("floor", lowest).withColumnRenamed("home", "shard")).checkpoint()
    found = first
    if shards > 1:
        kth = first.groupBy(F.col("asking").alias("row")).agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("floor"))
        others = asked.join(kth, "row", "left").withColumn("shard", each(shards)).where("shard <> home")
        found = first.union(wave(others.withColumn("floor", F.coalesce("floor", lowest)).drop("home")))
    best = Window.partitionBy("asking").orderBy(F.desc("score"), "id", "row")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = usable.where("asks").select(F.col("row").alias("asking"), F.col("id").alias("query_id"))
    return ranked.join(names, "asking").select("query_id", "rank", F.col("id").alias(key), "score")
