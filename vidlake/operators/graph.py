"""Graph algorithms over the author-channel bipartite graph, as iterated DataFrame jobs.

Two channels are linked when they share an author.  Both algorithms work on the
bipartite edge list (author, channel) and never form channel pairs: a handle that
comments on every channel adds one edge per channel, not a quadratic number of pairs.
Each iteration is a pair of grouped aggregations (partial-aggregated, so a hot
author or channel is one row per task) and lineage is cut with reliable
checkpoints in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.session import scratch_root

CHECKPOINT_EVERY = 5


def link_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), component being its smallest linked node.

    Alternates two edge rewrites until the edge set stands still: every node passes its
    smallest neighbour to its larger neighbours, then to its smaller ones.  Both keep the
    components and shorten paths, so a chain of n nodes needs about log n rounds.  The loop has
    no round limit.  Nodes without a link to another node are absent.
    """
    scratch_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark or now[0] == 0:
            break
        mark = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = smaller.where("a <> b").distinct().checkpoint()
    # Every edge now leads from a node to the smallest node of its component.
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, label): smallest node id of each node's component, linking nodes through shared ``hub`` values.

    ``nodes``: (node).  ``edges``: (hub, node).  Each hub links its nodes to its smallest one.
    """
    low = edges.groupBy("hub").agg(F.min("node").alias("b"))
    found = link_components(edges.join(low, "hub").select(F.col("node").alias("a"), "b"))
    return (
        nodes.select("node")
        .distinct()
        .join(found, "node", "left")
        .select("node", F.coalesce("component", "node").alias("label"))
    )


def bipartite_pagerank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 1000
) -> DataFrame:
    """PageRank on the channel graph weighted by shared hubs, computed on the bipartite edges.

    With w(u,v) the number of hubs shared by u != v and W(u) = sum_v w(u,v), one step is
    s'(v) = (1-d)/N + d * sum_u s(u) w(u,v)/W(u).  Since w(u,v) = sum over shared hubs x,
    the sum equals sum_{x of v} (T(x) - r(v)) with r(u) = s(u)/W(u) and T(x) = sum of r over
    x's nodes, i.e. two grouped sums per step.  W(u) = sum over u's hubs of (deg(x) - 1).
    Nodes are those with W > 0; there are no dangling nodes, so scores keep summing to 1.
    """
    e = edges.select("hub", "node").distinct()
    deg = e.groupBy("hub").agg(F.count(F.lit(1)).alias("deg")).where(F.col("deg") >= 2)
    e = e.join(deg, "hub").cache()
    weight = e.groupBy("node").agg(F.sum(F.col("deg") - 1).alias("W"), F.count(F.lit(1)).alias("k"))
    n = weight.count()
    if n == 0:
        e.unpersist()
        return weight.select("node", F.lit(0.0).alias("score")).limit(0)
    state = weight.select("node", "W", "k", F.lit(1.0 / n).alias("score")).checkpoint()
    base = (1.0 - damping) / n
    held = None
    for i in range(max_iter):
        r = state.select("node", (F.col("score") / F.col("W")).alias("r"))
        t = e.join(r, "node").groupBy("hub").agg(F.sum("r").alias("T"))
        inflow = e.join(t, "hub").groupBy("node").agg(F.sum("T").alias("in"))
        nxt = (
            state.join(inflow, "node", "left")
            .select(
                "node",
                "W",
                "k",
                (F.lit(base) + F.lit(damping) * (F.coalesce("in", F.lit(0.0)) - F.col("k") * F.col("score") / F.col("W"))).alias(
                    "score"
                ),
                F.col("score").alias("_prev"),
            )
        )
        # Each step reads the previous scores twice, so it is materialised before the next
        # step; left lazy, the plan would double in size with every step.
        nxt = nxt.checkpoint() if i % CHECKPOINT_EVERY == 0 else nxt.cache()
        change = nxt.agg(F.sum(F.abs(F.col("score") - F.col("_prev")))).first()[0]
        if held is not None:
            held.unpersist()
        held = nxt
        state = nxt.drop("_prev")
        if change < tol:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {change} after {max_iter} steps")
    e.unpersist()
    return state.select("node", "score")
