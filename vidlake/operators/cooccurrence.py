"""For each item, the items that share the most members with it, exactly and without listing all pairs.

Joining (member, item) rows to themselves on the member would emit every item pair of each member, which is quadratic in the
items of a single busy member.  Here each item's members travel together as one row of numbers:

* every item goes as a left side to one row of tiles, and as a right side to one column of tiles;
* a tile holds all members of its items, so its counts are final, and only the ``k`` best per left item leave it;
* the best of all tiles in a row are then ranked together.

What is shuffled is the given rows, once per row and column of tiles, and ``k`` rows per item and column.  Counts of pairs that
don't make the ``k`` best never leave their task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.operators.topk import top_k_per_group
from vidlake.session import scratch_root

PAIR_SCHEMA = "item string, other_item string, shared long"
MOST_ROWS_OF_TILES = 32
_STEP = 1 << 22


def _best_of_tile(tile: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k right items that share the most members with each left item; ties go to the smaller name."""
    left, right = tile[tile["side"] == 0], tile[tile["side"] == 1].sort_values("item")
    found = [pd.DataFrame({"item": pd.Series(dtype=object), "other_item": pd.Series(dtype=object), "shared": pd.Series(dtype="int64")})]
    if left.empty or right.empty:
        return found[0]
    # The right items of each member, one member after the other.
    names, owners = right["item"].to_numpy(), np.repeat(np.arange(len(right)), right["members"].map(len))
    members = np.concatenate(right["members"].to_numpy())
    order = np.argsort(members, kind="stable")
    members, owners = members[order], owners[order]
    for item, own in zip(left["item"], left["members"]):
        starts = np.searchsorted(members, own)
        sizes = np.searchsorted(members, own, side="right") - starts
        ends = np.cumsum(sizes)
        counts = np.zeros(len(names), dtype=np.int64)
        # A few million places at a time, however many members an item has.
        cuts = np.unique([0, *np.searchsorted(ends, np.arange(_STEP, ends[-1], _STEP)), len(own)])
        for a, b in zip(cuts[:-1], cuts[1:]):
            size = sizes[a:b]
            places = np.repeat(starts[a:b] - np.cumsum(size) + size, size) + np.arange(size.sum())
            counts += np.bincount(owners[places], minlength=len(names))
        others = np.flatnonzero(counts)
        others = others[names[others] != item]
        ranks = others - counts[others] * len(names)  # falling counts, then rising names
        best = others if len(others) <= k else others[np.argpartition(ranks, k - 1)[:k]]
        found.append(pd.DataFrame({"item": item, "other_item": names[best], "shared": counts[best]}))
    return pd.concat(found, ignore_index=True)


def most_shared(pairs: DataFrame, member: str, item: str, k: int, rows: int, columns: int) -> DataFrame:
    """(item, other_item, shared, rank): the ``k`` items that share the most members with each item, ties to the smaller name.

    ``pairs`` holds distinct (member, item) rows without nulls.  ``rows`` and ``columns`` of tiles should keep the members of one
    row's and one column's items within a task.
    """
    scratch_root(pairs.sparkSession)
    # A member of one item alone is shared by none.  The numbers are stored, since computing them again could give others.
    numbers = pairs.groupBy(member).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(member, F.monotonically_increasing_id().alias("_id")).checkpoint()
    packed = pairs.join(numbers, member).groupBy(F.col(item).cast("string").alias("item")).agg(F.collect_list("_id").alias("members"))
    place = lambda n: F.pmod(F.xxhash64("item"), F.lit(n)).cast("int")
    each = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    # One pass over the items gives both sides.
    sides = F.concat(
        F.transform(each(columns), lambda j: F.struct(F.lit(0).alias("side"), place(rows).alias("i"), j.alias("j"))),
        F.transform(each(rows), lambda i: F.struct(F.lit(1).alias("side"), i.alias("i"), place(columns).alias("j"))),
    )
    routed = packed.select("item", "members", F.inline(sides))
    best = routed.groupBy("i", "j").applyInPandas(lambda tile: _best_of_tile(tile, k), PAIR_SCHEMA)
    return top_k_per_group(best, "item", [F.col("shared").desc(), F.col("other_item").asc()], k)


def tile_counts(items: int, pairs: int, items_per_block: int = 2048, rows_per_block: int = 2_000_000) -> tuple[int, int]:
    """Rows and columns of tiles for ``items`` distinct items and ``pairs`` (member, item) rows.

    Columns keep to what a task holds.  More rows than that only spread the work, so beyond ``MOST_ROWS_OF_TILES`` their number
    no longer grows with the items.
    """
    columns = max(1, math.ceil(pairs / rows_per_block))
    return max(columns, min(MOST_ROWS_OF_TILES, math.ceil(items / items_per_block))), columns
