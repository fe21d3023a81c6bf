"""Ordered limits: global top-k and top-k per group.

Per-group limits are written as ``rank``/``row_number`` filters so the planner
inserts a map-side ``WindowGroupLimit`` and only k rows per group and partition
reach the shuffle, even for a group that holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlake.session import scratch_root


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: str | Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first k rows of each group, numbered 1..k in ``rank_col``."""
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def running_sum(df: DataFrame, order: str, value: str, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to this one by ``order``, whose values are unique.

    Rows are range-partitioned; each partition sums its own and adds the total of those before it, one small row per
    partition, so no task sees all rows.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    scratch_root(spark)
    # Totals and sums read this one copy; computed twice, its range borders could differ.
    placed = df.repartitionByRange(n, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_part").agg(F.sum(value).alias("_total")).select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    own = F.sum(value).over(Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return placed.withColumn("_own", own).join(F.broadcast(totals), "_part").select(*df.columns, (F.col("_before") + F.col("_own")).alias(name))


def dense_rank_desc(df: DataFrame, column: str, rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Dense rank by ``column`` descending (nulls excluded), without a global single-task window.

    The distinct values are range-partitioned in descending order; each partition numbers its
    own values and adds the count of values in the partitions before it (one small row per
    partition), and the ranks are joined back on the value.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.where(F.col(column).isNotNull()).select(column).distinct()
    ordered = values.repartitionByRange(n, F.col(column).desc()).select(column, F.spark_partition_id().alias("_pid"))
    # Both the counts and the ranks read this one copy; computed twice, its range borders could differ.
    scratch_root(spark)
    ordered = ordered.checkpoint()
    local = ordered.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(F.col(column).desc())))
    counts = sorted((r["_pid"], r["count"]) for r in local.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, count in counts:
        offsets.append((pid, running))
        running += count
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset bigint")
    ranks = local.join(F.broadcast(offset_df), "_pid").select(column, (F.col("_offset") + F.col("_local")).cast("int").alias(rank_col))
    return df.join(ranks, column)
