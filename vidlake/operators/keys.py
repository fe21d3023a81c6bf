"""Key operators: first-wins deduplication, insert-only anti-joins, joins on exact keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_wins(df: DataFrame, key: str | Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per non-null key: the row that sorts first by ``order``.

    Written as a grouped ``min_by`` rather than a window, so duplicates collapse in a
    partial aggregation before the shuffle and a frequently repeated key costs one
    row per map task, not one row per copy.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    payload = F.struct(*[F.col(c) for c in others])
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    ranked = (
        df.where(present)
        .groupBy(*keys)
        .agg(F.min_by(payload, F.struct(*order_cols)).alias("_first"))
    )
    return ranked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in others])


def last_wins(df: DataFrame, key: str, order: Sequence[str | Column]) -> DataFrame:
    """One row per non-null key: the row that sorts last by ``order``."""
    others = [c for c in df.columns if c != key]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(*order_cols)).alias("_last"))
        .select(key, *[F.col(f"_last.{c}").alias(c) for c in others])
    )


def not_in_target(incoming: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``incoming`` whose key is not yet in ``target`` (exact comparison)."""
    return incoming.join(target.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def join_exact(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join on one key; null keys never match, comparison is case-sensitive."""
    return left.join(right, key, how)
