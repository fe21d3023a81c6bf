"""Mixing sources to target weights by pivotal dependent rounding, in DataFrame functions alone.

A source's target over its size is how often each of its documents should be taken.  The whole
part is taken outright.  The fractions are rounded so that the source's sum of words stays as it
is: two documents at a time exchange words until one of them is taken or left for good, and
which way the words move is drawn so that every document keeps its expected share.  The other
document meets the next one.

Groups of about ``FAN_IN`` documents are settled side by side.  Each passes one undecided document
up a tree, so n documents need log(n) / log(FAN_IN) levels and no task sees more than a group.
Draws come from hashes of the keys: equal input gives an equal mix, however it is partitioned.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlake.llm.words import count_words
from vidlake.session import new_scratch_dir, scratch_root

FAN_IN = 64


def rank_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """(source, weight): the weights dealt in turn over the sources by code point, null last.

    ``sources`` holds one row per source, so one task can rank them.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return sources.select("source", F.get(F.array(*map(F.lit, map(float, weights))), place % len(weights)).alias("weight"))


def share_targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): the total shared out by weight.

    No target exceeds ``most`` times its source's size.  Sources are taken by size over weight, where the
    limit binds first: a source is at its limit if the level reached without the earlier ones
    lies above it.  All others share what is left at one level.
    """
    limit = most * F.col("source_size").cast("double")
    order = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before, behind = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()).cast("double")
    level = (total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(behind)
    full = sources.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") > limit)
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(Window.partitionBy())
    return full.withColumn("shared", shared).select(*sources.columns, F.when(F.col("full"), limit).otherwise(F.col("shared") * F.col("weight")).alias("target"))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _unit(weight: Column, key: Column, p: Column) -> Column:
    return F.struct(weight.alias("weight"), key.alias("key"), p.alias("p"))


def _meet(one: Column, two: Column) -> Column:
    """Exchange words between two undecided units: (open, settled), settled having p 0 or 1."""
    up = F.least(one["weight"] * (1 - one["p"]), two["weight"] * two["p"])
    down = F.least(one["weight"] * one["p"], two["weight"] * (1 - two["p"]))
    draw = F.pmod(F.xxhash64(one["key"], two["key"]), F.lit(2**52)) / float(2**52)

    def exchange(e: Column) -> Column:
        p_one, p_two = one["p"] + e["words"] / one["weight"], two["p"] - e["words"] / two["weight"]
        first_settles = F.when(e["words"] > 0, one["weight"] * (1 - one["p"]) <= two["weight"] * two["p"]).otherwise(
            one["weight"] * one["p"] <= two["weight"] * (1 - two["p"])
        )
        inside = lambda p: F.greatest(F.lit(0.0), F.least(F.lit(1.0), p))
        return F.when(
            first_settles,
            F.struct(_unit(two["weight"], two["key"], inside(p_two)).alias("open"), _unit(one["weight"], one["key"], F.round(p_one)).alias("settled")),
        ).otherwise(
            F.struct(_unit(one["weight"], one["key"], inside(p_one)).alias("open"), _unit(two["weight"], two["key"], F.round(p_two)).alias("settled"))
        )

    gains = _once(F.struct(up.alias("up"), down.alias("down")), lambda e: F.when(draw * (e["up"] + e["down"]) < e["down"], e["up"]).otherwise(-e["down"]))
    return _once(F.struct(gains.alias("words")), exchange)


def round_shares(units: DataFrame) -> DataFrame:
    """(source, key, taken 0 or 1) for units (source, key, weight, p): each source keeps its sum of weight * p.

    The sum is kept but for one last unit per source, which goes to its nearer side.  Heavy units meet
    first, so light ones are left to settle them.
    """
    scratch_root(units.sparkSession)
    most = units.groupBy("source").count().agg(F.max("count")).first()[0] or 1
    levels = max(1, ceil(log(most) / log(FAN_IN)))
    unit = "struct<weight:double,key:long,p:double>"
    open_units = units.select(
        "source", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(FAN_IN ** (levels - 1))).alias("place"), _unit(F.col("weight").cast("double"), F.col("key"), F.col("p")).alias("u")
    )
    settled = []
    for _ in range(levels):
        groups = open_units.groupBy("source", "place").agg(F.sort_array(F.collect_list("u"), asc=False).alias("all"))
        start = F.struct(F.col("all")[0].alias("open"), F.array().cast(f"array<{unit}>").alias("settled"))
        meet = lambda done, other: _once(
            _meet(done["open"], other), lambda m: F.struct(m["open"].alias("open"), F.concat(done["settled"], F.array(m["settled"])).alias("settled"))
        )
        groups = groups.select("source", "place", F.aggregate(F.slice("all", 2, F.greatest(F.size("all") - 1, F.lit(0))), start, meet).alias("r")).checkpoint()
        settled.append(groups.select("source", F.explode("r.settled").alias("u")))
        open_units = groups.select("source", F.floor(F.col("place") / FAN_IN).alias("place"), F.col("r.open").alias("u"))
    last = open_units.select("source", F.col("u.key").alias("key"), F.round("u.p").cast("int").alias("taken"))
    for part in settled:
        last = last.union(part.select("source", "u.key", F.col("u.p").cast("int")))
    return last


def plan_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """(key, source, size, source_size, target, copies) for every document; sizes count words.

    Rows that repeat a key, source and size are taken equally often.  A null source is a source of
    its own; a null or empty text has size 0 and only the whole copies of its source.  An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    place = new_scratch_dir(spark, "sizes")
    sized = docs.select(F.col(key).alias("id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"))
    sized.withColumn("key", F.xxhash64("id", "size")).write.parquet(place)
    sized = spark.read.parquet(place)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = rank_weights(sources, weights).withColumnRenamed("source", "ranked")
    weighted = sources.join(ranked, F.col("source").eqNullSafe(F.col("ranked"))).drop("ranked")
    shares = share_targets(weighted, most).select(F.col("source").alias("of"), "source_size", "target").checkpoint()
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(times + 1e-9)
    sized = sized.join(shares, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumns({"whole": whole, "p": F.greatest(times - whole, F.lit(0.0))})
    units = sized.where("size > 0 and p > 1e-9").groupBy("source", "key").agg(F.sum("size").alias("weight"), F.first("p").alias("p"))
    rounded = round_shares(units).select(F.col("source").alias("of"), F.col("key").alias("unit"), "taken")
    joined = sized.join(rounded, F.col("source").eqNullSafe(F.col("of")) & (F.col("key") == F.col("unit")), "left")
    copies = (F.col("whole") + F.coalesce("taken", F.lit(0))).cast("long")
    return joined.select(F.col("id").alias(key), F.col("source").alias(source), "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **settings) -> DataFrame:
    """The documents of the mix: each row as often as ``plan_mix`` takes it, with its columns."""
    plan = plan_mix(docs, key, text, source, **settings).where("copies > 0").select(F.col(key).alias("_id"), F.col(source).alias("_source"), F.col("size").alias("_size"), F.col("copies").alias("_copies"))
    same = F.col(key).eqNullSafe(F.col("_id")) & F.col(source).eqNullSafe(F.col("_source")) & (count_words(F.col(text)) == F.col("_size"))
    taken = docs.join(plan.distinct().hint("shuffle_hash"), same)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)
