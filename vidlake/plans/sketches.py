"""Approximate aggregates: distinct commenters, duration quantiles and heavy-hitter authors.

All of them are mergeable sketches or partial aggregates computed inside each map
task (HyperLogLog, the Greenwald-Khanna quantile summary, per-author partial
counts), so a hot channel or author costs one small state per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.plans.analytics import video_channel
from vidlake.plans.ingest import distinct_pages
from vidlake.session import scratch_root
from vidlake.sources.tables import TableSet


def approx_distinct_commenters_per_channel(channels: DataFrame, videos: DataFrame, comments: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct non-empty authors per channel, within about 1 % at the default ``precision``.

    Tasks sketch the authors of each video as they read comments; only sketches are shuffled, and a channel's are merged.
    """
    named = comments.where(F.col("comment_author").isNotNull() & (F.col("comment_author") != ""))
    per_video = named.groupBy("video_id").agg(F.hll_sketch_agg("comment_author", precision).alias("authors"))
    merged = per_video.join(video_channel(videos, channels), "video_id").groupBy("channel_id").agg(F.hll_union_agg("authors").alias("authors"))
    return merged.select("channel_id", F.hll_sketch_estimate("authors").alias("approx_authors"))


def approx_duration_quantiles(channels: DataFrame, videos: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of video length per channel."""
    v = videos.where(F.col("duration_seconds").isNotNull()).select("playlist_id", "duration_seconds")
    joined = v.join(channels.select("playlist_id", "channel_id"), "playlist_id")
    q = F.percentile_approx("duration_seconds", [0.5, 0.9], accuracy)
    return joined.groupBy("channel_id").agg(q.alias("_q")).select(
        "channel_id", F.col("_q")[0].cast("bigint").alias("p50_seconds"), F.col("_q")[1].cast("bigint").alias("p90_seconds")
    )


def approx_top_commenters(comment_responses: DataFrame, share: float = 0.001) -> DataFrame:
    """Authors writing at least ``share`` of all distinct comments in the landed pages.

    Each comment counts once, with the author of its first sighting.  Counts are exact
    partial aggregates (so well inside any error bound); the threshold needs the total,
    one scalar aggregate over the checkpointed per-author counts.
    """
    scratch_root(comment_responses.sparkSession)
    pages = distinct_pages(comment_responses.where(F.col("error").isNull() & F.col("response").isNotNull()))
    items = pages.select("harvest_seq", "page_no", F.posexplode("response.items").alias("pos", "c")).select(
        F.col("c.snippet.topLevelComment.id").alias("comment_id"),
        F.struct("harvest_seq", "page_no", "pos").alias("_o"),
        F.col("c.snippet.topLevelComment.snippet.authorDisplayName").alias("author"),
    )
    first = items.where(F.col("comment_id").isNotNull()).groupBy("comment_id").agg(F.min_by("author", "_o").alias("author"))
    counted = first.where(F.col("author").isNotNull())
    per_author = counted.groupBy("author").agg(F.count(F.lit(1)).alias("est_comments")).checkpoint()
    total = per_author.agg(F.sum("est_comments")).first()[0] or 0
    return per_author.where(F.col("est_comments") >= F.lit(total * share))


# ---- runners --------------------------------------------------------------------------------------
def run_approx_distinct_commenters_per_channel(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return approx_distinct_commenters_per_channel(t.channels, t.videos, t.comments)


def run_approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return approx_duration_quantiles(t.channels, t.videos)


def run_approx_top_commenters(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_commenters(TableSet(spark, root).comment_thread_responses)
