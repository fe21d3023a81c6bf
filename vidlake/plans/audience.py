"""Audience graph of channels: communities and hubs linked by shared comment authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.operators.cooccurrence import most_shared, tile_counts
from vidlake.operators.graph import bipartite_pagerank, connected_components
from vidlake.plans.analytics import video_channel
from vidlake.sources.tables import TableSet


def audience_edges(channels: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Distinct (author, channel) pairs: non-null, non-empty authors, exact comparison."""
    pairs = (
        comments.where(F.col("comment_author").isNotNull() & (F.col("comment_author") != ""))
        .select("video_id", F.col("comment_author").alias("hub"))
        .distinct()
    )
    return pairs.join(video_channel(videos, channels), "video_id").select("hub", F.col("channel_id").alias("node")).distinct()


def commenter_channel_components(channels: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Connected components of channels linked by shared authors; id = smallest channel id."""
    nodes = channels.where(F.col("channel_id").isNotNull()).select(F.col("channel_id").alias("node")).distinct()
    labels = connected_components(nodes, audience_edges(channels, videos, comments))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("channel_id"), F.col("label").alias("component_id"), "component_size"
    )


def channel_rank_by_shared_audience(channels: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    """PageRank of channels in the graph weighted by the number of shared authors."""
    scores = bipartite_pagerank(audience_edges(channels, videos, comments))
    return scores.select(F.col("node").alias("channel_id"), "score")


def similar_channels_by_audience(
    channels: DataFrame,
    videos: DataFrame,
    comments: DataFrame,
    k: int = 10,
    channels_per_block: int = 2048,
    rows_per_block: int = 2_000_000,
) -> DataFrame:
    """For each channel, the k other channels sharing the most distinct comment authors with it.

    Shared-author counts are the exact entries of the author-by-channel incidence product, of which each task hands on only the
    best per channel (see ``vidlake.operators.cooccurrence``).  Ties go to the smaller channel id.
    The number of tasks comes from the channel table and the comment row count (a bound on the
    distinct author-channel rows that Parquet answers from its footers).
    """
    rows, columns = tile_counts(channels.select("channel_id").distinct().count(), comments.count(), channels_per_block, rows_per_block)
    edges = audience_edges(channels, videos, comments).where(F.col("node").isNotNull())
    ranked = most_shared(edges, "hub", "node", k, rows, columns)
    return ranked.select(
        F.col("item").alias("channel_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("other_item").alias("other_channel_id"),
        F.col("shared").cast("long").alias("shared_authors"),
    )


# Expected result: shared distinct authors per channel pair, ten best per channel.
SIMILAR_CHANNELS_BY_AUDIENCE_SQL = """
WITH audience AS (
  SELECT DISTINCT ch.channel_id, c.comment_author AS author
  FROM comments c JOIN videos v ON c.video_id = v.video_id JOIN channels ch ON v.playlist_id = ch.playlist_id
  WHERE c.comment_author IS NOT NULL AND c.comment_author <> ''
), shared AS (
  SELECT a.channel_id, b.channel_id AS other_channel_id, COUNT(*) AS shared_authors
  FROM audience a JOIN audience b ON a.author = b.author AND a.channel_id <> b.channel_id
  GROUP BY a.channel_id, b.channel_id
), ranked AS (
  SELECT channel_id, CAST(ROW_NUMBER() OVER (PARTITION BY channel_id ORDER BY shared_authors DESC, other_channel_id) AS INT) AS rank,
         other_channel_id, shared_authors
  FROM shared
)
SELECT channel_id, rank, other_channel_id, shared_authors FROM ranked WHERE rank <= 10
"""


def run_similar_channels_by_audience(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return similar_channels_by_audience(t.channels, t.videos, t.comments)


def run_commenter_channel_components(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return commenter_channel_components(t.channels, t.videos, t.comments)


def run_channel_rank_by_shared_audience(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return channel_rank_by_shared_audience(t.channels, t.videos, t.comments)
