"""Jobs over the harvest lake: typed flattening, audits and histories.

The lake keeps every harvest of a channel as its own document, so it holds the
history the insert-only warehouse drops: renamed channels, growing counters and
edited comments.  Every job reads the lake with its explicit schema and only the
leaves it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.functions.parsing import parse_int
from vidlake.operators.keys import last_wins
from vidlake.operators.nesting import explode_comments, explode_videos
from vidlake.sources.tables import TableSet, read_lake_for_videos


def flatten_lake_channels(lake: DataFrame) -> DataFrame:
    """One typed row per document's channel; every harvest is kept, for history and audit."""
    def c(field: str):
        return F.col(f"channel.{field}")

    return lake.select(
        "harvest_seq",
        c("Channel_Id").alias("channel_id"),
        c("Channel_Name").alias("channel_name"),
        parse_int(c("Subscribers_Count")).alias("subscribers"),
        parse_int(c("Views")).alias("views"),
        c("Channel_Description").alias("description"),
        parse_int(c("Total_Videos")).alias("total_videos"),
        c("channel_Playlist_Id").alias("playlist_id"),
        F.size(F.coalesce("videos.Video_Id", F.array())).cast("int").alias("stored_videos"),
    )


def flatten_lake_videos(lake: DataFrame) -> DataFrame:
    """One typed row per video element with its position and parent channel; no comment text is read."""
    v = explode_videos(
        lake,
        ["Video_Id", "Video_Name", "View_Count", "Like_Count", "Comment_Count", "Published_At", "Duration", "Total_Time", "Caption_Status"],
        channel_fields=["Channel_Id", "channel_Playlist_Id"],
        comment_sizes=True,
    )
    return v.select(
        "harvest_seq",
        F.col("position").cast("int"),
        F.col("Channel_Id").alias("channel_id"),
        F.col("channel_Playlist_Id").alias("playlist_id"),
        F.col("Video_Id").alias("video_id"),
        F.col("Video_Name").alias("video_name"),
        parse_int(F.col("View_Count")).alias("view_count"),
        parse_int(F.col("Like_Count")).alias("like_count"),
        parse_int(F.col("Comment_Count")).alias("comment_count"),
        F.col("Published_At").alias("published_at"),
        F.col("Duration").alias("duration"),
        F.col("Total_Time").alias("duration_seconds"),
        F.col("Caption_Status").alias("caption_status"),
        F.coalesce(F.col("stored_comments"), F.lit(0)).cast("int").alias("stored_comments"),
    )


def flatten_lake_comments(lake: DataFrame) -> DataFrame:
    """One row per comment element, keeping both its own and its parent's video id."""
    c = explode_comments(lake)
    return c.select(
        "harvest_seq",
        F.col("video_position").cast("int"),
        F.col("comment_position").cast("int"),
        "parent_video_id",
        F.col("Video_ID").alias("video_id"),
        F.col("Comment_Id").alias("comment_id"),
        F.col("Comment_Text").alias("comment_text"),
        F.col("Comment_Author").alias("comment_author"),
        F.col("Comment_PublishedAt").alias("comment_published_at"),
    )


def harvest_document_stats(lake: DataFrame) -> DataFrame:
    """Per document: stated vs stored video and comment counts and the largest comment array."""
    sizes = F.transform(F.coalesce(F.col("videos.comments"), F.array()), lambda c: F.coalesce(F.size(c), F.lit(0)))
    stated = F.transform(F.coalesce(F.col("videos.Comment_Count"), F.array()), lambda t: parse_int(t))
    return lake.select(
        "harvest_seq",
        F.col("channel.Channel_Id").alias("channel_id"),
        parse_int(F.col("channel.Total_Videos")).alias("stated_videos"),
        F.size(sizes).cast("int").alias("stored_videos"),
        F.aggregate(stated, F.lit(0).cast("bigint"), lambda acc, x: acc + F.coalesce(x, F.lit(0).cast("bigint"))).alias(
            "stated_comments"
        ),
        F.aggregate(sizes, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint")).alias("stored_comments"),
        F.coalesce(F.array_max(sizes), F.lit(0)).cast("int").alias("max_video_comments"),
    )


def duplicate_keys_in_lake(lake: DataFrame) -> DataFrame:
    """Channel, video and comment keys stored more than once, with their count of text versions."""
    channels = lake.select(
        F.lit("channel").alias("entity"),
        F.col("channel.Channel_Id").alias("key"),
        "harvest_seq",
        F.col("channel.Channel_Name").alias("text"),
    )
    videos = explode_videos(lake, ["Video_Id", "Video_Name"]).select(
        F.lit("video").alias("entity"), F.col("Video_Id").alias("key"), "harvest_seq", F.col("Video_Name").alias("text")
    )
    comments = explode_comments(lake, ["Comment_Id", "Comment_Text"]).select(
        F.lit("comment").alias("entity"), F.col("Comment_Id").alias("key"), "harvest_seq", F.col("Comment_Text").alias("text")
    )
    elements = channels.unionByName(videos).unionByName(comments).where(F.col("key").isNotNull())
    return (
        elements.groupBy("entity", "key")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("harvest_seq").alias("documents"),
            F.count_distinct("text").alias("variants"),
        )
        .where(F.col("occurrences") >= 2)
    )


def video_stats_history(lake: DataFrame) -> DataFrame:
    """Each video's counters per harvest, with the change in views since its previous harvest."""
    v = explode_videos(lake, ["Video_Id", "View_Count", "Like_Count", "Comment_Count"]).where(F.col("Video_Id").isNotNull())
    per_doc = (
        v.groupBy(F.col("Video_Id").alias("video_id"), "harvest_seq")
        .agg(F.min_by(F.struct("View_Count", "Like_Count", "Comment_Count"), F.col("position")).alias("_s"))
        .select(
            "video_id",
            "harvest_seq",
            parse_int(F.col("_s.View_Count")).alias("view_count"),
            parse_int(F.col("_s.Like_Count")).alias("like_count"),
            parse_int(F.col("_s.Comment_Count")).alias("comment_count"),
        )
    )
    w = Window.partitionBy("video_id").orderBy("harvest_seq")
    return per_doc.select(
        "*",
        F.lag("harvest_seq").over(w).alias("prev_harvest_seq"),
        (F.col("view_count") - F.lag("view_count").over(w)).alias("view_delta"),
    )


def channel_name_versions(lake: DataFrame) -> DataFrame:
    """Versioned channel names: one row per maximal run of documents with the same name."""
    docs = lake.select(
        F.col("channel.Channel_Id").alias("channel_id"),
        "harvest_seq",
        F.col("channel.Channel_Name").alias("channel_name"),
    ).where(F.col("channel_id").isNotNull())
    w = Window.partitionBy("channel_id").orderBy("harvest_seq")
    starts = docs.select(
        "*", (~F.lag("channel_name").over(w).eqNullSafe(F.col("channel_name")) | F.lag("harvest_seq").over(w).isNull()).alias("_new")
    )
    numbered = starts.select("*", F.sum(F.col("_new").cast("int")).over(w).alias("version"))
    runs = numbered.groupBy("channel_id", "version").agg(
        F.first("channel_name", ignorenulls=False).alias("_any"),
        F.min_by("channel_name", "harvest_seq").alias("channel_name"),
        F.min("harvest_seq").alias("first_harvest_seq"),
        F.max("harvest_seq").alias("last_harvest_seq"),
    )
    wv = Window.partitionBy("channel_id").orderBy("version")
    return runs.select(
        "channel_id",
        F.col("version").cast("int"),
        "channel_name",
        "first_harvest_seq",
        "last_harvest_seq",
        F.lead("first_harvest_seq").over(wv).alias("next_harvest_seq"),
        F.lead("version").over(wv).isNull().alias("is_current"),
    )


def merge_name_history(history: DataFrame, lake: DataFrame) -> DataFrame:
    """Merge new lake documents into a stored name history, closing each superseded current row.

    ``history`` holds earlier output of :func:`channel_name_versions`.  Documents newer than a
    channel's last stored harvest either extend its current version (same name) or open new
    versions; the previous current row then gets ``next_harvest_seq`` and ``is_current=false``.
    Equal to recomputing the history from the whole lake when ``lake`` holds the new documents.
    """
    cutoff = history.groupBy("channel_id").agg(F.max("last_harvest_seq").alias("_seen"))
    current = history.where("is_current").select("channel_id", "channel_name", "version", "first_harvest_seq", "last_harvest_seq")
    new_docs = (
        lake.select(F.col("channel.Channel_Id").alias("channel_id"), "harvest_seq", F.col("channel.Channel_Name").alias("channel_name"))
        .where(F.col("channel_id").isNotNull())
        .join(cutoff, "channel_id", "left")
        .where(F.col("_seen").isNull() | (F.col("harvest_seq") > F.col("_seen")))
        .drop("_seen")
    )
    seed = current.select(
        "channel_id", F.col("first_harvest_seq").alias("harvest_seq"), "channel_name", F.col("version").alias("_base")
    )
    combined = seed.unionByName(new_docs.withColumn("_base", F.lit(None).cast("int")))
    w = Window.partitionBy("channel_id").orderBy("harvest_seq")
    marked = combined.select(
        "*",
        (F.lag("harvest_seq").over(w).isNull() | ~F.lag("channel_name").over(w).eqNullSafe(F.col("channel_name"))).alias("_new"),
        F.first("_base", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_b"),
    )
    numbered = marked.select(
        "*", (F.coalesce("_b", F.lit(1)) - 1 + F.sum(F.col("_new").cast("int")).over(w)).alias("version")
    )
    runs = numbered.groupBy("channel_id", "version").agg(
        F.min_by("channel_name", "harvest_seq").alias("channel_name"),
        F.min("harvest_seq").alias("first_harvest_seq"),
        F.max("harvest_seq").alias("_last_new"),
    )
    touched = runs.select("channel_id").distinct()
    kept = history.join(touched, "channel_id", "left_anti").unionByName(
        history.where(~F.col("is_current")).join(touched, "channel_id", "left_semi")
    )
    stored_last = current.select("channel_id", F.col("version").alias("_cv"), F.col("last_harvest_seq").alias("_cl"))
    rebuilt = runs.join(stored_last, "channel_id", "left").select(
        "channel_id",
        F.col("version").cast("int"),
        "channel_name",
        "first_harvest_seq",
        F.when(F.col("version") == F.col("_cv"), F.greatest("_last_new", "_cl")).otherwise(F.col("_last_new")).alias(
            "last_harvest_seq"
        ),
    )
    wv = Window.partitionBy("channel_id").orderBy("version")
    rebuilt = rebuilt.select(
        "*",
        F.lead("first_harvest_seq").over(wv).alias("next_harvest_seq"),
        F.lead("version").over(wv).isNull().alias("is_current"),
    )
    return kept.unionByName(rebuilt)


def channel_growth(lake: DataFrame) -> DataFrame:
    """Subscribers and views at each channel's first and latest harvest, and the growth between."""
    docs = lake.select(
        F.col("channel.Channel_Id").alias("channel_id"),
        "harvest_seq",
        parse_int(F.col("channel.Subscribers_Count")).alias("subs"),
        parse_int(F.col("channel.Views")).alias("views"),
    ).where(F.col("channel_id").isNotNull())
    agg = docs.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("documents"),
        F.min("harvest_seq").alias("first_harvest_seq"),
        F.max("harvest_seq").alias("last_harvest_seq"),
        F.min_by(F.struct("subs", "views"), "harvest_seq").alias("_f"),
        F.max_by(F.struct("subs", "views"), "harvest_seq").alias("_l"),
    )
    return agg.select(
        "channel_id",
        "documents",
        "first_harvest_seq",
        "last_harvest_seq",
        F.col("_f.subs").alias("subscribers_first"),
        F.col("_l.subs").alias("subscribers_last"),
        F.col("_f.views").alias("views_first"),
        F.col("_l.views").alias("views_last"),
        (F.col("_l.subs") - F.col("_f.subs")).alias("subscriber_growth"),
        (F.col("_l.views") - F.col("_f.views")).alias("view_growth"),
    )


def playlist_changes_between_harvests(lake: DataFrame) -> DataFrame:
    """Videos that appeared in or left a channel's stored upload list between consecutive harvests.

    Each document is paired with the previous document of its channel through a window over
    document metadata only; the video sets are then compared with two anti-joins keyed by
    (channel, harvest, video), so no per-channel list is gathered into one row.
    """
    docs = lake.select(F.col("channel.Channel_Id").alias("channel_id"), "harvest_seq").where(F.col("channel_id").isNotNull())
    w = Window.partitionBy("channel_id").orderBy("harvest_seq")
    pairs = docs.select("channel_id", "harvest_seq", F.lag("harvest_seq").over(w).alias("prev_harvest_seq")).where(
        F.col("prev_harvest_seq").isNotNull()
    )
    members = (
        explode_videos(lake, ["Video_Id"], channel_fields=["Channel_Id"])
        .where(F.col("Video_Id").isNotNull() & F.col("Channel_Id").isNotNull())
        .select(F.col("Channel_Id").alias("channel_id"), "harvest_seq", F.col("Video_Id").alias("video_id"))
        .distinct()
    )
    current = members.join(pairs, ["channel_id", "harvest_seq"])
    previous = members.select("channel_id", F.col("harvest_seq").alias("prev_harvest_seq"), "video_id").join(
        pairs, ["channel_id", "prev_harvest_seq"]
    )
    added = current.join(previous.select("channel_id", "harvest_seq", "video_id"), ["channel_id", "harvest_seq", "video_id"], "left_anti")
    removed = previous.join(current.select("channel_id", "harvest_seq", "video_id"), ["channel_id", "harvest_seq", "video_id"], "left_anti")
    cols = ["channel_id", "harvest_seq", "video_id", "prev_harvest_seq"]
    return added.select(*cols, F.lit("added").alias("change")).unionByName(removed.select(*cols, F.lit("removed").alias("change")))


def latest_lake_videos(lake: DataFrame) -> DataFrame:
    """Each video's latest lake occurrence (largest harvest, then smallest position)."""
    v = explode_videos(lake, ["Video_Id", "View_Count", "Like_Count"]).where(F.col("Video_Id").isNotNull())
    return last_wins(
        v.select(F.col("Video_Id").alias("video_id"), "harvest_seq", (-F.col("position")).alias("_negpos"), "View_Count", "Like_Count"),
        "video_id",
        ["harvest_seq", "_negpos"],
    )


def stale_warehouse_videos(lake: DataFrame, videos: DataFrame) -> DataFrame:
    """Loaded videos whose stored view or like counts differ from their latest harvest."""
    latest = latest_lake_videos(lake).select(
        "video_id",
        parse_int(F.col("View_Count")).alias("latest_view_count"),
        parse_int(F.col("Like_Count")).alias("latest_like_count"),
        F.col("harvest_seq").alias("latest_harvest_seq"),
    )
    joined = videos.select(
        "video_id", F.col("view_count").alias("stored_view_count"), F.col("like_count").alias("stored_like_count")
    ).join(latest, "video_id")
    differs = ~F.col("stored_view_count").eqNullSafe(F.col("latest_view_count")) | ~F.col("stored_like_count").eqNullSafe(
        F.col("latest_like_count")
    )
    return joined.where(differs).select(
        "video_id", "stored_view_count", "latest_view_count", "stored_like_count", "latest_like_count", "latest_harvest_seq"
    )


# ---- runners over a folder of tables -------------------------------------------------------
def run_flatten_lake_channels(spark: SparkSession, root: str) -> DataFrame:
    return flatten_lake_channels(TableSet(spark, root).lake_harvests)


def run_flatten_lake_videos(spark: SparkSession, root: str) -> DataFrame:
    return flatten_lake_videos(read_lake_for_videos(spark, root))


def run_flatten_lake_comments(spark: SparkSession, root: str) -> DataFrame:
    return flatten_lake_comments(TableSet(spark, root).lake_harvests)


def run_harvest_document_stats(spark: SparkSession, root: str) -> DataFrame:
    return harvest_document_stats(read_lake_for_videos(spark, root))


def run_duplicate_keys_in_lake(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys_in_lake(TableSet(spark, root).lake_harvests)


def run_video_stats_history(spark: SparkSession, root: str) -> DataFrame:
    return video_stats_history(TableSet(spark, root).lake_harvests)


def run_channel_growth(spark: SparkSession, root: str) -> DataFrame:
    return channel_growth(TableSet(spark, root).lake_harvests)


def run_playlist_changes_between_harvests(spark: SparkSession, root: str) -> DataFrame:
    return playlist_changes_between_harvests(TableSet(spark, root).lake_harvests)


def run_stale_warehouse_videos(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return stale_warehouse_videos(t.lake_harvests, t.videos)


# ---- expected-result SQL (DuckDB dialect) -----------------------------------------------------------------
FLATTEN_LAKE_CHANNELS_SQL = """
SELECT harvest_seq,
       channel.Channel_Id AS channel_id,
       channel.Channel_Name AS channel_name,
       CASE WHEN regexp_matches(channel.Subscribers_Count, '^[+-]?[0-9]+$') THEN TRY_CAST(channel.Subscribers_Count AS BIGINT) END AS subscribers,
       CASE WHEN regexp_matches(channel.Views, '^[+-]?[0-9]+$') THEN TRY_CAST(channel.Views AS BIGINT) END AS views,
       channel.Channel_Description AS description,
       CASE WHEN regexp_matches(channel.Total_Videos, '^[+-]?[0-9]+$') THEN TRY_CAST(channel.Total_Videos AS BIGINT) END AS total_videos,
       channel.channel_Playlist_Id AS playlist_id,
       CAST(coalesce(len(videos), 0) AS INTEGER) AS stored_videos
FROM lake_harvests
"""

CHANNEL_GROWTH_SQL = """
WITH d AS (
  SELECT channel.Channel_Id AS channel_id, harvest_seq,
         CASE WHEN regexp_matches(channel.Subscribers_Count, '^[+-]?[0-9]+$') THEN TRY_CAST(channel.Subscribers_Count AS BIGINT) END AS subs,
         CASE WHEN regexp_matches(channel.Views, '^[+-]?[0-9]+$') THEN TRY_CAST(channel.Views AS BIGINT) END AS views
  FROM lake_harvests WHERE channel.Channel_Id IS NOT NULL),
e AS (
  SELECT channel_id, count(*) AS documents, min(harvest_seq) AS first_harvest_seq, max(harvest_seq) AS last_harvest_seq
  FROM d GROUP BY channel_id)
SELECT e.channel_id, e.documents, e.first_harvest_seq, e.last_harvest_seq,
       f.subs AS subscribers_first, l.subs AS subscribers_last, f.views AS views_first, l.views AS views_last,
       l.subs - f.subs AS subscriber_growth, l.views - f.views AS view_growth
FROM e JOIN d f ON f.channel_id = e.channel_id AND f.harvest_seq = e.first_harvest_seq
       JOIN d l ON l.channel_id = e.channel_id AND l.harvest_seq = e.last_harvest_seq
"""
