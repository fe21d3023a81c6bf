"""Lake -> warehouse loads: insert-only migration and latest-value merges.

Each load is one batch job per table: flatten the lake leaves it needs, keep the
first occurrence of every key, anti-join against the table, then stage, check
key uniqueness and commit the new rows atomically (see ``TableStore``).  A rerun
recomputes the anti-join against what was committed, so it adds nothing, and a
run stopped before a commit leaves no rows behind.  Loading the lake in several
harvest-ordered batches gives the same tables as one batch, because the first
occurrence of a key can only be in the earliest batch that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.parsing import parse_int_strict
from vidlake.operators.keys import first_wins, last_wins, not_in_target
from vidlake.operators.nesting import explode_comments, explode_videos
from vidlake.session import new_scratch_dir
from vidlake.sources.schemas import CHANNELS, COMMENTS, PLAYLISTS, VIDEOS
from vidlake.sources.store import TableStore
from vidlake.sources.tables import TableSet

CHANNEL_COLUMNS = CHANNELS.fieldNames()
VIDEO_COLUMNS = VIDEOS.fieldNames()
COMMENT_COLUMNS = COMMENTS.fieldNames()
PLAYLIST_COLUMNS = PLAYLISTS.fieldNames()


class SharedPlaylistError(RuntimeError):
    """One new playlist id belongs to two or more channels."""


# ---- lake rows mapped to warehouse columns -------------------------------------------------
def _channel_docs(lake: DataFrame) -> DataFrame:
    return lake.select("harvest_seq", "channel.*").where(F.col("Channel_Id").isNotNull())


def _typed_channel(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("Channel_Id").alias("channel_id"),
        F.col("Channel_Name").alias("channel_name"),
        parse_int_strict(F.col("Subscribers_Count"), "Subscribers_Count").alias("subscribers"),
        parse_int_strict(F.col("Views"), "Views").alias("views"),
        F.col("Channel_Description").alias("description"),
        parse_int_strict(F.col("Total_Videos"), "Total_Videos").alias("total_videos"),
        F.col("channel_Playlist_Id").alias("playlist_id"),
    )


_VIDEO_LEAVES = [
    "Video_Id",
    "Video_Name",
    "Video_Description",
    "Video_Statistics",
    "Comment_Count",
    "View_Count",
    "Like_Count",
    "Favorite_Count",
    "Published_At",
    "Duration",
    "Total_Time",
    "Thumbnail",
    "Caption_Status",
]


def _video_elements(lake: DataFrame) -> DataFrame:
    """Video elements with their document's playlist; reads no comment leaves."""
    return explode_videos(lake, _VIDEO_LEAVES, channel_fields=["channel_Playlist_Id"]).where(F.col("Video_Id").isNotNull())


def _typed_video(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("Video_Id").alias("video_id"),
        F.col("channel_Playlist_Id").alias("playlist_id"),
        F.col("Video_Name").alias("video_name"),
        F.col("Video_Description").alias("video_description"),
        F.col("Video_Statistics").alias("video_statistics"),
        parse_int_strict(F.col("Comment_Count"), "Comment_Count").alias("comment_count"),
        parse_int_strict(F.col("View_Count"), "View_Count").alias("view_count"),
        parse_int_strict(F.col("Like_Count"), "Like_Count").alias("like_count"),
        parse_int_strict(F.col("Favorite_Count"), "Favorite_Count").alias("favorite_count"),
        F.col("Published_At").alias("published_at"),
        F.col("Duration").alias("duration"),
        F.col("Total_Time").alias("duration_seconds"),
        F.col("Thumbnail").alias("thumbnail"),
        F.col("Caption_Status").alias("caption_status"),
    )


def first_channels(lake: DataFrame) -> DataFrame:
    """Each channel as in its first document."""
    return _typed_channel(first_wins(_channel_docs(lake), "Channel_Id", ["harvest_seq"]))


def first_videos(lake: DataFrame) -> DataFrame:
    """Each video as in its first occurrence (smallest harvest, then position)."""
    return _typed_video(first_wins(_video_elements(lake), "Video_Id", ["harvest_seq", "position"]))


def first_comments(lake: DataFrame) -> DataFrame:
    """Each comment as first seen in the raw lake (harvest, video position, comment position)."""
    c = explode_comments(lake).where(F.col("Comment_Id").isNotNull())
    first = first_wins(
        c.select(
            "Comment_Id", "harvest_seq", "video_position", "comment_position",
            "Video_ID", "Comment_Text", "Comment_Author", "Comment_PublishedAt",
        ),
        "Comment_Id",
        ["harvest_seq", "video_position", "comment_position"],
    )
    return first.select(
        F.col("Comment_Id").alias("comment_id"),
        F.col("Video_ID").alias("video_id"),
        F.col("Comment_Text").alias("comment_text"),
        F.col("Comment_Author").alias("comment_author"),
        F.col("Comment_PublishedAt").alias("comment_published_date"),
    )


# ---- the new rows of each table ---------------------------------------------------------------
def new_channels(lake: DataFrame, channels: DataFrame) -> DataFrame:
    return not_in_target(first_channels(lake), channels, "channel_id").select(*CHANNEL_COLUMNS)


def new_videos(lake: DataFrame, videos: DataFrame) -> DataFrame:
    return not_in_target(first_videos(lake), videos, "video_id").select(*VIDEO_COLUMNS)


def new_comments(lake: DataFrame, comments: DataFrame) -> DataFrame:
    return not_in_target(first_comments(lake), comments, "comment_id").select(*COMMENT_COLUMNS)


def new_playlists(channels: DataFrame, playlists: DataFrame) -> DataFrame:
    """Uploads playlists of channels lacking their playlist row, new channels included."""
    pairs = channels.where(F.col("playlist_id").isNotNull()).select("playlist_id", "channel_id").distinct()
    return not_in_target(pairs, playlists, "playlist_id").select(*PLAYLIST_COLUMNS)


# ---- loads ----------------------------------------------------------------------------------------
def load_channels(store: TableStore, lake: DataFrame) -> DataFrame:
    """Append unseen channels with the values of their first document; returns the appended rows."""
    return store.write("channels", new_channels(lake, store.read("channels")), key="channel_id")


def load_playlists(store: TableStore) -> DataFrame:
    """Append missing uploads playlists; fails before writing on a playlist shared by two channels."""
    channels, playlists = store.read("channels"), store.read("playlists")
    check_playlist_owners(channels, playlists)
    return store.write("playlists", new_playlists(channels, playlists), key="playlist_id")


def load_videos(store: TableStore, lake: DataFrame) -> DataFrame:
    return store.write("videos", new_videos(lake, store.read("videos")), key="video_id")


def load_comments(store: TableStore, lake: DataFrame) -> DataFrame:
    return store.write("comments", new_comments(lake, store.read("comments")), key="comment_id")


def migrate_lake(store: TableStore, lake: DataFrame) -> DataFrame:
    """Channels, then playlists, videos and comments; one row per table with rows added."""
    spark = store.spark
    added = []
    with store.writer_lock():
        for name, load in [
            ("channels", lambda: load_channels(store, lake)),
            ("playlists", lambda: load_playlists(store)),
            ("videos", lambda: load_videos(store, lake)),
            ("comments", lambda: load_comments(store, lake)),
        ]:
            added.append((name, load().count()))
    return spark.createDataFrame(added, "table_name string, rows_added bigint")


# ---- merges: each key carries its latest harvested values ---------------------------------------
def latest_channels(lake: DataFrame) -> DataFrame:
    return _typed_channel(last_wins(_channel_docs(lake), "Channel_Id", ["harvest_seq"]))


def latest_videos(lake: DataFrame) -> DataFrame:
    v = _video_elements(lake).withColumn("_negpos", -F.col("position"))
    return _typed_video(last_wins(v, "Video_Id", ["harvest_seq", "_negpos"]))


def _merged(existing: DataFrame, latest: DataFrame, key: str, columns: list[str]) -> DataFrame:
    untouched = not_in_target(existing, latest, key)
    return untouched.select(*columns).unionByName(latest.select(*columns))


def upsert_latest_channel_stats(store: TableStore, lake: DataFrame) -> DataFrame:
    """Replace channels (one commit) so each carries its latest name and counters."""
    with store.writer_lock():
        merged = _merged(store.read("channels"), latest_channels(lake), "channel_id", CHANNEL_COLUMNS)
        return store.write("channels", merged, mode="replace", key="channel_id")


def upsert_latest_video_stats(store: TableStore, lake: DataFrame) -> DataFrame:
    """Replace videos (one commit) so each carries its latest harvested values."""
    with store.writer_lock():
        merged = _merged(store.read("videos"), latest_videos(lake), "video_id", VIDEO_COLUMNS)
        return store.write("videos", merged, mode="replace", key="video_id")


def check_playlist_owners(channels: DataFrame, playlists: DataFrame) -> None:
    """Raise when a new playlist id would belong to two or more channels."""
    pairs = channels.where(F.col("playlist_id").isNotNull()).select("playlist_id", "channel_id").distinct()
    shared = not_in_target(pairs, playlists, "playlist_id").groupBy("playlist_id").count().where("count > 1")
    if shared.limit(1).count() > 0:
        raise SharedPlaylistError("a new playlist id belongs to two or more channels; nothing was written")


# ---- runners: load into a fresh warehouse layered over the given tables --------------------------
def scratch_warehouse(spark: SparkSession, root: str) -> TableStore:
    """A writable warehouse whose starting content is the tables under ``root`` (left untouched)."""
    return TableStore(spark, new_scratch_dir(spark, "warehouse"), base_root=root)


def run_migrate_channels(spark: SparkSession, root: str) -> DataFrame:
    store = scratch_warehouse(spark, root)
    with store.writer_lock():
        return load_channels(store, TableSet(spark, root).lake_harvests)


def run_migrate_playlists(spark: SparkSession, root: str) -> DataFrame:
    store = scratch_warehouse(spark, root)
    with store.writer_lock():
        return load_playlists(store)


def run_migrate_videos(spark: SparkSession, root: str) -> DataFrame:
    store = scratch_warehouse(spark, root)
    with store.writer_lock():
        return load_videos(store, TableSet(spark, root).lake_harvests)


def run_migrate_comments(spark: SparkSession, root: str) -> DataFrame:
    store = scratch_warehouse(spark, root)
    with store.writer_lock():
        return load_comments(store, TableSet(spark, root).lake_harvests)


def run_migrate_lake(spark: SparkSession, root: str) -> DataFrame:
    return migrate_lake(scratch_warehouse(spark, root), TableSet(spark, root).lake_harvests)


def run_upsert_latest_channel_stats(spark: SparkSession, root: str) -> DataFrame:
    return upsert_latest_channel_stats(scratch_warehouse(spark, root), TableSet(spark, root).lake_harvests)


def run_upsert_latest_video_stats(spark: SparkSession, root: str) -> DataFrame:
    return upsert_latest_video_stats(scratch_warehouse(spark, root), TableSet(spark, root).lake_harvests)



# ---- expected-result SQL (DuckDB dialect): the rows each insert-only load appends ---------------
MIGRATE_CHANNELS_SQL = """
WITH d AS (
  SELECT harvest_seq, channel AS c,
         row_number() OVER (PARTITION BY channel.Channel_Id ORDER BY harvest_seq) AS rn
  FROM lake_harvests WHERE channel.Channel_Id IS NOT NULL)
SELECT c.Channel_Id AS channel_id, c.Channel_Name AS channel_name,
       CAST(c.Subscribers_Count AS BIGINT) AS subscribers, CAST(c.Views AS BIGINT) AS views,
       c.Channel_Description AS description, CAST(c.Total_Videos AS BIGINT) AS total_videos,
       c.channel_Playlist_Id AS playlist_id
FROM d WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM channels x WHERE x.channel_id = d.c.Channel_Id)
"""

MIGRATE_VIDEOS_SQL = """
WITH e AS (
  SELECT harvest_seq, channel.channel_Playlist_Id AS playlist_id,
         unnest(videos) AS v, unnest(range(len(videos))) AS pos
  FROM lake_harvests),
f AS (
  SELECT *, row_number() OVER (PARTITION BY v.Video_Id ORDER BY harvest_seq, pos) AS rn
  FROM e WHERE v.Video_Id IS NOT NULL)
SELECT v.Video_Id AS video_id, playlist_id, v.Video_Name AS video_name, v.Video_Description AS video_description,
       v.Video_Statistics AS video_statistics, CAST(v.Comment_Count AS BIGINT) AS comment_count,
       CAST(v.View_Count AS BIGINT) AS view_count, CAST(v.Like_Count AS BIGINT) AS like_count,
       CAST(v.Favorite_Count AS BIGINT) AS favorite_count, v.Published_At AS published_at, v.Duration AS duration,
       v.Total_Time AS duration_seconds, v.Thumbnail AS thumbnail, v.Caption_Status AS caption_status
FROM f WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM videos x WHERE x.video_id = f.v.Video_Id)
"""

MIGRATE_COMMENTS_SQL = """
WITH e AS (
  SELECT harvest_seq, unnest(videos) AS v, unnest(range(len(videos))) AS vpos FROM lake_harvests),
c AS (
  SELECT harvest_seq, vpos, unnest(v.comments) AS c, unnest(range(len(v.comments))) AS cpos FROM e),
f AS (
  SELECT *, row_number() OVER (PARTITION BY c.Comment_Id ORDER BY harvest_seq, vpos, cpos) AS rn
  FROM c WHERE c.Comment_Id IS NOT NULL)
SELECT c.Comment_Id AS comment_id, c.Video_ID AS video_id, c.Comment_Text AS comment_text,
       c.Comment_Author AS comment_author, c.Comment_PublishedAt AS comment_published_date
FROM f WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM comments x WHERE x.comment_id = f.c.Comment_Id)
"""

MIGRATE_PLAYLISTS_SQL = """
SELECT DISTINCT playlist_id, channel_id FROM channels c
WHERE playlist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM playlists p WHERE p.playlist_id = c.playlist_id)
"""
