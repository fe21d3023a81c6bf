"""The ten warehouse reports, and ``run_report`` to pick one by name.

Each report is a function of warehouse DataFrames returning a lazy DataFrame.
Videos reach their channel through ``playlist_id``; comments reach their video
through ``video_id``.  Sort ties are broken by ids so results are repeatable.
Comment counts are aggregated per video *before* joining, so a video holding a
large share of all comments collapses to one row in a partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.parsing import date_prefix
from vidlake.operators.topk import top_k
from vidlake.sources.tables import TableSet

PUBLISH_YEAR = 2023
TOP_K = 10


def _video_channel(videos: DataFrame, channels: DataFrame, video_cols: list[str], channel_cols: list[str]) -> DataFrame:
    v = videos.select("playlist_id", *video_cols)
    c = channels.select("playlist_id", *channel_cols)
    return v.join(c, "playlist_id")


def videos_with_channels(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Every video's name with the name of the channel owning its uploads playlist."""
    return _video_channel(videos, channels, ["video_name"], ["channel_name"]).select("video_name", "channel_name")


def channels_by_video_count(channels: DataFrame) -> DataFrame:
    """All channels by their platform-stated video total, largest first."""
    return channels.orderBy(F.col("total_videos").desc_nulls_last(), F.col("channel_id").asc()).select(
        "channel_name", "total_videos"
    )


def top_viewed_videos(videos: DataFrame, channels: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most viewed videos with their channel names."""
    joined = _video_channel(videos, channels, ["video_id", "video_name", "view_count"], ["channel_id", "channel_name"])
    order = [F.col("view_count").desc_nulls_last(), F.col("video_id").asc(), F.col("channel_id").asc()]
    return top_k(joined, order, k).select("video_name", "view_count", "channel_name")


def comment_counts(comments: DataFrame) -> DataFrame:
    """(video_id, comment_count) over loaded comment rows."""
    return comments.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(F.count(F.lit(1)).alias("comment_count"))


def comments_per_video(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Loaded comment rows per video that has any."""
    return counts_with_names(videos, comment_counts(comments))


def counts_with_names(videos: DataFrame, counts: DataFrame) -> DataFrame:
    return videos.select("video_id", "video_name").join(counts, "video_id").select("video_id", "video_name", "comment_count")


def top_liked_videos(videos: DataFrame, channels: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most liked videos with their channel names."""
    joined = _video_channel(videos, channels, ["video_id", "video_name", "like_count"], ["channel_id", "channel_name"])
    order = [F.col("like_count").desc_nulls_last(), F.col("video_id").asc(), F.col("channel_id").asc()]
    return top_k(joined, order, k).select("video_name", "like_count", "channel_name")


def likes_per_video(videos: DataFrame) -> DataFrame:
    """Every video's name with its like count (dislikes are not collected)."""
    return videos.select("video_name", "like_count")


def views_per_channel(channels: DataFrame) -> DataFrame:
    """Every channel's stated total views with its name."""
    return channels.select("views", "channel_name")


def channels_publishing_in_year(videos: DataFrame, channels: DataFrame, year: int = PUBLISH_YEAR) -> DataFrame:
    """One row per video published in ``year``, with its channel name and publish time.

    The year comes from the date written in the first ten characters, so the session
    time zone cannot shift it.  The prefix test is redundant with the date check but is
    pushed into the Parquet scan as a ``StringStartsWith`` filter.
    """
    v = videos.where(F.col("published_at").startswith(f"{year:04d}-")).where(
        F.year(date_prefix(F.col("published_at"))) == year
    )
    return _video_channel(v, channels, ["published_at"], ["channel_name"]).select("channel_name", "published_at")


def _avg_minutes(total: str, n: str):
    """Exact mean of seconds in minutes, rounded half away from zero to two places, as a double.

    round(total / n / 60, 2) * 100 = floor((10*|total| + 3*n) / (6*n)) for n > 0, with the
    sign of total; integer arithmetic avoids any binary rounding error.
    """
    t, c = F.col(total), F.col(n)
    hundredths = F.signum(t).cast("bigint") * F.expr(f"(abs({total}) * 10 + {n} * 3) div ({n} * 6)")
    return F.when(c > 0, hundredths / F.lit(100.0))


def length_sums(videos: DataFrame) -> DataFrame:
    """(playlist_id, total, n): seconds of video and the number of videos that state them."""
    return videos.groupBy("playlist_id").agg(F.sum("duration_seconds").alias("total"), F.count("duration_seconds").alias("n"))


def avg_duration_per_channel(videos: DataFrame, channels: DataFrame, collation: str | None = None) -> DataFrame:
    """Mean video length in minutes per channel *name*; channels sharing a name merge.

    Names are compared exactly, or by a collation: ``UNICODE_CI_AI`` also merges names that differ only in case or accents.
    """
    return mean_lengths(length_sums(videos), channels, collation)


def mean_lengths(sums: DataFrame, channels: DataFrame, collation: str | None = None) -> DataFrame:
    """The report from ``length_sums``; merged names are shown as the first of them by code point."""
    joined = sums.join(channels.select("playlist_id", "channel_name"), "playlist_id")
    name = F.collate("channel_name", collation) if collation else F.col("channel_name")
    merged = joined.groupBy(name.alias("_name")).agg(
        F.min("channel_name").alias("channel_name"), F.sum("total").alias("_total"), F.sum("n").alias("_n")
    )
    return merged.select("channel_name", _avg_minutes("_total", "_n").alias("avg_duration_minutes"))


def top_commented_videos(
    channels: DataFrame, playlists: DataFrame, videos: DataFrame, comments: DataFrame, k: int = TOP_K
) -> DataFrame:
    """The k videos with the most loaded comments, reached through the playlists table."""
    return top_counted_videos(channels, playlists, videos, comment_counts(comments), k)


def top_counted_videos(channels: DataFrame, playlists: DataFrame, videos: DataFrame, counts: DataFrame, k: int = TOP_K) -> DataFrame:
    linked = (
        videos.select("video_id", "video_name", "playlist_id")
        .join(counts.withColumnRenamed("comment_count", "_n"), "video_id")
        .join(playlists.select("playlist_id"), "playlist_id")
        .join(channels.select("playlist_id", "channel_name"), "playlist_id")
    )
    groups = linked.groupBy("video_id", "video_name", "channel_name").agg(F.sum("_n").alias("comment_count"))
    order = [F.col("comment_count").desc(), F.col("video_id").asc(), F.col("channel_name").asc_nulls_first()]
    return top_k(groups, order, k).select("channel_name", "video_name", "comment_count")


# Report names in menu order; run_report also accepts the menu number 1..10.
REPORTS: dict[str, Callable[[TableSet], DataFrame]] = {
    "videos_with_channels": lambda t: videos_with_channels(t.videos, t.channels),
    "channels_by_video_count": lambda t: channels_by_video_count(t.channels),
    "top_viewed_videos": lambda t: top_viewed_videos(t.videos, t.channels),
    "comments_per_video": lambda t: comments_per_video(t.videos, t.comments),
    "top_liked_videos": lambda t: top_liked_videos(t.videos, t.channels),
    "likes_per_video": lambda t: likes_per_video(t.videos),
    "views_per_channel": lambda t: views_per_channel(t.channels),
    "channels_publishing_in_year": lambda t: channels_publishing_in_year(t.videos, t.channels),
    "avg_duration_per_channel": lambda t: avg_duration_per_channel(t.videos, t.channels),
    "top_commented_videos": lambda t: top_commented_videos(t.channels, t.playlists, t.videos, t.comments),
}

# Display labels of each report's columns, in column order.
REPORT_LABELS = {
    "videos_with_channels": ["Video Name", "Channel Name"],
    "channels_by_video_count": ["Channel Name", "Total Videos"],
    "top_viewed_videos": ["Video Name", "View Count", "Channel Name"],
    "comments_per_video": ["Video Id", "Video Name", "Comment Count"],
    "top_liked_videos": ["Video Name", "Like Count", "Channel Name"],
    "likes_per_video": ["Video Name", "Like Count"],
    "views_per_channel": ["Total Views", "Channel Name"],
    "channels_publishing_in_year": ["Channel Name", "Published At"],
    "avg_duration_per_channel": ["Channel Name", "Average Duration (minutes)"],
    "top_commented_videos": ["Channel Name", "Video Name", "Comment Count"],
}


def run_report(tables: TableSet, name: str | int, labelled: bool = False) -> DataFrame:
    """One report by name (or menu number 1..10), optionally with display labels."""
    if isinstance(name, int) or str(name).isdigit():
        name = list(REPORTS)[int(name) - 1]
    if name not in REPORTS:
        raise KeyError(f"unknown report {name!r}; choose one of {sorted(REPORTS)}")
    result = REPORTS[name](tables)
    return result.toDF(*REPORT_LABELS[name]) if labelled else result


# ---- runners over a folder of warehouse tables ---------------------------------------------
def run_videos_with_channels(spark: SparkSession, root: str) -> DataFrame:
    return run_report(TableSet(spark, root), "videos_with_channels")


def run_channels_by_video_count(spark: SparkSession, root: str) -> DataFrame:
    return run_report(TableSet(spark, root), "channels_by_video_count")


def run_top_viewed_videos(spark: SparkSession, root: str) -> DataFrame:
    return run_report(TableSet(spark, root), "top_viewed_videos")


def run_comments_per_video(spark: SparkSession, root: str) -> DataFrame:
    return run_report(TableSet(spark, root), "comments_per_video")


def run_top_liked_videos(spark: SparkSession, root: str) -> DataFrame:
    return run_report(TableSet(spark, root), "top_liked_videos")


def run_likes_per_video(spark: SparkSession, root: str) -> DataFrame:
    return run_report(TableSet(spark, root), "likes_per_video")


def run_views_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return run_report(TableSet(spark, root), "views_per_channel")


def run_channels_publishing_in_year(spark: SparkSession, root: str) -> DataFrame:
    return run_report(TableSet(spark, root), "channels_publishing_in_year")


def run_avg_duration_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return run_report(TableSet(spark, root), "avg_duration_per_channel")


def run_top_commented_videos(spark: SparkSession, root: str) -> DataFrame:
    return run_report(TableSet(spark, root), "top_commented_videos")


def run_default_report(spark: SparkSession, root: str) -> DataFrame:
    """The report a user sees first: the most viewed videos, with display labels."""
    return run_report(TableSet(spark, root), "top_viewed_videos", labelled=True)


# ---- expected-result SQL (DuckDB dialect) stating what each report returns ---------------------
VIDEOS_WITH_CHANNELS_SQL = """
SELECT v.video_name, c.channel_name
FROM videos v JOIN channels c ON v.playlist_id = c.playlist_id
"""

CHANNELS_BY_VIDEO_COUNT_SQL = """
SELECT channel_name, total_videos FROM channels
ORDER BY total_videos DESC NULLS LAST, channel_id
"""

TOP_VIEWED_VIDEOS_SQL = """
SELECT v.video_name, v.view_count, c.channel_name
FROM videos v JOIN channels c ON v.playlist_id = c.playlist_id
ORDER BY v.view_count DESC NULLS LAST, v.video_id, c.channel_id
LIMIT 10
"""

COMMENTS_PER_VIDEO_SQL = """
SELECT v.video_id, v.video_name, count(*) AS comment_count
FROM videos v JOIN comments m ON v.video_id = m.video_id
GROUP BY v.video_id, v.video_name
"""

TOP_LIKED_VIDEOS_SQL = """
SELECT v.video_name, v.like_count, c.channel_name
FROM videos v JOIN channels c ON v.playlist_id = c.playlist_id
ORDER BY v.like_count DESC NULLS LAST, v.video_id, c.channel_id
LIMIT 10
"""

LIKES_PER_VIDEO_SQL = "SELECT video_name, like_count FROM videos"

VIEWS_PER_CHANNEL_SQL = "SELECT views, channel_name FROM channels"

CHANNELS_PUBLISHING_IN_YEAR_SQL = """
SELECT c.channel_name, v.published_at
FROM videos v JOIN channels c ON v.playlist_id = c.playlist_id
WHERE regexp_matches(substr(v.published_at, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  AND year(TRY_CAST(substr(v.published_at, 1, 10) AS DATE)) = 2023
"""

AVG_DURATION_PER_CHANNEL_SQL = """
SELECT c.channel_name,
       CASE WHEN count(v.duration_seconds) > 0 THEN
         sign(sum(v.duration_seconds))
         * ((10 * abs(sum(v.duration_seconds)) + 3 * count(v.duration_seconds))
            // (6 * count(v.duration_seconds))) / 100.0
       END::DOUBLE AS avg_duration_minutes
FROM videos v JOIN channels c ON v.playlist_id = c.playlist_id
GROUP BY c.channel_name
"""

TOP_COMMENTED_VIDEOS_SQL = """
SELECT c.channel_name, v.video_name, count(*) AS comment_count
FROM channels c
JOIN playlists p ON c.playlist_id = p.playlist_id
JOIN videos v ON v.playlist_id = p.playlist_id
JOIN comments m ON m.video_id = v.video_id
GROUP BY v.video_id, v.video_name, c.channel_name
ORDER BY comment_count DESC, v.video_id, c.channel_name NULLS FIRST
LIMIT 10
"""
