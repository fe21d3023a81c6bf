"""Warehouse analytics beyond the ten reports: per-channel summaries, engagement,
commenter activity, text statistics, audits and privacy erasure.

Comment-side work is aggregated per video (or per video and author) before it is
joined to videos and channels, so a video or channel holding a large share of
the comments is reduced by partial aggregation before any shuffle on its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.functions.parsing import date_prefix, utc_instant
from vidlake.functions.text import normalize_name, normalize_spaced_text, nonempty, unescape_comment_html, words
from vidlake.operators.topk import dense_rank_desc, top_k_per_group
from vidlake.sources.tables import TableSet


def video_channel(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """(video_id, channel_id) for every video joined to a channel on its uploads playlist."""
    return videos.select("video_id", "playlist_id").join(channels.select("playlist_id", "channel_id"), "playlist_id").drop(
        "playlist_id"
    )


def channel_summary(channels: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Per channel: loaded videos, their views, likes and comments, first and last publish time."""
    per_video_comments = comments.groupBy("video_id").agg(F.count(F.lit(1)).alias("_c"))
    v = videos.select(
        "video_id", "playlist_id", "view_count", "like_count", utc_instant(F.col("published_at")).alias("_ts")
    ).join(per_video_comments, "video_id", "left")
    per_playlist = v.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("loaded_videos"),
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"),
        F.sum("_c").alias("loaded_comments"),
        F.min("_ts").alias("first_published_at"),
        F.max("_ts").alias("last_published_at"),
    )
    zero = F.lit(0).cast("bigint")
    return channels.select("channel_id", "channel_name", "playlist_id").join(per_playlist, "playlist_id", "left").select(
        "channel_id",
        "channel_name",
        F.coalesce("loaded_videos", zero).alias("loaded_videos"),
        F.coalesce("total_views", zero).alias("total_views"),
        F.coalesce("total_likes", zero).alias("total_likes"),
        F.coalesce("loaded_comments", zero).alias("loaded_comments"),
        "first_published_at",
        "last_published_at",
    )


def video_engagement(videos: DataFrame) -> DataFrame:
    """Likes per view and stated comments per thousand views."""
    views = F.col("view_count")
    ok = views.isNotNull() & (views != 0)
    return videos.select(
        "video_id",
        F.when(ok, F.col("like_count").cast("double") / views).alias("like_rate"),
        F.when(ok, F.col("comment_count").cast("double") * 1000 / views).alias("comments_per_1000_views"),
    )


def top_videos_per_channel(channels: DataFrame, videos: DataFrame, k: int = 3) -> DataFrame:
    """Each channel's k most viewed videos."""
    v = videos.where(F.col("view_count").isNotNull()).select("video_id", "playlist_id", "view_count")
    joined = v.join(channels.select("playlist_id", "channel_id"), "playlist_id")
    ranked = top_k_per_group(joined, "channel_id", [F.col("view_count").desc(), F.col("video_id").asc()], k)
    return ranked.select("channel_id", F.col("rank").cast("int"), "video_id", "view_count")


def monthly_uploads_per_channel(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Loaded videos per channel and calendar month of publication."""
    v = videos.select("playlist_id", F.date_format(date_prefix(F.col("published_at")), "yyyy-MM").alias("month")).where(
        F.col("month").isNotNull()
    )
    per_playlist = v.groupBy("playlist_id", "month").agg(F.count(F.lit(1)).alias("videos"))
    return per_playlist.join(channels.select("playlist_id", "channel_id"), "playlist_id").groupBy("channel_id", "month").agg(
        F.sum("videos").alias("videos")
    )


def comment_activity_by_day(comments: DataFrame) -> DataFrame:
    """Per video and day: comments posted and distinct authors."""
    c = comments.where(F.col("video_id").isNotNull()).select(
        "video_id", date_prefix(F.col("comment_published_date")).alias("day"), nonempty(F.col("comment_author")).alias("a")
    )
    return c.where(F.col("day").isNotNull()).groupBy("video_id", "day").agg(
        F.count(F.lit(1)).alias("comments"), F.count_distinct("a").alias("authors")
    )


def _author_video_counts(comments: DataFrame) -> DataFrame:
    """Comments per (author, video) with null and empty authors left out."""
    return (
        comments.where(F.col("comment_author").isNotNull() & (F.col("comment_author") != ""))
        .groupBy(F.col("comment_author").alias("author"), "video_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_commenters(comments: DataFrame, videos: DataFrame, channels: DataFrame, k: int = 100) -> DataFrame:
    """The k most active authors with the videos and channels they reached."""
    av = _author_video_counts(comments)
    per_author = av.groupBy("author").agg(F.sum("n").alias("comments"), F.count_distinct("video_id").alias("videos"))
    w = Window.orderBy(F.col("comments").desc(), F.col("author").asc())
    top = per_author.orderBy(F.col("comments").desc(), F.col("author").asc()).limit(k)
    reach = (
        av.join(top.select("author"), "author", "left_semi")
        .join(video_channel(videos, channels), "video_id")
        .groupBy("author")
        .agg(F.count_distinct("channel_id").alias("channels"))
    )
    return top.join(reach, "author", "left").select(
        "author",
        F.row_number().over(w).cast("int").alias("rank"),
        "comments",
        "videos",
        F.coalesce("channels", F.lit(0).cast("bigint")).alias("channels"),
    )


def channel_author_counts(channels: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Comments per (channel, author), exact author comparison, null and empty authors left out."""
    av = _author_video_counts(comments)
    return av.join(video_channel(videos, channels), "video_id").groupBy("channel_id", "author").agg(F.sum("n").alias("comments"))


def top_commenters_per_channel(channels: DataFrame, videos: DataFrame, comments: DataFrame, k: int = 5) -> DataFrame:
    """Each channel's k most active comment authors."""
    ca = channel_author_counts(channels, videos, comments)
    ranked = top_k_per_group(ca, "channel_id", [F.col("comments").desc(), F.col("author").asc()], k)
    return ranked.select("channel_id", F.col("rank").cast("int"), "author", "comments")


def comment_count_gap(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Stated comment count against comments actually loaded, per video."""
    loaded = comments.groupBy("video_id").agg(F.count(F.lit(1)).alias("loaded_comments"))
    return videos.select("video_id", F.col("comment_count").alias("stated_comments")).join(loaded, "video_id", "left").select(
        "video_id",
        "stated_comments",
        F.coalesce("loaded_comments", F.lit(0).cast("bigint")).alias("loaded_comments"),
        (F.col("stated_comments") - F.coalesce("loaded_comments", F.lit(0).cast("bigint"))).alias("gap"),
    )


def caption_share_per_channel(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Captioned, uncaptioned and unknown videos per channel, and the captioned share."""
    v = videos.select("playlist_id", "caption_status").join(channels.select("playlist_id", "channel_id"), "playlist_id")
    agg = v.groupBy("channel_id").agg(
        F.count(F.when(F.col("caption_status") == "true", 1)).alias("captioned"),
        F.count(F.when(F.col("caption_status") == "false", 1)).alias("uncaptioned"),
        F.count(F.when(~F.col("caption_status").isin("true", "false") | F.col("caption_status").isNull(), 1)).alias("unknown"),
    )
    known = F.col("captioned") + F.col("uncaptioned")
    return agg.select("*", F.when(known > 0, F.col("captioned") / known.cast("double")).alias("caption_share"))


def duration_histogram(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Videos per channel by length band."""
    s = F.col("duration_seconds")
    v = videos.select("playlist_id", "duration_seconds").join(channels.select("playlist_id", "channel_id"), "playlist_id")
    return v.groupBy("channel_id").agg(
        F.count(F.when(s < 240, 1)).alias("under_4_min"),
        F.count(F.when((s >= 240) & (s <= 1200), 1)).alias("from_4_to_20_min"),
        F.count(F.when(s > 1200, 1)).alias("over_20_min"),
        F.count(F.when(s.isNull(), 1)).alias("unknown"),
    )


def publish_hour_profile(videos: DataFrame) -> DataFrame:
    """Videos per UTC weekday (1 = Monday) and hour of publication.

    Weekday and hour come from the epoch seconds of the instant, so the session time
    zone does not move them.
    """
    secs = F.unix_seconds(utc_instant(F.col("published_at")))
    days = F.floor(secs / 86400)
    v = videos.select(
        (F.pmod(days + 3, F.lit(7)) + 1).cast("int").alias("weekday"),
        F.floor(F.pmod(secs, F.lit(86400)) / 3600).cast("int").alias("hour"),
    ).where(F.col("weekday").isNotNull())
    return v.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("videos"))


def channel_name_collisions(channels: DataFrame) -> DataFrame:
    """Names shared by different channels once case and surrounding white space are ignored."""
    c = channels.where(F.col("channel_name").isNotNull()).select(
        "channel_id", "channel_name", normalize_name(F.col("channel_name")).alias("normalized_name")
    )
    return (
        c.groupBy("normalized_name")
        .agg(F.count_distinct("channel_id").alias("channels"), F.count_distinct("channel_name").alias("spellings"))
        .where(F.col("channels") >= 2)
    )


def search_videos_by_keyword(videos: DataFrame, term: str = "love") -> DataFrame:
    """Videos whose name or description contains ``term``, ignoring case."""
    needle = F.lower(F.lit(term))
    v = videos.select(
        "video_id",
        F.coalesce(F.contains(F.lower("video_name"), needle), F.lit(False)).alias("in_name"),
        F.coalesce(F.contains(F.lower("video_description"), needle), F.lit(False)).alias("in_description"),
    )
    return v.where(F.col("in_name") | F.col("in_description"))


def comment_word_counts(comments: DataFrame, k: int = 100) -> DataFrame:
    """The k most used words in comments, case-insensitive, with how many comments use each."""
    found = comments.select(F.array_sort(words(F.lower(unescape_comment_html(F.col("comment_text"))))).alias("w"))
    # In order, a comment's first use of a word is the one that follows another word.
    pairs = F.zip_with("w", F.concat(F.array(F.lit(None)), "w"), lambda word, before: F.struct(word.alias("word"), before.alias("before")))
    uses = found.select(F.inline(pairs)).where(F.col("word").isNotNull())
    first = F.count_if(~F.col("word").eqNullSafe(F.col("before")))
    per_word = uses.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"), first.alias("comments"))
    w = Window.orderBy(F.col("occurrences").desc(), F.col("word").asc())
    top = per_word.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(k)
    return top.select("word", F.row_number().over(w).cast("int").alias("rank"), "occurrences", "comments")


def repeated_comment_texts(comments: DataFrame, min_videos: int = 3) -> DataFrame:
    """Normalised comment texts found on at least ``min_videos`` videos (copy-paste spam)."""
    c = comments.select(
        normalize_spaced_text(F.col("comment_text")).alias("normalized_text"), "video_id", nonempty(F.col("comment_author")).alias("a")
    ).where(F.col("normalized_text").isNotNull() & (F.col("normalized_text") != ""))
    return (
        c.groupBy("normalized_text")
        .agg(F.count_distinct("video_id").alias("videos"), F.count(F.lit(1)).alias("comments"), F.count_distinct("a").alias("authors"))
        .where(F.col("videos") >= min_videos)
    )


def first_comment_delay(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """When each video's first comment arrived and how long after publication, in seconds."""
    first = (
        comments.select("video_id", utc_instant(F.col("comment_published_date")).alias("t"))
        .where(F.col("t").isNotNull())
        .groupBy("video_id")
        .agg(F.min("t").alias("first_comment_at"))
    )
    v = videos.select("video_id", utc_instant(F.col("published_at")).alias("p")).where(F.col("p").isNotNull())
    return v.join(first, "video_id").select(
        "video_id", "first_comment_at", (F.unix_seconds("first_comment_at") - F.unix_seconds("p")).alias("delay_seconds")
    )


def channel_rank_by_subscribers(channels: DataFrame) -> DataFrame:
    """Dense rank of channels by subscribers, largest first (distributed; see ``dense_rank_desc``)."""
    ranked = dense_rank_desc(channels.select("channel_id", "channel_name", "subscribers"), "subscribers")
    return ranked.select("channel_id", "channel_name", "subscribers", "rank")


def avg_duration_per_channel_id(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Mean video length in minutes per channel id, rounded half up exactly to two places."""
    from vidlake.plans.reports import _avg_minutes

    v = videos.select("playlist_id", "duration_seconds").join(channels.select("playlist_id", "channel_id", "channel_name"), "playlist_id")
    agg = v.groupBy("channel_id", "channel_name").agg(
        F.sum("duration_seconds").alias("_total"), F.count("duration_seconds").alias("_n")
    )
    return agg.select("channel_id", "channel_name", _avg_minutes("_total", "_n").alias("avg_duration_minutes"))


def referential_orphans(channels: DataFrame, playlists: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Warehouse rows whose reference leads nowhere, which reports silently drop."""
    def orphans(rows: DataFrame, key: str, ref: str, target: DataFrame, target_key: str, table: str) -> DataFrame:
        known = target.select(F.col(target_key).alias(ref)).where(F.col(ref).isNotNull()).distinct()
        return rows.select(key, ref).join(known, ref, "left_anti").select(
            F.lit(table).alias("table_name"), F.col(key).alias("row_key"), F.col(ref).alias("missing_ref")
        )

    return (
        orphans(videos, "video_id", "playlist_id", channels, "playlist_id", "videos")
        .unionByName(orphans(comments, "comment_id", "video_id", videos, "video_id", "comments"))
        .unionByName(orphans(playlists, "playlist_id", "channel_id", channels, "channel_id", "playlists"))
    )


def erase_author_comments(comments: DataFrame, author: str) -> DataFrame:
    """The comments table without any row by ``author`` (exact match; null authors stay)."""
    return comments.where(~F.col("comment_author").eqNullSafe(F.lit(author)))


def erase_author_from_lake(lake: DataFrame, author: str) -> DataFrame:
    """Lake documents with the author's comment elements removed; everything else unchanged."""
    def keep(c):
        return ~c["Comment_Author"].eqNullSafe(F.lit(author))

    videos = F.transform("videos", lambda v: v.withField("comments", F.filter(v["comments"], keep)))
    return lake.select("harvest_seq", "channel", videos.alias("videos"))


def audience_retention_per_channel(channels: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Per channel and month, how many of the authors who first commented then come back in later months.

    Comments shrink to one row per author, video and month before they meet the channels.
    """
    month = F.trunc(date_prefix(F.col("comment_published_date")), "month").alias("month")
    seen = comments.select("video_id", nonempty(F.col("comment_author")).alias("author"), month).dropna().distinct()
    active = seen.join(video_channel(videos, channels), "video_id").groupBy("channel_id", "author")
    months = active.agg(F.min("month").alias("first_month"), F.collect_set("month").alias("months"))
    later = months.select("channel_id", "first_month", F.explode("months").alias("month"))
    months_later = (F.year("month") - F.year("first_month")) * 12 + F.month("month") - F.month("first_month")
    counts = later.groupBy("channel_id", "first_month", months_later.cast("int").alias("months_later")).agg(F.count(F.lit(1)).alias("authors"))
    # Everyone is active in their first month, so its count is the cohort's size.
    cohort = F.max("authors").over(Window.partitionBy("channel_id", "first_month"))
    return counts.withColumn("cohort_authors", cohort).withColumn("share", F.col("authors") / F.col("cohort_authors"))


def sample_comments(comments: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Comments whose id and seed hash into the wanted fraction; files and partitions don't matter."""
    share = F.pmod(F.xxhash64("comment_id", F.lit(seed)), F.lit(1_000_000_007)) / 1_000_000_007
    return comments.where(share < fraction)


# ---- runners --------------------------------------------------------------------------------------
def run_channel_summary(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return channel_summary(t.channels, t.videos, t.comments)


def run_video_engagement(spark: SparkSession, root: str) -> DataFrame:
    return video_engagement(TableSet(spark, root).videos)


def run_top_videos_per_channel(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return top_videos_per_channel(t.channels, t.videos)


def run_monthly_uploads_per_channel(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return monthly_uploads_per_channel(t.channels, t.videos)


def run_comment_activity_by_day(spark: SparkSession, root: str) -> DataFrame:
    return comment_activity_by_day(TableSet(spark, root).comments)


def run_top_commenters(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return top_commenters(t.comments, t.videos, t.channels)


def run_top_commenters_per_channel(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return top_commenters_per_channel(t.channels, t.videos, t.comments)


def run_comment_count_gap(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return comment_count_gap(t.videos, t.comments)


def run_caption_share_per_channel(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return caption_share_per_channel(t.channels, t.videos)


def run_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return duration_histogram(t.channels, t.videos)


def run_publish_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return publish_hour_profile(TableSet(spark, root).videos)


def run_channel_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return channel_name_collisions(TableSet(spark, root).channels)


def run_search_videos_by_keyword(spark: SparkSession, root: str) -> DataFrame:
    return search_videos_by_keyword(TableSet(spark, root).videos, "love")


def run_comment_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return comment_word_counts(TableSet(spark, root).comments)


def run_repeated_comment_texts(spark: SparkSession, root: str) -> DataFrame:
    return repeated_comment_texts(TableSet(spark, root).comments)


def run_first_comment_delay(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return first_comment_delay(t.videos, t.comments)


def run_channel_rank_by_subscribers(spark: SparkSession, root: str) -> DataFrame:
    return channel_rank_by_subscribers(TableSet(spark, root).channels)


def run_avg_duration_per_channel_id(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return avg_duration_per_channel_id(t.channels, t.videos)


def run_referential_orphans(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return referential_orphans(t.channels, t.playlists, t.videos, t.comments)


def run_audience_retention_per_channel(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return audience_retention_per_channel(t.channels, t.videos, t.comments)


def run_sample_comments(spark: SparkSession, root: str) -> DataFrame:
    return sample_comments(TableSet(spark, root).comments)


# ---- expected-result SQL (DuckDB dialect) stating what some of these jobs return -------------------
CHANNEL_SUMMARY_SQL = """
WITH v AS (
  SELECT v.video_id, v.playlist_id, v.view_count, v.like_count,
         CASE WHEN regexp_matches(v.published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
              THEN TRY_CAST(replace(replace(v.published_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS ts,
         (SELECT count(*) FROM comments m WHERE m.video_id = v.video_id) AS c
  FROM videos v)
SELECT ch.channel_id, ch.channel_name,
       count(v.video_id) AS loaded_videos,
       coalesce(sum(v.view_count), 0) AS total_views,
       coalesce(sum(v.like_count), 0) AS total_likes,
       coalesce(sum(v.c), 0) AS loaded_comments,
       min(v.ts) AS first_published_at, max(v.ts) AS last_published_at
FROM channels ch LEFT JOIN v ON v.playlist_id = ch.playlist_id
GROUP BY ch.channel_id, ch.channel_name
"""

COMMENT_COUNT_GAP_SQL = """
SELECT v.video_id, v.comment_count AS stated_comments,
       (SELECT count(*) FROM comments m WHERE m.video_id = v.video_id) AS loaded_comments,
       v.comment_count - (SELECT count(*) FROM comments m WHERE m.video_id = v.video_id) AS gap
FROM videos v
"""

DURATION_HISTOGRAM_SQL = """
SELECT c.channel_id,
       count(*) FILTER (WHERE v.duration_seconds < 240) AS under_4_min,
       count(*) FILTER (WHERE v.duration_seconds BETWEEN 240 AND 1200) AS from_4_to_20_min,
       count(*) FILTER (WHERE v.duration_seconds > 1200) AS over_20_min,
       count(*) FILTER (WHERE v.duration_seconds IS NULL) AS unknown
FROM videos v JOIN channels c ON v.playlist_id = c.playlist_id
GROUP BY c.channel_id
"""

CAPTION_SHARE_PER_CHANNEL_SQL = """
SELECT channel_id, captioned, uncaptioned, unknown,
       CASE WHEN captioned + uncaptioned > 0 THEN captioned / (captioned + uncaptioned) END AS caption_share
FROM (
  SELECT c.channel_id,
         count(*) FILTER (WHERE v.caption_status = 'true') AS captioned,
         count(*) FILTER (WHERE v.caption_status = 'false') AS uncaptioned,
         count(*) FILTER (WHERE v.caption_status IS NULL OR v.caption_status NOT IN ('true', 'false')) AS unknown
  FROM videos v JOIN channels c ON v.playlist_id = c.playlist_id
  GROUP BY c.channel_id)
"""

VIDEO_ENGAGEMENT_SQL = """
SELECT video_id,
       CASE WHEN view_count <> 0 THEN like_count::DOUBLE / view_count END AS like_rate,
       CASE WHEN view_count <> 0 THEN 1000.0 * comment_count / view_count END AS comments_per_1000_views
FROM videos
"""

TOP_VIDEOS_PER_CHANNEL_SQL = """
SELECT channel_id, rank, video_id, view_count FROM (
  SELECT c.channel_id, v.video_id, v.view_count,
         row_number() OVER (PARTITION BY c.channel_id ORDER BY v.view_count DESC, v.video_id) AS rank
  FROM videos v JOIN channels c ON v.playlist_id = c.playlist_id
  WHERE v.view_count IS NOT NULL)
WHERE rank <= 3
"""

CHANNEL_RANK_BY_SUBSCRIBERS_SQL = """
SELECT channel_id, channel_name, subscribers, dense_rank() OVER (ORDER BY subscribers DESC) AS rank
FROM channels WHERE subscribers IS NOT NULL
"""

REFERENTIAL_ORPHANS_SQL = """
SELECT 'videos' AS table_name, video_id AS row_key, playlist_id AS missing_ref FROM videos v
WHERE NOT EXISTS (SELECT 1 FROM channels c WHERE c.playlist_id = v.playlist_id)
UNION ALL
SELECT 'comments', comment_id, video_id FROM comments m
WHERE NOT EXISTS (SELECT 1 FROM videos v WHERE v.video_id = m.video_id)
UNION ALL
SELECT 'playlists', playlist_id, channel_id FROM playlists p
WHERE NOT EXISTS (SELECT 1 FROM channels c WHERE c.channel_id = p.channel_id)
"""

ERASE_AUTHOR_COMMENTS_SQL = """
SELECT * FROM comments WHERE comment_author IS DISTINCT FROM '@kaka_fan'
"""

AVG_DURATION_PER_CHANNEL_ID_SQL = """
SELECT c.channel_id, c.channel_name,
       CASE WHEN count(v.duration_seconds) > 0 THEN
         sign(sum(v.duration_seconds))
         * ((10 * abs(sum(v.duration_seconds)) + 3 * count(v.duration_seconds))
            // (6 * count(v.duration_seconds))) / 100.0
       END::DOUBLE AS avg_duration_minutes
FROM videos v JOIN channels c ON v.playlist_id = c.playlist_id
GROUP BY c.channel_id, c.channel_name
"""

TOP_COMMENTERS_PER_CHANNEL_SQL = """
SELECT channel_id, rank, author, comments FROM (
  SELECT channel_id, author, comments,
         row_number() OVER (PARTITION BY channel_id ORDER BY comments DESC, author) AS rank
  FROM (
    SELECT c.channel_id, m.comment_author AS author, count(*) AS comments
    FROM comments m JOIN videos v ON m.video_id = v.video_id
    JOIN channels c ON v.playlist_id = c.playlist_id
    WHERE m.comment_author IS NOT NULL AND m.comment_author <> ''
    GROUP BY c.channel_id, m.comment_author))
WHERE rank <= 5
"""

MONTHLY_UPLOADS_PER_CHANNEL_SQL = """
SELECT c.channel_id, strftime(TRY_CAST(substr(v.published_at, 1, 10) AS DATE), '%Y-%m') AS month, count(*) AS videos
FROM videos v JOIN channels c ON v.playlist_id = c.playlist_id
WHERE regexp_matches(substr(v.published_at, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  AND TRY_CAST(substr(v.published_at, 1, 10) AS DATE) IS NOT NULL
GROUP BY 1, 2
"""

COMMENT_ACTIVITY_BY_DAY_SQL = """
SELECT video_id, TRY_CAST(substr(comment_published_date, 1, 10) AS DATE) AS day, count(*) AS comments,
       count(DISTINCT CASE WHEN comment_author <> '' THEN comment_author END) AS authors
FROM comments
WHERE video_id IS NOT NULL
  AND regexp_matches(substr(comment_published_date, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
  AND TRY_CAST(substr(comment_published_date, 1, 10) AS DATE) IS NOT NULL
GROUP BY 1, 2
"""

FIRST_COMMENT_DELAY_SQL = """
WITH p AS (
  SELECT video_id, TRY_CAST(replace(replace(published_at, 'T', ' '), 'Z', '') AS TIMESTAMP) AS t FROM videos
  WHERE regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')),
c AS (
  SELECT video_id, min(TRY_CAST(replace(replace(comment_published_date, 'T', ' '), 'Z', '') AS TIMESTAMP)) AS t FROM comments
  WHERE regexp_matches(comment_published_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
  GROUP BY video_id)
SELECT p.video_id, c.t AS first_comment_at, epoch(c.t) - epoch(p.t) AS delay_seconds
FROM p JOIN c ON p.video_id = c.video_id
WHERE p.t IS NOT NULL AND c.t IS NOT NULL
"""

PUBLISH_HOUR_PROFILE_SQL = """
WITH t AS (
  SELECT TRY_CAST(replace(replace(published_at, 'T', ' '), 'Z', '') AS TIMESTAMP) AS ts FROM videos
  WHERE regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$'))
SELECT CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS videos
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
"""

TOP_COMMENTERS_SQL = """
WITH a AS (
  SELECT comment_author AS author, count(*) AS comments, count(DISTINCT video_id) AS videos
  FROM comments WHERE comment_author IS NOT NULL AND comment_author <> '' GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY comments DESC, author) AS rank FROM a),
ch AS (
  SELECT m.comment_author AS author, count(DISTINCT c.channel_id) AS channels
  FROM comments m JOIN videos v ON m.video_id = v.video_id JOIN channels c ON v.playlist_id = c.playlist_id
  GROUP BY 1)
SELECT r.author, CAST(r.rank AS INTEGER) AS rank, r.comments, r.videos, coalesce(ch.channels, 0) AS channels
FROM r LEFT JOIN ch ON r.author = ch.author WHERE r.rank <= 100
"""

AUDIENCE_RETENTION_PER_CHANNEL_SQL = """
WITH active AS (
  SELECT DISTINCT ch.channel_id, c.comment_author AS author,
         date_trunc('month', try_cast(left(c.comment_published_date, 10) AS DATE))::DATE AS month
  FROM comments c JOIN videos v ON c.video_id = v.video_id JOIN channels ch ON v.playlist_id = ch.playlist_id
  WHERE c.comment_author <> '' AND regexp_matches(c.comment_published_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(left(c.comment_published_date, 10) AS DATE) IS NOT NULL),
firsts AS (SELECT channel_id, author, min(month) AS first_month FROM active GROUP BY ALL),
sizes AS (SELECT channel_id, first_month, count(*) AS cohort_authors FROM firsts GROUP BY ALL)
SELECT a.channel_id, first_month, CAST(date_diff('month', first_month, month) AS INT) AS months_later,
       count(*) AS authors, cohort_authors, count(*) / cohort_authors AS share
FROM active a JOIN firsts USING (channel_id, author) JOIN sizes USING (channel_id, first_month)
GROUP BY a.channel_id, first_month, month, cohort_authors
"""
