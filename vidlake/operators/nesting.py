"""Flatten nested harvest documents, and nest flat rows back into documents.

Flattening reads only the leaves it needs: it zips the wanted ``videos.<field>``
arrays before exploding, which Parquet nested-schema pruning turns into a scan
of just those leaves (exploding ``videos`` whole would read every comment body).

A document may also be stored as segments, rows of the same shape that each hold some of its videos and comments.  Their
columns ``video_from`` and ``comment_from`` say how many videos, and comments of the first one, come before; positions
count from there, so segments flatten into the same rows as the whole document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VIDEO_FIELDS = [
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
COMMENT_FIELDS = ["Video_ID", "Comment_Id", "Comment_Text", "Comment_Author", "Comment_PublishedAt"]


#: Most comments in one segment.
SEGMENT_COMMENTS = 1000


def _before(lake: DataFrame, offset: str) -> Column:
    """How many elements of a document lie before this row's: none but in segments."""
    return F.col(offset) if offset in lake.columns else F.lit(0)


def split_documents(lake: DataFrame, most: int = SEGMENT_COMMENTS) -> DataFrame:
    """Documents as segments of one video and at most ``most`` of its comments; documents without videos are one segment.

    Only the first segment names the channel in full, the others just its playlist.
    """
    videos = lake.select("harvest_seq", "channel", F.posexplode_outer("videos").alias("video_from", "v"))
    starts = F.sequence(F.lit(0), F.greatest(F.coalesce(F.size("v.comments"), F.lit(0)) - 1, F.lit(0)), F.lit(most))
    parts = videos.select("*", F.explode(starts).alias("comment_from"))
    part = F.col("v").withField("comments", F.slice("v.comments", F.col("comment_from") + 1, most))
    return parts.select(
        "harvest_seq",
        F.coalesce("video_from", F.lit(0)).alias("video_from"),
        "comment_from",
        segment_channel(lake.schema["channel"].dataType).alias("channel"),
        F.when(F.col("v").isNull(), F.array().cast(lake.schema["videos"].dataType)).otherwise(F.array(part)).alias("videos"),
    )


def segment_channel(kind: StructType) -> Column:
    """A segment's channel: whole in the document's first one, else with its playlist alone."""
    first = (F.coalesce("video_from", F.lit(0)) == 0) & (F.col("comment_from") == 0)
    return F.struct(
        *(F.when(first | F.lit(f.name == "channel_Playlist_Id"), F.col(f"channel.{f.name}")).alias(f.name) for f in kind.fields)
    )


def explode_videos(
    lake: DataFrame, fields: Sequence[str], channel_fields: Sequence[str] = (), comment_sizes: bool = False
) -> DataFrame:
    """One row per video element: ``harvest_seq``, ``position`` and the chosen leaves.

    ``comment_sizes`` adds ``stored_comments``, the element's comment count.  Read the lake
    with ``read_lake_for_videos`` for this: its comment elements hold only the repeated,
    run-length encoded ``Video_ID`` leaf, so no comment text is scanned.
    """
    arrays = [F.col(f"videos.{f}").alias(f) for f in fields]
    if comment_sizes:
        arrays.append(F.transform(F.col("videos.comments"), lambda a: F.size(a)).alias("stored_comments"))
    names = list(fields) + (["stored_comments"] if comment_sizes else [])
    zipped = lake.select(
        "harvest_seq",
        *[F.col(f"channel.{c}").alias(c) for c in channel_fields],
        F.arrays_zip(*arrays).alias("_v"),
        _before(lake, "video_from").alias("_from"),
    )
    exploded = zipped.select("harvest_seq", "_from", *channel_fields, F.posexplode("_v").alias("position", "_e"))
    return exploded.select(
        "harvest_seq", (F.col("_from") + F.col("position")).alias("position"), *channel_fields, *[F.col(f"_e.{n}").alias(n) for n in names]
    )


def explode_comments(lake: DataFrame, fields: Sequence[str] = COMMENT_FIELDS, channel_fields: Sequence[str] = ()) -> DataFrame:
    """One row per comment element: harvest, video position, comment position, parent id, leaves."""
    videos = lake.select(
        "harvest_seq",
        _before(lake, "video_from").alias("_video"),
        _before(lake, "comment_from").alias("_comment"),
        *[F.col(f"channel.{c}").alias(c) for c in channel_fields],
        F.posexplode(F.arrays_zip(F.col("videos.Video_Id").alias("Video_Id"), F.col("videos.comments").alias("comments"))).alias(
            "video_position", "_v"
        ),
    )
    comments = videos.select(
        "harvest_seq",
        *channel_fields,
        (F.col("_video") + F.col("video_position")).alias("video_position"),
        # Only the first video of a segment has comments in an earlier one.
        F.when(F.col("video_position") == 0, F.col("_comment")).otherwise(0).alias("_comment"),
        F.col("_v.Video_Id").alias("parent_video_id"),
        F.posexplode("_v.comments").alias("comment_position", "_c"),
    )
    return comments.select(
        "harvest_seq",
        "video_position",
        (F.col("_comment") + F.col("comment_position")).alias("comment_position"),
        "parent_video_id",
        *channel_fields,
        *[F.col(f"_c.{f}").alias(f) for f in fields],
    )
