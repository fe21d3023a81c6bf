"""Explicit schemas for every table the jobs read.

Readers never infer a schema: a scan with an explicit schema fails fast on a
changed layout and lets Catalyst prune nested fields before they are read.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def envelope(item: T.StructType) -> T.StructType:
    """The landing envelope shared by the four response kinds."""
    return _struct(
        ("harvest_seq", L),
        ("request_id", S),
        ("page_no", T.IntegerType()),
        ("error", S),
        ("fetched_at", T.TimestampType()),
        ("response", _struct(("items", T.ArrayType(item, True)), ("nextPageToken", S))),
    )


CHANNEL_ITEM = _struct(
    ("kind", S),
    ("id", S),
    ("snippet", _struct(("title", S), ("description", S), ("publishedAt", S))),
    ("statistics", _struct(("subscriberCount", S), ("viewCount", S), ("videoCount", S), ("hiddenSubscriberCount", S))),
    ("contentDetails", _struct(("relatedPlaylists", _struct(("uploads", S))),)),
)

PLAYLIST_ITEM = _struct(
    ("id", S),
    ("snippet", _struct(("position", L), ("title", S))),
    ("contentDetails", _struct(("videoId", S), ("videoPublishedAt", S))),
)

VIDEO_ITEM = _struct(
    ("kind", S),
    ("id", S),
    (
        "snippet",
        _struct(
            ("publishedAt", S),
            ("channelId", S),
            ("title", S),
            ("description", S),
            ("thumbnails", _struct(("default", _struct(("url", S),)),)),
        ),
    ),
    ("statistics", _struct(("viewCount", S), ("likeCount", S), ("favoriteCount", S), ("commentCount", S))),
    ("contentDetails", _struct(("duration", S), ("caption", S))),
)

COMMENT_THREAD_ITEM = _struct(
    ("id", S),
    (
        "snippet",
        _struct(
            ("videoId", S),
            (
                "topLevelComment",
                _struct(
                    ("id", S),
                    (
                        "snippet",
                        _struct(("textDisplay", S), ("authorDisplayName", S), ("publishedAt", S), ("likeCount", L)),
                    ),
                ),
            ),
            ("totalReplyCount", L),
        ),
    ),
)

HARVEST_REQUESTS = _struct(
    ("harvest_seq", L), ("channel_id", S), ("requested_at", T.TimestampType()), ("requested_by", S)
)
CHANNEL_RESPONSES = envelope(CHANNEL_ITEM)
PLAYLIST_ITEM_RESPONSES = envelope(PLAYLIST_ITEM)
VIDEO_RESPONSES = envelope(VIDEO_ITEM)
COMMENT_THREAD_RESPONSES = envelope(COMMENT_THREAD_ITEM)

LAKE_CHANNEL = _struct(
    ("Channel_Name", S),
    ("Channel_Id", S),
    ("Subscribers_Count", S),
    ("Views", S),
    ("Channel_Description", S),
    ("Total_Videos", S),
    ("channel_Playlist_Id", S),
)
LAKE_COMMENT = _struct(
    ("Video_ID", S), ("Comment_Id", S), ("Comment_Text", S), ("Comment_Author", S), ("Comment_PublishedAt", S)
)
LAKE_VIDEO = _struct(
    ("Video_Id", S),
    ("Video_Name", S),
    ("Video_Description", S),
    ("Video_Statistics", S),
    ("Comment_Count", S),
    ("View_Count", S),
    ("Like_Count", S),
    ("Favorite_Count", S),
    ("Published_At", S),
    ("Duration", S),
    ("Total_Time", L),
    ("Thumbnail", S),
    ("Caption_Status", S),
    ("comments", T.ArrayType(LAKE_COMMENT, True)),
)
LAKE_HARVESTS = _struct(("harvest_seq", L), ("channel", LAKE_CHANNEL), ("videos", T.ArrayType(LAKE_VIDEO, True)))

CHANNELS = _struct(
    ("channel_id", S),
    ("channel_name", S),
    ("subscribers", L),
    ("views", L),
    ("description", S),
    ("total_videos", L),
    ("playlist_id", S),
)
PLAYLISTS = _struct(("playlist_id", S), ("channel_id", S))
VIDEOS = _struct(
    ("video_id", S),
    ("playlist_id", S),
    ("video_name", S),
    ("video_description", S),
    ("video_statistics", S),
    ("comment_count", L),
    ("view_count", L),
    ("like_count", L),
    ("favorite_count", L),
    ("published_at", S),
    ("duration", S),
    ("duration_seconds", L),
    ("thumbnail", S),
    ("caption_status", S),
)
COMMENTS = _struct(
    ("comment_id", S), ("video_id", S), ("comment_text", S), ("comment_author", S), ("comment_published_date", S)
)

# Unique key of each warehouse table.
WAREHOUSE_KEYS = {"channels": "channel_id", "playlists": "playlist_id", "videos": "video_id", "comments": "comment_id"}
WAREHOUSE_SCHEMAS = {"channels": CHANNELS, "playlists": PLAYLISTS, "videos": VIDEOS, "comments": COMMENTS}

# Landing tables by response kind, in the order reports list them.
LANDING_KINDS = {
    "channel": ("channel_responses", CHANNEL_RESPONSES),
    "playlist_item": ("playlist_item_responses", PLAYLIST_ITEM_RESPONSES),
    "video": ("video_responses", VIDEO_RESPONSES),
    "comment_thread": ("comment_thread_responses", COMMENT_THREAD_RESPONSES),
}

ALL_SCHEMAS = {
    "harvest_requests": HARVEST_REQUESTS,
    "channel_responses": CHANNEL_RESPONSES,
    "playlist_item_responses": PLAYLIST_ITEM_RESPONSES,
    "video_responses": VIDEO_RESPONSES,
    "comment_thread_responses": COMMENT_THREAD_RESPONSES,
    "lake_harvests": LAKE_HARVESTS,
    **WAREHOUSE_SCHEMAS,
}

# The lake as read by video-level jobs: each comment element keeps only its repeated
# Video_ID leaf, enough to size the arrays without reading any comment text.
LAKE_HARVESTS_COMMENT_SIZES = _struct(
    ("harvest_seq", L),
    ("channel", LAKE_CHANNEL),
    (
        "videos",
        T.ArrayType(
            T.StructType(
                [f for f in LAKE_VIDEO.fields if f.name != "comments"]
                + [T.StructField("comments", T.ArrayType(_struct(("Video_ID", S)), True), True)]
            ),
            True,
        ),
    ),
)
