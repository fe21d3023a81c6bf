"""Landed API responses -> lake fields -> one nested document per accepted harvest.

A harvest requests one channel, lists its uploads playlist (first page, at most
50 videos), fetches each listed video and pages through each video's top-level
comments.  Landed rows may be redelivered as exact copies, so every reader keeps
one row per (harvest_seq, request_id, page_no).

Failure scopes: a channel, playlist or video failure rejects the whole harvest
(:func:`reject_failed_harvests`); a comment failure only cuts that video's
comments (:func:`ingest_comments`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.functions.durations import duration_clock, duration_seconds
from vidlake.operators.nesting import SEGMENT_COMMENTS, segment_channel
from vidlake.operators.topk import running_sum
from vidlake.session import new_scratch_dir, scratch_root
from vidlake.sources.schemas import LAKE_HARVESTS, LANDING_KINDS
from vidlake.sources.store import TableStore
from vidlake.sources.tables import TableSet

MAX_VIDEOS = 50
PAGE_KEY = ["harvest_seq", "request_id", "page_no"]


def distinct_pages(responses: DataFrame) -> DataFrame:
    """One row per landed page key; copies of a page are identical, so any one is kept."""
    return responses.dropDuplicates(PAGE_KEY)


def _ok(responses: DataFrame) -> DataFrame:
    return responses.where(F.col("error").isNull() & F.col("response").isNotNull())


# ---- channels ---------------------------------------------------------------------------------
def _first_channel_item(requests: DataFrame, channel_responses: DataFrame) -> DataFrame:
    pages = distinct_pages(channel_responses.where(F.col("page_no") == 0))
    asked = requests.select("harvest_seq", F.col("channel_id").alias("request_id"))
    return (
        _ok(pages)
        .join(asked, ["harvest_seq", "request_id"], "left_semi")
        .where(F.size("response.items") > 0)
        .select("harvest_seq", "request_id", F.get(F.col("response.items"), 0).alias("item"))
    )


def ingest_channels(requests: DataFrame, channel_responses: DataFrame) -> DataFrame:
    """Seven text fields per harvest from its first channel item; incomplete channels get no row."""
    item = _first_channel_item(requests, channel_responses)
    out = item.select(
        "harvest_seq",
        F.col("request_id").alias("channel_id"),
        F.col("item.snippet.title").alias("channel_name"),
        F.col("item.statistics.subscriberCount").alias("subscribers"),
        F.col("item.statistics.viewCount").alias("views"),
        F.col("item.snippet.description").alias("description"),
        F.col("item.statistics.videoCount").alias("total_videos"),
        F.col("item.contentDetails.relatedPlaylists.uploads").alias("playlist_id"),
    )
    complete = F.lit(True)
    for c in ["channel_name", "subscribers", "views", "description", "total_videos", "playlist_id"]:
        complete = complete & F.col(c).isNotNull()
    return out.where(complete)


# ---- playlist items ---------------------------------------------------------------------------
def ingest_playlist_items(playlist_responses: DataFrame, max_videos: int | None = MAX_VIDEOS) -> DataFrame:
    """Listed video ids per harvest in list order, capped at the first ``max_videos`` items."""
    pages = _ok(distinct_pages(playlist_responses.where(F.col("page_no") == 0)))
    items = F.col("response.items")
    if max_videos is not None:
        items = F.slice(items, 1, max_videos)
    return pages.select(
        "harvest_seq", F.col("request_id").alias("playlist_id"), F.posexplode(items).alias("position", "_i")
    ).select("harvest_seq", "playlist_id", F.col("position").cast("int"), F.col("_i.contentDetails.videoId").alias("video_id"))


# ---- videos -------------------------------------------------------------------------------------
def _video_required(item: Column) -> list[Column]:
    return [
        item["statistics"],
        item["snippet"]["title"],
        item["snippet"]["description"],
        item["snippet"]["publishedAt"],
        item["contentDetails"]["duration"],
        item["snippet"]["thumbnails"]["default"]["url"],
    ]


def ingest_videos(video_responses: DataFrame) -> DataFrame:
    """The lake's thirteen video fields per landed video, with counter defaults and parsed durations.

    Videos whose response has empty items are skipped.
    """
    pages = _ok(distinct_pages(video_responses)).where(F.size("response.items") > 0)
    item = F.get(F.col("response.items"), 0)
    v = pages.select("harvest_seq", "request_id", item.alias("i"))
    complete = F.lit(True)
    for c in _video_required(F.col("i")):
        complete = complete & c.isNotNull()
    zero = F.lit("0")
    stats = F.col("i.statistics")
    duration = F.col("i.contentDetails.duration")
    return v.where(complete).select(
        "harvest_seq",
        F.col("request_id").alias("video_id"),
        F.col("i.snippet.title").alias("video_name"),
        F.col("i.snippet.description").alias("video_description"),
        F.coalesce(stats["commentCount"], zero).alias("video_statistics"),
        F.coalesce(stats["commentCount"], zero).alias("comment_count"),
        F.coalesce(stats["viewCount"], zero).alias("view_count"),
        F.coalesce(stats["likeCount"], zero).alias("like_count"),
        F.coalesce(stats["favoriteCount"], zero).alias("favorite_count"),
        F.col("i.snippet.publishedAt").alias("published_at"),
        duration_clock(duration).alias("duration"),
        duration_seconds(duration).alias("duration_seconds"),
        F.col("i.snippet.thumbnails.default.url").alias("thumbnail"),
        F.col("i.contentDetails.caption").alias("caption_status"),
    )


# ---- comments -------------------------------------------------------------------------------------
def _malformed(c: Column) -> Column:
    top = c["snippet"]["topLevelComment"]
    s = top["snippet"]
    return top["id"].isNull() | s["textDisplay"].isNull() | s["authorDisplayName"].isNull() | s["publishedAt"].isNull()


def comment_page_plan(comment_responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per page, how many of its comments are kept and where they start; per video, the cut.

    Each page is reduced to a few numbers before anything is shuffled, so a video with a large share of
    all pages never gathers comment bodies into one task.  One pass over a video's pages in order finds the
    first problem: a page number that isn't its place in the order, a failed page or a malformed comment.
    The first page without a next-page token ends the sequence, and nothing behind it counts.

    Returns ``(pages, cuts)`` where ``pages`` has ``(harvest_seq, request_id, page_no, keep, offset)`` for
    pages that keep at least one comment and ``cuts`` has ``(harvest_seq, video_id, kept, cause)`` for every
    video whose sequence was cut short.
    """
    numbers = comment_responses.where(F.col("page_no") >= 0).select(
        *PAGE_KEY,
        (F.col("error").isNotNull() | F.col("response").isNull()).alias("failed"),
        F.col("response.nextPageToken").isNull().alias("last"),
        F.coalesce(F.size("response.items"), F.lit(0)).alias("n"),
        F.coalesce(F.array_position(F.transform("response.items", _malformed), True), F.lit(0)).alias("bad_pos"),
    )
    video = ["harvest_seq", "request_id"]
    in_order = Window.partitionBy(*video).orderBy("page_no")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    stop = (
        F.when(F.col("page_no") != F.row_number().over(in_order) - 1, F.lit("missing_page"))
        .when(F.col("failed"), F.lit("failed_page"))
        .when(F.col("bad_pos") > 0, F.lit("malformed_comment"))
        .when(F.col("last"), F.lit("end"))
    )
    keep = F.when(F.col("stop").isin("missing_page", "failed_page"), 0).when(F.col("bad_pos") > 0, F.col("bad_pos") - 1).otherwise(F.col("n"))
    pages = (
        distinct_pages(numbers)
        .withColumn("stop", stop)
        .select("*", F.first("stop", ignorenulls=True).over(before).alias("stopped"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
        .where(F.col("stopped").isNull())
        .select(*PAGE_KEY, "stop", keep.cast("long").alias("keep"), "offset")
    )
    # Pages that just stop coming, though the last one named a next page, lack that page.
    cuts = pages.groupBy("harvest_seq", F.col("request_id").alias("video_id")).agg(
        F.sum("keep").alias("kept"), F.coalesce(F.max("stop"), F.lit("missing_page")).alias("cause")
    )
    return pages.where(F.col("keep") > 0).drop("stop"), cuts.where(F.col("cause") != "end")


def ingest_comments(comment_responses: DataFrame) -> DataFrame:
    """Each video's comments per harvest, pages concatenated in order and cut at the first problem."""
    plan, _ = comment_page_plan(comment_responses)
    pages = distinct_pages(comment_responses).select(*PAGE_KEY, F.col("response.items").alias("items"))
    kept = pages.join(plan, PAGE_KEY)
    exploded = kept.select(
        "harvest_seq", "request_id", "offset", F.posexplode(F.slice("items", 1, F.col("keep").cast("int"))).alias("pos", "c")
    )
    top = "c.snippet.topLevelComment"
    return exploded.select(
        "harvest_seq",
        F.col("request_id").alias("video_id"),
        (F.col("offset") + F.col("pos")).cast("int").alias("position"),
        F.col(f"{top}.id").alias("comment_id"),
        F.col(f"{top}.snippet.textDisplay").alias("comment_text"),
        F.col(f"{top}.snippet.authorDisplayName").alias("comment_author"),
        F.col(f"{top}.snippet.publishedAt").alias("comment_published_at"),
    )


def comment_cuts(comment_responses: DataFrame) -> DataFrame:
    """Each video cut short, with its kept count and cause."""
    return comment_page_plan(comment_responses)[1]


def store_comments(store: TableStore, comment_responses: DataFrame) -> DataFrame:
    """The comments of :func:`ingest_comments`; the cuts go to the store's ``comment_cuts`` table."""
    with store.writer_lock():
        store.write("comment_cuts", comment_cuts(comment_responses), mode="replace")
    return ingest_comments(comment_responses)


# ---- rejected harvests --------------------------------------------------------------------------
def reject_failed_harvests(
    requests: DataFrame,
    channel_responses: DataFrame,
    playlist_responses: DataFrame,
    video_responses: DataFrame,
    max_videos: int | None = MAX_VIDEOS,
) -> DataFrame:
    """Requested harvests that must not reach the lake, each with its first failure."""
    first = _first_channel_item(requests, channel_responses)
    item = F.col("item")
    complete = (
        item["snippet"]["title"].isNotNull()
        & item["snippet"]["description"].isNotNull()
        & item["statistics"]["subscriberCount"].isNotNull()
        & item["statistics"]["viewCount"].isNotNull()
        & item["statistics"]["videoCount"].isNotNull()
        & item["contentDetails"]["relatedPlaylists"]["uploads"].isNotNull()
    )
    channel_state = first.select("harvest_seq", complete.alias("complete"))
    playlist_ok = (
        distinct_pages(playlist_responses.where((F.col("page_no") == 0) & F.col("error").isNull()))
        .select("harvest_seq")
        .distinct()
        .withColumn("playlist_ok", F.lit(True))
    )
    base = (
        requests.select("harvest_seq", "channel_id")
        .join(channel_state, "harvest_seq", "left")
        .join(playlist_ok, "harvest_seq", "left")
    )
    channel_reason = (
        F.when(F.col("complete").isNull(), F.lit("channel_failed"))
        .when(~F.col("complete"), F.lit("channel_incomplete"))
        .when(F.col("playlist_ok").isNull(), F.lit("playlist_failed"))
    )
    early = base.select("harvest_seq", "channel_id", channel_reason.alias("reason"), F.lit(None).cast("string").alias("video_id"))

    listed = ingest_playlist_items(playlist_responses, max_videos)
    video_pages = distinct_pages(video_responses.where(F.col("page_no") == 0)).select(
        "harvest_seq",
        F.col("request_id").alias("video_id"),
        "error",
        F.col("response").isNull().alias("_no_response"),
        F.get(F.col("response.items"), 0).alias("i"),
        F.coalesce(F.size("response.items"), F.lit(0)).alias("_n"),
    )
    checked = listed.join(video_pages, ["harvest_seq", "video_id"], "left")
    incomplete = F.lit(False)
    for c in _video_required(F.col("i")):
        incomplete = incomplete | c.isNull()
    video_reason = (
        F.when(F.col("_no_response").isNull() | F.col("error").isNotNull() | F.col("_no_response"), F.lit("video_failed"))
        .when(F.col("_n") == 0, F.lit(None))
        .when(incomplete, F.lit("video_incomplete"))
        .when(~F.col("i.contentDetails.duration").startswith("PT"), F.lit("bad_duration"))
    )
    video_fail = (
        checked.select("harvest_seq", "position", "video_id", video_reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("harvest_seq")
        .agg(F.min_by(F.struct("reason", "video_id"), "position").alias("_f"))
        .select("harvest_seq", F.col("_f.reason").alias("v_reason"), F.col("_f.video_id").alias("v_video_id"))
    )
    merged = early.join(video_fail, "harvest_seq", "left").select(
        "harvest_seq",
        "channel_id",
        F.coalesce("reason", "v_reason").alias("reason"),
        F.when(F.col("reason").isNull(), F.col("v_video_id")).alias("video_id"),
    )
    return merged.where(F.col("reason").isNotNull())


# ---- harvest documents -----------------------------------------------------------------------------
def _comment_struct(*first: Column) -> Column:
    return F.struct(
        *first,
        F.col("video_id").alias("Video_ID"),
        F.col("comment_id").alias("Comment_Id"),
        F.col("comment_text").alias("Comment_Text"),
        F.col("comment_author").alias("Comment_Author"),
        F.col("comment_published_at").alias("Comment_PublishedAt"),
    )


def _ordered(fields: Column) -> Column:
    """Grouped structs in order of their first field, ``_pos``, which is then dropped."""
    return F.transform(F.array_sort(F.collect_list(fields)), lambda x: x.dropFields("_pos"))


def _video_struct(comments: Column, *first: Column) -> Column:
    return F.struct(
        *first,
        F.col("video_id").alias("Video_Id"),
        F.col("video_name").alias("Video_Name"),
        F.col("video_description").alias("Video_Description"),
        F.col("video_statistics").alias("Video_Statistics"),
        F.col("comment_count").alias("Comment_Count"),
        F.col("view_count").alias("View_Count"),
        F.col("like_count").alias("Like_Count"),
        F.col("favorite_count").alias("Favorite_Count"),
        F.col("published_at").alias("Published_At"),
        F.col("duration").alias("Duration"),
        F.col("duration_seconds").alias("Total_Time"),
        F.col("thumbnail").alias("Thumbnail"),
        F.col("caption_status").alias("Caption_Status"),
        F.coalesce(comments, F.array()).alias("comments"),
    )


def _channel_struct() -> Column:
    return F.struct(
        F.col("channel_name").alias("Channel_Name"),
        F.col("channel_id").alias("Channel_Id"),
        F.col("subscribers").alias("Subscribers_Count"),
        F.col("views").alias("Views"),
        F.col("description").alias("Channel_Description"),
        F.col("total_videos").alias("Total_Videos"),
        F.col("playlist_id").alias("channel_Playlist_Id"),
    )


def _accepted(requests: DataFrame, channel_responses: DataFrame, playlist_responses: DataFrame, video_responses: DataFrame, max_videos: int | None):
    """Channels of the harvests that aren't rejected, and their listed videos that still exist."""
    rejected = reject_failed_harvests(requests, channel_responses, playlist_responses, video_responses, max_videos)
    channels = ingest_channels(requests, channel_responses).join(rejected.select("harvest_seq"), "harvest_seq", "left_anti")
    listed = ingest_playlist_items(playlist_responses, max_videos).drop("playlist_id").join(channels.select("harvest_seq"), "harvest_seq", "left_semi")
    return channels, listed.join(ingest_videos(video_responses), ["harvest_seq", "video_id"])


def harvest_documents(
    requests: DataFrame,
    channel_responses: DataFrame,
    playlist_responses: DataFrame,
    video_responses: DataFrame,
    comment_responses: DataFrame,
    max_videos: int | None = MAX_VIDEOS,
) -> DataFrame:
    """One nested lake document per accepted harvest: channel, ordered videos, ordered comments."""
    channels, videos = _accepted(requests, channel_responses, playlist_responses, video_responses, max_videos)
    position = F.col("position").alias("_pos")
    # Nest comments per (harvest, video) first, then videos per harvest: the children are
    # aggregated before each join so a video without comments gets [] rather than [null].
    comments = ingest_comments(comment_responses).groupBy("harvest_seq", "video_id").agg(_ordered(_comment_struct(position)).alias("_c"))
    video_rows = videos.join(comments, ["harvest_seq", "video_id"], "left")
    video_arrays = video_rows.groupBy("harvest_seq").agg(_ordered(_video_struct(F.col("_c"), position)).alias("_v"))
    docs = channels.join(video_arrays, "harvest_seq", "left").select(
        "harvest_seq", _channel_struct().alias("channel"), F.coalesce("_v", F.array()).alias("videos")
    )
    return docs.select([F.col(f.name).cast(f.dataType) for f in LAKE_HARVESTS.fields])


def harvest_segments(
    requests: DataFrame,
    channel_responses: DataFrame,
    playlist_responses: DataFrame,
    video_responses: DataFrame,
    comment_responses: DataFrame,
    max_videos: int | None = MAX_VIDEOS,
    most: int = SEGMENT_COMMENTS,
) -> DataFrame:
    """Accepted harvests as segments of one video and at most ``most`` of its comments.

    They hold what :func:`harvest_documents` puts into one row per harvest, and load into the same tables.  A video with very
    many comments is spread over as many tasks as it has segments: the video's row is repeated for each of them first, and
    both sides then meet by harvest, video and segment.
    """
    channels, videos = _accepted(requests, channel_responses, playlist_responses, video_responses, max_videos)
    pages, _ = comment_page_plan(comment_responses)
    kept = pages.groupBy("harvest_seq", F.col("request_id").alias("video_id")).agg(F.sum("keep").alias("kept"))
    starts = F.sequence(F.lit(0), F.greatest(F.coalesce("kept", F.lit(0)) - 1, F.lit(0)).cast("int"), F.lit(most))
    # A document's first segment belongs to its first video, whose place in the list need not be 0.
    order = F.row_number().over(Window.partitionBy("harvest_seq").orderBy("position")) - 1
    parts = videos.withColumn("video_from", order).join(kept, ["harvest_seq", "video_id"], "left").withColumn("comment_from", F.explode(starts))
    blocks = ingest_comments(comment_responses).withColumn("comment_from", (F.floor(F.col("position") / most) * most).cast("int"))
    blocks = blocks.groupBy("harvest_seq", "video_id", "comment_from").agg(_ordered(_comment_struct(F.col("position").alias("_pos"))).alias("_c"))
    parts = parts.join(blocks, ["harvest_seq", "video_id", "comment_from"], "left")
    parts = parts.select("harvest_seq", "video_from", "comment_from", F.array(_video_struct(F.col("_c"))).alias("videos"))
    whole = channels.select("harvest_seq", _channel_struct().alias("channel")).join(parts, "harvest_seq", "left")
    whole = whole.withColumns({"video_from": F.coalesce("video_from", F.lit(0)), "comment_from": F.coalesce("comment_from", F.lit(0))})
    kinds = {f.name: f.dataType for f in LAKE_HARVESTS.fields}
    return whole.select(
        "harvest_seq",
        "video_from",
        "comment_from",
        segment_channel(kinds["channel"]).cast(kinds["channel"]).alias("channel"),
        F.coalesce("videos", F.array()).cast(kinds["videos"]).alias("videos"),
    )


LANDED_TABLES = ["harvest_requests", *(name for name, _ in LANDING_KINDS.values())]


def landed_of(landed: TableSet, harvests: DataFrame) -> list[DataFrame]:
    """What has landed for the given harvests, in the order in which the jobs here take the tables.

    The harvests' first and last number reach the scans as a filter, so row groups of others aren't read.
    """
    first, last = harvests.agg(F.min("harvest_seq"), F.max("harvest_seq")).first()
    near = F.lit(False) if first is None else F.col("harvest_seq").between(first, last)
    return [getattr(landed, name).where(near).join(harvests, "harvest_seq", "left_semi") for name in LANDED_TABLES]


def harvest_to_lake(lake: TableStore, landed: TableSet, max_videos: int | None = MAX_VIDEOS) -> DataFrame:
    """Append the documents of accepted harvests not yet in the lake; returns the appended documents.

    Responses of harvests that the lake holds are dropped at the scans, before anything is parsed or joined.
    """
    scratch_root(lake.spark)
    with lake.writer_lock():
        known = lake.read("lake_harvests").select("harvest_seq")
        new = landed.harvest_requests.select("harvest_seq").join(known, "harvest_seq", "left_anti").distinct().checkpoint()
        return lake.write("lake_harvests", harvest_documents(*landed_of(landed, new), max_videos), key="harvest_seq")


def quarantine_rejects(store: TableStore, landed: TableSet) -> DataFrame:
    """Record newly rejected harvests with their reason in the store's ``harvest_rejects`` table; returns the whole table."""
    rejects = reject_failed_harvests(
        landed.harvest_requests, landed.channel_responses, landed.playlist_item_responses, landed.video_responses
    )
    with store.writer_lock():
        if store.files("harvest_rejects"):
            rejects = rejects.join(store.read("harvest_rejects").select("harvest_seq"), "harvest_seq", "left_anti")
        store.write("harvest_rejects", rejects, key="harvest_seq")
        return store.read("harvest_rejects")


# ---- what to harvest next ----------------------------------------------------------------------------
def plan_reharvests(
    requests: DataFrame,
    channel_responses: DataFrame,
    playlist_responses: DataFrame,
    video_responses: DataFrame,
    comment_responses: DataFrame,
    budget: int = 500,
) -> DataFrame:
    """Channels by their last accepted harvest, stalest first, and whether the ones up to here fit into ``budget`` API calls.

    A channel is expected to cost what its last accepted harvest did: one call for each page that was asked for, failed
    ones too.
    """
    responses = [channel_responses, playlist_responses, video_responses, comment_responses]
    rejected = reject_failed_harvests(requests, *responses[:3]).select("harvest_seq")
    accepted = requests.join(rejected, "harvest_seq", "left_anti")
    last = accepted.groupBy("channel_id").agg(F.max("harvest_seq").alias("last_harvest_seq"))
    asked = F.col("last_harvest_seq").alias("harvest_seq")
    calls = None
    for pages in responses:
        own = pages.select(*PAGE_KEY).join(last.select(asked), "harvest_seq", "left_semi").distinct()
        own = own.groupBy("harvest_seq").agg(F.count(F.lit(1)).alias("n"))
        calls = own if calls is None else calls.unionByName(own)
    calls = calls.groupBy(F.col("harvest_seq").alias("last_harvest_seq")).agg(F.sum("n").alias("calls"))
    due = running_sum(last.join(calls, "last_harvest_seq").select("channel_id", "last_harvest_seq", "calls"), "last_harvest_seq", "calls", "running_calls")
    return due.withColumn("planned", F.col("running_calls") <= budget)


# ---- runners -------------------------------------------------------------------------------------
def run_plan_reharvests(spark: SparkSession, root: str) -> DataFrame:
    return plan_reharvests(*(getattr(TableSet(spark, root), name) for name in LANDED_TABLES))


def run_ingest_channels(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return ingest_channels(t.harvest_requests, t.channel_responses)


def run_ingest_playlist_items(spark: SparkSession, root: str) -> DataFrame:
    return ingest_playlist_items(TableSet(spark, root).playlist_item_responses)


def run_ingest_videos(spark: SparkSession, root: str) -> DataFrame:
    return ingest_videos(TableSet(spark, root).video_responses)


def run_ingest_comments(spark: SparkSession, root: str) -> DataFrame:
    return store_comments(TableStore(spark, new_scratch_dir(spark, "comments")), TableSet(spark, root).comment_thread_responses)


def run_reject_failed_harvests(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the rejected harvests in a new store and return what it holds."""
    return quarantine_rejects(TableStore(spark, new_scratch_dir(spark, "rejects")), TableSet(spark, root))


def run_harvest_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """Harvest into a fresh lake layered over the given lake, so existing documents stay untouched."""
    lake = TableStore(spark, new_scratch_dir(spark, "lake"), base_root=root)
    return harvest_to_lake(lake, TableSet(spark, root))
