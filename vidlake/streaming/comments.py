"""Streaming jobs over landed comment pages.

Pages are read as a file stream.  What has been seen is kept as Spark's own streaming state: duplicates are dropped, and first
sightings found, by stateful operators whose state lies in the query's checkpoint.  So no batch rereads what earlier ones
stored, and a stream that was stopped goes on where it ended.  The files a stream writes hold each new key once, and the final
answers are aggregates over them, independent of arrival order and of how pages were split into batches.

State grows with the number of different keys.  For many of them, let the session keep it in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.parsing import utc_instant
from vidlake.operators.keys import first_wins
from vidlake.session import new_scratch_dir
from vidlake.sources.schemas import COMMENT_THREAD_RESPONSES
from vidlake.sources.tables import stream_path

SIGHTING = ["harvest_seq", "page_no", "position"]


def read_comment_pages(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(COMMENT_THREAD_RESPONSES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _ok(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("error").isNull() & F.col("response").isNotNull())


def _items(pages: DataFrame) -> DataFrame:
    top = "c.snippet.topLevelComment"
    return _ok(pages).select("harvest_seq", "request_id", "page_no", F.posexplode("response.items").alias("position", "c")).select(
        *SIGHTING,
        F.col("request_id").alias("video_id"),
        F.col(f"{top}.id").alias("comment_id"),
        F.col(f"{top}.snippet.textDisplay").alias("comment_text"),
        F.col(f"{top}.snippet.authorDisplayName").alias("comment_author"),
        F.col(f"{top}.snippet.publishedAt").alias("comment_published_at"),
    )


def keep_distinct(rows: DataFrame, keys: list[str], work_dir: str) -> DataFrame:
    """Write the stream's first row of each key, once and for all, until no file is left; all rows written so far."""
    query = (
        rows.dropDuplicates(keys)
        .writeStream.format("parquet")
        .option("path", f"{work_dir}/rows")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{work_dir}/rows")


# ---- running distinct counts per video --------------------------------------------------------------
def comment_counts(pages: DataFrame, work_dir: str) -> DataFrame:
    """Distinct comments and pages of each video, over all that has landed in the stream ``pages``."""
    seen = _ok(pages).select(F.col("request_id").alias("video_id"), "harvest_seq", "page_no", "fetched_at")
    seen = keep_distinct(seen, ["video_id", "harvest_seq", "page_no"], f"{work_dir}/pages")
    ids = _items(pages).where(F.col("comment_id").isNotNull()).select("video_id", "comment_id")
    ids = keep_distinct(ids, ["video_id", "comment_id"], f"{work_dir}/comments")
    counted = seen.groupBy("video_id").agg(F.count(F.lit(1)).alias("pages"), F.max("fetched_at").alias("last_fetched_at"))
    distinct = ids.groupBy("video_id").agg(F.count(F.lit(1)).alias("distinct_comments"))
    none = F.lit(0).cast("bigint")
    return counted.join(distinct, "video_id", "left").select("video_id", F.coalesce("distinct_comments", none).alias("distinct_comments"), "pages", "last_fetched_at")


# ---- first sighting of each comment ------------------------------------------------------------------
def first_sightings(pages: DataFrame, work_dir: str) -> DataFrame:
    """One row per comment id, as in its first harvest, page and place, whatever arrived first.

    The state holds each comment's earliest sighting so far.  Whenever an earlier one lands, the comment is written again; the table
    at ``<work_dir>/sightings`` therefore holds a few comments more than once, and the earliest row counts.
    """
    items = _items(pages).where(F.col("comment_id").isNotNull())
    best = first_wins(items, "comment_id", SIGHTING)

    def write(batch: DataFrame, _number: int) -> None:
        batch.write.mode("append").parquet(f"{work_dir}/sightings")  # a batch that runs again changes no answer

    query = best.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{work_dir}/checkpoint")
    query.trigger(availableNow=True).start().awaitTermination()
    stored = pages.sparkSession.read.schema(best.schema).parquet(f"{work_dir}/sightings")
    return first_wins(stored, "comment_id", SIGHTING).select(
        "comment_id", "video_id", "comment_text", "comment_author", "comment_published_at", F.col("harvest_seq").alias("first_harvest_seq")
    )


# ---- distinct comments per publish hour, late pages included -----------------------------------------
def hourly_volume(pages: DataFrame, work_dir: str) -> DataFrame:
    """Distinct comments per whole hour of their publish time, however late their pages land."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(utc_instant(F.col("comment_published_at"))) / 3600) * 3600)
    rows = _items(pages).select(hour.alias("window_start"), "comment_id").dropna()
    ids = keep_distinct(rows, ["window_start", "comment_id"], work_dir)
    return ids.groupBy("window_start").agg(F.count(F.lit(1)).alias("comments")).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "comments"
    )


# ---- runners: stream the pages landed under ``root`` into a new folder ---------------------------------
def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_comment_pages(spark, stream_path(root, "comment_thread_responses"))


def run_stream_comment_counts(spark: SparkSession, root: str) -> DataFrame:
    return comment_counts(_pages(spark, root), new_scratch_dir(spark, "stream-comment-counts"))


def run_stream_dedupe_comments(spark: SparkSession, root: str) -> DataFrame:
    return first_sightings(_pages(spark, root), new_scratch_dir(spark, "stream-dedupe"))


def run_stream_hourly_comment_volume(spark: SparkSession, root: str) -> DataFrame:
    return hourly_volume(_pages(spark, root), new_scratch_dir(spark, "stream-hourly"))
