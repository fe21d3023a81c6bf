"""Jobs that change stored tables: the whole refresh, removals, and the stored channel-name history.

A run stopped between two commits is mended by running the job again: what was already committed is found done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.operators.nesting import explode_comments, explode_videos
from vidlake.plans.analytics import erase_author_from_lake
from vidlake.plans.ingest import harvest_to_lake, quarantine_rejects
from vidlake.plans.lake import channel_name_versions, merge_name_history
from vidlake.plans.migrate import migrate_lake, scratch_warehouse
from vidlake.plans.report_parts import merged_reports
from vidlake.plans.reports import REPORTS
from vidlake.plans.warehouse import scratch_database
from vidlake.session import new_scratch_dir
from vidlake.sources.store import StoredTables, TableStore
from vidlake.sources.tables import TableSet
from vidlake.sources.warehouse import Warehouse


# ---- landed responses -> lake -> warehouse -> reports -------------------------------------------
def refresh_warehouse(store: TableStore, landed: TableSet) -> DataFrame:
    """Append new harvests to the lake, load it into the warehouse and write the ten reports anew.

    Rejected harvests go to ``harvest_rejects`` with their reason, each report to ``report_<name>``.  Reports that
    aggregate videos or comments read only the files added since the last refresh.  Returns
    the rows added to, and now in, the lake and each warehouse table.
    """
    added = {"lake_harvests": harvest_to_lake(store, landed).count()}
    quarantine_rejects(store, landed)
    added |= {r.table_name: r.rows_added for r in migrate_lake(store, store.read("lake_harvests")).collect()}
    with store.writer_lock():
        tables = StoredTables(store)
        merged = merged_reports(store, tables)
        for name, report in REPORTS.items():
            store.write(f"report_{name}", merged[name] if name in merged else report(tables), mode="replace")
    totals = [(name, n, store.read(name).count()) for name, n in added.items()]
    return store.spark.createDataFrame(totals, "table_name string, rows_added long, rows_total long")


# ---- videos that the platform no longer serves -------------------------------------------------------
def gone_videos(video_responses: DataFrame) -> DataFrame:
    """(video_id, gone_harvest_seq) of videos whose latest successful responses hold no item."""
    answered = video_responses.where(F.col("error").isNull() & F.col("response").isNotNull() & F.col("request_id").isNotNull())
    served = F.coalesce(F.size("response.items.id"), F.lit(0)) > 0
    latest = answered.groupBy(F.col("request_id").alias("video_id")).agg(F.max(F.struct("harvest_seq", served.alias("served"))).alias("last"))
    return latest.where(~F.col("last.served")).select("video_id", F.col("last.harvest_seq").alias("gone_harvest_seq"))


def purge_removed_videos(warehouse: Warehouse, video_responses: DataFrame) -> DataFrame:
    """Delete gone videos and their comments from lake and warehouse; returns what each one had stored.

    Only partitions that hold something of a gone video are rewritten.  Documents stay, even without videos.  The lake
    comes first, so no later load can bring a video back.
    """
    gone = gone_videos(video_responses).checkpoint()
    ids = gone.select("video_id")
    lake = warehouse.read("lake_harvests")
    lake_videos = explode_videos(lake, ["Video_Id"]).select("harvest_seq", F.col("Video_Id").alias("video_id"))
    # A comment element belongs to the video that holds it and to the one that it names.
    owners = F.array_distinct(F.array("parent_video_id", "Video_ID"))
    lake_comments = explode_comments(lake, ["Video_ID"]).select("harvest_seq", F.explode(owners).alias("video_id"))
    stored = {"video_rows": warehouse.videos, "comment_rows": warehouse.comments, "lake_videos": lake_videos, "lake_comments": lake_comments}
    found = None
    for name, rows in stored.items():
        counts = rows.select("video_id").join(ids, "video_id", "left_semi").groupBy("video_id").agg(F.count(F.lit(1)).alias("n"))
        counts = counts.select("video_id", *(F.when(F.lit(c == name), F.col("n")).otherwise(0).alias(c) for c in stored))
        found = counts if found is None else found.unionByName(counts)
    purged = gone.join(found.groupBy("video_id").agg(*(F.sum(c).alias(c) for c in stored)), "video_id").checkpoint()

    touched = lake_videos.union(lake_comments).join(ids, "video_id", "left_semi")
    touched = touched.groupBy("harvest_seq").agg(F.collect_set("video_id").alias("_gone")).checkpoint()
    stays = lambda video_id: ~F.coalesce(F.array_contains("_gone", video_id), F.lit(False))
    kept = F.transform(
        F.filter("videos", lambda v: stays(v["Video_Id"])),
        lambda v: v.withField("comments", F.filter(v["comments"], lambda c: stays(c["Video_ID"]))),
    )
    documents = lake.join(touched, "harvest_seq").select("harvest_seq", "channel", kept.alias("videos"))
    warehouse.replace("lake_harvests", touched, rows=documents)
    for name in ("comments", "videos"):
        warehouse.replace(name, ids, by="video_id")
    return purged


# ---- one author's comments -------------------------------------------------------------------------------
def erase_author(warehouse: Warehouse, author: str) -> DataFrame:
    """Delete an author's comments from lake and warehouse; returns the comments table that remains.

    Only partitions that hold one of these comments are rewritten.
    """
    own = lambda c: F.col(c).eqNullSafe(F.lit(author))
    lake = warehouse.read("lake_harvests")
    documents = explode_comments(lake, ["Comment_Author"]).where(own("Comment_Author")).select("harvest_seq").distinct().checkpoint()
    left = erase_author_from_lake(lake.join(documents, "harvest_seq", "left_semi"), author)
    warehouse.replace("lake_harvests", documents, rows=left)
    warehouse.replace("comments", warehouse.comments.where(own("comment_author")).select("comment_id").checkpoint())
    return warehouse.comments


# ---- channel names over time ---------------------------------------------------------------------------------
def update_name_history(store: TableStore, lake: DataFrame) -> DataFrame:
    """Merge the lake's newer documents into the stored ``channel_name_versions``; returns the whole history."""
    with store.writer_lock():
        if store.files("channel_name_versions"):
            history = merge_name_history(store.read("channel_name_versions"), lake)
        else:
            history = channel_name_versions(lake)
        return store.write("channel_name_versions", history, mode="replace")


# ---- runners: each works on a new store or database with the given tables -------------------------------------
def run_refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return refresh_warehouse(scratch_warehouse(spark, root), TableSet(spark, root))


def run_purge_removed_videos(spark: SparkSession, root: str) -> DataFrame:
    stored = scratch_database(spark, root, ["lake_harvests", "videos", "comments"])
    return purge_removed_videos(stored, TableSet(spark, root).video_responses)


def run_erase_author_comments(spark: SparkSession, root: str) -> DataFrame:
    return erase_author(scratch_database(spark, root, ["lake_harvests", "comments"]), "@kaka_fan")


def run_channel_name_versions(spark: SparkSession, root: str) -> DataFrame:
    return update_name_history(TableStore(spark, new_scratch_dir(spark, "names")), TableSet(spark, root).lake_harvests)


# ---- expected-result SQL (DuckDB dialect) ---------------------------------------------------------------------
PURGE_REMOVED_VIDEOS_SQL = """
WITH answered AS (
  SELECT request_id AS video_id, harvest_seq, coalesce(len(response.items), 0) AS n,
         max(harvest_seq) OVER (PARTITION BY request_id) AS last_seq
  FROM video_responses WHERE error IS NULL AND response IS NOT NULL AND request_id IS NOT NULL),
gone AS (
  SELECT video_id, last_seq AS gone_harvest_seq FROM answered WHERE harvest_seq = last_seq
  GROUP BY ALL HAVING max(n) = 0),
v AS (SELECT unnest(videos) AS v FROM lake_harvests),
c AS (SELECT v.Video_Id AS parent, unnest(v.comments) AS c FROM v),
counted AS (
  SELECT video_id, gone_harvest_seq,
         (SELECT count(*) FROM videos x WHERE x.video_id = gone.video_id) AS video_rows,
         (SELECT count(*) FROM comments x WHERE x.video_id = gone.video_id) AS comment_rows,
         (SELECT count(*) FROM v WHERE v.v.Video_Id = gone.video_id) AS lake_videos,
         (SELECT count(*) FROM c WHERE c.parent = gone.video_id OR c.c.Video_ID = gone.video_id) AS lake_comments
  FROM gone)
SELECT * FROM counted WHERE video_rows + comment_rows + lake_videos + lake_comments > 0
"""
