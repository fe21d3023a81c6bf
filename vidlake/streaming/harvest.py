"""Streaming migration: load lake documents into the warehouse as they are appended.

Each micro-batch of new lake documents runs the insert-only migration against the
tables as left by earlier batches; a replayed batch adds nothing because every
load anti-joins against what is stored.  Totals are counted in the warehouse's own commits since the
stream first started, so a stop between a load and its bookkeeping loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from vidlake.plans.ingest import harvest_documents, landed_of
from vidlake.plans.migrate import migrate_lake, scratch_warehouse
from vidlake.session import new_scratch_dir
from vidlake.sources.schemas import LAKE_HARVESTS
from vidlake.sources.store import TableStore
from vidlake.sources.tables import TableSet, stream_path
from vidlake.streaming.progress import landed_signals, touch

LOADED_TABLES = ["channels", "playlists", "videos", "comments"]


def stream_migrate(spark: SparkSession, lake_path: str, warehouse: TableStore, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Load new lake documents; rows added per table since the stream in ``work_dir`` first started."""
    reader = spark.readStream.schema(LAKE_HARVESTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    progress = TableStore(spark, f"{work_dir}/progress")
    if not progress.files("first_commits"):
        found = [(name, warehouse.last_commit(name)) for name in LOADED_TABLES]
        progress.write("first_commits", spark.createDataFrame(found, "table_name string, number long"))

    def load(batch: DataFrame, _batch_id: int) -> None:
        migrate_lake(warehouse, batch)

    query = (
        reader.parquet(lake_path)
        .writeStream.foreachBatch(load)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    added = [(r.table_name, warehouse.appended_since(r.table_name, r.number)) for r in progress.read("first_commits").collect()]
    return spark.createDataFrame(added, "table_name string, rows_added long")


def run_stream_migrate_new_harvests(spark: SparkSession, root: str) -> DataFrame:
    work = new_scratch_dir(spark, "stream-migrate")
    return stream_migrate(spark, stream_path(root, "lake_harvests"), scratch_warehouse(spark, root), work)


# ---- landed response files -> lake documents ---------------------------------------------------------
def documents_of(landed: TableSet, harvests: DataFrame) -> DataFrame:
    """Lake documents of the named harvests, from all that has landed for them so far."""
    return harvest_documents(*landed_of(landed, harvests))


def store_documents(landed: TableSet, lake: TableStore, harvests: DataFrame) -> None:
    """Append the harvests' documents, and mend stored ones for which more has landed since.

    Only a stored document that changed makes the lake be rewritten; all else is appended.
    """
    with lake.writer_lock():
        stored = lake.read("lake_harvests")
        docs = documents_of(landed, harvests).checkpoint()
        now = docs.select("harvest_seq", F.struct("channel", "videos").alias("_now"))
        before = stored.join(harvests, "harvest_seq", "left_semi").join(now, "harvest_seq", "left")
        if before.where(~F.struct("channel", "videos").eqNullSafe(F.col("_now"))).isEmpty():
            lake.write("lake_harvests", docs.join(stored.select("harvest_seq"), "harvest_seq", "left_anti"), key="harvest_seq")
        else:
            others = stored.join(harvests, "harvest_seq", "left_anti")
            lake.write("lake_harvests", others.unionByName(docs), mode="replace", key="harvest_seq")


def stream_harvest_to_lake(spark: SparkSession, landed_root: str, lake: TableStore, work_dir: str) -> DataFrame:
    """Turn the landed files into documents until none is left; the lake then equals one batch harvest of them.

    Spark's keyed state knows when a harvest has landed whole.  Its responses are then read, once, from the landing tables;
    those of harvests still under way aren't.  Harvests that still wait for responses at the end become documents of what they
    have, and are mended when more lands.
    """
    landed, log = TableSet(spark, landed_root), f"{work_dir}/touched"
    kinds = "harvest_seq long, complete boolean, batch long, settled boolean"
    spark.createDataFrame([], kinds).write.mode("append").parquet(log)

    def fold(batch: DataFrame, number: int) -> None:
        touched = batch.checkpoint()
        touched.select("harvest_seq", "complete", F.lit(number).cast("long").alias("batch"), F.lit(False).alias("settled")).write.mode("append").parquet(log)
        whole = touched.where("complete").select("harvest_seq")
        if not whole.isEmpty():
            store_documents(landed, lake, whole)

    steps = landed_signals(spark, landed_root).groupBy("harvest_seq")
    steps = steps.applyInPandasWithState(touch, "harvest_seq long, complete boolean", "known string", "append", GroupStateTimeout.NoTimeout)
    query = steps.writeStream.foreachBatch(fold).option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    latest = lambda settled: F.coalesce(F.max(F.when(F.col("settled") == settled, F.col("batch"))), F.lit(-1))
    seen = spark.read.schema(kinds).parquet(log).groupBy("harvest_seq")
    seen = seen.agg(F.max("complete").alias("complete"), latest(False).alias("batch"), latest(True).alias("stored"))
    partial = seen.where("not complete and batch > stored").select("harvest_seq", "complete", "batch").checkpoint()
    if not partial.isEmpty():
        store_documents(landed, lake, partial.select("harvest_seq"))
        partial.withColumn("settled", F.lit(True)).write.mode("append").parquet(log)
    return lake.read("lake_harvests")


def run_stream_harvest_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed responses under ``root`` into a fresh lake; returns the stored documents."""
    work = new_scratch_dir(spark, "stream-harvest")
    lake = TableStore(spark, f"{work}/lake")
    return stream_harvest_to_lake(spark, root, lake, work)
