"""Reports from stored partial aggregates, which grow with what is loaded instead of being computed anew.

Each file of a table is aggregated once, and its sums are kept under the file's name.  A report adds up the sums of the files
that the table has now.  So an append costs a read of the new files, and rows that a merge or deletion rewrote count as their
new files say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.plans.reports import counts_with_names, mean_lengths, top_counted_videos
from vidlake.sources.store import TableStore


def file_names(table: DataFrame) -> dict[str, str]:
    """Name -> path of the files that hold the table's rows.  Spark gives every file a name of its own."""
    return {path.rsplit("/", 1)[1]: path for path in table.inputFiles()}


def new_files(store: TableStore, parts: str, table: DataFrame) -> list[str]:
    """Files whose sums aren't stored under ``parts`` yet."""
    known = {r.file for r in store.read(parts).select("file").distinct().collect()} if store.files(parts) else set()
    return [path for name, path in file_names(table).items() if name not in known]


def merged_sums(store: TableStore, parts: str, table: DataFrame, key: str, sums: dict[str, Column]) -> DataFrame:
    """(key, sums) over the whole table, reading only files that are new; their sums are added to ``parts``."""
    new = new_files(store, parts, table)
    if new or not store.files(parts):
        rows = store.spark.read.schema(table.schema).parquet(*new) if new else table.withColumn("_metadata", F.struct(F.lit("").alias("file_name")))
        store.write(parts, rows.groupBy(F.col("_metadata.file_name").alias("file"), key).agg(*(v.alias(n) for n, v in sums.items())))
    now = store.spark.createDataFrame([(name,) for name in file_names(table)], "file string")
    stored = store.read(parts).join(now, "file", "left_semi")
    return stored.where(F.col(key).isNotNull()).groupBy(key).agg(*(F.sum(n).alias(n) for n in sums))


def merged_reports(store: TableStore, tables) -> dict[str, DataFrame]:
    """The reports that aggregate comments or videos."""
    counts = merged_sums(store, "comment_parts", tables.comments, "video_id", {"comment_count": F.count(F.lit(1))})
    sums = {"total": F.sum("duration_seconds"), "n": F.count("duration_seconds")}
    lengths = merged_sums(store, "length_parts", tables.videos, "playlist_id", sums)
    return {
        "comments_per_video": counts_with_names(tables.videos, counts),
        "avg_duration_per_channel": mean_lengths(lengths, tables.channels),
        "top_commented_videos": top_counted_videos(tables.channels, tables.playlists, tables.videos, counts),
    }
