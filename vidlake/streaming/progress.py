"""How far each harvest's responses have landed, kept as Spark's own state per harvest.

Requests, playlist pages, video responses and comment pages arrive as file streams, in any order and some of them twice.
Each row shrinks to what progress depends on before it is shuffled, so no text reaches the state.  Whenever something new is
known about a harvest, one row is added to the progress files; the row that completes a harvest is its last.

The state of a harvest is small: its listed videos, which of them were answered, and for each video the next comment page
that is missing and the pages that came too early.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from vidlake.plans.ingest import LANDED_TABLES, MAX_VIDEOS
from vidlake.session import new_scratch_dir
from vidlake.sources.schemas import ALL_SCHEMAS
from vidlake.sources.tables import stream_path

PROGRESS = "harvest_seq long, channel_id string, listed long, answered long, finished long, complete boolean, step long"


class Progress:
    """What is known of one harvest."""

    def __init__(self, text: str | None = None) -> None:
        self.channel, self.described, self.listed, self.answered, self.pages, self.step = json.loads(text) if text else (None, False, None, {}, {}, 0)

    def text(self) -> str:
        return json.dumps([self.channel, self.described, self.listed, self.answered, self.pages, self.step])

    def add(self, kind: str, id: str | None, page_no: int, flag: bool, ids: list[str] | None) -> None:
        """Take in one landed row; rows that came before change nothing."""
        if kind == "request":
            self.channel = id
        elif kind == "channel":
            self.described = True
        elif kind == "playlist":
            self.listed = sorted({*(self.listed or []), *(i for i in ids if i is not None)})
        elif kind == "video":
            self.answered[id] = self.answered.get(id, False) or flag
        else:
            # [next missing page, whether the pages before it came to an end, later pages and whether each is an end]
            page = self.pages.setdefault(id, [0, False, {}])
            if not page[1] and page_no >= page[0]:
                page[2][str(page_no)] = flag
                while not page[1] and str(page[0]) in page[2]:
                    page[1] = page[2].pop(str(page[0]))
                    page[0] += 1
                page[2] = {} if page[1] else page[2]

    def counts(self) -> tuple[int, int, int, bool]:
        """Listed, answered and finished videos, and whether nothing is missing."""
        answered = [i for i in self.listed or [] if i in self.answered]
        finished = sum(self.answered[i] or self.pages.get(i, [0, False])[1] for i in answered)
        return len(self.listed or []), len(answered), finished, self.listed is not None and finished == len(self.listed)


def follow(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a harvest's new rows to its state; a row of progress if that changed anything."""
    now = Progress(state.get[0] if state.exists else None)
    before = (now.channel, now.counts()) if now.step else None
    for batch in batches:
        for row in batch.itertuples(index=False):
            now.add(row.kind, row.id, row.page_no, row.flag, row.ids)
    known = (now.channel, now.counts())
    if known != before:
        now.step += 1
        yield pd.DataFrame([(key[0], now.channel, *known[1], now.step)], columns=[c.split()[0] for c in PROGRESS.split(", ")])
    state.update((now.text(),))


def touch(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a harvest's new rows to its state; (harvest_seq, complete) if they say anything new.

    Here a complete harvest also has its request and its channel's response.
    """
    before = state.get[0] if state.exists else None
    now = Progress(before)
    for batch in batches:
        for row in batch.itertuples(index=False):
            now.add(row.kind, row.id, row.page_no, row.flag, row.ids)
    if now.text() != before:
        yield pd.DataFrame({"harvest_seq": [key[0]], "complete": [now.counts()[3] and now.described and now.channel is not None]})
    state.update((now.text(),))


def landed_signals(spark: SparkSession, root: str, files_per_batch: int | None = None, tables: Sequence[str] = tuple(LANDED_TABLES)) -> DataFrame:
    """One narrow row for each row landing in ``tables`` that says something about progress."""

    def stream(name: str) -> DataFrame:
        reader = spark.readStream.schema(ALL_SCHEMAS[name])
        return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(stream_path(root, name))

    no_ids, failed = F.lit(None).cast("array<string>"), F.col("error").isNotNull()
    empty = F.coalesce(F.size("response.items"), F.lit(0)) <= 0
    kinds = [
        ("harvest_requests", "request", F.col("channel_id"), None, F.lit(False), no_ids),
        ("channel_responses", "channel", F.col("request_id"), None, F.lit(False), no_ids),
        ("playlist_item_responses", "playlist", F.col("request_id"), ~failed & (F.col("page_no") == 0), F.lit(False),
         F.coalesce(F.slice(F.col("response.items.contentDetails.videoId"), 1, MAX_VIDEOS), F.array().cast("array<string>"))),
        ("video_responses", "video", F.col("request_id"), ~failed, empty, no_ids),
        ("comment_thread_responses", "comments", F.col("request_id"), None, failed | F.col("response.nextPageToken").isNull(), no_ids),
    ]
    signals = None
    for name, kind, own, keep, flag, ids in (k for k in kinds if k[0] in tables):
        rows = stream(name)
        rows = rows if keep is None else rows.where(keep)
        page = F.col("page_no") if "page_no" in rows.columns else F.lit(0)
        rows = rows.select("harvest_seq", F.lit(kind).alias("kind"), own.alias("id"), page.alias("page_no"), flag.alias("flag"), ids.alias("ids"))
        signals = rows if signals is None else signals.unionByName(rows)
    return signals


def stream_harvest_progress(spark: SparkSession, root: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Take in all that has landed since the last run in ``work_dir``; the latest progress of every requested harvest.

    The files in ``<work_dir>/progress`` hold each harvest's steps.  Its complete one is written once, in the batch that
    completes it, also if the stream is stopped and started again.
    """
    signals = landed_signals(spark, root, files_per_batch, ["harvest_requests", "playlist_item_responses", "video_responses", "comment_thread_responses"])
    steps = signals.groupBy("harvest_seq").applyInPandasWithState(follow, PROGRESS, "known string", "append", GroupStateTimeout.NoTimeout)
    query = (
        steps.writeStream.format("parquet")
        .option("path", f"{work_dir}/progress")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_progress(spark.read.schema(PROGRESS).parquet(f"{work_dir}/progress"))


def latest_progress(steps: DataFrame) -> DataFrame:
    """The last step of each requested harvest."""
    known = [c.split()[0] for c in PROGRESS.split(", ")[1:-1]]
    last = steps.groupBy("harvest_seq").agg(F.max_by(F.struct(*known), "step").alias("last"))
    return last.select("harvest_seq", "last.*").where(F.col("channel_id").isNotNull())


def run_stream_harvest_progress(spark: SparkSession, root: str) -> DataFrame:
    return stream_harvest_progress(spark, root, new_scratch_dir(spark, "progress"))


# ---- expected-result SQL (DuckDB dialect) ------------------------------------------------------------------
HARVEST_PROGRESS_SQL = """
WITH lists AS (
  SELECT harvest_seq, coalesce(response.items, [])[1:50] AS items
  FROM playlist_item_responses WHERE page_no = 0 AND error IS NULL),
listed AS (
  SELECT DISTINCT harvest_seq, item.contentDetails.videoId AS video_id
  FROM (SELECT harvest_seq, unnest(items) AS item FROM lists) WHERE item.contentDetails.videoId IS NOT NULL),
answered AS (
  SELECT harvest_seq, request_id AS video_id, bool_or(coalesce(len(response.items), 0) = 0) AS gone
  FROM video_responses WHERE error IS NULL GROUP BY ALL),
pages AS (
  SELECT harvest_seq, request_id AS video_id, page_no,
         bool_or(error IS NOT NULL OR response.nextPageToken IS NULL) AS ends
  FROM comment_thread_responses GROUP BY ALL),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY harvest_seq, video_id ORDER BY page_no) - 1 AS place FROM pages WHERE page_no >= 0),
ended AS (SELECT DISTINCT harvest_seq, video_id FROM runs WHERE ends AND place = page_no),
videos AS (
  SELECT l.harvest_seq, a.video_id IS NOT NULL AS answered,
         a.video_id IS NOT NULL AND (a.gone OR e.video_id IS NOT NULL) AS finished
  FROM listed l LEFT JOIN answered a USING (harvest_seq, video_id) LEFT JOIN ended e USING (harvest_seq, video_id)),
counts AS (
  SELECT harvest_seq, count(*) AS listed, count(*) FILTER (answered) AS answered, count(*) FILTER (finished) AS finished
  FROM videos GROUP BY harvest_seq)
SELECT r.harvest_seq, r.channel_id, coalesce(listed, 0) AS listed, coalesce(answered, 0) AS answered,
       coalesce(finished, 0) AS finished,
       r.harvest_seq IN (SELECT harvest_seq FROM lists) AND coalesce(finished, 0) = coalesce(listed, 0) AS complete
FROM harvest_requests r LEFT JOIN counts c ON c.harvest_seq = r.harvest_seq
"""
