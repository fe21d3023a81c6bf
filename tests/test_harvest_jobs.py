"""Harvest progress, the plan of the next harvests, and withdrawn harvests."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from conftest import duckdb_rows, normalise, spark_rows
from pyspark.sql import functions as F

from vidlake.operators.topk import running_sum
from vidlake.plans import ingest, migrate, warehouse
from vidlake.session import new_scratch_dir
from vidlake.sources.schemas import WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS
from vidlake.sources.tables import TableSet
from vidlake.streaming import progress


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_progress_of_all_harvests(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = progress.run_stream_harvest_progress(spark, root)
    assert normalise(spark_rows(got)) == normalise(duckdb_rows(root, progress.HARVEST_PROGRESS_SQL))


def test_a_harvest_is_reported_complete_once_across_restarts(spark, data_dir):
    root, folder, work = os.path.join(data_dir, "sf0.001"), new_scratch_dir(spark, "landing"), new_scratch_dir(spark, "work")
    tables = TableSet(spark, root)
    part = lambda df, n: df.where(F.pmod(F.xxhash64(*df.columns[:3]), F.lit(3)) == n)
    for n in (2, 0, 1):
        for name in ("harvest_requests", "playlist_item_responses", "video_responses", "comment_thread_responses"):
            rows = getattr(tables, name)
            part(rows, n).union(part(rows, 2).limit(3)).write.mode("append").parquet(f"{folder}/{name}.parquet")
        got = progress.stream_harvest_progress(spark, folder, work, files_per_batch=2)
    assert normalise(spark_rows(got)) == normalise(duckdb_rows(root, progress.HARVEST_PROGRESS_SQL))
    steps = spark.read.schema(progress.PROGRESS).parquet(f"{work}/progress")
    assert steps.where("complete").groupBy("harvest_seq").count().where("count > 1").isEmpty()
    assert steps.where("complete").count() == got.where("complete").count() > 0


def test_running_sum(spark):
    df = spark.range(500).select((F.col("id") * 7 % 500).alias("k"), (F.col("id") % 11).alias("v")).repartition(6)
    total, want = 0, []
    for k, v in sorted((r.k, r.v) for r in df.collect()):
        want.append((k, v, total := total + v))
    assert sorted(spark_rows(running_sum(df, "k", "v", "upto", partitions=9))) == want
    assert running_sum(df.limit(0), "k", "v", "upto").collect() == []


def test_reharvests_take_the_stalest_channels_first(spark, sf_small):
    landed = [getattr(TableSet(spark, sf_small), name) for name in ingest.LANDED_TABLES]
    rejected = {r.harvest_seq for r in ingest.reject_failed_harvests(*landed[:4]).collect()}
    last, pages, total = {}, defaultdict(set), 0
    for r in landed[0].collect():
        if r.harvest_seq not in rejected:
            last[r.channel_id] = max(last.get(r.channel_id, 0), r.harvest_seq)
    for n, rows in enumerate(landed[1:]):
        for r in rows.select(*ingest.PAGE_KEY).collect():
            pages[r.harvest_seq].add((n, r.request_id, r.page_no))
    want = [(c, seq, len(pages[seq]), total := total + len(pages[seq]), total <= 500) for c, seq in sorted(last.items(), key=lambda x: x[1])]
    assert sorted(spark_rows(ingest.plan_reharvests(*landed)), key=lambda r: r[1]) == want


def test_withdrawn_harvests_leave_no_trace(spark, sf_small):
    given = TableSet(spark, sf_small)
    bad = given.lake_harvests.groupBy("channel.Channel_Id").agg(F.min("harvest_seq").alias("harvest_seq"))
    stored = warehouse.scratch_database(spark, sf_small, ["lake_harvests", *WAREHOUSE_KEYS])
    warehouse.migrate_new_documents(stored)
    before = {n: {r[k]: tuple(r) for r in stored.read(n).collect()} for n, k in WAREHOUSE_KEYS.items()}
    counts = {r.table_name: tuple(r)[1:] for r in warehouse.withdraw_harvests(stored, bad, given).collect()}

    never = migrate.scratch_warehouse(spark, sf_small)
    migrate.migrate_lake(never, given.lake_harvests.join(bad, "harvest_seq", "left_anti"))
    for name, key in WAREHOUSE_KEYS.items():
        after = {r[key]: tuple(r) for r in never.read(name).collect()}
        assert _sorted(stored.read(name)) == sorted(after.values(), key=repr)
        changed = sum(before[name][k] != after[k] for k in before[name].keys() & after.keys())
        assert counts[name] == (len(before[name].keys() - after.keys()), changed, len(after))
    assert sum(c[0] for c in counts.values()) > 0
    assert stored.lake_harvests.join(bad, "harvest_seq", "left_semi").isEmpty()
    again = {r.table_name: tuple(r)[1:] for r in warehouse.withdraw_harvests(stored, bad, given).collect()}
    assert again == {n: (0, 0, c[2]) for n, c in counts.items()}
    assert {r.rows_added for r in warehouse.migrate_new_documents(stored).collect()} == {0} and len(WAREHOUSE_SCHEMAS) == 4
