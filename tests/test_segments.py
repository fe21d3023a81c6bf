"""Segments of documents: bounded rows that flatten and load like whole documents."""

from __future__ import annotations

import pytest
from conftest import spark_rows
from pyspark.sql import functions as F

from vidlake.operators.nesting import explode_comments, explode_videos, split_documents
from vidlake.plans import ingest, migrate, warehouse
from vidlake.plans.migrate import first_channels, first_comments, first_videos
from vidlake.sources.schemas import WAREHOUSE_SCHEMAS
from vidlake.sources.tables import TableSet


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


@pytest.fixture(scope="module")
def landed(spark, sf_small):
    return [getattr(TableSet(spark, sf_small), name) for name in ingest.LANDED_TABLES]


@pytest.fixture(scope="module")
def both(spark, landed):
    """The same harvests as documents and as segments of seven comments."""
    return ingest.harvest_documents(*landed).checkpoint(), ingest.harvest_segments(*landed, most=7).checkpoint()


def test_segments_flatten_into_the_documents_rows(both):
    documents, segments = both
    videos = lambda lake: explode_videos(lake, ["Video_Id", "Like_Count"], channel_fields=["channel_Playlist_Id"]).distinct()
    assert _sorted(videos(documents)) == _sorted(videos(segments))
    assert _sorted(explode_comments(documents)) == _sorted(explode_comments(segments))
    assert segments.where(F.exists("videos", lambda v: F.size(v["comments"]) > 7)).isEmpty()
    assert segments.where("size(videos) > 1").isEmpty()
    assert _sorted(documents.select("harvest_seq")) == _sorted(segments.where("channel.Channel_Id is not null").select("harvest_seq"))


def test_stored_documents_split_into_the_same_segments(both):
    documents, segments = both
    assert _sorted(split_documents(documents, most=7)) == _sorted(segments.select(*split_documents(documents).columns))


def test_loaders_take_either(both):
    documents, segments = both
    for load in (first_channels, first_videos, first_comments):
        assert _sorted(load(documents)) == _sorted(load(segments))


def test_segments_load_like_documents(spark, sf_small, landed):
    stored = warehouse.scratch_database(spark, sf_small, WAREHOUSE_SCHEMAS)
    warehouse.migrate_landed_segments(stored, TableSet(spark, sf_small))
    store = migrate.scratch_warehouse(spark, sf_small)
    migrate.migrate_lake(store, ingest.harvest_documents(*landed))
    assert all(_sorted(stored.read(n)) == _sorted(store.read(n)) for n in WAREHOUSE_SCHEMAS)


def test_a_second_harvest_reads_only_new_responses(spark, sf_small):
    """Known harvests are dropped before responses are parsed."""
    tables = TableSet(spark, sf_small)
    last = tables.harvest_requests.agg(F.max("harvest_seq").alias("harvest_seq"))
    parts = ingest.landed_of(tables, last)
    assert all(p.where(F.col("harvest_seq") != last.first()[0]).isEmpty() for p in parts)
    plan = ingest.harvest_documents(*parts)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line and "_responses" in line]
    assert scans and all("GreaterThanOrEqual(harvest_seq" in line for line in scans)
    assert ingest.landed_of(tables, last.limit(0))[0].isEmpty()
