"""Reports from stored sums: equal to full runs, from the new files alone."""

from __future__ import annotations

from conftest import spark_rows
from pyspark.sql import functions as F

from vidlake.plans import migrate
from vidlake.plans.report_parts import merged_reports, new_files
from vidlake.plans.reports import REPORTS, avg_duration_per_channel
from vidlake.sources.store import StoredTables
from vidlake.sources.tables import TableSet


def _sorted(df):
    return sorted(spark_rows(df), key=repr)


def test_merged_reports_equal_full_runs(spark, sf_small):
    store = migrate.scratch_warehouse(spark, sf_small)
    tables = StoredTables(store)

    def check():
        for name, report in merged_reports(store, tables).items():
            assert _sorted(report) == _sorted(REPORTS[name](tables))
        assert new_files(store, "comment_parts", tables.comments) == []

    check()
    before = set(tables.comments.inputFiles())
    assert migrate.migrate_lake(store, TableSet(spark, sf_small).lake_harvests).where("rows_added > 0").count() > 0
    assert set(new_files(store, "comment_parts", tables.comments)) == set(tables.comments.inputFiles()) - before
    check()
    # Rewritten tables have new files, whose sums replace those of the old ones.
    store.write("comments", tables.comments.where("comment_id < 'm'"), mode="replace")
    check()


def test_names_merge_by_collation(spark):
    channels = spark.createDataFrame([("a", "Café"), ("b", "CAFE"), ("c", "Tea")], "playlist_id string, channel_name string")
    videos = spark.createDataFrame([("a", 60), ("b", 180), ("c", 60)], "playlist_id string, duration_seconds long")
    assert len(_sorted(avg_duration_per_channel(videos, channels))) == 3
    merged = avg_duration_per_channel(videos, channels, collation="UNICODE_CI_AI")
    assert _sorted(merged.select(F.col("channel_name"), "avg_duration_minutes")) == [("CAFE", 2.0), ("Tea", 1.0)]
