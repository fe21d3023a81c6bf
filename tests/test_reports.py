"""The ten reports against their expected-result SQL, on the generated tables and the odd copy."""

from __future__ import annotations

import pytest
from conftest import duckdb_rows, normalise, spark_rows

from vidlake.plans import reports
from vidlake.sources.tables import TableSet

CASES = [
    ("videos_with_channels", reports.VIDEOS_WITH_CHANNELS_SQL, False),
    ("channels_by_video_count", reports.CHANNELS_BY_VIDEO_COUNT_SQL, True),
    ("top_viewed_videos", reports.TOP_VIEWED_VIDEOS_SQL, True),
    ("comments_per_video", reports.COMMENTS_PER_VIDEO_SQL, False),
    ("top_liked_videos", reports.TOP_LIKED_VIDEOS_SQL, True),
    ("likes_per_video", reports.LIKES_PER_VIDEO_SQL, False),
    ("views_per_channel", reports.VIEWS_PER_CHANNEL_SQL, False),
    ("channels_publishing_in_year", reports.CHANNELS_PUBLISHING_IN_YEAR_SQL, False),
    ("avg_duration_per_channel", reports.AVG_DURATION_PER_CHANNEL_SQL, False),
    ("top_commented_videos", reports.TOP_COMMENTED_VIDEOS_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_report_matches_sql(spark, request, which, name, sql, ordered):
    root = request.getfixturevalue(which)
    got = spark_rows(reports.run_report(TableSet(spark, root), name))
    want = duckdb_rows(root, sql)
    assert normalise(got, ordered) == normalise(want, ordered)


def test_report_by_menu_number_and_labels(spark, sf_small):
    df = reports.run_report(TableSet(spark, sf_small), 3, labelled=True)
    assert df.columns == ["Video Name", "View Count", "Channel Name"]
    assert df.count() == 10


def test_average_rounds_half_up_exactly(spark):
    # ten videos totalling 51 seconds average 0.085 minutes, which rounds to 0.09
    videos = spark.createDataFrame(
        [(f"v{i}", "P", 51 if i == 0 else 0) for i in range(10)],
        "video_id string, playlist_id string, duration_seconds bigint",
    )
    channels = spark.createDataFrame([("C", "Chan", "P")], "channel_id string, channel_name string, playlist_id string")
    row = reports.avg_duration_per_channel(videos, channels).collect()[0]
    assert row.avg_duration_minutes == 0.09


def test_year_filter_ignores_session_time_zone(spark):
    videos = spark.createDataFrame(
        [("a", "P", "2023-01-01T00:00:00Z"), ("b", "P", "2022-12-31T23:59:59Z"), ("c", "P", "2023-13-01T00:00:00Z")],
        "video_id string, playlist_id string, published_at string",
    )
    channels = spark.createDataFrame([("C", "Chan", "P")], "channel_id string, channel_name string, playlist_id string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = reports.channels_publishing_in_year(videos, channels).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.published_at for r in rows] == ["2023-01-01T00:00:00Z"]
