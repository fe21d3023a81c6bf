"""Physical-plan checks: built-in expressions only, no pair explosions, filters and columns pushed down."""

from __future__ import annotations

import pytest

from vidlake.plans import analytics, lake, reports, sketches
from vidlake.sources.tables import TableSet

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

JOBS = [
    reports.run_videos_with_channels,
    reports.run_top_viewed_videos,
    reports.run_comments_per_video,
    reports.run_channels_publishing_in_year,
    reports.run_avg_duration_per_channel,
    reports.run_top_commented_videos,
    analytics.run_channel_summary,
    analytics.run_top_commenters_per_channel,
    analytics.run_comment_word_counts,
    analytics.run_repeated_comment_texts,
    analytics.run_referential_orphans,
    sketches.run_approx_distinct_commenters_per_channel,
    lake.run_flatten_lake_videos,
    lake.run_playlist_changes_between_harvests,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_pair_explosion(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not [b for b in BANNED if b in plan]


def test_year_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(reports.run_channels_publishing_in_year(spark, sf_small))
    assert "StringStartsWith(published_at,2023-)" in plan


def test_report_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(reports.run_top_viewed_videos(spark, sf_small))
    assert "video_description" not in plan and "thumbnail" not in plan


def test_per_channel_top_k_limits_before_shuffle(spark, sf_small):
    plan = _plan(analytics.run_top_commenters_per_channel(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_migration_reads_no_comment_leaves(spark, sf_small):
    from vidlake.plans import migrate

    plan = _plan(migrate.new_videos(TableSet(spark, sf_small).lake_harvests, TableSet(spark, sf_small).videos))
    assert "Comment_Text" not in plan


def test_shared_audience_is_a_blocked_product_not_an_author_self_join(spark, sf_small):
    from vidlake.plans import audience

    plan = _plan(audience.run_similar_channels_by_audience(spark, sf_small))
    assert "FlatMapGroupsInPandas" in plan and "WindowGroupLimit" in plan
    assert not [b for b in BANNED if b in plan]
    assert "comment_text" not in plan
