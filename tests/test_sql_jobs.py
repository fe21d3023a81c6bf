"""Analytics, lake and landing jobs against their expected-result SQL on the generated and odd tables."""

from __future__ import annotations

import pytest
from conftest import duckdb_rows, normalise, spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from vidlake.operators.topk import dense_rank_desc
from vidlake.plans import analytics, audience, lake, landing, migrate, upkeep
from vidlake.sources.tables import TableSet

CASES = [
    ("channel_summary", analytics.run_channel_summary, analytics.CHANNEL_SUMMARY_SQL),
    ("comment_count_gap", analytics.run_comment_count_gap, analytics.COMMENT_COUNT_GAP_SQL),
    ("duration_histogram", analytics.run_duration_histogram, analytics.DURATION_HISTOGRAM_SQL),
    ("caption_share_per_channel", analytics.run_caption_share_per_channel, analytics.CAPTION_SHARE_PER_CHANNEL_SQL),
    ("video_engagement", analytics.run_video_engagement, analytics.VIDEO_ENGAGEMENT_SQL),
    ("top_videos_per_channel", analytics.run_top_videos_per_channel, analytics.TOP_VIDEOS_PER_CHANNEL_SQL),
    ("channel_rank_by_subscribers", analytics.run_channel_rank_by_subscribers, analytics.CHANNEL_RANK_BY_SUBSCRIBERS_SQL),
    ("referential_orphans", analytics.run_referential_orphans, analytics.REFERENTIAL_ORPHANS_SQL),
    ("erase_author_comments", upkeep.run_erase_author_comments, analytics.ERASE_AUTHOR_COMMENTS_SQL),
    ("avg_duration_per_channel_id", analytics.run_avg_duration_per_channel_id, analytics.AVG_DURATION_PER_CHANNEL_ID_SQL),
    ("top_commenters_per_channel", analytics.run_top_commenters_per_channel, analytics.TOP_COMMENTERS_PER_CHANNEL_SQL),
    ("flatten_lake_channels", lake.run_flatten_lake_channels, lake.FLATTEN_LAKE_CHANNELS_SQL),
    ("channel_growth", lake.run_channel_growth, lake.CHANNEL_GROWTH_SQL),
    ("dedupe_landed_pages", landing.run_dedupe_landed_pages, landing.DEDUPE_LANDED_PAGES_SQL),
    ("landing_error_summary", landing.run_landing_error_summary, landing.LANDING_ERROR_SUMMARY_SQL),
    ("late_landed_responses", landing.run_late_landed_responses, landing.LATE_LANDED_RESPONSES_SQL),
    ("monthly_uploads_per_channel", analytics.run_monthly_uploads_per_channel, analytics.MONTHLY_UPLOADS_PER_CHANNEL_SQL),
    ("comment_activity_by_day", analytics.run_comment_activity_by_day, analytics.COMMENT_ACTIVITY_BY_DAY_SQL),
    ("first_comment_delay", analytics.run_first_comment_delay, analytics.FIRST_COMMENT_DELAY_SQL),
    ("publish_hour_profile", analytics.run_publish_hour_profile, analytics.PUBLISH_HOUR_PROFILE_SQL),
    ("top_commenters", analytics.run_top_commenters, analytics.TOP_COMMENTERS_SQL),
    ("migrate_channels", migrate.run_migrate_channels, migrate.MIGRATE_CHANNELS_SQL),
    ("migrate_videos", migrate.run_migrate_videos, migrate.MIGRATE_VIDEOS_SQL),
    ("migrate_comments", migrate.run_migrate_comments, migrate.MIGRATE_COMMENTS_SQL),
    ("migrate_playlists", migrate.run_migrate_playlists, migrate.MIGRATE_PLAYLISTS_SQL),
    ("similar_channels_by_audience", audience.run_similar_channels_by_audience, audience.SIMILAR_CHANNELS_BY_AUDIENCE_SQL),
    ("audience_retention_per_channel", analytics.run_audience_retention_per_channel, analytics.AUDIENCE_RETENTION_PER_CHANNEL_SQL),
    ("purge_removed_videos", upkeep.run_purge_removed_videos, upkeep.PURGE_REMOVED_VIDEOS_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_sql(spark, request, which, name, run, sql):
    root = request.getfixturevalue(which)
    assert normalise(spark_rows(run(spark, root))) == normalise(duckdb_rows(root, sql))


def test_flatten_lake_videos_reads_no_comment_text(spark, sf_small):
    df = lake.run_flatten_lake_videos(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Comment_Text" not in plan and "Comment_Author" not in plan
    stats = lake.run_harvest_document_stats(spark, sf_small).select("harvest_seq", "stored_comments")
    per_doc = df.groupBy("harvest_seq").sum("stored_comments").collect()
    assert {r[0]: r[1] for r in per_doc} == {
        r.harvest_seq: r.stored_comments for r in stats.collect() if r.stored_comments
    } | {r[0]: 0 for r in per_doc if r[1] == 0}


def test_flatten_comments_round_trip_counts(spark, sf_small):
    comments = lake.run_flatten_lake_comments(spark, sf_small).count()
    stored = lake.run_harvest_document_stats(spark, sf_small).groupBy().sum("stored_comments").first()[0]
    assert comments == stored


def test_word_counts_brute_force(spark):
    import re
    import unicodedata

    # made-up comments for the test, with entities, case and emoji
    texts = ["Love it &amp; LOVE it<br>again", "love 💖 love", None, "Ünïcode ünïcode 2024", "&quot;quoted&quot; it"]
    comments = spark.createDataFrame([(f"c{i}", "v", t, "a", "2024-01-01") for i, t in enumerate(texts)],
                                     "comment_id string, video_id string, comment_text string, comment_author string, comment_published_date string")
    got = {(r.word, r.occurrences, r.comments) for r in analytics.comment_word_counts(comments).collect()}
    occ, rows = {}, {}
    for t in texts:
        t = (t or "").replace("<br>", " ")
        for a, b in [("&quot;", '"'), ("&#39;", "'"), ("&lt;", "<"), ("&gt;", ">"), ("&amp;", "&")]:
            t = t.replace(a, b)
        ws = [w for w in re.split(r"[^\w]+", t.lower()) if w and not w.startswith("_")]
        ws = [w for w in ws if all(unicodedata.category(ch)[0] in "LMN" for ch in w)]
        for w in ws:
            occ[w] = occ.get(w, 0) + 1
        for w in set(ws):
            rows[w] = rows.get(w, 0) + 1
    assert got == {(w, occ[w], rows[w]) for w in occ}


def test_sample_does_not_depend_on_partitions(spark, sf_small):
    comments = TableSet(spark, sf_small).comments
    one, other = (sorted(r.comment_id for r in analytics.sample_comments(c, 0.1).collect()) for c in (comments.coalesce(1), comments.repartition(7)))
    assert one == other
    assert 0.07 < len(one) / comments.count() < 0.13


def test_ranks_of_many_distinct_values(spark):
    ranked = dense_rank_desc(spark.range(1_000_000).select((F.col("id") * 7919 % 1_000_003).alias("v")), "v", partitions=16)
    wrong = ranked.withColumn("own", F.dense_rank().over(Window.orderBy(F.desc("v")))).where("own <> rank")
    assert wrong.count() == 0
