"""Topic model: one topic per comment, repeatable with a seed, and better than uniform on held-out text."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vidlake.plans import topics
from vidlake.sources.tables import TableSet


def test_each_comment_gets_one_topic_and_seed_repeats(spark, sf_small):
    comments = TableSet(spark, sf_small).comments
    first = {r.comment_id: r.topic for r in topics.comment_topic_clusters(comments, k=4).collect()}
    again = {r.comment_id: r.topic for r in topics.comment_topic_clusters(comments, k=4).collect()}
    assert len(first) == comments.count()
    assert set(first.values()) <= set(range(4))
    assert first == again


def test_held_out_perplexity_beats_uniform(spark, sf_small):
    comments = TableSet(spark, sf_small).comments
    train = comments.where(F.abs(F.hash("comment_id")) % 5 != 0)
    held = comments.where(F.abs(F.hash("comment_id")) % 5 == 0)
    cv, lda = topics.fit_topics(train, k=4)
    counts = cv.transform(topics.comment_tokens(held))
    nonempty = counts.where(F.size("tokens") > 0)
    perplexity = math.exp(-lda.logLikelihood(nonempty) / nonempty.select(F.size("tokens")).groupBy().sum().first()[0])
    assert perplexity < len(cv.vocabulary)


def test_rare_words_get_a_topic_and_wordless_comments_none(spark):
    # made-up comments; every word of the first occurs once
    rows = [("rare", "zyx wvu tsr"), ("none", "!!! ..."), ("null", None), *((f"c{i}", "good video good song") for i in range(20))]
    comments = spark.createDataFrame(rows, "comment_id string, comment_text string")
    cv, lda = topics.fit_topics(comments, k=2)
    topic = {r.comment_id: r.topic for r in topics.assign_topics(comments, cv, lda).collect()}
    assert {"zyx", "wvu", "tsr"} <= set(cv.vocabulary)
    assert topic["rare"] is not None and topic["none"] is None and topic["null"] is None
