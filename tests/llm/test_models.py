"""Language ID and co-trained quality on held-out documents, and the pipeline from end to end."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vidlake.llm import cotraining, language_id, queries


def test_held_out_languages(spark, sf_small):
    found = queries.run_language_id(spark, sf_small).join(queries.documents(spark, sf_small).select("doc_id", "lang"), "doc_id")
    rows = found.where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_of_unseen_documents_and_single_class(spark, sf_small):
    docs, labels = queries.documents(spark, sf_small), spark.read.parquet(os.path.join(sf_small, "labels.parquet"))
    unseen = F.col("doc_id") % 3 == 0
    rows = cotraining.score_quality(docs, labels.where(~unseen)).join(labels.where(unseen), "doc_id").collect()
    assert sum(r.good == (r.quality == 1) for r in rows) > 0.93 * len(rows)
    one_class = cotraining.score_quality(docs, labels.where("quality = 1"))
    assert one_class.agg(F.min("score"), F.max("score")).first() == (0.5, 0.5)


def test_columns_of_any_name_are_ignored(spark, sf_small):
    docs, labels = queries.documents(spark, sf_small), spark.read.parquet(os.path.join(sf_small, "labels.parquet"))
    odd = docs.selectExpr("*", "1 y", "2 calibrates", "'x' text_view", "'x' page_view", "3 id", "4 features", "5 label")
    assert cotraining.score_quality(odd, labels, rounds=0, pool=None).count() == docs.count()
    model = language_id.train_languages(odd, per_language=40)
    assert odd.select(language_id.predict_language(model).alias("f")).where("f.lang = lang").count() > 0.8 * docs.count()


def test_one_row_of_a_repeated_document_stays(spark):
    text = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text + " more"), (3, "another text"), (3, "with this key")], "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(1, text), (3, "another text"), (3, "with this key")]


@pytest.mark.parametrize("folder", ["odd"])
def test_pipeline_stages_keep_the_columns(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    docs = queries.documents(spark, root)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, root).checkpoint()
        assert docs.columns == columns and docs.count() > 500
    assert corpus_pipeline.pack_sequences(spark, docs, root).agg(F.count_distinct("doc_id")).first()[0] == docs.select("doc_id").distinct().count()
