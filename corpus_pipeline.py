"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, tables folder) and returns the documents it keeps with the columns it got, the last
one the packed pieces.  Null texts count as empty, an empty table stays empty, and columns of any further name pass
through.  ``run`` writes every stage's result before the next one reads it, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm import mixing, near_duplicates, packing, quality_rules, substring_dedup
from vidlake.llm.queries import documents, word_tokenizer
from vidlake.session import new_scratch_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.apply_rules(docs, prefix="_").where("_kept").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (five words, similarity 0.8), and one row of it.

    Documents without a doc_id belong to no group and stay.
    """
    found = near_duplicates.find_near_duplicates(docs, size=5, percent=80)
    others = found.where("doc_id <> component_id").select("doc_id")
    kept = docs.join(others.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)
    again = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if again.isEmpty():
        return kept
    once = kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
    return kept.join(again, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document holds; drop documents left without a word."""
    cut = substring_dedup.drop_repeated_passages(docs, window=50, prefix="_cut_").where("_cut_n_removed < _cut_n_words")
    return cut.select(*(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents until sources have their target weights."""
    return mixing.mix_sources(docs, weights=(5, 2, 1), most=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into full training windows."""
    return packing.pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; the packed pieces."""
    place, docs = new_scratch_dir(spark, "corpus"), documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
