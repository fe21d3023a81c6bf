"""The training-data jobs over the tables of a folder, each returning its digest columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm import (
    alignment,
    cotraining,
    language_id,
    mixing,
    near_duplicates,
    near_vectors,
    packing,
    quality_rules,
    substring_dedup,
    token_counts,
    token_store,
    vector_search,
    whitening,
)
from vidlake.llm.words import words
from vidlake.session import new_scratch_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def word_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_cotrained_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return cotraining.score_quality(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def run_token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids to a new store and look every document up again by its key."""
    docs, place = documents(spark, tables_dir), new_scratch_dir(spark, "tokens")
    token_store.write_tokens(docs, place, word_tokenizer(), end_id=2)
    found = token_store.read_tokens(spark, place, docs.select("doc_id"))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64)


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.predict_language(model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(documents(spark, tables_dir), model)


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document under the production rules."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_rules.apply_rules(documents(spark, tables_dir)).select("doc_id", *measures, "base_failed", "kept", "failed_rules")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 3-word shingles overlap by 90 percent."""
    return near_duplicates.find_near_duplicates(documents(spark, tables_dir), size=3, percent=90)


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document as part of an earlier document's passage, with a digest of the rest."""
    cut = substring_dedup.drop_repeated_passages(documents(spark, tables_dir).select("doc_id", "text"), window=50)
    kept = F.sha2(F.array_join(words(F.col("text")), " ").cast("binary"), 256)
    return cut.select("doc_id", "n_words", "n_removed", kept.alias("kept_sha256"), "factors")


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, against its source's target."""
    plan = mixing.plan_mix(documents(spark, tables_dir), weights=(5, 2, 1), most=3)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of a document in the packed sequences, with a digest of its ids."""
    pieces = packing.pack_documents(documents(spark, tables_dir), word_tokenizer(), end_id=1, longest=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "context", "step"
    )


def run_align_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the ids of a byte-level and a piece tokenizer line up in every document."""
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.align_documents(documents(spark, tables_dir), first, second)


def run_whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding, one row each."""
    found = whitening.whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), components=32)
    entry = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c")
    found = found.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error", entry)
    return found.select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")


def run_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors found nearest to every fiftieth one, by angle."""
    return near_vectors.nearest_by_angle(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0, k=5)
