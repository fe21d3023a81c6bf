"""Topics of comment texts: an LDA model over word counts, and each comment's likeliest topic."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import LDA, LDAModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.text import unescape_comment_html, words
from vidlake.sources.tables import TableSet


def comment_tokens(comments: DataFrame) -> DataFrame:
    """Lower-cased words of each comment (HTML entities decoded), tokenised on the JVM side."""
    return comments.select("comment_id", words(F.lower(unescape_comment_html(F.col("comment_text")))).alias("tokens"))


def fit_topics(
    comments: DataFrame, k: int = 8, vocab: int | None = None, min_df: float = 1.0, iterations: int = 20, seed: int = 5
) -> tuple[CountVectorizerModel, LDAModel]:
    """Learn ``k`` topics over the ``vocab`` most frequent words, or all words; the model holds a weight per topic and word."""
    tokens = comment_tokens(comments)
    if vocab is None:
        vocab = max(1, tokens.select(F.explode("tokens")).distinct().count())
    cv = CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=vocab, minDF=min_df).fit(tokens)
    counts = cv.transform(tokens).where(F.size("tokens") > 0).select("counts").persist(StorageLevel.MEMORY_AND_DISK)
    # Every iteration reads every comment; by default online LDA looks at a twentieth each time.
    lda = LDA(k=k, maxIter=iterations, seed=seed, featuresCol="counts", optimizer="online", subsamplingRate=1.0).fit(counts)
    counts.unpersist()
    return cv, lda


def assign_topics(comments: DataFrame, cv: CountVectorizerModel, lda: LDAModel) -> DataFrame:
    """Each comment with its most likely topic and that topic's weight; both null for a comment without a known word."""
    scored = lda.transform(cv.transform(comment_tokens(comments)))
    dist = vector_to_array("topicDistribution")
    best = F.nullif(F.array_max(dist), F.lit(0.0))  # a comment without a known word has no distribution
    return scored.select(
        "comment_id", (F.array_position(dist, best) - 1).cast("int").alias("topic"), best.alias("topic_weight")
    )


def topic_terms(cv: CountVectorizerModel, lda: LDAModel, top: int = 10) -> DataFrame:
    """The ``top`` heaviest words of each topic."""
    vocab = cv.vocabulary
    spark = SparkSession.getActiveSession()
    rows = [
        (int(r.topic), [vocab[i] for i in r.termIndices], [float(w) for w in r.termWeights])
        for r in lda.describeTopics(top).collect()
    ]
    return spark.createDataFrame(rows, "topic int, terms array<string>, weights array<double>")


def comment_topic_clusters(comments: DataFrame, k: int = 8) -> DataFrame:
    cv, lda = fit_topics(comments, k=k)
    return assign_topics(comments, cv, lda)


def run_comment_topic_clusters(spark: SparkSession, root: str) -> DataFrame:
    return comment_topic_clusters(TableSet(spark, root).comments)
