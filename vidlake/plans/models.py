"""Models over the warehouse: a least-squares view model and channel segments."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.session import new_scratch_dir
from vidlake.sources.store import TableStore
from vidlake.sources.tables import TableSet

TERMS = ["intercept", "log_subscribers", "log_duration", "captioned"]


def view_training_rows(channels: DataFrame, videos: DataFrame) -> DataFrame:
    v = videos.where(
        F.col("view_count").isNotNull() & (F.col("view_count") >= 0) & F.col("duration_seconds").isNotNull() & (F.col("duration_seconds") >= 0)
    ).select("playlist_id", "view_count", "duration_seconds", "caption_status")
    c = channels.where(F.col("subscribers").isNotNull() & (F.col("subscribers") >= 0)).select("playlist_id", "subscribers")
    return v.join(c, "playlist_id").select(
        F.lit(1.0).alias("intercept"),
        F.log1p("subscribers").alias("log_subscribers"),
        F.log1p("duration_seconds").alias("log_duration"),
        F.when(F.col("caption_status") == "true", 1.0).otherwise(0.0).alias("captioned"),
        F.log1p("view_count").alias("y"),
    )


def fit_view_model(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Ordinary least squares of ln(1+views) on the four terms, via the normal equations.

    The Gram matrix X'X and X'y are ten plus four sums computed in one distributed
    aggregation; only those numbers reach the Spark driver, which solves the 4x4 system.
    """
    rows = view_training_rows(channels, videos)
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for i, a in enumerate(TERMS) for b in TERMS[i:]]
    sums += [F.sum(F.col(a) * F.col("y")).alias(f"{a}*y") for a in TERMS]
    got = rows.agg(*sums).first().asDict()
    k = len(TERMS)
    xtx = np.zeros((k, k))
    for i, a in enumerate(TERMS):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = got[f"{a}*{TERMS[j]}"] or 0.0
    xty = np.array([got[f"{a}*y"] or 0.0 for a in TERMS])
    coef = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    spark = rows.sparkSession
    return spark.createDataFrame([(t, float(c)) for t, c in zip(TERMS, coef)], "term string, coefficient double")


def score_views(model: DataFrame, channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Predicted views for videos from a saved coefficient table."""
    coef = {r.term: r.coefficient for r in model.collect()}
    c = channels.select("playlist_id", "subscribers")
    v = videos.select("video_id", "playlist_id", "duration_seconds", "caption_status").join(c, "playlist_id")
    pred = (
        F.lit(coef["intercept"])
        + F.lit(coef["log_subscribers"]) * F.log1p("subscribers")
        + F.lit(coef["log_duration"]) * F.log1p("duration_seconds")
        + F.lit(coef["captioned"]) * F.when(F.col("caption_status") == "true", 1.0).otherwise(0.0)
    )
    return v.select("video_id", F.expm1(pred).alias("predicted_views"))


def channel_features(channels: DataFrame, videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Per channel: log subscribers, log views, log uploads, mean length and engagement."""
    per_video_comments = comments.groupBy("video_id").agg(F.count(F.lit(1)).alias("_c"))
    v = videos.select("video_id", "playlist_id", "view_count", "like_count", "duration_seconds").join(
        per_video_comments, "video_id", "left"
    )
    per_playlist = v.groupBy("playlist_id").agg(
        F.count(F.lit(1)).alias("uploads"),
        F.avg("duration_seconds").alias("mean_seconds"),
        F.sum("view_count").alias("views"),
        F.sum("like_count").alias("likes"),
        F.sum("_c").alias("comments"),
    )
    c = channels.select("channel_id", "playlist_id", "subscribers", F.col("views").alias("channel_views")).join(
        per_playlist, "playlist_id", "left"
    )
    return c.select(
        "channel_id",
        F.log1p(F.coalesce("subscribers", F.lit(0))).alias("log_subscribers"),
        F.log1p(F.coalesce("channel_views", F.lit(0))).alias("log_views"),
        F.log1p(F.coalesce("uploads", F.lit(0))).alias("log_uploads"),
        F.coalesce(F.col("mean_seconds") / 60.0, F.lit(0.0)).alias("mean_minutes"),
        F.coalesce(
            (F.coalesce("likes", F.lit(0)) + F.coalesce("comments", F.lit(0))) / F.greatest(F.col("views"), F.lit(1)), F.lit(0.0)
        ).alias("engagement"),
    )


def channel_segments(channels: DataFrame, videos: DataFrame, comments: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segments of channels on standardised size, volume, length and engagement."""
    feats = channel_features(channels, videos, comments)
    cols = ["log_subscribers", "log_views", "log_uploads", "mean_minutes", "engagement"]
    assembled = VectorAssembler(inputCols=cols, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select("channel_id", F.col("segment").cast("int"), *cols)


def store_view_model(store: TableStore, channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Fit the view model and keep its coefficients as the store's ``view_model``, which ``score_views`` takes."""
    with store.writer_lock():
        return store.write("view_model", fit_view_model(channels, videos).coalesce(1), mode="replace")


def run_predict_video_views(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return store_view_model(TableStore(spark, new_scratch_dir(spark, "view-model")), t.channels, t.videos)


def run_channel_segments(spark: SparkSession, root: str) -> DataFrame:
    t = TableSet(spark, root)
    return channel_segments(t.channels, t.videos, t.comments)
