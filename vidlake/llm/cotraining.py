"""Document quality by co-training two classifiers with separate views.

One classifier reads the text, the other only the metadata (source, language, stated length).  In
each round both score a pool of unlabelled documents, and what one is sure of becomes a label for the
other.  Labelled documents that neither learned from then calibrate the two views against each other, so
a view that tells little weighs little.  The result scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlake.llm.profiles import profile, profile_vector
from vidlake.session import scratch_root

VIEWS = ("text_view", "page_view")


def _metadata(source: str, lang: str, length: str) -> dict[str, Column]:
    """Inputs of the metadata view, a null being a value of its own."""
    return {
        "_source": F.coalesce(F.col(source).cast("string"), F.lit("")),
        "_lang": F.coalesce(F.col(lang).cast("string"), F.lit("")),
        "_length": F.log1p(F.greatest(F.coalesce(F.col(length).cast("double"), F.lit(0.0)), F.lit(0.0))),
    }


def _margin(raw: str) -> Column:
    return F.least(F.lit(20.0), F.greatest(F.lit(-20.0), vector_to_array(raw)[1]))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    metadata: tuple[str, str, str] = ("source", "lang", "n_chars"),
    labelled: int = 3000,
    pool: int | None = 3000,
    rounds: int = 3,
    sure: float = 0.95,
) -> DataFrame:
    """(key, score, good, text_score, page_score) of every document; scores are chances from 0 to 1.

    The models learn from at most about ``labelled`` labelled and ``pool`` unlabelled documents, chosen by a hash of the key, or from
    all unlabelled ones if ``pool`` is None; all documents are scored by their whole text.  A quarter of the labelled ones only calibrates.  Null labels are not used; null and
    empty texts are scored like any other; repeated rows are scored each.  Where the labels don't hold both classes nothing
    can be learned, and every score is 0.5.  Other columns are ignored.  An empty table gives an empty result.
    """
    scratch_root(docs.sparkSession)
    inputs = docs.select(F.col(key).alias("_id"), F.col(text).alias("_content"), *(c.alias(n) for n, c in _metadata(*metadata).items()))
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("_id")).agg(F.max(label).cast("double").alias("y"))
    ids = inputs.select("_id").dropna().distinct().join(known, "_id", "left")
    share = F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) / 1e6
    with_label, without = ids.agg(F.count("y"), F.count_if(F.col("y").isNull())).first()
    wanted = F.when(F.col("y").isNotNull(), labelled / max(with_label, 1)).otherwise(1 if pool is None else pool / max(without, 1))
    chosen = ids.where(share < wanted).withColumn("calibrates", F.col("y").isNotNull() & (F.pmod(F.xxhash64("_id", F.lit(1)), F.lit(4)) == 0))
    hasher = FeatureHasher(inputCols=["_source", "_lang", "_length"], outputCol="page_view", numFeatures=512)
    rows = inputs.join(chosen if pool is None else F.broadcast(chosen), "_id")
    rows = hasher.transform(rows.withColumn("text_view", profile_vector("_content", letters_only=False))).select("_id", "y", "calibrates", *VIEWS).checkpoint()
    learned = F.when(~F.col("calibrates"), F.col("y"))
    classes = rows.agg(F.count_distinct(learned), F.count_distinct(F.when(F.col("calibrates"), F.col("y")))).first()
    if min(classes) < 2:
        even = F.lit(0.5)
        return docs.select(key, even.alias("score"), F.lit(None).cast("boolean").alias("good"), even.alias("text_score"), even.alias("page_score"))

    rows = rows.withColumns({f"{view}_y": learned for view in VIEWS})
    models = {}
    for number in range(rounds + 1):
        for view in VIEWS:
            learner = LogisticRegression(featuresCol=view, labelCol=f"{view}_y", rawPredictionCol=f"{view}_raw", probabilityCol=f"{view}_p", predictionCol=f"{view}_is", regParam=1e-3, maxIter=30)
            models[view] = learner.fit(rows.where(F.col(f"{view}_y").isNotNull()))
        if number == rounds:
            break
        scored, taught = PipelineModel(list(models.values())).transform(rows), {}
        for view, teacher in zip(VIEWS, reversed(VIEWS)):
            p = vector_to_array(f"{teacher}_p")[1]
            pseudo = F.when(F.col("y").isNull() & (p >= sure), 1.0).when(F.col("y").isNull() & (p <= 1 - sure), 0.0)
            taught[f"{view}_y"] = F.coalesce(f"{view}_y", pseudo)
        rows = scored.withColumns(taught).select(*rows.columns).checkpoint()

    held_out = PipelineModel(list(models.values())).transform(rows.where("calibrates"))
    margins = {"_text": _margin("text_view_raw"), "_page": _margin("page_view_raw")}
    both = FeatureHasher(inputCols=list(margins), outputCol="features", numFeatures=16)
    fit = LogisticRegression(labelCol="y", regParam=1e-2).fit(both.transform(held_out.withColumns(margins)))
    slots = [int(both.transform(docs.sparkSession.range(1).select(*(F.lit(float(c == m)).alias(c) for c in margins))).first().features.toArray().argmax()) for m in margins]
    by_text, by_page = (float(fit.coefficients[slot]) for slot in slots)

    weights, intercept = models["text_view"].coefficients.toArray(), models["text_view"].intercept

    @F.pandas_udf("double")
    def text_margin(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([float(np.clip(weights @ profile(t, letters_only=False) + intercept, -20, 20)) for t in texts], dtype="float64")

    scored = models["page_view"].transform(hasher.transform(inputs)).withColumn("_text", text_margin("_content")).withColumn("_page", _margin("page_view_raw"))
    chance = lambda margin: 1 / (1 + F.exp(-margin))
    score = chance(by_text * F.col("_text") + by_page * F.col("_page") + fit.intercept)
    return scored.select(F.col("_id").alias(key), score.alias("score"), (score >= 0.5).alias("good"), chance(F.col("_text")).alias("text_score"), chance(F.col("_page")).alias("page_score"))
