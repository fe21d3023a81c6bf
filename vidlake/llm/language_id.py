"""Language of a text: first its family, then linear support vector machines within the family.

A logistic regression over letter profiles picks the family.  Related languages are then told apart by
one machine for each pair of them, and the language that wins most duels is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidlake.llm.profiles import profile, profile_vector
from vidlake.session import scratch_root

#: ISO 639-1 codes by family; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb".split(),
    "romance": "fr es it pt ro ca gl oc".split(),
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk".split(),
    "uralic": "fi et hu".split(),
    "turkic": "tr az kk uz tk ky".split(),
    "indic": "hi mr ne bn gu pa or as".split(),
    "semitic": "ar he mt am".split(),
}
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Linear weights: families (names, matrix, intercepts), and duels (first, second, weights, intercept)."""

    members: dict[str, list[str]]
    families: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    duels: list[tuple[str, str, np.ndarray, float]]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 to 1; ``und`` and 0 for a text without a letter."""
        found = profile(text, letters_only=True)
        if not found.any() or not self.families:
            return UNKNOWN, 0.0
        margins = self.weights @ found + self.intercepts
        odds = np.exp(margins - margins.max())
        family = int(odds.argmax())
        names = self.members[self.families[family]]
        wins, belief = dict.fromkeys(names, 0), dict.fromkeys(names, 0.0)
        for first, second, weights, intercept in self.duels:
            if first in wins:
                margin = float(weights @ found + intercept)
                wins[second if margin > 0 else first] += 1
                second_share = 1 / (1 + np.exp(-np.clip(4 * margin, -50, 50)))
                belief[second] += second_share
                belief[first] += 1 - second_share
        best = max(names, key=lambda n: (wins[n], belief[n]))
        return best, float(odds[family] / odds.sum() * (belief[best] / (len(names) - 1) if len(names) > 1 else 1))


def train_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 600) -> LanguageModel:
    """Learn from at most ``per_language`` texts of each language, chosen by a hash of the key.

    Rows with a null key, text or language are not used; rows that repeat a key are used together.  Other columns are ignored.
    Without any usable row every language is ``und``.
    """
    scratch_root(labelled.sparkSession)
    usable = labelled.select(F.col(key).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("content")).dropna()
    # A first cut by each row's own hash leaves every task few rows of a frequent language to rank.
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1e6
    near = F.lit(False)
    for name, n in counts.items():
        near = near | ((F.col("lang") == name) & (share < 1.5 * per_language / n + 20 / n))
    by_hash = Window.partitionBy("lang").orderBy(share, "id")
    chosen = usable.select("id", "lang").where(near).withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= per_language)
    rows = usable.join(F.broadcast(chosen.select("id").distinct()), "id")
    rows = rows.select("lang", profile_vector("content", letters_only=True).alias("features")).checkpoint()
    languages = sorted(r.lang for r in rows.select("lang").distinct().collect())
    family_of = {name: family for family, names in FAMILIES.items() for name in names}
    members: dict[str, list[str]] = {}
    for name in languages:
        members.setdefault(family_of.get(name, name), []).append(name)
    families = sorted(members)
    weights, intercepts = np.zeros((len(families), 1)), np.zeros(len(families))
    if len(families) > 1:
        number = F.coalesce(*(F.when(F.col("lang").isin(members[f]), float(i)) for i, f in enumerate(families)))
        fit = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40).fit(rows.withColumn("label", number))
        weights, intercepts = fit.coefficientMatrix.toArray(), fit.interceptVector.toArray()
    duels = []
    for names in members.values():
        for first, second in combinations(names, 2):
            pair = rows.where(F.col("lang").isin(first, second)).withColumn("label", (F.col("lang") == second).cast("double"))
            fit = LinearSVC(regParam=1e-3, maxIter=40).fit(pair)
            duels.append((first, second, fit.coefficients.toArray(), fit.intercept))
    return LanguageModel(members, families, weights if len(families) > 1 else np.zeros((len(families), len(profile("", True)))), intercepts, duels)


def predict_language(model: LanguageModel, text: str = "text") -> Column:
    """(lang, score) of each whole text; ``und`` and 0 where it is null or has no letter."""

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)
