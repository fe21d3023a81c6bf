"""Letter profiles: hashed frequencies of character triples, the text features of the classifiers here.

A profile covers the whole text and has length 1, so long and short texts compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from vidlake.llm.words import mix

SIZE = 2048
_CHUNK = 1_000_000


@cache
def _letters() -> np.ndarray:
    """For every code point, its lower-case letter, or 0 if it is no letter."""
    return np.array([ord(chr(c).lower()[0]) if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


def profile(text: str | None, letters_only: bool) -> np.ndarray:
    """With ``letters_only``, case and all that isn't a letter is ignored but for its place."""
    total = np.zeros(SIZE)
    for at in range(0, len(text or ""), _CHUNK):
        codes = np.frombuffer(f" {text[at : at + _CHUNK]} ".encode("utf-32-le", "replace"), np.uint32)
        codes = (_letters()[codes] if letters_only else codes).astype(np.uint64)
        triples = mix((codes[:-2] << np.uint64(42)) + (codes[1:-1] << np.uint64(21)) + codes[2:])
        if letters_only:
            triples = triples[codes[1:-1] > 0]
        total += np.bincount((triples % np.uint64(SIZE)).astype(np.int64), minlength=SIZE)
    total = np.sqrt(total)
    return total / (np.linalg.norm(total) or 1)


def profile_vector(text: str, letters_only: bool) -> Column:
    """The profile as a vector for Spark's estimators."""

    @F.pandas_udf("array<double>")
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([profile(t, letters_only) for t in texts])

    return array_to_vector(build(text))
