"""Words as every job here reads them: maximal runs without space, tab, line feed, VT, FF or CR.

``bytes.split()`` cuts UTF-8 text at exactly these characters, so tasks that hash or encode
words take the text as binary and never decode it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

WORD = r"[^\x20\x09-\x0D]+"
_SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; null gives an empty array."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACE), lambda w: w != "")


def count_words(text: Column) -> Column:
    """Number of words as a long; null gives 0."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def utf8(text: str) -> Column:
    """A text column as its UTF-8 bytes, null as no bytes."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def hash_words(found: list[bytes]) -> np.ndarray:
    """One 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def map_rows(df: DataFrame, function, schema: str, rows: int = 500) -> DataFrame:
    """``function`` over each partition's rows as tuples, its tuples as rows of ``schema``.

    Rows go in and out ``rows`` at a time, so a task holds few texts at once.  Arrow carries them
    as they are; pandas would turn long columns that hold a null into floats.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))
        found = function(row for part in parts for row in zip(*(column.to_pylist() for column in part.columns)))
        while held := list(islice(found, rows)):
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=fields)

    return df.mapInArrow(run, schema)
