"""Copy warehouse tables to an external SQL database and read them back in parallel.

Writes replace any earlier copy.  Reads are split over key ranges: the boundaries
are approximate quantiles of the table's string key computed in Spark, turned into
portable ``key >= 'a' AND key < 'b'`` predicates (plus one for null keys), so each
range is read by its own task without needing a numeric partition column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.sources.schemas import WAREHOUSE_KEYS, WAREHOUSE_SCHEMAS


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def key_range_predicates(df: DataFrame, key: str, parts: int) -> list[str]:
    """Predicates covering every row exactly once: null keys, then ``parts`` key ranges."""
    probs = [i / parts for i in range(1, parts)]
    hashed = df.where(F.col(key).isNotNull()).select(key)
    # Boundaries are sampled keys ordered as strings; duplicates are dropped.
    sample = sorted({r[0] for r in hashed.sample(False, min(1.0, 10_000 / max(1, df.count())), 11).collect()})
    cuts = sorted({sample[int(p * (len(sample) - 1))] for p in probs}) if sample else []
    preds = [f"{key} IS NULL"]
    lower = None
    for cut in cuts + [None]:
        terms = []
        if lower is not None:
            terms.append(f"{key} >= {_quote(lower)}")
        if cut is not None:
            terms.append(f"{key} < {_quote(cut)}")
        preds.append(" AND ".join(terms) if terms else f"{key} IS NOT NULL")
        lower = cut
    return preds


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    df.write.jdbc(url, table, mode="overwrite", properties=properties)


def read_back(spark: SparkSession, url: str, table: str, predicates: list[str], properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """True when both hold the same rows with the same multiplicities (nulls equal)."""
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def export_warehouse_jdbc(
    spark: SparkSession, tables: dict[str, DataFrame], url: str, properties: dict[str, str], read_parts: int = 4
) -> DataFrame:
    """Write the four tables, read each back in ``read_parts`` ranges, and compare."""
    out = []
    for name in ["channels", "playlists", "videos", "comments"]:
        df = tables[name].select(*WAREHOUSE_SCHEMAS[name].fieldNames())
        export_table(df, url, name, properties)
        back = read_back(spark, url, name, key_range_predicates(df, WAREHOUSE_KEYS[name], read_parts), properties)
        back = back.select([F.col(f.name).cast(f.dataType) for f in WAREHOUSE_SCHEMAS[name].fields])
        out.append((name, df.count(), back.count(), same_multiset(df, back)))
    return spark.createDataFrame(out, "table_name string, rows_written bigint, rows_read bigint, same_content boolean")
