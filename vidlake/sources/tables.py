"""Read the project's tables from a folder, always with an explicit schema.

Every table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidlake.sources.schemas import ALL_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A glob naming exactly ``<root>/<name>.parquet`` for file stream sources.

    A file stream source needs a folder or a glob; a one-name glob accepts both a single
    Parquet file and a folder of files, and later files landing in that folder are picked up.
    """
    return f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one table with its declared schema; ``fmt='json'`` reads landed JSON lines instead."""
    schema = ALL_SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "json":
        return reader.json(f"{root.rstrip('/')}/{name}.json")
    return reader.parquet(table_path(root, name))


def read_lake_for_videos(spark: SparkSession, root: str) -> DataFrame:
    """The lake with comment elements narrowed to their ``Video_ID`` leaf (array sizes only)."""
    from vidlake.sources.schemas import LAKE_HARVESTS_COMMENT_SIZES

    return spark.read.schema(LAKE_HARVESTS_COMMENT_SIZES).parquet(table_path(root, "lake_harvests"))


class TableSet:
    """Lazy access to the tables under one folder: ``TableSet(spark, root).videos``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in ALL_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
