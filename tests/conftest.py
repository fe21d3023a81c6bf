"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``;
the small copy with nulls and repeated keys sits beside them as ``odd``.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from vidlake.session import local_session

PROJECT_TABLES = [
    "harvest_requests",
    "channel_responses",
    "playlist_item_responses",
    "video_responses",
    "comment_thread_responses",
    "lake_harvests",
    "channels",
    "playlists",
    "videos",
    "comments",
]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="vidlake-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    return os.path.join(data_dir, "odd")


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        return round(value, 9) if not math.isnan(value) else "nan"
    if hasattr(value, "isoformat"):
        if getattr(value, "tzinfo", None) is not None:
            value = value.replace(tzinfo=None) - (value.utcoffset() or 0)
        return value.isoformat()
    return value


def normalise(rows, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
