"""Atomic appends and replaces on plain Parquet tables.

A stored table is a folder of commit folders ``v<seq>-<append|replace>-<run>``;
a write lands in a hidden ``.pending-*`` folder (ignored by Spark's file listing)
and becomes visible with one rename, so a job stopped at any point leaves
either the whole commit or nothing.  The table's rows are an optional read-only
base snapshot plus every commit after the last replace.  Renames go through the
Hadoop FileSystem API, so the same code runs on local disk and HDFS.

Writers hold a lock file in the store root so only one load runs at a time.  While a load runs, it
refreshes a second file; a lock whose writer no longer does so is taken over by the next load, and a
writer that lost its lock that way can't commit any more.
"""

from __future__ import annotations

import re
import threading
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidlake.sources.schemas import ALL_SCHEMAS
from vidlake.sources.tables import table_path

_COMMIT = re.compile(r"^v(\d{8})-(append|replace)-[0-9a-f]+$")


class DuplicateKeyError(RuntimeError):
    """A write would give one key two rows."""


class StoreLockedError(RuntimeError):
    """Another writer holds the store's lock."""


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop(spark, path)
    return bool(fs.exists(p))


def make_folder(spark: SparkSession, path: str) -> None:
    """Make the folder if it isn't there."""
    fs, p = _hadoop(spark, path)
    fs.mkdirs(p)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null keys held by more than one row (the uniqueness check run before a commit)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1")


class TableStore:
    """A set of named tables under ``root``, each optionally layered over ``base_root``."""

    def __init__(self, spark: SparkSession, root: str, base_root: str | None = None, lease_seconds: float = 30):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_root = base_root.rstrip("/") if base_root else None
        self.run_id = uuid.uuid4().hex[:12]
        self.lease_seconds = lease_seconds
        self._locked = False

    # ---- reading -------------------------------------------------------------------------
    def _commits(self, name: str) -> list[tuple[int, str, str]]:
        fs, p = _hadoop(self.spark, table_path(self.root, name))
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            entry = status.getPath().getName()
            m = _COMMIT.match(entry)
            if m and status.isDirectory():
                found.append((int(m.group(1)), m.group(2), f"{table_path(self.root, name)}/{entry}"))
        return sorted(found)

    def files(self, name: str) -> list[str]:
        """Paths whose union is the table's current content."""
        commits = self._commits(name)
        last_replace = max((i for i, (_, mode, _) in enumerate(commits) if mode == "replace"), default=None)
        if last_replace is not None:
            return [path for _, _, path in commits[last_replace:]]
        paths = [path for _, _, path in commits]
        if self.base_root and path_exists(self.spark, table_path(self.base_root, name)):
            paths = [table_path(self.base_root, name)] + paths
        return paths

    def last_commit(self, name: str) -> int:
        """Number of the table's latest commit, 0 without one."""
        return max((number for number, _, _ in self._commits(name)), default=0)

    def appended_since(self, name: str, number: int) -> int:
        """Rows appended to the table by commits after ``number``."""
        paths = [path for n, mode, path in self._commits(name) if n > number and mode == "append"]
        return self.spark.read.schema(ALL_SCHEMAS[name]).parquet(*paths).count() if paths else 0

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        schema = schema or ALL_SCHEMAS.get(name)
        paths = self.files(name)
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"{name} has no rows stored under {self.root} and no declared schema")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    # ---- writing -------------------------------------------------------------------------
    def _stage(self, name: str, df: DataFrame) -> str:
        pending = f"{table_path(self.root, name)}/.pending-{self.run_id}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(pending)
        return pending

    def _commit(self, name: str, pending: str, mode: str) -> str:
        if self._locked and self._lock_owner() != self.run_id:
            raise StoreLockedError(f"another load took over {self.root}; nothing was committed")
        commits = self._commits(name)
        seq = commits[-1][0] + 1 if commits else 1
        target = f"{table_path(self.root, name)}/v{seq:08d}-{mode}-{self.run_id}"
        fs, src = _hadoop(self.spark, pending)
        _, dst = _hadoop(self.spark, target)
        if not fs.rename(src, dst):
            raise RuntimeError(f"could not commit {pending} as {target}")
        return target

    def write(self, name: str, df: DataFrame, mode: str = "append", key: str | None = None) -> DataFrame:
        """Stage ``df``, check ``key`` is unique among the staged rows, then commit atomically.

        Returns the committed rows read back from storage, so the result no longer depends
        on the inputs that produced it (which the write itself may have changed).
        """
        schema = ALL_SCHEMAS.get(name, df.schema)
        pending = self._stage(name, df)
        staged = self.spark.read.schema(schema).parquet(pending)
        if key is not None and duplicate_keys(staged, key).limit(1).count() > 0:
            raise DuplicateKeyError(f"{name}: staged rows repeat a {key}; nothing was committed")
        committed = self._commit(name, pending, mode)
        return self.spark.read.schema(schema).parquet(committed)

    # ---- locking -------------------------------------------------------------------------
    def _lock_owner(self) -> str | None:
        """Who holds the lock; None if it is free."""
        fs, lock = _hadoop(self.spark, f"{self.root}/_writer.lock")
        if not fs.exists(lock):
            return None
        held = fs.open(lock)
        try:
            return bytes(held.readAllBytes()).decode()
        finally:
            held.close()

    def _last_sign(self) -> int:
        fs, sign = _hadoop(self.spark, f"{self.root}/_writer.alive")
        return fs.getFileStatus(sign).getModificationTime() if fs.exists(sign) else 0

    def _show_life(self) -> None:
        fs, sign = _hadoop(self.spark, f"{self.root}/_writer.alive")
        fs.create(sign, True).close()

    def _try_lock(self) -> bool:
        fs, lock = _hadoop(self.spark, f"{self.root}/_writer.lock")
        if not fs.createNewFile(lock):
            return False
        out = fs.create(lock, True)
        out.write(bytearray(self.run_id.encode()))
        out.close()
        return True

    def _take_over(self) -> None:
        """Set a dead writer's lock aside; raise if its writer shows life within the lease."""
        owner, sign, until = self._lock_owner(), self._last_sign(), time.monotonic() + self.lease_seconds
        while time.monotonic() < until:
            time.sleep(min(1.0, self.lease_seconds / 10))
            if self._last_sign() != sign:
                raise StoreLockedError(f"{self.root} is being written by another load")
            if self._lock_owner() is None:
                return
        fs, lock = _hadoop(self.spark, f"{self.root}/_writer.lock")
        if self._lock_owner() == owner:
            fs.rename(lock, _hadoop(self.spark, f"{self.root}/_stale-{uuid.uuid4().hex[:12]}.lock")[1])

    @contextmanager
    def writer_lock(self):
        """Hold the store's single-writer lock for the duration of a load.

        Waits up to ``lease_seconds`` to find out whether the writer that holds the lock is still alive.
        """
        fs, lock = _hadoop(self.spark, f"{self.root}/_writer.lock")
        fs.mkdirs(_hadoop(self.spark, self.root)[1])
        if not self._try_lock():
            self._take_over()
            if not self._try_lock():
                raise StoreLockedError(f"{self.root} is being written by another load")
        done = threading.Event()

        def stay_alive() -> None:
            while not done.wait(self.lease_seconds / 5):
                self._show_life()

        signs = threading.Thread(target=stay_alive, daemon=True)
        self._show_life()
        signs.start()
        self._locked = True
        try:
            yield self
        finally:
            self._locked = False
            done.set()
            signs.join()
            if self._lock_owner() == self.run_id:
                fs.delete(lock, False)


class StoredTables:
    """A store's current tables as attributes, like :class:`TableSet` over a folder."""

    def __init__(self, store: TableStore):
        self.store = store

    def __getattr__(self, name: str) -> DataFrame:
        if name not in ALL_SCHEMAS:
            raise AttributeError(name)
        return self.store.read(name)
