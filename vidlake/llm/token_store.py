"""Token ids in binary shards, with constant-time access by document key.

A shard is two files.  ``<name>.ids`` holds the ids of its documents one behind the other, in key order, as
little-endian unsigned numbers, so a trainer can map it into memory.  They have 16 bits where the tokenizer's ids fit,
else 32.  ``<name>.index`` holds that width and a minimal perfect hash of the shard's keys: it gives each key a slot of its own, where a fingerprint tells foreign
keys apart and the document's place in the payload is kept.

Shards hold consecutive key ranges of bounded size.  Every attempt of a task writes files with new names, and
only those of the attempt that succeeded enter the manifest (one row per shard), so lost
executors and repeated tasks leave the store whole.  Files go through Arrow's file systems, which
reach local and shared folders and the usual object stores.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlake.llm.tokens import encode, word_ids
from vidlake.llm.words import map_rows, mix, utf8

SHARD_TOKENS = 64_000_000
MOST_TASKS = 10_000


def _open(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


def _salted(keys: np.ndarray, salt: int) -> np.ndarray:
    return mix(keys + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64))


class PerfectHash:
    """Slots 0 .. n-1 for n distinct 64-bit keys, in about three bits a key.

    On each level keys hash to bits.  A bit hit by one key alone is that key's; keys that collide go on to the
    next level.  A key's slot is the number of taken bits before its own.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray) -> None:
        self.words, self.sizes = words, sizes
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        words, sizes = [np.zeros(0, np.uint64)], []
        while len(keys):
            size = 64 * (len(keys) * 3 // 128 + 1)
            at = (_salted(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            keys = keys[~alone[at]]
        return cls(np.concatenate(words), np.array(sizes, np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a foreign key gets any slot or -1."""
        out, start = np.full(len(keys), -1), 0
        left = np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            at = start + (_salted(keys[left], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (self.before[at >> 6] + below)[hit]
            left, start = left[~hit], start + size
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_salted(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def build_index(keys: list[int], tokens: list[int], width: str) -> bytes:
    """The index file for documents in payload order; rows of one key lie together.  ``width`` is the ids' numpy type."""
    distinct, first, rows = np.unique(np.array(keys, np.int64).view(np.uint64), return_index=True, return_counts=True)
    table = PerfectHash.build(distinct)
    slots = table.slots(distinct)
    fingerprints, at, held = np.zeros(len(slots), np.uint32), np.zeros(len(slots), np.int64), np.zeros(len(slots), np.int64)
    fingerprints[slots], at[slots], held[slots] = _fingerprints(distinct), first, rows
    out = io.BytesIO()
    np.savez(out, words=table.words, sizes=table.sizes, fingerprints=fingerprints, first=at, rows=held, ends=np.cumsum([0, *tokens]), width=width)
    return out.getvalue()


class Shard:
    """Keyed access to one shard."""

    def __init__(self, path: str) -> None:
        files, place = _open(path)
        with files.open_input_file(f"{place}.index") as f, np.load(io.BytesIO(f.read())) as held:
            self.table = PerfectHash(held["words"], held["sizes"])
            self.fingerprints, self.first, self.rows, self.ends = (held[k] for k in ("fingerprints", "first", "rows", "ends"))
            self.width = np.dtype(str(held["width"]))
        self.payload = files.open_input_file(f"{place}.ids")

    def read(self, keys: list[int]) -> Iterator[tuple[int, int, bytes]]:
        """(key, tokens before it in the shard, ids) of the keys that the shard holds, ids as unsigned 32-bit numbers."""
        size = self.width.itemsize
        wanted = np.array(keys, np.int64).view(np.uint64)
        slots = self.table.slots(wanted)
        known = (slots >= 0) & (self.fingerprints[slots] == _fingerprints(wanted))
        for i in np.flatnonzero(known).tolist():
            for row in range(self.first[slots[i]], self.first[slots[i]] + self.rows[slots[i]]):
                start, end = int(self.ends[row]), int(self.ends[row + 1])
                own = self.payload.read_at(size * (end - start), size * start)
                yield keys[i], start, np.frombuffer(own, self.width).astype("<u4").tobytes()


def write_tokens(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 2) -> None:
    """Write every whole text's ids and ``end_id`` in ascending key order to a new store at ``path``.

    A null or empty text is its end id alone.  Rows that repeat a key are all stored and found together.  Rows
    with a null key can't be found by it and are left out.  An empty table gives an empty store.
    """

    def shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        ids, row = word_ids(tokenizer), next(rows, None)
        width = "<u2" if max(ids.find.largest_id, end_id) < 1 << 16 else "<u4"
        files, place = _open(path)
        files.create_dir(place, recursive=True)
        while row:
            name, keys, tokens, total = uuid.uuid4().hex, [], [], 0
            with files.open_output_stream(f"{place}/{name}.ids") as payload:
                while row and (total < SHARD_TOKENS or row[0] == keys[-1]):
                    own = encode(row[1], ids, end_id)
                    payload.write(np.frombuffer(own, "<u4").astype(width).tobytes())
                    keys.append(row[0])
                    tokens.append(len(own) // 4)
                    total += tokens[-1]
                    row = next(rows, None)
            with files.open_output_stream(f"{place}/{name}.index") as index:
                index.write(build_index(keys, tokens, width))
            yield name, keys[0], keys[-1], len(keys), total

    ordered = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), utf8(text).alias("content")).repartitionByRange("id").sortWithinPartitions("id")
    map_rows(ordered, shards, "name string, low long, high long, docs long, tokens long").write.parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str, keys: DataFrame) -> DataFrame:
    """(key, start, n_tokens, ids) for the keys in the first column of ``keys``.

    ``start`` counts the ids of all documents before.  Keys that the store lacks give no row; a key asked for twice is answered
    twice.  The manifest goes to every task: it has one row per shard of ``SHARD_TOKENS`` tokens or per write task.
    """
    name = keys.columns[0]
    before = F.sum("tokens").over(Window.orderBy("low").rowsBetween(Window.unboundedPreceding, -1))
    shards = spark.read.parquet(f"{path}/manifest").select("low", "name", F.coalesce(before, F.lit(0))).orderBy("low").collect()
    lows, names, starts = np.array([s[0] for s in shards], np.int64), [s[1] for s in shards], [s[2] for s in shards]

    def look_up(rows: Iterator[tuple]) -> Iterator[tuple]:
        opened = lru_cache(maxsize=4)(lambda i: Shard(f"{path}/{names[i]}"))

        def answer(shard: int, asked: list[int]) -> Iterator[tuple]:
            if shard >= 0:
                for key, start, ids in opened(shard).read(asked):
                    yield key, starts[shard] + start, len(ids) // 4, ids

        now, asked = -1, []
        for (key,) in rows:
            shard = int(np.searchsorted(lows, key, side="right")) - 1
            if shard != now or len(asked) == 1000:
                yield from answer(now, asked)
                now, asked = shard, []
            asked.append(key)
        yield from answer(now, asked)

    # Keys are small but their ids aren't, so the number of tasks follows the shards.
    tasks = max(1, min(len(shards), MOST_TASKS))
    wanted = keys.select(F.col(name)).where(F.col(name).isNotNull()).repartitionByRange(tasks, name).sortWithinPartitions(name)
    return map_rows(wanted, look_up, f"{name} long, start long, n_tokens long, ids binary")
