"""Which token ids of two tokenizers cover the same text.

A text's tokens end at certain byte offsets.  Where tokens of both tokenizers end at one offset, both id lists are cut;
the ids between two cuts form a group, and every id of one side is linked with every id of the other.  The ends of each
side go into a dictionary from offset to position, the common offsets are the intersection of its keys, and their sorted
order slices both lists.

Both tokenizers always end a token before a single space between two words, so tasks align each different word once
and remember it.  How many documents hold an id pair is counted in three steps: tasks count the pairs of a bounded chunk of
documents, Spark adds the chunks' counts, and each chunk's documents get the totals of its own pairs back.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlake.llm.tokens import byte_values
from vidlake.llm.words import map_rows, utf8
from vidlake.session import new_scratch_dir

WORD_GAP = re.compile(r"(?<=[\w!-~]) (?=[\w!-~])")
# How byte-level vocabularies of this kind part a text before they merge bytes.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
COMMON_LETTERS = re.compile(r"[\t\n\r -~\xa1-\u024f]*")
REMEMBERED_LETTERS = 4_000_000
LARGE_GROUP = 400
BATCH_LETTERS = 2_000_000
CHUNK_PAIRS = 3_000_000
BLOCK_PAIRS = 4096


def common_cuts(first_ends: list[int], second_ends: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of each side lie before every byte offset at which tokens of both end."""
    ends = {end: at for at, end in enumerate(first_ends, 1)}
    others = {end: at for at, end in enumerate(second_ends, 1)}
    common = sorted(ends.keys() & others.keys())
    return [*map(ends.__getitem__, common)], [*map(others.__getitem__, common)]


class WordAligner:
    """Aligned ids of words, learned as they are met.  Word ``n`` has links ``starts[n]`` to ``starts[n + 1]``."""

    def __init__(self, byte_level_path: str, pieces_path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_file(byte_level_path), SentencePieceProcessor(model_file=pieces_path)
        self.first.encode_special_tokens = True
        byte_of, names = byte_values(), {i: name for name, i in self.first.get_vocab().items()}
        pieces = [self.second.id_to_piece(i) for i in range(len(self.second))]
        self.first_bytes = [bytes(byte_of.get(c, 0) for c in names.get(i, "")) for i in range(max(names, default=-1) + 1)]
        self.second_bytes = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = [np.array([*map(len, values)], np.int64) for values in (self.first_bytes, self.second_bytes)]
        # Each id as text, followed by a comma or by what ends its side of a group.
        self.signs = [f"{i}{sign}" for values, end in ((names, "|"), (pieces, ";")) for i in range(len(values)) for sign in (",", end)]
        self.splits = not any("▁" in p.lstrip("▁") for p in pieces)
        self.merge = self._merger(byte_of)
        self.forget()

    def _merger(self, byte_of: dict[str, int]):
        """A faster encoder of the same vocabulary, if its ids follow the order of its merges; else None."""
        from tiktoken import Encoding

        file = json.loads(self.first.to_str())
        added = {t["id"] for t in file["added_tokens"]}
        vocabulary = {name: i for name, i in file["model"]["vocab"].items() if i not in added}
        made = [vocabulary["".join(m)] for m in (m.split() if isinstance(m, str) else m for m in file["model"]["merges"])]
        before = file["pre_tokenizer"] or {}
        plain = before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space") and not file["normalizer"]
        if not plain or made != sorted(made) or len(made) + 256 != len(vocabulary):
            return None
        ranks = {self.first_bytes[i]: i for i in vocabulary.values()}
        return Encoding("parts", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def _first_ids(self, spaced: list[str]) -> list[list[int]]:
        if self.merge is None:
            return [e.ids for e in self.first.encode_batch_fast(spaced, add_special_tokens=False)]
        ids = [self.merge(w) if COMMON_LETTERS.fullmatch(w) else None for w in spaced]
        rest = iter(self.first.encode_batch_fast([w for w, own in zip(spaced, ids) if own is None], add_special_tokens=False))
        return [next(rest).ids if own is None else own for own in ids]

    def forget(self) -> None:
        self.places, self.shown, self.letters = {}, [], 0
        self.numbers, self.starts = np.zeros((0, 4), np.int64), np.zeros(1, np.int64)
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def words(self, text: str) -> list[str]:
        return WORD_GAP.split(text) if self.splits else [text]

    def learn(self, words: list[str]) -> None:
        """Align words not met so far, each as it stands behind a space, as one text."""
        spaced = [f" {w}" for w in words]
        whole = [*map(str.encode, spaced)]
        first, second = self._first_ids(spaced), self.second.encode(words, num_threads=1)
        same = np.fromiter((b"".join(map(self.second_bytes.__getitem__, own)) == word for word, own in zip(whole, second)), bool, len(words))
        same &= np.fromiter((b"".join(map(self.first_bytes.__getitem__, own)) == word for word, own in zip(whole, first)), bool, len(words))
        first, second = ([ids if ok else [] for ids, ok in zip(side, same)] for side in (first, second))
        a_counts, b_counts = (np.fromiter(map(len, side), np.int64, len(words)) for side in (first, second))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, n.sum()) for side, n in ((first, a_counts), (second, b_counts)))
        a_ends, b_ends = (np.array(cuts, np.int64) for cuts in common_cuts(self.sizes[0][a].cumsum().tolist(), self.sizes[1][b].cumsum().tolist()))
        a_starts, b_starts = (np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)] for ends in (a_ends, b_ends))
        owner = np.repeat(np.arange(len(words)), a_counts)[a_ends - 1]
        of_word, pairs, times = self._links(a, b, a_starts, a_ends, b_starts, b_ends, owner)

        count = lambda at, weights=None: np.bincount(at, weights, len(words)).astype(np.int64)
        numbers = np.stack([np.where(same, a_counts, -1), b_counts, count(owner), count(owner, (a_ends - a_starts) * (b_ends - b_starts))], axis=1)
        signs = np.empty(len(a) + len(b), np.int64)
        signs[np.arange(len(a)) + np.repeat(b_starts, a_ends - a_starts)] = 2 * a
        signs[np.arange(len(b)) + np.repeat(a_ends, b_ends - b_starts)] = 2 * (b + len(self.sizes[0]))
        signs[a_ends + b_starts - 1] += 1
        signs[a_ends + b_ends - 1] += 1
        shown, ends = [*map(self.signs.__getitem__, signs.tolist())], (a_counts + b_counts).cumsum().tolist()
        self.places.update(zip(words, range(len(self.shown), len(self.shown) + len(words))))
        self.shown += ["".join(shown[at:end]) for at, end in zip([0, *ends], ends)]
        self.letters += sum(map(len, words))
        self.numbers = np.concatenate([self.numbers, numbers])
        self.starts = np.concatenate([self.starts, self.starts[-1] + count(of_word).cumsum()])
        self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])

    def _links(self, a, b, a_starts, a_ends, b_starts, b_ends, owner) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(word, id pair, times) of all links in the groups, words in order.  Large groups count each different pair once."""
        wide, sizes = b_ends - b_starts, (a_ends - a_starts) * (b_ends - b_starts)
        large = np.flatnonzero(sizes > LARGE_GROUP)
        sizes[large] = 0
        group = np.repeat(np.arange(len(sizes)), sizes)
        at = _slices(np.zeros_like(sizes), sizes)
        pairs = a[a_starts[group] + at // wide[group]] * len(self.sizes[1]) + b[b_starts[group] + at % wide[group]]
        found = [(owner[group], pairs, np.ones_like(pairs))]
        for g in large:
            (x, n), (y, m) = (np.unique(ids[s[g] : e[g]], return_counts=True) for ids, s, e in ((a, a_starts, a_ends), (b, b_starts, b_ends)))
            found.append((np.full(len(x) * len(y), owner[g]), np.add.outer(x * len(self.sizes[1]), y).ravel(), np.outer(n, m).ravel()))
        words, pairs, times = map(np.concatenate, zip(*found))
        order = np.argsort(words, kind="stable") if len(large) else slice(None)
        return words[order], pairs[order], times[order]


@cache
def _aligner(byte_level_path: str, pieces_path: str) -> WordAligner:
    return WordAligner(byte_level_path, pieces_path)


def _slices(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The positions from each start to its end, one after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, each with the sum of its values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values, first) if len(first) else values


def align_batch(texts: list[str | None], aligner: WordAligner) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
    """Per text: its numbers and digest, its different id pairs in order, and how often each is linked."""
    if aligner.letters > REMEMBERED_LETTERS:
        aligner.forget()
    split = [aligner.words(t) if t else [] for t in texts]
    aligner.learn([w for w in dict.fromkeys(w for words in split for w in words) if w not in aligner.places])
    places = [np.array([*map(aligner.places.__getitem__, words)], np.int64) for words in split]
    numbers, starts, pairs, times = aligner.numbers, aligner.starts, aligner.pairs, aligner.times
    sizes = np.diff(starts)
    for words in places:
        if len(words) and (found := numbers[words]).min() >= 0:
            shown = "".join(map(aligner.shown.__getitem__, words.tolist()))[:-1]
            different, count = np.unique(words, return_counts=True)
            at = _slices(starts[different], starts[different + 1])
            linked = _summed(pairs[at], times[at] * np.repeat(count, sizes[different]))
            yield (*found.sum(axis=0).tolist(), sha256(shown.encode()).hexdigest()), *linked
        else:
            yield (0, 0, 0, 0, ""), pairs[:0], times[:0]


def _batches(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    held, letters = [], 0
    for row in rows:
        held.append(row)
        letters += len(row[1])
        if letters > BATCH_LETTERS:
            yield held
            held, letters = [], 0
    yield held


def _decoded(text: bytes) -> str | None:
    try:
        return text.decode()
    except UnicodeDecodeError:
        return None


def align_documents(docs: DataFrame, byte_level_path: str, pieces_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256): one row for each row of ``docs``.

    ``byte_level_path`` names a byte-level file of the tokenizers library, ``pieces_path`` a sentencepiece model.  Texts are
    encoded whole, with a space in front.  An id pair's count is the number of documents that link it; ``count_sum`` adds
    these over a document's links, and ``n_best`` is how many of its links have the highest count of their first id.
    The digest is over all groups as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, texts that aren't valid UTF-8 and texts that one of the tokenizers changes have no tokens: zeros
    and an empty digest.  Rows that repeat a key or text count as documents of their own, null keys included.  Other
    columns are ignored.  An empty table gives an empty result.
    """
    spark, place = docs.sparkSession, new_scratch_dir(docs.sparkSession, "alignment")
    key_type = docs.schema[key].dataType.simpleString()

    def link(rows: Iterator[tuple]) -> Iterator[tuple]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner, held, size = _aligner(byte_level_path, pieces_path), [], 0
        chunk = TaskContext.get().partitionId() << 32

        def chunk_rows() -> Iterator[tuple]:
            """The chunk's pairs, numbered in order, and its documents with their pairs' numbers as gaps."""
            pairs, numbers, counts = np.unique(np.concatenate([h[2] for h in held]), return_inverse=True, return_counts=True)
            for at in range(0, len(pairs), BLOCK_PAIRS):
                part = slice(at, at + BLOCK_PAIRS)
                yield chunk, *[None] * 8, pairs[part], counts[part], at
            end = 0
            for own, found, keys, times in held:
                end += len(keys)
                yield chunk, own, *found, np.diff(numbers[end - len(keys) : end], prepend=0), times, None, None, None

        for batch in _batches(rows):
            found = align_batch([_decoded(row[1]) for row in batch], aligner)
            for (own, _), (numbers, keys, times) in zip(batch, found):
                held.append((own, numbers, keys, times))
                size += len(keys) + 20
                if size > CHUNK_PAIRS:
                    yield from chunk_rows()
                    held, size, chunk = [], 0, chunk + 1
        aligner.forget()
        if held:
            yield from chunk_rows()

    columns = f"chunk long, own {key_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, gaps array<int>, times array<long>"
    map_rows(docs.select(F.col(key), utf8(text)), link, f"{columns}, pairs array<long>, docs array<long>, first int").write.parquet(place)
    stored = spark.read.parquet(place)
    second_ids = _vocabulary_size(pieces_path)
    counted = stored.where("pairs is not null").select("chunk", "first", F.posexplode(F.arrays_zip("pairs", "docs")).alias("at", "p"))
    counted = counted.select("chunk", F.col("p.pairs").alias("pair"), "p.docs", (F.col("first") + F.col("at")).alias("number"))
    totals = counted.groupBy("pair").agg(F.sum("docs").alias("total"))
    highest = F.max("total").over(Window.partitionBy(F.expr(f"pair div {second_ids}")))
    totals = totals.select("pair", "total", (F.col("total") == highest).alias("best"))
    known = counted.drop("docs").join(totals, "pair").select("chunk", "number", "total", "best")

    def rate(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        """Look the documents' links up among their chunk's pairs."""
        order = np.argsort(pairs["number"].to_numpy())
        total, best = pairs["total"].to_numpy()[order], pairs["best"].to_numpy()[order]
        gaps, times = documents["gaps"].combine_chunks(), documents["times"].combine_chunks()
        ends = np.cumsum(gaps.value_lengths().to_numpy(zero_copy_only=False))
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        sums = np.concatenate([[0], np.cumsum(gaps.flatten().to_numpy().astype(np.int64))])
        numbers = sums[1:] - np.repeat(sums[starts], ends - starts)
        added = lambda values: (c := np.concatenate([[0], np.cumsum(values)]).astype(np.int64))[ends] - c[starts]
        links = times.flatten().to_numpy()
        done = documents.select(["own", "n_a", "n_b", "n_groups", "n_links"])
        done = done.append_column("n_best", pa.array(added(links * best[numbers]))).append_column("count_sum", pa.array(added(links * total[numbers])))
        return done.append_column("groups_sha256", documents["groups_sha256"])

    documents = spark.read.parquet(place).where("pairs is null").select(*(c.split()[0] for c in columns.split(", ")))
    result = f"own {key_type}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    rated = documents.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(rate, result)
    return rated.withColumnRenamed("own", key)


def _vocabulary_size(pieces_path: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return len(SentencePieceProcessor(model_file=pieces_path))
