"""Digest columns of the queries against digests of whole texts computed apart."""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from vidlake.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def texts(root):
    table = pq.read_table(f"{root}/documents.parquet", columns=["doc_id", "text"])
    return dict(sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())))


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(queries.word_tokenizer())
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_token_store(spark, root, ids):
    want, before = {}, 0
    for i, own in ids.items():
        want[i] = before, len(own) + 1, crc32(array("I", [*own, 2]).tobytes())
        before += len(own) + 1
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.run_token_store(spark, root).collect()} == want


def test_packed_pieces(spark, root, ids):
    pieces = defaultdict(list)
    for r in queries.run_pack_documents(spark, root).collect():
        whole = [*ids[r.doc_id], 1]
        assert r.doc_tokens == len(whole)
        assert r.ids_crc32 == crc32(array("I", whole[r.start : r.start + r.length]).tobytes())
        pieces[r.doc_id].append((r.start, r.length))
    for i, own in ids.items():
        at = 0
        for start, length in sorted(pieces[i]):
            assert start == at
            at += length
        assert at == len(own) + 1


def test_kept_words(spark, root, texts):
    first, want = {}, {}
    for i, text in texts.items():
        words, cut = WORD.findall(text or ""), set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), i) < i:
                cut |= set(range(at, at + 50))
        kept = " ".join(w for at, w in enumerate(words) if at not in cut)
        want[i] = len(words), len(cut), sha256(kept.encode()).hexdigest()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.run_repeated_passages(spark, root).collect()} == want


def test_near_duplicate_groups(spark, root, texts):
    """All pairs of sets, linked by a plain union of groups."""

    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())

    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.run_near_duplicates(spark, root).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in texts}
