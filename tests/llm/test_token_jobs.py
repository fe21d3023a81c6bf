"""Packing, token store, token counts and vector search: exact round trips and brute force."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidlake.llm import packing, token_counts, token_store, vector_search
from vidlake.llm.token_counts import WordTrie, count_tokens
from vidlake.llm.tokens import encode, word_ids
from vidlake.session import new_scratch_dir

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [None, "", "one", "The cat, the DOG.", "long " * 9000, *(f"text {i} " * (i * 7 % 400) for i in range(60))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(3 * i - 50, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(3)


def test_every_id_lies_in_one_full_window(docs, monkeypatch):
    documents, windows = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, BPE).collect():
        documents[r.doc_id].append(r)
        windows[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        pieces = sorted(documents[3 * i - 50], key=lambda p: p.start)
        assert b"".join(p.ids for p in pieces) == encode((text or "").encode(), word_ids(BPE), 1)
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:n]) for n in range(len(pieces))]
    for pieces in windows.values():
        pieces.sort(key=lambda p: p.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:n]) for n in range(len(pieces))]
        assert sum(p.length for p in pieces) == pieces[0].context <= 2048
    assert packing.pack_documents(docs.limit(0), BPE).collect() == []


@pytest.mark.parametrize("end_id", [2, 70_000])  # ids of 16 and of 32 bits
def test_store_gives_back_every_document(spark, docs, end_id):
    place = new_scratch_dir(spark, "store")
    token_store.write_tokens(docs, place, BPE, end_id=end_id)
    asked = docs.select("doc_id").union(spark.range(10_000, 10_050).select("id"))
    got, before = {r.doc_id: r for r in token_store.read_tokens(spark, place, asked).collect()}, 0
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r = got[3 * i - 50]
        assert (r.start, bytes(r.ids)) == (before, encode((text or "").encode(), word_ids(BPE), end_id))
        before += r.n_tokens
    empty = new_scratch_dir(spark, "store")
    token_store.write_tokens(docs.limit(0), empty, BPE)
    assert token_store.read_tokens(spark, empty, asked).collect() == []


def test_perfect_hash_fills_its_slots():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000, dtype=np.uint64)
    keys = np.unique(keys)
    assert sorted(token_store.PerfectHash.build(keys).slots(keys)) == list(range(len(keys)))


def test_trie_counts_match_a_search_of_all_segmentations(docs, monkeypatch):
    scores = {"▁": -2.0, "a": -2.5, "b": -2.6, "ab": -3.0, "▁ab": -4.1, "ba": -3.3, "aba": -5.0, "bab": -4.2}

    def best(word, trie):
        if not word:
            return 0.0, 0
        size = len(word[0].encode())
        options = [(size * trie.byte + (rest := best(word[1:], trie))[0], rest[1] - size)]
        for end in range(1, len(word) + 1):
            if word[:end] in scores:
                rest = best(word[end:], trie)
                options.append((scores[word[:end]] + rest[0], rest[1] - 1))
        return max(options)

    trie, short = WordTrie(scores), WordTrie(scores)
    long = "abbabéabab" * 2000
    whole = short.counts[long.encode()]
    assert short.nodes == 0  # a very long word isn't kept
    monkeypatch.setattr(token_counts, "LONGEST_STORED", 10**6)
    assert trie.counts[long.encode()] == whole
    for word in ("a", "ab", "abab", "babab", "aébb", "abba", "ab", "bbbabaab"):
        assert trie.counts[word.encode()] == -best("▁" + word, trie)[1]
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert {r.doc_id: r.n_words for r in count_tokens(docs, model).collect()} == {3 * i - 50: len((t or "").split()) for i, t in enumerate(TEXTS)}


def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 90)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(vector_search, "LEAF", 16)
    r = np.random.default_rng(2)
    vectors = {i: r.normal(0, 0.1, 6).tolist() for i in range(300)} | {i: [0.25] * 6 for i in range(300, 340)}
    odd = [(900, None), (920, [math.nan] * 6), (940, [None, 1.0]), (960, [math.inf] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    got = {(x.query_id, x.rank): (x.vec_id, x.score) for x in vector_search.top_inner_products(df, F.col("vec_id") % 20 == 0, k=20).collect()}
    whole, expected = {i: [math.floor(64 * x) for x in v] for i, v in vectors.items()}, {}
    for q in range(0, 340, 20):
        ranked = sorted((-sum(map(int.__mul__, whole[q], v)), i) for i, v in whole.items() if i != q)[:20]
        expected |= {(q, n): (i, -s) for n, (s, i) in enumerate(ranked, 1)}
    assert got == expected
    assert vector_search.top_inner_products(df.limit(0), F.lit(True)).collect() == []
    twice = spark.createDataFrame([(0, [1.0]), (0, [2.0]), (3, [3.0])], "vec_id long, embedding array<double>")
    rows = vector_search.top_inner_products(twice, F.col("vec_id") == 0, k=5).collect()
    assert sorted((x.rank, x.vec_id, x.score) for x in rows) == [(1, 3, 3 * 64 * 64), (1, 3, 6 * 64 * 64), (2, 0, 2 * 64 * 64), (2, 0, 2 * 64 * 64)]
