"""The near-duplicate join against a comparison of all pairs of small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from vidlake.llm import near_duplicates
from vidlake.llm.near_duplicates import find_near_duplicates, join_keys, shingles


def brute_force(docs: list[tuple], size: int, percent: int) -> dict:
    def found(text):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = {i: found(t) for i, t in docs}
    near = {i: {j for j in sets if j != i and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])} for i in sets}
    label = {}
    for i in sorted(sets):
        todo = [i] if i not in label else []
        while todo:
            x = todo.pop()
            if x not in label:
                label[x] = i
                todo += near[x]
    return {i: (len(sets[i]), label[i], len(near[i])) for i in sets}


def made_up_texts(seed: int) -> list[tuple]:
    """Families of copies with a few changed words, short texts, repeats and texts without words."""
    r = random.Random(seed)
    word = lambda: r.choice("abcdefgh") * r.randint(1, 3) + str(r.randint(0, 60))
    texts = [None, "", " \n\t", "one", "ONE", "one two", "one two", "É b c", "é b c", "same " * 400]
    for _ in range(12):
        base = [word() for _ in range(r.choice([9, 12, 30, 120, 400]))]
        for _ in range(r.randint(2, 14)):
            copy = list(base)
            for _ in range(r.randint(0, max(1, len(base) // 40))):
                copy[r.randrange(len(copy))] = word()
            texts.append(" ".join(copy[: r.choice([len(copy), len(copy) - 1])]))
    return list(enumerate(texts, start=100))


@pytest.mark.parametrize(("seed", "size", "percent", "task"), [(1, 3, 90, None), (2, 5, 80, None), (3, 3, 90, 2000)])
def test_links_and_groups_match_all_pairs(spark, monkeypatch, seed, size, percent, task):
    if task:  # cut groups into many tiles
        monkeypatch.setattr(near_duplicates, "TASK_SHINGLES", task)
    docs = made_up_texts(seed)
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, n int, key string")
    got = {r[0]: tuple(r)[1:] for r in find_near_duplicates(df, size=size, percent=percent).collect()}
    assert got == brute_force(docs, size, percent)


def test_empty_table_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "a b c d")], "doc_id long, text string")
    assert sorted(map(tuple, find_near_duplicates(df).collect())) == [(1, 2, 1, 2), (1, 2, 1, 2), (2, 2, 1, 2)]
    assert find_near_duplicates(df.limit(0)).collect() == []


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_more_keys_than_they_leave_out(percent):
    r = np.random.default_rng(3)
    for _ in range(400):
        n = int(r.integers(10, 700))
        base = np.unique(r.integers(0, 2**63, n, dtype=np.uint64))
        apart = int(2 * len(base) * (100 - percent) / (100 + percent))
        drop = int(r.integers(0, apart + 1))
        other = np.unique(np.concatenate([base[drop:], r.integers(0, 2**63, min(drop, apart - drop), dtype=np.uint64)]))
        same = len(np.intersect1d(base, other))
        if 100 * same >= percent * (len(base) + len(other) - same):
            shared = np.intersect1d(join_keys(base, percent), join_keys(other, percent)).astype(np.uint64)
            code, kind = (shared >> np.uint64(4)) & np.uint64(15), shared & np.uint64(15)
            # Some kind has more equal keys than a set may leave out.
            assert any(np.count_nonzero(kind == k) > (1 << int(code[kind == k][0])) >> 1 for k in np.unique(kind))


def test_shingles_fold_only_ascii_letters():
    assert len(shingles("A b C a B c É".encode(), 3)) == 4
    assert (shingles(b"A B", 3) == shingles(b"a\x0bb", 3)).all()
