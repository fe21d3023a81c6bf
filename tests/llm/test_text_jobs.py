"""Quality rules, passage dedup and source mixing against plain Python on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from vidlake.llm.mixing import mix_sources, plan_mix
from vidlake.llm.quality_rules import apply_rules
from vidlake.llm.substring_dedup import drop_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Texts that share passages, repeat lines or words, or hold nothing."""
    r = random.Random(5)
    prose = lambda n: " ".join(r.choice(["the", "of", "and", "a"]) if r.random() < 0.3 else f"w{r.randint(0, 3000)}" for _ in range(n))
    passages = [prose(n) for n in (49, 50, 51, 130)]
    texts = [None, "", " \n\t ", "one", "x " * 300, "a b c d e\n" * 8, "# $ & | " * 30, "é\x1cü \x0b z", passages[3]]
    texts += [prose(r.randint(0, 70)) + r.choice([" ", "\n", "\t\r\n "]) + r.choice(passages) + "\n" + prose(r.randint(0, 70)) for _ in range(30)]
    texts += [texts[-1], texts[-2] + " tail"]
    return [(i, t, f"s{i % 4}" if i % 5 else None, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int").repartition(3)


def test_measures(docs, rows):
    def measures(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        repeated = {i + j for i, run in enumerate(runs) if often[run] > 1 for j in range(5)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)

    got = {r.doc_id: r for r in apply_rules(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (m := measures(text))
        assert r.base_failed == (m[0] < 10 or 100 * m[4] > 20 * m[0])
        assert r.kept == (not r.failed_rules) and not (r.base_failed and r.kept)
    assert apply_rules(docs.limit(0)).count() == 0


def test_long_texts_of_other_languages_pass(spark):
    texts = [
        "Мы шли по берегу реки и говорили о том, что было вчера, потому что никто не знал дороги домой. ",
        "Siamo andati lungo il fiume e abbiamo parlato di quello che era successo, perché non si trovava la strada per tornare a casa. ",
    ]
    long = [(n, " ".join(random.Random(n).choices(text.split(), k=160))) for n, text in enumerate(texts)]
    rows = apply_rules(spark.createDataFrame(long, "doc_id long, text string")).collect()
    assert [r.failed_rules for r in rows] == [[], []]


def test_repeated_passages(docs, rows):
    first, got = {}, {r.doc_id: r for r in drop_repeated_passages(docs).collect()}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        cut = set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), i) < i:
                cut |= set(range(at, at + 50))
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(cut))
        assert WORD.findall(got[i].text or "") == [w for at, w in enumerate(words) if at not in cut]
        assert cut or got[i].text == text
        removed = set()
        for f in got[i].factors:  # each can be copied back from the document that it names
            source = WORD.findall(rows[f.source][1])
            assert f.source < i and not removed & set(range(f.at, f.at + f.length))
            assert source[f.source_at : f.source_at + f.length] == words[f.at : f.at + f.length]
            removed |= set(range(f.at, f.at + f.length))
        assert removed == cut
    assert sum(r.n_removed for r in got.values()) > 1000
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_passages_of_rows_that_share_a_key_or_have_odd_columns(spark):
    passage, own = " ".join(f"p{i}" for i in range(60)), " ".join(f"q{i}" for i in range(70))
    rows = [(1, passage), (5, passage + " tail"), (5, own), (None, passage), (5, None)]
    docs = spark.createDataFrame([(i, t, "kept", 7, 8, 9) for i, t in rows], "doc_id long, text string, starts string, copies int, id int, n_words int")
    got = {(r.doc_id, r.text): r for r in drop_repeated_passages(docs, prefix="_").collect()}
    assert got.keys() == {(1, passage), (5, "tail"), (5, own), (None, passage), (5, None)}
    assert all((r.starts, r.copies, r.id, r.n_words) == ("kept", 7, 8, 9) for r in got.values())
    assert got[5, "tail"]._n_removed == 60 and got[5, own]._n_removed == 0


def test_mix_meets_targets_and_repeats(spark, docs, rows):
    many = [(i, "w " * (i % 37), f"s{i % 7}" if i % 3 else "hot", 1) for i in range(3000)]
    big = spark.createDataFrame(many, docs.schema)
    plan = plan_mix(big).collect()
    taken, target = defaultdict(int), {}
    for r in plan:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    assert sum(target.values()) == pytest.approx(sum(r.size for r in plan))
    assert all(abs(taken[s] - target[s]) <= 37 for s in target)
    assert sorted(plan) == sorted(plan_mix(big.repartition(5)).collect())
    expected = Counter({r.doc_id: r.copies for r in plan if r.copies})
    assert Counter(r.doc_id for r in mix_sources(big).collect()) == expected


def test_mix_of_odd_rows(docs, rows):
    assert plan_mix(docs.union(docs)).count() == 2 * len(rows)
    assert plan_mix(docs.limit(0)).collect() == []
