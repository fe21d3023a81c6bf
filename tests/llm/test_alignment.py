"""Token alignment against a direct version that encodes whole texts and lists every link."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from vidlake.llm import alignment

FIRST = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SECOND = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "word", "two  spaces and\ta tab \n", " leads, trails ", "the cat the cat the dog", "Ünïcödé straße 中文字 и слова",
    "<|endoftext|> <s> </s> <unk> <0x41>", "\x00 zero", "a▁b stays out", "x" * 5000, "emoji 😀😀 ok", "don't  they're 12345 67 !!! ?!",
    "non breaking 　 wide", "the cat the cat the dog", *(f"sentence {i} of many, " * (i % 7) for i in range(40)),
]


def expected(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    rows, held = [], defaultdict(set)
    for n, text in enumerate(texts):
        a, b = (first.encode(f" {text}", add_special_tokens=False), second.encode(text)) if text else (None, [])
        whole = f" {text}".encode()
        pieces = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(pieces) != whole:
            rows.append(None)
            continue
        # A byte-level token has one character for each of its bytes.
        a_ends, b_ends, at = [], [], 0
        for token in a.tokens:
            a_ends.append(at := at + len(token))
        at = 0
        for piece in pieces:
            b_ends.append(at := at + len(piece))
        assert a_ends[-1] == b_ends[-1] == len(whole)
        groups, start = [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            groups.append(([i for i, e in zip(a.ids, a_ends) if start < e <= end], [i for i, e in zip(b, b_ends) if start < e <= end]))
            start = end
        links = [(x, y) for ids, others in groups for x in ids for y in others]
        for pair in set(links):
            held[pair].add(n)
        rows.append((len(a.ids), len(b), groups, links))
    count = {pair: len(docs) for pair, docs in held.items()}
    highest = Counter()
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    for row in rows:
        if row is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            n_a, n_b, groups, links = row
            shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
            best = sum(count[link] == highest[link[0]] for link in links)
            yield n_a, n_b, len(groups), len(links), best, sum(map(count.get, links)), sha256(shown.encode()).hexdigest()


@pytest.mark.parametrize("chunk_pairs", [60, 3_000_000])
def test_alignment_matches_whole_texts(spark, monkeypatch, chunk_pairs):
    monkeypatch.setattr(alignment, "CHUNK_PAIRS", chunk_pairs)
    monkeypatch.setattr(alignment, "BATCH_LETTERS", 300)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, pair string, own int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(docs, FIRST, SECOND).collect()}
    assert got == dict(enumerate(expected(TEXTS)))
    assert alignment.align_documents(docs.limit(0), FIRST, SECOND).collect() == []


def test_real_documents(spark, sf_small):
    """A few hundred whole texts in several languages."""
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").where("doc_id % 5 = 0")
    rows = docs.select("doc_id", "text").collect()
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(docs, FIRST, SECOND).collect()}
    assert got == dict(zip([r.doc_id for r in rows], expected([r.text for r in rows])))


def test_repeated_rows_and_null_keys_keep_their_rows(spark):
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text"), (2, None)], "doc_id int, text string")
    rows = alignment.align_documents(docs, FIRST, SECOND).collect()
    assert sorted((r.doc_id or 0, r.count_sum) for r in rows) == [(0, 6), (1, 6), (1, 6), (2, 0)]
