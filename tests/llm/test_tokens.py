"""Word-wise encoding against the tokenizer's own encoding of whole texts."""

from __future__ import annotations

import os
from array import array

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from vidlake.llm import tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WHOLE = Tokenizer.from_file(PATH)


def expected(text: str) -> bytes:
    return array("I", [*WHOLE.encode(text, add_special_tokens=False).ids, 2]).tobytes()


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=8), st.from_regex(r"[A-Za-z]{1,12}[,.!?;:']{0,3}", fullmatch=True))).map(" ".join))
def test_words_give_the_ids_of_the_whole_text(text):
    assert tokens.encode(text.encode(), tokens.word_ids(PATH), 2) == expected(text)


@pytest.mark.parametrize("text", ["", "don't we'll I'M THE'S", "a b\x1cc d", "<|endoftext|> x<|startoftext|>", "é ́e İI", "IT's, it.'s"])
def test_odd_texts(text):
    assert tokens.encode(text.encode(), tokens.word_ids(PATH), 2) == expected(text)


def test_words_of_real_documents(sf_small):
    texts = pq.read_table(f"{sf_small}/documents.parquet", columns=["text"])["text"].to_pylist()
    memory = tokens.word_ids(PATH)
    assert all(tokens.encode((t or "").encode(), memory, 2) == expected(t or "") for t in texts)


@settings(max_examples=600, deadline=None)
@given(st.text(st.characters(max_codepoint=0x250), max_size=12))
def test_latin_words(text):
    assert tokens.encode(text.encode(), tokens.word_ids(PATH), 2) == expected(text)


def test_a_full_memory_forgets_but_stays_right(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 3)
    memory = tokens.WordMemory(lambda word: word * 2)
    found = [memory[w] for w in b"a b c a d e a f g h a b".split()]
    assert found == [w * 2 for w in b"a b c a d e a f g h a b".split()]
    assert len(memory) <= 4
