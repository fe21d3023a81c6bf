"""Tokens per document under a unigram vocabulary, counted through a trie of words.

A word's best segmentation has the highest sum of piece scores.  The forward recursion needs only
the scores of the word's prefixes, and words in a trie share their prefixes, so each prefix is scored
once.  The count at a word's last node is kept for its next occurrence.

Every task grows a trie of its own over the words it reads.  Texts aren't shuffled, and a trie that
reaches ``MOST_NODES`` starts anew, which costs time and changes no count.
"""

from __future__ import annotations

import gc
from collections.abc import Iterator
from functools import cache
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.llm.tokens import WordMemory
from vidlake.llm.words import map_rows, utf8

MOST_NODES = 500_000
LONGEST_STORED = 1000
WORD_START = "▁"


@cache
def load_scores(path: str) -> dict[str, float]:
    """Unigram log scores of a sentencepiece model's pieces.

    The public BPE file ranks its pieces by frequency and has no probabilities, so they follow Zipf's law:
    a piece's probability falls with its rank.  Pieces for single bytes are left out, see ``WordTrie``.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    pieces.sort(key=model.get_score, reverse=True)
    return {model.id_to_piece(i): -log(rank + 2) for rank, i in enumerate(pieces)}


_NONE, _SHORT = (float("-inf"), 0), (2, 1)


class WordTrie:
    """Word -> number of tokens.  Characters outside the vocabulary take one token for each UTF-8 byte."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self.byte = min(scores.values(), default=0.0) - 1
        found: dict[str, set[int]] = {}
        for piece in scores:
            if len(piece) > 2:
                found.setdefault(piece[-3:], {1, 2}).add(len(piece))
        self.sizes = {end: sorted(sizes, reverse=True) for end, sizes in found.items()}  # last three letters -> lengths of pieces
        self.longest = max(map(len, scores), default=1)
        self.root: dict = {}
        self.nodes = 0
        self.counts = WordMemory(lambda word: self._insert(WORD_START + word.decode()))

    def _best(self, word: str, end: int, path: list[tuple[float, int]]) -> tuple[float, int]:
        """(score, -tokens) of the first ``end`` letters; ``path`` ends with those of all shorter prefixes that matter."""
        best, piece, find = _NONE, None, self.scores.get
        for size in self.sizes.get(word[end - 3 : end] if end > 2 else "", _SHORT):
            if size > end:
                continue
            piece = find(word[end - size : end])
            if piece is not None:
                score, tokens = path[-size]
                found = (score + piece, tokens - 1)
                if found > best:
                    best = found
        if piece is None:  # the letter itself is no piece; if it is one, that beats its bytes
            score, tokens = path[-1]
            size = len(word[end - 1].encode())
            best = max(best, (score + size * self.byte, tokens - size))
        return best

    def _insert(self, word: str) -> int:
        """Walk down the trie, scoring the prefixes that no earlier word had.  Very long words leave no nodes."""
        path = [(0.0, 0)]
        if len(word) > LONGEST_STORED:
            for end in range(1, len(word) + 1):
                path = [*path[-self.longest :], self._best(word, end, path)]
            return -path[-1][1]
        if self.nodes >= MOST_NODES:
            self.root, self.nodes = {}, 0
        children = self.root
        for end, letter in enumerate(word, start=1):
            node = children.get(letter)
            if node is None:
                node = children[letter] = (self._best(word, end, path), {})
                self.nodes += 1
            path.append(node[0])
            children = node[1]
        return -path[-1][1]


def count_tokens(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_tokens) of every whole text.

    Null and empty texts have none; repeated rows are counted each; a null key stays null; an empty table gives an empty result.
    """

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        trie = WordTrie(load_scores(model))
        gc.disable()  # nodes hold no cycles, and going through all of them again and again takes a quarter of the time
        try:
            for doc, content in rows:
                found = content.split()
                yield doc, len(found), sum(map(trie.counts.__getitem__, found))
        finally:
            gc.enable()

    return map_rows(docs.select(F.col(key), utf8(text)), count, f"{key} long, n_words long, n_tokens long")
