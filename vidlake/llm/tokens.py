"""Token ids of whole texts from a public tokenizer file, as little-endian unsigned 32-bit numbers.

The word-level tokenizers used here never join what white space parts, so a text's ids are its
words' ids in order.  Each task remembers what it found for the words it met, which makes frequent words one
dictionary look-up.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import cache
from typing import Any

REMEMBERED_WORDS = 250_000
LONGEST_REMEMBERED = 100
# Characters that are lower-cased one by one, and the parts of their words in lower case.
_PLAIN = [chr(c) for r in ((0x21, 0x7F), (0xC0, 0xD7), (0xD8, 0xF7), (0xF8, 0x130), (0x131, 0x180)) for c in range(*r)]
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\xdf-\xf6\xf8-\u017f]+|[0-9]|[^a-z0-9\xdf-\xf6\xf8-\u017f]+")


class WordMemory(dict):
    """Word -> ``find(word)``, for at least the latest ``REMEMBERED_WORDS`` different words.

    A full memory becomes the old one, from which words come back as they are met again.  Words of over
    ``LONGEST_REMEMBERED`` bytes are found anew each time, so the memory's size is bounded in bytes too.
    """

    def __init__(self, find: Callable[[bytes], Any]) -> None:
        self.find, self.old = find, {}

    def __missing__(self, word: bytes) -> Any:
        if len(word) > LONGEST_REMEMBERED:
            return self.find(word)
        if len(self) >= REMEMBERED_WORDS:
            self.old = dict(self)
            self.clear()
        found = self.old.get(word)
        if found is None:
            found = self.find(word)
        self[word] = found
        return found


def byte_values() -> dict[str, int]:
    """The character that byte-level vocabularies print for each byte: itself if visible, else one from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {chr(b if b in visible else next(hidden)): b for b in range(256)}


class WordEncoder:
    """Ids of one word.

    Most words are Latin letters, maybe with punctuation.  Where the file lower-cases letters, parts them from punctuation and
    digits, and merges pieces in the order of their ids, such words are merged directly, several times faster than by
    the tokenizer.  A few words tried at the start tell whether both agree.  Words that may hold an added token take the tokenizer.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.largest_id = max(self.tokenizer.get_vocab().values(), default=0)
        added = {token.content[0] for token in self.tokenizer.get_added_tokens_decoder().values()}
        self.plain = re.compile(f"[{re.escape(''.join(c for c in _PLAIN if c not in added))}]+").fullmatch
        self.letters = not any(map(str.isalpha, added))
        self.merge = self._merger()
        tried = ["a", "The", "ISN", "re", "Internationalization", "zqxj", "s,", "end.!!", "x1984-b", "(Ça", "Straße;", "€5", "it's", "We'Ll", "a_b"]
        if self.merge and any(self.direct(word) != self.whole(word) for word in tried):
            self.merge = None

    def _merger(self):
        """Merges pieces of a text that each end in a zero byte, which stands for the end of a word."""
        from tiktoken import Encoding

        model = json.loads(self.tokenizer.to_str())["model"]
        vocabulary, end, byte_of = model.get("vocab"), model.get("end_of_word_suffix"), byte_values()
        if model.get("type") != "BPE" or not end:
            return None
        made = [vocabulary["".join(m.split() if isinstance(m, str) else m)] for m in model["merges"]]
        if made != sorted(made):
            return None
        ranks = {}
        for name, i in vocabulary.items():
            piece = bytes(byte_of.get(c, 0) for c in name.removesuffix(end))
            if 0 not in piece:
                ranks[piece + b"\0" * name.endswith(end)] = i
        ranks[b"\0"] = self.largest_id + 1  # always merged with the byte before it
        return Encoding("words", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def whole(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def direct(self, word: str) -> bytes:
        return array("I", self.merge("\0".join(_PARTS.findall(word.lower())) + "\0")).tobytes()

    def __call__(self, word: bytes) -> bytes:
        if word.isalpha() and self.merge and self.letters:  # ASCII letters are one part
            return array("I", self.merge(word.lower().decode() + "\0")).tobytes()
        text = word.decode()
        return self.direct(text) if self.merge and self.plain(text) else self.whole(text)


_encoder = cache(WordEncoder)


def word_ids(path: str) -> WordMemory:
    """A new memory of words' ids under the tokenizer file, which this process reads once."""
    return WordMemory(_encoder(path))


def encode(text: bytes, ids: WordMemory, end_id: int) -> bytes:
    """Ids of the whole text and ``end_id``."""
    return b"".join(map(ids.__getitem__, text.split())) + end_id.to_bytes(4, "little")
