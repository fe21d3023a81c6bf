"""Hierarchical packing of documents into training windows of several lengths.

Windows have power-of-two lengths up to ``longest``.  A document is routed to the tier of the
shortest window that holds it; what exceeds the longest one fills whole windows first.  Tiers are
packed from long to short.  A window's gap takes the longest waiting documents of shorter tiers that fit,
and at last the head of one that doesn't, whose rest waits in its own tier.  So windows are full.

Every partition packs its own rows in bounded lots and carries what is left into the next lot.
Only its very last window can stay short; that one is cut into full windows of shorter lengths.
Nothing is shuffled, and a lost task is simply packed again.

Windows of one length and like attention cost (the sum of squared piece lengths) form a step group, so
workers that train on one step finish together.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.llm.tokens import encode, word_ids
from vidlake.llm.words import map_rows, utf8

#: Tokens that wait in a task before windows are formed.
LOT_TOKENS = 2_000_000

# A piece of a document: (key, start, ids, tokens of the whole document).
Piece = tuple[int, int, bytes, int]


class Waiting:
    """Pieces by length in tokens."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[Piece]] = defaultdict(list)
        self.lengths: list[int] = []
        self.tokens = 0

    def add(self, piece: Piece) -> None:
        n = len(piece[2]) // 4
        if not self.by_length[n]:
            insort(self.lengths, n)
        self.by_length[n].append(piece)
        self.tokens += n

    def take(self, most: int) -> Piece | None:
        """A longest piece of at most ``most`` tokens."""
        at = bisect_right(self.lengths, most) - 1
        if at < 0:
            return None
        n = self.lengths[at]
        piece = self.by_length[n].pop()
        if not self.by_length[n]:
            del self.lengths[at]
        self.tokens -= n
        return piece


def split(piece: Piece, tokens: int) -> tuple[Piece, Piece]:
    key, start, ids, whole = piece
    return (key, start, ids[: 4 * tokens], whole), (key, start + tokens, ids[4 * tokens :], whole)


def fill_windows(waiting: Waiting, contexts: list[int], keep: int) -> Iterator[tuple[int, list[Piece]]]:
    """(length, pieces) of full windows, until at most ``keep`` tokens wait; with 0 all are packed."""
    while waiting.tokens > keep:
        head = waiting.take(contexts[-1])
        length = next(c for c in contexts if c >= len(head[2]) // 4)
        pieces, gap = [head], length - len(head[2]) // 4
        while gap and waiting.tokens:
            piece = waiting.take(gap)
            if piece is None:
                piece, rest = split(waiting.take(waiting.lengths[0]), gap)
                waiting.add(rest)
            pieces.append(piece)
            gap -= len(piece[2]) // 4
        if not gap:
            yield length, pieces
            continue
        left = length - gap  # the last window of all
        while left:
            length = 1 << (left.bit_length() - 1)
            window, room = [], length
            while room:
                piece, pieces = pieces[0], pieces[1:]
                if len(piece[2]) // 4 > room:
                    piece, rest = split(piece, room)
                    pieces.insert(0, rest)
                window.append(piece)
                room -= len(piece[2]) // 4
            yield length, window
            left -= length


def step_groups(windows: list[tuple[int, list[Piece]]], step_tokens: int) -> Iterator[tuple[int, int, list[Piece]]]:
    """(step, length, pieces): windows of one length in order of attention cost, ``step_tokens`` to a step."""
    cost = lambda window: sum((len(p[2]) // 4) ** 2 for p in window[1])
    windows = sorted(windows, key=lambda w: (w[0], cost(w)))
    step, length_now, room = -1, 0, 0
    for length, pieces in windows:
        if length != length_now or room < length:
            step, length_now, room = step + 1, length, max(step_tokens, length)
        room -= length
        yield step, length, pieces


def pack_documents(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 1, longest: int = 2048, shortest: int = 128, step_tokens: int = 65_536
) -> DataFrame:
    """One row per piece of a document, with its ids and its place.

    Columns: ``key``, ``start`` and ``length`` in the document's ids, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``
    (with the end id), ``sequence_id``, ``offset`` there, ``context`` (the window's length) and ``step``.
    ``longest`` and ``shortest`` are powers of two.  A null or empty text is its end id alone; repeated
    rows are packed as often as they occur, and a null key stays null.  An empty table gives an empty result.
    """
    contexts = [1 << i for i in range(shortest.bit_length() - 1, longest.bit_length())]

    def pack(rows: Iterator[tuple]) -> Iterator[tuple]:
        ids, waiting = word_ids(tokenizer), Waiting()
        base, steps, sequences = TaskContext.get().partitionId() << 40, 0, 0

        def form(keep: int) -> Iterator[tuple]:
            nonlocal steps, sequences
            step = -1
            for step, length, pieces in step_groups(list(fill_windows(waiting, contexts, keep)), step_tokens):
                offset = 0
                for doc, start, own, whole in pieces:
                    yield doc, start, len(own) // 4, own, whole, base + sequences, offset, length, base + steps + step
                    offset += len(own) // 4
                sequences += 1
            steps += step + 1

        for doc, content in rows:
            own = encode(content, ids, end_id)
            whole = len(own) // 4
            for start in range(0, whole, longest):
                waiting.add((doc, start, own[4 * start : 4 * (start + longest)], whole))
            if waiting.tokens >= LOT_TOKENS:
                yield from form(LOT_TOKENS // 4)
        yield from form(0)

    schema = f"{key} long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, context int, step long"
    return map_rows(docs.select(F.col(key), utf8(text)), pack, schema, rows=2000)
