"""Finding and removing benchmark passages in training documents."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.workers import arrow_udf
from mrrkit.plans.lineage import materialize

#: A word is a run of ASCII letters and digits and of characters beyond ASCII.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


class ItemAutomaton:
    """A generalised suffix automaton over the words of benchmark items.

    Reading a text word by word, it tracks the longest run ending there that
    occurs in some item. A window is ``window`` consecutive words of an item,
    or a whole item with fewer words.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = 10):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        #: Items by the state and length of their windows.
        self._items: dict[tuple[int, int], set[str]] = {}
        self._sizes: set[int] = set()
        read = [
            (item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for item, words in items if words
        ]
        for _, ids in read:
            last = 0
            for word in ids:
                last = self._extend(last, word)
        for item, ids in read:
            size = min(window, len(ids))
            self._sizes.add(size)
            for at, (state, length) in enumerate(self._walk(ids)):
                if at + 1 >= size and length >= size:
                    self._items.setdefault((self._suffix(state, size), size), set()).add(item)
        self.shortest = min(self._sizes, default=0)

    def _extend(self, last: int, word: int) -> int:
        """Append a word to the run that ends in state ``last``; returns the state of the longer run."""
        known = self._next[last].get(word)
        if known is not None:
            return known if self._length[known] == self._length[last] + 1 else self._split(last, word, known)
        new = self._add(self._length[last] + 1, {})
        state = last
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new
            state = self._link[state]
        if state >= 0:
            target = self._next[state][word]
            exact = self._length[target] == self._length[state] + 1
            self._link[new] = target if exact else self._split(state, word, target)
        else:
            self._link[new] = 0
        return new

    def _add(self, length: int, following: dict[int, int]) -> int:
        self._next.append(following)
        self._link.append(0)
        self._length.append(length)
        return len(self._length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the shorter runs of ``target``, those reached from ``state``, a state of their own."""
        part = self._add(self._length[state] + 1, dict(self._next[target]))
        self._link[part], self._link[target] = self._link[target], part
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = part
            state = self._link[state]
        return part

    def _walk(self, ids: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state and length of the longest run of items that ends there."""
        following, link, lengths = self._next, self._link, self._length
        state = length = 0
        for word in ids:
            while state and word not in following[state]:
                state = link[state]
                length = lengths[state]
            if word in following[state]:
                state, length = following[state][word], length + 1
            yield state, length

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a run that ends in ``state``."""
        while self._length[self._link[state]] >= size:
            state = self._link[state]
        return state

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words inside any occurrence of a window, disjoint and in order, and the items with windows there."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if not self.shortest or len(words) < self.shortest:
            return spans, items
        get = self.vocabulary.get
        ids = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        # Only runs of words that items use can hold a window.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids >= 0, [0]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        long_enough = ends - starts >= self.shortest
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist(), strict=True):
            for at, (state, length) in enumerate(self._walk(ids[start:end].tolist()), start + 1):
                if length < self.shortest:
                    continue
                for size in self._sizes:
                    if length >= size and (found := self._items.get((self._suffix(state, size), size))):
                        items |= found
                        first = at - size
                        while spans and spans[-1][1] >= first:
                            first = min(first, spans.pop()[0])
                        spans.append((first, at))
        return spans, items


_FOUND = "struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>,rest:string>"


def _find(text: Column, before: Column, automaton: ItemAutomaton, cut: bool) -> Column:
    """What a text shares with an automaton's items, added to what earlier automata found in it.

    With ``cut``, ``rest`` is the text without these spans, or null if it has none.
    """

    @arrow_udf(_FOUND)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, befores in batches:
            counts, spans, items, rest = [], [], [], []
            for text, earlier in zip(texts, befores.to_pylist(), strict=True):
                words = words_of(text.as_py())
                own, named = automaton.matches(words)
                if earlier:
                    own = _merge([*own, *((s["start"], s["end"]) for s in earlier["spans"])])
                    named |= set(earlier["items"])
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in own])
                items.append(list(named))
                rest.append(_cut(text.as_py(), own) if cut and own else None)
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            columns = [pa.array(counts, pa.int64()), pa.array(spans, pa.list_(span)), pa.array(items, pa.list_(pa.string()))]
            columns.append(pa.array(rest, pa.string()))
            yield pa.StructArray.from_arrays(columns, names=["n_words", "spans", "items", "rest"])

    # Otherwise Spark would search the texts twice when a filter reads the result.
    return find.asNondeterministic()(text, before)


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _blocks(benchmark: DataFrame, max_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in blocks of at most about ``max_words`` words, one block at a time on the driver."""
    block, size = [], 0
    for item, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        words = words_of(text)
        if block and size + len(words) > max_words:
            yield block
            block, size = [], 0
        block.append((item, words))
        size += len(words)
    yield block


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    column: str = "found",
    cut: bool = False,
    max_block_words: int = 200_000,
) -> DataFrame:
    """``docs`` with ``column``: what each text shares with benchmark items.

    The column holds ``n_words``, the ``spans`` of words (start, end) inside
    any occurrence of an item's window, disjoint and in order, the
    ``items`` (ids as text) with windows there and, with ``cut``, the ``rest``
    of a text that has such spans: all of it but these, each from the first
    letter of its first word to the last of its last. A window is ``window``
    consecutive words; an item with fewer words is one window. Null and
    empty texts have no words, null and empty items no windows; items that
    share an id count as one, and a null id is an empty text. An existing column of
    that name is replaced.

    The items go to the tasks as a suffix automaton, and the documents are
    read once. Items of more than ``max_block_words`` words in all are taken in
    blocks of that size, each block over all documents.
    """
    found = docs.withColumn(column, F.lit(None).cast(_FOUND))
    for n, block in enumerate(_blocks(benchmark, max_block_words)):
        if n:
            found = materialize(found, "passages")
        found = found.withColumn(column, _find(F.col("text"), F.col(column), ItemAutomaton(block, window), cut))
    return found


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages.

    Spans found by :func:`find_passages` are cut out of the text. A document
    with more than ``max_coverage`` of its words in such spans is removed
    whole. Other documents, null and empty texts included, stay as they are.
    """
    found = "__found"
    hit = F.expr(f"aggregate({found}.spans, 0L, (n, s) -> n + s.end - s.start)")
    marked = find_passages(docs, benchmark, window, found, cut=True)
    kept = marked.filter(hit <= max_coverage * F.col(f"{found}.n_words"))
    return kept.withColumn("text", F.coalesce(f"{found}.rest", "text")).select(*docs.columns)


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])
