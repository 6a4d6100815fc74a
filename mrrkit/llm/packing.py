"""Packing tokenised documents into as few fixed-length sequences as possible."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.numbering import number_rows
from mrrkit.llm.workers import arrow_udf

#: Words kept per Python worker with their ids; beyond it the store starts anew.
_MAX_CACHED_WORDS = 500_000
_PUNCTUATION = ".,;:!?#$%&*|()-\""
#: The first character behind the Latin letters, which are the same in every Unicode version and composed already.
_AFTER_LATIN = "\u0250"
#: Byte-level vocabularies write a byte that is no visible character as the next free one from U+0100 on.
_HIDDEN_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LETTERS = {byte: 0x100 + n for n, byte in enumerate(_HIDDEN_BYTES)}


class WordIds(dict):
    """The token ids of each word of a text, as little-endian unsigned 32-bit bytes.

    For tokenizers that lower-case text, drop white space and never merge
    across it: a text's ids are then those of its space-separated words,
    and most words of a text have been seen before. A word in capitals or with
    punctuation behind its last letter is put together from its plain parts.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self._encode, self._merge = tokenizer.encode, tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if len(word) > 40:
            return self._ids(word)
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        bare = word.rstrip(_PUNCTUATION)
        if bare != word and bare[-1:].isalpha():
            ids = self[bare] + self[word[len(bare) :]]
        elif word.isalpha() and (lower := word.lower()) != word and len(lower) == len(word) and "Σ" not in word:
            ids = self[lower]
        else:
            ids = self._ids(word)
        self[word] = ids
        return ids

    def _ids(self, word: str) -> bytes:
        if word.isalpha() and max(word) < _AFTER_LATIN and word.islower():
            # Nothing to normalise or split: only the merges are left to do.
            ids = [token.id for token in self._merge(word.encode().decode("latin-1").translate(_BYTE_LETTERS))]
        else:
            ids = self._encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def of(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, re.split("[ \n]", text or "")))


_word_ids: dict[str, WordIds] = {}


def pieces_column(text: str | Column, tokenizer_path: str, length: int, end_id: int = 0) -> Column:
    """Each text's tokens and ``end_id``, cut into pieces of ``length``: array of (piece, start, length, ids_crc32).

    A null text is empty. ``tokenizer_path`` must exist on every executor.
    """

    @arrow_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if tokenizer_path not in _word_ids:
            _word_ids[tokenizer_path] = WordIds(tokenizer_path)
        words = _word_ids[tokenizer_path]
        end = np.array([end_id], "<u4").tobytes()
        for texts in batches:
            ends, found = [0], []
            for text in texts:
                ids = memoryview(words.of(text.as_py()) + end)
                for n, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    found.append((n, at // 4, len(part) // 4, zlib.crc32(part)))
                ends.append(len(found))
            columns = np.array(found, np.int64).reshape(-1, 4).T
            fields = [pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])]
            rows = pa.StructArray.from_arrays(fields, names=["piece", "start", "length", "ids_crc32"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)

    return pieces(text)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, rounds: int = 200) -> DataFrame:
    """All documents as pieces of token sequences of at most ``length``, in as few sequences as it can.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's ids before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (the piece's place in its sequence; without gaps from 0). Only
    documents longer than a sequence are cut. A null or empty text is the end
    id alone. Repeated rows are packed once each; an empty table gives an
    empty result.

    What reaches the driver is the histogram of piece lengths, of at most
    ``length`` entries whatever the input. :func:`plan_sequences` packs it and its plan, of a
    size bounded by ``length`` and ``rounds``, goes back to the tasks, where
    the n-th piece of a length finds its place.
    """
    pieces = docs.select("doc_id", F.explode(pieces_column("text", tokenizer_path, length)).alias("p"))
    ranked = number_rows(pieces.select("doc_id", "p.*"), ["length"], "nth", "pieces")
    counts = np.zeros(length + 1, np.int64)
    for size, n in ranked.groupBy("length").count().collect():
        counts[size] = n
    plan = plan_sequences(counts, length, rounds)

    @arrow_udf("struct<sequence_id:long,offset:long>")
    def place(sizes: pa.Array, nths: pa.Array) -> pa.Array:
        at = plan.find(sizes.to_numpy(zero_copy_only=False), nths.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(x) for x in at], names=["sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*columns, place("length", "nth").alias("at")).select(*columns, "at.sequence_id", "at.offset")


class SequencePlan:
    """Where the n-th piece of each length goes: runs of pieces of one length over consecutive sequences."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.sequences = 0
        self._runs: list[tuple[int, int, int, int]] = []
        self._used = np.zeros(capacity + 1, np.int64)
        self._table: np.ndarray | None = None

    def put(self, size: int, first_sequence: int, offset: int, n: int) -> None:
        """The next ``n`` pieces of a size go to ``n`` consecutive sequences, at one offset."""
        self._runs.append((size, int(self._used[size]), first_sequence, offset))
        self._used[size] += n
        self._table = None

    def find(self, sizes: np.ndarray, nths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece, given its length and its number among those of that length."""
        if self._table is None:
            runs = np.array(self._runs, np.int64).reshape(-1, 4)
            self._table = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
        runs, out = self._table, np.zeros((2, len(sizes)), np.int64)
        for size in np.unique(sizes):
            own = runs[np.searchsorted(runs[:, 0], size) : np.searchsorted(runs[:, 0], size, "right")]
            these = sizes == size
            run = own[np.searchsorted(own[:, 1], nths[these], "right") - 1]
            out[0, these] = run[:, 2] + nths[these] - run[:, 1]
            out[1, these] = run[:, 3]
        return out[0], out[1]


def plan_sequences(counts: np.ndarray, capacity: int, rounds: int = 200) -> SequencePlan:
    """Pack ``counts[s]`` pieces of each size s into few sequences of ``capacity``.

    Solves the configuration linear program (how often to use each way of
    filling a sequence, so that all pieces are covered) by multiplicative
    weights. To round it, a share of the solution is used in whole sequences
    and the other pieces go by best fit, largest first, into what is left
    open; of a few shares, the one with the fewest sequences stands.
    """
    solution = _configurations(counts, capacity, rounds)
    plans = (_round(counts, capacity, solution, share) for share in (0.5, 0.75, 0.9, 1.0))
    return min(plans, key=lambda plan: plan.sequences)


def _round(
    counts: np.ndarray, capacity: int, solution: dict[tuple[tuple[int, int], ...], float], share: float
) -> SequencePlan:
    plan, left = SequencePlan(capacity), counts.copy()
    room: dict[int, list[tuple[int, int]]] = {}
    for config, uses in solution.items():
        times = min(int(uses * share), *(int(left[size]) // n for size, n in config))
        if times:
            offset = 0
            for size, n in config:
                for _ in range(n):
                    plan.put(size, plan.sequences, offset, times)
                    offset += size
                left[size] -= n * times
            room.setdefault(capacity - offset, []).append((plan.sequences, times))
            plan.sequences += times
    for size in np.flatnonzero(left)[::-1].tolist():
        _best_fit(plan, room, size, int(left[size]))
    return plan


def _best_fit(plan: SequencePlan, room: dict[int, list[tuple[int, int]]], size: int, n: int) -> None:
    """Put ``n`` pieces of a size where least room stays, opening new sequences when none has room."""
    while n:
        free = min((r for r in room if r >= size), default=None)
        if free is None:
            each = plan.capacity // size
            opened = -(-n // each)
            room.setdefault(plan.capacity, []).append((plan.sequences, opened))
            plan.sequences += opened
            free = plan.capacity
        first, many = room[free].pop()
        if not room[free]:
            del room[free]
        taken = min(n, many)
        plan.put(size, first, plan.capacity - free, taken)
        room.setdefault(free - size, []).append((first, taken))
        if many > taken:
            room.setdefault(free, []).append((first + taken, many - taken))
        n -= taken


def _configurations(counts: np.ndarray, capacity: int, rounds: int) -> dict[tuple[tuple[int, int], ...], float]:
    """Ways to fill a sequence, as (size, pieces) pairs, and how often the linear program uses each.

    Each round prices the sizes, lower the more of a size is covered already,
    and a knapsack finds the dearest filling, which is then used for a step. The steps
    are as long as ``rounds`` fillings need to cover everything.
    """
    sizes = np.flatnonzero(counts)
    demand = counts[sizes].astype(float)
    covered, uses = np.zeros(len(sizes)), {}
    step = max(1.0, float(sizes @ demand) / capacity / rounds)
    for _ in range(rounds):
        share = covered / demand
        if share.min(initial=1) >= 1:
            break
        chosen = _dearest_filling(sizes, sizes * np.exp(-_STEEPNESS * share), capacity)
        times = min(step, *(demand[i] / n for i, n in chosen.items()))
        for i, n in chosen.items():
            covered[i] += n * times
        filling = tuple(sorted(((int(sizes[i]), n) for i, n in chosen.items()), reverse=True))
        uses[filling] = uses.get(filling, 0.0) + times
    most = max(1.0, float((covered / demand).max(initial=0)))
    return {filling: n / most for filling, n in uses.items()}


#: How fast a size's price falls as more of its pieces are covered.
_STEEPNESS = 5.0


def _dearest_filling(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> dict[int, int]:
    """The knapsack's best filling of a sequence, {index of size: pieces}, by dynamic programming over its room."""
    worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        values = prices[:fits] + worth[room - sizes[:fits]]
        best = int(np.argmax(values))
        worth[room], last[room] = values[best], best
        if worth[room - 1] > worth[room]:
            worth[room], last[room] = worth[room - 1], -1
    chosen: dict[int, int] = {}
    room = capacity
    while room >= sizes[0]:
        if last[room] < 0:
            room -= 1
            continue
        chosen[int(last[room])] = chosen.get(int(last[room]), 0) + 1
        room -= int(sizes[last[room]])
    return chosen
