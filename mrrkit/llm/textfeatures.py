"""Hashed character n-grams of whole texts, counted with numpy."""

from __future__ import annotations

from functools import cache

import numpy as np

#: Characters counted at a time, so that a very long text needs little memory.
_CHUNK = 1 << 20
_MIX = np.array([2654435761, 2246822519, 3266489917, 668265263], np.uint32)


@cache
def _letters() -> np.ndarray:
    """By character code below 65536: the lower-case letter, or a space for anything else."""
    table = np.full(1 << 16, 32, np.uint32)
    for code in range(1 << 16):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


@cache
def _shapes() -> np.ndarray:
    """By character code below 65536: a, A, 0 or a space for its kind, and other characters as they are."""
    table = np.arange(1 << 16, dtype=np.uint32)
    for code in range(1 << 16):
        c = chr(code)
        kind = "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else " " if c.isspace() else c
        table[code] = ord(kind)
    return table


def ngram_counts(text: str | None, buckets: int, longest: int = 3, shapes: bool = False) -> np.ndarray:
    """How often each hashed n-gram of 1 to ``longest`` characters occurs, in ``buckets`` (a power of two) buckets.

    Counts letters in lower case with everything else as spaces, or with
    ``shapes`` the kinds of characters. Runs of spaces count as they are.
    Characters beyond the basic plane count as one letter.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    table = _shapes() if shapes else _letters()
    counts = np.zeros(buckets, np.int64)
    for start in range(0, len(codes), _CHUNK):
        part = codes[start : start + _CHUNK + longest - 1]
        folded = np.where(part < 1 << 16, table[part & 0xFFFF], np.uint32(0xFFFF))
        own = min(_CHUNK, len(codes) - start)
        mixed = np.zeros(len(folded), np.uint32)
        for n in range(longest):
            mixed = mixed[: len(folded) - n] * _MIX[n] + folded[n:] + np.uint32(n)
            spread = (mixed[:own] * _MIX[3]) >> np.uint32(32 - buckets.bit_length() + 1)
            counts += np.bincount(spread, minlength=buckets)
    return counts


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))
