"""Tokens against the tokenizer's own, and sequences checked for gaps and count."""

from __future__ import annotations

import zlib

import numpy as np
from tokenizers import Tokenizer

from mrrkit.llm.packing import WordIds, pack_documents, plan_sequences


def test_word_ids_equal_those_of_whole_texts(tokenizer_path, odd_texts):
    tokenizer, words = Tokenizer.from_file(tokenizer_path), WordIds(tokenizer_path)
    odd = ["It's DON'T we'll, ok!!!.", "á e ́x", "ΣΑΣ ΌΣΟΣ. İstanbul", "<|endoftext|> x<|ENDOFTEXT|>", "a b c\x1fd\r\ne", "x" * 90 + ".", "(word), 12%%% ½²", "ªº ŉ ß ſ ǆ ǅ ÿ ñandú dž", "aɐ ĳ ƻ ǀ ʰ"]
    for text in [*odd_texts, *odd]:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(words.of(text), "<u4").tolist() == want, text


def test_documents_fill_sequences_without_gaps(tokenizer_path, odd_docs, no_docs):
    rows = pack_documents(odd_docs, tokenizer_path, length=64).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokens, seen = {}, {}
    for r in odd_docs.collect():
        tokens[r.doc_id] = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
    for r in rows:
        ids = tokens[r.doc_id]
        assert r.start == 64 * r.piece and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        assert r.length == min(64, len(ids) - r.start)
        seen.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in seen.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert pack_documents(no_docs, tokenizer_path).count() == 0


def test_few_sequences():
    rng = np.random.default_rng(0)
    for sizes in (np.full(900, 34), rng.integers(1, 100, 5000), np.repeat([51, 26, 23], 300)):
        counts = np.bincount(sizes, minlength=101)
        plan = plan_sequences(counts, 100)
        bound = max(-(-sizes.sum() // 100), (sizes > 50).sum(), -(-(sizes > 33).sum() // 2))
        assert plan.sequences <= bound * 1.01 + 1
