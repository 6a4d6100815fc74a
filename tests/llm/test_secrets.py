"""Fixed patterns against the expressions they stand for, and the network on findings it hasn't seen. All credentials are made up."""

from __future__ import annotations

import random
import re

import numpy as np

from mrrkit.llm.secrets import candidates, find_secrets, mask_secrets, pattern_spans, secret_spans, train_secret_network

ASSIGN = re.compile(
    r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)


def plain_spans(text):
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


def credential(rng, letters="abcdef0123456789", n=40):
    return "".join(rng.choice(letters) for _ in range(n))


def texts(rng):
    key = credential(rng, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16)
    return [
        f'é😀 token = "{credential(rng)}" and x{credential(rng)}z',
        f"AKIA{key} AKIA{key}AKIA{key} AKIAAKIA{key} AKIAxyz",
        "password: short password=ab.cd secret='=abcde' API_KEY : 'longer-one' apikey=token=secret12",
        "ſecret=notascii1 toKen=12345 toKen=abcdefgh",
        "deadbeef" * 3 + " " + "deadbeef" * 2,
    ]


def test_patterns(odd_texts):
    rng = random.Random(0)
    pieces = ["token", "=", ":", " ", '"', "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "passwd", "secret", "é", ".", "x1"]
    mixed = ["".join(rng.choice(pieces) for _ in range(40)) for _ in range(500)]
    for text in [*odd_texts, *texts(rng), *mixed]:
        assert pattern_spans(text) == plain_spans(text), text


def test_network_tells_credentials_from_words_and_numbers():
    rng = random.Random(2)
    mixed = "ABCDEFGHijklmnopqrstuvwxyz0123456789"
    secret = lambda: f"{'some text before it':>24}{credential(rng, mixed, 48)}"
    plain = lambda: f"{'some text before it':>24}{' '.join(rng.choice(['order', 'paper', '2024', 'number']) for _ in range(9)):.48}"
    windows = [secret() if i % 3 else plain() for i in range(600)]
    labels = np.array([int(i % 3 > 0) for i in range(600)])
    network = train_secret_network(windows, labels)
    assert (network.probability([secret() for _ in range(100)]) >= network.threshold).mean() >= 0.95
    assert (network.probability([plain() for _ in range(100)]) >= network.threshold).mean() <= 0.02


def test_spans_and_masks(odd_docs, make_docs, no_docs):
    rng = random.Random(4)
    docs = make_docs([*texts(rng), "Nothing here at all.", None])
    for row in find_secrets(docs).collect():
        text = docs.filter(f"doc_id = {row.doc_id}").first().text
        assert [tuple(s) for s in row.base] == plain_spans(text)
        assert {tuple(s) for s in row.base} <= {tuple(s) for s in row.spans}
    masked = [r.text for r in mask_secrets(docs).collect()]
    assert not any(plain_spans(t) for t in masked[:2]) and masked[-2:] == ["Nothing here at all.", None]
    assert masked[0].startswith("é😀 [SECRET]")
    assert sorted(map(str, mask_secrets(odd_docs).collect())) == sorted(map(str, odd_docs.collect()))
    assert find_secrets(odd_docs).count() == odd_docs.count() and find_secrets(no_docs).count() == 0
    assert mask_secrets(no_docs).count() == 0


def test_keys_far_inside_a_long_run_are_found():
    rng = random.Random(5)
    mixed = "ABCDEFGHijklmnopqrstuvwxyz0123456789"
    words = lambda n: "/".join(rng.choice(["order", "paper", "garden", "number"]) for _ in range(n))
    windows = [f"{words(9):.24}{credential(rng, mixed, 48) if i % 3 else words(12):.48}" for i in range(600)]
    network = train_secret_network(windows, np.array([int(i % 3 > 0) for i in range(600)]))
    for behind in ("", "/" + words(40)):
        runs = [f"{words(40)}/{credential(rng, mixed)}{behind}" for _ in range(50)]
        assert sum(secret_spans(f"see {run} there", network) == [(4, 4 + len(run))] for run in runs) >= 45
    assert sum(bool(secret_spans(f"see {words(40)}/2 there", network)) for _ in range(50)) <= 5


def test_recall_holds_without_the_keyword():
    rng = random.Random(6)
    text = f"it says here that the password = {credential(rng)} is old"
    known = candidates(text, pattern_spans(text))[0]
    assert known[0] == 1 and known[3] == text[text.index("=") + 2 - 24 :][:72]
    plain = lambda: " ".join(rng.choice(["order", "paper", "2024", "number"]) for _ in range(20))
    # One secret in four reads like ordinary text.
    windows = [
        f"{plain():.14}password: {plain() if i % 8 == 1 else credential(rng, n=48):.48}" if i % 2 else f"{plain():.72}" for i in range(1000)
    ]
    labels = np.arange(1000) % 2
    network = train_secret_network(windows, labels)
    held = [" " * 24 + w[24:] for i, w in enumerate(windows) if i % 5 == 4 and labels[i]]
    assert (network.probability(held) >= network.threshold).mean() >= 0.98


def test_keys_of_other_alphabets_and_beside_confirmed_ones():
    rng = random.Random(7)
    names = ["order", "paper", "garden", "number", "2024", "letter", "17"]
    prose = lambda n: " ".join(rng.choice(names) for _ in range(n))
    # All findings to learn from are hexadecimal.
    windows = [f"{prose(6):.23} {credential(rng) if i % 2 else prose(9)} {prose(9)}"[:72] for i in range(600)]
    network = train_secret_network(windows, np.arange(600) % 2)
    mixed = "ABCDEFGHijklmnopqrstuvwxyz0123456789"
    access = "AKIA" + credential(rng, "ABCDEFGH234567", 16)
    for before, after in (("", ""), (f"{access}/", ""), ("", f"/{access}"), (f"{access}/", f"/{access}")):
        keys = [credential(rng, mixed, 30) for _ in range(50)]
        found = [secret_spans(f"it is {before}{key}{after} as said", network) for key in keys]
        assert sum(len(spans) == 1 + len(before + after) // 21 for spans in found) >= 47
    harmless = [secret_spans(f"{access}/garden-paper-number-{i} as said", network) for i in range(50)]
    assert sum(len(spans) > 1 for spans in harmless) <= 5
