"""The audit of filter orders against a run of every order over the documents one by one."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from mrrkit.llm.filteraudit import audit_orders, audit_text_filters, text_failures

LONG = " ".join(f"word{i}" for i in range(120))
#: Made-up texts that fail different filters, several of them alike.
TEXTS = [
    None, "", " \t\n", "a b a b", LONG, LONG, LONG.upper(), LONG + " #", "same " * 150, "same " * 150, LONG + " tail", "É" * 9 + "A",
    "É" * 8 + "A", "x\x1fy \x0b z", " ".join(f"w{i % 96}" for i in range(120)), " ".join(f"w{i % 95}" for i in range(120)), LONG,
]
LANGS = ["en", None, "", "de", "en", "de", "en", "en", "de", "en", "en", "de", "de", None, "en", "en", "en"]


def plain_failures(rows):
    """By the same rules, from the texts alone."""
    out = []
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        earlier = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": earlier,
        }
        out.append((doc_id, lang or "", {letter for letter, fail in fails.items() if fail}))
    return out


def plain_audit(failures, labels):
    removed_by = Counter()
    steps = {}
    for part in {lang for _, lang, _ in failures}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, fails) for i, lang, fails in failures if lang == part]
            everyone = list(left)
            for step, letter in enumerate(order, 1):
                gone = [row for row in left if letter in row[1]]
                left = [row for row in left if letter not in row[1]]
                failing = [row for row in everyone if letter in row[1]]
                removed_by[part, letter] += len(gone)
                steps[part, order, step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(fails == {letter} for _, fails in everyone),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone),
                ]
    return {key: [*values, removed_by[key[0], key[1][key[2] - 1]]] for key, values in steps.items()}


def test_every_order_and_step(spark, make_docs, no_docs):
    docs = make_docs(TEXTS, LANGS)
    docs = docs.unionByName(docs.filter("doc_id = 5")).selectExpr("*", "'own' AS part", "'own' AS digest", "1 AS mask")
    docs = docs.unionByName(docs.filter("doc_id IN (4, 5)").selectExpr("NULL AS doc_id", *docs.columns[1:]))
    labels = {4: (1, 0), 5: (1, 1), 6: (0, 1), 9: (1, None), 10: (None, 1), 17: (1, 0), 99: (1, 1)}
    marks = spark.createDataFrame([(i, *mark) for i, mark in labels.items()], "doc_id long, quality int, toxic int")
    plain = plain_failures([(r.doc_id, r.text, r.lang) for r in docs.collect()])
    got = {(r.doc_id, r.lang or ""): {c for c in "ABCDE" if r[c]} for r in text_failures(docs).collect()}
    assert got == {(i, lang): fails for i, lang, fails in plain}
    rows = audit_text_filters(docs, marks).collect()
    columns = ("kept", "removed", "redundant", "unique_fails", "good_removed", "toxic_removed", "shapley")
    assert len(rows) == 3 * 120 * 5
    assert {(r.part, r.filter_order, r.step): [r[c] for c in columns] for r in rows} == plain_audit(plain, labels)
    assert audit_text_filters(no_docs, marks).count() == 0


def test_any_filters(spark):
    failures = spark.createDataFrame([("p", True, None), ("p", True, True), (None, False, False)], "part string, x boolean, y boolean")
    rows = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.shapley) for r in audit_orders(failures, "xy", "part").collect()}
    assert len(rows) == 8 and rows[None, "yx", 2] == (1, 0, 0, 0)
    assert rows["p", "yx", 1] == (1, 1, 0, 1) and rows["p", "yx", 2] == (0, 1, 1, 3) and rows["p", "xy", 2] == (0, 0, 1, 1)
    with pytest.raises(ValueError, match="filters"):
        audit_orders(failures, "xx", "part")
