"""Repairs against a search through all edits. All chat turns here are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import pairwise

from mrrkit.llm import dialogues
from mrrkit.llm.dialogues import _ways, cheapest_edits, join_ways, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_repair(turns):
    """(cost, letters, repaired turns) by trying every edit of every turn, with what is best kept by roles so far.

    ``turns`` has (role, text, fault) in order.
    """
    partial = [(0, "", ())]
    for role, text, fault in [*turns, (None, None, None)]:
        grown = list(partial)
        for _ in range(3):
            partial = [(c + 3, e + "I", r + ((put, ""),)) for c, e, r in partial for put in ("user", "assistant")]
            grown += partial
        if role is not None:
            more = 3 * (fault == "t")
            grown = [
                way
                for c, e, r in grown
                for way in (
                    (c + 4, e + "D", r),
                    *(() if fault in "bd" else ((c + more, e + "K", r + ((role, text),)), *((c + 3 + more, e + "R", r + ((new, text),)) for new in ("user", "assistant")))),
                )
            ]
        best = {}
        for way in grown:
            said = "".join(r[:1] or " " for r, _ in way[2])
            if re.fullmatch("(s?(ua)*u?)?", said):
                key = (said[-1:], said[:1] if len(said) < 2 else "")
                if key not in best or way[:2] < best[key][:2]:
                    best[key] = way
        partial = list(best.values())
    return min(way for way in partial if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in way[2])))


def plain_report(rows):
    """The report's columns for the turns (turn, role, text) of one conversation."""
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    seen, turns = set(), []
    for _, _, role, text in rows:
        speech = text.strip(" \t\n\x0b\x0c\r")
        fault = "b" if not speech else "d" if (role, text) in seen else "-" if speech[-1] in ".!?" else "t"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for known, t, _, _ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns))
    cost, audit, repaired = plain_repair(turns)
    digest = sha256("\n".join(f"{r}:{x}" for r, x in repaired).encode()).hexdigest()
    return (gaps, *(sum(f == kind for *_, f in turns) for kind in "bdt"), illegal, cost, audit, digest)


def made_up_turns(rng, n):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Hello.", "Why?", "It is so", "Yes! \n", " \t", "", None, "Été.", "no end", *(f"Line {i}." for i in range(30))]
    return [(rng.choice([None, *range(n + 2)]), rng.choice(roles), rng.choice(texts)) for _ in range(n)]


def test_report_equals_a_search_through_all_edits(spark, monkeypatch):
    rng = random.Random(5)
    talks = {i: made_up_turns(rng, rng.randrange(1, 12)) for i in range(150)} | {None: made_up_turns(rng, 6)}
    rows = [(i, *turn) for i, turns in talks.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'own' AS part", "1 AS place", "2 AS of")
    listed = spark.createDataFrame([(i,) for i in [*talks, 999, 999]], "conv_id long")
    want = {i: plain_report(turns) for i, turns in talks.items()} | {999: (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())}
    for part_turns in (256, 3):
        monkeypatch.setattr(dialogues, "PART_TURNS", part_turns)
        got = repair_report(turns, listed).collect()
        assert len(got) == len(want) and {r[0]: tuple(r[1:]) for r in got} == want


def test_parts_join_to_the_edits_of_the_whole():
    rng = random.Random(6)
    for _ in range(300):
        n = rng.randrange(1, 40)
        speakers, faults = ("".join(rng.choices(letters, weights, k=n)) for letters, weights in (("suax", (1, 5, 5, 1)), ("bdt-", (1, 1, 2, 6))))
        size = rng.randrange(1, 9)
        starts = range(0, n, size)
        chosen = join_ways([_ways(speakers[i : i + size], faults[i : i + size], i == 0, i + size >= n) for i in starts])
        assert (sum(way["cost"] for way in chosen), "".join(way["edits"] for way in chosen)) == cheapest_edits(speakers, faults)


def test_one_long_conversation_and_none(spark):
    turns = spark.range(20_000).selectExpr(
        "7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "if(id = 11, '', concat('Text ', id, '.')) AS text"
    )
    parts = repair_conversations(turns).orderBy("part").collect()
    edits = "".join(p.edits for p in parts)
    assert len(parts) == 79 and edits == "K" * 11 + "DI" + "K" * (20_000 - 12)
    assert sum(len(p.repaired) for p in parts) == 20_000 and parts[0].repaired[11].asDict() == {"role": "assistant", "text": ""}
    assert repair_conversations(turns.limit(0)).count() == 0 and repair_report(turns.limit(0), turns.limit(0)).count() == 0
