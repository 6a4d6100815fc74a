"""Repairing conversations whose speakers don't alternate, by the cheapest edits."""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice, pairwise
from math import inf
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.numbering import number_rows
from mrrkit.llm.workers import arrow_udf, ship_package
from mrrkit.plans.lineage import materialize

#: What an edit costs. Keeping a turn costs nothing; a cut-off turn that isn't deleted adds its own cost.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Turns whose edits are searched for at a time.
PART_TURNS = 256

#: By what was said last (nothing, a system message, user, assistant): where each speaker's turn leads.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The speaker who may be put in there.
_DUE = "uuau"
_ROLES = {"u": "user", "a": "assistant"}
_START, _ENDS = 0, (0, 3)
_LAWFUL = {"su", "ua", "au"}


def _edits(speakers: str, faults: str, place: int, state: int, closing: bool) -> Iterator[tuple[str, int, int, int]]:
    """(letter, cost, place, state) of every edit that can come next."""
    due = _DUE[state]
    if place < len(speakers):
        fault = faults[place]
        if fault not in "bd":
            more = CUT_OFF if fault == "t" else 0
            if speakers[place] in _NEXT[state]:
                yield "K", more, place + 1, _NEXT[state][speakers[place]]
            yield "R", REROLE + more, place + 1, _NEXT[state][due]
        yield "D", DELETE, place + 1, state
    if place < len(speakers) or closing:
        yield "I", INSERT, place, _NEXT[state][due]


@lru_cache(1 << 14)
def cheapest_edits(speakers: str, faults: str, start: int = _START, ends: tuple[int, ...] = _ENDS, closing: bool = True) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from one state to another, or None if none do.

    ``speakers`` has a letter per turn (s, u, a, or x for others) and
    ``faults`` another (b blank, d duplicate, t truncated, - none). Letters: K
    keep, R change the role, D delete, I insert. Of equally cheap edits those
    whose letters sort first are taken. Without ``closing``, nothing is
    inserted behind the last turn.

    Two searches by rising cost, one from each end, run until no cheaper or
    equally cheap way can cross between them; then the crossings are compared.
    """
    length = len(speakers)

    def onward(place: int, state: int):
        return _edits(speakers, faults, place, state, closing)

    def back(place: int, state: int):
        for before in (place, place - 1) if place else (place,):
            for origin in range(4):
                for letter, cost, *node in _edits(speakers, faults, before, origin, closing):
                    if node == [place, state]:
                        yield letter, cost, before, origin

    reached = ({(0, start): (0, "")}, {(length, end): (0, "") for end in ends})
    # Equally cheap nodes are settled in the order of the turns, as free edits lead from turn to turn.
    heaps = ([(0, 0, start)], [(0, 0, end) for end in ends])
    settled = (set(), set())
    best = min((0 for node in reached[0] if node in reached[1]), default=inf)
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0] < heaps[0][0])
        cost, turns, state = heapq.heappop(heaps[side])
        node = (length - turns if side else turns, state)
        if node in settled[side]:
            continue
        settled[side].add(node)
        letters = reached[side][node][1]
        for letter, price, *to in back(*node) if side else onward(*node):
            to, found = tuple(to), (cost + price, letter + letters if side else letters + letter)
            if found < reached[side].get(to, (inf,)):
                reached[side][to] = found
                heapq.heappush(heaps[side], (found[0], length - to[0] if side else to[0], to[1]))
            best = min(best, found[0] + reached[1 - side].get(to, (inf,))[0])
    ways = [
        (cost + reached[1][node][0], letters + reached[1][node][1]) for node, (cost, letters) in reached[0].items() if node in reached[1]
    ]
    return min(ways, default=None)


def apply_edits(turns: list[dict], edits: str, start: int = _START) -> list[dict]:
    """The turns (role, text) after the edits."""
    out, state, rest = [], start, iter(turns)
    for letter in edits:
        turn = {"role": None, "text": ""} if letter == "I" else next(rest)
        if letter == "D":
            continue
        speaker = _speaker(turn["role"]) if letter == "K" else _DUE[state]
        out.append({"role": turn["role"] if letter == "K" else _ROLES[speaker], "text": turn["text"]})
        state = _NEXT[state][speaker]
    return out


def _speaker(role: str) -> str:
    return role[:1] if role[:1] in ("s", "u", "a") else "x"


def _ways(speakers: str, faults: str, first: bool, last: bool) -> list[dict]:
    """The cheapest edits of a part of a conversation between each state before and after it."""
    found = []
    for start in (_START,) if first else range(4):
        for end in _ENDS if last else range(4):
            way = cheapest_edits(speakers, faults, start, (end,), last)
            if way:
                found.append({"start": start, "end": end, "cost": way[0], "edits": way[1]})
    return found


_WAYS = "array<struct<start:int,end:int,cost:long,edits:string>>"
_WAYS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
_TURNS_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def join_ways(parts: list[list[dict]]) -> list[dict]:
    """One way for each part so that they meet and are cheapest together, those whose letters sort first if several are.

    Only the best way to each of the four states is held, with its rank among
    them by letters. Ways end with a turn's own letter, so none begins another.
    """
    best, trail = {_START: (0, 0)}, []
    for ways in parts:
        reached = {}
        for way in ways:
            if way["start"] in best:
                cost, rank = best[way["start"]]
                found = (cost + way["cost"], rank, way["edits"], way["start"], way)
                if found[:3] < reached.get(way["end"], (inf,))[:3]:
                    reached[way["end"]] = found
        order = sorted(reached, key=lambda end: reached[end][1:3])
        best = {end: (reached[end][0], rank) for rank, end in enumerate(order)}
        trail.append({end: found[4] for end, found in reached.items()})
    end, chosen = min(best, key=best.get), []
    for reached in reversed(trail):
        chosen.append(reached[end])
        end = chosen[-1]["start"]
    return chosen[::-1]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_pylist(some, schema)


_CHOSEN = "of long, at long, start int, edits string, cost long"
_CHOSEN_SCHEMA = pa.schema([("of", pa.int64()), ("at", pa.int64()), ("start", pa.int32()), ("edits", pa.string()), ("cost", pa.int64())])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of every part, from parts sorted by conversation and place."""

    def chosen() -> Iterator[dict]:
        for conversation, parts in groupby(_rows(batches), itemgetter("conv_id")):
            parts = [(row["part"], row["ways"]) for row in parts]
            for (part, _), way in zip(parts, join_ways([ways for _, ways in parts]), strict=True):
                yield {"of": conversation, "at": part, "start": way["start"], "edits": way["edits"], "cost": way["cost"]}

    yield from _batches(chosen(), _CHOSEN_SCHEMA)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Conversations edited so that an optional system message and then user and assistant in turn speak.

    ``turns`` has conv_id (a long), turn, role and text; other columns are
    ignored. Turns are taken by number, null first, those with the same number
    by role and text; null roles and texts are empty. A turn is at fault
    when it is blank, repeats an earlier one of its conversation (role and
    text), or ends without ``.``, ``!`` or ``?``. Blank and repeated turns are
    deleted; :func:`cheapest_edits` says what else can be done.

    Returns a row for every :data:`PART_TURNS` turns of a conversation, so that a
    conversation of any length is spread over tasks: ``conv_id`` (null is a
    conversation too), ``part`` (from 0), ``speakers`` and ``faults`` (a letter a
    turn), ``cost`` and ``edits`` of the part, and ``repaired`` (the role and
    text of each turn afterwards). An empty table gives an empty result.
    """
    ship_package(turns.sparkSession)
    lines = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", F.left("text", F.lit(100)), F.xxhash64("text")]
    lines = number_rows(lines.repartitionByRange(*order).sortWithinPartitions(*order), ["conv_id"], "place", "turns")
    firsts = lines.groupBy(F.col("conv_id").alias("of"), "role", F.sha2(F.col("text").cast("binary"), 256)).agg(F.min("place").alias("first"))
    # Matched by their own places: no task gets all repeats of a turn.
    seen = lines.join(firsts.select("of", "first"), F.expr("conv_id <=> of AND place = first"), "left")
    speech = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    fault = (
        F.when(speech == "", "b").when(F.col("first").isNull(), "d").when(F.right(speech, F.lit(1)).isin(*".!?"), "-").otherwise("t")
    )
    initial = F.left("role", F.lit(1))
    marked = seen.select(
        "conv_id",
        F.floor(F.col("place") / PART_TURNS).alias("part"),
        F.struct("place", "role", "text", F.when(initial.isin(*"sua"), initial).otherwise("x").alias("speaker"), fault.alias("fault")).alias("turn"),
    )
    ends = lines.groupBy(F.col("conv_id").alias("of")).agg(F.floor(F.max("place") / PART_TURNS).alias("last"))
    parts = marked.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    parts = parts.join(ends, F.expr("conv_id <=> of")).select(
        "conv_id",
        "part",
        F.transform("turns", lambda turn: F.struct(turn.role.alias("role"), turn.text.alias("text"))).alias("turns"),
        F.array_join(F.transform("turns", lambda turn: turn.speaker), "").alias("speakers"),
        F.array_join(F.transform("turns", lambda turn: turn.fault), "").alias("faults"),
        (F.col("part") == F.col("last")).alias("closes"),
    )

    @arrow_udf(_WAYS)
    def ways(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            yield pa.array([_ways(*row) for row in zip(*(column.to_pylist() for column in columns), strict=True)], _WAYS_TYPE)

    @arrow_udf("array<struct<role:string,text:string>>")
    def edited(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            yield pa.array([apply_edits(*row) for row in zip(*(column.to_pylist() for column in columns), strict=True)], _TURNS_TYPE)

    parts = materialize(parts.withColumn("ways", ways("speakers", "faults", F.col("part") == 0, "closes")), "parts")
    by_conversation = parts.select("conv_id", "part", "ways").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    chosen = by_conversation.mapInArrow(_choose, _CHOSEN)
    return parts.join(chosen, F.expr("conv_id <=> of AND part = at")).select(
        "conv_id", "part", "speakers", "faults", "cost", "edits", edited("turns", "edits", "start").alias("repaired")
    )


_SUMMARY = "of long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_SUMMARY_SCHEMA = pa.schema(
    [(name, pa.string() if kind == "string" else pa.int64()) for name, kind in map(str.split, _SUMMARY.split(", "))]
)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation, from repaired parts sorted by conversation and place."""

    def summaries() -> Iterator[dict]:
        for conversation, parts in groupby(_rows(batches), itemgetter("conv_id")):
            totals, edits, digest, before, lead = Counter(), [], sha256(), "", ""
            for part in parts:
                speakers = before + part["speakers"]
                before = speakers[-1:]
                totals.update(part["faults"])
                totals["illegal"] += sum(a + b not in _LAWFUL for a, b in pairwise(speakers))
                totals["cost"] += part["cost"]
                edits.append(part["edits"])
                for turn in part["repaired"]:
                    digest.update(f"{lead}{turn['role']}:{turn['text']}".encode())
                    lead = "\n"
            yield {
                "of": conversation, "blank": totals["b"], "duplicate": totals["d"], "truncated": totals["t"],
                "illegal": totals["illegal"], "cost": totals["cost"], "audit": "".join(edits), "repaired_sha256": digest.hexdigest(),
            }

    yield from _batches(summaries(), _SUMMARY_SCHEMA)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each conversation, the edits that :func:`repair_conversations` makes, and a digest of the result.

    Returns one row for each conv_id of ``conversations``: ``gaps`` (turn numbers left out
    between the first and the last), ``blank``, ``duplicate`` and
    ``truncated`` (turns by their first fault), ``illegal`` (neighbours who may
    not follow each other), ``cost``, ``audit`` (the letters of all edits) and
    ``repaired_sha256`` (of ``role:text`` lines). A conversation without turns
    has zeros, no edits and the digest of an empty text.

    The parts of a conversation pass through one task in order, a
    batch at a time, since its digest is that of one text.
    """
    repaired = repair_conversations(turns).select("conv_id", "part", "speakers", "faults", "cost", "edits", "repaired")
    found = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_summarise, _SUMMARY)
    gaps = turns.groupBy(F.col("conv_id").alias("in")).agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).cast("long").alias("gaps")
    )
    listed = conversations.select("conv_id").distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (
        listed.join(found, F.expr("conv_id <=> of"), "left")
        .join(gaps, F.expr("conv_id <=> `in`"), "left")
        .select(
            "conv_id",
            *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts),
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256"),
        )
    )
