"""Repairing the order of speakers in conversations, at the least cost.

A repaired conversation is empty, or an optional system turn followed by user and assistant
in turns, the assistant last. Every turn is kept, given another role or deleted, and empty
turns may be inserted. Which edits are cheapest, and which of equally cheap ones are first
in the alphabet, is one shortest path: every path has a single integer as its weight. Its
high digits are the cost. Below them each turn has three digits for the letters of its
edits, filled up with zeros, so the smaller integer is always the better repair.

A conversation is cut into parts of :data:`PART` turn numbers, which are solved for every
state they may begin and end in. Only these few numbers are brought together to choose the
path through the parts, so a very long conversation is spread over many tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudmart.llm.common import stored

PART = 512
RELABEL, DELETE, INSERT, COMPLETE = 3, 4, 3, 3
LETTERS = "\0DIKR"  # by digit, in the order of the alphabet
DELETED, INSERTED, KEPT, RELABELLED = 1, 2, 3, 4
BITS = 9  # three digits of three bits
SPACE = " \t\n\v\f\r"
#: What was said last: nothing, the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The speaker that has to follow.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Edits that end a conversation in each state: their cost and digits.
ENDINGS = {START: (0, 0), SYSTEM: (2 * INSERT, INSERTED << 6 | INSERTED << 3), USER: (INSERT, INSERTED << 6), ASSISTANT: (0, 0)}

Turn = tuple[str, str]
#: Cost and digits of the best path to each state.
Paths = dict[int, tuple[int, int]]


def _edits() -> dict[tuple[str, bool, bool], list[tuple[int, int, int, int]]]:
    """State before, state after, cost and digits of every edit of a turn, by the initial
    of its role, whether it has to go and whether it is cut short."""
    table = {}
    for initial in ("s", "u", "a", ""):
        for must_go in (False, True):
            for short in (False, True):
                edits = [(q, q, DELETE, DELETED << 6) for q in NEXT]
                for start in () if must_go else NEXT:
                    state, cost, digits = start, COMPLETE * short, 0
                    for inserted in range(3):
                        shift = 6 - 3 * inserted
                        said = INITIALS.get(initial)
                        if said and (said == NEXT[state] or said == SYSTEM and state == START):
                            edits.append((start, said, cost, digits | KEPT << shift))
                        edits.append((start, NEXT[state], cost + RELABEL, digits | RELABELLED << shift))
                        state, cost, digits = NEXT[state], cost + INSERT, digits | INSERTED << shift
                table[initial, must_go, short] = edits
    return table


EDITS = _edits()


def faults(turns: list[Turn], seen: set[Turn]) -> list[str]:
    """The first fault of each turn: ``blank``, ``duplicate`` (also of ``seen``),
    ``truncated``, or '' for none."""
    seen, found = set(seen), []
    for turn in turns:
        text = turn[1].rstrip(SPACE)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def best_paths(turns: list[Turn], found: list[str], start: int) -> Paths:
    """The cheapest way from ``start`` to every state that the turns can end in."""
    weights, n = {start: 0}, 0
    for (role, _), fault in zip(turns, found):
        n += BITS
        after: dict[int, int] = {}
        for q, to, cost, digits in EDITS[role[:1] if role[:1] in INITIALS else "", fault in ("blank", "duplicate"), fault == "truncated"]:
            if q in weights:
                weight = (weights[q] << BITS) + (cost << n) + digits
                if to not in after or weight < after[to]:
                    after[to] = weight
        weights = after
    return {q: (w >> n, w & (1 << n) - 1) for q, w in weights.items()}


def letters(digits: int, turns: int) -> str:
    """The edits that the digits of so many turns stand for."""
    places = range(3 * turns - 1, -1, -1)
    return "".join(LETTERS[d] for i in places if (d := digits >> 3 * i & 7))


def apply_edits(turns: list[Turn], audit: str, state: int) -> list[Turn]:
    """The repaired turns. Kept and relabelled turns keep their text."""
    rest, out = iter(turns), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        state = INITIALS[role[:1]] if edit == "K" else NEXT[state]
        out.append((role if edit == "K" else ROLES[state], text))
    return out


def cheapest_route(parts: list[dict[int, Paths]]) -> list[tuple[int, int]]:
    """First and last state of every part on the best path through all of them, from the
    best paths of each part by first state.

    Digits are only compared with others of the same part, so their ranks stand for them."""
    weights, routes, n = {START: 0}, {START: []}, 0
    for part in parts:
        ranks = {digits: i for i, digits in enumerate(sorted({d for paths in part.values() for _, d in paths.values()}))}
        n += 5
        after, via = {}, {}
        for start, weight in weights.items():
            for end, (cost, digits) in part[start].items():
                total = (weight << 5) + (cost << n) + ranks[digits]
                if end not in after or total < after[end]:
                    after[end], via[end] = total, (start, routes[start])
        weights, routes = after, {end: (start, end, before) for end, (start, before) in via.items()}
    last = min(weights, key=lambda q: (weights[q] << BITS) + (ENDINGS[q][0] << n + BITS) + ENDINGS[q][1])
    route, at = [], routes[last]
    while at:
        route.append(at[:2])
        at = at[2]
    return route[::-1]


def _in_parts(conversations: DataFrame) -> DataFrame:
    """``conv_id, part, turns``: the turns of each part in order, nulls first."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    part = F.coalesce(F.floor(F.col("turn") / PART), F.lit(-(1 << 62)))
    return conversations.groupBy("conv_id", part.alias("part")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))


def _said_before(parts: DataFrame) -> DataFrame:
    """``conv_id, part, seen``: hashes of turns that an earlier part has too."""
    said = parts.select("conv_id", "part", F.explode("turns").alias("t")).select(
        "conv_id", "part", F.sha2(F.concat_ws("\0", "t.role", "t.text"), 256).alias("said")
    )
    first = said.groupBy("conv_id", "said").agg(F.min("part").alias("first"), F.collect_set("part").alias("parts"))
    later = first.select("conv_id", "said", "first", F.explode("parts").alias("part")).where("part > first")
    return later.groupBy("conv_id", "part").agg(F.collect_set("said").alias("seen"))


def _turns(row_turns, seen) -> tuple[list[Turn], list[str]]:
    """The turns of a part and their faults."""
    from hashlib import sha256

    turns = [(t["role"], t["text"]) for t in row_turns]
    earlier = set(seen) if seen is not None else set()
    known = {t for t in turns if sha256("\0".join(t).encode()).hexdigest() in earlier} if earlier else set()
    return turns, faults(turns, known)


def _choose_route(parts: pd.DataFrame) -> pd.DataFrame:
    parts = parts.sort_values("part")
    tables = []
    for costs, ranks in zip(parts["costs"], parts["ranks"]):
        tables.append({s: {e: (int(costs[4 * s + e]), int(ranks[4 * s + e])) for e in range(4) if costs[4 * s + e] >= 0} for s in range(4)})
    route = cheapest_route(tables)
    ends = [end for _, end in route]
    return pd.DataFrame({"conv_id": parts["conv_id"], "part": parts["part"], "start": [s for s, _ in route], "end": ends, "last": [False] * (len(ends) - 1) + [True]})


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cost and rank of the best path between every two states, for each part."""
    for rows in batches:
        out = []
        for conv, part, row_turns, seen in zip(rows["conv_id"], rows["part"], rows["turns"], rows["seen"]):
            turns, found = _turns(row_turns, seen)
            paths = [best_paths(turns, found, s) for s in range(4)]
            order = sorted({d for p in paths for _, d in p.values()})
            costs = [p[e][0] if e in p else -1 for p in paths for e in range(4)]
            out.append((conv, part, costs, [order.index(p[e][1]) if e in p else 0 for p in paths for e in range(4)]))
        yield pd.DataFrame(out, columns=["conv_id", "part", "costs", "ranks"])


REPAIRED = (
    "conv_id long, part long, first_turn long, last_turn long, turns long, blank long, duplicate long, truncated long, "
    "initials string, cost long, audit string, repaired array<struct<role: string, text: string>>"
)


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        out = []
        for row in rows.itertuples():
            turns, found = _turns(row.turns, row.seen)
            whole = pd.isna(row.start)
            start = START if whole else int(row.start)
            paths, n = best_paths(turns, found, start), len(turns)
            ends = {q: (cost, digits << BITS) for q, (cost, digits) in paths.items() if whole or q == row.end}
            if whole or row.last:
                ends = {q: (cost + ENDINGS[q][0], digits | ENDINGS[q][1]) for q, (cost, digits) in ends.items()}
            cost, digits = min(ends.values())
            audit = letters(digits, n + 1)
            numbers = [t["turn"] for t in row.turns if t["turn"] is not None]
            initials = "".join(role[:1] or "\0" for role, _ in turns)
            out.append((
                row.conv_id, row.part, min(numbers, default=None), max(numbers, default=None), len(set(numbers)),
                *[found.count(fault) for fault in ("blank", "duplicate", "truncated")], initials, cost, audit,
                [{"role": role, "text": text} for role, text in apply_edits(turns, audit, start)],
            ))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in REPAIRED.split(", ")[:11]] + ["repaired"]).astype({"first_turn": "Int64", "last_turn": "Int64"})


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each part of each conversation (most have one part): its repaired turns,
    the edits that lead to them (``audit``: keep, relabel, delete, insert), their cost, and
    what was wrong before.

    Reads ``conv_id, turn, role, text`` and ignores other columns. Turns are taken in order
    of ``turn``, nulls first, then role and text. A null role or text counts as empty.
    Repeated rows are repeated turns. An empty table gives an empty result."""
    parts = stored(_in_parts(conversations))
    several = parts.groupBy("conv_id").count().where("count > 1").select("conv_id")
    long = parts.join(several, "conv_id", "left_semi")
    seen = _said_before(long)
    solved = long.join(seen, ["conv_id", "part"], "left").mapInPandas(
        _solve, "conv_id long, part long, costs array<long>, ranks array<int>"
    )
    route = solved.groupBy("conv_id").applyInPandas(_choose_route, "conv_id long, part long, start int, end int, last boolean")
    found = parts.join(route, ["conv_id", "part"], "left").join(seen, ["conv_id", "part"], "left")
    return found.mapInPandas(_repair, REPAIRED)


def whole_conversations(parts: DataFrame) -> DataFrame:
    """The parts of :func:`repair_conversations` put together, one row per conversation:
    missing turn numbers (``gaps``), faults, wrong successions of roles (``illegal``),
    ``cost``, ``audit`` and the ``repaired`` turns."""
    faults_ = ("blank", "duplicate", "truncated")
    ordered = F.array_sort(F.collect_list(F.struct("part", "initials", "audit", "repaired")))
    whole = parts.groupBy("conv_id").agg(
        (F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns")).alias("gaps"),
        *[F.sum(c).alias(c) for c in (*faults_, "cost")],
        ordered.alias("parts"),
    )
    initials = F.array_join("parts.initials", "")
    return whole.select(
        "conv_id",
        F.coalesce("gaps", F.lit(0)).alias("gaps"),
        *faults_,
        (F.greatest(F.length(initials) - 1, F.lit(0)) - F.regexp_count(initials, F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"),
        "cost",
        F.array_join("parts.audit", "").alias("audit"),
        F.flatten("parts.repaired").alias("repaired"),
    )
