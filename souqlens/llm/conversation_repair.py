"""Repair of damaged conversations with the fewest edits.

A repaired conversation is empty or has the roles of a dialogue: perhaps a
system turn, then user and assistant in turn, the assistant last. Every prefix
of it is in one of four states, so a conversation is an alignment of its turns
with a four-state machine. The cheapest edits are found by divide and conquer
(Hirschberg): cost vectors of the four states run forward from the start and
backward from the end, meet in the middle, and the two halves are solved on
their own from the state where they met. No table of all turns is kept.

Edits, by initial: Keep a turn, Rerole it to user or assistant, Delete it, or
Insert an empty one. The edits in order are the conversation's audit. Among
equally cheap audits the least in ASCII order wins. The part of an audit up to
the middle ends with the edit of a given turn, so none is the start of
another: the rank of the forward parts alone decides where to cross.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACE = " \t\n\v\f\r"

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn with this initial, per state before it.
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: Turns that may be inserted one after another in each state, with the states they lead to.
INSERTS = {
    START: (START, USER, ASSISTANT),
    SYSTEM: (SYSTEM, USER, ASSISTANT),
    USER: (USER, ASSISTANT),
    ASSISTANT: (ASSISTANT, USER),
}
#: Turns that must follow the last one for a whole dialogue.
ENDING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

Turn = tuple[str, str]  # a turn for the machine: initial of its role, and fault: "" none, "t" truncated, "d" must go
Costs = tuple[float, ...]


def _next_role(state: int) -> int:
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def _steps(turn: Turn) -> tuple[tuple[int, int, int, str], ...]:
    """All ways over one turn: state before, state after, cost, and edits (inserts, then the turn's own)."""
    initial, fault = turn
    extra = TRUNCATED if fault == "t" else 0
    out = []
    for before, path in INSERTS.items():
        for n, state in enumerate(path):
            out.append((before, state, n * INSERT + DELETE, "I" * n + "D"))
            if fault != "d":
                out.append((before, _next_role(state), n * INSERT + REROLE + extra, "I" * n + "R"))
                if (state, initial) in AFTER:
                    out.append((before, AFTER[state, initial], n * INSERT + extra, "I" * n + "K"))
    return tuple(out)


@lru_cache(maxsize=1 << 16)
def _forward(costs: Costs, ranks: tuple[int, ...], turn: Turn) -> tuple[float, Costs, tuple[int, ...]]:
    """Costs to reach each state after ``turn`` less the least of them, that least, and the ranks of their audits."""
    best = [(math.inf, 4, "")] * 4
    for before, after, cost, edits in _steps(turn):
        best[after] = min(best[after], (costs[before] + cost, ranks[before], edits))
    order = sorted(range(4), key=lambda s: best[s][1:])
    least = min(b[0] for b in best)
    return least, tuple(b[0] - least for b in best), tuple(order.index(s) for s in range(4))


@lru_cache(maxsize=1 << 16)
def _backward(costs: Costs, turn: Turn) -> tuple[float, Costs]:
    """Costs to go on from each state before ``turn`` less the least of them, and that least."""
    best = [math.inf] * 4
    for before, after, cost, _ in _steps(turn):
        best[before] = min(best[before], cost + costs[after])
    least = min(best)
    return least, tuple(b - least for b in best)


def _only(state: int) -> Costs:
    return tuple(0 if s == state else math.inf for s in range(4))


def _solve(turns: list[Turn], lo: int, hi: int, start: int, goal: Costs) -> tuple[str, int]:
    """The least audit among the cheapest for ``turns[lo:hi]``, and the state it ends in; ``goal``: cost of ending in each."""
    if hi - lo == 1:
        ways = ((cost + goal[after], edits, after) for before, after, cost, edits in _steps(turns[lo]) if before == start)
        return min(ways)[1:]
    mid = (lo + hi) // 2
    ahead, ranks = _only(start), (0, 0, 0, 0)
    for i in range(lo, mid):
        _, ahead, ranks = _forward(ahead, ranks, turns[i])
    behind = goal
    for i in range(hi - 1, mid - 1, -1):
        _, behind = _backward(behind, turns[i])
    cross = min(range(4), key=lambda s: (ahead[s] + behind[s], ranks[s]))
    left, _ = _solve(turns, lo, mid, start, _only(cross))
    right, end = _solve(turns, mid, hi, cross, goal)
    return left + right, end


def cheapest_audit(turns: list[Turn]) -> str:
    """The cheapest edits that turn ``turns`` into a dialogue, the least in ASCII order among equals."""
    if not turns:
        return ""
    audit, end = _solve(turns, 0, len(turns), START, tuple(INSERT * len(ENDING[s]) for s in range(4)))
    return audit + ENDING[end]


def _faults(roles: list[str], texts: list[str]) -> list[str]:
    """Per turn its first fault: ``blank``, ``duplicate``, ``truncated`` or none."""
    seen, out = set(), []
    for turn in zip(roles, texts):
        body = turn[1].rstrip(SPACE)
        out.append("blank" if not body else "duplicate" if turn in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add(turn)
    return out


def _repair(roles: list[str], texts: list[str]) -> dict:
    faults = _faults(roles, texts)
    must = {"": "", "truncated": "t", "blank": "d", "duplicate": "d"}
    audit = cheapest_audit([(role[:1], must[fault]) for role, fault in zip(roles, faults)])
    turns, state, cost, i = [], START, 0, 0
    for edit in audit:
        if edit == "D":
            cost += DELETE
        else:
            new = AFTER[state, roles[i][:1]] if edit == "K" else _next_role(state)
            role = roles[i] if edit == "K" else "assistant" if new == ASSISTANT else "user"
            turns.append({"role": role, "text": "" if edit == "I" else texts[i]})
            cost += {"K": 0, "R": REROLE, "I": INSERT}[edit] + (TRUNCATED if edit != "I" and faults[i] == "truncated" else 0)
            state = new
        i += edit != "I"
    return {
        "blank": faults.count("blank"),
        "duplicate": faults.count("duplicate"),
        "truncated": faults.count("truncated"),
        "illegal": sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": turns,
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``); one row each.

    Turns are taken in order of ``turn``, null first, then role and text, so
    that repeated rows are neighbours. A null role or text reads as one space.
    A turn's first fault counts: ``blank`` (only white space), ``duplicate``
    (role and text occurred before) or ``truncated`` (does not end in ``.``,
    ``!`` or ``?``). Blank and duplicate turns must go; a truncated one that
    stays costs extra. Other columns are ignored; a null ``conv_id`` is a
    conversation too, and no rows give no rows.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and
    the last), the numbers of faults, ``illegal`` (neighbours whose roles do not
    follow each other), ``cost``, ``audit`` and ``repaired``, the turns of the
    repaired conversation. One task holds the turns of one conversation.
    """
    whole = (
        turns.groupBy("conv_id")
        .agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
            F.array_sort(F.collect_list(F.struct(
                F.col("turn").isNotNull().alias("has_turn"),
                F.coalesce("turn", F.lit(0)).alias("turn"),
                F.coalesce("role", F.lit(" ")).alias("role"),
                F.coalesce("text", F.lit(" ")).alias("text"),
            ))).alias("_turns"),
        )
        .select("conv_id", "gaps", F.col("_turns.role").alias("_roles"), F.col("_turns.text").alias("_texts"))
    )
    result = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role: string, text: string>>"
    kinds = pa.struct([
        *[(name, pa.int64()) for name in ("blank", "duplicate", "truncated", "illegal", "cost")],
        ("audit", pa.string()),
        ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("_roles"), batch.column("_texts"))
            new = pa.array([_repair(roles.as_py(), texts.as_py()) for roles, texts in rows], kinds)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *new.flatten()], ["conv_id", "gaps", *[f.name for f in kinds]])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(run, f"conv_id {kind}, gaps long, {result}")
