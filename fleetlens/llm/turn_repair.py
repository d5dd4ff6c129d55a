"""Repair the turn order of conversations with the fewest changes.

A conversation is well formed if it is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns may be kept, given another role, or deleted, and empty turns may be inserted, each at a
price. All ways through a conversation form a lattice: a node is a number of turns read and the kind of turn
written last. Dijkstra's search runs over it from both ends. The cheapest way is found where the two sides
meet; among equally cheap ways the one with the least audit, the initials of its edits, is taken.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import unused

#: White space that does not count as content.
SPACE = " \t\n\x0b\x0c\r"

#: What was written last: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)

#: Which turn may follow, by its role's initial; the kind of turn that may be added there.
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ADDED = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

DELETE, REROLE, INSERT, CUT_OFF = 4, 3, 3, 3

_ORIGIN = (0, "", None)
_INSERTS = [(before, after, INSERT, "I") for before, after in ADDED.items()]


@lru_cache(None)
def _edits(initial: str, fault: str) -> list[tuple[int, int, int, str]]:
    """Edits of one turn: written last before and after it, price and initial of the edit."""
    found = [(last, last, DELETE, "D") for last in range(4)]
    if fault in "t ":
        extra = CUT_OFF if fault == "t" else 0
        found += [(last, after, extra, "K") for (last, role), after in FOLLOWS.items() if role == initial]
        found += [(last, after, REROLE + extra, "R") for last, after in ADDED.items()]
    return found


class _Side:
    """One of the two searches: the cheapest known way to each node, with its edits as a linked list."""

    def __init__(self, turns: str, ends: list[tuple[int, int]], forward: bool):
        self.turns, self.forward, self.known, self.done = turns, forward, {e: (0, _ORIGIN) for e in ends}, set()
        self.heap = [(0, 0, e) for e in ends]

    def least(self) -> int:
        """Price of the next node; all cheaper ones are done."""
        while self.heap and self.heap[0][2] in self.done:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else -1

    def _ways(self, at: int, last: int) -> Iterator[tuple[tuple[int, int], int, str]]:
        row = at if self.forward else at - 1
        steps = [(at, _INSERTS)]
        if 0 <= row < len(self.turns) // 2:
            steps.append((at + 1 if self.forward else row, _edits(*self.turns[2 * row:2 * row + 2])))
        for to, edits in steps:
            for before, after, price, initial in edits:
                here, there = (before, after) if self.forward else (after, before)
                if here == last:
                    yield (to, there), price, initial

    def _smaller(self, a: tuple, b: tuple) -> bool:
        """Whether the audit of `a` is less than that of `b`. Only what they do not share is read."""
        parts = [], []
        while a is not b:
            if a[0] >= b[0]:
                parts[0].append(a[1])
                a = a[2]
            else:
                parts[1].append(b[1])
                b = b[2]
        return parts[0][::-1] < parts[1][::-1] if self.forward else parts[0] < parts[1]

    def settle(self) -> list[tuple[int, int]]:
        """Finish the next node and return the nodes whose price it lowers.

        Only keeping a turn is free, so among nodes of one price those with fewer turns behind them come
        first; then a finished node's audit is final.
        """
        price, read, node = heapq.heappop(self.heap)
        self.done.add(node)
        way, lowered = self.known[node][1], []
        for to, extra, initial in self._ways(*node):
            new = (price + extra, (way[0] + 1, initial, way))
            old = self.known.get(to)
            if old is None or new[0] < old[0]:
                heapq.heappush(self.heap, (new[0], read + (to[0] != node[0]), to))
                lowered.append(to)
            elif new[0] > old[0] or not self._smaller(new[1], old[1]):
                continue
            self.known[to] = new
        return lowered

    def audit(self, node: tuple[int, int]) -> str:
        way, initials = self.known[node][1], []
        while way[0]:
            initials.append(way[1])
            way = way[2]
        return "".join(reversed(initials) if self.forward else initials)


@lru_cache(50_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Price and audit of the cheapest repair, equal prices by the least audit.

    `turns` has two characters per turn: the initial of its role, and its fault: " " for none, "t" for a text
    that is cut off, "x" for a turn that must go.
    """
    n = len(turns) // 2
    ends = [(n, NOTHING), (n, ASSISTANT)]
    there, back = _Side(turns, [(0, NOTHING)], True), _Side(turns, ends, False)
    best = 0 if n == 0 else None
    # As long as both sides together may still equal the best price, another way of that price may come.
    while (a := there.least()) >= 0 and (b := back.least()) >= 0 and (best is None or a + b <= best):
        side, other = (there, back) if a <= b else (back, there)
        for node in side.settle():
            if node in other.known:
                price = side.known[node][0] + other.known[node][0]
                best = price if best is None else min(best, price)
    meet = [node for node, (price, _) in there.known.items() if (node not in there.done or node in ends)
            and node in back.known and price + back.known[node][0] == best]
    return best, min(there.audit(node) + back.audit(node) for node in meet)


def _repaired(turns: list[dict], audit: str) -> list[dict]:
    """The turns after the edits of an audit."""
    last, rest, written = NOTHING, iter(turns), []
    for edit in audit:
        turn = {"role": "", "text": ""} if edit == "I" else next(rest)
        if edit == "D":
            continue
        after = FOLLOWS[last, turn["role"][0]] if edit == "K" else ADDED[last]
        written.append({"role": turn["role"] if edit == "K" else ROLES[after], "text": turn["text"]})
        last = after
    return written


def repair_turns(turns: list[dict]) -> dict:
    """Faults of a conversation (turn, role, text in order) and its cheapest repair."""
    turns = [t | {"role": t["role"] or "", "text": t["text"] or ""} for t in turns]
    seen, faults = set(), []
    for t in turns:
        content, same = t["text"].rstrip(SPACE), (t["role"], t["text"])
        faults.append("b" if not content else "d" if same in seen else " " if content[-1] in ".!?" else "t")
        seen.add(same)
    initials = [t["role"][:1] if t["role"][:1] in ("s", "u", "a") else "-" for t in turns]
    numbers = {t["turn"] for t in turns} - {None}
    price, audit = cheapest_edits("".join(i + ("x" if f in "bd" else f) for i, f in zip(initials, faults)))
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, "blank": faults.count("b"),
            "duplicate": faults.count("d"), "truncated": faults.count("t"),
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": price, "audit": audit, "repaired": _repaired(turns, audit)}


RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text) with its faults and its repair.

    Turns are sorted by turn (null first), role and text. Null roles and texts count as empty. Counted are
    missing turn numbers (gaps), texts without content (blank), turns that repeat an earlier one (duplicate),
    texts that do not end with a full stop, exclamation or question mark (truncated; only the first of these
    faults counts), and neighbours whose roles must not follow each other (illegal). `repaired` holds the turns
    after the edits that `audit` lists: Keep, Delete, Rerole, Insert. Rows with a null conv_id form one
    conversation. A conversation is one training record, so it must fit a row.
    """
    name = unused(turns, "talk")
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(name))
    kind = turns.schema["conv_id"].dataType.simpleString()
    fields = [f.split(":")[0].split()[0] for f in RESULT.split(", ")[:7]]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            rows = [repair_turns(talk) for talk in batch.column(name).to_pylist()]
            columns = [pa.array([r[f] for r in rows], pa.string() if f == "audit" else pa.int64()) for f in fields]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns, pa.array([r["repaired"] for r in rows], pair)],
                                             names=["conv_id", *fields, "repaired"])

    return talks.mapInArrow(repair, f"conv_id {kind}, {RESULT}")
