"""Repair the structure of conversations at least cost, with an audit of every edit.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Keeping, re-roling and deleting rows and inserting empty ones are the edges
of a lattice: one layer for each row, one node for each role that may have come last. Two
Dijkstra searches, from the first layer and from the last, meet in the middle. All crossings
of equal cost are finished, and of the cheapest paths the one with the least audit is taken.

Where faultless rows alternate for long enough, every cheapest path keeps them. The lattice is
cut there, so a conversation of any length is repaired in short sections as its rows stream by.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RE_ROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Nodes of a layer: nothing yet, or the role that came last.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: Roles that may follow each node, as (initial, next node).
FOLLOWS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
#: Faultless alternating rows needed on each side of a cut. On fewer than five, a path could leave
#: the alternation and come back (two deletions, cost 4) without being dearer than one that keeps it.
SURE = 6
SPACE = " \t\n\v\f\r"
#: Faults in the order in which they are looked for.
SOUND, BLANK, DUPLICATE, CUT_SHORT = None, "blank", "duplicate", "truncated"


class Mark(NamedTuple):
    """What the search needs to know of a row."""

    initial: str
    must_go: bool = False
    truncated: bool = False


@lru_cache(maxsize=4096)
def row_edges(mark: Mark) -> list[tuple[int, int, int, str]]:
    """Edges past a row: ``(node before, node after, cost, initial of the edit)``."""
    edges = [(node, node, DELETE, "D") for node in FOLLOWS]
    if not mark.must_go:
        fee = TRUNCATED if mark.truncated else 0
        for node, follows in FOLLOWS.items():
            if mark.initial in follows:
                edges.append((node, follows[mark.initial], fee, "K"))
            edges += [(node, after, RE_ROLE + fee, "R") for initial, after in follows.items() if initial in ROLES and initial != mark.initial]
    return edges


INSERTS = [(node, after, INSERT, "I") for node, follows in FOLLOWS.items() for initial, after in follows.items() if initial in ROLES]


@lru_cache(maxsize=4096)
def _leaving(mark: Mark | None) -> list[list[tuple[int, int, int, str]]]:
    """Edges by the node they leave: ``(layers crossed, node after, cost, edit)``, least edit first."""
    edges = [(1, *edge) for edge in row_edges(mark)] if mark else []
    edges += [(0, *edge) for edge in INSERTS]
    return [sorted(((step, after, cost, edit) for step, before, after, cost, edit in edges if before == node), key=lambda e: e[3]) for node in FOLLOWS]


@lru_cache(maxsize=4096)
def _entering(mark: Mark | None) -> list[list[tuple[int, int, int]]]:
    """Edges by the node they enter: ``(layers crossed, node before, cost)``; inserts only if there is no row."""
    edges = row_edges(mark) if mark else INSERTS
    return [[(1 if mark else 0, before, cost) for before, after, cost, _ in edges if after == node] for node in FOLLOWS]


class Search:
    """Distances of nodes (4 x layer + role) from one end of the lattice."""

    def __init__(self, ends: Iterable[int]):
        self.distance = dict.fromkeys(ends, 0)
        self.heap = [(0, node) for node in self.distance]
        self.done: set[int] = set()

    def least(self) -> float:
        while self.heap and self.heap[0][1] in self.done:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else inf

    def settle(self, edges, other: Search) -> float:
        """Settle the nearest node; return the cost of the cheapest path seen through it."""
        cost, node = heapq.heappop(self.heap)
        self.done.add(node)
        crossing = inf
        for reached, more in edges(node):
            total = cost + more
            if total < self.distance.get(reached, inf):
                self.distance[reached] = total
                heapq.heappush(self.heap, (total, reached))
            crossing = min(crossing, total + other.distance.get(reached, inf))
        return crossing


@lru_cache(maxsize=20_000)
def cheapest_edits(marks: tuple[Mark, ...], start: int = NOTHING, ends: tuple[int, ...] = (NOTHING, ASSISTANT)) -> str:
    """Initials of the cheapest edits from node ``start`` to one of ``ends``; of equal cost the ASCII-least."""
    last = len(marks)

    def onward(node: int) -> Iterator[tuple[int, int]]:
        layer, role = divmod(node, 4)
        return ((4 * (layer + step) + after, cost) for step, after, cost, _ in _leaving(marks[layer] if layer < last else None)[role])

    def back(node: int) -> Iterator[tuple[int, int]]:
        layer, role = divmod(node, 4)
        edges = _entering(None)[role] + (_entering(marks[layer - 1])[role] if layer else [])
        return ((4 * (layer - step) + before, cost) for step, before, cost in edges)

    forward, reverse = Search([start]), Search([4 * last + end for end in ends])
    best = 0 if last == 0 and start in ends else inf
    while (ahead := forward.least()) + (behind := reverse.least()) <= best and min(ahead, behind) < inf:
        best = min(best, forward.settle(onward, reverse) if ahead <= behind else reverse.settle(back, forward))

    # A node is on a cheapest path if the reverse search settled it at the cost that is left, or if
    # such a node can be reached from it along settled nodes of the forward search.
    def left(node: int) -> float:
        return 0 if node - 4 * last in ends else reverse.distance[node] if node in reverse.done else inf

    leads = [u for u in forward.done if any(forward.distance[u] + cost + left(v) == best for v, cost in onward(u))]
    cheapest = set(leads)
    while leads:
        node = leads.pop()
        for before, cost in back(node):
            if before in forward.done and before not in cheapest and forward.distance[before] + cost == forward.distance[node]:
                cheapest.add(before)
                leads.append(before)

    # Equal audits have equal cost and end in the same layer, so one walk follows all of them at once.
    audit, nodes, spent, layer = [], {start}, 0, 0
    while not (layer == last and spent == best and any(node - 4 * last in ends for node in nodes)):
        edges = [
            (edit, step, cost, v)
            for node in nodes
            for step, after, cost, edit in _leaving(marks[layer] if layer < last else None)[node % 4]
            for v in [4 * (layer + step) + after]
            if spent + cost + left(v) == best or (v in cheapest and forward.distance[v] == spent + cost)
        ]
        edit, step, cost, _ = min(edges)
        nodes = {v for e, _, _, v in edges if e == edit}
        audit.append(edit)
        spent, layer = spent + cost, layer + step
    return "".join(audit)


class Seen:
    """Hashes met so far; all but the newest lie in sorted arrays of eight bytes a hash."""

    def __init__(self, fresh: int = 100_000):
        self.fresh, self.new, self.old = fresh, set(), []

    def add(self, value: int) -> bool:
        """Add a hash; return whether it was there."""
        if value in self.new or any(at < len(a) and a[at] == value for a in self.old for at in [np.searchsorted(a, np.uint64(value))]):
            return True
        self.new.add(value)
        if len(self.new) >= self.fresh:
            merged = np.fromiter(self.new, np.uint64, len(self.new))
            while self.old and len(self.old[-1]) <= len(merged):
                merged = np.concatenate([self.old.pop(), merged])
            self.old.append(np.sort(merged))
            self.new = set()
        return False


class Turn(NamedTuple):
    """A row before and after its edit; an inserted one has no role before, a deleted one none after."""

    turn: int | None
    role: str | None
    text: str
    fault: str | None
    edit: str
    new_role: str | None


def fault_of(role: str, text: str, seen: Seen) -> str | None:
    """The first fault of a row, and note that it was seen."""
    known = seen.add(xxhash.xxh3_64_intdigest(f"{len(role)}:{role}{text}"))
    said = text.rstrip(SPACE)
    if not said:
        return BLANK
    if known:
        return DUPLICATE
    return SOUND if said[-1] in ".!?" else CUT_SHORT


def repaired(rows: Iterable[tuple[int | None, str | None, str | None]]) -> Iterator[Turn]:
    """The edits of one conversation, given its rows ``(turn, role, text)`` in order."""
    seen, held, marks = Seen(), [], []
    start, alternating, before = NOTHING, 0, ""
    for turn, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        fault = fault_of(role, text, seen)
        initial = role[:1]
        held.append((turn, role, text, fault))
        marks.append(Mark(initial, fault in (BLANK, DUPLICATE), fault == CUT_SHORT))
        if fault is not SOUND or initial not in ROLES:
            alternating = 0
        else:
            alternating = alternating + 1 if alternating and initial != before else 1
        before = initial
        if alternating >= 2 * SURE and initial == "a":
            if cut := len(held) - SURE:
                yield from _applied(held[:cut], cheapest_edits(tuple(marks[:cut]), start, (ASSISTANT,)), start)
                held, marks, start = held[cut:], marks[cut:], ASSISTANT
    ends = (NOTHING, ASSISTANT) if start == NOTHING else (ASSISTANT,)
    yield from _applied(held, cheapest_edits(tuple(marks), start, ends), start)


def _applied(rows: list[tuple], audit: str, node: int) -> Iterator[Turn]:
    """Carry out the edits; the role of a new or re-roled row follows from what stands before it."""
    ahead = iter(rows)
    for edit in audit:
        turn, role, text, fault = (None, None, "", None) if edit == "I" else next(ahead)
        new_role = None
        if edit != "D":
            initial = role[:1] if edit == "K" else "a" if node == USER else "u"
            new_role = role if edit == "K" else ROLES[initial]
            node = FOLLOWS[node][initial]
        yield Turn(turn, role, text, fault, edit, new_role)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every row of every conversation with its fault and edit, inserted rows included.

    Takes ``conv_id, turn, role, text``; other columns are not read. Rows are taken by turn,
    nulls first, and rows of one turn by role and text. A null role or text counts as one space.
    Returns ``conv_id, position, turn, role, text, fault, edit, new_role``: ``edit`` is Keep,
    Rerole, Delete or Insert by its initial, ``new_role`` the role after it (null if deleted).
    A conversation with nothing in it has no rows, and so has an empty table.
    """
    schema = "conv_id bigint, position bigint, turn bigint, role string, text string, fault string, edit string, new_role string"
    return _in_order(conversations).mapInArrow(_edited_rows, schema)


def repair_reports(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and cost, audit and checksum of its repair.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring roles that may not follow
    each other, ``repaired_sha256`` is taken of ``role:text`` lines. Rows are read as in
    ``repair_conversations``, and only running totals are held, however long a conversation is.
    """
    schema = (
        "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
        "cost bigint, audit string, repaired_sha256 string"
    )
    return _in_order(conversations).mapInArrow(_reports, schema)


def _in_order(conversations: DataFrame) -> DataFrame:
    rows = conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")
    )
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[Turn]]]:
    """Each conversation with its edits; they must be used up before the next one is asked for."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text")), strict=True))
    ahead = next(rows, None)

    def one(conversation: int | None) -> Iterator[tuple]:
        nonlocal ahead
        while ahead is not None and ahead[0] == conversation:
            row, ahead = ahead, next(rows, None)
            yield row[1:]

    while ahead is not None:
        yield ahead[0], repaired(one(ahead[0]))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _schema(whole: str, text: str) -> pa.Schema:
    return pa.schema([(c, pa.int64()) for c in whole.split()] + [(c, pa.string()) for c in text.split()])


def _edited_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((conversation, position, *turn) for conversation, turns in _by_conversation(batches) for position, turn in enumerate(turns))
    return _batches(rows, _schema("conv_id position turn", "role text fault edit new_role"))


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((conversation, *report(turns)) for conversation, turns in _by_conversation(batches))
    return _batches(rows, _schema("conv_id gaps blank duplicate truncated illegal cost", "audit repaired_sha256"))


def report(turns: Iterable[Turn]) -> tuple[int, int, int, int, int, int, str, str]:
    """Gaps, blank, duplicate, truncated and illegal rows, then cost, audit and checksum of the repair."""
    faults = {BLANK: 0, DUPLICATE: 0, CUT_SHORT: 0, SOUND: 0}
    first = latest = before = None
    distinct = illegal = cost = 0
    audit, digest, joint = [], hashlib.sha256(), ""
    for turn in turns:
        audit.append(turn.edit)
        cost += {"K": 0, "R": RE_ROLE, "D": DELETE, "I": INSERT}[turn.edit]
        if turn.edit != "I":
            faults[turn.fault] += 1
            cost += TRUNCATED if turn.fault == CUT_SHORT and turn.edit != "D" else 0
            illegal += before is not None and before + turn.role[:1] not in LEGAL_PAIRS
            before = turn.role[:1]
            if turn.turn is not None and turn.turn != latest:
                first, latest = turn.turn if first is None else first, turn.turn
                distinct += 1
        if turn.edit != "D":
            digest.update(f"{joint}{turn.new_role}:{turn.text}".encode())
            joint = "\n"
    gaps = latest - first + 1 - distinct if distinct else 0
    return gaps, faults[BLANK], faults[DUPLICATE], faults[CUT_SHORT], illegal, cost, "".join(audit), digest.hexdigest()
