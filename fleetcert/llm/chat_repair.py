"""Repairs the order of turns in conversations with the cheapest edits.

A sound conversation has an optional system turn, then users and assistants in
turn, the assistant last. Its rows and the role said last span a lattice: an
edit keeps a row, gives it another role, deletes it, or inserts an empty turn.
One search runs from the first row forwards, one from the end backwards, always
the one that is nearer to its start; they stop when no cheaper or equally cheap
way can cross any more. Of all cheapest ways through the crossings, the one
whose edits' initials read least is taken, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcert.llm.columns import WORD_GAP, fresh

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
# What an unfinished text costs where it stays.
UNFINISHED = 3
# The initials said so far end with one of these; behind each, the initials that may follow.
SAID = ["", "s", "u", "a"]
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
SOUND = {"su", "ua", "au"}
FAULTS = ("blank", "duplicate", "truncated")

Edge = tuple[str, int, int]


class Lattice:
    """Edits between nodes: ``node = 4 * rows read + what was said last``."""

    def __init__(self, initials: list[str], faults: list[str | None]):
        self.rows = list(zip(initials, faults))
        last = 4 * len(initials)
        self.start, self.goals = 0, (last, last + SAID.index("a"))

    def _reading(self, row: int, said: str) -> Iterator[tuple[str, str, int]]:
        """Edits of one row behind ``said``: initial, what is said last then, cost."""
        initial, fault = self.rows[row]
        yield DELETE, said, COSTS[DELETE]
        if fault not in ("blank", "duplicate"):
            more = UNFINISHED if fault == "truncated" else 0
            for role in FOLLOWS[said]:
                if role == initial:
                    yield KEEP, role, COSTS[KEEP] + more
                elif role in ROLES:
                    yield REROLE, role, COSTS[REROLE] + more

    def onward(self, node: int) -> Iterator[Edge]:
        """The edits possible at a node: initial, next node, cost."""
        row, said = node >> 2, SAID[node & 3]
        for role in FOLLOWS[said]:
            if role in ROLES:
                yield INSERT, 4 * row + SAID.index(role), COSTS[INSERT]
        if row < len(self.rows):
            for edit, role, cost in self._reading(row, said):
                yield edit, 4 * (row + 1) + SAID.index(role), cost

    def back(self, node: int) -> Iterator[Edge]:
        """The edits that lead to a node: initial, node before, cost."""
        first = node & ~3
        for before in (*range(first - 4, first), *range(first, first + 4)):
            if before >= 0:
                yield from ((edit, before, cost) for edit, after, cost in self.onward(before) if after == node)


def cheapest(lattice: Lattice) -> tuple[int, str]:
    """The least cost of a repair, and the least string of initials among the repairs at that cost."""
    ahead, behind = {lattice.start: 0}, dict.fromkeys(lattice.goals, 0)
    searches: list[tuple[dict, dict, list, Callable[[int], Iterator[Edge]]]] = [
        (ahead, behind, [(0, lattice.start)], lattice.onward),
        (behind, ahead, [(0, goal) for goal in lattice.goals], lattice.back),
    ]
    best = min((behind[n] for n in ahead if n in behind), default=None)
    # Equal sums are searched too: they may hold further crossings of the least cost.
    while all(heap for *_, heap, _ in searches) and (best is None or sum(heap[0][0] for *_, heap, _ in searches) <= best):
        costs, others, heap, edges = min(searches, key=lambda s: s[2][0][0])
        cost, node = heappop(heap)
        if cost > costs[node]:
            continue
        for _, met, more in edges(node):
            if cost + more < costs.get(met, cost + more + 1):
                costs[met] = cost + more
                heappush(heap, (cost + more, met))
                if met in others and (best is None or cost + more + others[met] < best):
                    best = cost + more + others[met]
    # Every node of every cheapest way, with the cost up to it: from the crossings to both ends.
    on = {node: cost for node, cost in ahead.items() if cost + behind.get(node, best + 1) == best}
    open_nodes = list(on)
    while open_nodes:
        node = open_nodes.pop()
        earlier = [(n, on[node] - cost) for _, n, cost in lattice.back(node) if ahead.get(n) == on[node] - cost]
        later = [(n, on[node] + cost) for _, n, cost in lattice.onward(node) if behind.get(n) == best - on[node] - cost]
        for met, cost in earlier + later:
            if met not in on:
                on[met] = cost
                open_nodes.append(met)
    node, audit = lattice.start, []
    while steps := [(edit, n) for edit, n, cost in lattice.onward(node) if on.get(n) == on[node] + cost]:
        edit, node = min(steps)
        audit.append(edit)
    return best, "".join(audit)


def faults_of(marks: list[tuple[str, str, str]]) -> list[str | None]:
    """The first fault of each row, given what it says (as a digest), and whether it is blank or truncated."""
    seen: set[str] = set()
    out = []
    for digest, state, _ in marks:
        out.append("blank" if state == "b" else "duplicate" if digest in seen else "truncated" if state == "t" else None)
        seen.add(digest)
    return out


def plan(marks: list[str]) -> dict:
    """Faults, cost and edits of one conversation, and where each repaired turn comes from.

    ``source`` is the row of a turn (from 0), null for an inserted one; ``role``
    its new role, null where the row's own stays.
    """
    rows = [(m[:32], m[32], m[33:]) for m in marks]
    faults, initials = faults_of(rows), [initial for *_, initial in rows]
    cost, audit = cheapest(Lattice(initials, faults))
    source, roles, row, said = [], [], 0, ""
    for edit in audit:
        if edit != DELETE:
            said = initials[row] if edit == KEEP else FOLLOWS[said][-1]
            source.append(None if edit == INSERT else row)
            roles.append(None if edit == KEEP else ROLES[said])
        row += edit != INSERT
    illegal = sum(a + b not in SOUND for a, b in zip(initials, initials[1:]))
    counts = {name: faults.count(name) for name in FAULTS}
    return counts | {"illegal": illegal, "cost": cost, "audit": audit, "source": source, "roles": roles}


def _mark(role: Column, text: Column) -> Column:
    """Digest of role and text, ``b`` for blank, ``t`` for truncated or ``-``, and the role's initial."""
    blank = ~text.rlike(r"[^\x20\x09-\x0D]")
    finished = text.rlike(rf"[.!?](?:{WORD_GAP})?\z")
    state = F.when(blank, "b").when(finished, "-").otherwise("t")
    # The role's length keeps its end apart from the text's beginning.
    said = F.concat_ws(":", F.length(role), role, text)
    return F.concat(F.md5(said.cast("binary")), state, F.substring(role, 1, 1))


def repair(turns: DataFrame, chat: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its key, ``gaps``, the faults, ``cost``, ``audit`` and the repaired ``turns``.

    ``gaps`` counts the turn numbers missing between the least and the greatest.
    A row's first fault counts: ``blank``, ``duplicate`` (role and text were said
    before) or ``truncated`` (no closing mark); ``illegal`` counts neighbours
    whose roles do not follow each other. Blank and duplicate rows are always
    deleted. Rows are taken by turn (null first), then role, then text; null
    roles and texts count as empty, rows without a key are one conversation.
    Texts stay in Spark: only a mark per row goes through the search.
    """
    said = turns.select(
        F.col(chat).alias("chat"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    row = F.struct("turn", "role", "text", _mark(F.col("role"), F.col("text")).alias("mark"))
    whole = said.groupBy("chat").agg(F.array_sort(F.collect_list(row)).alias("rows"))

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([plan(list(marks)) for marks in batch], columns=[*FAULTS, "illegal", "cost", "audit", "source", "roles"])

    search.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    numbers = ", ".join(f"{name} bigint" for name in (*FAULTS, "illegal", "cost"))
    shape = f"{numbers}, audit string, source array<int>, roles array<string>"
    planned = whole.withColumn("plan", F.pandas_udf(search, shape)(F.transform("rows", lambda r: r["mark"])))

    def repaired(source: Column, new_role: Column) -> Column:
        own = F.get("rows", source)
        return F.struct(F.coalesce(new_role, own["role"]).alias("role"), F.coalesce(own["text"], F.lit("")).alias("text"))

    numbered = F.array_compact(F.transform("rows", lambda r: r["turn"]))
    spread = F.array_max(numbered) - F.array_min(numbered) + 1 - F.size(F.array_distinct(numbered))
    names = ("gaps", *FAULTS, "illegal", "cost", "audit", "turns")
    (key,) = fresh(turns.select(*(F.lit(0).alias(name) for name in names)), chat)
    return planned.select(
        F.col("chat").alias(key),
        F.coalesce(spread, F.lit(0)).cast("bigint").alias("gaps"),
        *(F.col(f"plan.{name}").alias(name) for name in (*FAULTS, "illegal", "cost", "audit")),
        F.zip_with("plan.source", "plan.roles", repaired).alias("turns"),
    )
