"""Repair the structure of conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then user and assistant turns in
alternation. Turns are kept, deleted, given another role, or inserted. All ways to do this form a
lattice: a node says how many turns are dealt with and which role came last. Two Dijkstra searches
run in it, one from the start and one back from the ends. Once no cheaper way can be left, every
edge where they cross at the least cost is known, and the walk along those whose edit letters come
first is the repair.

Spark finds the faults and puts the result together. Only two letters per turn go to Python.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cashcast.llm.tables import WORD

RENAME, DELETE, INSERT, FINISH = 3, 4, 3, 3

#: Last role so far: none, system, user, assistant. A conversation may end after none or assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (NONE, ASSISTANT)
#: What may follow, by the first letter of the role.
FOLLOWS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The role that an inserted or renamed turn gets.
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Second letter of a turn's code: fine, cut off, or to be deleted.
FINE, CUT, GOES = ".", "-", "x"

Node = tuple[int, int]


def _onward(codes: str, node: Node) -> list[tuple[str, int, Node]]:
    """Edits that are possible at a node, in the order of their letters: letter, cost and next node."""
    at, last = node
    inserted = ("I", INSERT, (at, DUE[last]))
    if 2 * at == len(codes):
        return [inserted]
    role, state = codes[2 * at], codes[2 * at + 1]
    edits = [("D", DELETE, (at + 1, last)), inserted]
    if state != GOES:
        more = FINISH if state == CUT else 0
        if role in FOLLOWS[last]:
            edits.append(("K", more, (at + 1, FOLLOWS[last][role])))
        edits.append(("R", RENAME + more, (at + 1, DUE[last])))
    return edits


def _back(codes: str, node: Node) -> list[tuple[int, Node]]:
    """Costs and nodes from which one edit leads to this node."""
    at, _ = node
    before = [(place, last) for place in (at - 1, at) if place >= 0 for last in range(4)]
    return [(cost, b) for b in before for _, cost, to in _onward(codes, b) if to == node]


@lru_cache(maxsize=1 << 14)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """Least cost, and of all edits that cost as much the letters that come first.

    ``codes`` has two letters per turn: the role's first, and whether the turn is fine, cut off or must go.
    """
    start, turns = (0, NONE), len(codes) // 2
    ahead, behind = {start: 0}, {(turns, last): 0 for last in ENDS}
    # Keeping a turn may cost nothing, so of equal costs the node that others build on comes first.
    forward, reverse = [(0, 0, start)], [(0, -turns, node) for node in behind]
    done_ahead, done_behind = set(), set()
    best = min((cost for node, cost in ahead.items() if node in behind), default=None)
    while forward and reverse and (best is None or forward[0][0] + reverse[0][0] <= best):
        if forward[0][0] <= reverse[0][0]:
            cost, _, node = heappop(forward)
            if node in done_ahead:
                continue
            done_ahead.add(node)
            for _, more, to in _onward(codes, node):
                if cost + more < ahead.get(to, cost + more + 1):
                    ahead[to] = cost + more
                    heappush(forward, (cost + more, to[0], to))
                if to in behind and (best is None or cost + more + behind[to] < best):
                    best = cost + more + behind[to]
        else:
            cost, _, node = heappop(reverse)
            if node in done_behind:
                continue
            done_behind.add(node)
            for more, to in _back(codes, node):
                if cost + more < behind.get(to, cost + more + 1):
                    behind[to] = cost + more
                    heappush(reverse, (cost + more, -to[0], to))
                if to in ahead and (best is None or cost + more + ahead[to] < best):
                    best = cost + more + ahead[to]

    def crosses(node: Node, more: int, to: Node) -> bool:
        return to in done_behind and ahead[node] + more + behind[to] == best

    # From the crossings back to the start: nodes that lie on a cheapest way.
    leads = {(turns, last) for last in ENDS if (turns, last) in done_ahead and ahead[turns, last] == best}
    leads |= {node for node in done_ahead if any(crosses(node, more, to) for _, more, to in _onward(codes, node))}
    new = list(leads)
    while new:
        node = new.pop()
        for more, before in _back(codes, node):
            if before in done_ahead and before not in leads and ahead[before] + more == ahead[node]:
                leads.add(before)
                new.append(before)

    # The letters so far fix the node, so the first possible letter is right each time.
    letters, node, spent = [], start, 0
    while not (node[0] == turns and node[1] in ENDS and spent == best):
        for letter, more, to in _onward(codes, node):
            on_way = to in leads and spent + more == ahead[to]
            if on_way or (to in done_behind and spent + more + behind[to] == best):
                break
        letters.append(letter)
        node, spent = to, spent + more
    return best, "".join(letters)


def _turns(codes: str, edits: str) -> list[dict]:
    """The repaired turns: which turn each one comes from and its role; null for an insertion and for a kept role."""
    at, last, turns = 0, NONE, []
    for letter in edits:
        if letter != "D":
            last = FOLLOWS[last][codes[2 * at]] if letter == "K" else DUE[last]
            turns.append({"at": None if letter == "I" else at, "role": None if letter == "K" else ROLES[last]})
        at += letter != "I"
    return turns


_PLAN = pa.struct([("cost", pa.int64()), ("edits", pa.string()), ("turns", pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())])))])


def _plans(codes: pa.Array) -> pa.Array:
    found = [(c, *cheapest_edits(c)) for c in codes.to_pylist()]
    return pa.array([{"cost": cost, "edits": edits, "turns": _turns(c, edits)} for c, cost, edits in found], _PLAN)


def _both(a: Column, b: Column) -> Column:
    return F.concat(a, b)


def _count(turns: Column, fault: str) -> Column:
    return F.size(F.filter(turns, lambda t: t["fault"] == fault)).cast("long")


def repair_conversations(rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Faults of each conversation and its repaired turns, one row per conversation.

    Turns are read by number, null first, and those with one number by role and text; a null role
    or text is one space. The first fault of a turn counts: blank (no word), duplicate (role and text
    occur earlier) or truncated (the last word doesn't end in ``.``, ``!`` or ``?``). Also counted are
    gaps in the numbers and illegal neighbours, whose roles may not follow each other.

    Keeping a turn is free; another role costs 3, deletion 4, and an inserted empty turn 3. Blank and
    duplicate turns have to go, and a truncated one that stays costs 3 more. ``cost`` is the least sum,
    ``audit`` has the first letter of each edit (Keep, Rerole, Delete, Insert) and ``repaired`` the roles
    and texts. Of equally cheap repairs the one whose audit sorts first is taken. Rows with a null id
    form a conversation. Other columns are not used. A conversation is one row of the result, so it is
    put together by one task.
    """
    names = ("id", "turn", "role", "text")
    rows = rows.select(*(F.col(c).alias(n) for c, n in zip((id_column, turn_column, role_column, text_column), names, strict=True)))
    rows = rows.fillna(" ", ["role", "text"]).repartition("id")
    earlier = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn")) > 1
    whole = r"[.!?][\x20\x09-\x0D]*\z"
    fault = F.when(~F.col("text").rlike(WORD), "blank").when(F.col("again"), "duplicate").when(~F.col("text").rlike(whole), "truncated")
    rows = rows.withColumn("again", earlier).withColumn("fault", fault)
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "again", "fault")))
    talks = rows.groupBy("id").agg(turns.alias("turns"))

    first = F.transform("turns", lambda t: F.substring(t["role"], 1, 1))
    first = F.transform(first, lambda r: F.when(r.isin("s", "u", "a"), r).otherwise("?"))
    state = F.transform("turns", lambda t: F.when(t["fault"].isNull(), FINE).when(t["fault"] == "truncated", CUT).otherwise(GOES))
    numbers = F.filter(F.transform("turns", lambda t: t["turn"]), lambda n: n.isNotNull())
    talks = talks.withColumns({"first": first, "state": state, "numbers": numbers})
    plan = F.arrow_udf(_plans, "struct<cost: long, edits: string, turns: array<struct<at: int, role: string>>>")
    talks = talks.withColumn("plan", plan(F.array_join(F.zip_with("first", "state", _both), "")))

    neighbours = F.zip_with(F.slice("first", 1, F.size("first") - 1), F.slice("first", 2, F.size("first") - 1), _both)
    gaps = F.array_max("numbers") - F.array_min("numbers") + 1 - F.size(F.array_distinct("numbers"))

    def repaired(t: Column) -> Column:
        source = F.get("turns", t["at"])
        return F.struct(F.coalesce(t["role"], source["role"]).alias("role"), F.coalesce(source["text"], F.lit("")).alias("text"))

    return talks.select(
        F.col("id").alias(id_column),
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *(_count(F.col("turns"), f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.size(F.filter(neighbours, lambda n: ~n.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.col("plan.cost").alias("cost"),
        F.col("plan.edits").alias("audit"),
        F.transform("plan.turns", repaired).alias("repaired"),
    )
