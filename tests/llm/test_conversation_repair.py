"""Conversation repair against an exhaustive search; all conversations are made up for the tests."""

import random
from functools import lru_cache

from cashcast.llm.conversation_repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit int"


def exhaustive(codes):
    """Least cost and first letters, by trying every edit at every place, with at most three insertions in a row."""
    turns = [(codes[i], codes[i + 1]) for i in range(0, len(codes), 2)]

    @lru_cache(None)
    def rest(at, roles, inserted):
        last = roles[-1:]
        found = [(0, "")] if at == len(turns) and last in ("", "a") else []
        ways = [("I", 3, r, at) for r in "ua" if inserted < 3]
        if at < len(turns):
            role, state = turns[at]
            ways.append(("D", 4, "", at + 1))
            if state != "x":
                more = 3 if state == "-" else 0
                ways += [("K", more, role, at + 1)] + [("R", 3 + more, r, at + 1) for r in "ua"]
        for letter, cost, role, to in ways:
            if role and last + role not in ("s", "u", "su", "ua", "au"):
                continue
            more, letters = rest(to, role or last, inserted + 1 if letter == "I" else 0)
            found.append((cost + more, letter + letters))
        return min(found, default=(10**9, ""))

    return rest(0, "", 0)


def test_two_searches_find_the_first_cheapest_edits():
    rng = random.Random(5)
    for n in [0, 1, 2, 3, 4, 5, 6, 7, 12] * 120:
        codes = "".join(rng.choice("ssuuuaaa?") + rng.choice("...-x") for _ in range(n))
        assert cheapest_edits(codes) == exhaustive(codes), codes


def test_long_conversation():
    edits = cheapest_edits("u.a." * 5000 + "u.")
    assert edits == (3, "K" * 10001 + "I")


def repaired(spark, rows):
    return {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}


def test_faults_and_repair(spark):
    found = repaired(spark, [
        (1, 0, "system", "Be kind.", 7), (1, 1, "user", "Hi.", 7), (1, 2, "assistant", "Hello! \n", 7),
        (2, 5, "user", "One?", 7), (2, 5, "user", "One?", 7), (2, 8, "assistant", "cut off", 7), (2, 9, "assistant", " \t", 7),
        (3, None, None, None, None),
        (None, 1, "user", "No id.", 7), (None, 0, "assistant", "ok", 7),
        (4, 1, "user", "same", 7), (4, 1, "user", "same", 7),
    ])
    whole = found[1]
    assert (whole.gaps, whole.blank, whole.duplicate, whole.truncated, whole.illegal, whole.cost, whole.audit) == (0, 0, 0, 0, 0, 0, "KKK")
    assert [tuple(t) for t in whole.repaired] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello! \n")]
    faulty = found[2]
    assert (faulty.gaps, faulty.blank, faulty.duplicate, faulty.truncated, faulty.illegal) == (2, 1, 1, 1, 2)
    assert (faulty.cost, faulty.audit) == (11, "KDKD")
    assert [tuple(t) for t in faulty.repaired] == [("user", "One?"), ("assistant", "cut off")]
    blank = found[3]
    assert (blank.gaps, blank.blank, blank.cost, blank.audit, blank.repaired) == (0, 1, 4, "D", [])
    assert found[None].audit == "DKI" and found[None].cost == 7
    # The second of two equal turns is the duplicate, also when both are cut off.
    assert (found[4].audit, found[4].cost, found[4].truncated, found[4].duplicate) == ("DD", 8, 1, 1)


def test_no_rows(spark):
    assert repaired(spark, []) == {}
