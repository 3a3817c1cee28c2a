"""Repairs against a search that carries whole audit strings.  All turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

from quarry.llm import chat_repair
from quarry.llm.chat_repair import conversation_digests, repair_conversations

NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def insertions(best):
    """States with up to two more inserted turns."""
    found = dict(best)
    for _ in range(2):
        for state, (cost, audit) in list(found.items()):
            new = (cost + 2, audit + "I")
            found[NEXT[state]] = min(found.get(NEXT[state], new), new)
    return found


def cheapest(codes):
    """Cost and audit for codes as the search reads them, all strings kept."""
    best = {"": (0, "")}
    for code in codes:
        found = {}
        for state, (cost, audit) in insertions(best).items():
            options = [(state, cost + 3, "D")]
            if code != "-":
                role, late = code.lower(), code.isupper()
                options.append((NEXT[state], cost + 2 + late, "R"))
                if role == NEXT[state] or role == "s" and not state:
                    options.append((role, cost + late, "K"))
            for after, total, edit in options:
                found[after] = min(found.get(after, (total, audit + edit)), (total, audit + edit))
        best = found
    return min(v for k, v in insertions(best).items() if k in ("", "a"))


def test_halves_meet_at_the_first_of_the_cheapest_repairs():
    draw = random.Random(5)
    for _ in range(1500):
        codes = "".join(draw.choices("suaxSUAX-", (2, 8, 8, 1, 1, 2, 2, 1, 3), k=draw.randrange(12)))
        assert chat_repair.edits_between(codes + ".", 0, 0)[:2] == cheapest(codes), codes


def test_long_and_odd_conversations(spark):
    draw = random.Random(6)
    rows = [(1, i, draw.choice(["user", "assistant", "user", "system"]), draw.choice([f"t{i}.", f"t{i}", f"t{i}!\n ", " "]), "x")
            for i in range(9000)]
    rows += [(2, None, "user", "Hi.", "x"), (2, 5, "assistant", "Yes?", "x"), (2, 8, "assistant", "Yes?", "x"), (2, 8, None, "So.", "x"),
             (3, 0, None, None, "x"), (None, 0, "user", "a.", "x"), (4, 1, "user", "long " * 50_000 + ".", "x"), (4, 2, "assistant", "b", "x")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, place string")
    report, turns = repair_conversations(table)
    found = {r.conv_id: r for r in report.collect()}
    codes = "".join("-" if not t.strip() else r[0] if t.strip()[-1] in ".!" else r[0].upper() for c, _, r, t, _ in rows if c == 1)
    assert (found[1].cost, found[1].audit) == cheapest(codes)
    assert found[1].gaps == 0 and found[1].blank == codes.count("-") and found[1].truncated == sum(map(str.isupper, codes))
    roles = [r[2][0] for r in rows[:9000]]
    assert found[1].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    kept = sorted(turns.where("conv_id = 2").collect(), key=lambda r: (r.place, r.step))
    # In order: user, assistant, the turn without a role, and the repeated one, which goes like the former.
    assert [(r.role, r.text) for r in kept] == [("user", "Hi."), ("assistant", "Yes?")]
    assert tuple(found[2])[1:] == (2, 0, 1, 0, 2, 6, "KKDD")
    assert (found[3].blank, found[3].cost, found[3].audit) == (1, 3, "D")
    assert (found[None].cost, found[None].audit) == (2, "KI")
    assert (found[4].truncated, found[4].cost, found[4].audit) == (1, 1, "KK")
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(turns).collect()}
    lines = [f"{r.role}:{r.text}" for r in sorted(turns.where("conv_id = 1").collect(), key=lambda r: (r.place, r.step))]
    assert digests[1] == sha256("\n".join(lines).encode()).hexdigest() and 3 not in digests
    assert [line[0] for line in lines] == list("ua" * (len(lines) // 2)) or lines[0][0] == "s"


def test_empty_table(spark):
    report, turns = repair_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))
    assert report.collect() == [] and turns.collect() == []
