"""Conversation repair against a plain search over all edits, on turns made up for the tests."""

import hashlib
import random

from blotter.llm import conversations as conv

AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_search(turns):
    """The least (cost, edits) over every edit sequence, found role by role without target strings."""
    best = {"": (0, "")}
    for turn in [*turns, None]:
        for _ in range(3):  # insertions may follow each other
            for last, (cost, edits) in list(best.items()):
                for role in AFTER[last].replace("s", ""):
                    best[role] = min(best.get(role, (10**9, "")), (cost + 2, edits + "I"))
        if turn is None:
            break
        after = {}
        for last, (cost, edits) in best.items():
            options = [(last, 3, "D")]
            if turn != "x":
                late = int(turn.isupper())
                options += [(role, late, "K") if turn.lower() == role else (role, 2 + late, "R") for role in AFTER[last] if role != "s" or turn.lower() == "s"]
            for role, more, edit in options:
                found = (cost + more, edits + edit)
                after[role] = min(after.get(role, found), found)
        best = after
    return min(v for k, v in best.items() if k in ("", "a"))


def test_edits_equal_a_plain_search():
    draw = random.Random(5)
    for n in [*range(8)] * 60 + [conv.PIECE - 1, conv.PIECE, conv.PIECE + 1, 150]:
        turns = "".join(draw.choice("suaUAxoO" if n < 8 else "uauauaUAxs") for _ in range(n))
        assert conv.cheapest_edits(turns) == plain_search(turns), turns


def test_repaired_turns_and_counts(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 4, "user", "Well"), (1, None, None, " \t"),
        (2, 0, "assistant", "Yes."), (2, 0, "assistant", "Yes."), (3, 7, "user", None), (None, 2, "user", "Alone?"), (None, 3, "assistant", "No!"),
    ]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn int, role string, text string, audit string")
    found = {r["conv_id"]: r for r in conv.repair_conversations(turns).collect()}
    one = found[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (2, 1, 1, 1, 3)
    # Without the blank and the repeated turn: system, user, user (cut short).
    assert (one["audit"], one["cost"]) == ("DKKDR", 9)
    assert [(t["role"], t["text"]) for t in one["repaired"]] == [("system", "Be kind."), ("user", "Hello."), ("assistant", "Well")]
    assert (found[2]["audit"], found[2]["cost"], found[2]["duplicate"]) == ("IKD", 5, 1)
    assert (found[3]["audit"], found[3]["repaired"], found[3]["gaps"]) == ("D", [], 0)
    assert found[None]["audit"] == "KK" and len(found) == 4
    digests = {r["conv_id"]: r["repaired_sha256"] for r in conv.repair_digests(turns).collect()}
    assert digests[1] == hashlib.sha256(b"system:Be kind.\nuser:Hello.\nassistant:Well").hexdigest()
    assert digests[3] == hashlib.sha256(b"").hexdigest()
    assert conv.repair_conversations(turns.limit(0)).count() == 0


def test_a_long_conversation_is_repaired_whole(spark):
    turns = spark.range(3000).selectExpr("1L conv_id", "id turn", "IF(id % 100 = 7 OR id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    row = conv.repair_conversations(turns).first()
    assert row["cost"] == 2 * 30 and row["audit"].count("R") == 30 and len(row["repaired"]) == 3000
