"""Conversation repair against all possible edits, and on odd rows. All turns are made up for the tests."""

import functools
import hashlib
import random
import re

from lakeloom.llm.turn_repair import cheapest_edits, conversation_digests, plan_repairs, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, audit string"


def cheapest_of_all(turns):
    """Every repair with at most two insertions in a row, tried out."""
    costs = {"": 0, "t": 5}

    @functools.lru_cache(None)
    def best(at, roles, inserted):
        found = [(0, "")] if at == len(turns) and roles in ("", "a") else []
        follows = "a" if roles == "u" else "u"
        edits = [("I", 5, at, follows)] if inserted < 2 else []
        if at < len(turns):
            role, fault = turns[at]
            edits.append(("D", 2, at + 1, roles))
            if fault in costs:
                edits.append(("R", 1 + costs[fault], at + 1, follows))
                if role == follows or role == "s" and roles == "":
                    edits.append(("K", costs[fault], at + 1, role))
        for letter, cost, then, last in edits:
            rest = best(then, last, inserted + 1 if letter == "I" else 0)
            if rest:
                found.append((cost + rest[0], letter + rest[1]))
        return min(found, default=None)

    return best(0, "", 0)


def test_equals_the_cheapest_of_all_repairs():
    pick = random.Random(5)
    for _ in range(4000):
        turns = [(pick.choice(["s", "u", "a", "u", "a", "x", ""]), pick.choice(["", "", "", "b", "d", "t"])) for _ in range(pick.randrange(10))]
        assert cheapest_edits(turns) == cheapest_of_all(turns), turns


def test_long_conversations_need_time_in_proportion():
    assert cheapest_edits([("ua"[i % 2], "") for i in range(20_000)]) == (0, "K" * 20_000)
    cost, edits = cheapest_edits([("u", "")] * 10_001)
    assert cost == 5_002 and edits == "D" + "KR" * 5_000


def repair(spark, rows):
    turns = spark.createDataFrame(rows, TURNS)
    plans = plan_repairs(turns)
    texts = repaired_turns(turns, plans)
    kept = {}
    for r in texts.orderBy("conv_id", "position").collect():
        kept.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    return {r.conv_id: tuple(r)[1:] for r in plans.collect()}, kept, {r.conv_id: r.sha256 for r in conversation_digests(texts).collect()}


def test_faults_edits_and_texts(spark):
    rows = [
        (1, 0, "system", "Be kind.", None), (1, 1, "user", "Hi!", None), (1, 3, "assistant", "Hello.", None),
        # A repeated row, a blank text and a missing answer.
        (2, 1, "user", "One?", "x"), (2, 1, "user", "One?", "x"), (2, 2, "assistant", " \n", None), (2, 5, "assistant", "cut off", None),
        (3, None, "user", None, None), (3, None, None, "Who?", None),
        (None, 1, "user", "Lost.", None), (None, 2, "user", "Found.", None),
    ]
    plans, kept, digests = repair(spark, rows)
    # gaps, blank, duplicate, truncated, illegal, cost, edits
    assert plans[1] == (1, 0, 0, 0, 0, 0, "KKK")
    assert plans[2] == (2, 1, 1, 1, 2, 8, "DDDD")
    assert plans[3] == (0, 1, 0, 0, 1, 4, "DD")
    assert plans[None] == (0, 0, 0, 0, 1, 1, "KR")
    assert kept[1] == [("K", "system", "Be kind."), ("K", "user", "Hi!"), ("K", "assistant", "Hello.")]
    # Ties in a turn number go by role and text.
    assert kept[None] == [("K", "user", "Lost."), ("R", "assistant", "Found.")]
    assert 3 not in kept and 3 not in digests
    for conversation, turns in kept.items():
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for _, role, _ in turns))
        said = "\n".join(f"{role}:{text}" for _, role, text in turns)
        assert digests[conversation] == hashlib.sha256(said.encode()).hexdigest()


def test_truncated_turns_and_empty_tables(spark):
    truncated = [(1, i, role, "no end", None) for i, role in enumerate(["user", "assistant"])]
    plans, kept, _ = repair(spark, truncated)
    assert plans[1][5:] == (4, "DD") and not kept
    assert repair(spark, []) == ({}, {}, {})
    # Many turns without an end stay, as one insertion is cheaper than to delete them all.
    turns = [("u", "t"), ("a", "t")] + [("a", ""), ("u", ""), ("a", "")] * 3
    assert cheapest_edits(turns) == cheapest_of_all(turns)
