"""Repair of made-up conversations."""

import hashlib
import random

from cropcost.llm import conversations


def test_runs_and_single_turns_are_repaired_alike():
    draw = random.Random(2)
    for _ in range(200):
        runs = []
        for _ in range(draw.randint(1, 8)):
            symbol = draw.randrange(16)
            if not runs or runs[-1][0] != symbol:
                runs.append((symbol, draw.choice([1, 2, 3, 9, 40])))
        cost, letters = conversations.plan(runs)
        assert (cost, letters) == conversations.plan([(symbol, 1) for symbol, n in runs for _ in range(n)])
        assert sum(letters.count(x) for x in "DKR") == sum(n for _, n in runs)


def test_long_run():
    cost, letters = conversations.plan([(1, 100_001)])  # a user who is never answered
    assert cost == 3 * 50_001 and len(letters) >= 100_001


def test_worked_example(spark):
    rows = [
        # An answer is missing, a turn is repeated, and the last one breaks off.
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "user", "Rain today?"), (1, 2, "user", "Rain today?"), (1, 5, "assistant", "It may"),
        (2, None, None, None), (2, None, "tool", "x"), (None, 1, "user", "Lost."),
        (3, 1, "user", "Hi!"), (3, 2, "assistant", "Hi!\n"),
    ]
    turns = spark.createDataFrame([(*r, "kept") for r in rows], "id int, nr int, role string, text string, audit string").repartition(3)
    names = {"conversation": "id", "turn": "nr"}
    audits = conversations.audit(turns, **names)
    found = {r.id: tuple(r)[1:] for r in audits.collect()}
    # Of two edits of equal cost, inserting the answer comes before giving a turn to another role.
    assert found == {
        1: (2, 0, 1, 1, 2, 10, "KKIKDK"),
        2: (0, 1, 0, 1, 1, 8, "DD"),
        3: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = conversations.repair(turns, audits, **names)
    lines = {}
    for r in repaired.collect():
        lines.setdefault(r.id, []).append(f"{r.role}:{r.text}")
    assert lines == {
        1: ["system:Be kind.", "user:Hello.", "assistant:", "user:Rain today?", "assistant:It may"], 3: ["user:Hi!", "assistant:Hi!\n"],
    }
    digests = {r.id: r.sha256 for r in conversations.digests(repaired, "id").collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    audits = conversations.audit(turns)
    assert audits.collect() == []
    assert conversations.digests(conversations.repair(turns, audits)).collect() == []
