"""Repairs of conversations against a search through all edits. All messages are made up."""

import hashlib
import random
import re
from itertools import product

import pytest

from millrace.llm.dialogues import cheapest_repair, repair_report, repaired_messages

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def all_repairs(messages, most_inserts=3):
    """Every audit that gives well-formed roles, by brute force, with its cost."""
    n = len(messages)
    for size in range(n, n + most_inserts + 1):
        for audit in product("DIKR", repeat=size):
            if sum(e != "I" for e in audit) != n:
                continue
            cost, at = 0, 0
            choices = []
            for edit in audit:
                cost += COSTS[edit]
                if edit == "I":
                    choices.append("ua")
                    continue
                initial, must_go, cut = messages[at]
                at += 1
                if edit == "D":
                    continue
                if must_go:
                    break
                cost += cut
                choices.append("ua" if edit == "R" else initial or "-")
            else:
                if any(re.fullmatch("(s?(ua)+)?", "".join(roles)) for roles in product(*choices)):
                    yield cost, "".join(audit)


def test_cheapest_of_all_repairs():
    rng = random.Random(4)
    for _ in range(150):
        messages = [(rng.choice(["s", "u", "a", "u", "a", None, " "]), rng.random() < 0.15, rng.random() < 0.2)
                    for _ in range(rng.randrange(5))]
        messages = [(i, gone, cut and not gone) for i, gone, cut in messages]
        expected = min(all_repairs(messages))
        for block in (1, 2, 1000):
            cost, edits = cheapest_repair(messages, block)
            assert (cost, "".join(e for e, _ in edits)) == expected, (messages, block)


def test_blocks_do_not_change_long_repairs():
    rng = random.Random(8)
    messages = [(rng.choice("uasua"), rng.random() < 0.1, False) for _ in range(3000)]
    assert cheapest_repair(messages, 7) == cheapest_repair(messages, 5000)


def test_messages_and_report(spark):
    rows = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi!", "x"), (1, 1, "user", "Hi!", "x"), (1, 3, "assistant", "Hel", "x"),
        (2, None, "assistant", "Yes.", "x"), (2, 5, "user", None, "x"), (2, 5, None, "Well.", "x"),
        (3, 2, "user", " \n", "x"), (None, 1, "user", "a?", "x"), (None, 2, "assistant", "b. \n", "x"),
    ]
    docs = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, same string")
    sha = lambda *messages: hashlib.sha256("\n".join(messages).encode()).hexdigest()
    found = {r[0]: tuple(r)[1:] for r in repair_report(docs).collect()}
    assert found[1] == (1, 0, 1, 1, 1, 4, "KKDK", sha("system:Be brief.", "user:Hi!", "assistant:Hel"))
    assert found[3] == (0, 1, 0, 0, 0, 3, "D", sha())
    assert found[None] == (0, 0, 0, 0, 0, 0, "KK", sha("user:a?", "assistant:b. \n"))
    cost, audit = found[2][5:7]
    assert (found[2][:3], cost, sorted(audit)) == ((0, 1, 0), 7, sorted("RDR")) and len(found) == 4
    kept = [tuple(r) for r in repaired_messages(docs).where("conv_id = 1").orderBy("turn").collect()]
    assert kept == [(1, 0, "system", "Be brief.", "K"), (1, 1, "user", "Hi!", "K"), (1, 2, "assistant", "Hel", "K")]


def test_no_rows(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair_report(none).collect() == [] and repaired_messages(none).collect() == []


@pytest.mark.parametrize("n", [1, 20_000])
def test_long_conversation(spark, n):
    rows = spark.range(2 * n).selectExpr("1 AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "id || '.' AS text")
    row = repair_report(rows).first()
    assert (row.cost, row.audit) == (0, "K" * 2 * n)
