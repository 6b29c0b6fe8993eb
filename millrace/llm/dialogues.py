"""Repair of conversations: the fewest edits that leave well-formed turns, found by Knuth's lightest derivation.

A well-formed conversation is empty, or has turns of user and assistant in alternation, from a user to an assistant, perhaps behind
a system message. Edits keep a message, give it another role, delete it or insert an empty one.

*Repair items* say: "the last ``done`` messages can be completed after a message of this role, at this cost". A deduction joins the
edit of one message to a repair of the messages behind it, and gives an item for one message more. Its weight grows with it, in the
order (cost, messages done), and a lighter repair behind gives a lighter one before. For such superior functions it is enough
to keep an agenda and always to finalise its lightest item: no later deduction can make it lighter. The search is over when the item
for the whole conversation is finalised. Equal costs are told apart by the audit, the initials of the edits in order. An edit and
an item leave only one item behind, so the first initial decides.

Messages arrive sorted, in two copies: first without texts, for the search, then with them, to be edited as they pass. A task
holds a few bytes for each message of the conversation at hand, and one batch of texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from millrace.llm.words import slices
from millrace.session import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, CUT_COST = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
#: What stands before the next message: nothing, a system, user or assistant message. From each the initials that may follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWERS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
LEADERS = {state: [(before, initial) for before, next_ in FOLLOWERS.items() for initial, after in next_.items() if after == state]
           for state in FOLLOWERS}
#: Initials of neighbours that are in order.
LEGAL = {"su", "ua", "au"}
#: Messages that are searched together; between them only the weights of four items are kept.
BLOCK_MESSAGES = 1 << 12

#: A message as the search sees it: initial of its role, whether it must go, whether it is cut off.
Message = tuple[str | None, bool, bool]


def lightest_items(messages: list[Message], behind: dict[int, int], goals: set[int]) -> tuple[dict[int, int], list[list[str]]]:
    """Costs of the ``goals`` before ``messages``, and the first edit of every item by messages done and state.

    ``behind`` has the costs of the items behind the last of ``messages``.
    """
    agenda: list[tuple[int, int, str, int]] = []
    for state, cost in behind.items():
        heappush(agenda, (cost, 0, "", state))
    edits, found = [[""] * len(FOLLOWERS) for _ in range(len(messages) + 1)], {}
    final = [[False] * len(FOLLOWERS) for _ in edits]
    while len(found) < len(goals):
        cost, done, edit, state = heappop(agenda)
        if final[done][state]:
            continue
        final[done][state], edits[done][state] = True, edit
        if done == len(messages):
            if state in goals:
                found[state] = cost
        else:
            own, must_go, cut = messages[-1 - done]
            heappush(agenda, (cost + DELETE_COST, done + 1, DELETE, state))
            for before, initial in LEADERS[state] if not must_go else ():
                if initial == own:
                    heappush(agenda, (cost + CUT_COST * cut, done + 1, KEEP, before))
                elif initial in ROLES:
                    heappush(agenda, (cost + REROLE_COST + CUT_COST * cut, done + 1, REROLE, before))
        for before, initial in LEADERS[state]:
            if initial in ROLES:
                heappush(agenda, (cost + INSERT_COST, done, INSERT, before))
    return found, edits


def cheapest_repair(messages: list[Message], block: int = BLOCK_MESSAGES) -> tuple[int, list[tuple[str, str | None]]]:
    """The cost of the cheapest repair, and its edits in order, each with the initial of the role that it leaves."""
    starts = list(range(0, len(messages), block)) or [0]
    costs, edits = {NOTHING: 0, ASSISTANT: 0}, []
    for start in reversed(starts):
        first = start == 0
        costs, own = lightest_items(messages[start:start + block], costs, {NOTHING} if first else set(FOLLOWERS))
        edits.append(own)
    state, out = NOTHING, []
    for start, own in zip(starts, reversed(edits)):
        done = len(own) - 1
        while edit := own[done][state]:
            initial = None
            if edit == KEEP:
                initial = messages[start + len(own) - 1 - done][0]
            elif edit != DELETE:
                initial = next(x for x in FOLLOWERS[state] if x in ROLES)
            state = FOLLOWERS[state][initial] if initial else state
            done -= edit != INSERT
            out.append((edit, initial))
    return costs[NOTHING], out


def sorted_twice(rows: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """All messages by conversation and turn, first without texts, then with them."""
    seen = r"[^\x20\x09-\x0D]"
    role, text = F.col(role), F.coalesce(text, F.lit(""))
    place = [F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), F.xxhash64(role, F.lit(0), text).alias("same")]
    marks = rows.select(*place, F.lit(False).alias("filled"), F.substring(role, 1, 1).alias("role"), F.lit("").alias("text"),
                        (~text.rlike(seen)).alias("blank"), (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"))
    texts = rows.select(*place, F.lit(True).alias("filled"), role.alias("role"), text.alias("text"),
                        F.lit(False).alias("blank"), F.lit(False).alias("cut"))
    order = ["key", "filled", "turn", "same"]
    columns = [*order, "role", "blank", "cut", "text"]
    return marks.unionByName(texts).select(columns).repartition("key").sortWithinPartitions(*order)


def with_repairs(rows: DataFrame, schema: str, output: Callable[[object, dict, list, Iterator], Iterator[tuple]],
                 key: str, turn: str, role: str, text: str) -> DataFrame:
    """Repair every conversation and write what ``output`` makes of its key, faults, edits and messages."""
    ship_package(rows.sparkSession)
    kind = rows.schema[key].dataType
    names = ["key", *[c.split()[0] for c in schema.split(", ")]]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in slices(batches) for row in zip(*[c.to_pylist() for c in batch.columns]))
        made, size = [], 0
        for own_key, own in groupby(stream, key=itemgetter(0)):
            copies = groupby(own, key=itemgetter(1))
            faults, messages = examined(next(copies)[1])
            faults["cost"], edits = cheapest_repair(messages)
            texts = ((r[4], r[7]) for r in next(copies)[1])
            for row in output(own_key, faults, edits, repaired(edits, texts)):
                made.append(row)
                size += 64 + sum(len(x) for x in row if isinstance(x, str))
                if size > 1 << 22:
                    yield batch_of(made)
                    made, size = [], 0
        if made:
            yield batch_of(made)

    def batch_of(made: list[tuple]) -> pa.RecordBatch:
        first, *others = zip(*made)
        return pa.record_batch([pa.array(first, to_arrow_type(kind)), *map(pa.array, others)], names)

    found = sorted_twice(rows, key, turn, role, text).mapInArrow(task, f"key {kind.simpleString()}, {schema}")
    return found.withColumnRenamed("key", key)


def examined(rows: Iterator[tuple]) -> tuple[dict[str, int], list[Message]]:
    """Counts of the faults of a conversation, and its messages for the search."""
    faults = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
    messages: list[Message] = []
    seen: set[int] = set()
    first = last = None
    turns = 0
    for _, _, turn, same, initial, blank, cut, _ in rows:
        if turn is not None and turn != last:
            first, last, turns = turn if first is None else first, turn, turns + 1
        fault = "blank" if blank else "duplicate" if same in seen else "truncated" if cut else None
        seen.add(same)
        if fault:
            faults[fault] += 1
        if messages and f"{messages[-1][0]}{initial}" not in LEGAL:
            faults["illegal"] += 1
        messages.append((initial, fault in ("blank", "duplicate"), fault == "truncated"))
    faults["gaps"] = last - first + 1 - turns if turns else 0
    return faults, messages


def repaired(edits: list[tuple[str, str | None]], texts: Iterator[tuple[str | None, str]]) -> Iterator[tuple[str, str, str]]:
    """``(edit, role, text)`` of every message that the edits leave."""
    for edit, initial in edits:
        role, text = (ROLES[initial], "") if edit == INSERT else next(texts)
        if edit != DELETE:
            yield edit, ROLES[initial] if edit == REROLE else role, text


def repaired_messages(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                      text: str = "text") -> DataFrame:
    """The messages of all conversations after the cheapest repair: ``(key, turn, role, text, edit)``, turns from 0.

    Blank messages and repeats of an earlier one go. Messages without a turn come first; equal turns are in a fixed order.
    A null text is blank; a message without a role gets one or goes. Null keys make one conversation.
    """
    def output(own_key: object, faults: dict, edits: list, messages: Iterator) -> Iterator[tuple]:
        return ((own_key, place, role, text, edit) for place, (edit, role, text) in enumerate(messages))

    return with_repairs(rows, "turn long, role string, text string, edit string", output, key, turn, role, text)


def repair_report(rows: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                  text: str = "text") -> DataFrame:
    """One row for each conversation: its faults, the cost and audit of the repair, and the SHA-256 of the repaired messages.

    Faults: ``gaps`` (turns missing between the first and the last), ``blank``, ``duplicate`` and ``truncated`` messages (the
    first that holds counts), ``illegal`` (neighbours out of order). The hash is that of ``role:text``, joined by line breaks. Odd
    rows are treated as by :func:`repaired_messages`.
    """
    def output(own_key: object, faults: dict, edits: list, messages: Iterator) -> Iterator[tuple]:
        digest = hashlib.sha256()
        for place, (_, role, text) in enumerate(messages):
            digest.update(f"{chr(10) * (place > 0)}{role}:{text}".encode())
        yield own_key, *faults.values(), "".join(edit for edit, _ in edits), digest.hexdigest()

    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    return with_repairs(rows, f"{counts}, audit string, repaired_sha256 string", output, key, turn, role, text)
