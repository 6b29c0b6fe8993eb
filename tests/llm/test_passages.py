"""Repeated passages against a direct count of all windows. All texts are made up."""

import random
from collections import Counter

import pytest

from millrace.llm import passages
from millrace.llm.passages import cut_repeated_passages, occurrences


def plain_cut(rows, window):
    texts = [(t or "").encode().split() for _, t in rows]
    seen = Counter(tuple(w[i:i + window]) for w in texts for i in range(len(w) - window + 1))
    out = []
    for (key, _), w in zip(rows, texts):
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((key, b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_bytes", [400, 1 << 20])
def test_same_as_counting_all_windows(spark, shard_bytes):
    rng = random.Random(5)
    words = ["É", "a", "a,", "b\x1cb", "x y"] + [f"w{i}" for i in range(60)]
    text = lambda n: [rng.choice(words) for _ in range(n)]
    shared = [text(n) for n in (34, 35, 36, 70, 200)]
    rows = []
    for i in range(40):
        parts = [text(rng.randrange(60)), rng.choice(shared), text(rng.randrange(5)), rng.choice([[], *shared])]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p)))
    rows += [(100, "to " * 35), (101, "so " * 36), (102, "go on " * 40), (103, None), (104, ""), (105, " \n"),
             (None, " ".join(text(50))), (0, rows[0][1]), (107, " " + rows[1][1] + "\r\n")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, shard int, found int")
    got = sorted((tuple(r) for r in cut_repeated_passages(docs, shard_bytes=shard_bytes).collect()), key=str)
    assert got == plain_cut(rows, 35)


def test_common_phrases_are_counted_from_two_entries_a_shard(spark, monkeypatch):
    counted, repeated = [], passages.repeated
    monkeypatch.setattr(passages, "repeated", lambda found: counted.append(found) or repeated(found))
    common = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(i, f"{common} end{i}") for i in range(50)], "doc_id long, text string")
    assert {r.n_removed for r in cut_repeated_passages(docs).collect()} == {40}
    phrases = Counter((r.shard, phrase) for r in counted[0].collect() for phrase in r.found)
    assert max(phrases.values()) == 2


def test_no_rows(spark):
    assert cut_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_occurrences_are_whole_words():
    assert occurrences(["a b c a  b", "xa b", None, "a b a b"], ["a b", "b c a"]) == [[0, 1, 3], [], [], [0, 2]]
