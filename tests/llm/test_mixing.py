"""Mixing: targets against repeated sharing, limits and closeness of what is taken. All texts are made up."""

import random
from collections import Counter

import numpy as np
import pytest

from millrace.llm import mixing


def shared_again_and_again(sizes, weights, most):
    target, full = [0.0] * len(sizes), set()
    while True:
        left = sum(sizes) - sum(most * sizes[i] for i in full)
        open_weight = sum(w for i, w in enumerate(weights) if i not in full)
        target = [most * sizes[i] if i in full else left * weights[i] / open_weight for i in range(len(sizes))]
        above = {i for i in range(len(sizes)) if target[i] > most * sizes[i] * (1 + 1e-12)}
        if not above:
            return target
        full |= above


def test_targets():
    rng = random.Random(1)
    for _ in range(300):
        sizes = [rng.choice([0, 1, 10, 1000, rng.randrange(10**6)]) for _ in range(rng.randrange(1, 12))]
        weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
        if any(sizes):
            assert mixing.targets(sizes, weights) == pytest.approx(shared_again_and_again(sizes, weights, 3))


@pytest.mark.parametrize("size", [1, 2, 3, 64, 65, 1000])
def test_permutation(size):
    found = mixing.permuted(np.arange(size), size, 7)
    assert sorted(found.tolist()) == list(range(size))
    assert size < 60 or found.tolist() != mixing.permuted(np.arange(size), size, 8).tolist()


def documents(spark):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        source = rng.choice(["a"] * 12 + ["b", "c", "É", "z", None])
        rows.append((i % 890, " ".join(f"{i}_{k}" for k in range(rng.choice([1, 5, 90, 300, 1000]))), source))
    rows += [(5000, None, "a"), (5001, "", "only empty"), (None, "no key " * 30, "b"), (5002, "\n few\twords ", "tiny")]
    return spark.createDataFrame([(*r, "s", 3) for r in rows], "doc_id long, text string, source string, name string, id int")


@pytest.mark.parametrize("slots", [100, 1 << 16])
def test_taken_words(spark, slots):
    docs = documents(spark)
    rows = mixing.taken_words(docs, shard_slots=slots).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    taken, targets = Counter(), {}
    for r in rows:
        taken[r["source_size"], r["target"]] += r["taken"]
        targets[r["source_size"], r["target"]] = r["target"]
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 0.05 * target + 200
    again = mixing.taken_words(docs, shard_slots=slots).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mixture_has_the_taken_words(spark):
    docs = documents(spark)
    mixture = mixing.mixed_documents(docs)
    assert mixture.columns == docs.columns
    words = Counter(w for r in mixture.collect() for w in r["text"].split() if "_" in w)
    assert max(words.values()) == 3
    per_doc = Counter()
    for w, n in words.items():
        per_doc[int(w.split("_")[0]) % 890] += n
    expected = Counter()
    for r in mixing.taken_words(docs).collect():
        if r["doc_id"] is not None and r["doc_id"] < 890 and r["taken"]:
            expected[r["doc_id"]] += r["taken"]
    assert per_doc == expected


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.taken_words(docs).collect() == [] == mixing.mixed_documents(docs).collect()
