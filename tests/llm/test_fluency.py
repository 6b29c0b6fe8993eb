"""Language-model scores against a model in plain dictionaries. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import fluency
from millrace.llm.fluency import MIN_CONTEXT, STRENGTH, text_scores
from millrace.llm.wordhash import word_hashes


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


class PlainModel:
    """Counts of all n-grams, with probabilities by recursion."""

    def __init__(self, texts):
        self.counts = Counter()
        for text in texts:
            padded = ["</s>", *words_of(text), "</s>"]
            self.counts.update((w,) for w in padded[1:])
            self.counts.update(zip(padded, padded[1:]))
            self.counts.update(zip(padded, padded[1:], padded[2:]))
        self.size = sum(n for gram, n in self.counts.items() if len(gram) == 1)
        self.distinct = sum(len(gram) == 1 for gram in self.counts)

    def chance(self, context, word):
        if not context:
            return (self.counts[word,] + 1) / (self.size + self.distinct + 1)
        shorter = self.chance(context[1:], word)
        if len(context) == 2 and self.counts[context] < MIN_CONTEXT:
            return shorter
        strength = STRENGTH[len(context)]
        return (self.counts[*context, word] + strength * shorter) / (self.counts[context] + strength)

    def score(self, text):
        padded = ["</s>", *words_of(text), "</s>"]
        return sum(math.log10(self.chance(tuple(padded[max(0, i - 2):i]), padded[i])) for i in range(1, len(padded)))


def made_up_rows():
    rng = random.Random(5)
    words = ["The", "the", "of", "É", "é", "a\x1cb", "x y"] + [f"w{i}" for i in range(10)]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "\n", "  ", "\t"]) for _ in range(rng.randrange(60))) for _ in range(120)]
    texts += [None, "", " ", "same same", "same same", "the of " * 4000, "unseen zebra"]
    return [(i if i != 7 else None, t, i % 5 != 1) for i, t in enumerate(texts)]


@pytest.mark.parametrize("shard_bytes", [4000, 1 << 24])
def test_same_as_plain_model(spark, shard_bytes):
    rows = made_up_rows()
    model = PlainModel([t for _, t, training in rows if training])
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, training boolean, shard int")
    found = {r.doc_id: r for r in text_scores(docs, F.col("training"), shard_bytes=shard_bytes).collect()}
    assert len(found) == len(rows)
    for key, text, _ in rows:
        tokens, row = [*words_of(text), "</s>"], found[key]
        assert (row.n_tokens, row.train_tokens) == (len(tokens), model.size)
        assert row.n_known == sum(model.counts[w,] > 0 for w in tokens)
        assert row.score == pytest.approx(model.score(text), rel=1e-9)
        assert row.base_score == pytest.approx(sum(math.log10(model.chance((), w)) for w in tokens), rel=1e-9)


def test_probabilities_after_a_context_add_up_to_one():
    model = PlainModel(["a b c", "a b d", "a b", "a b c", "b c a", "", "a b a b c"])
    known = {gram[0] for gram in model.counts if len(gram) == 1}
    for context in [(), ("a",), ("zebra",), ("a", "b"), ("</s>", "a"), ("b", "c")]:
        assert sum(model.chance(context, w) for w in [*known, "unknown"]) == pytest.approx(1)


def test_without_training_texts_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    found = text_scores(docs, F.lit(None).cast("boolean")).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.score) for r in found) == [(1, 3, 0, 0, 0), (1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]
    assert text_scores(docs.where("false"), F.lit(True)).collect() == []


def test_word_hashes_tell_words_apart():
    texts = ["Ab ab\tAB", "", None, "abc", "ab", "c \x85x " + "y" * 3_000_000 + " ab", "é É"]
    hashes, counts = word_hashes(pa.array(["cut off", *texts]).slice(1))
    expected = [w for t in texts for w in words_of(t)]
    assert counts.tolist() == [len(words_of(t)) for t in texts]
    assert [expected.index(w) for w in expected] == [hashes.tolist().index(h) for h in hashes.tolist()]


def test_stretches_do_not_change_the_result():
    """A pass through all tokens in one stretch gives the same."""
    rng = np.random.default_rng(2)
    seen = {n: rng.integers(0, 9, 400) for n in (1, 2, 3)}
    seen[2][seen[1] == 0] = 0
    seen[2][np.append(seen[1][-1:], seen[1][:-1]) == 0] = 0
    seen[3][(seen[2] == 0) | (np.append(0, seen[2][:-1]) < MIN_CONTEXT)] = 0
    ends = np.arange(400) == 399
    seen[1][399], seen[2][0], seen[3][:2] = 5, 3, 0
    model = fluency.Automaton(seen, ends, 1000, 50)
    state, expected = 1, []
    for t in range(400):
        total = 0.0
        while np.isnan(model.arcs[state][t]):
            total += model.failures[state][t]
            state -= 1
        expected.append(total + model.arcs[state][t])
        state = min(state + 1, model.longest[t])
    assert model.read() == pytest.approx(np.array(expected))
