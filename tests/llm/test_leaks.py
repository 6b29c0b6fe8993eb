"""Decontamination: planted copies with edits are found, other texts are not. All texts and items are made up."""

import random
from collections import Counter

import numpy as np
import pytest

from millrace.llm import leaks

WORDS = [f"word{i}" for i in range(400)]


def plain_alignment(a, b):
    """Smith-Waterman cell by cell: best (score, matches)."""
    best, rows = (0, 0), {}
    for i in range(len(a) + 1):
        for j in range(len(b) + 1):
            if not i or not j:
                rows[i, j] = (0, 0)
                continue
            s, m = rows[i - 1, j - 1]
            same = a[i - 1] == b[j - 1]
            rows[i, j] = max((s + 2, m + 1) if same else (s - 1, m), *[(s - 1, m) for s, m in (rows[i - 1, j], rows[i, j - 1])])
            if rows[i, j][0] < 0:
                rows[i, j] = (0, 0)
            best = max(best, rows[i, j])
    return best


def test_alignment():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(5) for _ in range(rng.randrange(1, 15))] for _ in range(2))
        assert leaks.aligned(np.array(a), np.array(b)) == plain_alignment(a, b)[1]


@pytest.mark.parametrize("block_words", [60, 10**6])
def test_edited_copies(spark, block_words):
    rng = random.Random(2)
    text = lambda n: [rng.choice(WORDS) for _ in range(n)]
    items = [text(n) for n in (10, 20, 40, 41, 60)]
    docs, expected = [], set()
    for number, item in enumerate(items):
        for edits in (0, len(item) // 5, len(item) // 5 + 2):
            for kind in ("replace", "spread") if edits else ("replace",):
                copy = list(item)
                places = rng.sample(range(1, len(item) - 1), edits) if kind == "replace" else [4 + 5 * i for i in range(edits)]
                for at in places:
                    if at < len(copy):
                        copy[at] = "changed"
                shown = " ".join(w.upper() + rng.choice(["", ",", " -"]) for w in copy)
                docs.append((len(docs), " ".join(text(50)) + "\n" + shown + " " + " ".join(text(rng.choice([0, 30]))), 1))
                if sum(w != "changed" for w in copy) >= 0.8 * len(item):
                    expected.add((len(docs) - 1, number))
        long = [w for at, word in enumerate(item) for w in ([word, "extra"] if at % 9 == 4 else [word])]
        docs.append((len(docs), " ".join(long), 1))
        expected.add((len(docs) - 1, number))
    docs += [(900, None, 1), (901, "", 1), (None, " ".join(items[1]), 1), (903, " ".join(items[0] + items[1] + items[0]), 1)]
    expected |= {(None, 1), (903, 0), (903, 1)}
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(7, None), (8, ""), (9, "word1 word2")],
                                  "item_id long, text string")
    found = leaks.leaks(docs, bench, block_words=block_words).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    kept = Counter(r.text for r in leaks.without_leaks(docs, bench).collect())
    leaked = {r.text for r in docs.collect() for d, _ in expected if r.doc_id == d}
    assert kept == Counter(r.text for r in docs.collect() if r.text not in leaked)


def test_each_row_is_judged_by_its_own_text(spark):
    """Ids repeat and are null; the table has a column with the name of a row number."""
    clean, bad = " ".join(WORDS[200:240]), " ".join(WORDS[:20])
    rows = [(1, bad, 0), (1, clean, 1), (None, bad, 2), (None, clean, 3), (2, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row_0 long")
    bench = spark.createDataFrame([(5, bad)], "item_id long, text string")
    assert sorted(r["_row_0"] for r in leaks.without_leaks(docs, bench).collect()) == [1, 3, 4]


@pytest.mark.parametrize("missing", [1, 2, 4])
def test_copy_without_its_first_words_opens_the_first_document(spark, missing):
    docs = spark.createDataFrame([(1, " ".join(WORDS[missing:20] + WORDS[100:150]))], "doc_id long, text string")
    bench = spark.createDataFrame([(5, " ".join(WORDS[:20]))], "item_id long, text string")
    assert [tuple(r) for r in leaks.leaks(docs, bench).collect()] == [(1, 5, (20 - missing) / 20)]


def test_unicode_spaces_part_words(spark):
    item = WORDS[:20]
    shown = "".join(w + {3: "\u00a0", 9: "\u3000", 15: "\u2009"}.get(i, " ") for i, w in enumerate(item))
    docs = spark.createDataFrame([(1, shown), (2, " ".join(item))], "doc_id long, text string")
    bench = spark.createDataFrame([(5, " ".join(item)), (6, shown)], "item_id long, text string")
    assert sorted(tuple(r) for r in leaks.leaks(docs, bench).collect()) == [(d, i, 1.0) for d in (1, 2) for i in (5, 6)]


def test_short_items_and_scripts_without_spaces(spark):
    """Sentences are made up. Items of one or two words match whole words only, and not across documents."""
    docs = ["he said: Forty-two! twice, forty-two", "fortytwos are not", "the red", "fox and the red\u00a0Fox, red fox", None,
            "他说今天的天气非常好我们去公园。", "今天的天气不好", "วันนี้อากาศดีมากเราไปสวนกัน"]
    items = ["forty-two", "red fox", "今天的天气非常好。", "อากาศดีมาก", "...", ""]
    found = leaks.leaks(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                        spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(0, 0, 1.0), (3, 1, 1.0), (5, 2, 1.0), (7, 3, 1.0)]


def test_common_item_is_still_found(spark):
    """Seeds that leaked copies make frequent are still used if no rarer ones are left."""
    item = " ".join(WORDS[:30])
    docs = spark.createDataFrame([(i, item) for i in range(300)], "doc_id long, text string")
    assert leaks.leaks(docs, spark.createDataFrame([(1, item), (1, item)], "item_id int, text string")).count() >= 300


def test_no_rows(spark):
    docs, bench = (spark.createDataFrame([], s) for s in ("doc_id long, text string", "item_id long, text string"))
    assert leaks.leaks(docs, bench).collect() == []
    some = spark.createDataFrame([(1, "a b c d")], "item_id long, text string")
    assert leaks.leaks(docs, some).collect() == []
