"""Collocations against a direct count of all phrases. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from millrace.llm.collocations import collocations, phrase_counts


def plain_collocations(rows, min_count):
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 6):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        inside = lambda p, q: len(p) < len(q) and any(q[i:i + len(p)] == p for i in range(len(q)))
        for p, a in common.items():
            if not any(inside(p, q) and b >= a for q, b in common.items()):
                score, k = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                out.append((lang, " ".join(p), a, f[p[:k]], f[p[k:]], sizes[lang], score))
    return sorted(out)


@pytest.mark.parametrize("shard_bytes", [500, 1 << 24])
def test_same_as_counting_all_phrases(spark, shard_bytes):
    rng = random.Random(3)
    words = ["É", "The", "the", "of", "a\x1cb", "x y", "o'er"] + [f"w{i}" for i in range(8)]
    fixed = ["new york city hall now", "as far as the", "la la la la la la"]
    rows = [("".join(rng.choice([*words, *fixed]) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"])
                     for _ in range(rng.randrange(40))), rng.choice(["en", "en", "fr", None, "und", ""])) for _ in range(150)]
    rows += [(None, "en"), ("", "de"), (" .\n", "es"), (rows[0][0], "en"), (rows[0][0], "en"), ("no no " * 3000, "en")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "text string, lang string, shard int, n int")
    got = collocations(phrase_counts(docs, min_count=12, shard_bytes=shard_bytes))
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 12)


def test_products_beyond_64_bits(spark):
    """Counts of a corpus with 10^13 words."""
    n, a, l, r = 10 ** 13, 3 * 10 ** 9 + 7, 4 * 10 ** 11 + 9, 10 ** 11 + 1
    counts = spark.createDataFrame([("en", "", 0, n), ("en", "of", 1, l), ("en", "the", 1, r), ("en", "of the", 2, a)],
                                   "lang string, phrase string, n_words long, n long")
    assert [tuple(x) for x in collocations(counts).collect()] == [("en", "of the", a, l, r, n, 1000 * a * n // (l * r))]


def test_no_rows(spark):
    assert collocations(phrase_counts(spark.createDataFrame([], "text string, lang string"))).collect() == []
