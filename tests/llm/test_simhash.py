"""SimHash near duplicates against a comparison of all pairs. All texts are made up."""

import random

import numpy as np
import pytest
import xxhash

from millrace.llm import simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(rows):
    prints = [(k, plain_fingerprint(t)) for k, t in rows]
    group = list(range(len(rows)))
    for i, (_, p) in enumerate(prints):
        for j in range(i):
            if (p ^ prints[j][1]).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((k for (k, _), h in zip(prints, group) if h == g and k is not None), default=None) for g in group}
    return sorted(((k, f"{p:016x}", lowest[g]) for (k, p), g in zip(prints, group)), key=str)


def test_same_as_comparing_all_pairs(spark):
    rng = random.Random(3)
    words = ["Éa", "THE", "of", "ca\x1ct", "dog　x"] + [f"w{i}" for i in range(300)]
    rows = []
    for i in range(60):
        text = [rng.choice(words) for _ in range(rng.choice([1, 3, 4, 40, 400]))]
        rows.append((len(rows), " ".join(text)))
        for _ in range(rng.choice([0, 1, 4])):
            text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows), rng.choice([" ", "\n", "\t "]).join(text)))
    rows += [(900, None), (901, ""), (902, " \r\n"), (None, "alone here"), (None, None), (5, rows[5][1]), (5, rows[5][1])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, fingerprint string, key int")
    found = sorted((tuple(r) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert found == plain_components(rows)
    kept = {r.doc_id for r in simhash.one_of_each(docs).collect()}
    assert kept == {c for _, _, c in found} | {None}


def test_one_row_of_each_component_stays(spark):
    """Keys that repeat or are null neither keep copies nor take other texts with them. All texts are made up."""
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, a)]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert kept.columns == ["doc_id", "text"]
    assert sorted((tuple(r) for r in kept.collect()), key=str) == sorted([(1, a), (2, b), (3, c), (None, d)], key=str)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []


@pytest.mark.parametrize("max_bits", [2, 3, 4, 6])
def test_links_connect_all_close_fingerprints(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    prints = []
    for c in np.repeat(centres, [1, 5, 40, 40, 80, 80]):
        flips = rng.choice(64, rng.integers(0, 6), replace=False)
        prints.append(c ^ np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64), initial=np.uint64(0)))
    prints = np.unique(np.array(prints, np.uint64))
    rows = [(int(p),) for p in prints.view(np.int64)]
    got = simhash.links(spark.createDataFrame(rows, "fingerprint long"), max_bits).collect()

    def groups(pairs):
        parent = {p: p for p in prints.view(np.int64).tolist()}
        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x
        for a, b in pairs:
            parent[max(root(a), root(b))] = min(root(a), root(b))
        return {p: root(p) for p in parent}

    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
    signed = prints.view(np.int64)
    assert groups(got) == groups((int(signed[i]), int(signed[j])) for i, j in zip(*np.nonzero(near)))
    assert all((a ^ b) & (2**64 - 1) and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits for a, b in got)
