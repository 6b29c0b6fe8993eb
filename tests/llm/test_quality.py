"""Quality classifier: held-out accuracy on the labelled documents, and odd rows."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import quality


def test_held_out_accuracy(spark, sf001):
    scores = quality.document_quality_scores(spark, sf001)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = scores.collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    right = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels]
    assert len(right) > 80 and np.mean(right) >= 0.95


def test_density_ratio():
    """The score is Bayes' rule for two normal distributions."""
    rng = np.random.default_rng(0)
    size, rows = 3, {0: rng.normal(0, 1, (4000, 3)), 1: rng.normal(1, [0.5, 1, 2], (2000, 3))}
    sums = {c: (z := np.insert(x, 0, 1, axis=1)).T @ z for c, x in rows.items()}
    model = quality.discriminant(sums, size, shrinkage=0.0)
    x = rng.normal(0, 1, (50, 3))
    log = lambda mean, sd, w: np.log(w) - np.log(sd).sum() - 0.5 * (((x - mean) / sd) ** 2).sum(axis=1)
    expected = 1 / (1 + np.exp(log(0, np.ones(3), 2 / 3) - log(1, np.array([0.5, 1, 2]), 1 / 3)))
    assert model.scores(x) == pytest.approx(expected, abs=0.06)


def test_odd_rows(spark):
    """Made-up texts: nulls, no words, one word, a long one, repeated rows, extra columns, labels of one class or none."""
    texts = [None, "", " \n", "a", "a a a", "é" * 100_000, "word " * 50_000]
    docs = spark.createDataFrame([(i, t, 0.5, "q") for i, t in enumerate(texts)] + [(None, "x y", 0.1, "r"), (3, "a", 0.5, "q")],
                                 "doc_id long, text string, score double, x string")
    for labels in ([], [(3, 1), (4, None), (None, 0)], [(0, 0), (2, 1), (3, 1), (5, 0)]):
        rows = quality.quality_scores(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
        assert len(rows) == 9 and all(0 <= r.score <= 1 for r in rows)
    assert quality.quality_scores(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")).collect() == []
    assert quality.statistics(pa.array(["a b a", None, "a b"]))[2].tolist() == quality.statistics(pa.array(["a b"]))[0].tolist()
