"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Every text is described by a dozen transformed statistics. Each class is a normal distribution with a covariance of its
own, shrunk towards the diagonal so that it can be inverted however few or uniform its examples are. A score compares the
two log densities. The fit needs only sums over the labelled rows, which Spark adds up; the Cholesky factors are computed
once and sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.words import rolling, slices, split_words
from millrace.session import ship_package, stored, table

#: Share of the diagonal in each covariance, at least.
SHRINKAGE = 0.05
#: Characters counted by kind, each as a share of the text's bytes.
KINDS = {"capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "symbol": b"#*$%&|<>{}[]\\^~=+_@", "loud": b"!?",
         "stop": b".,;:", "line": b"\n", "other": bytes(range(128, 256))}
STATISTICS = ("words", "word_length", "distinct_words", "doubled_words", "distinct_triples", *KINDS)


def statistics(texts: pa.Array) -> np.ndarray:
    """The statistics of every text, a row each, transformed so that their distributions are less skewed.

    Null and empty texts have zeros throughout.
    """
    texts = pc.fill_null(texts, "")
    words = split_words(texts)
    counts = words.counts()
    some, docs = np.maximum(1, counts), len(counts)
    owner = np.repeat(np.arange(docs), counts)

    def distinct(codes: np.ndarray, of: np.ndarray) -> np.ndarray:
        order = np.lexsort((codes, of))
        codes, of = codes[order], of[order]
        new = np.append(True, (codes[1:] != codes[:-1]) | (of[1:] != of[:-1]))[:len(of)]
        return np.bincount(of[new], minlength=docs)

    same = (words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])
    triples = rolling(words.codes.astype(np.uint64) + np.uint64(1), 3)
    inside = owner[2:] == owner[:-2] if len(owner) > 2 else np.zeros(0, bool)
    size = pc.binary_length(texts).to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(t.encode() for t in texts.to_pylist()), np.uint8)
    ends = np.append(0, np.cumsum(size))
    columns = [np.log1p(counts), np.log1p(size / some),
               distinct(words.codes, owner) / some, np.sqrt(np.bincount(owner[1:][same], minlength=docs) / some),
               distinct(triples[inside], owner[2:][inside]) / np.maximum(1, counts - 2)]
    for signs in KINDS.values():
        is_kind = np.zeros(256, np.int32)
        is_kind[list(signs)] = 1
        found = np.append(0, np.cumsum(is_kind[data]))[ends]
        columns.append(np.sqrt(np.diff(found) / np.maximum(1, size)))
    return np.stack(columns, axis=1).astype(np.float64)


def with_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, x)`` for every row, ``x`` being the array of its statistics."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = statistics(batch["text"])
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())
            yield pa.record_batch([batch["key"], lists], ["key", "x"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(task, f"key {kind}, x array<double>").withColumnRenamed("key", key)


@dataclass
class Discriminant:
    """Means, inverse Cholesky factors and log weights of the classes 0 and 1."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1."""
        logs = [offset - 0.5 * np.square((x - mean) @ whiten.T).sum(axis=1)
                for mean, whiten, offset in zip(self.means, self.whiten, self.offsets)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def discriminant(sums: dict[int, np.ndarray], size: int, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit from the sums of ``(1, x)`` times itself for each class.

    The fewer examples a class has, the more its covariance is drawn to the diagonal of both classes together. A class
    without examples lies at the common mean, so that only the class weights speak.
    """
    both = [sums.get(c, np.zeros((size + 1, size + 1))) for c in (0, 1)]
    total = both[0] + both[1]
    centre = total[0, 1:] / max(1.0, total[0, 0])
    spread = np.maximum(np.diag(total)[1:] / max(1.0, total[0, 0]) - centre**2, 0) + 1e-4
    means, whiten, offsets = [], [], []
    for own in both:
        n = own[0, 0]
        mean = own[0, 1:] / n if n else centre
        covariance = own[1:, 1:] / n - np.outer(mean, mean) if n else np.diag(spread)
        share = max(shrinkage, size / (size + n))
        factor = np.linalg.cholesky((1 - share) * covariance + share * np.diag(spread))
        means.append(mean)
        whiten.append(np.linalg.inv(factor))
        offsets.append(np.log((n + 1) / (total[0, 0] + 2)) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(whiten), np.array(offsets))


def fit(examples: DataFrame) -> Discriminant:
    """Fit on all rows of ``examples(x, label)``; rows without a label are left out."""
    size = len(STATISTICS)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size + 1, size + 1))
        for batch in batches:
            x = np.insert(batch["x"].flatten().to_numpy().reshape(-1, size), 0, 1.0, axis=1)
            label = batch["label"].to_numpy()
            for c in (0, 1):
                sums[c] += x[label == c].T @ x[label == c]
        yield pa.record_batch([np.arange(sums.size), sums.ravel()], ["place", "value"])

    rows = examples.where("label IN (0, 1)").select("x", F.col("label").cast("int").alias("label"))
    found = rows.mapInArrow(task, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    sums = np.zeros(2 * (size + 1) ** 2)  # as many rows, whatever the number of examples
    for r in found:
        sums[r["place"]] = r["value"]
    return discriminant(dict(enumerate(sums.reshape(2, size + 1, size + 1))), size)


def scored(rows: DataFrame, model: Discriminant) -> DataFrame:
    """``rows(x, ...)`` with ``score``, the probability of label 1, in place of ``x``."""
    ship_package(rows.sparkSession)
    others = [f for f in rows.schema if f.name != "x"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.record_batch([*[batch[f.name] for f in others], pa.array(model.scores(x))],
                                  [*[f.name for f in others], "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others)
    return rows.select(*[f.name for f in others], "x").mapInArrow(task, f"{schema}, score double")


def held_out(key: Column) -> Column:
    """A third of the documents, chosen by a checksum of their key, is never learnt from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's ``score`` for ``labels.quality`` = 1, learnt from labelled documents that aren't held out.

    Only the text speaks for a score. Null and empty texts are scored by their statistics, which are zeros. Repeated rows
    get equal scores.
    """
    rows = stored(with_statistics(docs), "statistics")
    known = labels.select("doc_id", F.col("quality").alias("label")).where(~held_out(F.col("doc_id")))
    model = fit(rows.join(known, "doc_id"))
    return scored(rows, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                                      (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(table(spark, base, "documents"), table(spark, base, "labels"))
