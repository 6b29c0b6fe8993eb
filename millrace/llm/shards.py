"""Counts over the whole corpus for tasks that hold a part of it, by question and answer.

Rows are dealt to shards of bounded size. A shard asks for the totals of 64-bit keys, such as hashes of its n-grams, and says
how often it has each of them. Questions meet in buckets, where equal keys are summed. The answer lists the totals in the
order of the question, so keys travel once, as compressed differences. Neither a shard nor a bucket grows with the corpus, and a key that stands in
every document adds one entry for each shard. No table of the corpus is ever held as a whole.

Questions and answers depend on a shard's rows alone, not on their order, so a lost task can be repeated.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a shard, on average. Memory in a task follows from it, or from the longest text.
SHARD_BYTES = 8 << 20
#: Bits by which keys are told apart within a bucket. About a million meet there, at every size of the corpus.
BUCKET_BITS = 50

QUESTION = "level long, bucket long, shard long, asked binary, counts binary"
ANSWER = "level long, bucket long, shard long, totals binary, all_counts long, all_keys long"


def dealt_to_shards(rows: DataFrame, columns: dict[str, Column], shard_bytes: int = SHARD_BYTES) -> tuple[DataFrame, int]:
    """The ``columns`` of all rows with a column ``shard``, partitioned by it, and the number of shards.

    ``columns`` must have a ``text``. All columns of a row choose its shard, so copies of a text part unless the whole row repeats.
    """
    total = rows.agg(F.sum(F.octet_length(columns["text"]))).first()[0] or 0
    shards = math.ceil(total / shard_bytes) or 1
    own = F.xxhash64(*[F.col(f"`{f.name}`") for f in rows.schema if "map<" not in f.dataType.simpleString()])
    shard = F.pmod(own, F.lit(shards).cast("long")).alias("shard")
    return rows.select(*[c.alias(name) for name, c in columns.items()], shard).repartition(shards, "shard"), shards


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers as byte planes, compressed: small numbers take little more than their lowest bytes."""
    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(np.int64).reshape(-1)


def asked_keys(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each bucket, a range of keys, begins among ascending ``keys``; and the keys without what tells none apart there."""
    own = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return np.searchsorted(own, np.arange(buckets + 1)), keys >> np.uint64(max(0, 64 - BUCKET_BITS - buckets.bit_length()))


def question(level: int, shard: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> pa.Table:
    """Ask for the totals of ``keys``, which ascend without repeats; one row for each bucket, even where nothing is asked."""
    starts, keys = asked_keys(keys, buckets)
    same = lambda value: pa.array(np.full(buckets, value, np.int64))
    runs = list(zip(starts.tolist(), starts[1:].tolist()))
    return pa.table({"level": same(level), "bucket": np.arange(buckets), "shard": same(shard),
                     "asked": [packed(np.diff(keys[i:j], prepend=np.uint64(0))) for i, j in runs],
                     "counts": [packed(counts[i:j]) for i, j in runs]})


def answers(questions: DataFrame, buckets: int) -> DataFrame:
    """For each question the totals over all shards, with the sum and the number of the bucket's keys that were counted.

    Of the shards that ask for a key, the first is its spokesman: it is told so in the lowest bit of the total.
    """

    def task(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("shard")  # so that a repeated task names the same spokesmen
        asked = [np.cumsum(unpacked(x).view(np.uint64)) for x in rows["asked"].to_pylist()]
        keys, first, own = np.unique(np.concatenate(asked), return_index=True, return_inverse=True)
        totals = np.zeros(len(keys), np.int64)
        np.add.at(totals, own, np.concatenate([unpacked(x) for x in rows["counts"].to_pylist()]))
        told = totals[own] * 2
        told[first] += 1
        ends = np.cumsum([len(x) for x in asked])
        same = lambda value: pa.array(np.full(rows.num_rows, value, np.int64))
        return pa.table([rows["level"], rows["bucket"], rows["shard"],
                         pa.array([packed(x) for x in np.split(told, ends[:-1])], pa.binary()),
                         same(totals.sum()), same((totals > 0).sum())],
                        ["level", "bucket", "shard", "totals", "all_counts", "all_keys"])

    return questions.repartition(buckets, "level", "bucket").groupBy("level", "bucket").applyInArrow(task, ANSWER)


def told(level: int, answered: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The totals of the keys that a shard asked for, in their order, and for which of them it is the spokesman."""
    rows = answered.filter(pc.equal(answered["level"], level)).sort_by("bucket")
    totals = np.concatenate([unpacked(x) for x in rows["totals"].to_pylist()])
    return totals >> 1, (totals & 1).astype(bool)
