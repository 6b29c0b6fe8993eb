"""Mixing sources to target weights by drawing fixed-length blocks.

The words of each source are packed into blocks of equal length, without looking at where documents end. The mixture is a
row of output shards with a fixed number of slots. How many slots a source gets in a shard is drawn: the whole part of its
quota is certain, the rest is multinomial. A source numbers its slots over all shards, and a pseudorandom permutation of
its block numbers, another one for each pass over the source, tells which block a slot takes. So every block is taken
once before any is taken again, no shuffle of the corpus is needed, and a rerun gives the same mixture.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.words import mixed
from millrace.session import ship_package, stored, table

WEIGHTS = (5.0, 2.0, 1.0)
MOST_PASSES = 3
BLOCK_WORDS = 128
SHARD_SLOTS = 1 << 16
#: Documents of a source are packed in bins of about so many words, each by one task.
BIN_WORDS = 1 << 20
#: Sources are a list that the job holds in memory; a finer key than this should be grouped before mixing.
MOST_SOURCES = 100_000


@dataclass
class Source:
    """A source with its size in words, its target and its blocks."""

    name: str | None
    size: int
    target: float = 0.0
    blocks: int = 0


def n_words(text: Column) -> Column:
    return F.coalesce(F.size(F.array_remove(F.split(text, r"\s+"), "")), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], most_passes: float = MOST_PASSES) -> list[float]:
    """Share the sum of ``sizes`` by weight, none above ``most_passes`` times its own size.

    What a full source can't take is shared among the others by weight, until none is above its limit.
    """
    out, left, open_weight = [0.0] * len(sizes), float(sum(sizes)), float(sum(weights))
    # Sources fill up in the order of limit per weight; those after the first that doesn't fill share the rest.
    for i in sorted(range(len(sizes)), key=lambda i: sizes[i] / weights[i]):
        out[i] = float(min(most_passes * sizes[i], left * weights[i] / max(open_weight, 1e-9)))
        left, open_weight = left - out[i], open_weight - weights[i]
    return out


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of ``range(size)`` at ``index``: a Feistel network, applied until it hits the range."""
    half = np.uint64(max(1, math.ceil(math.log2(max(2, size)) / 2)))
    low = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for turn in range(4):
            salt = mixed(np.array([key * 4 + turn + 1], np.uint64))
            left, right = right, left ^ (mixed(right ^ salt) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def quotas(shard: int, slots: int, shares: np.ndarray, seed: int) -> np.ndarray:
    """Slots of each source in one shard: whole parts of the quotas, the rest drawn from their fractions."""
    exact = slots * shares
    whole = np.floor(exact + 1e-9)
    rest, odds = slots - int(whole.sum()), np.maximum(0, exact - whole)
    if rest > 0 and odds.sum() > 0:
        whole += np.random.default_rng([seed, shard]).multinomial(rest, odds / odds.sum())
    return whole.astype(np.int64)


def uses(spark: SparkSession, sources: list[Source], seed: int, most_passes: int, shard_slots: int) -> DataFrame:
    """``(source, block, uses)``: how often the mixture takes each block. ``source`` is the position in the list."""
    counts = np.array([s.target * s.blocks / s.size if s.size else 0.0 for s in sources])
    total, sizes = round(counts.sum()), [s.blocks for s in sources]
    shares = counts / max(1e-9, counts.sum())
    if not total:
        return spark.createDataFrame([], "source int, block long, uses long")

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (x for b in batches for x in b["id"].to_pylist()):
            slots = quotas(shard, min(shard_slots, total - shard * shard_slots), shares, seed)
            yield pa.record_batch([pa.array(np.full(len(slots), shard)), pa.array(np.arange(len(slots), dtype=np.int32)),
                                   pa.array(slots)], ["shard", "source", "slots"])

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            size = sizes[row["source"]]
            slots = np.arange(row["first"], min(row["first"] + row["slots"], most_passes * size))
            for number in np.unique(slots // max(1, size)):
                index = slots[slots // size == number] % size
                blocks = permuted(index, size, (seed * MOST_SOURCES + row["source"]) * 64 + int(number))
                yield pa.record_batch([pa.array(np.full(len(blocks), row["source"], np.int32)), pa.array(blocks)],
                                      ["source", "block"])

    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    drawn = spark.range(math.ceil(total / shard_slots)).mapInArrow(draw, "shard long, source int, slots long")
    placed = drawn.withColumn("first", F.coalesce(F.sum("slots").over(before), F.lit(0))).where("slots > 0")
    taken = placed.repartition(min(10_000, math.ceil(total / shard_slots)), "shard").mapInArrow(take, "source int, block long")
    return taken.groupBy("source", "block").agg(F.count("*").alias("uses"))


def mix(rows: DataFrame, weights: Sequence[float] = WEIGHTS, most_passes: int = MOST_PASSES,
        block_words: int = BLOCK_WORDS, seed: int = 17, shard_slots: int = SHARD_SLOTS) -> tuple[DataFrame, list[Source]]:
    """Draw a mixture as large as ``rows(id, rank, source, size)`` and tell what it takes.

    ``rank`` is a hash of the document, which deals documents to bins and orders them there. ``id`` tells rows apart.

    Sources in code point order, null last, have the ``weights`` in turn. Returns the sources with their targets and, for
    each ``id`` with words, ``pieces``: an array of ``(start, n, uses)`` that covers the document's words in order. No
    word is used more than ``most_passes`` times.
    """
    spark = rows.sparkSession
    ship_package(spark)
    found = rows.groupBy("source").agg(F.sum("size").alias("size")).limit(MOST_SOURCES + 1).collect()
    if len(found) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources: group them before mixing")
    sources = [Source(r["source"], r["size"]) for r in sorted(found, key=lambda r: (r["source"] is None, (r["source"] or "").encode()))]
    own = targets([s.size for s in sources], [weights[i % len(weights)] for i in range(len(sources))], most_passes)
    for source, target in zip(sources, own):
        source.target = target

    listed = spark.createDataFrame([(i, s.name, -(-s.size // BIN_WORDS)) for i, s in enumerate(sources)],
                                   "number int, name string, bins long")
    packed = rows.where("size > 0").join(listed, F.col("source").eqNullSafe(F.col("name"))).select(
        "id", "rank", "number", "size", F.expr("pmod(rank, bins)").alias("bin"))
    order = Window.partitionBy("number", "bin").orderBy("rank", "id").rowsBetween(Window.unboundedPreceding, -1)
    packed = packed.withColumn("at", F.coalesce(F.sum("size").over(order), F.lit(0)))
    bins = packed.groupBy("number", "bin").agg(F.ceil(F.sum("size") / block_words).alias("blocks"))
    earlier = Window.partitionBy("number").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = stored(bins.withColumn("base", F.coalesce(F.sum("blocks").over(earlier), F.lit(0))), "bins")
    for r in bins.groupBy("number").agg(F.sum("blocks").alias("blocks")).collect():
        sources[r["number"]].blocks = r["blocks"]

    pieces = packed.join(bins, ["number", "bin"]).select(
        "id", F.col("number").alias("source"), "at", "size", "base",
        F.explode(F.expr(f"sequence(at div {block_words}, (at + size - 1) div {block_words})")).alias("own")).select(
        "id", "source", (F.col("base") + F.col("own")).alias("block"),
        F.greatest(F.lit(0), F.col("own") * block_words - F.col("at")).alias("start"),
        F.least("size", (F.col("own") + 1) * block_words - F.col("at")).alias("end"))
    drawn = uses(spark, sources, seed, most_passes, shard_slots).hint("merge")  # grows with the corpus: never broadcast
    pieces = pieces.join(drawn, ["source", "block"], "left").groupBy("id").agg(F.sort_array(F.collect_list(F.struct(
        "start", (F.col("end") - F.col("start")).alias("n"), F.coalesce("uses", F.lit(0)).alias("uses")))).alias("pieces"))
    return pieces, sources


def taken_words(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                **how: object) -> DataFrame:
    """For every row its ``size`` in words, ``source_size``, the source's ``target`` and the words ``taken``, with repeats.

    Null and empty texts have no words and are never taken. Repeated rows are drawn apart from each other.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("id"), F.xxhash64(text, key).alias("rank"),
                              F.col(key).alias("key"), F.col(source).alias("source"), n_words(F.col(text)).alias("size")), "sizes")
    pieces, sources = mix(rows, **how)
    listed = docs.sparkSession.createDataFrame([(s.name, s.size, s.target) for s in sources],
                                               "name string, source_size long, target double")
    taken = pieces.select("id", F.expr("aggregate(pieces, 0L, (sum, p) -> sum + p.n * p.uses)").alias("taken"))
    return (rows.join(taken, "id", "left").join(listed, F.col("source").eqNullSafe(F.col("name")))
            .select(F.col("key").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    **how: object) -> DataFrame:
    """The mixture as rows of ``docs``: a row for each pass in which any of a document's words are taken.

    A text that a pass takes whole stays as it is; of others the taken words remain, with one space between them.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("id"), F.xxhash64(text, key).alias("rank"),
                              F.struct(*docs.columns).alias("row"), F.col(source).alias("source"), n_words(F.col(text)).alias("size")), "sized")
    pieces, _ = mix(rows.select("id", "rank", "source", "size"), **how)
    passes = pieces.select("id", F.explode(F.expr("""transform(
        sequence(1, cast(greatest(array_max(transform(pieces, p -> p.uses)), 1) AS int)),
        pass -> filter(pieces, p -> p.uses >= pass))""")).alias("part"), F.size("pieces").alias("all")).where("size(part) > 0")
    words = F.array_remove(F.split(F.col(f"row.{text}"), r"\s+"), "")
    some = F.get(F.transform(F.array(words), lambda w: F.array_join(F.flatten(F.transform(
        "part", lambda p: F.slice(w, (p["start"] + 1).cast("int"), p["n"].cast("int")))), " ")), F.lit(0))
    new = F.when(F.size("part") == F.col("all"), F.col(f"row.{text}")).otherwise(some)
    return rows.join(passes, "id").select(*[new.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def document_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes, with weights 5, 2 and 1 in turn."""
    return taken_words(table(spark, base, "documents"))
