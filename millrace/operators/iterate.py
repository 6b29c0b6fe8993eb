"""Iteration: bulk steps, delta (workset) iteration and bounded feedback loops.

Spark plans have no cycles, so each is a loop on the driver over DataFrames. Every round's result is checkpointed
to the shared folder, which keeps plans short and lets a lost executor recompute only the last round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import frozen, stored


class RoundLimitReached(RuntimeError):
    """Raised when an iteration that must reach a fixpoint runs out of rounds."""


def iterate_bulk(df: DataFrame, step: Callable[[DataFrame], DataFrame], rounds: int,
                 checkpoint_every: int = 5) -> DataFrame:
    """Apply ``step`` to the whole set ``rounds`` times."""
    out = df
    for i in range(1, rounds + 1):
        out = step(out)
        if i % checkpoint_every == 0 and i < rounds:
            out = frozen(out)
    return out


def iterate_feedback(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    emit: Callable[[DataFrame], object],
    feed_back: Callable[[DataFrame], object],
    max_rounds: int,
) -> DataFrame:
    """Step every row; rows passing ``emit`` are output, rows passing ``feed_back`` go round again.

    The two predicates are independent, so a row can be emitted and fed back in the same round. Output has a
    1-based ``round`` column. The loop stops when nothing is fed back or after ``max_rounds`` rounds.
    """
    outputs = []
    current = df
    for r in range(1, max_rounds + 1):
        stepped = frozen(step(current))
        outputs.append(stepped.where(emit(stepped)).withColumn("round", F.lit(r)))
        if r == max_rounds:
            break
        current = stepped.where(feed_back(stepped))
        if current.isEmpty():
            break
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out


def iterate_delta(
    solution: DataFrame,
    workset: DataFrame,
    key: str,
    step: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]],
    max_rounds: int,
    fail_at_limit: bool = False,
) -> DataFrame:
    """Workset iteration: ``step(solution, workset)`` returns (changed solution rows, next workset).

    Changed rows replace the solution rows of the same ``key``. Stops when the workset is empty; at the round
    limit it stops too, or raises :class:`RoundLimitReached` when ``fail_at_limit``.
    """
    sol, work = solution, workset
    for _ in range(max_rounds):
        if work.isEmpty():
            return sol
        changed, following = step(sol, work)
        delta = frozen(changed)
        sol = frozen(sol.join(delta.select(key), key, "left_anti").unionByName(delta))
        work = delta if following is changed else frozen(following)
    if not work.isEmpty() and fail_at_limit:
        raise RoundLimitReached(f"workset not empty after {max_rounds} rounds")
    return sol


def connected_components(edges: DataFrame, src: str, dst: str, max_rounds: int = 60) -> DataFrame:
    """Connected components by alternating star contraction; returns ``(node, component)``, the smallest node.

    Every round links each node's larger neighbours to its smallest neighbour, then does the same with the smaller
    ones, until every component is one star around its smallest node. Rounds grow with the logarithm of the longest
    path, not with its length. A hub's neighbours are never gathered: its smallest one comes from a partial
    aggregation and is joined back, and adaptive execution splits a hub's rows in that join. Self-links keep a lone
    node in the result; links with a null end are ignored. :class:`RoundLimitReached` is raised if ``max_rounds`` do
    not suffice.
    """
    links = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    alone = links.where("a = b").select("a")
    stars, seen = links.where("a > b"), None
    for _ in range(max_rounds):
        both = stars.union(stars.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        stars = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        stars = stars.distinct()
        lowest = stars.groupBy("a").agg(F.min("b").alias("low"))
        stars = stored(
            stars.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest).distinct(), "stars")
        now = stars.agg(F.count("*"), F.expr("sum(cast(xxhash64(a, b) AS decimal(38, 0)))")).first()
        if now == seen:
            rest = alone.join(stars.select("a").union(stars.select("b")), "a", "left_anti")
            return stars.union(stars.select("b", "b").distinct()).union(rest.select("a", "a")).toDF("node", "component")
        seen = now
    raise RoundLimitReached(f"components still changing after {max_rounds} rounds")
