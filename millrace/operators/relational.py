"""Relational helpers: products, labelled joins, co-grouping and whole-row extremes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cross_product(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cartesian product. Spark broadcasts a side only if its bytes stay below the session's limit."""
    return left.crossJoin(right)


def whole_row_max_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                     smallest: bool = False) -> DataFrame:
    """Per key, the whole row with the largest (or smallest) ``order`` value.

    Uses ``max_by``/``min_by`` aggregates, which combine partially before the shuffle, so a hot key costs one row
    per task instead of all its rows. ``order`` should end with a unique column so that ties are resolved.
    """
    cols = [c for c in df.columns if c not in keys]
    row = F.struct(*cols)
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    pick = F.min_by(row, ordering) if smallest else F.max_by(row, ordering)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, "_row.*")


def cogroup_lists(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_item: Column,
    right_item: Column,
) -> DataFrame:
    """For each key on either side: both groups' counts and sorted item lists (empty when a side has none).

    A tagged union followed by one aggregation, so only one shuffle is needed; listing is the point of the
    operator, so the lists hold the whole groups.
    """
    tagged = left.select(F.col(key), F.lit(0).alias("_side"), left_item.alias("_item")).unionByName(
        right.select(F.col(key), F.lit(1).alias("_side"), right_item.alias("_item"))
    )
    return tagged.groupBy(key).agg(
        F.count(F.when(F.col("_side") == 0, 1)).alias("n_left"),
        F.count(F.when(F.col("_side") == 1, 1)).alias("n_right"),
        F.sort_array(F.collect_list(F.when(F.col("_side") == 0, F.col("_item")))).alias("left_items"),
        F.sort_array(F.collect_list(F.when(F.col("_side") == 1, F.col("_item")))).alias("right_items"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
