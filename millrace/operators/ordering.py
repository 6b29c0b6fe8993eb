"""Global and per-group order operators that stay distributed.

A ``Window`` with no partition key runs in one task, so global positions and running aggregates are computed the
way ``zipWithIndex`` does it: range-partition and sort on the full order key (ties inside a hot value are split
across partitions by the tie-breaker columns), number rows inside each partition, and add the totals of all earlier
partitions, taken from a table with one row per partition that is broadcast back. Per-group positions reuse the
same slots, so a group holding a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.session import frozen

_LOCAL_BITS = 33
PID, IDX = "_slot_pid", "_slot_idx"


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def sorted_slots(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Rows sorted by ``order`` with their partition number and 0-based position inside it.

    ``order`` must be a total order (end it with a unique column) so that the result is deterministic. The sorted
    rows are checkpointed, so the summaries computed from them and the rows they are joined back to agree.
    """
    mid = F.monotonically_increasing_id()
    slotted = (
        df.orderBy(*_cols(order))
        .withColumn("_slot_mid", mid)
        .withColumn(PID, F.shiftright(F.col("_slot_mid"), _LOCAL_BITS).cast("int"))
        .withColumn(IDX, F.col("_slot_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_slot_mid")
    )
    return frozen(slotted)


def global_positions(df: DataFrame, order: Sequence[Column | str], name: str = "pos", start: int = 1) -> DataFrame:
    """Attach ``name``: the rank of each row in ``order``, ``start`` for the first row, without gaps."""
    slots = sorted_slots(df, order)
    counts = slots.groupBy(PID).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(PID, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        slots.join(F.broadcast(offsets), PID)
        .withColumn(name, (F.col("_off") + F.col(IDX) + F.lit(start)).cast("long"))
        .drop(PID, IDX, "_off")
    )


_COMBINE = {"sum": F.sum, "max": F.max, "min": F.min}


def running_aggregate(
    df: DataFrame,
    order: Sequence[Column | str],
    value: Column | str,
    how: str,
    name: str,
    inclusive: bool = True,
) -> DataFrame:
    """Attach ``name``: ``how`` (sum, max or min) of ``value`` over all rows up to each row in ``order``.

    With ``inclusive=False`` the row itself is left out (null for the first row). Nulls in ``value`` are skipped.
    """
    agg = _COMBINE[how]
    val = F.col(value) if isinstance(value, str) else value
    slots = sorted_slots(df.withColumn("_run_v", val), order)
    per_part = slots.groupBy(PID).agg(agg("_run_v").alias("_part"))
    before = Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_part.select(PID, agg("_part").over(before).alias("_carry"))
    frame = (Window.unboundedPreceding, 0) if inclusive else (Window.unboundedPreceding, -1)
    within = Window.partitionBy(PID).orderBy(IDX).rowsBetween(*frame)
    local = agg("_run_v").over(within)
    if how == "sum":
        combined = F.when(local.isNull() & F.col("_carry").isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
        )
    else:
        combined = (F.greatest if how == "max" else F.least)(local, F.col("_carry"))
    return (
        slots.join(F.broadcast(carried), PID)
        .withColumn(name, combined)
        .drop(PID, IDX, "_carry", "_run_v")
    )


#: Arrivals in a range, whose rows are put in order by one task.
RANGE_ROWS = 1 << 18


def largest_before(df: DataFrame, seq: str, value: str, name: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Attach ``name``: the largest ``value`` among rows with a smaller ``seq``, null if there is none.

    ``seq`` is a whole number that hardly repeats, such as an arrival number. Rows are cut into ranges of it. Each range's
    maximum is carried forward over a table with one row per range, so a row has only its own range left to look at. The
    rows are shuffled once and never sorted as a whole.
    """
    ranges = F.floor(F.col(seq) / range_rows)
    tops = df.groupBy(ranges.alias("_top_range")).agg(F.max(value).alias("_top"))
    before = Window.orderBy("_top_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = tops.select("_top_range", F.max("_top").over(before).alias("_carry"))
    rows = df.withColumn("_range", ranges)
    within = Window.partitionBy("_range").orderBy(seq).rangeBetween(Window.unboundedPreceding, -1)
    return (rows.join(carried, F.col("_range") == F.col("_top_range"), "left")
            .withColumn(name, F.greatest(F.max(value).over(within), "_carry"))
            .drop("_range", "_top_range", "_carry"))


def _with_carry(slots: DataFrame, groups: Sequence[str], pieces: dict[str, Column],
                combine: Callable[[str], Column]) -> DataFrame:
    """Attach to every row what the earlier partitions hold of its group, null where they hold nothing.

    ``pieces`` sums up a group's rows within a partition, ``combine`` several such pieces. Only a group that crosses a
    partition boundary has something to carry, so the table that is broadcast has at most one row per boundary.
    """
    before = Window.partitionBy(*groups).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    known = slots.groupBy(PID, *groups).agg(*[piece.alias(name) for name, piece in pieces.items()])
    carried = known.select(
        F.col(PID).alias("_c_pid"), *[F.col(g).alias(f"_c_{g}") for g in groups], F.count("*").over(before).alias("_c_n"),
        *[combine(name).over(before).alias(name) for name in pieces]).where("_c_n > 0")
    same = F.col(PID) == F.col("_c_pid")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_c_{g}"))
    return slots.join(F.broadcast(carried), same, "left").drop("_c_pid", "_c_n", *[f"_c_{g}" for g in groups])


def _as_number(df: DataFrame, column: Column | str) -> Column | None:
    """A number that rises with ``column``, or None where it has no such number."""
    kind = df.schema[column].dataType if isinstance(column, str) else None
    return F.col(column).cast("double") if isinstance(kind, T.NumericType | T.TimestampType) else None


def ranked_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    pos: str = "pos",
    value: Column | str | None = None,
    total: str | None = None,
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Attach ``pos`` (1-based rank inside each group of ``groups`` by ``order``) and optionally ``total``, the running
    sum of ``value`` inside the group up to and including each row.

    A group of more than ``range_rows`` rows is cut into ranges of its first order column. Rows are ranked within their range, and
    what earlier ranges hold is added from a table with a row for each range of such a group. So rows are shuffled once,
    and no task holds a whole large group. If the first order column is no number or time, all rows are sorted instead.
    Null group keys form a group of their own.
    """
    keys = list(groups)
    base = df if value is None else df.withColumn("_grp_v", F.col(value) if isinstance(value, str) else value)
    place = _as_number(df, order[0])
    if place is None:
        return _ranked_by_sorting(base, keys, order, pos, total)
    same = lambda prefix: reduce(and_, [F.col(k).eqNullSafe(F.col(f"{prefix}{i}")) for i, k in enumerate(keys)], F.lit(True))
    named = lambda prefix: [F.col(k).alias(f"{prefix}{i}") for i, k in enumerate(keys)]
    drop = lambda prefix: [f"{prefix}{i}" for i in range(len(keys))]

    large = base.groupBy(*keys).agg(F.min(place).alias("_low"), F.max(place).alias("_high"), F.count("*").alias("_size")).where(
        F.col("_size") > range_rows).select(*named("_g"), "_low", ((F.col("_high") - F.col("_low")) / F.ceil(
            F.col("_size") / range_rows)).alias("_width"))
    number = F.when(F.col("_width").isNotNull(), F.coalesce(F.floor(F.try_divide(place - F.col("_low"), "_width")), F.lit(-1)))
    in_ranges = lambda how: base.join(F.broadcast(large), same("_g"), how).withColumn(
        "_range", F.coalesce(number, F.lit(0))).drop(*drop("_g"), "_low", "_width")

    sums = {"_carry_n": F.count("*")} | ({} if value is None else {"_carry_s": F.sum("_grp_v")})
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    held = in_ranges("inner").groupBy(*keys, "_range").agg(*[c.alias(n) for n, c in sums.items()])
    carried = held.select(*named("_c"), F.col("_range").alias("_c_range"), *[F.sum(n).over(before).alias(n) for n in sums])

    rows = in_ranges("left").join(F.broadcast(carried), (F.col("_range") == F.col("_c_range")) & same("_c"), "left")
    within = Window.partitionBy(*keys, "_range").orderBy(*_cols(order))
    out = rows.withColumn(pos, (F.coalesce("_carry_n", F.lit(0)) + F.row_number().over(within)).cast("long"))
    if value is not None:
        local = F.sum("_grp_v").over(within.rowsBetween(Window.unboundedPreceding, 0))
        out = out.withColumn(total, F.coalesce("_carry_s", F.lit(0)) + F.coalesce(local, F.lit(0)))
    return out.drop("_range", "_c_range", *drop("_c"), *sums, "_grp_v")


def _ranked_by_sorting(base: DataFrame, keys: list[str], order: Sequence[Column | str], pos: str, total: str | None) -> DataFrame:
    """As :func:`ranked_within_groups`, for any order columns, by a sort of all rows."""
    pieces = {"_carry_n": F.count("*")} | ({"_carry_s": F.sum("_grp_v")} if total else {})
    slots = _with_carry(sorted_slots(base, [*keys, *_cols(order)]), keys, pieces, F.sum)
    w = Window.partitionBy(PID, *keys).orderBy(IDX)
    out = slots.withColumn(pos, (F.coalesce("_carry_n", F.lit(0)) + F.row_number().over(w)).cast("long"))
    if total:
        local = F.sum("_grp_v").over(w.rowsBetween(Window.unboundedPreceding, 0))
        out = out.withColumn(total, F.coalesce("_carry_s", F.lit(0)) + F.coalesce(local, F.lit(0)))
    return out.drop(PID, IDX, "_carry_n", "_carry_s", "_grp_v")


def unique_ids(df: DataFrame, name: str = "uid") -> DataFrame:
    """Attach a unique 64-bit id in one pass; values have gaps and depend on the partitioning."""
    return df.withColumn(name, F.monotonically_increasing_id())


def sort_global(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Total order via a range-partitioned sort (never through one task)."""
    return df.orderBy(*_cols(order))


def sort_partitions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort within each partition only; no order across partitions."""
    return df.sortWithinPartitions(*_cols(order))


def rebalance(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Round-robin redistribution to even out skewed partitions before a per-row step."""
    return df.repartition(num_partitions) if num_partitions else df.repartition()


def partition_by_hash(df: DataFrame, num_partitions: int, keys: Sequence[str]) -> DataFrame:
    """Hash-partition so that equal keys share a partition."""
    return df.repartition(num_partitions, *keys)


def partition_custom(df: DataFrame, num_partitions: int, partition_expr: Column) -> DataFrame:
    """Place each row in the partition number given by ``partition_expr`` (0 <= value < num_partitions)."""
    return df.repartitionById(num_partitions, partition_expr)


def first_n(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def previous_in_order(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    name: str,
) -> DataFrame:
    """Attach ``name``: ``value`` of the previous row of the same group in ``order`` (null for a group's first).

    Works like ``lag`` over a window partitioned by the group, but a group may span many partitions: the first row
    of each partition takes the last row of the partition before it from a one-row-per-partition table.
    """
    keys = list(groups)
    slots = sorted_slots(df, [*keys, *_cols(order)])
    row = F.struct(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col(value).alias("_v"))
    local = F.lag(row).over(Window.partitionBy(PID).orderBy(IDX))
    last = slots.groupBy(PID).agg(F.max_by(row, F.col(IDX)).alias("_last"))
    carried = last.select(PID, F.lag("_last").over(Window.orderBy(PID)).alias("_carry"))
    prev = F.coalesce(local, F.col("_carry"))
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & prev.getField(f"_k{i}").eqNullSafe(F.col(k))
    return (
        slots.join(F.broadcast(carried), PID)
        .withColumn(name, F.when(prev.isNotNull() & same, prev.getField("_v")))
        .drop(PID, IDX, "_carry")
    )


def latest_before(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str],
                  marks: dict[str, Column]) -> DataFrame:
    """Attach for every name in ``marks`` its latest non-null value among the earlier rows of the group in ``order``.

    A group may span many partitions.
    """
    slots = sorted_slots(df.withColumns({f"_mark_{n}": c for n, c in marks.items()}), [*groups, *_cols(order)])
    pieces = {f"_carry_{n}": F.max_by(f"_mark_{n}", F.when(F.col(f"_mark_{n}").isNotNull(), F.col(IDX))) for n in marks}
    known = _with_carry(slots, groups, pieces, lambda name: F.last(name, ignorenulls=True))
    within = Window.partitionBy(PID, *groups).orderBy(IDX).rowsBetween(Window.unboundedPreceding, -1)
    return known.withColumns({
        n: F.coalesce(F.last(f"_mark_{n}", ignorenulls=True).over(within), F.col(f"_carry_{n}")) for n in marks
    }).select(*df.columns, *marks)
