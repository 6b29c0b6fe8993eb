"""User functions over DataFrames, all Arrow-batched (pandas in, pandas out).

Column expressions come first; these forms are for logic that expressions cannot state:

- :func:`map_values`      per-row value or predicate (a scalar pandas UDF).
- :func:`flat_map`        zero or more rows per input row (``mapInPandas``).
- :func:`join_each`       each row joined to the rows that a table function makes of it (a lateral join).
- :func:`map_partitions`  a function over each hash partition's rows.
- :func:`visit_groups`    each group's rows in a sort order, in contiguous chunks with their position, so a group of
                          any size is never held by one task.
- :func:`aggregate`       create / add / merge / result aggregates, combined per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import batched

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from millrace.operators.ordering import ranked_within_groups
from millrace.session import ship_package


def map_values(fn: Callable[..., pd.Series], return_type: T.DataType | str, *cols: Column | str) -> Column:
    """A column computed by ``fn`` from pandas Series of ``cols`` (batch at a time)."""
    return F.pandas_udf(fn, return_type)(*cols)


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Rows produced by ``fn`` from each batch of input rows (any number per input row)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)

    return df.mapInPandas(run, schema)


def join_each(df: DataFrame, fn: Callable[..., Iterable[tuple]], schema: str, *cols: str) -> DataFrame:
    """Each row of ``df`` beside every row that ``fn`` makes of its ``cols``; other columns never reach Python.

    A row of which ``fn`` makes nothing is left out.
    """

    class Made:
        def eval(self, *values):
            yield from fn(*values)

    made = F.udtf(Made, returnType=schema, useArrow=True)
    return df.lateralJoin(made(*[F.col(c).outer() for c in cols]))


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                   schema: T.StructType | str, num_partitions: int, keys: Sequence[str]) -> DataFrame:
    """``fn`` over all rows of each hash partition (rows with equal ``keys`` share a partition).

    ``fn`` receives the partition as an iterator of Arrow batches and yields output frames, so it can fold a
    partition of any size without holding it in memory.
    """
    return df.repartition(num_partitions, *keys).mapInPandas(fn, schema)


def visit_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str,
                 pos: str = "pos") -> DataFrame:
    """Call ``fn`` on each group's rows in ``order``, chunk by chunk, with the 1-based position ``pos`` in the group.

    Rows are ranked per group without gathering groups (see ``ranked_within_groups``) and range-sorted by
    (keys, position), so ``fn`` sees each group as contiguous, ordered slices. ``fn`` must not assume a slice is
    the whole group; the position says where the slice stands.
    """
    ranked = ranked_within_groups(df, keys, order, pos)
    return flat_map(ranked.orderBy(*keys, pos), fn, schema)


# Rows after which a task passes its accumulators on, and rows turned into Python values at once.
HELD_ROWS, CHUNK = 200_000, 1_000


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    create: Callable[[], tuple],
    add: Callable[..., tuple],
    merge: Callable[[tuple, tuple], tuple],
    result: Callable[[tuple], tuple],
    acc_schema: T.StructType,
    out_schema: T.StructType,
) -> DataFrame:
    """User aggregate in the create / add / merge / result form, with a map-side combine.

    ``add(acc, *values)`` takes one row's other columns as Python values, in the order of ``df``. It and ``merge`` return
    the new accumulator and may change the first one given. ``out_schema`` begins with the keys.

    Each task folds its rows into one accumulator per key and passes them on after every ``HELD_ROWS`` rows, so it never
    holds more than those rows put in and a hot key stays cheap. Accumulators are then gathered by key and merged. Both
    steps work through Arrow batches of many keys: a key of few rows costs no more than its rows.
    """
    ship_package(df.sparkSession)
    others = [c for c in df.columns if c not in keys]
    key_fields = [df.schema[k] for k in keys]
    partial_schema = T.StructType(key_fields + list(acc_schema.fields))
    n = len(keys)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accs, held = {}, 0
        for b in batches:
            for row in _rows(b):
                k = row[:n]
                accs[k] = add(accs[k] if k in accs else create(), *row[n:])
            held += b.num_rows
            if held >= HELD_ROWS:
                yield from _batches(((*k, *a) for k, a in accs.items()), partial_schema)
                accs, held = {}, 0
        yield from _batches(((*k, *a) for k, a in accs.items()), partial_schema)

    partials = df.select(*keys, *others).mapInArrow(fold, partial_schema)
    gathered = partials.groupBy(*keys).agg(F.collect_list(F.struct(*acc_schema.fieldNames())).alias("accs"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield from _batches(((*k, *result(reduce(merge, (tuple(a.values()) for a in accs), create())))
                                 for *k, accs in _rows(b)), out_schema)

    return gathered.mapInArrow(finish, out_schema)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of ``batch`` as tuples of Python values."""
    for start in range(0, batch.num_rows, CHUNK):
        yield from zip(*(c.to_pylist() for c in batch.slice(start, CHUNK).columns))


def _batches(rows: Iterable[tuple], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    """``rows`` as Arrow batches of ``schema``."""
    types = [to_arrow_type(f.dataType) for f in schema]
    for chunk in batched(rows, CHUNK):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*chunk), types)], schema.fieldNames())


def reduce_pairwise(df: DataFrame, keys: Sequence[str], value: str, fn: Callable[[object, object], object],
                    value_type: T.DataType) -> DataFrame:
    """Pairwise reduce of ``value`` per key (``fn`` must be associative), through :func:`aggregate`."""
    acc_schema = T.StructType([T.StructField("has", T.BooleanType()), T.StructField("acc", value_type)])

    def add(acc, v):
        if v is None or v != v:
            return acc
        return True, fn(acc[1], v) if acc[0] else v

    def merge(a, b):
        if not b[0]:
            return a
        if not a[0]:
            return b
        return True, fn(a[1], b[1])

    out = T.StructType([df.schema[k] for k in keys] + [T.StructField(value, value_type)])
    return aggregate(df.select(*keys, value), keys, lambda: (False, None), add, merge, lambda a: (a[1],), acc_schema, out)
