"""Rows that are told apart by a number, where keys may repeat or be null."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import stored


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, and the name of its column, which ``docs`` doesn't use.

    The numbers are stored with the rows, so they are the same whenever a job reads them.
    """
    taken = {c.lower() for c in docs.columns}
    name = next(n for n in (f"_row_{i}" for i in count()) if n not in taken)
    return stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def without(rows: DataFrame, name: str, gone: DataFrame) -> DataFrame:
    """The rows of :func:`numbered` whose number is not in ``gone(number)``, without the number."""
    return rows.join(gone, rows[name] == gone["number"], "left_anti").drop(name)
