"""Strict number parsing: text is valid only when it is exactly an optionally signed decimal integer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_integer_text(c: Column, signs: str = "+-") -> Column:
    """True when ``c`` is an optional sign from ``signs`` followed only by ASCII digits (no spaces)."""
    sign = f"[{signs}]?" if signs else ""
    return F.coalesce(c.rlike(f"^{sign}[0-9]+\\z"), F.lit(False))


def parse_int32(c: Column, signs: str = "+-") -> Column:
    """Signed 32-bit value of strict integer text; null when not strict or out of range."""
    return F.when(strict_integer_text(c, signs), c.try_cast("int"))


def parse_int64(c: Column, signs: str = "+-") -> Column:
    """Signed 64-bit value of strict integer text; null when not strict or out of range."""
    return F.when(strict_integer_text(c, signs), c.try_cast("long"))
