"""Time formatting that does not depend on the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _offset_millis(zone: str) -> int:
    m = re.fullmatch(r"([+-])(\d{2}):?(\d{2})", zone.strip())
    if not m:
        raise ValueError(f"zone must be a fixed offset such as +08:00, got {zone!r}")
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60) * 1000


def format_millis(ms: Column, zone: str = "+08:00", millis_digits: int = 4) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss.`` plus the millisecond of the second zero-padded.

    The offset is added to the instant and the result is printed as a UTC wall clock, so the session zone plays
    no part. ``millis_digits=4`` prints 354 ms as ``0354``.
    """
    shifted = ms + F.lit(_offset_millis(zone))
    secs = F.floor(shifted / 1000)
    frac = (shifted - secs * 1000).cast("int")
    utc_wall = F.from_utc_timestamp(F.timestamp_seconds(secs), F.current_timezone())
    wall = F.date_format(utc_wall, "yyyy-MM-dd HH:mm:ss")
    return F.concat(wall, F.lit("."), F.lpad(frac.cast("string"), millis_digits, "0"))
