"""Parsers for raw text lines held in a column.

Each parser keeps every input row and adds the parsed fields plus ``reject_reason``: null for a good line, else a
short reason. ``accepted`` and ``rejected`` split the result, so bad lines are set aside rather than lost.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import parse_int32, parse_int64, strict_integer_text

REJECT = "reject_reason"


def accepted(df: DataFrame) -> DataFrame:
    """Rows whose line parsed, without the reason column."""
    return df.where(F.col(REJECT).isNull()).drop(REJECT)


def rejected(df: DataFrame, id_col: str) -> DataFrame:
    """Rows set aside: their id and the reason."""
    return df.where(F.col(REJECT).isNotNull()).select(id_col, REJECT)


# --- timed lines: millis,msg,dateTime,topic -------------------------------------------------------------------------


def parse_timed_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """``millis,msg,dateTime,topic`` lines to ``event_ms, msg, date_time, topic``.

    A line needs at least four comma-separated fields and a first field that is an optional minus sign and digits
    within the long range (no spaces). Fields after the fourth are ignored; the others are kept exactly as written.
    """
    parts = F.split(F.col(line), ",", -1)
    first = F.get(parts, 0)
    millis = parse_int64(first, signs="-")
    reason = (
        F.when(F.col(line) == "", F.lit("empty"))
        .when(F.size(parts) < 4, F.lit("too_few_fields"))
        .when(~strict_integer_text(first, signs="-"), F.lit("bad_millis"))
        .when(millis.isNull(), F.lit("millis_out_of_range"))
    )
    return df.select(
        "*",
        millis.alias("event_ms"),
        F.when(reason.isNull(), F.get(parts, 1)).alias("msg"),
        F.when(reason.isNull(), F.get(parts, 2)).alias("date_time"),
        F.when(reason.isNull(), F.get(parts, 3)).alias("topic"),
        reason.alias(REJECT),
    )


# --- inspection CSV: id,waferId,path,state ---------------------------------------------------------------------------

# The four fields plus a catch-all for a fifth, so a line's field count is known. Quotes follow RFC 4180 (a doubled
# quote inside a quoted field); "\u0000" as the null marker keeps empty fields as empty strings.
_CSV_FIELDS = "f1 STRING, f2 STRING, f3 STRING, f4 STRING, f5 STRING"
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "",
                "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def parse_inspection_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Headerless CSV ``id,waferId,path,state`` to ``id int, wafer_id, path, state``.

    Parsed by Spark's CSV reader: double quotes are honoured (a quoted field may hold commas and loses its
    quotes), a trailing carriage return is not data and fields after the fourth are ignored, so an unquoted state
    ends at its first comma. A line is malformed when empty, when it has fewer than four fields, or when its id,
    with surrounding spaces removed, is not a decimal int (so header lines are malformed).
    """
    text = F.regexp_replace(F.col(line), "\r$", "")
    # Exploded from an array of one, a line is parsed once; Spark would copy the parser into every filter on its fields.
    split = df.withColumn("_fields", F.explode(F.array(F.from_csv(text, _CSV_FIELDS, _CSV_OPTIONS))))
    fields = F.col("_fields")
    id_value = parse_int32(F.trim(fields.getField("f1")))
    reason = (
        F.when(text == "", F.lit("empty"))
        .when(fields.getField("f4").isNull(), F.lit("too_few_fields"))
        .when(id_value.isNull(), F.lit("bad_id"))
    )
    good = reason.isNull()
    return split.select(
        "*",
        F.when(good, id_value).alias("id"),
        F.when(good, fields.getField("f2")).alias("wafer_id"),
        F.when(good, fields.getField("f3")).alias("path"),
        F.when(good, fields.getField("f4")).alias("state"),
        reason.alias(REJECT),
    ).drop("_fields")


# --- application log lines ------------------------------------------------------------------------------------------

# time (two words), level, thread in brackets, logger, message; fields are separated by two spaces and the level is
# padded, so one or two spaces follow it.
LOG_PATTERN = r"(?s)^(\S+ \S+)  (\w+) +(\[.*?\])  (\S+)  (.*)$"
LOG_FIELDS = ["date_time", "log_level", "thread_name", "class_name", "msg"]


def parse_log_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Log lines to time, level, thread (with brackets), logger and message; other lines are rejected."""
    c = F.col(line)
    ok = c.rlike(LOG_PATTERN)
    cols = [F.when(ok, F.regexp_extract(c, LOG_PATTERN, i + 1)).alias(n) for i, n in enumerate(LOG_FIELDS)]
    reason = F.when(~ok, F.when(c == "", F.lit("empty")).otherwise(F.lit("no_match")))
    return df.select("*", *cols, reason.alias(REJECT))


def split_delimited(df: DataFrame, line: str = "line", delimiter: str = "  ",
                    names: list[str] = LOG_FIELDS) -> DataFrame:
    """Cut lines literally at every ``delimiter`` (left to right, no overlap) into ``names``.

    Extra pieces are dropped; a line with fewer pieces than names is rejected. Nothing is trimmed.
    """
    parts = F.split(F.col(line), re.escape(delimiter), -1)
    reason = F.when(F.size(parts) < len(names), F.lit("too_few_fields"))
    good = reason.isNull()
    cols = [F.when(good, F.get(parts, i)).alias(n) for i, n in enumerate(names)]
    return df.select("*", *cols, reason.alias(REJECT))
