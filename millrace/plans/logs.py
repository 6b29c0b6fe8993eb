"""Jobs over application log lines (``app_log_lines``), one row per line of files in nested folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.ordering import latest_before
from millrace.session import scratch_path, table
from millrace.sinks.files import write_kv_text
from millrace.sources.lines import LOG_FIELDS, REJECT, accepted, parse_log_lines, rejected, split_delimited

LOG_COLUMNS = ["line_id", "file_path", "line_no", *LOG_FIELDS]


def log_lines(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "app_log_lines")


def app_log_parse(spark: SparkSession, base: str) -> DataFrame:
    """Log lines split into time, level, thread, logger and message; other lines are set aside."""
    return accepted(parse_log_lines(log_lines(spark, base))).select(*LOG_COLUMNS)


def app_log_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Lines that are not log records (stack traces, empty lines), with the reason."""
    return rejected(parse_log_lines(log_lines(spark, base)), "line_id")


def owned_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``owner``, the ``line_id`` of the record that it starts or continues; null before the first one.

    Lines of a file are taken by ``line_no``, then ``line_id``. A file may be larger than any task can hold.
    """
    parsed = parse_log_lines(lines)
    own = F.when(F.col(REJECT).isNull(), F.col("line_id"))
    held = latest_before(parsed, ["file_path"], ["line_no", "line_id"], {"owner": own})
    return held.withColumn("owner", F.coalesce(own, "owner"))


def whole_records(owned: DataFrame) -> DataFrame:
    """Log records with their continuation lines (stack traces, empty lines) appended to the message, one a line."""
    starts = F.col("line_id") == F.col("owner")
    text = F.when(starts, F.col("msg")).otherwise(F.col("line"))
    records = owned.where("owner IS NOT NULL").groupBy("owner", "file_path").agg(
        *[F.max(F.when(starts, F.col(c))).alias(c) for c in ("date_time", "log_level", "class_name")],
        F.count_if(~starts).alias("n_more"),
        F.sort_array(F.collect_list(F.struct("line_no", "line_id", text.alias("text")))).alias("lines"))
    return records.select(F.col("owner").alias("line_id"), "file_path", "date_time", "log_level", "class_name", "n_more",
                          F.array_join("lines.text", "\n").alias("full_msg"))


def app_log_split_delimited(spark: SparkSession, base: str) -> DataFrame:
    """Lines cut literally on two spaces into five fields; shorter lines are set aside."""
    return accepted(split_delimited(log_lines(spark, base))).select(*LOG_COLUMNS)


def log_level_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Parsed lines per hour, level and logger, with the number of empty messages."""
    parsed = app_log_parse(spark, base)
    return parsed.groupBy(F.substring("date_time", 1, 13).alias("hour"), "log_level", "class_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.col("msg") == "", 1)).alias("n_empty_msg")
    )


def swap_mapper(df: DataFrame, offset: str, line: str) -> DataFrame:
    """Mapper: (offset, line) becomes (line, offset)."""
    return df.select(F.col(line).alias("key"), F.col(offset).alias("value"))


def constant_reducer(pairs: DataFrame, constant: int = 100) -> DataFrame:
    """Reducer: one (key, constant) per distinct key, whatever its values."""
    return pairs.select("key").distinct().select(F.col("key").alias("line"), F.lit(constant).cast("int").alias("n"))


def log_line_constant_count(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Map-reduce pair over every log line: swap offset and line, emit 100 per distinct line, write key-tab-value."""
    pairs = swap_mapper(log_lines(spark, base), "line_id", "line")
    out = constant_reducer(pairs)
    write_kv_text(out, "line", "n", target or scratch_path(spark, "line-count"))
    return out


# --- reference SQL (DuckDB), used by the tests to check the jobs above ----------------------------------------------

_LOG_RE = r"(?s)^(\S+ \S+)  (\w+) +(\[.*?\])  (\S+)  (.*)$"

APP_LOG_PARSE_SQL = f"""
SELECT line_id, file_path, line_no,
       regexp_extract(line, '{_LOG_RE}', 1) AS date_time, regexp_extract(line, '{_LOG_RE}', 2) AS log_level,
       regexp_extract(line, '{_LOG_RE}', 3) AS thread_name, regexp_extract(line, '{_LOG_RE}', 4) AS class_name,
       regexp_extract(line, '{_LOG_RE}', 5) AS msg
FROM app_log_lines WHERE regexp_matches(line, '{_LOG_RE}')
"""

APP_LOG_SPLIT_DELIMITED_SQL = """
SELECT line_id, file_path, line_no, p[1] AS date_time, p[2] AS log_level, p[3] AS thread_name, p[4] AS class_name,
       p[5] AS msg
FROM (SELECT *, string_split(line, '  ') AS p FROM app_log_lines) WHERE len(p) >= 5
"""

LOG_LEVEL_HOURLY_SQL = f"""
SELECT substr(date_time, 1, 13) AS hour, log_level, class_name, count(*) AS n_lines,
       count(*) FILTER (WHERE msg = '') AS n_empty_msg
FROM ({APP_LOG_PARSE_SQL}) GROUP BY ALL
"""

LOG_LINE_CONSTANT_COUNT_SQL = "SELECT DISTINCT line, CAST(100 AS INTEGER) AS n FROM app_log_lines"

APP_LOG_RECORDS_SQL = f"""
WITH l AS (SELECT a.*, p.date_time, p.log_level, p.class_name, p.msg, p.line_id IS NOT NULL AS starts
           FROM app_log_lines a LEFT JOIN ({APP_LOG_PARSE_SQL}) p USING (line_id)),
o AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY file_path ORDER BY line_no, line_id) AS no FROM l)
SELECT max(line_id) FILTER (WHERE starts) AS line_id, file_path, max(date_time) AS date_time, max(log_level) AS log_level,
       max(class_name) AS class_name, count(*) - 1 AS n_more,
       string_agg(CASE WHEN starts THEN msg ELSE line END, chr(10) ORDER BY line_no, line_id) AS full_msg
FROM o WHERE no > 0 GROUP BY file_path, no
"""
