"""Jobs over timed stream lines (``tick_lines``): parsing, formatting, event-time windows, lateness and firings.

Lines read ``millis,msg,dateTime,topic``; ``arrival_seq`` is arrival order and ``arrival_ts`` the arrival clock.
The event-time jobs use a 3 s window (sliding by 2 s or tumbling), a watermark 1 s behind the largest event time
seen, and 5 s of allowed lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.timefmt import format_millis
from millrace.operators import windows as win
from millrace.session import frozen, scratch_path, table
from millrace.sinks.files import write_text
from millrace.sources.lines import accepted, parse_timed_lines, rejected

SIZE, SLIDE, DELAY, LATENESS = 3000, 2000, 1000, 5000
TICK_COLUMNS = ["arrival_seq", "event_ms", "msg", "date_time", "topic"]


def tick_lines(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "tick_lines")


def parsed_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Every line with its parsed fields and reject reason."""
    return parse_timed_lines(tick_lines(spark, base))


def tick_parse(spark: SparkSession, base: str) -> DataFrame:
    """Valid timed lines as typed records, one per arrival."""
    return accepted(parsed_ticks(spark, base)).select(*TICK_COLUMNS)


def tick_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Malformed timed lines set aside, with the reason."""
    return rejected(parsed_ticks(spark, base), "arrival_seq")


def tick_format_millis(spark: SparkSession, base: str, zone: str = "+08:00") -> DataFrame:
    """Event time printed in a fixed-offset zone as ``yyyy-MM-dd HH:mm:ss.SSSS``."""
    ticks = tick_parse(spark, base)
    return ticks.select("arrival_seq", "event_ms", format_millis(F.col("event_ms"), zone).alias("text"))


# --- watermark and pairs --------------------------------------------------------------------------------------------


def ticks_with_watermark(spark: SparkSession, base: str, delay: int = DELAY) -> DataFrame:
    """Valid rows with the watermark each met (global over topics, in arrival order)."""
    ticks = tick_parse(spark, base).select("arrival_seq", "event_ms", "msg", "topic")
    return win.with_watermark_column(ticks, "arrival_seq", "event_ms", delay)


def tick_pairs(spark: SparkSession, base: str, size: int = SIZE, slide: int = SLIDE, delay: int = DELAY,
               lateness: int = LATENESS) -> DataFrame:
    rows = ticks_with_watermark(spark, base, delay)
    return win.classify_pairs(rows, "event_ms", size, slide, lateness)


def tick_pair_status(spark: SparkSession, base: str) -> DataFrame:
    """Every (row, sliding window) pair classified as on time, late or dropped."""
    pairs = tick_pairs(spark, base)
    return pairs.select("arrival_seq", "topic", "window_start_ms", "window_end_ms", "watermark_ms", "status")


def late_rows(rows: DataFrame, size: int, slide: int, lateness: int) -> DataFrame:
    dropped = win.all_windows_dropped(F.col("event_ms"), F.col("watermark_ms"), size, slide, lateness)
    return rows.where(dropped).select("arrival_seq", "topic", "event_ms", "msg", "watermark_ms")


def tick_late_rows(spark: SparkSession, base: str) -> DataFrame:
    """Side output of the sliding job: rows too late for every window they belong to."""
    return late_rows(ticks_with_watermark(spark, base), SIZE, SLIDE, LATENESS)


def tick_lateness_report(spark: SparkSession, base: str) -> DataFrame:
    """Per topic: valid rows, pairs by status, rows sent to the late output and the largest lateness.

    One aggregation over the pairs: each row is counted once, on the pair of its latest window.
    """
    pairs = tick_pairs(spark, base)
    latest = F.col("window_start_ms") == win.floor_div(F.col("event_ms"), SLIDE) * F.lit(SLIDE)
    dropped_all = win.all_windows_dropped(F.col("event_ms"), F.col("watermark_ms"), SIZE, SLIDE, LATENESS)
    behind = F.col("watermark_ms") - F.col("event_ms")
    return pairs.groupBy("topic").agg(
        F.count(F.when(latest, 1)).alias("n_rows"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(f"n_{s}") for s in ("on_time", "late", "dropped")],
        F.count(F.when(latest & dropped_all, 1)).alias("n_side_output"),
        F.max(F.when(behind > 0, behind)).alias("max_lateness_ms"),
    )


LISTING_COLUMNS = ["topic", "window_start_ms", "window_end_ms", "pos", "arrival_seq", "event_ms", "msg"]


def window_listing(pairs: DataFrame) -> DataFrame:
    """Final members of each (topic, window), ranked by event time then arrival."""
    kept = pairs.where(F.col("status") != win.DROPPED)
    ranked = win.rank_in_window(kept, ["topic", "window_start_ms"], ["event_ms", "arrival_seq"])
    return ranked.select(*LISTING_COLUMNS)


def tick_sliding_listing(spark: SparkSession, base: str) -> DataFrame:
    """Members of each 3 s window sliding by 2 s, per topic, in event-time order (late rows excluded)."""
    return window_listing(tick_pairs(spark, base))


def tick_tumbling_listing(spark: SparkSession, base: str, late_target: str | None = None) -> DataFrame:
    """Members of each 3 s tumbling window, per topic, in event-time order; rows too late for their window are
    written to a second output (``late_target``, a fresh folder by default) and malformed lines are set aside."""
    rows = frozen(ticks_with_watermark(spark, base))
    late_rows(rows, SIZE, SIZE, LATENESS).write.mode("errorifexists").parquet(
        late_target or scratch_path(spark, "tumbling-late"))
    return window_listing(win.classify_pairs(rows, "event_ms", SIZE, SIZE, LATENESS))


def _tumbling_kept(spark: SparkSession, base: str) -> DataFrame:
    return tick_pairs(spark, base, slide=SIZE).where(F.col("status") != win.DROPPED)


def tick_window_sum(spark: SparkSession, base: str) -> DataFrame:
    """Exact sum of the event times of each tumbling window's final members."""
    kept = _tumbling_kept(spark, base)
    return kept.groupBy("topic", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("event_ms").cast("decimal(38,0)")).cast("decimal(38,0)").alias("sum_event_ms"),
    )


def tick_window_average(spark: SparkSession, base: str) -> DataFrame:
    """Average event time per tumbling window, with integer division before the conversion to double."""
    kept = _tumbling_kept(spark, base)
    agg = kept.groupBy("topic", "window_start_ms", "window_end_ms").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("event_ms").cast("decimal(38,0)")).alias("_sum")
    )
    avg = F.call_function("div", F.col("_sum"), F.col("n_rows").cast("decimal(38,0)")).cast("double")
    return agg.select("topic", "window_start_ms", "window_end_ms", "n_rows", avg.alias("avg_event_ms"))


def tick_window_firings(spark: SparkSession, base: str) -> DataFrame:
    """Every firing of the sliding windows: on-time firing, one re-firing per late row, end-of-input firing."""
    rows = ticks_with_watermark(spark, base)
    pairs = win.classify_pairs(rows, "event_ms", SIZE, SLIDE, LATENESS)
    return win.window_firings(pairs, rows, ["topic"], "arrival_seq", "event_ms", SIZE, SLIDE, DELAY)


# --- processing-time (arrival) windows ------------------------------------------------------------------------------

ARRIVAL_COLUMNS = ["topic", "window_start", "window_end", "pos", "arrival_seq", "event_ms", "msg"]


def _arrival_listing(spark: SparkSession, base: str, size: str, slide: str | None) -> DataFrame:
    ticks = accepted(parsed_ticks(spark, base)).select("arrival_seq", "arrival_ts", "event_ms", "msg", "topic")
    w = F.window("arrival_ts", size, slide) if slide else F.window("arrival_ts", size)
    windowed = ticks.withColumn("_w", w).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    )
    ranked = win.rank_in_window(windowed, ["topic", "window_start"], ["event_ms", "arrival_seq"])
    return ranked.select(*ARRIVAL_COLUMNS)


def tick_arrival_tumbling(spark: SparkSession, base: str) -> DataFrame:
    """3 s tumbling windows of arrival time per topic, members sorted by event time; nothing is late."""
    return _arrival_listing(spark, base, "3 seconds", None)


def tick_arrival_sliding(spark: SparkSession, base: str) -> DataFrame:
    """3 s windows of arrival time sliding by 2 s per topic, members sorted by event time; nothing is late."""
    return _arrival_listing(spark, base, "3 seconds", "2 seconds")


# --- generated sequence ---------------------------------------------------------------------------------------------


def sequence_rows(spark: SparkSession, lo: int, hi: int) -> DataFrame:
    """Longs from ``lo`` to ``hi``, both ends included (none when ``hi < lo``), spread over the cluster."""
    if hi < lo:
        return spark.range(0, 0).select(F.col("id").alias("value"))
    return spark.range(lo, hi + 1).select(F.col("id").alias("value"))


def sequence_to_text(spark: SparkSession, base: str, lo: int = 0, hi: int | None = None,
                     target: str | None = None) -> DataFrame:
    """Sequence ``lo..hi`` written as text, one number per line; ``hi`` defaults to the tick line count."""
    if hi is None:
        hi = tick_lines(spark, base).count()
    rows = sequence_rows(spark, lo, hi)
    write_text(rows.select(F.col("value").cast("string")), target or scratch_path(spark, "sequence"))
    return rows


# --- reference SQL (DuckDB), used by the tests to check the jobs above ----------------------------------------------

TICK_PARSE_SQL = """
SELECT arrival_seq, CAST(f[1] AS BIGINT) AS event_ms, f[2] AS msg, f[3] AS date_time, f[4] AS topic
FROM (SELECT arrival_seq, string_split(line, ',') AS f FROM tick_lines)
WHERE len(f) >= 4 AND regexp_full_match(f[1], '-?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL
"""

_TICK_WM = f"""
WITH t AS ({TICK_PARSE_SQL}),
wm AS (SELECT *, max(event_ms) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000
              AS watermark_ms FROM t)
"""


def _pairs_sql(size: int, slide: int) -> str:
    return f"""{_TICK_WM},
pairs AS (
  SELECT *, window_start_ms + {size} AS window_end_ms,
         CASE WHEN watermark_ms IS NOT NULL AND window_start_ms + {size} - 1 + 5000 <= watermark_ms THEN 'dropped'
              WHEN watermark_ms IS NOT NULL AND window_start_ms + {size} - 1 <= watermark_ms THEN 'late'
              ELSE 'on_time' END AS status
  FROM (SELECT *, unnest(generate_series(CAST(floor((event_ms - {size}) / {slide}.0) AS BIGINT) + 1,
                                         CAST(floor(event_ms / {slide}.0) AS BIGINT))) * {slide} AS window_start_ms
        FROM wm))
"""


TICK_PAIR_STATUS_SQL = _pairs_sql(3000, 2000) + """
SELECT arrival_seq, topic, window_start_ms, window_end_ms, watermark_ms, status FROM pairs
"""

TICK_LATE_ROWS_SQL = _pairs_sql(3000, 2000) + """
SELECT arrival_seq, topic, event_ms, msg, watermark_ms FROM pairs
GROUP BY ALL HAVING bool_and(status = 'dropped')
"""

TICK_LATENESS_REPORT_SQL = _pairs_sql(3000, 2000) + """,
per_row AS (SELECT arrival_seq, topic, event_ms, watermark_ms, bool_and(status = 'dropped') AS all_dropped
            FROM pairs GROUP BY ALL)
SELECT r.topic, r.n_rows, p.n_on_time, p.n_late, p.n_dropped, r.n_side_output, r.max_lateness_ms
FROM (SELECT topic, count(*) AS n_rows, count(*) FILTER (WHERE all_dropped) AS n_side_output,
             max(watermark_ms - event_ms) FILTER (WHERE watermark_ms - event_ms > 0) AS max_lateness_ms
      FROM per_row GROUP BY topic) r
JOIN (SELECT topic, count(*) FILTER (WHERE status = 'on_time') AS n_on_time,
             count(*) FILTER (WHERE status = 'late') AS n_late,
             count(*) FILTER (WHERE status = 'dropped') AS n_dropped FROM pairs GROUP BY topic) p USING (topic)
"""


def _listing_sql(size: int, slide: int) -> str:
    return _pairs_sql(size, slide) + """
SELECT topic, window_start_ms, window_end_ms,
       CAST(row_number() OVER (PARTITION BY topic, window_start_ms ORDER BY event_ms, arrival_seq) AS INTEGER) AS pos,
       arrival_seq, event_ms, msg
FROM pairs WHERE status <> 'dropped'
"""


TICK_SLIDING_LISTING_SQL = _listing_sql(3000, 2000)
TICK_TUMBLING_LISTING_SQL = _listing_sql(3000, 3000)

TICK_WINDOW_SUM_SQL = _pairs_sql(3000, 3000) + """
SELECT topic, window_start_ms, window_end_ms, count(*) AS n_rows, CAST(sum(event_ms) AS DECIMAL(38,0)) AS sum_event_ms
FROM pairs WHERE status <> 'dropped' GROUP BY ALL
"""

TICK_WINDOW_AVERAGE_SQL = _pairs_sql(3000, 3000) + """
SELECT topic, window_start_ms, window_end_ms, count(*) AS n_rows,
       CAST(CAST(sum(event_ms) AS HUGEINT) // count(*) AS DOUBLE) AS avg_event_ms
FROM pairs WHERE status <> 'dropped' GROUP BY ALL
"""

TICK_FORMAT_MILLIS_SQL = f"""
SELECT arrival_seq, event_ms,
       strftime(make_timestamp((event_ms + 28800000) * 1000), '%Y-%m-%d %H:%M:%S') || '.' ||
       lpad(CAST(((event_ms + 28800000) % 1000 + 1000) % 1000 AS VARCHAR), 4, '0') AS text
FROM ({TICK_PARSE_SQL})
"""


def _arrival_sql(size_s: int, slide_s: int) -> str:
    return f"""
WITH t AS (SELECT p.*, l.arrival_ts FROM ({TICK_PARSE_SQL}) p JOIN tick_lines l USING (arrival_seq)),
w AS (SELECT *, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + {size_s}) * 1000000) AS window_end
      FROM (SELECT *, unnest(generate_series(
                CAST(floor((epoch_us(arrival_ts) / 1e6 - {size_s}) / {slide_s}) AS BIGINT) + 1,
                CAST(floor(epoch_us(arrival_ts) / 1e6 / {slide_s}) AS BIGINT))) * {slide_s} AS s FROM t)
      WHERE epoch_us(arrival_ts) < (s + {size_s}) * 1000000 AND epoch_us(arrival_ts) >= s * 1000000)
SELECT topic, window_start, window_end,
       CAST(row_number() OVER (PARTITION BY topic, window_start ORDER BY event_ms, arrival_seq) AS INTEGER) AS pos,
       arrival_seq, event_ms, msg
FROM w
"""


TICK_ARRIVAL_TUMBLING_SQL = _arrival_sql(3, 3)
TICK_ARRIVAL_SLIDING_SQL = _arrival_sql(3, 2)

SEQUENCE_TO_TEXT_SQL = "SELECT range AS value FROM range(0, (SELECT count(*) FROM tick_lines) + 1)"

TICK_TIME_BUCKETS_SQL = "SELECT arrival_seq, strftime(arrival_ts, '%Y-%m-%d--%H') AS bucket, line FROM tick_lines"
