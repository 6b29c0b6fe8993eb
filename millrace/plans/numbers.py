"""Jobs over number messages (topic ``num_in``): parsing, running totals, count triggers, windows, iteration.

Arrival order is ``store_ts`` then ``msg_id``; all totals are 64-bit or exact decimals, so they never wrap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import iterate as it
from millrace.operators import messages as mq
from millrace.operators.ordering import global_positions, ranked_within_groups, running_aggregate
from millrace.operators.windows import count_trigger
from millrace.session import table
from millrace.sources.lines import REJECT, accepted

ARRIVAL = ["store_ts", "msg_id"]


def number_messages(spark: SparkSession, base: str, topic: str = "num_in") -> DataFrame:
    msgs = table(spark, base, "mq_messages").where(F.col("topic") == topic)
    return mq.one_per_message(msgs.select("msg_id", "queue_id", "body", "store_ts"))


def parsed_numbers(spark: SparkSession, base: str, bits: int = 32) -> DataFrame:
    return mq.with_numbers(number_messages(spark, base), bits)


def valid_numbers(spark: SparkSession, base: str, bits: int = 32) -> DataFrame:
    return accepted(parsed_numbers(spark, base, bits)).select("msg_id", "queue_id", "store_ts", "value")


def number_rejects(spark: SparkSession, base: str, bits: int = 32) -> DataFrame:
    """Number messages whose body is not a valid integer, with the reason."""
    return parsed_numbers(spark, base, bits).where(F.col(REJECT).isNotNull()).select("msg_id", REJECT)


def number_parse(spark: SparkSession, base: str) -> DataFrame:
    """Valid 32-bit numbers with their 1-based rank in arrival order among valid messages."""
    nums = valid_numbers(spark, base).select("msg_id", "store_ts", "value")
    return global_positions(nums, ARRIVAL, "arrival_no").select("msg_id", "store_ts", "value", "arrival_no")


def running_sum(spark: SparkSession, base: str) -> DataFrame:
    """Running total of all valid numbers in arrival order, one output per input."""
    nums = valid_numbers(spark, base).select("msg_id", "store_ts", F.col("value"))
    out = running_aggregate(nums.withColumn("_v", F.col("value").cast("long")), ARRIVAL, "_v", "sum", "running_sum")
    return out.select("msg_id", "value", F.col("running_sum").cast("long"))


def running_sum_by_value(spark: SparkSession, base: str) -> DataFrame:
    """Running total keyed by the value itself: the n-th occurrence of v emits n times v."""
    nums = valid_numbers(spark, base).select("msg_id", "store_ts", "value")
    ranked = ranked_within_groups(nums, ["value"], ARRIVAL, "_n")
    return ranked.select("msg_id", "value", (F.col("value").cast("long") * F.col("_n")).alias("running_sum"))


def _windowed(nums: DataFrame, size: str) -> DataFrame:
    return nums.withColumn("_w", F.window("store_ts", size)).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w")


def count_trigger_sum(spark: SparkSession, base: str, size: str = "5 seconds", every: int = 3) -> DataFrame:
    """In tumbling windows of arrival time, the window's cumulative sum after every third number."""
    nums = _windowed(valid_numbers(spark, base).withColumn("value", F.col("value").cast("long")), size)
    fired = count_trigger(nums, [], "window_start", ARRIVAL, "value", every)
    return fired.select("window_start", "window_end", "fire_no", "n_rows",
                        F.col("_cum").cast("long").alias("cumulative_sum"))


def merged_number_streams(spark: SparkSession, base: str, n_streams: int = 3) -> DataFrame:
    """The number messages as ``n_streams`` streams split by queue (queue_id mod n), merged back into one."""
    msgs = table(spark, base, "mq_messages").where("topic = 'num_in'").select("msg_id", "queue_id", "body", "store_ts")
    parts = [msgs.where(F.pmod(F.col("queue_id"), F.lit(n_streams)) == i) for i in range(n_streams)]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return mq.one_per_message(merged)


def union_count_trigger(spark: SparkSession, base: str, size: str = "5 seconds", every: int = 3) -> DataFrame:
    """Three merged number streams, 64-bit parsing, then the count-of-three trigger with exact sums."""
    parsed = accepted(mq.with_numbers(merged_number_streams(spark, base), bits=64))
    nums = _windowed(parsed.select("msg_id", "store_ts", F.col("value").cast("decimal(38,0)").alias("value")), size)
    fired = count_trigger(nums, [], "window_start", ARRIVAL, "value", every)
    return fired.select("window_start", "window_end", "fire_no", "n_rows",
                        F.col("_cum").cast("decimal(38,0)").alias("cumulative_sum"))


def sliding_sum(spark: SparkSession, base: str, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """Count and 64-bit sum of valid numbers per window of arrival time sliding by ``slide``."""
    nums = valid_numbers(spark, base)
    w = F.window("store_ts", size, slide)
    agg = nums.groupBy(w.alias("_w")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("value").cast("long")).alias("total")
    )
    return agg.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "n_rows", "total")


def iterate_bulk(spark: SparkSession, base: str, rounds: int = 2) -> DataFrame:
    """Add one to every valid number, ``rounds`` times over the whole set."""
    nums = valid_numbers(spark, base).select("msg_id", "value", F.col("value").cast("long").alias("result"))
    return it.iterate_bulk(nums, lambda df: df.withColumn("result", F.col("result") + 1), rounds)


def iterate_feedback(spark: SparkSession, base: str, max_rounds: int = 10) -> DataFrame:
    """Step each number by one per round; values > 0 are emitted, values > 100 are fed back, within a limit."""
    nums = valid_numbers(spark, base).select("msg_id", F.col("value").cast("long").alias("value"))
    out = it.iterate_feedback(
        nums,
        step=lambda df: df.withColumn("value", F.col("value") + 1),
        emit=lambda df: F.col("value") > 0,
        feed_back=lambda df: F.col("value") > 100,
        max_rounds=max_rounds,
    )
    return out.select("msg_id", F.col("round").cast("int"), "value")


# --- reference SQL (DuckDB), used by the tests to check the jobs above ----------------------------------------------

_VALID_NUMBERS = """
SELECT msg_id, any_value(queue_id) AS queue_id, any_value(store_ts) AS store_ts,
       CAST(any_value(try(decode(body))) AS INTEGER) AS value
FROM mq_messages WHERE topic = 'num_in'
GROUP BY msg_id
HAVING regexp_full_match(any_value(try(decode(body))), '[+-]?[0-9]+')
   AND try_cast(any_value(try(decode(body))) AS INTEGER) IS NOT NULL
"""

NUMBER_PARSE_SQL = f"""
SELECT msg_id, store_ts, value, row_number() OVER (ORDER BY store_ts, msg_id) AS arrival_no
FROM ({_VALID_NUMBERS})
"""

RUNNING_SUM_SQL = f"""
SELECT msg_id, value,
       CAST(sum(value) OVER (ORDER BY store_ts, msg_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_sum
FROM ({_VALID_NUMBERS})
"""

RUNNING_SUM_BY_VALUE_SQL = f"""
SELECT msg_id, value,
       CAST(value AS BIGINT) * row_number() OVER (PARTITION BY value ORDER BY store_ts, msg_id) AS running_sum
FROM ({_VALID_NUMBERS})
"""


def _count_trigger_sql(valid: str, sum_type: str) -> str:
    return f"""
WITH w AS (SELECT *, time_bucket(INTERVAL 5 SECOND, store_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start
           FROM ({valid})),
r AS (SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY store_ts, msg_id) AS n,
             sum(value) OVER (PARTITION BY window_start ORDER BY store_ts, msg_id ROWS UNBOUNDED PRECEDING) AS cum
      FROM w)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, CAST(n // 3 AS INTEGER) AS fire_no,
       n AS n_rows, CAST(cum AS {sum_type}) AS cumulative_sum
FROM r WHERE n % 3 = 0
"""


COUNT_TRIGGER_SUM_SQL = _count_trigger_sql(_VALID_NUMBERS, "BIGINT")

UNION_COUNT_TRIGGER_SQL = _count_trigger_sql("""
SELECT msg_id, any_value(store_ts) AS store_ts, CAST(any_value(try(decode(body))) AS DECIMAL(38,0)) AS value
FROM mq_messages WHERE topic = 'num_in'
GROUP BY msg_id
HAVING regexp_full_match(any_value(try(decode(body))), '[+-]?[0-9]+')
   AND try_cast(any_value(try(decode(body))) AS BIGINT) IS NOT NULL
""", "DECIMAL(38,0)")

SLIDING_SUM_SQL = f"""
WITH w AS (SELECT *, unnest([time_bucket(INTERVAL 5 SECOND, store_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00'),
                            time_bucket(INTERVAL 5 SECOND, store_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00')
                              - INTERVAL 5 SECOND]) AS window_start
           FROM ({_VALID_NUMBERS}))
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, count(*) AS n_rows,
       CAST(sum(value) AS BIGINT) AS total
FROM w GROUP BY window_start
"""

ITERATE_BULK_SQL = f"SELECT msg_id, value, CAST(value AS BIGINT) + 2 AS result FROM ({_VALID_NUMBERS})"

# A value above 100 stays above 100, so it is fed back through every round; any other value runs round 1 only.
ITERATE_FEEDBACK_SQL = f"""
SELECT msg_id, CAST(r AS INTEGER) AS round, CAST(value AS BIGINT) + r AS value
FROM ({_VALID_NUMBERS}), range(1, 11) t(r)
WHERE (r = 1 OR CAST(value AS BIGINT) + 1 > 100) AND CAST(value AS BIGINT) + r > 0
"""
