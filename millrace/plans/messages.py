"""Jobs over the broker log (``mq_messages``) and saved consumer offsets (``mq_offsets``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.text import decode_utf8, split_tokens
from millrace.operators import messages as mq
from millrace.operators.relational import cross_product, whole_row_max_by
from millrace.session import scratch_path, table
from millrace.sources.lines import REJECT, accepted

MESSAGE_COLUMNS = [
    "msg_id", "topic", "tag", "broker", "queue_id", "queue_offset", "msg_key", "body",
    "born_ts", "store_ts", "delay_level", "correlation_id",
]


def messages(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "mq_messages")


def topic_messages(spark: SparkSession, base: str, topic: str, *cols: str) -> DataFrame:
    """One row per message of ``topic`` with ``cols`` (the filter and the projection reach the Parquet scan)."""
    wanted = cols or tuple(MESSAGE_COLUMNS)
    return mq.one_per_message(messages(spark, base).where(F.col("topic") == topic).select(*wanted))


# --- replay, decode -------------------------------------------------------------------------------------------------


def message_replay_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Consumed log without replayed copies: one row per distinct message, all columns unchanged."""
    return mq.one_per_message(messages(spark, base)).select(*MESSAGE_COLUMNS)


def message_decode_kv(spark: SparkSession, base: str, key_name: str | None = "key",
                      value_name: str | None = "value") -> DataFrame:
    """Key and body bytes as two named UTF-8 text fields (invalid bytes become U+FFFD, null stays null)."""
    cols = ["msg_id", "topic"] + [n for n in (key_name, value_name) if n is not None]
    msgs = mq.one_per_message(messages(spark, base).select("msg_id", "topic", "msg_key", "body"))
    return mq.decode_kv(msgs, key_name, value_name).select(*cols)


def message_decode_string(spark: SparkSession, base: str) -> DataFrame:
    """Body as text; a null body reads as ``""``; the key is not read."""
    msgs = mq.one_per_message(messages(spark, base).select("msg_id", "topic", "body"))
    return msgs.select("msg_id", "topic", mq.decode_string("body").alias("text"))


# --- per key --------------------------------------------------------------------------------------------------------

_KEY_ROW = ["msg_key", "msg_id", "topic", "tag", "queue_id", "queue_offset", "body", "born_ts", "store_ts"]


def message_latest_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Per message key, the whole row with the latest store time (ties: largest msg_id)."""
    msgs = messages(spark, base).select(*_KEY_ROW).where(F.col("msg_key").isNotNull())
    return whole_row_max_by(msgs, ["msg_key"], ["store_ts", "msg_id"]).select(*_KEY_ROW)


def message_earliest_per_key(spark: SparkSession, base: str) -> DataFrame:
    """Per message key, the whole row with the earliest producer time (ties: smallest msg_id)."""
    msgs = messages(spark, base).select(*_KEY_ROW).where(F.col("msg_key").isNotNull())
    return whole_row_max_by(msgs, ["msg_key"], ["born_ts", "msg_id"], smallest=True).select(*_KEY_ROW)


def top_message_keys(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per topic, the ``k`` keys with the most messages (ties by key bytes ascending).

    Counts combine partially before the shuffle; the rank filter lets Spark keep only a local top ``k`` per topic
    before the final ranking, so no task sees all keys of a topic.
    """
    msgs = mq.one_per_message(messages(spark, base).select("msg_id", "topic", "msg_key"))
    counts = msgs.where(F.col("msg_key").isNotNull()).groupBy("topic", "msg_key").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("n"), F.asc("msg_key")))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "topic", F.col("rank").cast("int").alias("rank"), "msg_key", "n"
    )


def topic_hourly_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per topic and UTC hour of arrival: messages, distinct keys, null bodies, largest store delay in ms."""
    msgs = mq.one_per_message(messages(spark, base).select(
        "msg_id", "topic", "msg_key", F.col("body").isNull().alias("no_body"), "born_ts", "store_ts"))
    delay_ms = F.expr("(unix_micros(store_ts) - unix_micros(born_ts)) div 1000")
    return msgs.groupBy("topic", F.date_trunc("hour", "store_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.countDistinct("msg_key").alias("n_keys"),
        F.count_if("no_body").alias("n_null_body"),
        F.max(delay_ms).alias("max_delay_ms"),
    )


# --- subscribe, route, publish --------------------------------------------------------------------------------------


def topic_tag_filter(spark: SparkSession, base: str, topic: str = "text_in", expr: str = "*") -> DataFrame:
    """One topic's messages whose tag matches ``expr`` (``*``, or tag names separated by ``||``)."""
    if not topic:
        raise ValueError("a topic is required")
    msgs = mq.one_per_message(
        messages(spark, base).select("msg_id", "topic", "tag", "broker", "queue_id", "queue_offset")
        .where(F.col("topic") == topic)
    )
    return mq.tag_filter(msgs, expr).select("msg_id", "tag", "broker", "queue_id", "queue_offset")


def republish_rows(spark: SparkSession, base: str, source: str, target: str) -> DataFrame:
    msgs = topic_messages(spark, base, source, "msg_id", "tag", "msg_key", "body")
    return mq.to_outgoing(msgs, F.lit(target), F.col("tag"), F.col("msg_key"), F.col("body"))


def republish_topic(spark: SparkSession, base: str, source: str = "addr_in", target: str = "addr_out",
                    publish_root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Outgoing messages for ``target`` built from ``source``: empty tag/key defaults, null bodies rejected.

    Each run publishes under a folder of its own in ``publish_root`` (a fresh root by default), by topic, with the
    rejected messages beside them under ``rejects``; its rows are returned. A run that is retried under the same
    ``run_id`` is published once: if it was complete it is read back, if not the messages are written again and one
    row for each is read.
    """
    rows = republish_rows(spark, base, source, target).persist()
    root = f"{(publish_root or scratch_path(spark, 'published')).rstrip('/')}/run={run_id or uuid.uuid4().hex}"
    out = accepted(rows).select(
        "msg_id", F.col("out_topic").alias("topic"), F.col("out_tag").alias("tag"),
        F.col("out_key").alias("key"), F.col("out_body").alias("body"),
    )
    if not _exists(spark, f"{root}/topics/_SUCCESS"):
        rows.where(F.col(REJECT).isNotNull()).select("msg_id", REJECT).write.mode("overwrite").parquet(f"{root}/rejects")
        out.write.mode("append").partitionBy("topic").parquet(f"{root}/topics")
    rows.unpersist()
    published = spark.read.schema(out.schema).parquet(f"{root}/topics").where(F.col("topic") == target)
    published = published.dropDuplicates(["msg_id"]) if run_id else published
    return published.select("msg_id", "topic", "tag", "key", "body")


def republish_rejects(spark: SparkSession, base: str, source: str = "addr_in", target: str = "addr_out") -> DataFrame:
    """Messages of ``source`` that cannot be published, with the reason."""
    rows = republish_rows(spark, base, source, target)
    return rows.where(F.col(REJECT).isNotNull()).select("msg_id", REJECT)


DELAY_COLUMNS = ["msg_id", "topic", "level_used", "deliver_at"]


def delivery_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Every message with its clamped delay level and delivery time."""
    msgs = mq.one_per_message(messages(spark, base).select("msg_id", "topic", "store_ts", "delay_level"))
    return msgs.select(
        "msg_id", "topic",
        mq.clamp_delay_level(F.col("delay_level")).cast("int").alias("level_used"),
        mq.deliver_at(F.col("store_ts"), F.col("delay_level")).alias("deliver_at"),
    )


def delayed_delivery(spark: SparkSession, base: str, after=None, as_of=None,
                     schedule_path: str | None = None) -> DataFrame:
    """Messages that fall due in ``(after, as_of]`` (open bounds when None).

    Every run first adds the messages that are not yet in the schedule (``schedule_path``) with their delivery times. A
    message not yet due is thus kept for a later range instead of being filtered away, and successive ranges return
    each message exactly once. Messages that an interrupted run left out are added by the next.
    """
    path = schedule_path or scratch_path(spark, "delivery-schedule")
    rows = delivery_schedule(spark, base)
    if _exists(spark, path):
        rows = rows.join(spark.read.schema(rows.schema).parquet(path).select("msg_id"), "msg_id", "left_anti")
    rows.select(*DELAY_COLUMNS).write.mode("append").parquet(path)
    return mq.due_between(spark.read.schema(rows.schema).parquet(path), after, as_of).select(*DELAY_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


# --- consumer offsets -----------------------------------------------------------------------------------------------


def offsets_table(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "mq_offsets")


def consumer_start_offsets(spark: SparkSession, base: str, group_id: str = "addr-consumer", topic: str = "addr_in",
                           policy: str = "latest", t=None) -> DataFrame:
    """Per queue of ``topic``, where ``group_id`` starts reading: restored, committed, or by policy."""
    msgs = messages(spark, base).select("topic", "broker", "queue_id", "queue_offset", "born_ts")
    return mq.start_offsets(msgs, offsets_table(spark, base), group_id, topic, policy, t)


def group_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Next offset per group and queue: the largest of the log end and every saved value.

    A group reads all queues of its topics. A queue that only other groups have offsets for has no next offset yet.
    """
    offs = offsets_table(spark, base)
    group_topics = offs.select("group_id", "topic").distinct()
    log_end = mq.log_bounds(messages(spark, base).select(*mq.QUEUE, "queue_offset")).select(*mq.QUEUE, "log_end")
    saved = offs.groupBy("group_id", *mq.QUEUE).agg(F.max("next_offset").alias("saved"))
    queues = offs.select(*mq.QUEUE).distinct().join(log_end, mq.QUEUE, "full")
    keys = ["group_id", *mq.QUEUE]
    both = group_topics.join(queues, "topic").join(saved, keys, "left")
    return both.select(*keys, F.greatest("log_end", "saved").cast("long").alias("next_offset"))


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per group and queue with saved offsets: how far the last saved offset trails the log end."""
    offs = offsets_table(spark, base)
    saved = offs.groupBy("group_id", *mq.QUEUE).agg(
        F.max("next_offset").alias("saved_offset"), F.max("saved_ts").alias("last_saved_ts")
    )
    log_end = mq.log_bounds(messages(spark, base).select(*mq.QUEUE, "queue_offset")).select(*mq.QUEUE, "log_end")
    joined = saved.join(log_end, mq.QUEUE, "left")
    return joined.select(
        "group_id", *mq.QUEUE, "saved_offset", "log_end",
        (F.col("log_end") - F.col("saved_offset")).alias("lag"), "last_saved_ts",
    )


def group_topic_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every (consumer group, topic) pair with the number of saved offsets for it (0 when none)."""
    offs = offsets_table(spark, base)
    groups = offs.select("group_id").distinct()
    topics = messages(spark, base).select("topic").distinct()
    counts = offs.groupBy("group_id", "topic").agg(F.count(F.lit(1)).alias("n_saved"))
    grid = cross_product(groups, topics)
    return grid.join(counts, ["group_id", "topic"], "left").select(
        "group_id", "topic", F.coalesce("n_saved", F.lit(0)).cast("long").alias("n_saved")
    )


def queue_offset_gaps(spark: SparkSession, base: str, range_offsets: int = 1_000_000) -> DataFrame:
    """Per queue, each maximal run of offsets missing between the smallest and largest offset seen.

    Offsets are cut into ranges. Gaps within a range lie between neighbouring offsets, those between ranges show in a table
    with a row for each range. So a queue that holds most offsets is spread over many tasks, and rows are shuffled once.
    """
    offs = messages(spark, base).select(*mq.QUEUE, "queue_offset", F.floor(F.col("queue_offset") / range_offsets).alias("part"))
    near = Window.partitionBy(*mq.QUEUE, "part").orderBy("queue_offset")
    within = offs.repartition(*mq.QUEUE, "part").distinct().select(
        *mq.QUEUE, F.lag("queue_offset").over(near).alias("before"), F.col("queue_offset").alias("next"))
    ranges = offs.groupBy(*mq.QUEUE, "part").agg(F.min("queue_offset").alias("next"), F.max("queue_offset").alias("last"))
    between = ranges.select(*mq.QUEUE, F.lag("last").over(Window.partitionBy(*mq.QUEUE).orderBy("part")).alias("before"), "next")
    start, end = F.col("before") + 1, F.col("next") - 1
    return within.unionByName(between).where(end >= start).select(
        *mq.QUEUE, start.alias("gap_start"), end.alias("gap_end"), (end - start + 1).alias("n_missing"))


# --- text topics ----------------------------------------------------------------------------------------------------


def topic_words(spark: SparkSession, base: str, topic: str) -> DataFrame:
    """One row per token of every message of ``topic`` (single-space split; null bodies give none)."""
    msgs = topic_messages(spark, base, topic, "msg_id", "body")
    return msgs.select("msg_id", F.explode(split_tokens(decode_utf8("body"))).alias("word"))


def word_count(spark: SparkSession, base: str, topic: str = "text_in") -> DataFrame:
    """Occurrences of each token over all text messages (partial counts combine before the shuffle)."""
    return topic_words(spark, base, topic).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_cogroup_sum(spark: SparkSession, base: str, left_topic: str = "text_in",
                     right_topic: str = "addr_in") -> DataFrame:
    """Per word on either side: its count in each topic and the total."""
    left = topic_words(spark, base, left_topic).select("word", F.lit(1).alias("_l"), F.lit(0).alias("_r"))
    right = topic_words(spark, base, right_topic).select("word", F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    both = left.unionByName(right).groupBy("word").agg(
        F.sum("_l").cast("long").alias("n_left"), F.sum("_r").cast("long").alias("n_right")
    )
    return both.withColumn("n", F.col("n_left") + F.col("n_right"))


def text_union(spark: SparkSession, base: str) -> DataFrame:
    """Bag union of text-message bodies and application log lines into one text table."""
    msgs = topic_messages(spark, base, "text_in", "msg_id", "body").select(
        F.lit("message").alias("source"), F.col("msg_id").alias("source_id"), mq.decode_string("body").alias("text")
    )
    logs = table(spark, base, "app_log_lines").select(
        F.lit("log").alias("source"), F.col("line_id").alias("source_id"), F.col("line").alias("text")
    )
    return msgs.unionByName(logs)


# --- partitioning ---------------------------------------------------------------------------------------------------


def message_hash_partition(spark: SparkSession, base: str, n: int = 8) -> DataFrame:
    """Hash-partition messages into ``n`` partitions by key; ``part_no`` is the partition each row landed in."""
    msgs = messages(spark, base).select("msg_id", "msg_key")
    return msgs.repartition(n, "msg_key").withColumn("part_no", F.spark_partition_id())


def message_custom_partition(spark: SparkSession, base: str, n: int = 4) -> DataFrame:
    """Place each message in partition ``queue_id mod n``; ``part_no`` is the partition it landed in."""
    msgs = messages(spark, base).select("msg_id", "queue_id")
    return msgs.repartitionById(n, F.pmod(F.col("queue_id"), F.lit(n))).withColumn(
        "part_no", F.spark_partition_id()
    )


def message_rebalance(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    """Round-robin redistribution of all message rows, unchanged, with the partition each landed in."""
    msgs = messages(spark, base)
    spread = msgs.repartition(n) if n else msgs.repartition(spark.sparkContext.defaultParallelism)
    return spread.withColumn("part_no", F.spark_partition_id())


def message_sort_partition(spark: SparkSession, base: str, field: str = "store_ts") -> DataFrame:
    """Messages sorted by ``field`` within each partition only, with partition number and position in it."""
    msgs = messages(spark, base).select("msg_id", "topic", "queue_id", "queue_offset", "store_ts", "born_ts")
    ordered = msgs.sortWithinPartitions(field, "msg_id")
    mid = F.monotonically_increasing_id()
    return ordered.withColumn("part_no", F.spark_partition_id()).withColumn(
        "part_pos", mid.bitwiseAND(F.lit((1 << 33) - 1))
    )


def consumer_replay_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per queue and hour of storage: deliveries, and how many repeat an earlier message or correlation id.

    Each correlation id (or message id, where there is none) has one first delivery; all others are repeats. So it is
    enough to count deliveries and first deliveries, and both combine before their shuffles however often one id comes.
    """
    place = ["topic", "broker", "queue_id"]
    rows = messages(spark, base).select(*place, "msg_id", "store_ts", "correlation_id")
    firsts = rows.groupBy("correlation_id", F.expr("if(correlation_id IS NULL, msg_id, NULL)").alias("lone")).agg(
        F.min(F.struct("store_ts", "msg_id", *place)).alias("first")).select("first.*")
    counted = rows.select(*place, "store_ts", F.lit(1).alias("n"), F.lit(0).alias("first")).unionByName(
        firsts.select(*place, "store_ts", F.lit(0).alias("n"), F.lit(1).alias("first")))
    return counted.groupBy(*place, F.date_trunc("hour", "store_ts").alias("hour")).agg(
        F.sum("n").alias("n_deliveries"), F.sum(F.expr("n - first")).alias("n_repeats"),
    ).withColumn("repeat_share", F.expr("n_repeats / n_deliveries"))


# --- reference SQL (DuckDB), used by the tests to check the jobs above ----------------------------------------------

_MSGS = "(SELECT * FROM mq_messages QUALIFY row_number() OVER (PARTITION BY msg_id) = 1)"

MESSAGE_REPLAY_DEDUP_SQL = "SELECT DISTINCT * FROM mq_messages"

MESSAGE_LATEST_PER_KEY_SQL = """
SELECT msg_key, msg_id, topic, tag, queue_id, queue_offset, body, born_ts, store_ts FROM mq_messages
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY store_ts DESC, msg_id DESC) = 1
"""

MESSAGE_EARLIEST_PER_KEY_SQL = """
SELECT msg_key, msg_id, topic, tag, queue_id, queue_offset, body, born_ts, store_ts FROM mq_messages
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY born_ts, msg_id) = 1
"""

TOP_MESSAGE_KEYS_SQL = f"""
SELECT topic, CAST(rank AS INTEGER) AS rank, msg_key, n FROM (
  SELECT topic, msg_key, count(*) AS n, row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, msg_key) AS rank
  FROM {_MSGS} WHERE msg_key IS NOT NULL GROUP BY topic, msg_key)
WHERE rank <= 10
"""

TOPIC_HOURLY_STATS_SQL = f"""
SELECT topic, date_trunc('hour', store_ts) AS hour, count(*) AS n_messages, count(DISTINCT msg_key) AS n_keys,
       count(*) FILTER (WHERE body IS NULL) AS n_null_body,
       max(CAST(trunc((epoch_us(store_ts) - epoch_us(born_ts)) / 1000) AS BIGINT)) AS max_delay_ms
FROM {_MSGS} GROUP BY ALL
"""

TOPIC_TAG_FILTER_SQL = f"""
SELECT msg_id, tag, broker, queue_id, queue_offset FROM {_MSGS} WHERE topic = 'text_in'
"""

REPUBLISH_TOPIC_SQL = f"""
SELECT msg_id, 'addr_out' AS topic, coalesce(tag, '') AS tag, coalesce(msg_key, ''::BLOB) AS key, body
FROM {_MSGS} WHERE topic = 'addr_in' AND body IS NOT NULL
"""

DELAYED_DELIVERY_SQL = f"""
SELECT msg_id, topic, CAST(lvl AS INTEGER) AS level_used,
       store_ts + to_seconds([0, 1, 5, 10, 30, 60, 120, 180, 240, 300, 360, 420, 480, 540, 600, 1200, 1800, 3600,
                              7200][lvl + 1]) AS deliver_at
FROM (SELECT *, least(greatest(coalesce(delay_level, 0), 0), 18) AS lvl FROM {_MSGS})
"""

CONSUMER_START_OFFSETS_SQL = """
WITH q AS (SELECT topic, broker, queue_id, min(queue_offset) AS lo, max(queue_offset) + 1 AS hi
           FROM mq_messages WHERE topic = 'addr_in' GROUP BY ALL),
s AS (SELECT topic, broker, queue_id, max(next_offset) FILTER (WHERE kind = 'checkpoint') AS restored,
             max(next_offset) FILTER (WHERE kind = 'committed') AS committed
      FROM mq_offsets WHERE group_id = 'addr-consumer' AND topic = 'addr_in' GROUP BY ALL)
SELECT q.topic, q.broker, q.queue_id, coalesce(restored, committed, hi) AS start_offset,
       CASE WHEN restored IS NOT NULL THEN 'restored' WHEN committed IS NOT NULL THEN 'committed' ELSE 'policy' END
         AS source
FROM q LEFT JOIN s USING (topic, broker, queue_id)
"""

GROUP_OFFSETS_SQL = """
WITH gt AS (SELECT DISTINCT group_id, topic FROM mq_offsets),
logq AS (SELECT topic, broker, queue_id, max(queue_offset) + 1 AS log_end FROM mq_messages GROUP BY ALL),
saved AS (SELECT group_id, topic, broker, queue_id, max(next_offset) AS saved FROM mq_offsets GROUP BY ALL),
queues AS (SELECT topic, broker, queue_id FROM mq_messages UNION SELECT topic, broker, queue_id FROM mq_offsets)
SELECT group_id, topic, broker, queue_id, greatest(log_end, saved) AS next_offset
FROM gt JOIN queues USING (topic) LEFT JOIN logq USING (topic, broker, queue_id)
LEFT JOIN saved USING (group_id, topic, broker, queue_id)
"""

CONSUMER_LAG_SQL = """
WITH s AS (SELECT group_id, topic, broker, queue_id, max(next_offset) AS saved_offset, max(saved_ts) AS last_saved_ts
           FROM mq_offsets GROUP BY ALL),
l AS (SELECT topic, broker, queue_id, max(queue_offset) + 1 AS log_end FROM mq_messages GROUP BY ALL)
SELECT group_id, topic, broker, queue_id, saved_offset, log_end, log_end - saved_offset AS lag, last_saved_ts
FROM s LEFT JOIN l USING (topic, broker, queue_id)
"""

GROUP_TOPIC_GRID_SQL = """
SELECT g.group_id, t.topic, (SELECT count(*) FROM mq_offsets o WHERE o.group_id = g.group_id AND o.topic = t.topic)
       AS n_saved
FROM (SELECT DISTINCT group_id FROM mq_offsets) g CROSS JOIN (SELECT DISTINCT topic FROM mq_messages) t
"""

QUEUE_OFFSET_GAPS_SQL = """
SELECT topic, broker, queue_id, prev + 1 AS gap_start, queue_offset - 1 AS gap_end, queue_offset - prev - 1 AS n_missing
FROM (SELECT *, lag(queue_offset) OVER (PARTITION BY topic, broker, queue_id ORDER BY queue_offset) AS prev
      FROM (SELECT DISTINCT topic, broker, queue_id, queue_offset FROM mq_messages))
WHERE queue_offset - prev > 1
"""

MESSAGE_CUSTOM_PARTITION_SQL = "SELECT msg_id, queue_id, CAST(queue_id % 4 AS INTEGER) AS part_no FROM mq_messages"

CONSUMER_REPLAY_RATE_SQL = """
WITH d AS (SELECT *, row_number() OVER (PARTITION BY coalesce('c' || correlation_id, 'm' || msg_id)
                                        ORDER BY store_ts, msg_id) > 1 AS again FROM mq_messages)
SELECT topic, broker, queue_id, date_trunc('hour', store_ts) AS hour, count(*) AS n_deliveries,
       count(*) FILTER (WHERE again) AS n_repeats, n_repeats / n_deliveries AS repeat_share
FROM d GROUP BY ALL
"""
