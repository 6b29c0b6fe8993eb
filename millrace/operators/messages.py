"""Broker message operators: decode, encode, subscribe, route, delay, start offsets and consumer progress.

The broker log is a table with one row per delivered message: ``msg_id, topic, tag, broker, queue_id,
queue_offset, msg_key, body, born_ts, store_ts, delay_level, correlation_id``. A queue is ``(topic, broker,
queue_id)``. A replayed delivery repeats the whole row, so rows equal in ``msg_id`` are copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import parse_int32, parse_int64
from millrace.functions.text import decode_utf8, encode_utf8
from millrace.sources.lines import REJECT

QUEUE = ["topic", "broker", "queue_id"]


def one_per_message(df: DataFrame) -> DataFrame:
    """Drop replayed copies: one row per ``msg_id``.

    A replay repeats the whole row, so ``distinct`` over the projected columns keeps exactly one row per message.
    Unlike ``dropDuplicates(["msg_id"])``, whose ``first()`` buffers force a sort-based aggregate, it runs as a
    hash aggregate with a map-side combine. Project before calling it.
    """
    return df.distinct()


def decode_kv(df: DataFrame, key_name: str | None = "key", value_name: str | None = "value") -> DataFrame:
    """Add the UTF-8 text of ``msg_key`` and ``body`` under the given names; a ``None`` name omits that field."""
    out = df
    if key_name is not None:
        out = out.withColumn(key_name, decode_utf8("msg_key"))
    if value_name is not None:
        out = out.withColumn(value_name, decode_utf8("body"))
    return out


def decode_string(body: Column | str = "body") -> Column:
    """Body text, with a null body read as the empty string."""
    return F.coalesce(decode_utf8(body), F.lit(""))


def encode_kv(key: Column, value: Column) -> tuple[Column, Column]:
    """UTF-8 bytes of two text fields; a null field gives null bytes."""
    return encode_utf8(key), encode_utf8(value)


def with_numbers(df: DataFrame, bits: int = 32, body: str = "body") -> DataFrame:
    """Parse the body as a signed decimal integer of ``bits`` bits into ``value``; bad bodies get a reason."""
    text = decode_utf8(body)
    value = parse_int32(text) if bits == 32 else parse_int64(text)
    reason = F.when(F.col(body).isNull(), F.lit("null_body")).when(value.isNull(), F.lit("not_an_integer"))
    return df.withColumn("value", value).withColumn(REJECT, reason)


def tag_filter(df: DataFrame, expr: str = "*") -> DataFrame:
    """Keep messages whose tag matches a subscription: ``*`` keeps all, else ``a || b`` keeps either tag exactly."""
    if expr is None or expr.strip() == "*":
        return df
    names = [t.strip() for t in expr.split("||")]
    names = [t for t in names if t != ""]
    return df.where(F.col("tag").isin(names) & (F.col("tag") != ""))


# Delay levels 0..18 in seconds: none, 1 s, 5 s, 10 s, 30 s, 1 to 10 minutes by the minute, 20 min, 30 min, 1 h, 2 h.
DELAY_LEVEL_SECONDS = [0, 1, 5, 10, 30, 60, 120, 180, 240, 300, 360, 420, 480, 540, 600, 1200, 1800, 3600, 7200]


def clamp_delay_level(level: Column) -> Column:
    """Null or negative levels count as 0, levels above 18 as 18."""
    top = len(DELAY_LEVEL_SECONDS) - 1
    return F.least(F.greatest(F.coalesce(level, F.lit(0)), F.lit(0)), F.lit(top))


def deliver_at(store_ts: Column, level: Column) -> Column:
    """Delivery time: arrival plus the delay of the (clamped) level."""
    secs = F.element_at(F.array(*[F.lit(s) for s in DELAY_LEVEL_SECONDS]), clamp_delay_level(level) + 1)
    return store_ts + F.make_interval(secs=secs.cast("decimal(18,6)"))


def due_between(df: DataFrame, after=None, as_of=None) -> DataFrame:
    """Messages with ``after < deliver_at <= as_of``; either bound may be open (None)."""
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col("deliver_at") > F.lit(after).cast("timestamp"))
    if as_of is not None:
        cond = cond & (F.col("deliver_at") <= F.lit(as_of).cast("timestamp"))
    return df.where(cond)


def route_by_field(df: DataFrame, field: str | None, default: str) -> Column:
    """Routing value from a field: its text, or ``default`` when the field is null or not in the frame."""
    if field is None or field not in df.columns:
        return F.lit(default)
    return F.coalesce(F.col(field).cast("string"), F.lit(default))


def to_outgoing(df: DataFrame, topic: Column, tag: Column, key: Column, body: Column) -> DataFrame:
    """Outgoing message columns. Null tag and key default to empty; a null topic or body is an error row."""
    reason = F.when(topic.isNull(), F.lit("null_topic")).when(body.isNull(), F.lit("null_body"))
    return df.select(
        "*",
        topic.alias("out_topic"),
        F.coalesce(tag, F.lit("")).alias("out_tag"),
        F.coalesce(key, F.lit(b"").cast("binary")).alias("out_key"),
        body.alias("out_body"),
        reason.alias(REJECT),
    )


# --- consumer offsets ------------------------------------------------------------------------------------------------

POLICIES = ("earliest", "latest", "timestamp")


def log_bounds(messages: DataFrame) -> DataFrame:
    """Per queue: smallest offset and log end (largest offset plus one)."""
    return messages.groupBy(*QUEUE).agg(
        F.min("queue_offset").alias("log_start"), (F.max("queue_offset") + 1).alias("log_end")
    )


def start_offsets(
    messages: DataFrame, offsets: DataFrame, group_id: str, topic: str, policy: str = "latest", t=None
) -> DataFrame:
    """Offset a consumer group starts from per queue of ``topic``: restored, else committed, else the policy.

    Policies: ``earliest`` (smallest offset in the log), ``latest`` (log end) and ``timestamp`` (smallest offset
    whose ``born_ts >= t``, else the log end). An unknown policy raises.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown start policy {policy!r}; expected one of {POLICIES}")
    if policy == "timestamp" and t is None:
        raise ValueError("the timestamp policy needs t")
    msgs = messages.where(F.col("topic") == topic)
    aggs = [F.min("queue_offset").alias("log_start"), (F.max("queue_offset") + 1).alias("log_end")]
    if policy == "timestamp":
        aggs.append(F.min(F.when(F.col("born_ts") >= F.lit(t).cast("timestamp"), F.col("queue_offset"))).alias("at_t"))
    queues = msgs.groupBy(*QUEUE).agg(*aggs)
    saved = (
        offsets.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
        .groupBy(*QUEUE)
        .agg(
            F.max(F.when(F.col("kind") == "checkpoint", F.col("next_offset"))).alias("restored"),
            F.max(F.when(F.col("kind") == "committed", F.col("next_offset"))).alias("committed"),
        )
    )
    by_policy = {
        "earliest": F.col("log_start"),
        "latest": F.col("log_end"),
        "timestamp": F.coalesce(F.col("at_t"), F.col("log_end")),
    }[policy]
    joined = queues.join(saved, QUEUE, "left")
    return joined.select(
        *QUEUE,
        F.coalesce("restored", "committed", by_policy).cast("long").alias("start_offset"),
        F.when(F.col("restored").isNotNull(), F.lit("restored"))
        .when(F.col("committed").isNotNull(), F.lit("committed"))
        .otherwise(F.lit("policy"))
        .alias("source"),
    )


def from_start_offsets(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after their queue's start offset.

    ``starts`` has one row per queue; adaptive execution broadcasts it once its real size is known.
    """
    return messages.join(starts.select(*QUEUE, "start_offset"), QUEUE).where(
        F.col("queue_offset") >= F.col("start_offset")
    ).drop("start_offset")


def committed_offsets(consumed: DataFrame) -> DataFrame:
    """Offsets to commit per queue after a batch: the largest consumed offset plus one."""
    return consumed.groupBy(*QUEUE).agg((F.max("queue_offset") + 1).alias("next_offset"))


# --- messages as maps of named fields -------------------------------------------------------------------------------


def kv_map(key_name: str | None, key_text: Column, value_name: str | None, value_text: Column) -> Column:
    """A ``map<string,string>`` holding the decoded key and value under configurable names; a ``None`` name leaves
    that entry out and a null value keeps its entry with a null."""
    entries = []
    for name, col in ((key_name, key_text), (value_name, value_text)):
        if name is not None:
            entries += [F.lit(name), col]
    return F.create_map(*entries) if entries else F.create_map().cast("map<string,string>")


def map_field(m: Column, name: str, default: str | None = None) -> Column:
    """A map's value for ``name``, or ``default`` when the entry is absent or null."""
    value = F.try_element_at(m, F.lit(name))
    return F.coalesce(value, F.lit(default)) if default is not None else value


def has_field(m: Column, name: str) -> Column:
    """True when the map holds an entry named ``name`` (even with a null value)."""
    return F.map_contains_key(m, F.lit(name))
