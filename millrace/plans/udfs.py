"""Jobs showing the user-function forms on the plant's tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.operators import udfs
from millrace.plans import edits as ed
from millrace.plans import inspection as insp
from millrace.plans import messages as msg
from millrace.plans import ticks as tk
from millrace.plans.numbers import valid_numbers
from millrace.session import ship_package


def _times(a: pd.Series, b: pd.Series) -> pd.Series:
    return a.astype("float64") * b


def _grows(a: pd.Series) -> pd.Series:
    return a.fillna(0) > 0


def udf_scalar(spark: SparkSession, base: str) -> DataFrame:
    """Per-row user functions on joined edit and weight pairs: a value (byte difference times weight) and a
    predicate (the edit added bytes)."""
    ship_package(spark)
    e = ed.edits(spark, base, "edit_seq", "user", "channel", "byte_diff")
    w = ed.weights(spark, base)
    pairs = e.join(w, "channel")
    grows = udfs.map_values(_grows, "boolean", "byte_diff")
    return pairs.where(grows).select(
        "edit_seq", "user", "channel", udfs.map_values(_times, "double", "byte_diff", "weight").alias("weighted")
    )


TOKEN_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("pos", T.IntegerType()), T.StructField("word", T.StringType()),
])


def _java_split(text: str) -> list[str]:
    """Split on single spaces, dropping trailing empty tokens; "" gives [""]."""
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _tokens(b: pd.DataFrame) -> pd.DataFrame:
    rows = [(mid, i, w) for mid, text in zip(b["msg_id"], b["text"]) if text is not None
            for i, w in enumerate(_java_split(text))]
    return pd.DataFrame(rows, columns=["msg_id", "pos", "word"]).astype({"msg_id": "int64", "pos": "int32"})


def udf_table(spark: SparkSession, base: str) -> DataFrame:
    """A user function emitting zero or more rows per message body: the words of each text line with their
    position."""
    ship_package(spark)
    texts = msg.topic_messages(spark, base, "text_in", "msg_id", "body").select(
        "msg_id", msg.mq.decode_utf8("body").alias("text"))
    return udfs.flat_map(texts, _tokens, TOKEN_SCHEMA)


def _placed_words(text: str | None) -> list[tuple[int, str]]:
    return [] if text is None else list(enumerate(_java_split(text)))


def udf_lateral(spark: SparkSession, base: str) -> DataFrame:
    """A user's table function in a lateral join: every text message with its queue and arrival beside each of its words."""
    ship_package(spark)
    texts = msg.topic_messages(spark, base, "text_in", "msg_id", "queue_id", "store_ts", "body").withColumn(
        "text", msg.mq.decode_utf8("body"))
    return udfs.join_each(texts, _placed_words, "pos int, word string", "text").select(
        "msg_id", "queue_id", "store_ts", "pos", "word")


PARTITION_SCHEMA = T.StructType([
    T.StructField("part_no", T.IntegerType()), T.StructField("n_rows", T.LongType()),
    T.StructField("n_keys", T.LongType()), T.StructField("body_bytes", T.LongType()),
])


def _partition_stats(batches):
    """Fold one partition batch by batch: rows, distinct keys and body bytes."""
    part, rows, body, keys = None, 0, 0, set()
    for b in batches:
        part = int(b["part_no"].iloc[0]) if len(b) else part
        rows += len(b)
        body += int(b["body"].dropna().map(len).sum())
        keys.update(bytes(k) for k in b["msg_key"].dropna())
    if part is not None:
        yield pd.DataFrame([(part, rows, len(keys), body)], columns=PARTITION_SCHEMA.fieldNames())


def udf_partition(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    """A user function over all rows of each hash partition of messages (by key): rows, keys and body bytes.

    ``n`` defaults to the session's shuffle partition count.
    """
    ship_package(spark)
    n = n or int(spark.conf.get("spark.sql.shuffle.partitions"))
    m = msg.messages(spark, base).select("msg_key", "body")
    placed = m.repartition(n, "msg_key").withColumn("part_no", F.spark_partition_id())
    return placed.mapInPandas(_partition_stats, PARTITION_SCHEMA)


VISIT_SCHEMA = T.StructType([
    T.StructField("user", T.StringType()), T.StructField("pos", T.LongType()),
    T.StructField("edit_seq", T.LongType()), T.StructField("line", T.StringType()),
])


def _describe_visit(chunk: pd.DataFrame) -> pd.DataFrame:
    out = chunk[["user", "pos", "edit_seq"]].copy()
    out["line"] = [f"{u}#{p}: {t}" for u, p, t in zip(chunk["user"], chunk["pos"], chunk["title"])]
    return out


def udf_group(spark: SparkSession, base: str) -> DataFrame:
    """A user function visiting each editor's edits in time order (a hot editor is split into ordered chunks)."""
    ship_package(spark)
    e = ed.edits(spark, base, "edit_seq", "ts", "user", "title")
    return udfs.visit_groups(e, ["user"], ["ts", "edit_seq"], _describe_visit, VISIT_SCHEMA)


COGROUP_SCHEMA = T.StructType([
    T.StructField("wafer_id", T.StringType()), T.StructField("n_inspections", T.LongType()),
    T.StructField("n_failed", T.LongType()), T.StructField("n_events", T.LongType()),
    T.StructField("devices", T.StringType()),
])


COGROUP_ACC = T.StructType([T.StructField(n, T.LongType()) for n in ("n_inspections", "n_failed", "n_events")]
                           + [T.StructField("devices", T.ArrayType(T.StringType()))])


def udf_cogroup(spark: SparkSession, base: str) -> DataFrame:
    """A user aggregate over the inspection lines and wafer events sharing a wafer id, folded row by row."""
    ship_package(spark)
    left = insp.inspections(spark, base).select("wafer_id", F.lit(True).alias("inspected"), "state")
    right = insp.wafer_events(spark, base).where(F.col("wafer_id").isNotNull()).select(
        "wafer_id", F.lit(False).alias("inspected"), "device_name")

    def add(acc, inspected, state, device):
        lines, failed, events, devices = acc
        if inspected:
            return lines + 1, failed + (state or "").startswith("false-"), events, devices
        if device is not None:
            devices.add(device)
        return lines, failed, events + 1, devices

    def merge(a, b):
        a[3].update(b[3])
        return a[0] + b[0], a[1] + b[1], a[2] + b[2], a[3]

    return udfs.aggregate(left.unionByName(right, allowMissingColumns=True), ["wafer_id"], lambda: (0, 0, 0, set()), add,
                          merge, lambda a: (*a[:3], ",".join(sorted(a[3]))), COGROUP_ACC, COGROUP_SCHEMA)


EDIT_ACC = T.StructType([T.StructField("n", T.LongType()), T.StructField("total", T.LongType())])
EDIT_STATS = T.StructType([
    T.StructField("user", T.StringType()), T.StructField("n_edits", T.LongType()),
    T.StructField("total_byte_diff", T.LongType()), T.StructField("mean_byte_diff", T.DoubleType()),
])


def udf_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """A create / add / merge / result aggregate per editor: edits, summed bytes and their mean, where the mean
    is the integer quotient converted to double."""
    ship_package(spark)
    e = ed.edits(spark, base, "edit_seq", "user", "byte_diff").where(F.col("user").isNotNull()).select(
        "user", "byte_diff")

    def add(acc, byte_diff):
        return acc[0] + 1, acc[1] + (byte_diff or 0)

    def result(acc):
        n, total = acc
        quotient = abs(total) // n * (1 if total >= 0 else -1) if n else None
        return n, total, float(quotient) if quotient is not None else None

    return udfs.aggregate(e, ["user"], lambda: (0, 0), add, lambda a, b: (a[0] + b[0], a[1] + b[1]), result,
                          EDIT_ACC, EDIT_STATS)


def udf_reduce_numbers(spark: SparkSession, base: str) -> DataFrame:
    """A pairwise user reduce (addition) over all valid numbers under one constant key."""
    ship_package(spark)
    nums = valid_numbers(spark, base).select(F.lit("all").alias("key"), F.col("value").cast("long").alias("value"))
    return udfs.reduce_pairwise(nums, ["key"], "value", lambda a, b: a + b, T.LongType())


WINDOW_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("window_start_ms", T.LongType()),
    T.StructField("window_end_ms", T.LongType()), T.StructField("n_rows", T.LongType()),
    T.StructField("members", T.StringType()),
])


WINDOW_ACC = T.StructType([T.StructField("window_end_ms", T.LongType()),
                          T.StructField("times", T.ArrayType(T.LongType())),
                          T.StructField("members", T.ArrayType(T.LongType()))])


def udf_window(spark: SparkSession, base: str) -> DataFrame:
    """A user aggregate over each topic's sliding-window bounds and final members, folded row by row.

    The result lists a window's members, so it is as long as the window; nothing else is held for it.
    """
    ship_package(spark)
    pairs = tk.tick_pairs(spark, base).where(F.col("status") != "dropped").select(
        "topic", "window_start_ms", "window_end_ms", "arrival_seq", "event_ms")

    def add(acc, window_end_ms, arrival_seq, event_ms):
        acc[1].append(event_ms)
        acc[2].append(arrival_seq)
        return window_end_ms, acc[1], acc[2]

    def merge(a, b):
        a[1].extend(b[1])
        a[2].extend(b[2])
        return max(a[0], b[0]), a[1], a[2]

    def result(acc):
        return acc[0], len(acc[2]), ",".join(str(seq) for _, seq in sorted(zip(acc[1], acc[2])))

    return udfs.aggregate(pairs, ["topic", "window_start_ms"], lambda: (0, [], []), add, merge, result, WINDOW_ACC,
                          WINDOW_SCHEMA)
