"""Streaming forms of the plant's jobs. Every job takes ``(spark, base, root=None)``: ``root`` is the folder for
its outputs and checkpoint (a fresh folder under the shared checkpoint root by default). Running a job again with
the same ``root`` resumes from its checkpoint: already-processed input is neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.functions.text import decode_utf8, last_token, split_tokens
from millrace.operators import messages as mq
from millrace.operators import windows as win
from millrace.operators.iterate import iterate_feedback as feedback_loop
from millrace.operators.ordering import ranked_within_groups
from millrace.operators.relational import whole_row_max_by
from millrace.plans import inspection as insp
from millrace.plans import ticks as tk
from millrace.plans.edits import sessions
from millrace.plans.logs import owned_lines, whole_records
from millrace.plans.messages import messages as message_table
from millrace.plans.messages import offsets_table
from millrace.plans.pictures import ingest_pictures
from millrace.session import scratch_path, ship_package
from millrace.sinks.files import hour_bucket
from millrace.sources.lines import REJECT, accepted, parse_timed_lines, rejected
from millrace.streaming.runtime import (
    BATCH, for_each_batch, keep_state, kept_state, last_state, read_batches, run_to_completion, table_stream, write_batch,
)
from millrace.streaming.sinks import write_text_folders
from millrace.streaming.sources import picture_stream, union_streams


def _root(spark: SparkSession, root: str | None, label: str) -> str:
    return (root or scratch_path(spark, label)).rstrip("/")


def _latest_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row of every key; each batch publishes only the rows that it changed."""
    return whole_row_max_by(df, keys, [BATCH]).drop(BATCH)


# --- windowed word count --------------------------------------------------------------------------------------------

WORD_WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("word", T.StringType()), T.StructField("n", T.LongType()),
])


def window_word_count(spark: SparkSession, base: str, size: str = "5 seconds", root: str | None = None,
                      topic: str = "text_in", max_files: int | None = None) -> DataFrame:
    """Word counts per tumbling window of arrival time over the streamed text topic.

    Every message counts however late it is, so the aggregate keeps all windows. Each batch publishes the counts that it
    changed, and the newest ones are the result.
    """
    out = _root(spark, root, "window-word-count")
    msgs = table_stream(spark, base, "mq_messages", max_files).where(F.col("topic") == topic)
    words = (
        msgs.select("msg_id", "store_ts", "body").dropDuplicates(["msg_id"])
        .select(F.window("store_ts", size).alias("w"), F.explode(split_tokens(decode_utf8("body"))).alias("word"))
    )
    counts = words.groupBy("w", "word").agg(F.count(F.lit(1)).alias("n")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n"
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, f"{out}/counts", bid)
    )
    run_to_completion(writer, f"{out}/_checkpoint")
    published = read_batches(spark, f"{out}/counts", WORD_WINDOW_SCHEMA)
    return _latest_rows(published, ["window_start", "window_end", "word"]).select(*WORD_WINDOW_SCHEMA.fieldNames())


# --- edit summaries per editor and window ---------------------------------------------------------------------------

EDIT_SUMMARY_SCHEMA = T.StructType([
    T.StructField("user", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("title", T.StringType()),
    T.StructField("channel", T.StringType()), T.StructField("summary", T.StringType()),
    T.StructField("n_edits", T.LongType()), T.StructField("total_byte_diff", T.LongType()),
])


def edit_window_summary(spark: SparkSession, base: str, size: str = "5 seconds", root: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Per editor and tumbling window of edit time: last title, channel and summary, edit count, summed bytes.

    "Last" is the edit with the largest feed position. The aggregates combine incrementally in the state store.
    """
    out = _root(spark, root, "edit-window-summary")
    edits = table_stream(spark, base, "page_edits", max_files).dropDuplicates(["edit_seq"]).where(
        F.col("user").isNotNull())
    agg = edits.groupBy("user", F.window("ts", size).alias("w")).agg(
        F.max_by(F.struct("title", "channel", "summary"), F.col("edit_seq")).alias("last"),
        F.count(F.lit(1)).alias("n_edits"),
        F.coalesce(F.sum(F.col("byte_diff").cast("long")), F.lit(0)).alias("total_byte_diff"),
    ).select(
        "user", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        F.col("last.title").alias("title"), F.col("last.channel").alias("channel"),
        F.col("last.summary").alias("summary"), "n_edits", F.col("total_byte_diff").cast("long"),
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda df, bid: write_batch(df, f"{out}/summary", bid)
    )
    run_to_completion(writer, f"{out}/_checkpoint")
    published = read_batches(spark, f"{out}/summary", EDIT_SUMMARY_SCHEMA)
    return _latest_rows(published, ["user", "window_start", "window_end"]).select(*EDIT_SUMMARY_SCHEMA.fieldNames())


# --- sessions of editors ---------------------------------------------------------------------------------------------


def edit_sessions(spark: SparkSession, base: str, gap: str = "30 minutes", root: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Sessions of continuous work per editor, with their edits, titles and summed bytes.

    A late edit may join two sessions that ended long ago, so the stream only gathers the columns it needs, once for
    each input file, and the sessions are formed from all edits gathered so far.
    """
    out = _root(spark, root, "edit-sessions")
    feed = table_stream(spark, base, "page_edits", max_files).select("edit_seq", "ts", "user", "title", "byte_diff")
    for_each_batch(feed, lambda df, bid: write_batch(df, f"{out}/edits", bid), f"{out}/_checkpoint")
    return sessions(read_batches(spark, f"{out}/edits", feed.schema).drop(BATCH), gap)


# --- whole log records ----------------------------------------------------------------------------------------------


def app_log_records(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Log records with the lines that continue them, such as stack traces, in ``full_msg``.

    Lines arrive in any order, so the stream gathers them and records are put together from all lines gathered so far.
    Lines before a file's first record are set aside under ``strays``.
    """
    out = _root(spark, root, "log-records")
    feed = table_stream(spark, base, "app_log_lines", max_files)
    for_each_batch(feed, lambda df, bid: write_batch(df, f"{out}/lines", bid), f"{out}/_checkpoint")
    owned = owned_lines(read_batches(spark, f"{out}/lines", feed.schema).drop(BATCH))
    write_batch(owned.where("owner IS NULL").select("line_id"), f"{out}/strays", 0)
    return whole_records(owned)


# --- running total of number messages -------------------------------------------------------------------------------

BLOCK_SUM_SCHEMA = T.StructType([
    T.StructField("block", T.TimestampType()), T.StructField("msg_id", T.LongType()), T.StructField("store_ts", T.TimestampType()),
    T.StructField("value", T.IntegerType()), T.StructField("so_far", T.LongType()),
])
BLOCK_SCHEMA = T.StructType([T.StructField("block", T.TimestampType()), T.StructField("total", T.LongType())])


def running_sum(spark: SparkSession, base: str, root: str | None = None, topic: str = "num_in",
                max_files: int | None = None) -> DataFrame:
    """Running total of valid numbers in arrival order, one output per input, as a resumable stream.

    Numbers are kept in blocks, one for each hour of arrival, with the sum within the block so far. A number's running
    total is that plus the totals of all earlier blocks, which is one row for each hour. So messages may come late and in any
    order: a batch writes only the blocks anew that it adds to. Replayed messages fall into the block that has them.
    """
    out = _root(spark, root, "running-sum")
    msgs = table_stream(spark, base, "mq_messages", max_files).where(F.col("topic") == topic)

    def newest_blocks(until: int | None = None) -> DataFrame:
        blocks = read_batches(spark, f"{out}/_blocks", BLOCK_SCHEMA)
        blocks = blocks if until is None else blocks.where(F.col(BATCH) < until)
        return whole_row_max_by(blocks, ["block"], [BATCH])

    def step(batch: DataFrame, batch_id: int) -> None:
        columns = ["block", "msg_id", "store_ts", "value"]
        valid = accepted(mq.with_numbers(batch.select("msg_id", "store_ts", "body")))
        added = valid.withColumn("block", F.date_trunc("hour", "store_ts")).select(*columns).persist()
        touched = newest_blocks(batch_id).join(added.select("block").distinct(), "block", "left_semi")
        known = read_batches(spark, f"{out}/sums", BLOCK_SUM_SCHEMA).join(touched, ["block", BATCH], "left_semi")
        numbers = known.select(*columns).unionByName(added).distinct()
        sums = ranked_within_groups(numbers, ["block"], ["store_ts", "msg_id"],
                                    value=F.col("value").cast("long"), total="so_far")
        write_batch(sums.select(*columns, "so_far"), f"{out}/sums", batch_id)
        written = read_batches(spark, f"{out}/sums", BLOCK_SUM_SCHEMA).where(F.col(BATCH) == batch_id)
        write_batch(written.groupBy("block").agg(F.sum("value").alias("total")), f"{out}/_blocks", batch_id)
        added.unpersist()

    for_each_batch(msgs, step, f"{out}/_checkpoint")
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # a row for each hour
    blocks = newest_blocks().select("block", BATCH, F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    sums = read_batches(spark, f"{out}/sums", BLOCK_SUM_SCHEMA).join(blocks, ["block", BATCH])
    return sums.select("msg_id", "value", (F.col("so_far") + F.col("before")).alias("running_sum"))


# --- sliding event-time windows with lateness -----------------------------------------------------------------------

PAIR_SCHEMA = T.StructType([
    T.StructField("arrival_seq", T.LongType()), T.StructField("topic", T.StringType()),
    T.StructField("event_ms", T.LongType()), T.StructField("msg", T.StringType()),
    T.StructField("window_start_ms", T.LongType()), T.StructField("window_end_ms", T.LongType()),
    T.StructField("watermark_ms", T.LongType()), T.StructField("status", T.StringType()),
])
MAX_SCHEMA = T.StructType([T.StructField("max_event_ms", T.LongType())])


def tick_windows(spark: SparkSession, base: str, root: str | None = None, size: int = tk.SIZE,
                 slide: int = tk.SLIDE, delay: int = tk.DELAY, lateness: int = tk.LATENESS,
                 max_files: int | None = None) -> str:
    """Stream timed lines through the event-time window rules; returns the output folder.

    Outputs: ``pairs`` (every kept (row, window) pair), ``late`` (rows too late for all their windows) and
    ``rejects`` (malformed lines). The largest event time seen is carried between batches, so the watermark is
    the same as in one batch over all lines.
    """
    out = _root(spark, root, "tick-windows")
    lines = table_stream(spark, base, "tick_lines", max_files)

    def step(batch: DataFrame, batch_id: int) -> None:
        state = last_state(spark, f"{out}/_max", MAX_SCHEMA, batch_id)
        carried = (state or {}).get("max_event_ms")
        parsed = parse_timed_lines(batch).persist()
        write_batch(rejected(parsed, "arrival_seq"), f"{out}/rejects", batch_id)
        valid = accepted(parsed).select("arrival_seq", "event_ms", "msg", "topic")
        rows = win.with_watermark_column(valid, "arrival_seq", "event_ms", delay, carried_max=carried).persist()
        pairs = win.classify_pairs(rows, "event_ms", size, slide, lateness)
        write_batch(pairs.where(F.col("status") != win.DROPPED).select(*PAIR_SCHEMA.fieldNames()),
                    f"{out}/pairs", batch_id)
        write_batch(tk.late_rows(rows, size, slide, lateness), f"{out}/late", batch_id)
        top = valid.agg(F.max("event_ms").alias("m")).first()["m"]
        known = [x for x in (carried, top) if x is not None]
        new_max = max(known) if known else None
        write_batch(spark.createDataFrame([(new_max,)], MAX_SCHEMA), f"{out}/_max", batch_id)
        rows.unpersist()
        parsed.unpersist()

    for_each_batch(lines, step, f"{out}/_checkpoint")
    return out


def tick_sliding_listing(spark: SparkSession, base: str, root: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Final members of each sliding window per topic, in event-time order, computed by the resumable stream."""
    out = tick_windows(spark, base, root, max_files=max_files)
    return tk.window_listing(read_batches(spark, f"{out}/pairs", PAIR_SCHEMA).drop(BATCH))


def tick_late_output(spark: SparkSession, root: str) -> DataFrame:
    """The late-row side output written by :func:`tick_windows`."""
    schema = T.StructType([
        T.StructField("arrival_seq", T.LongType()), T.StructField("topic", T.StringType()),
        T.StructField("event_ms", T.LongType()), T.StructField("msg", T.StringType()),
        T.StructField("watermark_ms", T.LongType()),
    ])
    return read_batches(spark, f"{root.rstrip('/')}/late", schema).drop(BATCH)


# --- firings of open windows ----------------------------------------------------------------------------------------

WINDOW_KEY = ["topic", "window_start_ms", "window_end_ms"]
WINDOW_FIRING_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("window_start_ms", T.LongType()),
    T.StructField("window_end_ms", T.LongType()), T.StructField("firing_no", T.IntegerType()),
    T.StructField("trigger_seq", T.LongType()), T.StructField("n_rows", T.LongType()),
])
OPEN_WINDOW_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("window_start_ms", T.LongType()),
    T.StructField("window_end_ms", T.LongType()), T.StructField("n_on_time", T.LongType()),
    T.StructField("n_late", T.LongType()), T.StructField("fired", T.BooleanType()),
])


def tick_live_firings(spark: SparkSession, base: str, root: str | None = None, size: int = tk.SIZE, slide: int = tk.SLIDE,
                      delay: int = tk.DELAY, lateness: int = tk.LATENESS, max_files: int | None = None) -> DataFrame:
    """Every firing of the sliding windows so far, from a stream that remembers open windows only.

    A window fires when the watermark passes its end and again for each late row. Between batches the stream keeps two counts
    and a mark for each window that can still take rows, and forgets it once later rows would be dropped. Windows that have
    not fired yet are listed with their rows so far and no ``trigger_seq``, as they would fire if the input ended here.
    Files must come in arrival order, as the watermark follows it.
    """
    out = _root(spark, root, "tick-firings")

    def step(batch: DataFrame, batch_id: int) -> None:
        seen = kept_state(spark, f"{out}/_seen", MAX_SCHEMA, batch_id - 1).first()
        carried = seen.max_event_ms if seen else None
        valid = accepted(parse_timed_lines(batch)).select("arrival_seq", "event_ms", "topic").persist()
        tops = [t for t in (carried, valid.agg(F.max("event_ms")).first()[0]) if t is not None]
        rows = win.with_watermark_column(valid, "arrival_seq", "event_ms", delay, carried_max=carried)
        pairs = win.classify_pairs(rows, "event_ms", size, slide, lateness).where(F.col("status") != win.DROPPED)
        held = kept_state(spark, f"{out}/_open", OPEN_WINDOW_SCHEMA, batch_id - 1)
        firings, known = win.continued_firings(pairs, valid, held, WINDOW_KEY, "arrival_seq", "event_ms", size, slide, delay)
        write_batch(firings.select(*WINDOW_FIRING_SCHEMA.fieldNames()), f"{out}/firings", batch_id)
        passed = max(tops) - delay if tops else None
        still_open = known if passed is None else known.where(F.col("window_end_ms") - 1 + lateness > passed)
        keep_state(still_open.select(*OPEN_WINDOW_SCHEMA.fieldNames()), f"{out}/_open", batch_id)
        keep_state(spark.createDataFrame([(max(tops, default=None),)], MAX_SCHEMA), f"{out}/_seen", batch_id)
        valid.unpersist()

    for_each_batch(table_stream(spark, base, "tick_lines", max_files), step, f"{out}/_checkpoint")
    last = read_batches(spark, f"{out}/_seen", MAX_SCHEMA).agg(F.max(BATCH)).first()[0]
    waiting = kept_state(spark, f"{out}/_open", OPEN_WINDOW_SCHEMA, -1 if last is None else last).where("NOT fired AND n_on_time > 0")
    fired = read_batches(spark, f"{out}/firings", WINDOW_FIRING_SCHEMA).drop(BATCH)
    return fired.unionByName(waiting.select(*WINDOW_KEY, F.lit(1).alias("firing_no"), F.lit(None).cast("long").alias("trigger_seq"),
                                            F.col("n_on_time").alias("n_rows")))


# --- hourly text buckets --------------------------------------------------------------------------------------------


LINE_SCHEMA = T.StructType([
    T.StructField("arrival_seq", T.LongType()), T.StructField("bucket", T.StringType()),
    T.StructField("line", T.StringType()),
])


def tick_time_buckets(spark: SparkSession, base: str, root: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Every raw timed line written as text into ``text/<hour>``, one folder per UTC arrival hour (``yyyy-MM-dd--HH``).

    Each batch is recorded first and its text files are made from the record, which is also what is returned:
    ``arrival_seq, bucket, line``. A repeated batch adds no line twice (see :func:`write_text_folders`).
    """
    out = _root(spark, root, "tick-buckets")
    lines = table_stream(spark, base, "tick_lines", max_files).select(
        "arrival_seq", hour_bucket(F.col("arrival_ts")).alias("bucket"), "line")

    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out}/lines", batch_id)
        recorded = read_batches(spark, f"{out}/lines", LINE_SCHEMA).where(F.col(BATCH) == batch_id)
        write_text_folders(recorded.select("bucket", "line"), "bucket", f"{out}/text", f"{out}/_staging", batch_id)

    for_each_batch(lines, step, f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/lines", LINE_SCHEMA).drop(BATCH)


# --- wafer event ingest ---------------------------------------------------------------------------------------------

DELIVERY_SCHEMA = T.StructType([
    T.StructField("delivery", T.StringType()), T.StructField("msg_id", T.LongType()),
    T.StructField("store_ts", T.TimestampType()), T.StructField(REJECT, T.StringType()),
])
WAFER_EVENT_SCHEMA = T.StructType(
    [T.StructField("correlation_id", T.StringType()), T.StructField("msg_id", T.LongType()),
     T.StructField("elem_pos", T.IntegerType()), T.StructField("f_wafer_id", T.LongType())]
    + [T.StructField(n, T.StringType()) for n in ("module_name", "device_name", "lot_id", "recipe", "wafer_id")]
    + [T.StructField(n, T.TimestampType()) for n in ("start_time", "end_time")]
)


def wafer_event_ingest(spark: SparkSession, base: str, root: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Drop redeliveries by correlation id, parse each JSON array into typed wafer events and append them to the
    wafer event table; non-array bodies are set aside.

    Of each correlation id the delivery with the smallest store time, then msg_id, counts. Deliveries may come in any order:
    each batch appends the first delivery of its ids, and the first of these is chosen on reading. So no batch looks at
    what came before it, and there is no state to keep. Messages without a correlation id are known by their msg_id.
    """
    out = wafer_deliveries(spark, base, root, max_files)
    events = read_batches(spark, f"{out}/events", WAFER_EVENT_SCHEMA)
    return events.join(first_of_all(spark, out), ["msg_id", BATCH], "left_semi").select(*WAFER_EVENT_SCHEMA.names)


def wafer_deliveries(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None) -> str:
    """Stream wafer-event messages into a table of deliveries and one of their events; returns the output folder."""
    out = _root(spark, root, "wafer-events")
    msgs = table_stream(spark, base, "mq_messages", max_files).where(F.col("topic") == "wafer_evt").select(
        "msg_id", "correlation_id", "body", "store_ts"
    )

    def step(batch: DataFrame, batch_id: int) -> None:
        delivery = F.coalesce(F.concat(F.lit("c"), "correlation_id"), F.concat(F.lit("m"), "msg_id"))
        decoded = insp.decode_wafer_events(insp.first_deliveries(batch)).persist()
        write_batch(insp.explode_wafer_events(decoded).select(*insp.WAFER_EVENT_COLUMNS), f"{out}/events", batch_id)
        write_batch(decoded.select(delivery.alias("delivery"), "msg_id", "store_ts", REJECT), f"{out}/deliveries", batch_id)
        decoded.unpersist()

    for_each_batch(msgs, step, f"{out}/_checkpoint")
    return out


def first_of_all(spark: SparkSession, out: str) -> DataFrame:
    """The first delivery of each id over all batches, with the reason if it was set aside."""
    deliveries = read_batches(spark, f"{out}/deliveries", DELIVERY_SCHEMA)
    return whole_row_max_by(deliveries, ["delivery"], ["store_ts", "msg_id", BATCH], smallest=True)


# --- address pipeline -----------------------------------------------------------------------------------------------

OUT_MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("out_topic", T.StringType()),
    T.StructField("out_tag", T.StringType()), T.StructField("out_key", T.BinaryType()),
    T.StructField("out_body", T.BinaryType()),
])


COMMIT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("broker", T.StringType()),
    T.StructField("queue_id", T.IntegerType()), T.StructField("next_offset", T.LongType()),
    T.StructField("group_id", T.StringType()),
])


def _province_messages(batch: DataFrame, out_topic: str) -> DataFrame:
    """Consumed address messages to outgoing ``(id, province)`` messages; null bodies get a reject reason."""
    decoded = mq.decode_kv(batch, "id", "address")
    return mq.to_outgoing(
        decoded, F.lit(out_topic), F.lit(""), F.coalesce(F.encode(F.col("id"), "UTF-8"), F.lit(b"").cast("binary")),
        F.when(F.col("body").isNotNull(), F.encode(last_token(F.col("address")), "UTF-8")),
    )


def address_province(spark: SparkSession, base: str, root: str | None = None, group_id: str = "addr-consumer",
                     topic: str = "addr_in", out_topic: str = "addr_out", policy: str = "earliest") -> DataFrame:
    """Consume the address topic from the group's start offsets, keep the id and the last address token as
    province, and publish to ``out_topic``; consumed offsets are committed per queue once a batch is complete.

    Null bodies are set aside. The start offsets are worked out on the first run and kept under ``root``; restarts use
    them again and go on after the last complete batch, so messages that arrive between two runs are not skipped. A
    batch's offsets are published when the next batch begins or the run ends, never before its checkpoint.
    """
    out = _root(spark, root, "address-province")
    now = mq.start_offsets(message_table(spark, base).select(*mq.QUEUE, "queue_offset", "born_ts"),
                           offsets_table(spark, base), group_id, topic, policy)
    if read_batches(spark, f"{out}/_starts", now.schema).isEmpty():
        write_batch(now, f"{out}/_starts", 0)
    starts = read_batches(spark, f"{out}/_starts", now.schema).drop(BATCH)
    stream = table_stream(spark, base, "mq_messages").where(F.col("topic") == topic)
    consumed = mq.from_start_offsets(stream, starts).dropDuplicates(["msg_id"])

    def publish_offsets(done: int | None = None) -> None:
        waiting = read_batches(spark, f"{out}/_consumed", COMMIT_SCHEMA)
        waiting = waiting if done is None else waiting.where(F.col(BATCH) < done)
        last = waiting.agg(F.max(BATCH)).first()[0]
        if last is not None:
            write_batch(waiting.where(F.col(BATCH) == last).drop(BATCH), f"{out}/commits", last)

    def step(batch: DataFrame, batch_id: int) -> None:
        publish_offsets(batch_id)
        batch = batch.persist()
        rows = _province_messages(batch, out_topic).persist()
        write_batch(rows.where(F.col(REJECT).isNotNull()).select("msg_id", REJECT), f"{out}/rejects", batch_id)
        write_batch(accepted(rows).select(*OUT_MESSAGE_SCHEMA.fieldNames()), f"{out}/topic={out_topic}", batch_id)
        write_batch(mq.committed_offsets(batch).withColumn("group_id", F.lit(group_id)), f"{out}/_consumed", batch_id)
        rows.unpersist()
        batch.unpersist()

    for_each_batch(consumed, step, f"{out}/_checkpoint")
    publish_offsets()
    return read_batches(spark, f"{out}/topic={out_topic}", OUT_MESSAGE_SCHEMA).drop(BATCH)


def address_fan_out(spark: SparkSession, base: str, root: str | None = None, topic: str = "addr_in",
                    out_topic: str = "addr_out") -> DataFrame:
    """Read the address topic once and feed each batch to three sinks: a printed copy (text lines), the parsed
    province rows and the republished topic. Returns the row count each sink received."""
    out = _root(spark, root, "address-fan-out")
    stream = table_stream(spark, base, "mq_messages").where(F.col("topic") == topic).dropDuplicates(["msg_id"])

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        decoded = mq.decode_kv(batch, "id", "address")
        printed = decoded.select(F.concat_ws(",", F.coalesce("id", F.lit("")),
                                             F.coalesce("address", F.lit(""))).alias("line"))
        write_batch(printed, f"{out}/printed", batch_id)
        province = decoded.where(F.col("body").isNotNull()).select(
            "msg_id", "id", last_token(F.col("address")).alias("province"))
        write_batch(province, f"{out}/province", batch_id)
        write_batch(accepted(_province_messages(batch, out_topic)).select(*OUT_MESSAGE_SCHEMA.fieldNames()),
                    f"{out}/republished", batch_id)
        batch.unpersist()

    for_each_batch(stream, step, f"{out}/_checkpoint")
    schemas = {
        "printed": T.StructType([T.StructField("line", T.StringType())]),
        "province": T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("id", T.StringType()),
                                  T.StructField("province", T.StringType())]),
        "republished": OUT_MESSAGE_SCHEMA,
    }
    counts = [read_batches(spark, f"{out}/{s}", schema).select(F.lit(s).alias("sink")) for s, schema in
              schemas.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2]).groupBy("sink").agg(
        F.count(F.lit(1)).alias("n_rows"))


# --- count trigger with keyed state ---------------------------------------------------------------------------------

FIRING_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("fire_no", T.IntegerType()), T.StructField("n_rows", T.LongType()),
    T.StructField("cumulative_sum", T.DecimalType(38, 0)),
])
COUNT_STATE = T.StructType([T.StructField("n", T.LongType()), T.StructField("total", T.StringType())])


def _count_trigger_state(every: int):
    from decimal import Decimal
    from itertools import accumulate

    import numpy as np
    import pandas as pd

    def step(key, frames, state):
        if state.hasTimedOut:
            state.remove()
            return
        n, total = state.get if state.exists else (0, "0")
        batch = pd.concat(list(frames), ignore_index=True).sort_values(["store_ts", "msg_id"], kind="stable")
        counts = n + np.arange(1, len(batch) + 1)
        sums = list(accumulate(map(int, batch["value"]), initial=int(total)))[1:]  # Python's integers never wrap
        hit = counts % every == 0
        start, end = batch["window_start"].iloc[0], batch["window_end"].iloc[0]
        state.update((int(counts[-1]), str(sums[-1])))
        state.setTimeoutTimestamp(int(pd.Timestamp(end).timestamp() * 1000))
        if not hit.any():
            return
        yield pd.DataFrame({
            "window_start": [start] * int(hit.sum()), "window_end": [end] * int(hit.sum()),
            "fire_no": (counts[hit] // every).astype("int32"), "n_rows": counts[hit].astype("int64"),
            "cumulative_sum": [Decimal(s) for s, fires in zip(sums, hit) if fires],
        })

    return step


def count_trigger_stream(spark: SparkSession, base: str, size: str = "5 seconds", every: int = 3,
                         delay: str = "1 minute", root: str | None = None, topic: str = "num_in",
                         max_files: int | None = None) -> DataFrame:
    """Count trigger over the stream of 32-bit numbers (see :func:`fire_by_count`)."""
    msgs = table_stream(spark, base, "mq_messages", max_files).where(F.col("topic") == topic)
    fired = fire_by_count(msgs, 32, size, every, delay, _root(spark, root, "count-trigger"))
    return fired.withColumn("cumulative_sum", F.col("cumulative_sum").cast("long"))


def union_count_trigger(spark: SparkSession, base: str, size: str = "5 seconds", every: int = 3,
                        delay: str = "1 minute", root: str | None = None, topic: str = "num_in",
                        n_streams: int = 3, max_files: int | None = None) -> DataFrame:
    """Count trigger over ``n_streams`` live streams of 64-bit numbers, merged into one (see :func:`fire_by_count`).

    Each stream reads the queues whose number leaves its own remainder. How rows are split among the streams doesn't
    matter to the result.
    """
    feeds = [table_stream(spark, base, "mq_messages", max_files).where(
        (F.col("topic") == topic) & (F.pmod("queue_id", F.lit(n_streams)) == i)) for i in range(n_streams)]
    return fire_by_count(union_streams(feeds), 64, size, every, delay, _root(spark, root, "union-count-trigger"))


def fire_by_count(msgs: DataFrame, bits: int, size: str, every: int, delay: str, out: str) -> DataFrame:
    """Per tumbling window of arrival time, the exact sum of the window's numbers after every ``every``-th of them, with
    (count, sum) kept in keyed state.

    State is never cleared while the window is open and nothing fires at its end; once the watermark (arrival
    time minus ``delay``) passes the window's end, its state is freed.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    spark = msgs.sparkSession
    ship_package(spark)
    nums = accepted(mq.with_numbers(msgs.select("msg_id", "store_ts", "body").dropDuplicates(["msg_id"]), bits))
    windowed = nums.withWatermark("store_ts", delay).select(
        "msg_id", "store_ts", F.col("value").cast("long").alias("value"),
        F.window("store_ts", size).start.alias("window_start"), F.window("store_ts", size).end.alias("window_end"),
    )
    fired = windowed.groupBy("window_start").applyInPandasWithState(
        _count_trigger_state(every), FIRING_SCHEMA, COUNT_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = fired.writeStream.outputMode("append").foreachBatch(
        lambda df, bid: write_batch(df, f"{out}/firings", bid)
    )
    run_to_completion(writer, f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/firings", FIRING_SCHEMA).drop(BATCH)


# --- feedback iteration over a stream -------------------------------------------------------------------------------

FEEDBACK_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("round", T.IntegerType()),
    T.StructField("value", T.LongType()),
])


def iterate_feedback(spark: SparkSession, base: str, max_rounds: int = 10, root: str | None = None,
                     topic: str = "num_in", max_files: int | None = None) -> DataFrame:
    """Streamed numbers stepped by one per round: values > 0 are emitted, values > 100 fed back, within
    ``max_rounds``. Spark plans have no cycles, so each micro-batch runs the bounded loop itself."""
    out = _root(spark, root, "feedback")
    msgs = table_stream(spark, base, "mq_messages", max_files).where(F.col("topic") == topic)
    deduped = msgs.select("msg_id", "store_ts", "body").dropDuplicates(["msg_id"])

    def step(batch: DataFrame, batch_id: int) -> None:
        nums = accepted(mq.with_numbers(batch)).select("msg_id", F.col("value").cast("long").alias("value"))
        emitted = feedback_loop(
            nums,
            step=lambda df: df.withColumn("value", F.col("value") + 1),
            emit=lambda df: F.col("value") > 0,
            feed_back=lambda df: F.col("value") > 100,
            max_rounds=max_rounds,
        )
        write_batch(emitted.select("msg_id", F.col("round").cast("int"), "value"), f"{out}/emitted", batch_id)

    for_each_batch(deduped, step, f"{out}/_checkpoint")
    return read_batches(spark, f"{out}/emitted", FEEDBACK_SCHEMA).drop(BATCH)


# --- pictures of a folder -------------------------------------------------------------------------------------------

PICTURE_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()), T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def picture_folder_ingest(spark: SparkSession, folder: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keyed pictures of a real folder: ``.jpg`` files directly inside its sub-folders, the newest one of each key.

    Each run takes up the files that are new since the last one with the same ``root``. The rows equal those of
    :func:`millrace.plans.pictures.ingest_pictures` over all files taken up so far.
    """
    out = _root(spark, root, "picture-folder")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    inside = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).getPath().toString()
    columns = ["path", "modification_time", "length", "content"]

    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch(ingest_pictures(batch, inside, columns), f"{out}/pictures", batch_id)

    for_each_batch(picture_stream(spark, folder, max_files_per_trigger=max_files), step, f"{out}/_checkpoint")
    pictures = read_batches(spark, f"{out}/pictures", PICTURE_SCHEMA).drop(BATCH)
    return whole_row_max_by(pictures, ["row_key"], ["modification_time", "path"]).select("row_key", "path", "length", "content")
