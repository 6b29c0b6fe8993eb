"""Laws the jobs must satisfy, checked on the whole sf0.01 tables."""

import base64

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators import messages as mq
from millrace.operators import windows as win
from millrace.plans import edits, messages, pictures, ticks


def test_replay_removal_is_idempotent(spark, sf001):
    once = messages.message_replay_dedup(spark, sf001)
    assert once.count() == mq.one_per_message(once).count() == once.select("msg_id").distinct().count()


def test_decoding_round_trips_valid_utf8(spark, sf001):
    decoded = messages.message_decode_kv(spark, sf001)
    raw = messages.messages(spark, sf001).select("msg_id", "msg_key", "body").distinct()
    both = decoded.join(raw, "msg_id").where(F.col("body").isNotNull() & F.is_valid_utf8(F.col("body").cast("string")))
    bad = both.where(F.encode("value", "UTF-8") != F.col("body"))
    assert both.count() > 0 and bad.count() == 0


def test_base64_export_decodes_to_the_stored_bytes(spark, sf001):
    stored = {r.row_key: bytes(r.content) for r in
              pictures.ingest_pictures(spark.read.parquet(f"{sf001}/picture_files.parquet"),
                                       pictures.DEFAULT_ROOT).collect()}
    exported = {r.row_key: base64.b64decode(r.content_b64) for r in
                pictures.picture_base64_export(spark, sf001).collect()}
    assert exported == stored and all("\n" not in r.content_b64 for r in
                                      pictures.picture_base64_export(spark, sf001).collect())


def test_unique_ids_cover_every_row(spark, sf001):
    ids = edits.edit_unique_ids(spark, sf001)
    assert ids.count() == ids.select("uid").distinct().count() == edits.edits_raw(spark, sf001).count()


def test_listing_without_disorder_is_a_plain_windowed_grouping(spark, sf001):
    rows = ticks.tick_parse(spark, sf001).select("arrival_seq", "event_ms", "msg", "topic")
    # Re-number arrivals in event-time order, so nothing is late.
    ordered = rows.withColumn(
        "arrival_seq", F.row_number().over(Window.orderBy("event_ms", "arrival_seq")).cast("long"))
    marked = win.with_watermark_column(ordered, "arrival_seq", "event_ms", ticks.DELAY)
    listing = ticks.window_listing(win.classify_pairs(marked, "event_ms", ticks.SIZE, ticks.SLIDE, 0))
    plain = ordered.withColumn("window_start_ms", F.explode(win.window_starts(F.col("event_ms"), ticks.SIZE,
                                                                             ticks.SLIDE)))
    got = listing.groupBy("topic", "window_start_ms").count()
    want = plain.groupBy("topic", "window_start_ms").count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
