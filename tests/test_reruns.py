"""Second runs: late and replayed messages, repeated publishing; and strict parsing. All messages are made up."""

import pytest
from pyspark.sql import functions as F
from tables import SCHEMAS, message, write_tables

from millrace.functions.json_events import parse_event_array
from millrace.functions.numbers import parse_int32
from millrace.plans import messages as plans
from millrace.streaming import jobs


def add_messages(spark, base, rows):
    spark.createDataFrame(rows, SCHEMAS["mq_messages"]).coalesce(1).write.mode("append").parquet(f"{base}/mq_messages.parquet")


def test_schedule_takes_later_messages(spark, tmp_out):
    base = write_tables(spark, f"{tmp_out}/t", {"mq_messages": [message(1, "a", "x", 1.0)]})
    ids = lambda: sorted(r.msg_id for r in plans.delayed_delivery(spark, base, schedule_path=f"{tmp_out}/s").collect())
    assert ids() == [1]
    add_messages(spark, base, [message(2, "a", "y", 2.0), message(1, "a", "x", 1.0)])
    assert ids() == [1, 2] == ids()


def test_publishing_again(spark, tmp_out):
    base = write_tables(spark, f"{tmp_out}/t", {"mq_messages": [message(1, "addr_in", "x"), message(2, "addr_in", None)]})
    for run in (None, None, "nightly", "nightly"):
        rows = plans.republish_topic(spark, base, publish_root=f"{tmp_out}/out", run_id=run).collect()
        assert [r.msg_id for r in rows] == [1]


@pytest.mark.parametrize("policy", ["earliest", "latest"])
def test_address_stream_restarts(spark, tmp_out, policy):
    base = write_tables(spark, f"{tmp_out}/t", {"mq_messages": [message(1, "addr_in", "Old Town", 1.0)]})
    run = lambda: sorted(r.msg_id for r in jobs.address_province(spark, base, f"{tmp_out}/job", policy=policy).collect())
    first = run()
    add_messages(spark, base, [message(2, "addr_in", "New Town", 2.0)])
    assert run() == [*first, 2] == run()
    commits = spark.read.parquet(f"{tmp_out}/job/commits")
    assert commits.agg(F.max("next_offset")).first()[0] == 3


def test_wafer_ingest_knows_replays(spark, tmp_out):
    body = '[{"fWaferID": 7}]'
    old = [message(1, "wafer_evt", body, 1.0), message(2, "wafer_evt", body, 1.0, correlation_id="c")]
    base = write_tables(spark, f"{tmp_out}/t", {"mq_messages": old})
    run = lambda: sorted(r.msg_id for r in jobs.wafer_event_ingest(spark, base, f"{tmp_out}/job").collect())
    assert run() == [1, 2]
    add_messages(spark, base, [*old, message(3, "wafer_evt", body, 2.0, correlation_id="c"), message(4, "wafer_evt", body, 2.0)])
    assert run() == [1, 2, 4]


def test_strict_parsers(spark):
    sound = ["[]", ' [{"fWaferID": 1}] \n', '[{"a": [1, {"b": "]"}]}]']
    broken = ["[] x", "[]]", "[{'fWaferID': 1}]", '[{"fWaferID": NaN}]', "[],[]", "[", "{}", "[1]", "", None]
    df = spark.createDataFrame([(t,) for t in sound + broken], "t string")
    assert [r[0] for r in df.select(parse_event_array(F.col("t")).isNotNull()).collect()] == [True] * 3 + [False] * 10
    numbers = spark.createDataFrame([("12",), ("-8",), ("12\n",), ("8\r\n",), ("",)], "t string")
    assert [r[0] for r in numbers.select(parse_int32(F.col("t"))).collect()] == [12, -8, None, None, None]
