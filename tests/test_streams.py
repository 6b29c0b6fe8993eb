"""Streaming jobs: same rows as their reference SQL, and a restart resumes without losing or repeating input."""

import glob
import os
import shutil
import time

import pyarrow.parquet as pq
import pytest

import oracle
from millrace.plans import edits, inspection, logs, numbers, ticks
from millrace.streaming import jobs
from millrace.streaming.sinks import write_text_folders


@pytest.fixture(scope="module")
def con(sf001):
    return oracle.duck(sf001)


def test_running_sum_stream_matches_sql(spark, sf001, con, tmp_out):
    got = oracle.rows_of_spark(jobs.running_sum(spark, sf001, root=f"{tmp_out}/job"))
    assert oracle.diff(got, oracle.rows_of_sql(con, numbers.RUNNING_SUM_SQL)) == ""


def test_sliding_listing_stream_matches_sql(spark, sf001, con, tmp_out):
    got = oracle.rows_of_spark(jobs.tick_sliding_listing(spark, sf001, root=f"{tmp_out}/job"))
    assert oracle.diff(got, oracle.rows_of_sql(con, ticks.TICK_SLIDING_LISTING_SQL)) == ""


def test_edit_window_summary_stream_matches_sql(spark, sf001, con, tmp_out):
    got = oracle.rows_of_spark(jobs.edit_window_summary(spark, sf001, root=f"{tmp_out}/job"))
    assert oracle.diff(got, oracle.rows_of_sql(con, edits.EDIT_WINDOW_SUMMARY_SQL)) == ""


def _split_table(src_base: str, name: str, dst_base: str, parts: int) -> list[str]:
    """Write table ``name`` as ``parts`` files in arrival order into a staging folder; returns their paths."""
    t = pq.read_table(f"{src_base}/{name}.parquet")
    order = {"tick_lines": "arrival_seq", "mq_messages": "store_ts", "page_edits": "edit_seq", "app_log_lines": "line_id"}[name]
    t = t.sort_by(order)
    step = (t.num_rows + parts - 1) // parts
    stage = f"{dst_base}/_stage_{name}"
    os.makedirs(stage)
    paths = []
    for i in range(parts):
        p = f"{stage}/part-{i:03d}.parquet"
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return paths


def _deliver(paths: list[str], base: str, name: str) -> None:
    """Drop files into the table folder with rising modification times, as a feed delivers them."""
    target = f"{base}/{name}.parquet"
    os.makedirs(target, exist_ok=True)
    for p in paths:
        dst = shutil.copy(p, target)
        stamp = 1_700_000_000 + int(os.path.basename(p).split("-")[1].split(".")[0]) * 60
        os.utime(dst, (time.time(), stamp))


@pytest.mark.parametrize("job,name,sql", [
    (jobs.tick_sliding_listing, "tick_lines", ticks.TICK_SLIDING_LISTING_SQL),
    (jobs.running_sum, "mq_messages", numbers.RUNNING_SUM_SQL),
    (jobs.edit_window_summary, "page_edits", edits.EDIT_WINDOW_SUMMARY_SQL),
    (jobs.edit_sessions, "page_edits", edits.EDIT_SESSIONS_SQL),
    (jobs.app_log_records, "app_log_lines", logs.APP_LOG_RECORDS_SQL),
    (jobs.tick_time_buckets, "tick_lines", ticks.TICK_TIME_BUCKETS_SQL),
])
def test_restart_resumes_from_checkpoint(spark, sf001, con, tmp_out, job, name, sql):
    base = f"{tmp_out}/tables"
    os.makedirs(base)
    parts = _split_table(sf001, name, tmp_out, 4)
    _deliver(parts[:2], base, name)
    job(spark, base, root=f"{tmp_out}/job", max_files=1)
    _deliver(parts[2:], base, name)
    got = oracle.rows_of_spark(job(spark, base, root=f"{tmp_out}/job", max_files=1))
    assert oracle.diff(got, oracle.rows_of_sql(con, sql)) == ""
    assert len(glob.glob(f"{tmp_out}/job/_checkpoint/commits/*")) == 4


def _in_two_runs(spark, sf001, tmp_out, name, job, parts=4):
    """Rows of a stream that gets half of its files, stops, gets the others and goes on."""
    base = f"{tmp_out}/tables"
    os.makedirs(base)
    files = _split_table(sf001, name, tmp_out, parts)
    _deliver(files[:parts // 2], base, name)
    job(spark, base, root=f"{tmp_out}/job", max_files=1)
    _deliver(files[parts // 2:], base, name)
    return job(spark, base, root=f"{tmp_out}/job", max_files=1)


def test_live_firings_equal_those_of_all_lines(spark, sf001, tmp_out):
    got = oracle.rows_of_spark(_in_two_runs(spark, sf001, tmp_out, "tick_lines", jobs.tick_live_firings, 5))
    assert oracle.diff(got, oracle.rows_of_spark(ticks.tick_window_firings(spark, sf001))) == ""
    # Only windows that can still take rows are remembered, and only after the last two batches.
    last = spark.read.parquet(f"{tmp_out}/job/_seen")
    assert sorted(r.batch_id for r in last.collect()) == [3, 4]
    top = last.where("batch_id = 4").first().max_event_ms - ticks.DELAY
    held = spark.read.parquet(f"{tmp_out}/job/_open").where("batch_id = 4")
    assert held.where(held.window_end_ms - 1 + ticks.LATENESS <= top).count() == 0 < held.count() < len(got) / 10


def test_live_firings_of_few_lines(spark, tmp_out):
    from tables import ts, write_tables

    # made-up lines: the second is beyond the first one's windows, the third is late for them, the fourth is no line
    lines = [f"{ms},w,x,tool-01" for ms in (10_000, 14_500, 10_100)] + ["broken"]
    base = write_tables(spark, f"{tmp_out}/t", {"tick_lines": [(i, ts(i), line) for i, line in enumerate(lines)]})
    got = {(r.window_start_ms, r.firing_no, r.trigger_seq, r.n_rows) for r in jobs.tick_live_firings(spark, base).collect()}
    assert got == {(8_000, 1, 1, 1), (8_000, 2, 2, 2), (10_000, 1, 1, 1), (10_000, 2, 2, 2), (12_000, 1, None, 1), (14_000, 1, None, 1)}
    assert jobs.tick_live_firings(spark, write_tables(spark, f"{tmp_out}/e", {})).count() == 0


def test_merged_streams_fire_as_one_table(spark, sf001, con, tmp_out):
    got = oracle.rows_of_spark(_in_two_runs(spark, sf001, tmp_out, "mq_messages", jobs.union_count_trigger))
    assert oracle.diff(got, oracle.rows_of_sql(con, numbers.UNION_COUNT_TRIGGER_SQL)) == ""


def test_merged_streams_add_beyond_64_bits(spark, tmp_out):
    from tables import message, write_tables

    big = 2 ** 63 - 1
    rows = [message(i, "num_in", str(big), i / 10, queue_id=i) for i in range(3)]
    base = write_tables(spark, f"{tmp_out}/t", {"mq_messages": rows})
    assert [int(r.cumulative_sum) for r in jobs.union_count_trigger(spark, base).collect()] == [3 * big]


def test_new_pictures_are_taken_up_once(spark, tmp_out):
    folder = f"{tmp_out}/pics"

    def put(name, content, stamp):
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "wb") as f:
            f.write(content)
        os.utime(f"{folder}/{name}", (stamp, stamp))

    def run():
        rows = jobs.picture_folder_ingest(spark, folder, root=f"{tmp_out}/job").collect()
        return {r.row_key: bytes(r.content) for r in rows}

    now = int(time.time())
    put("a/W1.x.jpg", b"old", now - 60)
    put("a/deep/W2.jpg", b"too deep", now - 60)
    put("W3.jpg", b"not in a sub-folder", now - 60)
    assert run() == {"W1": b"old"}
    put("b/W1.jpg", b"new", now)
    put("b/W4.jpg", b"fourth", now)
    put("b/W5.jpg", b"", now)
    assert run() == {"W1": b"new", "W4": b"fourth"} == run()
    assert spark.read.parquet(f"{tmp_out}/job/pictures").count() == 3


def test_time_buckets_hold_each_line_once(spark, sf001, tmp_out):
    out = jobs.tick_time_buckets(spark, sf001, root=f"{tmp_out}/job")
    again = jobs.tick_time_buckets(spark, sf001, root=f"{tmp_out}/job")
    written = spark.read.option("recursiveFileLookup", True).text(f"{tmp_out}/job/text")
    assert written.count() == out.count() == again.count()
    assert set(os.listdir(f"{tmp_out}/job/text")) == {r.bucket for r in out.select("bucket").distinct().collect()}


def test_repeated_batch_adds_no_text(spark, tmp_out):
    rows = spark.createDataFrame([("2024-03-04--08", "a"), ("2024-03-04--09", "b")], "bucket string, line string")
    for _ in range(2):
        write_text_folders(rows, "bucket", f"{tmp_out}/text", f"{tmp_out}/staging", 0)
    assert spark.read.option("recursiveFileLookup", True).text(f"{tmp_out}/text").count() == 2


@pytest.mark.parametrize("job,sql", [
    (jobs.running_sum, numbers.RUNNING_SUM_SQL), (jobs.wafer_event_ingest, inspection.WAFER_EVENT_INGEST_SQL)])
def test_files_may_come_in_reverse_order(spark, sf001, con, tmp_out, job, sql):
    """The newest messages come first, a file is delivered twice, and the stream restarts in between."""
    base = f"{tmp_out}/tables"
    os.makedirs(base)
    parts = _split_table(sf001, "mq_messages", tmp_out, 4)
    renamed = [shutil.copy(p, f"{os.path.dirname(p)}/again-{i:03d}.parquet") for i, p in enumerate(reversed([*parts, parts[3]]))]
    _deliver(renamed[:2], base, "mq_messages")
    job(spark, base, root=f"{tmp_out}/job", max_files=1)
    _deliver(renamed[2:], base, "mq_messages")
    got = oracle.rows_of_spark(job(spark, base, root=f"{tmp_out}/job", max_files=1))
    assert oracle.diff(got, oracle.rows_of_sql(con, sql)) == ""
    assert len(glob.glob(f"{tmp_out}/job/_checkpoint/commits/*")) == 5


def test_late_number_changes_later_totals(spark, tmp_out):
    from tables import message, write_tables

    # made-up numbers; the second delivery is older than the first, and one message is replayed
    base = write_tables(spark, f"{tmp_out}/tables", {"mq_messages": [message(2, "num_in", "5", 10.0), message(3, "num_in", "1", 9000.0)]})
    run = lambda: sorted((r.msg_id, r.running_sum) for r in jobs.running_sum(spark, base, root=f"{tmp_out}/job").collect())
    assert run() == [(2, 5), (3, 6)]
    late = [message(1, "num_in", "7", 5.0), message(2, "num_in", "5", 10.0), message(4, "num_in", "x", 6.0)]
    late = write_tables(spark, f"{tmp_out}/late", {"mq_messages": late})
    for path in glob.glob(f"{late}/mq_messages.parquet/part-*"):
        shutil.copy(path, f"{base}/mq_messages.parquet")
    assert run() == [(1, 7), (2, 12), (3, 13)] == run()


def test_count_trigger_stream_matches_batch(spark, sf001, tmp_out):
    got = oracle.rows_of_spark(jobs.count_trigger_stream(spark, sf001, root=f"{tmp_out}/job"))
    want = oracle.rows_of_spark(numbers.count_trigger_sum(spark, sf001))
    assert oracle.diff(got, want) == ""


def test_feedback_stream_matches_batch_loop(spark, sf001, tmp_out):
    got = oracle.rows_of_spark(jobs.iterate_feedback(spark, sf001, root=f"{tmp_out}/job"))
    want = oracle.rows_of_spark(numbers.iterate_feedback(spark, sf001))
    assert oracle.diff(got, want) == ""


def test_wafer_event_ingest_stream_matches_sql(spark, sf001, con, tmp_out):
    got = oracle.rows_of_spark(jobs.wafer_event_ingest(spark, sf001, root=f"{tmp_out}/job"))
    assert oracle.diff(got, oracle.rows_of_sql(con, inspection.WAFER_EVENT_INGEST_SQL)) == ""


def test_time_buckets_and_feedback_streams_match_sql(spark, sf001, con, tmp_out):
    got = oracle.rows_of_spark(jobs.tick_time_buckets(spark, sf001, root=f"{tmp_out}/a"))
    assert oracle.diff(got, oracle.rows_of_sql(con, ticks.TICK_TIME_BUCKETS_SQL)) == ""
    got = oracle.rows_of_spark(jobs.iterate_feedback(spark, sf001, root=f"{tmp_out}/b"))
    assert oracle.diff(got, oracle.rows_of_sql(con, numbers.ITERATE_FEEDBACK_SQL)) == ""


def test_fan_out_feeds_three_sinks(spark, tmp_out):
    from tables import message, write_tables

    # made-up address messages, one with a null body
    rows = [message(1, "addr_in", "north district_7", key="k7"), message(2, "addr_in", None, key="k8"),
            message(3, "text_in", "not an address")]
    base = write_tables(spark, f"{tmp_out}/t", {"mq_messages": rows})
    got = {r.sink: r.n_rows for r in jobs.address_fan_out(spark, base, root=f"{tmp_out}/job").collect()}
    assert got == {"printed": 2, "province": 1, "republished": 1}
    empty = write_tables(spark, f"{tmp_out}/e", {"mq_messages": [message(3, "text_in", "x")]})
    assert jobs.address_fan_out(spark, empty, root=f"{tmp_out}/job2").count() == 0


def test_wafer_ingest_with_no_events(spark, tmp_out):
    from tables import message, write_tables

    # made-up deliveries: an empty array and a body that is not JSON
    rows = [message(1, "wafer_evt", "[]", correlation_id="c1"), message(2, "wafer_evt", "not json")]
    base = write_tables(spark, f"{tmp_out}/t", {"mq_messages": rows})
    out = jobs.wafer_event_ingest(spark, base, root=f"{tmp_out}/job")
    assert out.count() == 0 and out.columns == list(jobs.WAFER_EVENT_SCHEMA.fieldNames())
