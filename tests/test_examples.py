"""Small worked examples with results known by hand, including odd rows (nulls, repeats, bad text).

All rows are made up for the tests; some are deliberately malformed or carry invalid UTF-8 bytes.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.functions.text import blob_to_base64, file_stem, last_token, split_tokens
from millrace.functions.timefmt import format_millis
from millrace.operators import messages as mq
from millrace.plans import edits, inspection, logs, messages, numbers, ticks
from millrace.streaming import jobs
from tables import message, ts, write_tables


def test_split_tokens_follows_java(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",), ("a\tb  ",), (None,)], "v string")
    got = [r.t for r in df.select(split_tokens("v").alias("t")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb"], None]


def test_last_token_and_stem_and_base64(spark):
    df = spark.createDataFrame([("north district_7", "a.b.jpg", b"x" * 100), ("x　y \t", "/p/SX1.2.jpg", b""),
                                ("   ", "/q/plain", b"\x00")], "a string, p string, b binary")
    got = df.select(last_token("a").alias("t"), file_stem("p").alias("s"), blob_to_base64("b").alias("b")).collect()
    assert [r.t for r in got] == ["district_7", "x　y", ""]
    assert [r.s for r in got] == ["a", "SX1", "plain"]
    import base64
    assert [r.b for r in got] == [base64.b64encode(b"x" * 100).decode(), "", "AA=="]


def test_format_millis_pads_four_digits(spark):
    df = spark.createDataFrame([(1551416880354,)], "ms long")
    assert df.select(format_millis(F.col("ms"), "+08:00").alias("t")).first().t == "2019-03-01 13:08:00.0354"


# Nine timed rows (offsets in ms from 1551416880000), all one topic; delay 1 s, lateness 5 s.
T0 = 1551416880000
OFFSETS = [1677, 5677, 4586, 8683, 7680, 6679, 8000006679, 18000006679, 5679]


@pytest.fixture(scope="module")
def nine_rows(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("nine"))
    lines = [(i + 1, ts(i), f"{T0 + off},m{i + 1},x,topicA") for i, off in enumerate(OFFSETS)]
    lines += [(10, ts(10), ""), (11, ts(11), " 1551416881677,m,x,topicA"), (12, ts(12), "12a,m,x,t"),
              (13, ts(13), "1,short")]
    return write_tables(spark, base, {"tick_lines": lines})


def _members(df):
    out = {}
    for r in df.orderBy("window_start_ms", "pos").collect():
        out.setdefault((r.window_start_ms - T0) // 1000, []).append(r.arrival_seq)
    return out


def test_recorded_tumbling_windows(spark, nine_rows):
    got = _members(ticks.tick_tumbling_listing(spark, nine_rows))
    assert got[0] == [1] and got[3] == [3, 2] and got[6] == [6, 5, 4]
    assert sorted(k for k in got if k > 100) == [8000004, 18000006]


def test_recorded_sliding_windows_and_late_row(spark, nine_rows, tmp_path):
    got = _members(jobs.tick_sliding_listing(spark, nine_rows, root=str(tmp_path / "job")))
    assert got[0] == [1] and got[2] == [3] and got[4] == [3, 2, 6] and got[6] == [6, 5, 4] and got[8] == [4]
    assert sorted(k for k in got if k > 100) == [8000004, 8000006, 18000004, 18000006]
    late = jobs.tick_late_output(spark, str(tmp_path / "job"))
    assert [r.arrival_seq for r in late.collect()] == [9]
    assert [r.arrival_seq for r in ticks.tick_late_rows(spark, nine_rows).collect()] == [9]


def test_sliding_window_refires_for_late_row(spark, nine_rows):
    f = ticks.tick_window_firings(spark, nine_rows).where(F.col("window_start_ms") == T0 + 4000)
    assert [(r.firing_no, r.trigger_seq, r.n_rows) for r in f.orderBy("firing_no").collect()] == [(1, 4, 2), (2, 6, 3)]


def test_tumbling_sum_and_integer_average(spark, nine_rows):
    s = ticks.tick_window_sum(spark, nine_rows).where(F.col("window_start_ms") == T0 + 3000).first()
    a = ticks.tick_window_average(spark, nine_rows).where(F.col("window_start_ms") == T0 + 3000).first()
    assert int(s.sum_event_ms) == 3102833770263
    assert a.avg_event_ms == 1551416885131.0


def test_malformed_timed_lines_are_set_aside(spark, nine_rows):
    rejects = {r.arrival_seq: r.reject_reason for r in ticks.tick_rejects(spark, nine_rows).collect()}
    assert rejects == {10: "empty", 11: "bad_millis", 12: "bad_millis", 13: "too_few_fields"}


@pytest.fixture(scope="module")
def number_rows(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("nums"))
    values = ["1", "2", "2", "3", "2"]
    rows = [message(i + 1, "num_in", v, store_s=i * 0.2) for i, v in enumerate(values)]
    rows += [message(1, "num_in", "1", store_s=0.0)]  # a replayed copy
    rows += [message(20, "num_in", " 4", store_s=1.5), message(21, "num_in", None, store_s=1.6),
             message(22, "num_in", "99999999999", store_s=1.7), message(23, "num_in", b"\xff1", store_s=1.8),
             message(24, "num_in", "+5", store_s=2.0)]
    return write_tables(spark, base, {"mq_messages": rows})


def test_running_sums(spark, number_rows, tmp_path):
    got = {r.msg_id: r.running_sum for r in jobs.running_sum(spark, number_rows, root=str(tmp_path / "j")).collect()}
    assert got == {1: 1, 2: 3, 3: 5, 4: 8, 5: 10, 24: 15}
    by_value = {r.msg_id: r.running_sum for r in numbers.running_sum_by_value(spark, number_rows).collect()}
    assert by_value == {1: 1, 2: 2, 3: 4, 4: 3, 5: 6, 24: 5}
    rejects = {r.msg_id for r in numbers.number_rejects(spark, number_rows).collect()}
    assert rejects == {20, 21, 22, 23}


def test_count_trigger_reports_every_third(spark, tmp_path):
    base = write_tables(spark, str(tmp_path), {"mq_messages": [
        message(i, "num_in", str(i), store_s=0.1 * i) for i in range(1, 8)]})
    got = [(r.fire_no, r.n_rows, r.cumulative_sum) for r in
           numbers.count_trigger_sum(spark, base).orderBy("fire_no").collect()]
    assert got == [(1, 3, 6), (2, 6, 21)]


def test_iterations(spark, tmp_path):
    base = write_tables(spark, str(tmp_path), {"mq_messages": [
        message(i + 1, "num_in", str(v), store_s=i) for i, v in enumerate([1, 2, 3, 4, 5, 0, 150])]})
    bulk = {r.value: r.result for r in numbers.iterate_bulk(spark, base).collect()}
    assert [bulk[v] for v in [1, 2, 3, 4, 5]] == [3, 4, 5, 6, 7]
    fb = numbers.iterate_feedback(spark, base)
    small = sorted((r.round, r.value) for r in fb.where(F.col("msg_id") <= 6).collect())
    assert small == [(1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (1, 6)]
    big = sorted((r.round, r.value) for r in fb.where(F.col("msg_id") == 7).collect())
    assert big == [(r, 150 + r) for r in range(1, 11)]


INSPECTION_LINES = [
    '1,W-01,line/a/W-01,"true-1,2,3#-1-0"',
    '2,W-02,line/a/W-02,"false-1,2,3#-1-0"\r',
    "5,W-05,line/b/W-05,true-8#6#-1-0",
    '50,W-50,line/b/W-50,"true-1,2#-1-0"',
    "id,waferId,path,state",
    "",
    "7,W-07",
    " 8 ,W-08,p,true-1,9#-1-0",
    '5,W-05,line/b/W-05,true-8#6#-1-0',
]


@pytest.fixture(scope="module")
def inspection_base(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("insp"))
    rows = [(i + 1, "aoi/f1.csv", i + 1, line) for i, line in enumerate(INSPECTION_LINES)]
    return write_tables(spark, base, {"aoi_lines": rows})


def test_inspection_csv(spark, inspection_base, tmp_path):
    sel = inspection.inspection_csv_sql(spark, inspection_base).orderBy("id").collect()
    assert [(r.id, r.state) for r in sel] == [(1, "true-1,2,3#-1-0"), (2, "false-1,2,3#-1-0")]
    assert inspection.inspection_prefix_count(spark, inspection_base).first().n_lines == 3
    out = str(tmp_path / "export")
    placed = inspection.inspection_sorted_export(spark, inspection_base, target=out).orderBy("pos").collect()
    assert [r.id for r in placed] == [50, 8, 5, 5, 2, 1]
    text = spark.read.text(out).collect()
    assert text[0].value == '50,W-50,line/b/W-50,"true-1,2#-1-0"'
    assert [r.state for r in placed if r.id == 8] == ["true-1"]
    report = inspection.inspection_file_report(spark, inspection_base).first()
    assert (report.n_lines, report.n_rows, report.n_malformed, report.n_repeated) == (9, 6, 3, 1)


def test_log_parsing_and_literal_split(spark, tmp_path):
    lines = ["2019-03-06 10:00:00.001  INFO  [main]  a.B  hi  there",
             "2019-03-06 10:00:00.002  ERROR [main]  a.B  boom",
             "\tat a.B.run(B.java:1)", ""]
    base = write_tables(spark, str(tmp_path), {"app_log_lines": [(i, "logs/a.log", i, v) for i, v in enumerate(lines)]})
    parsed = {r.line_id: (r.log_level, r.thread_name, r.msg) for r in logs.app_log_parse(spark, base).collect()}
    assert parsed == {0: ("INFO", "[main]", "hi  there"), 1: ("ERROR", "[main]", "boom")}
    split = {r.line_id: r.msg for r in logs.app_log_split_delimited(spark, base).collect()}
    assert split == {0: "hi"}
    assert {r.line_id for r in logs.app_log_rejects(spark, base).collect()} == {2, 3}


def test_wafer_events_and_routing(spark, tmp_path):
    good = ('[{"fWaferID": 1, "moduleName": "M1", "deviceName": "D1", "lotId": "L1", "recipe": "R1", '
            '"waferId": "L1.01", "startTime": "Jan 5, 2024 8:05:06 PM", "endTime": "Jan 5, 2024 8:09:00 PM", '
            '"extra": 3}, {"fWaferID": 2, "lotId": null}]')
    rows = [message(1, "wafer_evt", good, 1.0, correlation_id="c1"),
            message(2, "wafer_evt", good, 2.0, correlation_id="c1"),  # a redelivery
            message(3, "wafer_evt", "[]", 3.0, correlation_id="c2"),
            message(4, "wafer_evt", '{"fWaferID": 9}', 4.0, correlation_id="c3"),
            message(5, "wafer_evt", '[{"fWaferID": 1', 5.0), message(6, "wafer_evt", None, 6.0)]
    base = write_tables(spark, str(tmp_path / "t"), {"mq_messages": rows})
    ev = jobs.wafer_event_ingest(spark, base, root=str(tmp_path / "job")).orderBy("elem_pos").collect()
    assert [(r.msg_id, r.elem_pos, r.f_wafer_id, r.lot_id) for r in ev] == [(1, 0, 1, "L1"), (1, 1, 2, None)]
    assert ev[0].start_time.replace(tzinfo=None) == dt.datetime(2024, 1, 5, 20, 5, 6)
    assert {r.msg_id for r in inspection.wafer_event_rejects(spark, base).collect()} == {4, 5, 6}
    routed = inspection.wafer_event_routing(spark, base).orderBy("elem_pos").collect()
    assert [(r.out_topic, r.out_tag) for r in routed] == [("L1", "D1"), ("wafer_unrouted", "")]


def test_delay_levels_and_due_ranges(spark, tmp_path):
    rows = [message(1, "t", "a", 0.0, delay_level=-1), message(2, "t", "b", 0.0, delay_level=5),
            message(3, "t", "c", 0.0, delay_level=99), message(4, "t", "d", 0.0)]
    base = write_tables(spark, str(tmp_path), {"mq_messages": rows})
    sched = {r.msg_id: (r.level_used, (r.deliver_at - ts(0).replace(tzinfo=None)).total_seconds()) for r in
             messages.delayed_delivery(spark, base).collect()}
    assert sched == {1: (0, 0.0), 2: (5, 60.0), 3: (18, 7200.0), 4: (0, 0.0)}
    first = {r.msg_id for r in messages.delayed_delivery(spark, base, as_of=ts(60)).collect()}
    second = {r.msg_id for r in messages.delayed_delivery(spark, base, after=ts(60), as_of=ts(9000)).collect()}
    assert first == {1, 2, 4} and second == {3}


def test_start_offset_policies(spark, tmp_path):
    rows = [message(i, "addr_in", "x y", float(i), queue_id=q, offset=100 + i, born_s=float(i))
            for i, q in [(1, 0), (2, 0), (3, 1), (4, 1)]]
    offs = [(1, "g", "addr_in", "b0", 0, 102, "committed", None, ts(9)),
            (2, "g", "addr_in", "b0", 0, 101, "committed", None, ts(9))]
    base = write_tables(spark, str(tmp_path), {"mq_messages": rows, "mq_offsets": offs})

    def starts(**kw):
        df = messages.consumer_start_offsets(spark, base, group_id="g", topic="addr_in", **kw)
        return {r.queue_id: (r.start_offset, r.source) for r in df.collect()}

    assert starts(policy="earliest") == {0: (102, "committed"), 1: (103, "policy")}
    assert starts(policy="latest")[1] == (105, "policy")
    assert starts(policy="timestamp", t=ts(3.5))[1] == (104, "policy")
    assert starts(policy="timestamp", t=ts(99))[1] == (105, "policy")
    with pytest.raises(ValueError):
        starts(policy="newest")


def test_tag_subscription(spark, tmp_path):
    rows = [message(1, "t", "a", tag="TagA"), message(2, "t", "b", tag="TagB"), message(3, "t", "c", tag=""),
            message(4, "t", "d", tag=None), message(5, "u", "e", tag="TagA")]
    base = write_tables(spark, str(tmp_path), {"mq_messages": rows})
    assert {r.msg_id for r in messages.topic_tag_filter(spark, base, "t", "*").collect()} == {1, 2, 3, 4}
    assert {r.msg_id for r in messages.topic_tag_filter(spark, base, "t", " TagA || TagB ").collect()} == {1, 2}


def test_edits_weighted_and_summary(spark, tmp_path):
    e = [(1, ts(0.5), "u", "A", "#x", "s1", 10), (2, ts(1.0), "u", "B", "#x", None, -4),
         (2, ts(1.0), "u", "B", "#x", None, -4), (3, ts(7.0), None, "C", "#y", "", None)]
    w = [("#x", 4.0), ("#z", 2.0)]
    base = write_tables(spark, str(tmp_path / "t"), {"page_edits": e, "channel_weights": w})
    got = {r.edit_seq: r.weighted for r in edits.edit_weighted_bytes(spark, base).collect()}
    assert got == {1: 40.0, 2: -16.0}
    s = jobs.edit_window_summary(spark, base, root=str(tmp_path / "job")).collect()
    assert [(r.user, r.title, r.total_byte_diff, r.n_edits) for r in s] == [("u", "B", 6, 2)]
    assert edits.edit_cross_weighted(spark, base).count() == 6
    rec = {r.edit_seq: r.record for r in edits.edit_format_record(spark, base).collect()}
    assert rec[3] == "user=null, title=C, channel=#y, byteDiff=null"


def test_literal_ratings(spark, tmp_path):
    base = write_tables(spark, str(tmp_path), {"channel_weights": [("y", 2.0), ("x", 4.0), ("z", 1.0)]})
    got = {r.name: r.score for r in edits.literal_ratings_join(spark, base).collect()}
    assert got == {"p": 200.0, "q": 20.0, "r": 400.0}


def test_decode_kv_replaces_invalid_bytes(spark, tmp_path):
    rows = [message(1, "t", b"ok \xffend", key=b"k7"), message(2, "t", None, key=None)]
    base = write_tables(spark, str(tmp_path), {"mq_messages": rows})
    got = {r.msg_id: (r.key, r.value) for r in messages.message_decode_kv(spark, base).collect()}
    assert got == {1: ("k7", "ok �end"), 2: (None, None)}
    assert {r.msg_id: r.text for r in messages.message_decode_string(spark, base).collect()}[2] == ""
    only_value = messages.message_decode_kv(spark, base, key_name=None)
    assert only_value.columns == ["msg_id", "topic", "value"]


def test_republish_rejects_null_bodies(spark, tmp_path):
    rows = [message(1, "addr_in", "north district_7", key="k7", tag=None), message(2, "addr_in", None)]
    base = write_tables(spark, str(tmp_path), {"mq_messages": rows})
    out = messages.republish_topic(spark, base).collect()
    assert [(r.msg_id, r.topic, r.tag, bytes(r.key)) for r in out] == [(1, "addr_out", "", b"k7")]
    assert [r.msg_id for r in messages.republish_rejects(spark, base).collect()] == [2]
    assert mq.DELAY_LEVEL_SECONDS[5:15] == [60 * m for m in range(1, 11)]


def test_picture_upsert_replaces_by_key(spark, tmp_path):
    from millrace.plans import pictures

    root = "file:/data/inspect/pics/"
    files = [(root + "01/A.jpg", ts(1), 1, bytearray(b"a")), (root + "01/B.1.jpg", ts(1), 1, bytearray(b"b")),
             (root + "01/B.2.jpg", ts(2), 1, bytearray(b"B")), (root + "01/C.JPG", ts(1), 1, bytearray(b"c")),
             (root + "01/thumbs/D.jpg", ts(1), 1, bytearray(b"d")), (root + "E.jpg", ts(1), 1, bytearray(b"e"))]
    base = write_tables(spark, str(tmp_path / "a"), {"picture_files": files})
    first = pictures.picture_ingest(spark, base, target=str(tmp_path / "t1"))
    assert {r.row_key: bytes(r.content) for r in first.collect()} == {"A": b"a", "B": b"B"}
    newer = [(root + "02/A.jpg", ts(5), 2, bytearray(b"A2")), (root + "02/F.jpg", ts(5), 1, bytearray(b"f"))]
    base2 = write_tables(spark, str(tmp_path / "b"), {"picture_files": newer})
    second = pictures.picture_ingest(spark, base2, target=str(tmp_path / "t2"), existing=str(tmp_path / "t1"))
    assert {r.row_key: bytes(r.content) for r in second.collect()} == {"A": b"A2", "B": b"B", "F": b"f"}


def test_delta_iteration_with_a_step_that_matches_nothing(spark):
    from millrace.operators.iterate import iterate_delta

    solution = spark.createDataFrame([(k, k * 10) for k in range(1, 5)], "k long, v long")
    workset = spark.createDataFrame([(k, 0) for k in range(11, 14)], "k long, v long")

    def step(sol, work):
        delta = work.select("k").join(sol, "k").select("k", (F.col("v") + 1).alias("v"))
        return delta, delta

    out = iterate_delta(solution, workset, "k", step, max_rounds=10)
    assert sorted(tuple(r) for r in out.collect()) == [(k, k * 10) for k in range(1, 5)]


def test_offset_gaps(spark, tmp_path):
    offsets = {0: [10, 11, 13, 17, 18, 18, 20], 1: [5, 6, 7], 2: [9]}
    rows, mid = [], 0
    for q, offs in offsets.items():
        for o in offs:
            mid += 1
            rows.append(message(mid, "t", "x", float(mid), queue_id=q, offset=o))
    base = write_tables(spark, str(tmp_path), {"mq_messages": rows})
    got = sorted((r.queue_id, r.gap_start, r.gap_end, r.n_missing) for r in
                 messages.queue_offset_gaps(spark, base).collect())
    assert got == [(0, 12, 12, 1), (0, 14, 16, 3), (0, 19, 19, 1)]


def test_due_ranges_from_one_persisted_schedule(spark, tmp_path):
    rows = [message(i, "t", "x", float(i), delay_level=lvl) for i, lvl in [(1, 0), (2, 5), (3, 18), (4, 3)]]
    base = write_tables(spark, str(tmp_path / "t"), {"mq_messages": rows})
    path = str(tmp_path / "schedule")
    cuts = [None, ts(5), ts(100), ts(10000)]
    seen = []
    for lo, hi in zip(cuts, cuts[1:]):
        due = messages.delayed_delivery(spark, base, after=lo, as_of=hi, schedule_path=path)
        seen += [r.msg_id for r in due.collect()]
    assert sorted(seen) == [1, 2, 3, 4]


def test_republish_writes_the_topic_and_rejects(spark, tmp_path):
    rows = [message(1, "addr_in", "a b", key="k"), message(2, "addr_in", None), message(3, "other", "c")]
    base = write_tables(spark, str(tmp_path / "t"), {"mq_messages": rows})
    out = messages.republish_topic(spark, base, publish_root=str(tmp_path / "pub"))
    assert [r.msg_id for r in out.collect()] == [1]
    assert [r.msg_id for r in spark.read.parquet(str(tmp_path / "pub" / "run=*" / "rejects")).collect()] == [2]


def test_wafer_fields_of_another_json_type_read_as_null(spark, tmp_path):
    body = ('[{"fWaferID": "12", "moduleName": 5, "deviceName": true, "lotId": 1.5, "recipe": null, '
            '"waferId": "W1", "startTime": 3, "endTime": "Mar 5, 2024 8:05:06 PM"}, '
            '{"fWaferID": 1.0, "waferId": {"x": 1}}, {"fWaferID": 99999999999999999999}, {"fWaferID": -7}]')
    base = write_tables(spark, str(tmp_path), {"mq_messages": [
        message(1, "wafer_evt", body, 1.0), message(2, "wafer_evt", "[null]", 2.0),
        message(3, "wafer_evt", '[1, {"fWaferID": 2}]', 3.0)]})
    ev = inspection.wafer_events(spark, base).orderBy("elem_pos").collect()
    first = ev[0]
    assert (first.f_wafer_id, first.module_name, first.device_name, first.lot_id, first.recipe) == (
        None, None, None, None, None)
    assert first.wafer_id == "W1" and first.start_time is None and first.end_time is not None
    assert [(r.f_wafer_id, r.wafer_id) for r in ev[1:]] == [(None, None), (None, None), (-7, None)]
    assert {r.msg_id for r in inspection.wafer_event_rejects(spark, base).collect()} == {2, 3}


def test_republish_with_nothing_publishable(spark, tmp_path):
    base = write_tables(spark, str(tmp_path / "t"), {"mq_messages": [message(1, "addr_in", None)]})
    out = messages.republish_topic(spark, base, publish_root=str(tmp_path / "pub"))
    assert out.count() == 0 and out.columns == ["msg_id", "topic", "tag", "key", "body"]


def test_group_reads_queues_that_only_other_groups_saved(spark, tmp_path):
    # made-up offsets: topic "a" has queue 0 in the log and queue 1 in the offsets of one group
    saved = [(1, "g", "a", "b0", 0, 9, "committed", None, ts(0)), (2, "h", "a", "b0", 1, 4, "committed", None, ts(0))]
    base = write_tables(spark, str(tmp_path), {"mq_messages": [message(1, "a", "x", offset=6)], "mq_offsets": saved})
    found = {(r.group_id, r.queue_id): r.next_offset for r in messages.group_offsets(spark, base).collect()}
    assert found == {("g", 0): 9, ("g", 1): None, ("h", 0): 7, ("h", 1): 4}


def test_offset_gaps_within_and_between_ranges(spark, tmp_path):
    # made-up offsets of one queue, one of them replayed; the ranges of ten end at 9, 19 and so on
    offsets = [-3, 0, 1, 1, 4, 9, 10, 19, 45]
    base = write_tables(spark, str(tmp_path), {"mq_messages": [message(o + 9, "a", "x", offset=o) for o in offsets]})
    found = messages.queue_offset_gaps(spark, base, range_offsets=10).orderBy("gap_start").collect()
    assert [(r.gap_start, r.gap_end, r.n_missing) for r in found] == [(-2, -1, 2), (2, 3, 2), (5, 8, 4), (11, 18, 8), (20, 44, 25)]


def test_messages_keep_their_rows_when_dealt_anew(spark, tmp_path):
    # made-up messages, one of them replayed
    rows = [message(i, "text_in" if i % 2 else "num_in", f"body {i}", float(i), key=f"k{i % 3}") for i in range(20)]
    base = write_tables(spark, str(tmp_path), {"mq_messages": rows})
    for job in (messages.message_rebalance, messages.message_hash_partition, messages.message_sort_partition):
        assert {r.msg_id for r in job(spark, base).collect()} == set(range(20)), job.__name__


def test_edits_get_the_time_of_processing(spark, tmp_path):
    edits_in = [(1, ts(0), "u", "t", "#c", None, 3), (2, ts(1), None, "t", None, "", None)]
    base = write_tables(spark, str(tmp_path), {"page_edits": edits_in})
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    found = edits.stamp_processing_time(spark, base)
    times = [v for r in found.select(F.col(found.columns[-1]).cast("timestamp_ntz")).collect() for v in r]
    assert found.count() == 2 and all(abs((t - started).total_seconds()) < 120 for t in times)


def test_first_inspections_and_rejects(spark, tmp_path):
    lines = [(i, "f.csv", i, f"{i},SX1-0{i},p,false-1") for i in range(1, 9)] + [(9, "f.csv", 9, ""), (10, "f.csv", 10, "x,y,z,w")]
    base = write_tables(spark, str(tmp_path), {"aoi_lines": lines})
    assert inspection.inspection_first_n(spark, base).count() == 8
    assert {r.line_id for r in inspection.inspection_rejects(spark, base).collect()} == {9, 10}
