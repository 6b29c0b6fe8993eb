"""Jobs without reference SQL, checked against plain-Python models over the whole test tables."""

import pyarrow.parquet as pq
import pytest

import models
from millrace.plans import edits, inspection, messages, ticks
from millrace.streaming import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def _table(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def _one_per_msg(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["msg_id"], r)
    return list(seen.values())


def test_word_count(spark, base):
    msgs = [r for r in _one_per_msg(_table(base, "mq_messages")) if r["topic"] == "text_in"]
    want = models.word_counts(r["body"] for r in msgs)
    got = {r.word: r.n for r in messages.word_count(spark, base).collect()}
    assert got == want


def test_word_cogroup_sum(spark, base):
    msgs = _one_per_msg(_table(base, "mq_messages"))
    left = models.word_counts(r["body"] for r in msgs if r["topic"] == "text_in")
    right = models.word_counts(r["body"] for r in msgs if r["topic"] == "addr_in")
    want = {w: (left.get(w, 0), right.get(w, 0), left.get(w, 0) + right.get(w, 0)) for w in set(left) | set(right)}
    got = {r.word: (r.n_left, r.n_right, r.n) for r in messages.word_cogroup_sum(spark, base).collect()}
    assert got == want


def test_window_word_count_sums_to_word_count(spark, base, tmp_out):
    per_window = jobs.window_word_count(spark, base, root=f"{tmp_out}/job")
    totals = {r.word: r.n for r in per_window.groupBy("word").sum("n").withColumnRenamed("sum(n)", "n").collect()}
    assert totals == {r.word: r.n for r in messages.word_count(spark, base).collect()}


def test_tick_window_firings(spark, base):
    rows = [(r.arrival_seq, r.topic, r.event_ms) for r in ticks.tick_parse(spark, base).collect()]
    want = models.firings(rows)
    got = {tuple(r) for r in ticks.tick_window_firings(spark, base).collect()}
    assert got == want


def test_edit_graph_components(spark, base):
    e = _table(base, "page_edits")
    want = models.components([(r["user"], r["title"]) for r in e if r["user"] is not None], [r["title"] for r in e])
    got = {(r.node_kind, r.node): r.component_title for r in edits.edit_graph_components(spark, base).collect()}
    assert got == want


def _first_deliveries(base):
    msgs = [r for r in _table(base, "mq_messages") if r["topic"] == "wafer_evt"]
    best = {}
    for r in msgs:
        k = ("c", r["correlation_id"]) if r["correlation_id"] is not None else ("m", r["msg_id"])
        if k not in best or (r["store_ts"], r["msg_id"]) < (best[k]["store_ts"], best[k]["msg_id"]):
            best[k] = r
    return best.values()


def test_wafer_events(spark, base, tmp_out):
    want = set()
    for r in _first_deliveries(base):
        elems = models.wafer_elements(r["body"])
        for pos, vals in enumerate(elems or []):
            want.add((r["msg_id"], pos, *vals))
    ingested = jobs.wafer_event_ingest(spark, base, root=f"{tmp_out}/job")
    for frame in (inspection.wafer_events(spark, base), ingested):
        got = {
            (r.msg_id, r.elem_pos, r.f_wafer_id, r.module_name, r.device_name, r.lot_id, r.recipe, r.wafer_id,
             r.start_time.replace(tzinfo=None) if r.start_time else None,
             r.end_time.replace(tzinfo=None) if r.end_time else None)
            for r in frame.collect()
        }
        assert got == want


def test_address_province(spark, base, tmp_out):
    msgs = _table(base, "mq_messages")
    offs = _table(base, "mq_offsets")
    queues = {}
    for r in msgs:
        if r["topic"] == "addr_in":
            q = (r["broker"], r["queue_id"])
            queues[q] = min(queues.get(q, r["queue_offset"]), r["queue_offset"])
    start = {}
    for q, lo in queues.items():
        mine = [o for o in offs if o["group_id"] == "addr-consumer" and o["topic"] == "addr_in"
                and (o["broker"], o["queue_id"]) == q]
        cp = [o["next_offset"] for o in mine if o["kind"] == "checkpoint"]
        cm = [o["next_offset"] for o in mine if o["kind"] == "committed"]
        start[q] = max(cp) if cp else max(cm) if cm else lo
    want = set()
    for r in _one_per_msg([m for m in msgs if m["topic"] == "addr_in"]):
        if r["queue_offset"] < start[(r["broker"], r["queue_id"])] or r["body"] is None:
            continue
        key = models.decode(r["msg_key"])
        province = models.last_token(models.decode(r["body"])).encode()
        want.add((r["msg_id"], "addr_out", "", (key or "").encode(), province))
    got = {(r.msg_id, r.out_topic, r.out_tag, bytes(r.out_key), bytes(r.out_body))
           for r in jobs.address_province(spark, base, root=f"{tmp_out}/job").collect()}
    assert got == want


def test_sorted_export_round_trips(spark, base, tmp_out):
    from millrace.sources.files import INSPECTION_SCHEMA

    target = f"{tmp_out}/export"
    placed = inspection.inspection_sorted_export(spark, base, target=target)
    back = (spark.read.schema(INSPECTION_SCHEMA).option("quote", '"').option("escape", '"')
            .option("nullValue", "\u0000").option("emptyValue", "").option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(target))
    parsed = inspection.inspections(spark, base).select("id", "wafer_id", "path", "state")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, parsed.collect()))
    ids = [r.id for r in placed.orderBy("pos").collect()]
    assert ids == sorted(ids, reverse=True)
    import glob
    assert len(glob.glob(f"{target}/*.csv")) == 1


def test_text_outputs_round_trip(spark, base, tmp_out):
    from millrace.plans import logs, ticks

    seq = ticks.sequence_to_text(spark, base, target=f"{tmp_out}/seq")
    written = sorted(int(r.value) for r in spark.read.text(f"{tmp_out}/seq").collect())
    assert written == list(range(0, _count(base, "tick_lines") + 1)) == sorted(r.value for r in seq.collect())
    pairs = logs.log_line_constant_count(spark, base, target=f"{tmp_out}/kv")
    text = spark.read.option("lineSep", "\n").text(f"{tmp_out}/kv").collect()
    assert sorted(r.value for r in text) == sorted(f"{r.line}\t100" for r in pairs.collect())


def _count(base, name):
    return pq.read_table(f"{base}/{name}.parquet").num_rows
