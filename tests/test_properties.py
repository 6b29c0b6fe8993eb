"""Property tests: operators against short Python models on generated inputs (each example is one small table).

All inputs are generated for the tests.
"""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import models
from millrace.functions.text import split_tokens
from millrace.operators import windows as win
from millrace.operators.ordering import ranked_within_groups

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.text(alphabet=" ab\t", max_size=8), min_size=1, max_size=20))
def test_split_tokens_matches_java_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", split_tokens("v").alias("t")).collect()}
    assert got == {i: models.java_split(t) for i, t in enumerate(texts)}


WRITE = st.tuples(
    st.sampled_from(["1", "2", "10"]),
    st.sampled_from(["put", "put", "delete"]),
    st.one_of(st.none(), st.sampled_from(["", "a", "b"])),
    st.one_of(st.none(), st.sampled_from(["F", "M"])),
)


def _merge_model(writes):
    table = {}
    for key, op, name, sex in writes:
        if op == "delete":
            table.pop(key, None)
            continue
        row = dict(table.get(key, {"name": None, "sex": None, "age": None}))
        for field, value in (("name", name), ("sex", sex)):
            if value is not None:
                row[field] = value
        if any(v is not None for v in row.values()):
            table[key] = row
    return {k: (v["name"], v["sex"]) for k, v in table.items()}


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 12_000), st.integers(-5, 9)), min_size=1, max_size=30))
def test_count_trigger_matches_model(spark, events):
    rows = [(i, t, v, (t // 5000) * 5000) for i, (t, v) in enumerate(events)]
    df = spark.createDataFrame(rows, "seq long, t long, v long, w long")
    fired = win.count_trigger(df, [], "w", ["t", "seq"], "v", every=3)
    got = {(r.w, r.fire_no, r._cum) for r in fired.collect()}
    want, per_window = set(), defaultdict(list)
    for seq, t, v, w in sorted(rows, key=lambda r: (r[1], r[0])):
        per_window[w].append(v)
        n = len(per_window[w])
        if n % 3 == 0:
            want.add((w, n // 3, sum(per_window[w])))
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 20_000)), min_size=1, max_size=25))
def test_window_rules_and_firings_match_model(spark, arrivals):
    rows = [(i + 1, topic, t) for i, (topic, t) in enumerate(arrivals)]
    df = spark.createDataFrame(rows, "seq long, topic string, event_ms long")
    marked = win.with_watermark_column(df, "seq", "event_ms", 1000)
    pairs = win.classify_pairs(marked, "event_ms", 3000, 2000, 5000)
    firings = win.window_firings(pairs, marked, ["topic"], "seq", "event_ms", 3000, 2000, 1000)
    assert {tuple(r) for r in firings.collect()} == models.firings(rows)
    max_seen, want = None, set()
    for seq, topic, t in rows:
        wm = None if max_seen is None else max_seen - 1000
        for s in models.window_starts(t, 3000, 2000):
            end = s + 3000
            status = ("dropped" if wm is not None and end - 1 + 5000 <= wm else
                      "late" if wm is not None and end - 1 <= wm else "on_time")
            want.add((seq, s, wm, status))
        max_seen = t if max_seen is None else max(max_seen, t)
    got = {(r.seq, r.window_start_ms, r.watermark_ms, r.status) for r in pairs.collect()}
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([None, "x", "y"]), st.integers(0, 5)), min_size=1, max_size=30), st.sampled_from([3, 1000]))
def test_group_ranking(spark, items, range_rows):
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(items)], "uid long, g string, v long")
    out = ranked_within_groups(df, ["g"], ["v", "uid"], "pos", "v", "s", range_rows)
    got = {r.uid: (r.pos, r.s) for r in out.collect()}
    want, seen = {}, defaultdict(list)
    for uid, g, v in sorted(((i, g, v) for i, (g, v) in enumerate(items)), key=lambda r: (r[2], r[0])):
        seen[g].append(v)
        want[uid] = (len(seen[g]), sum(seen[g]))
    assert got == want
