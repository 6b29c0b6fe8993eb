"""Hops from an editor, compared with a breadth-first search; the input report adds up."""

from collections import defaultdict

import pytest
from tables import message, ts, write_tables

from millrace.operators.iterate import RoundLimitReached
from millrace.plans import edits, reports


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_hops_match_breadth_first_search(spark, data_dir, size):
    base = f"{data_dir}/{size}"
    links, nodes = defaultdict(set), set()
    for user, title in {(r.user, r.title) for r in edits.edits_raw(spark, base).select("user", "title").collect()}:
        nodes.add(("title", title))
        if user is not None:
            nodes.add(("user", user))
            links["user", user].add(("title", title))
            links["title", title].add(("user", user))
    start = ("user", "MaintBot-7")
    hops = {start: 0} if start in nodes else {}
    edge = list(hops)
    while edge:
        edge = list({n for e in edge for n in links[e]} - hops.keys())
        hops |= {n: len({hops[m] for m in links[n] if m in hops}) and min(hops[m] for m in links[n] if m in hops) + 1
                 for n in edge}
    got = {(r.node_kind, r.node): r.hops for r in edits.edit_graph_hops(spark, base).collect()}
    assert got == {n: hops.get(n) for n in nodes}


def test_chain_is_followed_to_its_end_or_refused(spark, tmp_out):
    # made-up edits: a chain of editors and titles, and a title that has the name of the first editor
    chain = [(2 * i + j, ts(i), f"u{i}", f"t{i + j}", "c", None, 1) for i in range(4) for j in (0, 1)]
    base = write_tables(spark, tmp_out, {"page_edits": [*chain, (99, ts(0), None, "u0", "c", None, 1)]})
    got = {(r.node_kind, r.node): r.hops for r in edits.edit_graph_hops(spark, base, "u0").collect()}
    assert got["user", "u3"] == 6 and got["title", "t4"] == 7 and got["title", "u0"] is None
    with pytest.raises(RoundLimitReached):
        edits.edit_graph_hops(spark, base, "u0", max_rounds=3)


def test_input_report_counts_every_source(spark, tmp_out):
    # made-up messages: a number, its copy, and a text that is no number
    rows = [message(1, "num_in", "4"), message(1, "num_in", "4"), message(2, "num_in", "x")]
    got = {r.source: tuple(r)[1:] for r in reports.input_quality_report(
        spark, write_tables(spark, tmp_out, {"mq_messages": rows})).collect()}
    assert got.pop("numbers") == (2, 1, 1, 0.5)
    assert len(got) == 5 and set(got.values()) == {(0, 0, 0, None)}
