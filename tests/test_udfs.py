"""User-function jobs checked against the equivalent built-in jobs over the whole test tables."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

import oracle
from millrace.operators import udfs as forms
from millrace.operators.udfs import join_each
from millrace.plans import edits, inspection, messages, numbers, ticks, udfs


def test_udf_scalar_matches_weighted_bytes(spark, sf001):
    want = edits.edit_weighted_bytes(spark, sf001).where(F.col("weighted") > 0)
    assert oracle.diff(oracle.rows_of_spark(udfs.udf_scalar(spark, sf001)), oracle.rows_of_spark(want)) == ""


def test_udf_table_matches_word_split(spark, sf001):
    got = udfs.udf_table(spark, sf001).groupBy("word").count()
    want = messages.word_count(spark, sf001)
    assert oracle.diff(oracle.rows_of_spark(got), oracle.rows_of_spark(want)) == ""


def test_lateral_words_equal_the_batched_ones(spark, sf001):
    got = udfs.udf_lateral(spark, sf001).select("msg_id", "pos", "word")
    assert oracle.diff(oracle.rows_of_spark(got), oracle.rows_of_spark(udfs.udf_table(spark, sf001))) == ""


def test_each_row_stands_beside_those_made_of_it(spark):
    rows = spark.createDataFrame([(1, 2), (2, 0), (3, None)], "id int, n int")
    made = join_each(rows, lambda n: [(i,) for i in range(n or 0)], "k int", "n")
    assert sorted(map(tuple, made.collect())) == [(1, 2, 0), (1, 2, 1)]


def test_udf_partition_covers_every_row(spark, sf001):
    got = udfs.udf_partition(spark, sf001).agg(F.sum("n_rows"), F.sum("body_bytes")).first()
    m = messages.messages(spark, sf001)
    want = m.agg(F.count(F.lit(1)), F.sum(F.coalesce(F.length("body"), F.lit(0)))).first()
    assert tuple(got) == tuple(want)


def test_udf_group_visits_in_order(spark, sf001):
    got = udfs.udf_group(spark, sf001).select("user", "pos", "edit_seq")
    want = edits.edit_sort_group(spark, sf001).select("user", "pos", "edit_seq")
    assert oracle.diff(oracle.rows_of_spark(got), oracle.rows_of_spark(want)) == ""


def test_udf_cogroup_counts(spark, sf001):
    got = udfs.udf_cogroup(spark, sf001).select("wafer_id", "n_inspections", "n_events")
    want = inspection.inspection_event_cogroup(spark, sf001).select("wafer_id", "n_inspections", "n_events")
    assert oracle.diff(oracle.rows_of_spark(got), oracle.rows_of_spark(want)) == ""


def test_udf_aggregate_and_reduce(spark, sf001):
    e = edits.edits(spark, sf001, "edit_seq", "user", "byte_diff").where(F.col("user").isNotNull())
    want = e.groupBy("user").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("byte_diff"), F.lit(0)).alias("t"))
    got = udfs.udf_aggregate(spark, sf001).select("user", "n_edits", "total_byte_diff")
    assert oracle.diff(oracle.rows_of_spark(got), oracle.rows_of_spark(want)) == ""
    total = numbers.valid_numbers(spark, sf001).agg(F.sum("value")).first()[0]
    assert udfs.udf_reduce_numbers(spark, sf001).first().value == total


def test_udf_window_members(spark, sf001):
    listing = ticks.tick_sliding_listing(spark, sf001)
    want = listing.groupBy("topic", "window_start_ms").agg(F.count(F.lit(1)).alias("n"))
    got = udfs.udf_window(spark, sf001).select("topic", "window_start_ms", "n_rows")
    assert oracle.diff(oracle.rows_of_spark(got), oracle.rows_of_spark(want)) == ""


def test_accumulators_passed_on_early_are_merged(spark, monkeypatch):
    monkeypatch.setattr(forms, "HELD_ROWS", 1)
    monkeypatch.setattr(forms, "CHUNK", 7)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        rows = spark.range(0, 300, 1, 2).selectExpr("if(id % 100 = 0, null, id % 100) AS k", "id + (1L << 60) AS v")
        acc = T.StructType().add("vs", T.ArrayType(T.LongType()))
        out = T.StructType().add("k", "long").add("vs", T.ArrayType(T.LongType()))
        got = forms.aggregate(rows, ["k"], lambda: ([],), lambda a, v: ([*a[0], v],), lambda a, b: (a[0] + b[0],),
                              lambda a: (sorted(a[0]),), acc, out).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = {k or None: [(1 << 60) + k + i for i in (0, 100, 200)] for k in range(100)}
    assert len(got) == 100 and {r.k: r.vs for r in got} == want


def test_windows_share_calls_of_python(spark, sf001):
    plan = udfs.udf_window(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "FlatMapGroups" not in plan


def test_cogroup_reports_both_sides_of_each_wafer(spark, tmp_out):
    """The lines and events are made up for the test."""
    lines = ["1,W-1,a,false-3", "2,W-1,a,true-1", "3,W-2,a,false-1"]
    spark.createDataFrame([(i, "f", i, line) for i, line in enumerate(lines)],
                          "line_id long, file_name string, line_no int, line string").write.parquet(f"{tmp_out}/aoi_lines.parquet")
    bodies = ['[{"waferId": "W-1", "deviceName": "E2"}, {"waferId": "W-1", "deviceName": "E1"}]',
              '[{"waferId": "W-1", "deviceName": "E2"}, {"waferId": "W-3"}]']
    spark.createDataFrame([(i, "wafer_evt", f"c{i}", body) for i, body in enumerate(bodies)],
                          "msg_id long, topic string, correlation_id string, body string").selectExpr(
        "msg_id", "topic", "correlation_id", "cast(body AS binary) AS body", "timestamp '2024-03-01' AS store_ts",
    ).write.parquet(f"{tmp_out}/mq_messages.parquet")
    got = udfs.udf_cogroup(spark, tmp_out)
    assert sorted(map(tuple, got.collect())) == [("W-1", 2, 1, 3, "E1,E2"), ("W-2", 1, 1, 0, ""), ("W-3", 0, 0, 1, "")]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan and "FlatMapGroups" not in plan


def test_cogroup_parses_each_input_once(spark, sf001):
    """Beside the array of events, a body is read once more to see that nothing follows it; messages come in two parts,
    with and without a correlation id."""
    plan = udfs.udf_cogroup(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv(") == 1 and plan.count("from_json(") == 2 * 2
