"""Global and per-group order operators on skewed input: one hot key holding most rows, many partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators import messages as mq
from millrace.operators.ordering import (
    global_positions, largest_before, latest_before, previous_in_order, ranked_within_groups, running_aggregate,
)


def _skewed(spark, n=20000):
    # key 0 holds three quarters of the rows; t has many ties
    return spark.range(n).select(
        F.col("id").alias("uid"),
        F.when(F.col("id") % 4 != 0, F.lit(0)).otherwise(F.col("id") % 97).alias("key"),
        (F.col("id") % 50).alias("t"),
        (F.col("id") % 7 - 3).alias("v"),
    ).repartition(16)


def _brute(df, part, order, fn):
    w = Window.partitionBy(*part).orderBy(*order) if part else Window.orderBy(*order)
    return {r.uid: r.x for r in df.select("uid", fn.over(w).alias("x")).collect()}


def test_global_positions_with_ties(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    df = _skewed(spark)
    got = {r.uid: r.pos for r in global_positions(df, ["t", "uid"]).collect()}
    assert got == _brute(df, [], ["t", "uid"], F.row_number())


@pytest.mark.parametrize("order", [["t", "uid"], ["uid"], ["name", "uid"]])
def test_positions_within_a_hot_group(spark, order):
    """Ranges much smaller than the groups, and an order that has no ranges."""
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    df = _skewed(spark).withColumn("name", F.col("t").cast("string"))
    got = ranked_within_groups(df, ["key"], order, value="v", total="s", range_rows=100).collect()
    assert {r.uid: r.pos for r in got} == _brute(df, ["key"], order, F.row_number())
    w = Window.partitionBy("key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    assert {r.uid: r.s for r in got} == {r.uid: r.s for r in df.select("uid", F.sum("v").over(w).alias("s")).collect()}


def test_running_sum_and_max(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    df = _skewed(spark)
    got = {r.uid: r.s for r in running_aggregate(df, ["t", "uid"], "v", "sum", "s").collect()}
    assert got == _brute(df, [], ["t", "uid"], F.sum("v"))
    prior = {r.uid: r.m for r in running_aggregate(df, ["uid"], "t", "max", "m", inclusive=False).collect()}
    w = Window.orderBy("uid").rowsBetween(Window.unboundedPreceding, -1)
    assert prior == {r.uid: r.m for r in df.select("uid", F.max("t").over(w).alias("m")).collect()}


def test_previous_in_order_across_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    df = _skewed(spark)
    got = {r.uid: r.p for r in previous_in_order(df, ["key"], ["uid"], "t", "p").collect()}
    assert got == _brute(df, ["key"], ["uid"], F.lag("t"))
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_message_maps(spark):
    df = spark.createDataFrame([("k7", "north district_7"), (None, "x")], "k string, v string")
    m = mq.kv_map("id", F.col("k"), "address", F.col("v"))
    rows = df.select(mq.map_field(m, "id", "").alias("id"), mq.has_field(m, "address").alias("has"),
                     mq.map_field(mq.kv_map(None, F.col("k"), "address", F.col("v")), "id").alias("none")).collect()
    assert [(r.id, r.has, r.none) for r in rows] == [("k7", True, None), ("", True, None)]


def test_running_sum_within_a_hot_group(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    df = _skewed(spark)
    got = {r.uid: (r.pos, r.s) for r in ranked_within_groups(df, ["key"], ["t", "uid"], "pos", "v", "s").collect()}
    w = Window.partitionBy("key").orderBy("t", "uid")
    want = {r.uid: (r.p, r.s) for r in df.select("uid", F.row_number().over(w).alias("p"),
                                                   F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))
                                                   .alias("s")).collect()}
    assert got == want
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_latest_before_across_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    df = _skewed(spark)
    mark = F.when(F.col("uid") % 3000 == 1, F.col("uid"))  # rare, so that most partitions know it from earlier ones only
    got = {r.uid: r.seen for r in latest_before(df, ["key"], ["uid"], {"seen": mark}).collect()}
    w = Window.partitionBy("key").orderBy("uid").rowsBetween(Window.unboundedPreceding, -1)
    assert got == {r.uid: r.x for r in df.select("uid", F.last(mark, ignorenulls=True).over(w).alias("x")).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_largest_before_across_ranges(spark):
    df = _skewed(spark).withColumn("at", F.col("uid") * 3 - 1000).withColumn("x", F.when(F.col("uid") % 5 > 0, F.col("v") + F.col("uid") % 701))
    got = {r.uid: r.m for r in largest_before(df, "at", "x", "m", range_rows=900).collect()}
    before = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    assert got == {r.uid: r.m for r in df.select("uid", F.max("x").over(before).alias("m")).collect()}


def test_repeated_arrival_numbers_do_not_see_each_other(spark):
    df = spark.createDataFrame([(1, 5), (2, 9), (2, 7), (3, 1)], "at long, x long")
    for rows in (1, 2, 100):
        got = sorted((r.at, r.x, r.m) for r in largest_before(df, "at", "x", "m", rows).collect())
        assert got == [(1, 5, None), (2, 7, 5), (2, 9, 5), (3, 1, 9)]
