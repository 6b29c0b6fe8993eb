"""Session helpers: the shared checkpoint folder, scratch folders and the UTC convention."""

from millrace.session import checkpoint_root, frozen, scratch_path, table, use_utc


def test_checkpoint_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    assert root and root == spark.sparkContext.getCheckpointDir()


def test_scratch_paths_are_fresh_and_under_the_root(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(checkpoint_root(spark).rstrip("/"))


def test_frozen_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    out = frozen(df)
    assert sorted(r.twice for r in out.collect()) == [i * 2 for i in range(100)]
    assert "Range" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_tables_are_read_in_utc(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    table(spark, sf001, "channel_weights")
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
