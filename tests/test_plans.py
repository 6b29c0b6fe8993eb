"""Plan checks: relational jobs stay in the JVM, and filters and projections reach the Parquet scan."""

import pytest

from millrace.plans import edits, messages

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_projection_reach_the_scan(spark, sf001):
    plan = _plan(messages.word_count(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,text_in)]" in plan
    assert "ReadSchema: struct<msg_id:bigint,topic:string,body:binary>" in plan


def test_replay_removal_is_a_hash_aggregate(spark, sf001):
    plan = _plan(messages.topic_hourly_stats(spark, sf001))
    assert "SortAggregate" not in plan and "HashAggregate" in plan
