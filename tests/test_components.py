"""Connected components by star contraction."""

import pytest

from millrace.operators.iterate import RoundLimitReached, connected_components


def components(spark, pairs, **limits):
    df = spark.createDataFrame(pairs, "a long, b long")
    return {r.node: r.component for r in connected_components(df, "a", "b", **limits).collect()}


def test_long_chain_takes_few_rounds(spark):
    n = 600
    order = [(i * 377) % n for i in range(n)]
    found = components(spark, list(zip(order, order[1:])), max_rounds=14)
    assert found == dict.fromkeys(range(n), 0)


def test_odd_links(spark):
    found = components(spark, [(5, 5), (7, 3), (3, 7), (7, 7), (9, None), (None, None), (2, 8), (8, 4), (4, 2)])
    assert found == {5: 5, 3: 3, 7: 3, 2: 2, 4: 2, 8: 2}


def test_no_links_and_round_limit(spark):
    assert components(spark, []) == {}
    with pytest.raises(RoundLimitReached):
        components(spark, [(1, 2), (2, 3)], max_rounds=1)
