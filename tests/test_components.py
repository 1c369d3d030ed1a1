"""Connected components on small edge tables."""

from callboard.operators.components import connected_components


def test_long_chain_and_pairs(spark):
    chain = [(i, i + 1) for i in range(300)]
    edges = spark.createDataFrame([*chain, (1000, 1001), (1002, 1002), (None, 5), (1001, 1000)], "a int, b int")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0
