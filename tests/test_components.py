"""Connected components on chains, stars and repeated links."""

from __future__ import annotations

from termweave.operators.components import connected_components


def _components(spark, rows):
    edges = spark.createDataFrame(rows, "x long, y long")
    return {r.node: r.component for r in connected_components(edges, "x", "y").collect()}


def test_small_graphs(spark):
    assert _components(spark, []) == {}
    got = _components(spark, [(5, 3), (3, 5), (5, 5), (9, 8), (8, 10), (None, 1), (3, 4)])
    assert got == {3: 3, 4: 3, 5: 3, 8: 8, 9: 8, 10: 8}
