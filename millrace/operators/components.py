"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node takes as its leader the node with the smallest hash among itself and its
neighbours. The graph shrinks by a constant fraction per iteration regardless of topology, so a chain
of n edges takes O(log n) iterations and processes O(n) rows in total.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from millrace.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` and its `component` representative, given a two-column edge list without self-loops."""
    edges = edges.toDF("node", "other")
    contractions: list[DataFrame] = []
    for seed in count():
        leaders = materialize(_choose_leaders(edges, seed))
        contractions.append(leaders)
        edges = _replace_with_leaders(
            _replace_with_leaders(edges, "node", leaders), "other", leaders
        ).where("node != other")
        edges = materialize(edges.distinct())
        if edges.isEmpty():
            break

    # Propagate labels in reverse order, so each join is only as large as the contraction it undoes.
    labels = contractions.pop()
    while contractions:
        labels = _replace_with_leaders(contractions.pop(), "leader", labels)
    return labels.select("node", col("leader").alias("component"))


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    rank_exprs = (
        f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS name)"
        for endpoint in ("node", "other")
    )
    candidates = edges.selectExpr(
        "explode(array(node, other)) AS node",
        f"least({', '.join(rank_exprs)}) AS better",
    )
    return candidates.groupBy("node").agg(expr("min(better).name AS leader"))


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their leaders, leaving nodes without a leader unchanged."""
    lookup_df = leaders.select(
        col("node").alias(column), col("leader").alias("new_name")
    )
    return (
        df.join(lookup_df, column, "left")
        .withColumn(column, coalesce("new_name", column))
        .select(*df.columns)
    )
