"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowatch.operators import joins
from aerowatch.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every vertex of ``edges``.

    ``edges`` has bigint columns ``a`` and ``b``; nulls and loops are ignored.
    Each pass hangs every vertex below the smallest vertex in its surroundings
    (a large-star step, then a small-star step), which halves the depth of the
    graph, so the number of passes grows with the logarithm of its diameter.
    All state is a table of edges, written once a pass. Many edges are shuffled,
    never broadcast, so the driver holds no more of a larger graph.
    """
    edges = _store(edges.where("a != b").select(F.greatest("a", "b").alias("high"),
                                                F.least("a", "b").alias("low")))
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("low", "high")).toDF("id", "near")
        many = state[0] > joins.BROADCAST_ROW_LIMIT
        lowest = both.groupBy("id").agg(F.least("id", F.min("near")).alias("root"))
        hung = (both.join(lowest.hint("merge") if many else lowest, "id").where("near > id and near != root")
                .select(F.col("near").alias("high"), F.col("root").alias("low")))
        lowest = hung.groupBy("high").agg(F.min("low").alias("root"))
        edges = _store(hung.join(lowest.hint("merge") if many else lowest, "high").where("low != root")
                       .select(F.col("low").alias("high"), F.col("root").alias("low"))
                       .union(lowest.select("high", "root")))
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component"))


def _store(edges: DataFrame) -> DataFrame:
    return materialize(edges.distinct())


def _state(edges: DataFrame) -> tuple[int, int | None]:
    """Count and checksum of the edges: equal when a pass changed nothing."""
    return tuple(edges.agg(F.count("*"), F.sum(F.hash("high", "low").cast("bigint"))).first())
