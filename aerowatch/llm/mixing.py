"""Draw documents so that domains, languages and sources have target shares of the tokens.

The columns that name a document's place form a tree; a node's weight is its
share of its parent's budget. A leaf can give at most ``max_epochs`` times its
tokens. What a leaf cannot give goes to its siblings first, and only what they
cannot give goes up to the siblings of their parent. Each leaf then gives whole
epochs of its documents and, of one more epoch, the documents that come first in
a seeded order until its budget is met.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowatch.operators.joins import bounded_broadcast
from aerowatch.session import materialize

# Parts into which a leaf's seeded order is cut to find where its last epoch ends.
ORDER_PARTS = 4096


def share_out(budget: float, limits: Sequence[float], weights: Sequence[float]) -> list[float]:
    """Split a budget by weight; what exceeds a limit is split among the rest."""
    given = [0.0] * len(limits)
    open_ = [k for k in range(len(limits)) if limits[k] > 0 and weights[k] > 0]
    while open_ and budget > 0:
        total = sum(weights[k] for k in open_)
        full = [k for k in open_ if budget * weights[k] / total >= limits[k]]
        if not full:
            for k in open_:
                given[k] = budget * weights[k] / total
            return given
        for k in full:
            given[k] = limits[k]
        budget -= sum(limits[k] for k in full)
        open_ = [k for k in open_ if k not in full]
    return given


def leaf_budgets(limits: Mapping[tuple, float], weights: Mapping[tuple, float], budget: float) -> dict[tuple, float]:
    """Tokens each leaf gives. ``weights`` may name any node by its path; others weigh 1."""
    if set(limits) == {()}:
        return {(): min(budget, limits[()])}
    below: dict[object, dict[tuple, float]] = {}
    for path, limit in limits.items():
        below.setdefault(path[0], {})[path[1:]] = limit
    names = list(below)
    shares = share_out(budget, [sum(below[n].values()) for n in names], [weights.get((n,), 1.0) for n in names])
    return {(name, *path): given for name, share in zip(names, shares)
            for path, given in leaf_budgets(
                below[name], {p[1:]: w for p, w in weights.items() if len(p) > 1 and p[0] == name}, share).items()}


def mix_to_weights(docs: DataFrame, levels: Sequence[Column], weights: Mapping[tuple, float],
                   budget_share: float = 1.0, max_epochs: int = 2, seed: int = 0,
                   tokens: Column | None = None) -> DataFrame:
    """The drawn rows of ``docs``, once an epoch, with a column ``epoch`` from 0 (replaced if it exists).

    ``levels`` tells a document's node at each level of the tree, from the top;
    a null is a node of its own. ``budget_share`` is the budget as a share of
    all tokens, ``tokens`` a document's size (default: a quarter of its bytes,
    rounded up; null and empty texts have none and are never drawn). A leaf
    ends with the document that meets its budget. Repeated rows are drawn
    alike. Budgets are worked out on the driver from one row a leaf, so levels
    should be categories, not ids. An empty table stays empty.
    """
    size = F.ceil(F.octet_length("text") / 4) if tokens is None else tokens
    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = docs.select(
        F.struct(*[c for c in docs.columns if c.lower() != "epoch"]).alias("row"),
        F.to_json(F.array(*[c.cast("string") for c in levels])).alias("leaf"), size.cast("bigint").alias("size"),
        F.struct(order.alias("hash"), "doc_id").alias("place"),
        (F.shiftright(order, 52) + ORDER_PARTS // 2).alias("part")).where("size > 0")
    parts = materialize(placed.groupBy("leaf", "part").agg(F.sum("size").alias("size")))
    held = {r["leaf"]: r["size"] for r in parts.groupBy("leaf").agg(F.sum("size").alias("size")).collect()}
    budgets = leaf_budgets({tuple(json.loads(leaf)): n * max_epochs for leaf, n in held.items()},
                           weights, budget_share * sum(held.values()))
    leaves = bounded_broadcast(docs.sparkSession.createDataFrame(
        [(leaf, *map(int, divmod(budgets[tuple(json.loads(leaf))], n))) for leaf, n in held.items()],
        "leaf string, epochs int, rest bigint"))

    by_part = Window.partitionBy("leaf").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    last_part = (parts.withColumn("before", F.coalesce(F.sum("size").over(by_part), F.lit(0))).join(leaves, "leaf")
                 .where("before < rest and rest <= before + size").select("leaf", "part", "before", "rest"))
    by_place = Window.partitionBy("leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    last = (placed.select("leaf", "part", "size", "place").join(bounded_broadcast(last_part), ["leaf", "part"])
            .withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(by_place), F.lit(0)))
            .where("before < rest").groupBy("leaf").agg(F.max("place").alias("last")))
    ends = bounded_broadcast(materialize(leaves.join(last, "leaf", "left").select("leaf", "epochs", "last")))
    times = F.col("epochs") + F.coalesce(F.col("place") <= F.col("last"), F.lit(False)).cast("int")
    return (placed.join(ends, "leaf").withColumn("times", times).where("times > 0")
            .select("row.*", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")))
