"""Certify a dataset with a Merkle tree, and check its rows against the root.

The rows of every source are the leaves of a tree of their own, in the order of
their keys. Each run of up to 16 neighbours is hashed into one node, until one
is left; the sources' roots are hashed in the same way into the dataset's root.

Trees are stored in blocks: aligned subtrees of up to 4,096 leaves, each built by
one task. The roots of the blocks are the leaves of the next blocks above, so a
tree of any size takes few passes and no task sees more than a block. Within a
block, nodes are in van Emde Boas order: a subtree is split at half its height,
its upper part comes first, then the lower subtrees, and each of them is laid
out alike. So the nodes of any path lie close together, whatever a cache holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowatch.llm.numbering import numbered
from aerowatch.session import materialize

FAN = 16
# Levels of nodes in a full block, the leaves among them.
BLOCK_LEVELS = 4
DIGEST = 32

STEPS = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))
STEPS_SQL = "array<struct<before: binary, after: binary>>"
BLOCK_SQL = "tree string, block bigint, total bigint, root binary, nodes binary"
PATH_SQL = f"tree string, block bigint, above {STEPS_SQL}"


def block_leaves() -> int:
    return FAN ** (BLOCK_LEVELS - 1)


def subtree_nodes(levels: int) -> int:
    """Nodes of a full subtree."""
    return (FAN ** levels - 1) // (FAN - 1)


def address(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Places of nodes in the layout of a subtree, by their depth and their number at that depth."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(depth, index, upper)
    below = FAN ** (depth - upper)
    return (subtree_nodes(upper) + index // below * subtree_nodes(levels - upper)
            + address(depth - upper, index % below, levels - upper))


def levels_for(leaves: int, total: int) -> int:
    """Levels of a block: full if its tree has several blocks, else as many as its leaves need."""
    levels = 1
    while FAN ** (levels - 1) < (leaves if total <= block_leaves() else block_leaves()):
        levels += 1
    return levels


def widths(leaves: int, levels: int) -> list[int]:
    """Nodes at each depth of a block, from its root."""
    found = [leaves]
    for _ in range(levels - 1):
        found.append(-(-found[-1] // FAN))
    return found[::-1]


def build_block(leaves: Sequence[bytes], total: int) -> np.ndarray:
    """The nodes of a block in their layout, each a digest; nodes without leaves stay zero."""
    levels = levels_for(len(leaves), total)
    nodes = np.zeros((subtree_nodes(levels), DIGEST), np.uint8)
    counts = widths(len(leaves), levels)
    nodes[address(levels - 1, np.arange(len(leaves)), levels)] = np.frombuffer(
        b"".join(leaves), np.uint8).reshape(-1, DIGEST)
    for depth in range(levels - 2, -1, -1):
        below = nodes[address(depth + 1, np.arange(counts[depth + 1]), levels)].tobytes().hex().encode()
        run = 2 * DIGEST * FAN
        made = b"".join(sha256(below[at:at + run]).digest() for at in range(0, len(below), run))
        nodes[address(depth, np.arange(counts[depth]), levels)] = np.frombuffer(made, np.uint8).reshape(-1, DIGEST)
    return nodes


def paths(nodes: bytes, leaves: int, total: int) -> Iterator[list[tuple[bytes, bytes]]]:
    """For each leaf of a block, its siblings on the way to the block's root, before and after it, as hex text."""
    levels = levels_for(leaves, total)
    table = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST)
    digits = 2 * DIGEST
    rows = [table[address(depth, np.arange(n), levels)].tobytes().hex().encode()
            for depth, n in enumerate(widths(leaves, levels))]
    for leaf in range(leaves):
        steps, at = [], leaf
        for row in rows[:0:-1]:
            start = at // FAN * FAN * digits
            steps.append((row[start:at * digits], row[(at + 1) * digits:start + FAN * digits]))
            at //= FAN
        yield steps


def fold(leaf: bytes, steps: Sequence[tuple[bytes, bytes]]) -> bytes:
    """The root that a leaf and its siblings lead to."""
    for before, after in steps:
        leaf = sha256(before + leaf.hex().encode() + after).digest()
    return leaf


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row, as binary: of every value its length in UTF-8 bytes, a colon and the value; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def _block_of(place: str) -> Column:
    return F.floor(F.col(place) / block_leaves()).alias("block")


def _store_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    nodes = build_block(table["digest"].to_pylist(), total := table["total"][0].as_py())
    return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "total": [total],
                     "root": [nodes[0].tobytes()], "nodes": [nodes.tobytes()]})


def grow(nodes: DataFrame) -> list[DataFrame]:
    """Stored blocks over ``tree``, ``place``, ``total`` and ``digest``, from the leaves up to one block a tree."""
    levels = []
    while True:
        levels.append(materialize(nodes.select("tree", "place", "total", "digest")
                                  .groupBy("tree", _block_of("place")).applyInArrow(_store_block, BLOCK_SQL)))
        if levels[-1].where("block > 0").isEmpty():
            return levels
        nodes = levels[-1].select("tree", F.col("block").alias("place"), F.col("root").alias("digest"),
                                  F.ceil(F.col("total") / block_leaves()).alias("total"))


def _leaves_in(block: int, total: int) -> int:
    return min(block_leaves(), total - block * block_leaves())


def _paths_below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Siblings from every leaf of the blocks up to the dataset's root."""
    for batch in batches:
        for row in batch.to_pylist():
            above = [(s["before"], s["after"]) for s in row["above"]]
            found = [[{"before": b, "after": a} for b, a in (*steps, *above)]
                     for steps in paths(row["nodes"], _leaves_in(row["block"], row["total"]), row["total"])]
            first = row["block"] * block_leaves()
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["tree"]] * len(found)), pa.array(range(first, first + len(found)), pa.int64()),
                 pa.array(found, STEPS)], ["tree", "block", "above"])


def descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``above`` (``tree``, ``block``, ``above``) of the topmost blocks, brought down to the lowest ones."""
    for blocks in levels[:0:-1]:
        above = materialize(blocks.join(above, ["tree", "block"]).mapInArrow(_paths_below, PATH_SQL))
    return above


@dataclass
class Manifest:
    """A certified dataset: its numbered leaves and sources, and the stored blocks above either."""
    leaves: DataFrame
    levels: list[DataFrame]
    sources: DataFrame
    top: list[DataFrame]

    def root(self) -> bytes | None:
        """The digest of the whole dataset; None if it has no rows."""
        row = self.top[-1].select("root").first()
        return row and bytes(row["root"])

    def siblings(self) -> DataFrame:
        """``tree``, ``block``, ``subroot`` and ``above``: what lies between each lowest block and the dataset's root."""
        start = self.leaves.sparkSession.createDataFrame([("", 0, [])], PATH_SQL)
        between = self.top[0].join(descend(self.top, start), ["tree", "block"]).mapInArrow(_paths_below, PATH_SQL)
        sources = materialize(between.drop("tree").join(self.sources.withColumnRenamed("place", "block"), "block")
                              .select("source", "digest", "above"))
        above = descend(self.levels, sources.select(
            F.col("source").alias("tree"), F.lit(0).cast("bigint").alias("block"), "above"))
        return above.join(sources.select(F.col("source").alias("tree"), F.col("digest").alias("subroot")), "tree")


def build_manifest(rows: DataFrame) -> Manifest:
    """Certify ``rows``: ``source`` (string), ``key`` and ``leaf``, the binary digest of each row.

    Other columns stay in the manifest's leaves, but for ``tree``, ``place`` and
    ``total``, which are replaced. A null source is a tree of its own, before
    all others. Rows with equal keys are ordered by their digests, so repeated
    rows are leaves like any other. A table without rows has no root.
    """
    tree = F.coalesce(F.concat(F.lit("1"), "source"), F.lit("0"))
    rows = rows.drop("place", "total").withColumn("tree", tree)
    leaves = materialize(numbered(materialize(rows), "key", "leaf"))
    levels = grow(leaves.withColumnRenamed("leaf", "digest"))
    sources = materialize(numbered(levels[-1].select(
        F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest")), "source"))
    return Manifest(leaves, levels, sources, grow(sources))


def _check_block(root: bytes, with_proofs: bool):
    def check(rows: pa.Table, blocks: pa.Table) -> pa.Table:
        rows, block = rows.sort_by("place"), blocks.to_pylist()[0]
        above = [(s["before"], s["after"]) for s in block["above"]]
        digests, folded, proofs = [], [], []
        for leaf, steps in zip(rows["presented"].to_pylist(), paths(block["nodes"], len(rows), block["total"])):
            steps = [*steps, *above]
            digests.append(sha256(b"".join(x for step in steps for x in step)).digest())
            folded.append(fold(leaf, steps))
            proofs.append([{"before": b, "after": a} for b, a in steps] if with_proofs else None)
        return pa.table({
            "key": rows["key"], "leaf": rows["leaf"], "subroot": pa.array([block["subroot"]] * len(rows), pa.binary()),
            "proof_digest": pa.array(digests, pa.binary()), "folded": pa.array(folded, pa.binary()),
            "verified": pa.array([x == root for x in folded], pa.bool_()), "proof": pa.array(proofs, STEPS)})
    return check


def check_rows(manifest: Manifest, with_proofs: bool = False) -> DataFrame:
    """Check every certified row as it is ``presented`` now, by its siblings alone.

    The manifest's rows need a column ``presented``: the digest of the row as
    found at the time of the check. The result has ``key``, ``leaf``,
    ``subroot`` (of its source), ``proof_digest`` (of all siblings), ``folded``
    (the root that the presented row leads to), ``verified`` (whether that is
    the dataset's root) and ``proof``, the siblings of each level as hex text
    before and after the row's own node; null unless asked for.
    """
    blocks = manifest.levels[0].drop("root").join(manifest.siblings(), ["tree", "block"])
    key = manifest.leaves.schema["key"].dataType.simpleString()
    return (manifest.leaves.select("tree", "place", "key", "leaf", "presented").groupBy("tree", _block_of("place"))
            .cogroup(blocks.groupBy("tree", "block"))
            .applyInArrow(_check_block(manifest.root(), with_proofs),
                          f"key {key}, leaf binary, subroot binary, proof_digest binary, folded binary, "
                          f"verified boolean, proof {STEPS_SQL}"))
