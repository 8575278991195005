"""Deal documents to a number of shards of nearly equal size by bin packing.

Documents with equal texts form one indivisible group. Best-fit-decreasing takes
the groups from the largest down and puts each into the shard with the least
space that still holds it. The capacity is the smallest one for which that needs
no more than the wanted number of shards.

Only groups larger than a small share of a shard are packed one by one; there
can be only so many of them. The rest is gathered by hash into parcels, whose
number depends on the number of shards alone, and parcels are packed like
groups. So what the packing handles does not grow with the corpus.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowatch.session import materialize

# Parcels of small groups per shard; larger groups than an average parcel are packed singly.
PARCELS_PER_SHARD = 256
# Rows numbered by one task.
RUN_ROWS = 1 << 18
# Bytes counted for a document besides its text.
ROW_BYTES = 16


class SpaceTree:
    """Bins by remaining space: a two-level B-tree whose leaves split when full."""

    LEAF = 512

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.tops: list[tuple[int, int]] = []  # the last entry of every leaf but the last

    def add(self, space: int, number: int) -> None:
        at = bisect_left(self.tops, (space, number))
        leaf = self.leaves[at]
        insort(leaf, (space, number))
        if len(leaf) > self.LEAF:
            half = len(leaf) // 2
            self.leaves[at:at + 1] = [leaf[:half], leaf[half:]]
            self.tops.insert(at, leaf[half - 1])

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least space of at least ``size``."""
        for at in range(bisect_left(self.tops, (size, -1)), len(self.leaves)):
            leaf = self.leaves[at]
            k = bisect_left(leaf, (size, -1))
            if k < len(leaf):
                return leaf.pop(k)
        return None


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Bin of each item, for sizes given from the largest down, none above ``capacity``."""
    tree, bins, count = SpaceTree(), [], 0
    for size in sizes:
        found = tree.take_tightest(size)
        if found is None:
            found, count = (capacity, count), count + 1
        tree.add(found[0] - size, found[1])
        bins.append(found[1])
    return bins


def pack(sizes: list[int], shards: int) -> list[int]:
    """Shard of each item under the smallest capacity that ``shards`` bins suffice for."""
    if not sizes:
        return []
    low = max(sizes[0], -(-sum(sizes) // shards))
    high = low + sizes[0]  # best fit leaves no bin with space for the largest item while another opens
    while len(set(best_fit_decreasing(sizes, high))) > shards:
        high += sizes[0]
    while low < high:
        middle = (low + high) // 2
        if max(best_fit_decreasing(sizes, middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return best_fit_decreasing(sizes, high)


def text_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + ROW_BYTES


def text_group(text: Column) -> Column:
    """Equal for equal texts; null texts are one group."""
    return F.xxhash64(text)


def with_shards(rows: DataFrame, shards: int) -> DataFrame:
    """``rows`` with a column ``shard`` (int, from 0) by their columns ``group`` and ``size``."""
    parcels = shards * PARCELS_PER_SHARD
    sizes = materialize(rows.groupBy("group").agg(F.sum("size").alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    parcel = F.pmod(F.xxhash64("group"), F.lit(parcels))
    large = F.col("size") * parcels > total
    units = (sizes.where(large).select(F.lit(True).alias("large"), F.col("group").alias("unit"), "size")
             .union(sizes.where(~large).groupBy(F.lit(False).alias("large"), parcel.alias("unit"))
                    .agg(F.sum("size")))).collect()
    units.sort(key=lambda u: (-u["size"], u["large"], u["unit"]))
    placed = list(zip(units, pack([u["size"] for u in units], shards)))

    def lookup(large: bool, key: str, shard: str) -> DataFrame:
        found = [(u["unit"], s) for u, s in placed if u["large"] == large]
        return F.broadcast(rows.sparkSession.createDataFrame(found, f"{key} bigint, {shard} int"))

    return (rows.withColumn("parcel", parcel).join(lookup(True, "group", "own_shard"), "group", "left")
            .join(lookup(False, "parcel", "parcel_shard"), "parcel", "left")
            .withColumn("shard", F.coalesce("own_shard", "parcel_shard")).drop("parcel", "own_shard", "parcel_shard"))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with a column ``shard`` (replaced if it exists), numbered from 0.

    Equal texts share a shard, so a group of copies larger than a shard makes
    its shard larger than the others. Null texts are a group of their own. An
    empty table stays empty.
    """
    row = F.struct(*[c for c in docs.columns if c.lower() != "shard"]).alias("row")
    text = F.col("text")
    return with_shards(docs.select(row, text_group(text).alias("group"), text_size(text).alias("size")),
                       shards).select("row.*", "shard")


def numbered_in_shards(rows: DataFrame) -> DataFrame:
    """``rows`` (``doc_id``, ``shard``, ...) with ``slot``, gapless from 0 in each shard.

    Every shard is cut by a hash of ``doc_id`` into runs that one task can
    number; a run starts at the number of rows in the runs before it.
    """
    runs = 1 + rows.count() // RUN_ROWS
    rows = rows.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("shard", "run").agg(F.count("*").alias("n"))
               .select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "run").orderBy("doc_id")
    return (rows.withColumn("place", F.row_number().over(within)).join(offsets, ["shard", "run"])
            .withColumn("slot", F.col("offset") + F.col("place") - 1).drop("run", "place", "offset"))
