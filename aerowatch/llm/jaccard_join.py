"""Group texts whose sets of word n-grams are nearly equal, without comparing all pairs.

Two sets link when ``intersection >= threshold * union``. Then they also agree
on enough of their lowest-hashed shingles, the *sample* of each set, so only
samples are looked at until the end. Counting them tells which shingles are
rare. With rare shingles first, linked sets agree near the start of the order,
and most texts drop out at once, as too few of their shingles occur elsewhere.
What is left is joined by set size:

* *Small sets* list every pair of their first shingles, a subset of fixed size,
  and meet the sets that list the same pair. Unrelated sets hardly ever do.
* *Large sets* would have too many such subsets. They enter the inverted lists
  of their first shingles, and those lists are scanned.

The boundary is the size at which the measured cost of the whole join is least.
Sets that meet form a family. Within a family, exact overlaps are counted on
inverted lists of all shingles; a family too large for one task is compared
tile by tile. Tasks return only links that join different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowatch.llm.components import connected_components
from aerowatch.llm.words import mix, release_memory, rows_of_words
from aerowatch.operators.joins import bounded_broadcast
from aerowatch.session import materialize, small_batches

# Cost of scanning one entry of an inverted list, in written keys.
SCAN_COST = 4
# Shingles counted by one task.
RANGE_SHINGLES = 1 << 18
# Shingles compared within one task; larger families are cut into tiles.
TILE_SHINGLES = 1 << 19

SIGNATURE = pa.struct([("size", pa.int64()), ("sum_a", pa.int64()), ("sum_b", pa.int64()),
                       ("spare", pa.int64()), ("sample", pa.list_(pa.int64()))])
SIGNATURE_SQL = "struct<size: bigint, sum_a: bigint, sum_b: bigint, spare: bigint, sample: array<bigint>>"
POSTINGS = "range int, ids binary, shingles binary"
COUNTED = pa.schema([("dealt", pa.int32()), ("ids", pa.binary()), ("shingles", pa.binary()), ("sets", pa.binary())])
COUNTED_SQL = "dealt int, ids binary, shingles binary, sets binary"
SHARED = pa.schema([("doc_id", pa.int64()), ("shared", pa.list_(
    pa.struct([("sets", pa.int64()), ("shingle", pa.int64())])))])
SHARED_SQL = "doc_id bigint, shared array<struct<sets: bigint, shingle: bigint>>"


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct ``width``-word shingles.

    A text of fewer words has its whole sequence as the one shingle; a null or
    a text without words has none.
    """
    for _, row_starts, starts, hashes in rows_of_words(column, fold_case=True):
        for words in np.split(hashes, np.searchsorted(starts, row_starts[1:])):
            n = min(width, len(words))
            rolled = np.full(len(words) - n + 1 if n else 0, n, dtype=np.uint64)
            for k in range(n):
                rolled = mix(rolled * np.uint64(31) + words[k:len(words) - n + 1 + k])
            yield np.unique(rolled)


def sample_sizes(size: int, threshold: int) -> tuple[int, int]:
    """Shingles in the sample of a set, and how many of them a linked set may lack.

    A linked set shares at least ``least(size)`` shingles. In any order, the
    first ``agree`` common ones lie within the first ``size - least + agree``
    shingles of either set, where ``agree`` is that of the smaller set.
    """
    def least(n: int) -> int:
        return -(-n * threshold // 100)

    def agree(n: int) -> int:
        return min(least(n), max(2, n - least(n) + 1))

    length = size - least(size) + agree(size)
    return length, length - agree(least(size))


def _signature(width: int, threshold: int):
    @F.arrow_udf(SIGNATURE_SQL)
    def signature(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            numbers, samples = [], []
            for s in shingle_sets(column, width):
                length, spare = sample_sizes(len(s), threshold) if len(s) else (0, 0)
                sums = np.array([mix(s).sum(dtype=np.uint64), mix(~s).sum(dtype=np.uint64)]).view(np.int64)
                numbers.append((len(s), *sums, spare))
                samples.append(s[:length].view(np.int64))
            yield pa.StructArray.from_arrays(
                [pa.array(x, pa.int64()) for x in (zip(*numbers) if numbers else [[]] * 4)]
                + [_lists(samples, np.concatenate([*samples, np.empty(0, np.int64)]))], fields=list(SIGNATURE))
            release_memory()
    return signature


def _lists(parts: list[np.ndarray], flat) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _deal(by: np.ndarray, parts: int, *columns: np.ndarray) -> tuple[list[int], list[list[bytes]]]:
    """Deal columns to ``parts`` by a hash of ``by``; gives the parts that get any, and their bytes."""
    part = ((mix(by.view(np.uint64)) >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    held = [k for k in range(parts) if cuts[k] < cuts[k + 1]]
    return held, [[c[order[cuts[k]:cuts[k + 1]]].tobytes() for k in held] for c in columns]


def _undeal(table: pa.Table, *columns: str) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in columns]


def _postings(ranges: int):
    """Deal the shingles of a batch of samples to ranges of their hash."""
    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("sample")
            shingles = lists.flatten().to_numpy(zero_copy_only=False)
            ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False),
                            np.asarray(lists.value_lengths().fill_null(0)))
            held, (ids, shingles) = _deal(shingles, ranges, ids, shingles)
            yield pa.RecordBatch.from_pydict({
                "range": pa.array(held, pa.int32()), "ids": pa.array(ids, pa.binary()),
                "shingles": pa.array(shingles, pa.binary())})
    return postings


def _count(ranges: int):
    """Keep the shingles of one range that several samples hold, and deal them out by document."""
    def count(table: pa.Table) -> pa.Table:
        ids, shingles = _undeal(table, "ids", "shingles")
        _, token, sets = np.unique(shingles, return_inverse=True, return_counts=True)
        sets = sets[token]
        kept = sets > 1
        held, columns = _deal(ids[kept], ranges, ids[kept], shingles[kept], sets[kept])
        return pa.table([pa.array(held, pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], schema=COUNTED)
    return count


def _by_document(table: pa.Table) -> pa.Table:
    """The shared shingles of each document, with the number of sets that hold each."""
    ids, shingles, sets = _undeal(table, "ids", "shingles", "sets")
    order = np.argsort(ids, kind="stable")
    owners, counts = np.unique(ids, return_counts=True)
    pairs = pa.StructArray.from_arrays([pa.array(sets[order]), pa.array(shingles[order])],
                                       fields=list(SHARED.field("shared").type.value_type))
    ends = pa.array(np.cumsum([0, *counts], dtype=np.int32))
    return pa.table([pa.array(owners), pa.ListArray.from_arrays(ends, pairs)], schema=SHARED)


def meeting_sets(signed: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all sets which may be linked.

    ``signed`` has one row per distinct set: ``doc_id``, ``sample``, ``spare``
    and ``size``.
    """
    total = signed.agg(F.sum(F.size("sample"))).first()[0] or 0
    ranges = 1 + total // RANGE_SHINGLES
    rare = (signed.select("doc_id", "sample").mapInArrow(_postings(ranges), POSTINGS)
            .groupBy("range").applyInArrow(_count(ranges), COUNTED_SQL)
            .groupBy("dealt").applyInArrow(_by_document, SHARED_SQL)
            .join(signed.select("doc_id", "size", "spare", F.size("sample").alias("n")), "doc_id")
            .withColumn("first", F.expr("spare + 1 - (n - size(shared))")).where("first > 0"))
    rare = materialize(rare.select("doc_id", "size", F.expr("slice(array_sort(shared), 1, int(first) + 1)")
                                   .alias("shared"), F.col("first").cast("int").alias("first")))
    boundary = _boundary(rare)
    small, reaches = F.col("size") <= boundary, F.col("size") * 2 > boundary
    lists = F.transform(F.expr("slice(shared, 1, first)"), lambda x: F.xxhash64(x["shingle"]))
    subsets = F.flatten(F.transform("shared", lambda x, i: F.transform(
        F.slice("shared", i + 2, F.size("shared")), lambda y: F.xxhash64(x["shingle"], y["shingle"]))))
    keys = F.concat(F.when(~small | reaches, lists).otherwise(F.array().cast("array<bigint>")),
                    F.when(small, subsets).otherwise(F.array().cast("array<bigint>")))
    by_key = Window.partitionBy("key").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (rare.select("doc_id", F.explode(keys).alias("key"))
            .select(F.min("doc_id").over(by_key).alias("a"), F.col("doc_id").alias("b")).where("a != b"))


def _boundary(rare: DataFrame) -> int:
    """The size up to which joining by subsets costs less than scanning lists."""
    scanned = F.aggregate(F.expr("slice(shared, 1, first)"), F.lit(0).cast("bigint"),
                          lambda cost, x: cost + 1 + SCAN_COST * (x["sets"] - 1))
    listed = F.size("shared") * (F.size("shared") - 1) / 2
    by_size = rare.groupBy(F.ceil(F.log2("size")).alias("class")).agg(F.sum(scanned - listed).alias("saved"))
    saved, most, boundary = 0.0, 0.0, 0
    for row in sorted(by_size.collect()):
        saved += row["saved"]
        if saved > most:
            most, boundary = saved, 1 << row["class"]
    return boundary


def linked_within(sets: list[np.ndarray], tiles: np.ndarray, threshold: int) -> list[tuple[int, int]]:
    """Positions of linked sets that together join every component of the links.

    Overlaps are counted by scanning the inverted lists of a set's shingles.
    With two tiles, only pairs across them are compared.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    lists = owner[np.argsort(token, kind="stable")]
    first = np.concatenate([[0], np.cumsum(np.bincount(token))])
    ends = np.cumsum(sizes)
    root, links, across = np.arange(len(sets)), [], tiles.min() != tiles.max()
    for x in range(1, len(sets)):
        mine = token[ends[x] - sizes[x]:ends[x]]
        length = first[mine + 1] - first[mine]
        at = np.repeat(first[mine] - np.cumsum(length) + length, length) + np.arange(length.sum())
        common = np.bincount(lists[at], minlength=x)[:x]
        near = np.flatnonzero(100 * common >= threshold * (sizes[:x] + sizes[x] - common))
        if across:
            near = near[tiles[near] != tiles[x]]
        roots, which = np.unique(root[near], return_index=True)
        for r, y in zip(roots, near[which]):
            if root[x] != r:
                links.append((y, x))
                root[root == r] = root[x]
    return links


def _links(width: int, threshold: int):
    """Links within each pair of tiles that a task compares, one pair after the other."""
    def links(table: pa.Table) -> pa.Table:
        ids, family, left, right, tile = (table[c].to_numpy() for c in ("id", "family", "left", "right", "tile"))
        order = np.lexsort((ids, right, left, family))
        same = [c[order][1:] == c[order][:-1] for c in (family, left, right)]
        found = [np.empty((0, 2), np.int64)]
        for rows in np.split(order, np.flatnonzero(~(same[0] & same[1] & same[2])) + 1) if len(order) else ():
            rows = rows[np.unique(ids[rows], return_index=True)[1]]
            texts = table["text"].take(pa.array(rows)).cast(pa.large_string()).combine_chunks()
            linked = linked_within(list(shingle_sets(texts, width)), tile[rows], threshold)
            found.append(ids[rows][np.array(linked, np.int64).reshape(-1, 2)])
        return pa.table(list(np.concatenate(found).T), names=["a", "b"])
    return links


def _tiled(families: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every family member once for each pair of tiles it is compared in."""
    roots = families.select(F.col("component").alias("id"), "component").distinct()
    rows = (families.union(roots).join(sizes.toDF("id", "size"), "id")
            .withColumnRenamed("component", "family"))
    cut = rows.groupBy("family").agg(F.ceil(F.sum("size") / TILE_SHINGLES).cast("int").alias("tiles"))
    return materialize(
        rows.join(cut, "family").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("id", "family", "size", "tile", F.least("tile", "other").alias("left"),
                F.greatest("tile", "other").alias("right")))


def near_duplicate_groups(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are ignored.
    ``threshold`` is the least Jaccard similarity of linked texts, in percent,
    above 50: sets that differ more need not meet. Lower ones are refused.
    ``component_id`` is the smallest ``doc_id`` that links lead to. A null or
    wordless text has no shingles and is alone; an empty table gives no rows.
    Rows with a null ``doc_id`` come back without a component.
    """
    if not 50 < threshold <= 100:
        raise ValueError(f"threshold must be above 50 and at most 100 percent, not {threshold}")
    docs = docs.select("doc_id", "text")
    with small_batches(docs.sparkSession):
        signed = materialize(docs.select("doc_id", _signature(width, threshold)("text").alias("s"))
                             .select("doc_id", "s.*"))
    same = ["size", "sum_a", "sum_b"]
    copied = (signed.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    members = materialize(signed.select("doc_id", *same).join(bounded_broadcast(materialize(copied)), same, "left")
                          .select("doc_id", "size", F.coalesce("first", "doc_id").alias("first")))
    repeats = bounded_broadcast(members.where("doc_id != first").select("doc_id"))
    distinct = signed.where("size > 1 and doc_id is not null").join(repeats, "doc_id", "left_anti")

    families = _tiled(connected_components(meeting_sets(distinct)),
                      members.groupBy("doc_id").agg(F.max("size")))
    tasks = 16 * (1 + int(families.agg(F.sum("size")).first()[0] or 0) // TILE_SHINGLES)
    links = (docs.withColumnRenamed("doc_id", "id").join(bounded_broadcast(families.drop("size")), "id")
             .groupBy(F.pmod(F.xxhash64("family", "left", "right"), F.lit(tasks)).alias("task"))
             .applyInArrow(_links(width, threshold), "a bigint, b bigint"))
    with small_batches(docs.sparkSession):
        components = bounded_broadcast(connected_components(links).toDF("first", "component"))
    return members.join(components, "first", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
