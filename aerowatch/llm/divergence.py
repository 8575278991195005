"""Audit how the sources of each language differ in their use of words.

Terms found in enough documents of a language are kept. They are put into a
minimal acyclic transducer, and all texts are read through it once more to count
every kept term in every source; its ordinals stand for the terms from then on
and keep their order, which breaks ties. A source's rate of a term is smoothed, so
that sources of any size compare, and is a whole number of billionths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowatch.llm.numbering import numbered
from aerowatch.llm.transducer import Transducer, build_transducer
from aerowatch.llm.words import hash_words
from aerowatch.session import materialize

# Documents of a language that must hold a term.
MIN_DOCUMENTS = 30
# Added to every count, so that no rate is zero.
SMOOTHING = 5
# Most distinctive terms listed for a source.
TOP_TERMS = 50
# Bytes of terms in one transducer (about 50 MB); a larger vocabulary has several.
VOCABULARY_BYTES = 4 << 20
# Text bytes read at once; a single longer text makes a larger piece.
PIECE_BYTES = 8 << 20
# Ordinals whose rates are compared in one task.
RANGE_TERMS = 1 << 12
# Terms that stay together when the vocabulary is cut into blocks.
CHUNK_TERMS = 1 << 10

# Lower-cases A-Z and blanks everything else in ASCII: [\x00-\x40\x5B-\x60\x7B-\x7F].
TERM_BYTES = bytes(b if 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def terms_of(texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Piece by piece: its range of texts, its bytes, and the text, start and end of every term in it."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= PIECE_BYTES):
            size += len(texts[last]) + 1
            last += 1
        data = np.frombuffer(b" " + b" ".join(t.translate(TERM_BYTES) for t in texts[first:last]) + b" ", np.uint8)
        letter = data != 32
        starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
        ends = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1
        owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts[first:last]]), starts)
        yield first, last, data, owner, starts, ends
        first = last


def _codes(column: pa.Array) -> tuple[list, np.ndarray]:
    """The distinct values of a column, and the number of each row's value among them."""
    coded = column.dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each language each term occurs, piece by piece."""
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        names, lang = _codes(batch.column("lang"))
        for first, last, data, owner, starts, ends in terms_of(texts):
            _, hashes = hash_words(data, np.zeros(1, np.int64))
            _, at, term = np.unique(hashes, return_index=True, return_inverse=True)
            held = np.unique(owner * len(at) + term)
            keys, n = np.unique(lang[first:last][held // max(1, len(at))] * len(at) + held % max(1, len(at)),
                                return_counts=True)
            raw = data.tobytes()
            words = np.array([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[at], ends[at])], object)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()).take(pa.array(keys // max(1, len(at)))),
                 pa.array(words[keys % max(1, len(at))], pa.string()), pa.array(n, pa.int64())], ["lang", "term", "n"])


def _build(table: pa.Table) -> pa.Table:
    """The transducer of one block of the vocabulary."""
    table = table.sort_by("place")
    made = build_transducer(table["term"].cast(pa.binary()).to_pylist())
    return pa.table({"first": [table["place"][0].as_py()], "start": [made.start], "size": [made.size],
                     **{c: [getattr(made, c).tobytes()] for c in ("keys", "targets", "skipped", "final")}})


def transducers(terms: DataFrame) -> Iterator[tuple[int, Transducer]]:
    """Transducers over blocks of ``term``, numbered by ``place``; each with the number of its first term."""
    chunk = F.floor(F.col("place") / CHUNK_TERMS)
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (terms.groupBy(chunk.alias("chunk")).agg(F.sum(F.octet_length("term")).alias("bytes"))
              .select("chunk", F.floor(F.coalesce(F.sum("bytes").over(earlier), F.lit(0)) / VOCABULARY_BYTES).alias("block")))
    made = materialize(terms.withColumn("chunk", chunk).join(blocks, "chunk").select("block", "place", "term")
                       .groupBy("block").applyInArrow(_build, "first bigint, start bigint, size bigint, keys binary, targets binary, "
                                                              "skipped binary, final binary"))
    for row in made.toLocalIterator():
        yield row["first"], Transducer(*(np.frombuffer(row[c], np.int64) for c in ("keys", "targets", "skipped")),
                                       np.frombuffer(row["final"], bool), row["start"], row["size"])


def count_terms(docs: DataFrame, transducer: Transducer) -> DataFrame:
    """``lang``, ``source``, ``ordinal`` and partial counts ``n`` of all terms of the transducer."""
    size = max(1, transducer.size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, lang = _codes(batch.column("lang"))
            sources, source = _codes(batch.column("source"))
            group = lang.astype(np.int64) * len(sources) + source
            found = []
            for first, last, data, owner, starts, ends in terms_of(batch.column("text").cast(pa.binary()).to_pylist()):
                ordinal = transducer.ordinals(data, starts, ends)
                known = ordinal >= 0
                found.append(np.unique(group[first:last][owner[known]] * size + ordinal[known], return_counts=True))
            if not found:
                continue
            keys, place = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
            n = np.bincount(place, np.concatenate([n for _, n in found]), len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(langs, pa.string()).take(pa.array(keys // size // len(sources))),
                pa.array(sources, pa.string()).take(pa.array(keys // size % len(sources))),
                pa.array(keys % size), pa.array(n)], ["lang", "source", "ordinal", "n"])
    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, ordinal bigint, n bigint")


def rates(counts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """One plus the smoothed share of each count in billionths, rounded down.

    The division is done three digits at a time, so no step leaves 64 bits.
    """
    rest, found = counts + SMOOTHING, np.int64(0)
    for _ in range(3):
        found = found * 1000 + rest * 1000 // whole
        rest = rest * 1000 % whole
    return found + 1


def rate(count: Column, whole: Column) -> Column:
    """``rates`` of columns."""
    rest, found = count + SMOOTHING, F.lit(0).cast("bigint")
    for _ in range(3):
        found = found * 1000 + F.call_function("div", rest * 1000, whole)
        rest = rest * 1000 % whole
    return found + 1


def _differences(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Sums of the differences between the rates of every two sources over a range of terms."""
    named = table.filter(table["ordinal"].is_null())
    sources, whole = pa.chunked_array(named["source"]).to_pylist(), named["whole"].to_numpy()
    table = table.filter(table["ordinal"].is_valid())
    terms, term = np.unique(table["ordinal"].to_numpy(), return_inverse=True)
    place = {source: k for k, source in enumerate(sources)}
    counts = np.zeros((len(sources), len(terms)), np.int64)
    counts[[place[s] for s in table["source"].to_pylist()], term] = table["n"].to_numpy()
    share = rates(counts, np.maximum(1, whole)[:, None])
    others = [np.delete(np.arange(len(sources)), k) for k in range(len(sources))]
    sums = [np.abs(share[o] - share[k]).sum(axis=1) for k, o in enumerate(others)]
    names = pa.array(sources, pa.string())
    return pa.table({
        "lang": pa.array([key[0].as_py()] * len(sources) * max(0, len(sources) - 1), pa.string()),
        "source": names.take(pa.array(np.repeat(np.arange(len(sources)), max(0, len(sources) - 1)))),
        "item": names.take(pa.array(np.concatenate([*others, np.empty(0, np.int64)]).astype(np.int64))),
        "value": pa.array(np.concatenate([*sums, np.empty(0, np.int64)]).astype(np.int64))})


def source_divergence(docs: DataFrame) -> DataFrame:
    """How far apart the sources of each language are, and by which terms: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` ranks all other sources of the language by the sum of the
    differences between their rates of all kept terms. Part ``term`` ranks the
    ``TOP_TERMS`` terms whose rate in the source exceeds that in its language
    most. Equal values are ranked by their items.

    ``docs`` needs ``text``, ``lang`` and ``source``; a null counts as empty. A
    source without kept terms has a smoothed rate of each; a language that keeps
    no term has pairs of difference 0. An empty table gives no rows. Languages
    and sources are categories: the result has a row for every two sources.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = materialize(docs.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, n bigint")
                       .groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_DOCUMENTS)
                       .select("lang", "term"))
    terms = materialize(numbered(kept.select(F.lit("").alias("tree"), "term").distinct(), "term").select("term", "place"))
    kept = materialize(kept.join(terms, "term").select("lang", "term", F.col("place").alias("ordinal")))
    counted = [count_terms(docs, transducer).withColumn("ordinal", F.col("ordinal") + first)
               .groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")) for first, transducer in transducers(terms)]
    none = docs.sparkSession.createDataFrame([], "lang string, source string, ordinal bigint, n bigint")
    counts = none
    for part in counted:
        counts = counts.union(materialize(part.join(kept, ["lang", "ordinal"], "left_semi").select(*none.columns)))

    sizes = kept.groupBy("lang").agg(F.count("*").alias("kept"))
    groups = materialize(
        docs.select("lang", "source").distinct().join(sizes, "lang", "left")
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left")
        .select("lang", "source", F.coalesce("n", F.lit(0)).alias("size"), F.coalesce("kept", F.lit(0)).alias("kept")))
    whole = F.col("size") + SMOOTHING * F.col("kept")
    sources = groups.select("lang", "source", whole.alias("whole"))
    languages = groups.groupBy("lang", "kept").agg(F.sum("size").alias("size")).select("lang", whole.alias("lang_whole"))

    part = F.floor(F.col("ordinal") / RANGE_TERMS).alias("range")
    ranges = kept.select("lang", part).union(groups.select("lang", F.lit(0).cast("bigint"))).distinct()
    empty = F.lit(None).cast("bigint")
    pairs = (counts.select("lang", part, "source", "ordinal", "n", empty.alias("whole"))
             .union(ranges.join(sources, "lang").select("lang", "range", "source", empty, empty, "whole"))
             .groupBy("lang", "range").applyInArrow(_differences, "lang string, source string, item string, value bigint")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(by_value))

    totals = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("lang_n"))
    here, there = rate(F.col("n"), F.col("whole")), rate(F.col("lang_n"), F.col("lang_whole"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    distinctive = (counts.join(totals, ["lang", "ordinal"]).join(sources, ["lang", "source"]).join(languages, "lang")
                   .select("lang", "source", "ordinal", (here - there).alias("value")).where("value > 0")
                   .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= TOP_TERMS)
                   .join(terms.withColumnRenamed("place", "ordinal"), "ordinal"))
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank")
            .union(distinctive.select("lang", "source", F.lit("term"), "term", "value", "rank")))
