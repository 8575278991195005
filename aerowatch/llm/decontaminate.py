"""Find benchmark passages in a corpus with one Aho-Corasick automaton.

Texts and benchmark items are normalised alike: ASCII letters are lower-cased
and runs of ASCII punctuation, white space or control characters part the words.
The benchmark's words are numbered, and each window of consecutive item words is
a pattern of such numbers. So the automaton has a state a word, not a character,
and a text is scanned once, whatever the number of patterns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowatch.llm.words import release_memory, slices, utf8
from aerowatch.operators.joins import bounded_broadcast
from aerowatch.session import materialize

# Patterns of one automaton (under 100 MB). A larger benchmark is scanned for in blocks.
BLOCK_WINDOWS = 100_000
# Texts whose hits may be sent to every executor.
FEW_TEXTS = 10_000

# Lower-cases A-Z and blanks the separators [\x00-\x2F\x3A-\x60\x7B-\x7F].
NORMAL = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32
               for b in range(256))

SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("items", pa.list_(pa.int64()))]))
FOUND = pa.struct([("n_words", pa.int64()), ("words", SPANS), ("chars", SPANS)])
SPAN_SQL = "array<struct<start: bigint, end: bigint, items: array<bigint>>>"
FOUND_SQL = f"struct<n_words: bigint, words: {SPAN_SQL}, chars: {SPAN_SQL}>"


class Patterns(dict):
    """The numbers of the benchmark's words, with 0 for all others, and an automaton over windows of them."""

    def __init__(self, block: dict[tuple[bytes, ...], set[int]]) -> None:
        super().__init__()
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for window, items in block.items():
            numbers = tuple(self.setdefault(word, len(self) + 1) for word in window)
            self.automaton.add_word(numbers, (len(window), sorted(items)))
        self.automaton.make_automaton()

    def __missing__(self, word: bytes) -> int:
        return 0

    def hits(self, words: list[bytes]) -> list[tuple[int, int, list[int]]]:
        """Start, end and items of every window among the words."""
        if self.automaton.kind != ahocorasick.AHOCORASICK:  # there are no patterns
            return []
        return [(last + 1 - n, last + 1, items)
                for last, (n, items) in self.automaton.iter(tuple(map(self.__getitem__, words)))]


def windows(text: str | None, width: int) -> list[tuple[bytes, ...]]:
    """The patterns of an item: its windows, or all its words if they are fewer."""
    words = (text or "").encode().translate(NORMAL).split()
    return [tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []


def window_blocks(benchmark: DataFrame, width: int) -> Iterator[dict[tuple[bytes, ...], set[int]]]:
    """The ids of the items that hold each window, in blocks of bounded size."""
    block: dict[tuple[bytes, ...], set[int]] = {}
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        for window in windows(text, width):
            block.setdefault(window, set()).update([] if item_id is None else [item_id])
            if len(block) >= BLOCK_WINDOWS:
                yield block
                block = {}
    yield block


def scan(text: bytes, patterns: Patterns) -> tuple[int, list, list]:
    """Word count of a text, and its hits in words and in characters of the original."""
    plain = text.translate(NORMAL)
    words = plain.split()
    if not (in_words := patterns.hits(words) if words else []):
        return len(words), [], []
    letter = np.frombuffer(b" %s " % plain, np.uint8) != 32
    starts, stops = np.flatnonzero(letter[1:] & ~letter[:-1]), np.flatnonzero(letter[:-1] & ~letter[1:])
    # Continuation bytes of UTF-8 are no characters of their own.
    char = np.concatenate([[0], np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)])
    return len(words), in_words, [(int(char[starts[a]]), int(char[stops[b - 1]]), i) for a, b, i in in_words]


def find_items(texts: Column, block: dict[tuple[bytes, ...], set[int]]) -> Column:
    """Word count and hits of each text for one block of windows."""
    @F.arrow_udf(FOUND_SQL)
    def found(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        patterns = Patterns(block)
        for column in columns:
            rows = []
            for piece in slices(column):
                data, ends = utf8(piece)
                rows += [scan(data[a:b].tobytes(), patterns) for a, b in zip(ends, ends[1:])]
            yield pa.array([{"n_words": n, "words": _spans(w), "chars": _spans(c)} for n, w, c in rows], FOUND)
            release_memory()
    return found(texts)


def _spans(spans: list) -> list[dict]:
    return [{"start": a, "end": b, "items": items} for a, b, items in spans]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` with a column ``benchmark_hits`` (replaced if it exists).

    It holds ``n_words``, the hit spans in ``words`` (word numbers) and in
    ``chars`` (character offsets of the original text), each with the ids of
    its items. Spans are half-open. A null or wordless text has no words and
    no hits; an item without words has no windows; an item without an id still
    counts as a hit. ``benchmark`` needs ``item_id`` and ``text``.
    """
    blocks = iter(window_blocks(benchmark, width))
    rows = docs.select(F.struct(*[c for c in docs.columns if c.lower() != "benchmark_hits"]).alias("row"),
                       find_items(F.col("text"), next(blocks)).alias("found"))
    # Hits depend on the text alone, so only those of later blocks are stored, by a 128-bit hash of it.
    key = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")).alias("key")
    later = [materialize(docs.select(key, find_items(F.col("text"), block).alias("found"))
                         .where(F.size("found.words") > 0).dropDuplicates(["key"])) for block in blocks]
    if later:
        more = materialize(reduce(DataFrame.union, later).groupBy("key").agg(*[
            F.flatten(F.collect_list(f"found.{c}")).alias(c) for c in ("words", "chars")]))
        rows = (rows.withColumn("key", F.struct(F.xxhash64("row.text").alias("a"), F.xxhash64(F.lit(1), "row.text").alias("b")))
                .join(bounded_broadcast(more, FEW_TEXTS), "key", "left")
                .select("row", F.struct(F.col("found.n_words").alias("n_words"), *[
                    F.when(F.col(c).isNull(), F.col(f"found.{c}")).otherwise(F.concat(f"found.{c}", c)).alias(c)
                    for c in ("words", "chars")]).alias("found")))
    return rows.select("row.*", F.col("found").alias("benchmark_hits"))


def hit_words(hits: Column) -> Column:
    """Number of words inside any span."""
    return F.aggregate(
        F.array_sort(hits["words"]), F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("upto")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], s["upto"]))).alias("n"),
                              F.greatest(s["upto"], x["end"]).alias("upto")),
        lambda s: s["n"])


def hit_items(hits: Column) -> Column:
    """Distinct ids of the items found."""
    return F.array_distinct(F.flatten(hits["words"]["items"]))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark window, with all their columns."""
    rows = benchmark_hits(docs.select(F.struct("*").alias("whole"), "text"), benchmark, width)
    return rows.where(F.size("benchmark_hits.words") == 0).select("whole.*")
