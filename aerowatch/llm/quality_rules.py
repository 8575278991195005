"""Judge text quality with a cascade of rules, cheapest rejections first.

Base counts are taken of every text. The other rules only decide whether a text
is kept, so a text meets them one by one until one rejects it. Their order is
measured: on a sample, each rule's running time and share of rejected texts are
taken, and rules that reject most per second run first. The order changes the
running time, never the verdict.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerowatch.llm.words import utf8

# Texts on which costs and rejections are measured.
SAMPLE_ROWS = 2_000
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
# Most words, in percent, in three-word windows that occur again.
MAX_REPEATED = 50
LETTERS = re.compile(rb"[A-Za-z\x80-\xff]")


@dataclass(frozen=True)
class Text:
    """A text with what the base counts need anyway."""
    data: bytes
    words: list[bytes]
    lines: list[bytes]
    n_chars: int
    n_symbols: int
    n_dup_lines: int


def odd_word_length(text: Text) -> bool:
    """Words of fewer than 2 or more than 15 characters on average."""
    return not 2 * len(text.words) <= text.n_chars <= 15 * len(text.words)


def many_symbols(text: Text) -> bool:
    """More than one symbol for every ten words."""
    return 10 * text.n_symbols > len(text.words)


def many_repeated_lines(text: Text) -> bool:
    """More than half of the lines repeat an earlier one."""
    return 2 * text.n_dup_lines > len(text.lines)


def few_words_with_letters(text: Text) -> bool:
    """Fewer than eight words in ten hold a letter."""
    return 10 * sum(map(bool, map(LETTERS.search, text.words))) < 8 * len(text.words)


def mostly_bullets(text: Text) -> bool:
    """More than nine lines in ten start with a bullet."""
    return 10 * sum(x.lstrip().startswith((b"-", b"*", "•".encode())) for x in text.lines) > 9 * len(text.lines)


def mostly_cut_off(text: Text) -> bool:
    """More than three lines in ten end in an ellipsis."""
    return 10 * sum(x.rstrip().endswith((b"...", "…".encode())) for x in text.lines) > 3 * len(text.lines)


def shouted(text: Text) -> bool:
    """More than half of the ASCII letters are capitals."""
    upper = len(text.data) - len(text.data.translate(None, bytes(range(65, 91))))
    lower = len(text.data) - len(text.data.translate(None, bytes(range(97, 123))))
    return upper > lower


RULES: tuple[Callable[[Text], bool], ...] = (
    odd_word_length, many_symbols, many_repeated_lines, few_words_with_letters, mostly_bullets,
    mostly_cut_off, shouted)

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RESULT = pa.struct([*((c, pa.int64()) for c in COUNTS), ("base_failed", pa.bool_()), ("kept", pa.bool_())])
RESULT_SQL = f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}, base_failed: boolean, kept: boolean>"


def read_text(data: bytes) -> Text:
    words = data.split()
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    joined = b"".join(words)
    return Text(data, words, lines, len(joined.decode()),
                len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    grams = list(zip(words, words[1:], words[2:]))
    if len(set(grams)) == len(grams):
        return 0
    counts, inside, upto = Counter(grams), 0, 0
    for i, gram in enumerate(grams):
        if counts[gram] > 1:
            inside += i + 3 - max(i, upto)
            upto = i + 3
    return inside


def judge(data: bytes, rules: list[Callable[[Text], bool]]) -> tuple:
    text = read_text(data)
    n, repeated = len(text.words), repeated_words(text.words)
    failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED * n
    kept = not failed and not any(rule(text) for rule in rules)
    return n, text.n_chars, text.n_symbols, text.n_dup_lines, repeated, failed, kept


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seconds spent and texts rejected by each rule."""
    texts = [read_text(x or b"") for b in batches for x in b.column("text").cast(pa.binary()).to_pylist()]
    texts = [x for x in texts if len(x.words) >= MIN_WORDS]
    rows = []
    for rule in RULES:
        began = time.perf_counter()
        rejected = sum(map(rule, texts))
        rows.append({"rule": rule.__name__, "seconds": time.perf_counter() - began, "rejected": rejected})
    yield pa.RecordBatch.from_pylist(rows)


def rule_order(docs: DataFrame) -> list[str]:
    """Names of the rules, most rejections per second first, measured on a sample."""
    share = min(1.0, 1.2 * SAMPLE_ROWS / max(1, docs.count()))
    sample = docs.select("text").sample(share, seed=1).limit(SAMPLE_ROWS)
    rows = (sample.mapInArrow(measure, "rule string, seconds double, rejected bigint")
            .groupBy("rule").agg((F.sum("rejected") / F.sum("seconds")).alias("gain")).collect())
    gain = {r["rule"]: r["gain"] or 0.0 for r in rows}
    return sorted((rule.__name__ for rule in RULES), key=lambda name: -gain.get(name, 0.0))


def quality_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``quality`` (replaced if it exists).

    It holds the base counts, ``base_failed`` and ``kept``. A null text counts
    as empty, and texts of fewer than ``MIN_WORDS`` words fail. An empty table
    stays empty.
    """
    by_name = {rule.__name__: rule for rule in RULES}
    rules = [by_name[name] for name in rule_order(docs)]

    @F.arrow_udf(RESULT_SQL)
    def quality(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            data, ends = utf8(column)
            rows = [judge(data[a:b].tobytes(), rules) for a, b in zip(ends, ends[1:])]
            values = zip(*rows) if rows else [[]] * len(RESULT)
            yield pa.StructArray.from_arrays([pa.array(v, f.type) for v, f in zip(values, RESULT)], fields=list(RESULT))
    return docs.withColumn("quality", quality("text"))
