"""The divergence report against plain counting, and the transducer against a sorted list."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerowatch.llm import divergence, queries
from aerowatch.llm.transducer import build_transducer
from odd_texts import ODD_TEXTS

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows: list[tuple]) -> set[tuple]:
    """The report, counted term by term."""
    documents, counts = defaultdict(Counter), {}
    for text, lang, source in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]
        documents[lang or ""].update(set(words))
        counts.setdefault((lang or "", source or ""), Counter()).update(words)
    kept = {lang: [w for w, n in c.items() if n >= 30] for lang, c in documents.items()}

    def shares(lang: str, found: Counter) -> dict[str, int]:
        whole = sum(found[w] for w in kept[lang]) + 5 * len(kept[lang])
        return {w: 1 + 10**9 * (found[w] + 5) // whole for w in kept[lang]}

    result = set()
    for (lang, source), found in counts.items():
        own, everywhere = shares(lang, found), shares(lang, sum((c for (x, _), c in counts.items() if x == lang), Counter()))
        pairs = [(-sum(abs(own[w] - p) for w, p in shares(lang, c).items()), other.encode())
                 for (x, other), c in counts.items() if x == lang and other != source]
        terms = [(everywhere[w] - own[w], w.encode()) for w in kept[lang] if found[w] and own[w] > everywhere[w]]
        for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
            result |= {(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(items, 1)}
    return result


@pytest.mark.parametrize("vocabulary_bytes", [1 << 22, 100])
def test_report_equals_plain_counting(spark, tmp_path, monkeypatch, vocabulary_bytes):
    monkeypatch.setattr(divergence, "VOCABULARY_BYTES", vocabulary_bytes)
    monkeypatch.setattr(divergence, "CHUNK_TERMS", 16)
    monkeypatch.setattr(divergence, "RANGE_TERMS", 7)
    rng = random.Random(3)
    # Made-up words, some sharing their beginnings and ends.
    words = [a + b + c for a in ("ga", "Gé", "x", "🙂") for b in ("", "lo", "NI") for c in ("", "s", "st", "sts")]
    rows = [(" ".join(rng.choices(words[k % 5:], k=rng.randrange(1, 40))) + rng.choice(["", "\n7-up", "\x00a"]),
             "en" if k % 3 else "de", f"s{rng.randrange(4)}") for k in range(400)]
    rows += [(text, lang, source) for text in ODD_TEXTS for lang, source in (("en", None), (None, "s1"), (None, ""), ("fr", "é"))]
    spark.createDataFrame(rows, "text string, lang string, source string").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet")
    found = queries.divergence_report(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in found} == expected(rows) and len(found) == len(expected(rows))


def test_many_terms_with_equal_ends(spark):
    letters = "abcdefgh"
    terms = [a + b + c for a in letters for b in letters for c in letters]  # 512 terms, few states
    rows = [(" ".join(terms), lang, source) for lang in ("de", "en") for source in ("a", "b") for _ in range(15)]
    counted = divergence.count_terms(spark.createDataFrame(rows, "text string, lang string, source string"),
                                     build_transducer([t.encode() for t in terms]))
    found = {(r["lang"], r["source"], r["ordinal"]): r["n"] for r in counted.groupBy("lang", "source", "ordinal")
             .agg(F.sum("n").alias("n")).collect()}
    assert found == {(lang, source, k): 15 for lang in ("de", "en") for source in ("a", "b") for k in range(512)}


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).isEmpty()


def test_transducer_numbers_terms_and_shares_ends():
    rng = random.Random(5)
    terms = sorted({bytes(rng.choices(b"abc\xc3", k=rng.randrange(1, 7))) for _ in range(500)})
    made = build_transducer(terms)
    others = [b"", b"d", *(t + b"a" for t in terms), *(t[:-1] for t in terms)]
    texts = [t for t in terms + others if t]
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
    place = {t: k for k, t in enumerate(terms)}
    found = made.ordinals(data, ends - [len(t) for t in texts], ends)
    assert made.size == len(terms)
    assert found.tolist() == [place.get(t, -1) for t in texts]
    ends_of = lambda prefix: frozenset(t[len(prefix):] for t in terms if t.startswith(prefix))
    assert len(made.final) == len({ends_of(t[:k]) for t in terms for k in range(len(t) + 1)})  # none could be merged


def test_rates_are_exact_beyond_64_bits():
    counts, whole = np.array([0, 3, 8 * 10**15]), np.array([7, 10**15 + 1, 9 * 10**15])
    assert divergence.rates(counts, whole).tolist() == [
        1 + 10**9 * (int(n) + 5) // int(w) for n, w in zip(counts, whole)]
