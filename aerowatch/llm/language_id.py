"""Identify languages with a string kernel and kernel ridge regression.

The blended-spectrum presence kernel of two texts is the number of distinct
n-grams (n = 1 to 3) of letters and gaps that both hold, over the geometric mean
of how many each holds. Landmark texts span a Nyström approximation of the
kernel; on it, one ridge regression per language separates it from the rest. A
batch of texts is scored with two matrix products: n-gram presence times the
landmarks' n-grams gives the kernel, and that times the coefficients the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerowatch.llm.words import release_memory
from aerowatch.operators.joins import bounded_broadcast

# Labelled texts per language that the model is fitted on, and the landmarks among them.
TEXTS_PER_LANGUAGE = 200
LANDMARKS_PER_LANGUAGE = 32
RIDGE = 1e-3
# Texts scored in one matrix product, and characters coded at once.
BATCH_TEXTS = 128
PIECE_CHARS = 1 << 17
UNKNOWN = "und"
# Symbols are 1 for a gap, 2 to 27 for a-z, and 100 shared by all other letters;
# as none is 0, codes of n-grams of different lengths differ.
GAP, BASE = 1, 128

RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64())])


@cache
def symbol_table() -> np.ndarray:
    """Symbol of every code point, case folded."""
    table = np.full(0x110000, GAP, dtype=np.int32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            low = ord(char.lower()[0])
            table[code] = low - 95 if 97 <= low < 123 else 28 + low % 100
    return table


def coded(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, symbol and 3-gram code at each position, piece by piece, texts framed by gaps.

    A code's first symbol is its lowest digit, so the remainders by ``BASE`` and
    ``BASE ** 2`` are the codes of the 1-gram and the 2-gram at the position.
    """
    points = np.frombuffer("".join(f" {t}  " for t in texts).encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([len(t) + 3 for t in texts])
    for at in range(0, len(points), PIECE_CHARS):
        symbols = symbol_table()[points[at:at + PIECE_CHARS + 2]]
        codes = symbols[:-2] + symbols[1:-1] * BASE + symbols[2:] * BASE ** 2
        place = np.arange(at, at + len(codes))
        rows = np.searchsorted(ends, place, side="right")
        inside = place < ends[rows] - 2  # else the 3-gram runs into the next text
        yield rows[inside], symbols[:-2][inside], codes[inside]


def ngrams(text: str) -> np.ndarray:
    """Codes of the distinct 1- to 3-grams of a text."""
    held = np.zeros(BASE ** 3, dtype=bool)
    for _, _, codes in coded([text]):
        for size in (1, 2, 3):
            held[codes % BASE ** size] = True
    return np.flatnonzero(held).astype(np.int32)


@dataclass
class LanguageModel:
    languages: list[str]
    vocabulary: np.ndarray  # codes of the landmarks' n-grams
    landmarks: np.ndarray  # presence of each n-gram in each landmark, over the landmark's norm
    coefficients: np.ndarray  # landmarks by languages

    @cached_property
    def columns(self) -> np.ndarray:
        """Column of every n-gram code; those in no landmark share the last one."""
        columns = np.full(BASE ** 3, len(self.vocabulary), dtype=np.int32)
        columns[self.vocabulary] = np.arange(len(self.vocabulary))
        return columns

    def scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score of each language for each text, whether the text has a letter, and the share of its n-grams in any landmark."""
        held = np.zeros((len(texts), len(self.vocabulary) + 1), dtype=np.float32)
        letters = np.zeros(len(texts), dtype=bool)
        strange = np.empty(0, np.int64)  # row and code of the distinct n-grams in no landmark
        for rows, symbols, codes in coded(texts):
            letters[rows[symbols != GAP]] = True
            for size in (1, 2, 3):
                grams = codes & (BASE ** size - 1)
                columns = self.columns[grams]
                held[rows, columns] = 1
                new = columns == len(self.vocabulary)
                strange = np.union1d(strange, rows[new] * BASE ** 3 + grams[new])
        held = held[:, :-1]
        known = held.sum(axis=1)
        every = np.maximum(1, known + np.bincount(strange // BASE ** 3, minlength=len(texts))).astype(np.float32)
        return (held @ self.landmarks / np.sqrt(every)[:, None]) @ self.coefficients, letters, known / every


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit on a bounded sample of ``labelled`` (``doc_id``, ``text``, ``lang``), alike for every language.

    Rows with a null text or language are left out. Per language, the
    ``TEXTS_PER_LANGUAGE`` rows with the lowest hash of their id are taken, and
    only their n-grams come to the driver. Without labelled rows, the model
    knows no language.
    """
    labelled = labelled.where("text is not null and lang is not null and doc_id is not null")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("lang", "doc_id").withColumn("place", F.row_number().over(by_hash))
              .where(F.col("place") <= TEXTS_PER_LANGUAGE))

    @F.arrow_udf("binary")
    def held(texts: pa.Array) -> pa.Array:
        return pa.array([ngrams(t).tobytes() for t in texts.to_pylist()], pa.binary())

    rows = (labelled.select("doc_id", "lang", "text").join(bounded_broadcast(chosen), ["doc_id", "lang"])
            .select("lang", "place", "doc_id", held("text").alias("held")).collect())
    rows.sort(key=lambda r: (r["lang"], r["place"], bytes(r["held"])))
    languages = sorted({r["lang"] for r in rows})
    texts = [np.frombuffer(r["held"], np.int32) for r in rows]
    marks = [t for t, r in zip(texts, rows) if r["place"] <= LANDMARKS_PER_LANGUAGE]
    vocabulary = np.unique(np.concatenate([*marks, np.empty(0, np.int32)]))
    landmarks = np.zeros((len(vocabulary), len(marks)), dtype=np.float32)
    for k, mark in enumerate(marks):
        landmarks[np.searchsorted(vocabulary, mark), k] = 1 / np.sqrt(len(mark))

    def kernel(sets: list[np.ndarray]) -> np.ndarray:
        known = [np.searchsorted(vocabulary, np.intersect1d(s, vocabulary)) for s in sets]
        return np.array([landmarks[k].sum(axis=0) / np.sqrt(max(1, len(s))) for k, s in zip(known, sets)],
                        dtype=np.float64).reshape(len(sets), len(marks))

    between, truth = kernel(texts), np.array([[1 if r["lang"] == x else -1 for x in languages] for r in rows])
    system = between.T @ between + RIDGE * len(rows) * kernel(marks)
    coefficients = np.linalg.lstsq(system, between.T @ truth, rcond=None)[0] if rows else np.zeros((0, 0))
    return LanguageModel(languages, vocabulary, landmarks, coefficients.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, min_known: float = 0.0) -> DataFrame:
    """``docs`` with a struct column ``language`` (replaced if it exists): ``lang`` and ``score``.

    ``score`` runs from 0 to 1. A text that is null or has no letter is ``und``
    with score 0, as is every text when the model knows no language, and one of
    whose distinct n-grams less than the share ``min_known`` occurs in the landmarks.
    """
    @F.arrow_udf("struct<lang: string, score: double>")
    def language(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            names, values = [], []
            for at in range(0, len(column), BATCH_TEXTS):
                texts = [t or "" for t in column.slice(at, BATCH_TEXTS).to_pylist()]
                scores, letters, familiar = model.scores(texts)
                known = letters & bool(model.languages) & (familiar >= min_known)
                best = scores.argmax(axis=1) if model.languages else np.zeros(len(texts), int)
                names += [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                values += [min(1.0, max(0.0, (float(s[b]) + 1) / 2)) if k else 0.0
                           for s, b, k in zip(scores, best, known)]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(values, pa.float64())],
                                             fields=list(RESULT))
            release_memory()
    return docs.withColumn("language", language("text"))
