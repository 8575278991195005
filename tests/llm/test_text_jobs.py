"""Text jobs against plain Python versions of their rules, on generated and odd texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerowatch.llm import decontaminate, language_id, line_dedup, quality_rules, words
from odd_texts import ODD_TEXTS

SCHEMA = "doc_id long, text string, language string, quality int, benchmark_hits int"


def table(spark, texts):
    """Texts with ids from 0, beside columns whose names clash with the results."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA)


def made_up_text(rng, words_from, n):
    return "".join(rng.choice(words_from) + rng.choice([" ", " ", " ", "\n", ", ", ".\n"]) for _ in range(n))


def test_word_hashes_follow_words(monkeypatch):
    monkeypatch.setattr(words, "PIECE_BYTES", 64)
    monkeypatch.setattr(words, "BLOCK_BYTES", 200)
    words._powers.cache_clear()
    rng = random.Random(0)
    texts = [*ODD_TEXTS, "b" * 100 + " b", "b" + " " * 300 + "b" * 100] + [
        made_up_text(rng, ["a", "bb", "é", "x" * 70], rng.randrange(60)) for _ in range(50)]
    found = {}
    hashes = np.concatenate([h for *_, h in words.rows_of_words(pa.array(texts))])
    expected = [w for t in texts for w in (t or "").encode().split()]
    assert len(hashes) == len(expected)
    for word, h in zip(expected, hashes):
        assert found.setdefault(word, h) == h
    assert len(set(found.values())) == len(found)
    words._powers.cache_clear()


def test_quality_counts_equal_plain_rules(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [made_up_text(rng, "ab c# <d> éf 12".split(), n) for n in (3, 40, 60, 200)] + [
        made_up_text(rng, [f"w{i}" for i in range(500)], 300), "one two three four\n" * 40, "x " * 60_000]
    for row in quality_rules.quality_counts(table(spark, texts)).select("doc_id", "quality.*").collect():
        text = texts[row["doc_id"]] or ""
        tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(tokens[i:i + 3]) for i in range(len(tokens) - 2)]
        again = {g for g in set(grams) if grams.count(g) > 1} if len(grams) < 1000 else set(grams)
        inside = {i + k for i, g in enumerate(grams) if g in again for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text)),
                    len(lines) - len(set(lines)), len(inside))
        assert tuple(row)[1:6] == expected
        assert row["base_failed"] == (len(tokens) < 50 or 100 * len(inside) > 50 * len(tokens))
        assert not (row["kept"] and row["base_failed"])


def test_rule_order_does_not_change_verdicts():
    rng = random.Random(2)
    texts = [made_up_text(rng, rng.choice([["Aa#", "b"], ["SHOUT"], ["fine", "words", "here"]]), 90).encode()
             for _ in range(30)]
    rules = list(quality_rules.RULES)
    assert [quality_rules.judge(t, rules) for t in texts] == [quality_rules.judge(t, rules[::-1]) for t in texts]


def test_languages_are_learned_and_held_out_texts_found(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["schr", "ung", "ein"], "cc": ["éau", "oux", "çe"]}
    rows = [(i, lang, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30)))
            for i, lang in enumerate(list(syllables) * 20)]
    labelled = spark.createDataFrame([*rows, (900, None, "kato"), (901, "aa", None)], "doc_id long, lang string, text string")
    model = language_id.fit_languages(labelled.where("doc_id % 4 != 2"))
    held_out = language_id.identify_languages(labelled.where("doc_id % 4 = 2 and doc_id < 900"), model).collect()
    assert all(r["language"]["lang"] == r["lang"] and 0.5 < r["language"]["score"] <= 1 for r in held_out)
    odd = language_id.identify_languages(table(spark, ODD_TEXTS), model).collect()
    for row in odd:
        unknown = not any(c.isalpha() for c in row["text"] or "")
        assert (row["language"]["lang"] == "und") == unknown and 0 <= row["language"]["score"] <= 1


def test_a_text_scores_alike_in_any_batch(monkeypatch):
    texts = ["kato mi", "", "schrung", "x" * 300]
    together = [c for *_, c in language_id.coded(texts)]
    assert sum(map(len, together)) == sum(len(c) for t in texts for *_, c in language_id.coded([t]))
    whole = language_id.ngrams(texts[3] + "kato")
    monkeypatch.setattr(language_id, "PIECE_CHARS", 7)
    assert (language_id.ngrams(texts[3] + "kato") == whole).all()


def test_model_without_labels_knows_no_language(spark):
    model = language_id.fit_languages(spark.createDataFrame([], "doc_id long, lang string, text string"))
    row = language_id.identify_languages(table(spark, ["some text"]), model).first()
    assert tuple(row["language"]) == ("und", 0.0)


@pytest.mark.parametrize("block", [100_000, 7])
def test_benchmark_hits_equal_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", block)
    rng = random.Random(4)
    pool = ["Ab", "c1", "é", "d", "e"]
    items = [(i, made_up_text(rng, pool, n)) for i, n in enumerate([2, 3, 4, 6, 9, 0])] + [(7, None), (1, "d - c1"), (None, "e e é")]
    texts = ODD_TEXTS + [made_up_text(rng, pool, n) for n in (1, 3, 10, 40, 80)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_hits(table(spark, texts), benchmark, width=3)
    hits = F.col("benchmark_hits")
    rows = found.select("doc_id", hits["n_words"], decontaminate.hit_words(hits), decontaminate.hit_items(hits), hits["chars"])

    def split(text):
        return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))

    for doc_id, n_words, n_hit, ids, chars in rows.collect():
        tokens, hit, held = split(texts[doc_id]), set(), set()
        for item_id, text in items:
            item = split(text)
            for k in range(max(1, len(item) - 2) if item else 0):
                window = item[k:k + 3]
                for at in range(len(tokens) - len(window) + 1):
                    if tokens[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        held |= {item_id} - {None}
        assert (n_words, n_hit, set(ids)) == (len(tokens), len(hit), held)
        for span in chars:  # offsets point at whole words of the original text
            inside = texts[doc_id][span["start"]:span["end"]]
            assert 1 <= len(split(inside)) <= 3 and " ".join(w.decode() for w in split(inside)) in " ".join(
                w.decode() for w in tokens)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_repeated_lines_equal_brute_force(spark, edits):
    rng = random.Random(edits)
    lines = ["".join(rng.choices("abcdé ", k=rng.randrange(1, 14))) for _ in range(25)]
    texts = list(ODD_TEXTS)
    for _ in range(25):
        some = []
        for line in rng.choices(lines, k=rng.randrange(1, 5)):
            for _ in range(rng.randrange(3)):
                k = rng.randrange(len(line) + 1)
                line = line[:k] + rng.choice(["", "x"]) + line[k + rng.randrange(2):]
            some.append(line)
        texts.append("\n".join(some))
    found = {r["doc_id"]: r for r in line_dedup.repeated_lines(table(spark, texts), edits, min_chars=6).collect()}
    earlier = []
    for doc_id, text in enumerate(texts):
        repeated, n = [], 0
        for k, line in enumerate((text or "").split("\n")):
            if re.search(r"[^\x20\x09-\x0D]", line):
                n += 1
                if any(line == x or min(len(line), len(x)) >= 6 and distance(line, x) <= edits for x in earlier):
                    repeated.append(k)
                earlier.append(line)
        assert (found[doc_id]["n_lines"], found[doc_id]["repeated"]) == (n, repeated), text
    cleaned = line_dedup.without_lines(table(spark, texts), spark.createDataFrame(list(found.values())))
    for row in cleaned.collect():
        again = found[row["doc_id"]]["repeated"]
        assert row["text"] == (texts[row["doc_id"]] if not again else "\n".join(
            x for k, x in enumerate(texts[row["doc_id"]].split("\n")) if k not in again))


def test_longer_lines_may_differ_in_more_words(spark):
    line = "Flight 512 left the gate at noon with all of its doors shut and both engines on time"
    texts = [line, line.replace("512", "90731"), line.replace("gate", "hangar").replace("noon", "midnight"),
             " ".join([line] * 3), " ".join([line, line.replace("gate", "hangar"), line.replace("noon ", "")])]
    found = line_dedup.repeated_lines(table(spark, texts)).where("size(repeated) > 0")
    assert sorted(r["doc_id"] for r in found.collect()) == [1, 4]


@pytest.mark.parametrize("words_per_edit", [4, 7])
def test_changed_words_equal_brute_force(spark, words_per_edit):
    rng = random.Random(words_per_edit)
    lines = []
    for _ in range(12):
        line = rng.choices(["one", "two", "é", "four", "five", ""], k=rng.randrange(3, 50))
        for _ in range(12):
            lines.append(["x", *line, "x"])
            for _ in range(rng.randrange(5)):
                k = rng.randrange(len(line) + 1)
                line = line[:k] + rng.choice([[], ["new"], ["two"]]) + line[k + rng.randrange(2):]
    rng.shuffle(lines)
    found = line_dedup.repeated_lines(table(spark, [" ".join(x) for x in lines]), min_chars=1000, words_per_edit=words_per_edit)
    expected = [i for i, line in enumerate(lines) if any(
        distance(line, x) <= min(len(line), len(x)) // words_per_edit for x in lines[:i])]
    assert sorted(r["doc_id"] for r in found.where("size(repeated) > 0").collect()) == expected


def test_a_common_phrase_brings_few_lines_together(spark):
    phrase = "all rights reserved by the owners of this site"  # made up, as are the other words
    lines = [f"{phrase} {' '.join(f'w{i}x{k}' for k in range(8))}" for i in range(2000)]
    distinct = table(spark, lines).select(F.struct("doc_id", F.lit(0).alias("line_no")).alias("first"), F.col("text").alias("line"))
    words = line_dedup.word_hashes(F.col("line"))
    keys = distinct.select(F.explode(line_dedup.pair_keys(words, F.lit(1), line_dedup.common_words(distinct))).alias("key"))
    assert keys.groupBy("key").count().agg(F.max("count")).first()[0] == 1
    lines[1500] = lines[20].replace("w20x3", "new")
    found = line_dedup.repeated_lines(table(spark, lines)).where("size(repeated) > 0")
    assert [r["doc_id"] for r in found.collect()] == [1500]


def test_empty_tables_stay_empty(spark):
    empty, benchmark = table(spark, []), spark.createDataFrame([], "item_id long, text string")
    assert quality_rules.quality_counts(empty).count() == 0
    assert decontaminate.without_benchmark(empty, benchmark).count() == 0
    assert line_dedup.repeated_lines(empty).count() == 0


def test_null_ids_give_the_hash_of_nothing(spark):
    hits = decontaminate.benchmark_hits(table(spark, ["abc"]), spark.createDataFrame([(None, "abc")], "item_id long, text string"))
    listed = F.array_join(decontaminate.hit_items(F.col("benchmark_hits")).cast("array<string>"), ",")
    assert hits.select(F.sha2(listed, 256)).first()[0] == hashlib.sha256(b"").hexdigest()


def test_word_edits_equal_brute_force(spark):
    rng = random.Random(8)
    pairs = []
    for _ in range(300):
        a = rng.choices("abcd", k=rng.randrange(1, 25))
        b = list(a)
        for _ in range(rng.randrange(6)):
            k = rng.randrange(len(b) + 1)
            b[k:k + rng.randrange(2)] = rng.choice([[], ["x"], ["a"]])
        if b:
            pairs.append((*sorted((a, b), key=len, reverse=True), rng.choice([abs(len(a) - len(b)) + 1, 6, 30])))
    frame = spark.createDataFrame(pairs, "a array<string>, b array<string>, band int").coalesce(1)
    edits = [line_dedup.word_edits(F.col("a"), F.col("b"), F.col("band"), F.lit(allowed)) for allowed in (99, 3)]
    for a, b, band, d, up_to_three in frame.select("a", "b", "band", *edits).collect():
        true = distance(a, b)
        assert d >= true and (d == true or true > band), (a, b, band)
        assert up_to_three == d if d <= 3 else up_to_three > 3


def test_cleaned_documents_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a\nb", "x"), (2, "a\nc", "y"), (3, None, "z")], "doc_id long, text string, repeated string")
    cleaned = line_dedup.without_lines(docs, line_dedup.repeated_lines(docs))
    assert sorted(map(tuple, cleaned.collect())) == [(1, "a\nb", "x"), (2, "c", "y"), (3, None, "z")]


def test_a_full_automaton_stays_small():
    rng = random.Random(9)
    words = [str(rng.randrange(20_000)).encode() for _ in range(decontaminate.BLOCK_WINDOWS + 9)]
    patterns = decontaminate.Patterns({tuple(words[k:k + 10]): {k} for k in range(decontaminate.BLOCK_WINDOWS)})
    assert patterns.automaton.get_stats()["total_size"] < 100e6
    assert patterns.hits([b"new", *words[500:512], b"new"]) == [(1, 11, [500]), (2, 12, [501]), (3, 13, [502])]


def test_scores_equal_the_kernel_over_sets_of_ngrams():
    # Two made-up languages of ASCII letters; the third text has n-grams that no landmark holds.
    marks = ["kato mika", "toka", "schrung ein", "einung"]
    texts = ["mika toka", "ungein schr", "kato zzyq wvx"]

    def held(text):
        framed = f" {text}  "
        return {framed[i:i + n] for i in range(len(text) + 1) for n in (1, 2, 3)}

    def kernel(a, b):
        return len(held(a) & held(b)) / (len(held(a)) * len(held(b))) ** 0.5

    grams = [language_id.ngrams(m) for m in marks]
    vocabulary = np.unique(np.concatenate(grams))
    landmarks = np.array([np.isin(vocabulary, g) / len(g) ** 0.5 for g in grams], np.float32).T
    coefficients = np.array([[1, -1], [1, -1], [-1, 1], [-1, 1]], np.float32)
    model = language_id.LanguageModel(["aa", "bb"], vocabulary, landmarks, coefficients)
    expected = np.array([[kernel(t, m) for m in marks] for t in texts]) @ coefficients
    assert np.allclose(model.scores(texts)[0], expected, atol=1e-5)
