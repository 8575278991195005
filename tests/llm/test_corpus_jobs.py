"""Chats, token files, shards, mixing, archives and the pipeline: laws, round trips and brute force."""

from __future__ import annotations

import gzip
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo
from tokenizers import Tokenizer

from aerowatch.llm import chat_format, mixing, queries, shards, token_files, warc
from aerowatch.llm.files import list_files, new_file
from odd_texts import ODD_TEXTS


def cheapest(roles):
    """Least cost of any sequence of states, tried one by one."""
    codes = [chat_format.role_code(r) for r in roles]
    return min(sum(int(chat_format.COSTS[c, a, b]) for c, a, b in zip(codes, (0, *path), path))
               for path in itertools.product((1, 2, 3), repeat=len(codes)))


@pytest.mark.parametrize("part_turns", [512, 2])
def test_chats_are_repaired_at_least_cost(spark, monkeypatch, part_turns):
    monkeypatch.setattr(chat_format, "PART_TURNS", part_turns)
    rng = random.Random(part_turns)
    roles = ["user", "assistant", "system", None, "narrator", "GPT "]
    # Made-up conversations with roles out of order.
    chats = {c: rng.choices(roles, k=rng.randrange(1, 7)) for c in range(40)} | {None: ["user"]}
    rows = [(c, k, r, rng.choice([None, f"text {k}", "<|im_end|>"])) for c, rs in chats.items() for k, r in enumerate(rs)]
    found = {}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for row in sorted(chat_format.format_chats(turns).collect(), key=lambda r: r["part"]):
        text, cost = found.get(row["conv_id"], ("", 0))
        found[row["conv_id"]] = (text + row["rendered"], cost + row["merged"] + 2 * row["inserted"])
    assert set(found) == set(chats)
    for c, (text, cost) in found.items():
        order = [t.split("\n")[0] for t in text.split("<|im_start|>")[1:]]
        assert order[0] in ("system", "user") and "system" not in order[1:]
        assert all(b == ("assistant" if a == "user" else "user") for a, b in zip(order, order[1:]))
        assert text.count("<|im_start|>") == text.count("<|im_end|>\n") and text.endswith("<|im_end|>\n")
        assert cost <= cheapest(chats[c])
        codes = [chat_format.role_code(r) for r in chats[c]]
        path = chat_format.states([chat_format.COSTS[k] for k in codes], 0, None)
        assert sum(int(chat_format.COSTS[k, a, b]) for k, a, b in zip(codes, path, path[1:])) == cheapest(chats[c])


def test_blocks_round_trip():
    rng = np.random.default_rng(0)
    for ids in ([7], [0, 2**32 - 1], rng.integers(0, 50_000, 5000), [3] * 100,
                np.where(rng.random(3000) < 0.005, 2**31, rng.integers(0, 9, 3000))):
        ids = np.asarray(ids, np.uint32)
        assert (token_files.unpack_block(memoryview(token_files.pack_block(ids))) == ids).all()


def test_token_files_hold_the_tokenizers_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_BYTES", 300)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD_TEXTS + ["It's a Test. Don't, 'S x.. y., É. ΑΣ. İ", "a <|endoftext|> b", "a <|ENDOFTEXT|> b <|EndOfText|>", "long " * 40_000, "é . ́"]
    docs = spark.createDataFrame([(90 - i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1)], "doc_id long, text string, ids int")
    counts = token_files.write_token_files(docs, f"file:{tmp_path}/ids", path, end_id=2)
    rows = sorted(token_files.read_token_files(spark, f"file:{tmp_path}/ids", counts).collect())
    tokenizer, start = Tokenizer.from_file(path), 0
    assert len(rows) == len(texts)
    for row, text in zip(rows, reversed(texts)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert token_files.write_token_files(docs.limit(0), f"file:{tmp_path}/none", path, 2) == []
    assert token_files.read_token_files(spark, f"file:{tmp_path}/none", []).count() == 0


def test_best_fit_takes_the_tightest_bin(monkeypatch):
    monkeypatch.setattr(shards.SpaceTree, "LEAF", 4)
    rng = random.Random(5)
    sizes = sorted((rng.randrange(1, 60) for _ in range(400)), reverse=True)
    space, expected = [], []
    for size in sizes:
        fits = [(s, k) for k, s in enumerate(space) if s >= size]
        k = min(fits)[1] if fits else len(space)
        space[k:k + 1] = [(space[k] if fits else 100) - size]
        expected.append(k)
    assert shards.best_fit_decreasing(sizes, 100) == expected
    assert len(set(shards.pack(sizes, 7))) <= 7


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(6)
    texts = ODD_TEXTS + ["w" * rng.randrange(1, 400) + str(rng.randrange(60)) for _ in range(600)] + ["copy"] * 40
    docs = spark.createDataFrame([(i % 500, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = shards.assign_shards(docs, 5).collect()
    assert len(rows) == len(texts)
    sizes, places = [0] * 5, {}
    for row in rows:
        sizes[row["shard"]] += 16 + len((row["text"] or "").encode())
        assert places.setdefault(row["text"], row["shard"]) == row["shard"]
    assert max(sizes) - min(sizes) < 0.02 * sum(sizes)
    slots = shards.numbered_in_shards(spark.createDataFrame(rows).select("doc_id", "shard")).collect()
    assert sorted((r["shard"], r["slot"]) for r in slots) == [
        (s, k) for s in range(5) for k in range(sum(r["shard"] == s for r in rows))]
    assert shards.assign_shards(docs.limit(0), 5).count() == 0


def test_shortages_go_to_siblings_first():
    limits = {("web", "en"): 100.0, ("web", "de"): 10.0, ("books", "en"): 100.0}
    assert mixing.leaf_budgets(limits, {}, 100) == {("web", "en"): 40.0, ("web", "de"): 10.0, ("books", "en"): 50.0}
    assert mixing.leaf_budgets(limits, {("web",): 3.0, ("web", "de"): 0.0}, 80) == {
        ("web", "en"): 60.0, ("web", "de"): 0.0, ("books", "en"): 20.0}
    assert sum(mixing.leaf_budgets(limits, {("books",): 9.0}, 205).values()) == 205


def test_mixture_meets_budgets_with_a_seeded_prefix(spark):
    rng = random.Random(7)
    rows = [(i, "w" * rng.randrange(4, 80), rng.choice(["en", "en", "en", "de", None]), 5) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (1, None, "en", 5), (2, "", "de", 5)], "doc_id long, text string, lang string, epoch int")
    mix = lambda seed: mixing.mix_to_weights(docs, [F.col("lang")], {("de",): 2.0}, 0.6, max_epochs=2, seed=seed)
    drawn, size = mix(1).collect(), lambda text: -(-len(text) // 4)
    total = sum(size(r[1]) for r in rows)
    held = {lang: sum(size(r[1]) for r in rows if r[2] == lang) for lang in ("en", "de", None)}
    budgets = mixing.leaf_budgets({(k,): 2 * n for k, n in held.items()}, {("de",): 2.0}, 0.6 * total)
    for lang in held:
        given = [size(r["text"]) for r in drawn if r["lang"] == lang]
        assert 0 <= sum(given) - int(budgets[lang,]) < 21
    assert all(e == 0 or (i, e - 1) in {(r["doc_id"], r["epoch"]) for r in drawn} for i, e in
               [(r["doc_id"], r["epoch"]) for r in drawn])
    assert {tuple(r) for r in drawn} == {tuple(r) for r in mix(1).collect()}
    assert {r["doc_id"] for r in drawn} != {r["doc_id"] for r in mix(2).collect()}
    assert mixing.mix_to_weights(docs.limit(0), [F.col("lang")], {}).count() == 0


def test_unlabelled_texts_get_a_small_share(spark):
    langs = ["en", "de", None, "en", "de", "xx"]
    docs = spark.createDataFrame([(i, "word", langs[i % 6], f"src{i % 2 * 20}") for i in range(6000)],
                                 "doc_id long, text string, lang string, source string")
    drawn = [r["lang"] for r in queries.mixed(docs).collect()]
    assert sum(lang not in ("en", "de") for lang in drawn) < 0.04 * len(drawn)
    assert drawn.count("en") > 2 * drawn.count("de")


def test_archives_round_trip(spark, tmp_path):
    pages = [(i, f"http://example.org/{i}\r\nX: y", t) for i, t in enumerate(ODD_TEXTS + ["WARC/1.1\r\n\r\n" * 3, "x" * 300_000])]
    pages += [(0, "again", None), (50, None, "word")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("copy", F.lit("x"))
    assert warc.write_warc(rows, str(tmp_path / "w")) == len(pages)
    found = warc.read_warc(spark, str(tmp_path / "w")).collect()
    first = {}
    for page_id, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", page_id)
    stored = {r["payload"].decode(): r for r in found if r["record_type"] == "response"}
    assert len(found) == len(pages) and set(stored) == set(first)
    for text, row in stored.items():
        assert row["record_id"].startswith(f"<urn:page:{first[text]}") and row["payload_length"] == len(text.encode())
    by_digest = {r["payload_digest"]: r for r in stored.values()}
    for row in found:
        if row["record_type"] == "revisit":
            assert row["refers_to"] == by_digest[row["payload_digest"]]["record_id"].replace(":2>", ">")
            assert row["payload"] is None and row["payload_length"] == by_digest[row["payload_digest"]]["payload_length"]


def test_header_filters_reach_the_archive_reader(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"u{i}", "same") for i in range(4)], "page_id long, url string, html string")
    warc.write_warc(pages, str(tmp_path / "w"))
    with open(list_files(str(tmp_path / "w"), ".warc")[0], "rb") as plain, new_file(str(tmp_path / "w"), "z.warc.gz") as out:
        out.write(gzip.compress(plain.read()))
    revisits = warc.read_warc(spark, str(tmp_path / "w"), payload=False).where("record_type = 'revisit'")
    assert {r["target_uri"] for r in revisits.collect()} <= {"u1", "u2", "u3"} and revisits.count() >= 3
    reader = warc.WarcReader({"path": str(tmp_path / "w")})
    kept = list(reader.pushFilters([EqualTo(("record_type",), "revisit"), EqualTo(("payload_length",), 4)]))
    assert kept == [EqualTo(("payload_length",), 4)] and reader.wanted == [("record_type", frozenset(["revisit"]))]
    (tmp_path / "none").mkdir()
    assert warc.read_warc(spark, str(tmp_path / "none")).count() == 0


def test_texts_in_other_languages_are_dropped(spark, data_root):
    import corpus_pipeline

    given = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")).where("lang is not null and text rlike '[a-z]{3}'")
    rng = random.Random(8)
    foreign = ["Все люди рождаются свободными и равными в своем достоинстве и правах", "人人生而自由,在尊严和权利上一律平等",
               "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw",
               "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan",
               "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar",
               "".join(rng.choices("abcdefghijklmnopqrstuvwxyz   ", k=300))]
    others = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(foreign)], "doc_id long, text string")
    docs = given.unionByName(others, allowMissingColumns=True)
    kept = [r["doc_id"] for r in corpus_pipeline.in_known_language(spark, docs, "").select("doc_id").collect()]
    assert min(kept) >= 0 and len(kept) >= 0.98 * given.count()


def test_pipeline_keeps_columns_and_shards_what_is_left(spark, data_root):
    import corpus_pipeline

    docs = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    given = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    assert docs.columns == [*given.columns, "shard"]
    assert 0 < docs.select("doc_id").distinct().count() < given.count()


def test_stages_keep_every_column_and_one_copy_of_a_row(spark, data_root):
    import corpus_pipeline

    folder = str(data_root / "sf0.001")
    given = spark.read.parquet(f"{folder}/documents.parquet")
    own = ["language", "benchmark_hits", "epoch", "row", "component_id"]
    docs = given.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in own])
    docs = docs.union(docs.where("doc_id % 3 = 0")).union(docs.where("doc_id % 3 = 0"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
        assert docs.columns == [*given.columns, *own], name
        assert docs.where(" or ".join(f"{c} != concat('{c} ', doc_id)" for c in own)).isEmpty(), name
        if name == "near duplicates":
            assert docs.count() == docs.select("doc_id").distinct().count() > 0
    assert corpus_pipeline.in_shards(spark, docs, folder).columns == [*given.columns, *own, "shard"]


def test_an_empty_corpus_passes_all_stages(spark, data_root):
    import corpus_pipeline

    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder))
    assert docs.isEmpty()
