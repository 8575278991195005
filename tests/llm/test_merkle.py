"""Merkle manifests against a plain tree built list by list."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import numpy as np

from aerowatch.llm import merkle, numbering, queries
from odd_texts import ODD_TEXTS


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def grown(nodes: list[str]) -> list[list[str]]:
    """All levels over ``nodes``, the root's last."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i:i + 16])) for i in range(0, len(below), 16)])
    return levels


def runs_above(levels: list[list[str]], at: int) -> list[tuple[list[str], int]]:
    """The run and the place in it of node ``at`` and of every node above it but the root."""
    return [(level[at // 16 ** k // 16 * 16:][:16], at // 16 ** k % 16) for k, level in enumerate(levels[:-1])]


def expected(rows: list[tuple]) -> dict[int, tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted(r for r in rows if r[1] == s) for s in sources}
    levels = {s: grown([leaf_of(r) for r in trees[s]]) for s in sources}
    top = grown([levels[s][-1][0] for s in sources])
    found = {}
    for k, source in enumerate(sources):
        for at, row in enumerate(trees[source]):
            root, runs = top[-1][0], runs_above(levels[source], at) + runs_above(top, k)
            proof = digest("".join(x for run, i in runs for x in run[:i] + run[i + 1:]))
            text = row[4]
            if zlib.crc32(str(row[0]).encode()) % 5 == 0 and text is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = leaf_of((*row[:4], text))
            for run, i in runs:
                folded = digest("".join(run[:i] + [folded] + run[i + 1:]))
            found[row[0]] = (levels[source][0][at], top[0][k], root, proof, folded, folded == root)
    return found


def test_every_node_has_one_place_near_its_children():
    for levels in (1, 2, 3, 4):
        places = [merkle.address(d, np.arange(merkle.FAN ** d), levels) for d in range(levels)]
        assert sorted(np.concatenate(places)) == list(range(merkle.subtree_nodes(levels)))
    leaves = merkle.address(3, np.arange(16, 32), 4)
    assert (np.diff(leaves) == 1).all()  # siblings are neighbours


def test_report_equals_a_plain_tree(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(numbering, "RUN_ROWS", 1000)
    rng = random.Random(1)
    sources = ["a"] * 4200 + [f"s{k}" for k in range(20)] + [None, "", "é", "Z"]
    rows = [(k, s, rng.choice([None, "en", ""]), rng.choice([None, 0, -3]), rng.choice([*ODD_TEXTS, "Capital Letters"]))
            for k, s in enumerate(sources)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.manifest_report(spark, str(tmp_path)).collect()}
    assert found == expected(rows)
    assert {r[-1] for r in found.values()} == {True, False}


def test_proofs_lead_from_a_row_to_the_root(spark):
    rows = [(s, k, bytes([k]) * 32, bytes([k + (k == 3)]) * 32, "kept") for s in ("a", None) for k in (1, 2, 3, 3)]
    manifest = merkle.build_manifest(spark.createDataFrame(
        rows, "source string, key long, leaf binary, presented binary, place string"))
    for row in merkle.check_rows(manifest, with_proofs=True).collect():
        steps = [(bytes(s["before"]), bytes(s["after"])) for s in row["proof"]]
        assert merkle.fold(bytes(row["leaf"]), steps) == manifest.root()
        assert row["verified"] == (row["key"] != 3)


def test_nothing_certified(spark):
    manifest = merkle.build_manifest(spark.createDataFrame([], "source string, key long, leaf binary, presented binary"))
    assert manifest.root() is None and merkle.check_rows(manifest).isEmpty()
