"""Merkle manifests and their proofs against a plain recursive tree."""

from __future__ import annotations

from hashlib import sha256

import pytest

from pyspark.sql import functions as F

from tunetrail.llm.manifest import build_manifest, fold, prove_rows, row_digest
from tunetrail.sources.storage import run_dir

SCHEMA = "doc_id long, lang string, text string, first int, size string"


def _hash(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(*values) -> str:
    return _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def _root_and_siblings(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a tree, and each leaf's siblings from the lowest level up."""
    siblings: list[list[str]] = [[] for _ in nodes]
    places = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(places):
            run = at - at % 8
            siblings[leaf] += [n for i, n in enumerate(nodes[run : run + 8], run) if i != at]
        nodes = [_hash(nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
        places = [p // 8 for p in places]
    return nodes[0], siblings


@pytest.fixture(scope="module")
def rows():
    rows = [(i, ["en", "de", "é"][i % 3 if i < 40 else 0], f"Text {i}", i, None) for i in range(5000)]
    return rows + [(7, None, None, 1, "x"), (None, "one", "", None, "y"), rows[0], rows[0], (3, "en", "other", 0, "z")]


@pytest.fixture(scope="module")
def manifest(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    presented = F.when(F.col("doc_id") % 3 == 0, row_digest("doc_id", F.lower("text"))).otherwise(row_digest("doc_id", "text"))
    docs = docs.select("doc_id", "lang", "text", "first", row_digest("doc_id", "text").alias("leaf"), presented.alias("presented"))
    return build_manifest(docs, "lang", "doc_id", run_dir(spark, "test"))


def test_proofs_match_a_plain_tree(rows, manifest):
    trees = []
    for lang in sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted(((-1 if r[0] is None else r[0], _leaf(r[0], r[2]), r[2]) for r in rows if r[1] == lang), key=lambda r: r[:2])
        trees.append((own, *_root_and_siblings([r[1] for r in own])))
    root, upper = _root_and_siblings([t[1] for t in trees])
    want = []
    for (own, subroot, siblings), above in zip(trees, upper, strict=True):
        want += [(doc_id, leaf, subroot, root, _hash(s + above), doc_id % 3 != 0 or text is None or text == text.lower()) for (doc_id, leaf, text), s in zip(own, siblings, strict=True)]
    got = prove_rows(manifest, manifest.leaves, "presented").collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got) == sorted(want)
    assert all(r.verified == (r.folded_root == root) and r["first"] == r.doc_id for r in got if r.text and r.text.startswith("Text") and r.doc_id)


def test_a_few_rows_fetch_only_what_they_need_and_fold_anywhere(manifest):
    some = manifest.leaves.where("doc_id in (0, 1, 9, 4990)")
    got = prove_rows(manifest, some, with_proof=True).collect()
    assert len(got) == 6 and all(r.verified for r in got)
    for r in got:
        assert fold(r.leaf, r.proof) == r.root
        assert fold(_leaf(r.doc_id, "forged"), r.proof) != r.root


def test_no_rows(spark):
    rows = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    manifest = build_manifest(rows, "lang", "doc_id", run_dir(spark, "test"))
    assert manifest.nodes.count() == 0
    assert prove_rows(manifest, manifest.leaves).count() == 0
