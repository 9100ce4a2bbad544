"""Fingerprints after an edit, and the order of documents, against plain Python."""

from __future__ import annotations

import hashlib

import pytest

from tunetrail.llm import fingerprints
from tunetrail.llm.fingerprints import fingerprint_documents, fingerprints_after_edit, with_next


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_edited_texts(spark, sf01, folder):
    folder = sf01.replace("sf0.01", folder)
    rows = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    want = {}
    for k, (i, text) in enumerate(rows):
        half = len(text) // 2
        want[i] = (len(text), hashlib.sha256((text[: len(text) - half] + rows[(k + 1) % len(rows)][1][:half]).encode()).hexdigest())
    got = fingerprints_after_edit(spark, folder).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == want and len(got) == len(rows)
    texts = dict(rows)
    by_print: dict = {}
    for r in got:
        by_print.setdefault(r.fingerprint, set()).add(texts[r.doc_id])
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert all(len(same) == 1 for same in by_print.values()) and len(by_print) == len(set(texts.values()))
    long = [r for r in got if r.n_chars > 300]
    assert sum(r.near_edited > r.near_next for r in long) > 0.95 * len(long)


def test_order_with_odd_ids(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 3)
    ids = [None, -5, 0, *range(100, 160), 7, 10**18, 10**18 + 1, 9]
    docs = spark.createDataFrame([(i, f"t{i}", "x") for i in ids], "doc_id long, text string, root string").repartition(5)
    order = sorted(ids, key=lambda i: (i is None, i or 0))
    got = {(r.text, r.next_text) for r in with_next(docs, ["text"]).collect()}
    assert got == {(f"t{a}", f"t{b}") for a, b in zip(order, [*order[1:], order[0]], strict=True)}
    one = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert [r.next_text for r in with_next(one, ["text"]).collect()] == ["a"]
    assert with_next(one.limit(0), ["text"]).count() == 0
    assert fingerprint_documents(docs).count() == len(ids)
