"""Repeated passages against brute force over all windows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from tunetrail.llm.repeated_bytes import remove_repeated_bytes
from tunetrail.llm.repeated_words import remove_repeated_words, tree_nodes


def _passages(seed: int) -> list[tuple[int | None, str | None]]:
    """Made-up texts that share passages, some with an edit, with odd rows among them."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["é", "字", "a b"]
    shared = [" ".join(rng.choices(words, k=rng.randint(40, 160))) for _ in range(6)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(220):
        parts = [rng.choice(shared) if rng.random() < 0.5 else " ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(rng.randint(0, 4))]
        text = rng.choice([" ", "\n", "  "]).join(parts).split(" ")
        if text and rng.random() < 0.4:
            text[rng.randrange(len(text))] = "edited"
        rows.append((i, " ".join(text)))
    rows += [(500, None), (501, ""), (502, "a" * 700), (503, "x " * 300), (504, "x " * 120), rows[3], rows[4], (None, rows[5][1]), (505, "ab" * 300)]
    rng.shuffle(rows)
    return rows


def _words_kept(rows, window):
    first: dict[tuple, float] = {}
    split = [(float("inf") if i is None else i, (t or "").split()) for i, t in ((i, (t or "").replace(" ", "~")) for i, t in rows)]
    for i, words in split:
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            first[key] = min(i, first.get(key, i))
    for i, words in split:
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < i:
                gone.update(range(at, at + window))
        yield len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone).replace("~", " ")


def _bytes_kept(rows, window):
    first: dict[bytes, tuple] = {}
    split = [(float("inf") if i is None else i, (t or "").encode()) for i, t in rows]
    for i, text in split:
        for at in range(len(text) - window + 1):
            key = text[at : at + window]
            first[key] = min((i, at), first.get(key, (i, at)))
    for i, text in split:
        gone = set()
        for at in range(len(text) - window + 1):
            if first[text[at : at + window]] < (i, at):
                gone.update(range(at, at + window))
        yield len(text), len(gone), sum(j - 1 not in gone for j in gone), bytes(b for j, b in enumerate(text) if j not in gone)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_words_match_brute_force(spark, seed):
    rows = _passages(seed)
    docs = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, ordinal int").repartition(5)
    got = sorted(map(repr, ((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_words(docs, 50).collect())))
    want = sorted(map(repr, ((i, *found) for (i, _), found in zip(rows, _words_kept(rows, 50), strict=True))))
    assert got == want
    assert sum(r[1] for r in _words_kept(rows, 50)) > 1000


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_bytes_match_brute_force(spark, seed):
    rows = _passages(seed)
    docs = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, tag int").repartition(5)
    digest = lambda b: hashlib.sha256(b).hexdigest()
    got = sorted(repr((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, digest(bytes(r.kept_bytes)))) for r in remove_repeated_bytes(docs, 100).collect())
    want = sorted(repr((i, *found[:3], digest(found[3]))) for (i, _), found in zip(rows, _bytes_kept(rows, 100), strict=True))
    assert got == want


@pytest.mark.parametrize("window", [1, 2, 3, 5, 8, 50])
def test_tree_nodes_match_equal_windows_up_to_the_last_token(window):
    rng = np.random.default_rng(window)
    passage = rng.integers(0, 3, window)
    for between in range(12):
        tokens = np.r_[passage, rng.integers(0, 3, between), passage].astype(np.uint64)
        starts = np.arange(len(tokens) - window + 1)
        windows = [tuple(tokens[at : at + window]) for at in starts]
        nodes = tree_nodes(tokens, starts, window)
        assert nodes[0] == nodes[-1]
        assert len(set(zip(nodes.tolist(), windows, strict=True))) == len(set(nodes.tolist())) == len(set(windows))


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_words(docs).count() == 0
    assert remove_repeated_bytes(docs).count() == 0


def test_passages_with_many_surroundings(spark):
    """One passage in every document, each time between other words."""
    rng = random.Random(9)
    common = " ".join(f"c{i}" for i in range(70))
    rows = [(i, " ".join([*(f"u{rng.random()}" for _ in range(30)), common, *(f"u{rng.random()}" for _ in range(30))])) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {(r.doc_id, r.n_removed) for r in remove_repeated_words(docs, 50).collect()} == {(i, 70 if i else 0) for i in range(300)}
    got = {(r.doc_id, r.n_bytes - r.n_removed) for r in remove_repeated_bytes(docs, 100).collect()}
    assert got == {(i, kept) for (i, _), (_, _, _, text) in zip(rows, _bytes_kept(rows, 100), strict=True) for kept in [len(text)]}
