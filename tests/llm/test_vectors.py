"""Near-duplicate embeddings against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from tunetrail.llm import vectors
from tunetrail.llm.vectors import near_vectors


def _brute(rows, least=0.95):
    """n_links and component of each row; rows are (vec_id, embedding)."""
    good = [i for i, (_, v) in enumerate(rows) if v and all(c is not None and np.isfinite(c) for c in v) and any(v)]
    link = np.zeros((len(rows), len(rows)), bool)
    for width in {len(rows[i][1]) for i in good}:
        own = [i for i in good if len(rows[i][1]) == width]
        x = np.array([rows[i][1] for i in own], float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        link[np.ix_(own, own)] = x @ x.T >= least
    np.fill_diagonal(link, False)
    group = np.array([i for i, _ in rows])
    while True:
        new = np.minimum(group, np.where(link, group[None, :], np.iinfo(np.int64).max).min(1))
        if (new == group).all():
            return link.sum(1), group
        group = new


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_links_match_all_pairs(spark, sf01, folder):
    docs = spark.read.parquet(f"{sf01.replace('sf0.01', folder)}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in docs.collect()]
    rows = [r for r in rows if r[0] is not None]
    want, group = _brute(rows)
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in near_vectors(docs.where("vec_id is not null")).collect())
    assert len(got) == len(rows)
    links = sum(n for _, n, _ in got)
    print(folder, "links", links, "of", want.sum())
    assert 0.97 * want.sum() <= links <= want.sum()
    if links == want.sum():
        assert got == sorted(zip([i for i, _ in rows], want.tolist(), group.tolist(), strict=True))


def test_odd_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=8)
    rows = [(i, (base + rng.normal(size=8) * 0.01).tolist()) for i in range(30)] + [(i, base.tolist()) for i in range(30, 60)]
    rows += [(60, None), (61, []), (62, [0.0] * 8), (63, [None, *[1.0] * 7]), (64, [float("nan")] * 8), (65, [float("inf")] * 8), (66, [1e300] * 3), (67, [2e300] * 3), (30, base.tolist())]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, node string, copies int")
    got = sorted(tuple(r) for r in near_vectors(docs).collect())
    groups = [0] * 60 + [60, 61, 62, 63, 64, 65, 66, 66, 0]
    links = [60] * 60 + [0] * 6 + [1, 1, 60]
    assert got == sorted((i, n, g, i == g) for (i, _), n, g in zip(rows, links, groups, strict=True))
    assert near_vectors(docs.limit(0)).count() == 0


def test_recall_of_planted_neighbours(spark):
    """Pairs close to the bound among unrelated vectors."""
    rng = np.random.default_rng(7)
    x = rng.normal(size=(4000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    side = rng.normal(size=x.shape)
    side -= (side * x).sum(1, keepdims=True) * x
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    cosine = rng.uniform(0.951, 0.99, (len(x), 1))
    y = cosine * x + np.sqrt(1 - cosine**2) * side
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([x, y]))]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cells=100).collect()
    found = sum(r.n_links for r in got) / 2
    print("recall", found / len(x))
    assert 0.95 * len(x) <= found <= len(x)
    assert all(r.component_id in (r.vec_id, r.vec_id - len(x)) for r in got)


def test_crowded_cells_are_searched_in_bounded_groups(spark, monkeypatch):
    """One cell for all vectors at first: a third of them in a tight heap, the others far apart."""
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 64)
    monkeypatch.setattr(vectors, "SLICE_ROWS", 256)
    dealt, deal = [], vectors._deal
    monkeypatch.setattr(vectors, "_deal", lambda *args: dealt.append(deal(*args)) or dealt[-1])
    rng = np.random.default_rng(5)
    x = np.concatenate([rng.normal(size=16) + rng.normal(size=(700, 16)) * 0.15, rng.normal(size=(1400, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cells=1).collect()
    want, _ = _brute(rows)
    found = np.array([r.n_links for r in sorted(got)])
    assert (found <= want).all() and found.sum() >= 0.97 * want.sum() > 0
    groups = [r["count"] for r in dealt[0].groupBy("cell", "block", "slice").count().collect()]
    assert max(groups) <= 1.5 * (64 + 256)
    assert sum(groups) < len(x) * len(x) / 64
