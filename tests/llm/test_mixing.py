"""Mixed sources: targets against the rule step by step, and what the mix holds."""

from __future__ import annotations

import numpy as np
import pytest

from tunetrail.llm.mixing import mix_sources, mixed_texts, permute


def _targets(sizes: dict, most: float = 3.0) -> dict:
    """Share, bound and share the excess again until no source is above its bound."""
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    fixed: dict = {}
    while True:
        free = [s for s in sizes if s not in fixed]
        share = (sum(sizes.values()) - sum(fixed.values())) / max(1, sum(weight[s] for s in free))
        above = [s for s in free if share * weight[s] > most * sizes[s]]
        if not above:
            return fixed | {s: share * weight[s] for s in free}
        fixed |= {s: most * sizes[s] for s in above}


def test_mix_meets_targets_and_texts_hold_what_it_takes(spark):
    rng = np.random.default_rng(1)
    shares = {"a": 300, "b": 4, "c": 90, "Z": 1, None: 60, "é": 30}
    rows = [(i, " ".join(f"d{i}w{j}" for j in range(rng.integers(0, 900))), s, 7) for i, s in enumerate(s for s, n in shares.items() for _ in range(n))]
    rows += [(9000, None, "a", 7), (9001, " \n", "empty", 7), (None, "one two", "b", 7), rows[0], rows[0], rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(4)
    mixed = mix_sources(docs, block=16)
    got = mixed.collect()
    assert len(got) == len(rows)
    sizes: dict = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = _targets(sizes)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r.size == len((r.text or "").split()) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        own = sum(t.length * t.times for t in r.takes or [])
        assert own <= 3 * r.size
        taken[r.source] += own
    assert all(abs(taken[s] - want[s]) <= 0.03 * want[s] + 64 for s in sizes), (taken, want)
    assert sorted(map(repr, got)) == sorted(map(repr, mix_sources(docs.repartition(7), block=16).collect()))
    texts = mixed_texts(mixed).collect()
    assert sum(len(r.text.split()) for r in texts) == sum(taken.values())
    known = {(i, w) for i, text, *_ in rows for w in (text or "").split()}
    assert all((r.doc_id, w) in known for r in texts for w in r.text.split())


@pytest.mark.parametrize("shard_blocks", [7, 1 << 16])
def test_small_sources_meet_their_targets(spark, shard_blocks):
    """Sources of a few words beside a large one, in one output shard and in many."""
    sizes = {"a": 5, "b": 20, "c": 100, "d": 1, "e": 64, "f": 65, "g": 20_000}
    docs = spark.createDataFrame([(i, " ".join(["word"] * n), s) for i, (s, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
    for r in mix_sources(docs, shard_blocks=shard_blocks).collect():
        assert sum(t.length * t.times for t in r.takes or []) == pytest.approx(r.target, rel=0.02), r.source


def test_permutations():
    for size in (1, 2, 3, 10, 1000):
        found = permute(np.arange(size), np.full(size, size), np.full(size, np.uint64(5)))
        assert sorted(found) == list(range(size))


def test_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
