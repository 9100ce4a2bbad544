"""The language model against context-tree weighting written out as a recursion."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache
from math import exp, lgamma, log, log10, pi

import pytest

from tunetrail.llm.language_model import CONTEXT, score_texts

SCHEMA = "doc_id long, text string, learns boolean, n int, key string"


def _normal(text: str | None) -> bytes:
    return b" ".join((text or "").encode().lower().split()) + b"\n"


class Model:
    """Zeros and ones by context (latest byte last) and first bits, for every context that occurs in a text."""

    def __init__(self, texts: list[tuple[str | None, bool]]) -> None:
        self.seen: dict[tuple[bytes, str], list[int]] = {}
        self.children: dict[tuple[bytes, str], set[bytes]] = {}
        for text, learns in texts:
            data = b"\n" * CONTEXT + _normal(text)
            for i in range(CONTEXT, len(data)):
                bits = f"{data[i]:08b}"
                for depth in range(CONTEXT + 1):
                    context = data[i - depth : i]
                    for k in range(8):
                        self.seen.setdefault((context, bits[:k]), [0, 0])[int(bits[k])] += learns
                        if depth:
                            self.children.setdefault((context[1:], bits[:k]), set()).add(context)

        @cache
        def weighted(context: bytes, first: str) -> float:
            own = self.own(context, first)
            if len(context) == CONTEXT:
                return own
            deeper = sum(weighted(c, first) for c in self.children[context, first])
            high = max(own, deeper)
            return high + log(exp(own - high) + exp(deeper - high)) - log(2)

        self.weighted = weighted

    def own(self, context: bytes, first: str) -> float:
        a, b = self.seen[context, first]
        return lgamma(a + 0.5) + lgamma(b + 0.5) - lgamma(a + b + 1) - log(pi)

    def chance(self, context: bytes, first: str, depth: int = 0) -> float | None:
        """That the next bit is 1, from contexts of ``depth`` bytes and more; None where none was learned."""
        node = context[len(context) - depth :]
        zeros, ones = self.seen[node, first]
        if not zeros + ones:
            return None
        estimate = (ones + 0.5) / (zeros + ones + 1)
        deeper = self.chance(context, first, depth + 1) if depth < CONTEXT else None
        if deeper is None:
            return estimate
        weight = exp(self.own(node, first) - log(2) - self.weighted(node, first))
        return weight * estimate + (1 - weight) * deeper

    def score(self, text: str | None) -> float:
        data, total = b"\n" * CONTEXT + _normal(text), 0.0
        for i in range(CONTEXT, len(data)):
            bits = f"{data[i]:08b}"
            for k in range(8):
                one = self.chance(data[i - CONTEXT : i], bits[:k])
                one = 0.5 if one is None else one
                total += log10(one if bits[k] == "1" else 1 - one)
        return total


def test_scores_match_the_recursion(spark):
    rng = random.Random(1)
    words = ["the", "Theme", "é", "hen", "字", "a", "then", "X" * 70]
    rows = [(i, " \n".join(rng.choices(words, k=rng.randrange(30))), rng.random() < 0.7, i, "k") for i in range(40)]
    rows += [(100, None, True, 0, "k"), (101, "", False, 0, "k"), (102, "unseen ßtuff " * 3, False, 0, None), (103, "the then", None, 0, "k"), rows[0], rows[0]]
    got = score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), "learns").collect()

    model = Model([(r[1], bool(r[2])) for r in rows])
    counts = Counter(w for r in rows if r[2] for w in [*_normal(r[1]).split(), b""])
    total, distinct = sum(counts.values()), len(counts)
    want = {}
    for doc_id, text, *_ in rows:
        tokens = [*_normal(text).split(), b""]
        base = sum(log10((counts[t] + 1) / (total + distinct + 1)) for t in tokens)
        want[doc_id] = (len(tokens), sum(counts[t] > 0 for t in tokens), total, base, model.score(text))
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3]
        assert (r.base_score, r.score) == pytest.approx(want[r.doc_id][3:], rel=1e-6)
        assert r.bits_per_byte == pytest.approx(-r.score / log10(2) / len(_normal(r.text)))
    assert sorted(r.n for r in got) == sorted(r[3] for r in rows)


def test_no_rows_and_nothing_to_learn_from(spark):
    assert score_texts(spark.createDataFrame([], SCHEMA), "learns").count() == 0
    (row,) = score_texts(spark.createDataFrame([(1, "ab", False, 0, "k")], SCHEMA), "learns").collect()
    assert row.score == pytest.approx(24 * log10(0.5)) and row.base_score == 0.0
