"""Shared lines against brute force."""

from __future__ import annotations

import random

from tunetrail.llm.lines import drop_common_lines

OUTER = " \t\n\x0b\x0c\r"


def _key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(OUTER))


def test_dropped_lines_match_brute_force(spark):
    rng = random.Random(5)
    footers = ["All rights reserved by the authors of this page " * 1, "É" * 40, "字" * 39, "short line", "x" * 40]
    rows: list[tuple] = []
    for i in range(60):
        lines = [rng.choice(["", " ", "\t", "\xa0"]) + (f.upper() if rng.random() < 0.3 else f) + "\r" for f in footers if rng.random() < 0.6]
        lines += [f"a line that only document number {i} has, long enough to count"] * 2
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), "a", 1))
    rows += [(100, None, None, None), (101, "", "b", 2), (None, "x" * 40, "c", 3), rows[0], rows[1], (7, "x" * 40, "d", 4)]
    got = drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string, high string, ordinal int").repartition(4)).select("doc_id", "n_lines", "n_dropped", "kept_text").collect()

    holders: dict[str, set] = {}
    order = lambda i: float("inf") if i is None else i
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(_key(line), set()).add(order(i))
    want = []
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(_key(x)) >= 40 and len(holders[_key(x)]) >= 5 and order(i) < max(holders[_key(x)]))]
        want.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert sum(r[2] for r in want) > 50


def test_no_rows(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
