"""Repaired conversations against a search through all edits."""

from __future__ import annotations

import random
from functools import cache
from hashlib import sha256
from itertools import groupby, pairwise

import pytest

from tunetrail.llm import conversations
from tunetrail.llm.conversations import repair_conversations

SCHEMA = "conv_id string, turn int, role string, text string, place int"


def _expected(turns: list[tuple]) -> tuple:
    """All result columns but conv_id for turns (number, role, text) in order."""
    faults, seen = [], set()
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))

    @cache
    def best(i: int, before: str, inserts: int = 0) -> tuple[int, str, tuple]:
        """Cost, audit and lines of the best edits of the turns from i on, the initial before them given."""
        then = {"": "u", "s": "u", "u": "a", "a": "u"}[before]
        name = {"u": "user", "a": "assistant"}[then]
        options = [(0, "", ())] if i == len(turns) and before in ("", "a") else [(10**9, "", ())]
        if inserts < 3:
            cost, audit, lines = best(i, then, inserts + 1)
            options.append((cost + 3, "I" + audit, (name + ":", *lines)))
        if i < len(turns):
            cost, audit, lines = best(i + 1, before)
            options.append((cost + 4, "D" + audit, lines))
            if faults[i] not in ("blank", "duplicate"):
                extra, role, text = 3 * (faults[i] == "truncated"), turns[i][1], turns[i][2]
                if role[:1] == then or (role[:1] == "s" and not before):
                    cost, audit, lines = best(i + 1, role[:1])
                    options.append((cost + extra, "K" + audit, (f"{role}:{text}", *lines)))
                cost, audit, lines = best(i + 1, then)
                options.append((cost + 3 + extra, "R" + audit, (f"{name}:{text}", *lines)))
        return min(options)

    cost, audit, lines = best(0, "")
    numbers = {t[0] for t in turns if t[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(turns))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("block", [4, 10_000])
def test_repairs_match_a_search_through_all_edits(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    rng = random.Random(block)
    rows = []  # made-up turns with all kinds of faults
    for conv in [None, *map(str, range(60))]:
        roles = rng.choice([["user", "assistant"], ["system", "user", "assistant", "tool"], ["tool"], ["user"]])
        for turn in range(rng.choice([1, 2, 5, 9, 40])):
            text = rng.choice([f"Hello {turn}.", f"No end {turn}", f"Tail! {turn}?\n ", "", " \t", None, "Same."])
            rows.append((conv, rng.choice([turn, turn, turn, None]) if turn else None, rng.choice([*roles, None]) if turn % 7 == 6 else rng.choice(roles), text, 5))
    rng.shuffle(rows)
    got = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()

    from hashlib import md5

    plain = [(c or "", c is not None, -1 if n is None else n, " " if r is None else r, " " if t is None else t) for c, n, r, t, _ in rows]
    plain.sort(key=lambda r: (*r[:4], md5(r[4].encode()).hexdigest()))
    want = {}
    for (conv, known), turns in groupby(plain, key=lambda r: r[:2]):
        want[conv if known else None] = _expected([(None if n < 0 else n, r, t) for _, _, n, r, t in turns])
    assert {r.conv_id: tuple(r)[1:] for r in got} == want
    assert len(got) == len(want)


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
