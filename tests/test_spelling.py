"""Spelling suggestions against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from tunetrail.operators.spelling import suggest_matches


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _expected(plays, known, most: int) -> set:
    folded = {(a.lower(), t.lower()) for a, t in known}
    found = set()
    for a, t in {p for p in plays if None not in p and (p[0].lower(), p[1].lower()) not in folded}:
        near = min((_edits(a.lower(), x.lower()) + _edits(t.lower(), y.lower()), x.encode(), y.encode()) for x, y in known)
        if near[0] <= most:
            found.add((a, t, near[1].decode(), near[2].decode(), near[0]))
    return found


@pytest.mark.parametrize("most", [1, 2, 3])
def test_suggestions_match_a_comparison_of_all_pairs(spark, most):
    rng = random.Random(most)
    word = lambda longest: "".join(rng.choices("aBé字 ", k=rng.randrange(longest)))

    def misspell(name: str) -> str:
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "a", "x"]) + name[at + rng.randrange(2) :]
        return name

    known = [(word(9), word(14)) for _ in range(150)] + [("busy artist", word(12)) for _ in range(60)]
    plays = [(misspell(a), misspell(t)) for a, t in known * 2] + [(word(5), word(5)) for _ in range(50)] + [(None, "a"), ("a", None), ("", "")]
    want = _expected(plays, known, most)
    got = suggest_matches(spark.createDataFrame(plays, "artist string, title string"), spark.createDataFrame(known, "artist string, title string"), most).collect()
    assert len(got) == len(want) > 20
    assert {tuple(r) for r in got} == want


def test_a_shared_artist_or_title_alone_is_no_candidate(spark):
    """Tracks of one artist, and one title of many artists, meet only where the other name is near too."""
    known = [("busy artist", f"{i:04}{i * 7919 % 10000:04}{i * 104729 % 10000:04}") for i in range(400)]
    plays = spark.createDataFrame([(a, t[::-1]) for a, t in known], "artist string, title string")
    result = suggest_matches(plays, spark.createDataFrame(known, "artist string, title string"))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan()
    assert "CartesianProduct" not in plan.toString() and "BroadcastNestedLoopJoin" not in plan.toString()


def test_pieces_of_known_tracks_are_not_broadcast(spark):
    """They take many times the room of the table that they come from, which grows with the catalog."""
    tracks = spark.createDataFrame([("some artist", "some title")], "artist string, title string")
    plan = suggest_matches(tracks, tracks)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [piece" in plan
