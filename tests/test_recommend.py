"""Recommendations against scoring every listener with every track."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tunetrail.operators import recommend

PLAYS = "username string, artist_key string, title_key string, plays long"


def _played(seed: int, artists: int, listeners: int) -> list[tuple]:
    rng = random.Random(seed)
    tracks = [(f"artist {a}", f"title {t}") for a in range(artists) for t in range(8)]
    return [(f"user {u}", *track, rng.randrange(1, 6)) for u in range(listeners) for track in rng.sample(tracks, len(tracks) // 3)]


def _expected(plays: list[tuple], k: int, prior: float) -> set[tuple]:
    total, heard, by_artist = Counter(), defaultdict(set), Counter()
    for user, artist, title, n in plays:
        total[artist, title] += n
        heard[user].add((artist, title))
        by_artist[user, artist] += n
    listeners = Counter(track for tracks in heard.values() for track in tracks)
    found = set()
    for user, tracks in heard.items():
        own = sum(n for u, *_, n in plays if u == user)
        score = {t: (by_artist[user, t[0]] / own + prior) * total[t] for t in total if listeners[t] >= 5 and t not in tracks}
        best = sorted(score, key=lambda t: (-score[t], -total[t], t))[:k]
        found |= {(user, rank, *track) for rank, track in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("prior", [0.01, 1.0])
def test_recommendations_are_the_best_of_all_unheard_tracks(spark, prior):
    plays = _played(3, artists=12, listeners=20)
    got = recommend.recommend_tracks(spark.createDataFrame(plays, PLAYS), k=4, prior=prior).collect()
    assert {tuple(r) for r in got} == _expected(plays, 4, prior) and len(got) == 80


def test_artists_out_of_reach_add_no_tracks_to_rank(spark):
    """A listener of many artists has about k tracks to rank, not k for each artist."""
    plays = spark.createDataFrame(_played(5, artists=60, listeners=15), PLAYS)
    tracks = recommend._numbered_tracks(plays, 5, None)
    listeners = plays.groupBy("username").agg(F.sum("plays").alias("user_plays"))
    heard = plays.join(listeners, "username").join(tracks.drop("total"), ["artist_key", "title_key"])
    assert 15 * 5 <= recommend._contenders(heard, listeners, tracks, 5, 1.0).count() <= 15 * 15
