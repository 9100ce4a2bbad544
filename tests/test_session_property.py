"""Randomised checks: bucketed sessions against a sequential loop, range numbering against a sort."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tunetrail.operators import sessions

TRACKS = [("A", "x", 30), ("A", "y", 45), ("B", "z", 20)]

plays_strategy = st.lists(
    st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.integers(0, 2), st.integers(0, 400)),
    min_size=0,
    max_size=40,
)


def sequential(rows, tolerance=10, keep_first=True):
    """Sessions computed play by play, the way a single loop per listener would."""
    out = []
    intervals = sorted({(u, TRACKS[t][0], TRACKS[t][1], s, s + TRACKS[t][2]) for u, t, s in rows})
    for user in sorted({r[0] for r in intervals}):
        mine = sorted((r for r in intervals if r[0] == user), key=lambda r: (r[3], r[1], r[2]))
        sess, prev_end, tagged = 0, None, []
        for i, (_, artist, title, start, end) in enumerate(mine):
            gap = None if prev_end is None else start - prev_end
            if gap is not None and not -tolerance <= gap <= tolerance:
                sess += 1
            tagged.append((i, sess, artist, title, start, gap))
            prev_end = end
        if not keep_first:
            tagged = tagged[1:]
        sizes = {}
        for t in tagged:
            sizes[t[1]] = sizes.get(t[1], 0) + 1
        out += [(user, t[1], t[4], t[2], t[3], t[5]) for t in tagged if sizes[t[1]] >= 2]
    return sorted(out, key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=plays_strategy, bucket=st.sampled_from([7, 60, 3600]), keep_first=st.booleans())
def test_bucketed_sessions_equal_sequential(spark, rows, bucket, keep_first):
    data = [(u, TRACKS[t][0], TRACKS[t][1], s, s + TRACKS[t][2], TRACKS[t][2]) for u, t, s in rows]
    intervals = spark.createDataFrame(
        data, "username string, artist string, title string, start_song long, end_song long, duration long"
    ).select(*sessions.INTERVAL_COLUMNS).distinct()
    kept = sessions.kept_sessions(intervals, keep_first_play=keep_first, bucket_seconds=bucket)
    got = sorted(
        ((r.username, r.session, r.start_song, r.artist, r.title, r.start_after) for r in kept.collect()), key=str
    )
    assert got == sequential(rows, keep_first=keep_first)


def _nulls_first(pair):
    a, t = pair
    return (a is not None, a or "", t is not None, t or "")


names = st.one_of(st.none(), st.text(alphabet="aAbBσΣé漢 |", min_size=0, max_size=4))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(names, names), max_size=40), parts=st.sampled_from([1, 3, 8]))
def test_index_tracks_numbers_like_a_sort(spark, rows, parts):
    from tunetrail.operators.catalog import index_tracks

    df = spark.createDataFrame([("u", a, t, 0) for a, t in rows], "username string, artist string, title string, start_song long")
    got = [(r.artist, r.title, r["index"], r.total) for r in index_tracks(df, partitions=parts).orderBy("index").collect()]
    want = sorted(set(rows), key=_nulls_first)
    assert got == [(a, t, i + 1, len(want)) for i, (a, t) in enumerate(want)]
