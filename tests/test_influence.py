"""Friend suggestions and track spread, against SQL and on small made-up lists."""

from __future__ import annotations

from conftest import assert_same_rows, rows_of

from tunetrail.operators import influence
from tunetrail.plans import influence as plans

DAY = 86400


def test_tables(spark, sf01, duck):
    assert_same_rows(plans.suggest_friends(spark, sf01), duck, plans.SUGGEST_FRIENDS_SQL)
    assert_same_rows(plans.track_spread(spark, sf01), duck, plans.TRACK_SPREAD_SQL)


def test_suggestions_leave_out_listed_names_and_names_without_a_list(spark):
    """Made-up lists with a repeated row and a user who lists themselves."""
    lists = {"ann": ["bob", "cat", "ann"], "bob": ["cat", "dan", "eve", "ann"], "cat": ["dan", "nobody", "eve"], "dan": ["ann"], "eve": ["eve"]}
    rows = [(u, f) for u, friends in lists.items() for f in friends] + [("ann", "bob")]
    friends = spark.createDataFrame(rows, "username string, friend string")
    got = rows_of(influence.suggest_friends(friends))
    assert {r for r in got if r[0] == "ann"} == {("ann", 1, "dan", 2), ("ann", 2, "eve", 2)}
    assert {r for r in got if r[0] in ("dan", "eve")} == {("dan", 1, "bob", 1), ("dan", 2, "cat", 1)}
    assert {r[:3] for r in rows_of(influence.suggest_friends(friends, 1))} == {r[:3] for r in got if r[1] == 1}


def test_spread_counts_first_plays_only(spark):
    """Made-up plays: fan takes up one track in time and one late, early knew one before, idle plays nothing."""
    plays = [("star", "A", t, 10 * DAY) for t in ("one", "two", "three", "four")] + [("star", "a", "ONE", 11 * DAY), ("star", None, "five", 0)]
    plays += [("fan", "a", "one", 17 * DAY), ("fan", "A", "two", 17 * DAY + 1), ("early", "A", "three", 10 * DAY), ("early", "A", "three", 12 * DAY)]
    friends = [("fan", "star"), ("fan", "star"), ("early", "star"), ("idle", "star"), ("star", "star"), ("star", "idle"), ("star", "early")]
    spread = influence.track_spread(spark.createDataFrame(friends, "username string, friend string"), spark.createDataFrame(plays, "username string, artist string, title string, start_song long"))
    assert rows_of(spread) == rows_of(spark.createDataFrame([("star", 2, 4, 7, 1, 1 / 7), ("early", 1, 1, 0, 0, None)], spread.schema))
