"""Queries without exact expected-result SQL, checked against brute force in Python,
stated error bounds, held-out accuracy, or laws."""

from __future__ import annotations

import os
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows
from tunetrail.operators import recommend, taste
from tunetrail.operators.catalog import with_keys
from tunetrail.operators.catalog import KEY
from tunetrail.operators.graph import friend_components, friend_influence
from tunetrail.plans import approx, catalog, charts, genres, models
from tunetrail.plans.sql import duck_fold
from tunetrail.sources import read_table


@pytest.fixture(scope="module")
def friend_rows(spark, sf01):
    return [tuple(r) for r in read_table(spark, sf01, "friends").collect()]


def test_approx_track_listeners_within_five_percent(spark, sf01):
    exact = {(r.artist, r.title): r.n for r in read_table(spark, sf01, "listens")
             .filter(F.col("artist").isNotNull() & F.col("title").isNotNull())
             .groupBy("artist", "title").agg(F.count_distinct("username").alias("n")).collect()}
    got = {(r.artist, r.title): r.listeners for r in approx.approx_track_listeners(spark, sf01).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_heavy_tracks_bounds(spark, sf01):
    listens = read_table(spark, sf01, "listens")
    n = listens.count()
    counts = {(r.artist, r.title): r["count"] for r in listens.groupBy("artist", "title").count().collect()}
    got = {(r.artist, r.title): r.plays for r in approx.approx_heavy_tracks(spark, sf01).collect()}
    assert {k for k, c in counts.items() if c >= 0.001 * n} <= got.keys()
    assert all(counts[k] >= 0.0009 * n and abs(v - counts[k]) <= 0.05 * counts[k] for k, v in got.items())


def test_sample_plays_is_a_repeatable_bernoulli_sample(spark, sf01):
    listens = read_table(spark, sf01, "listens")
    n = listens.count()
    a = approx.sample_plays(spark, sf01, seed=3)
    b = approx.sample_plays(spark, sf01, seed=3)
    rows_a = Counter(tuple(r) for r in a.collect())
    assert rows_a == Counter(tuple(r) for r in b.collect())
    assert abs(sum(rows_a.values()) - 0.01 * n) <= 5 * (n * 0.01 * 0.99) ** 0.5
    source = Counter(tuple(r) for r in listens.collect())
    assert all(source[r] >= c for r, c in rows_a.items())


def test_inferred_genres_beat_the_majority_label_on_held_out_tracks(spark, sf01):
    labels = taste.tag_labels(read_table(spark, sf01, "track_info"))
    plays = taste.played_keys(read_table(spark, sf01, "listens"))
    labelled = plays.select(*KEY).distinct().join(labels, KEY)
    keys = sorted(tuple(r) for r in labelled.collect())
    random.Random(11).shuffle(keys)
    held = keys[: len(keys) // 5]
    held_df = spark.createDataFrame(held, "artist_key string, title_key string, genre string")
    train = labels.join(held_df.select(*KEY), KEY, "left_anti")
    predicted = {(r.artist_key, r.title_key): r.genre for r in taste.predict_genres(plays, train, held_df).collect()}
    truth = {(a, t): g for a, t, g in held}
    accuracy = sum(predicted.get(k) == g for k, g in truth.items()) / len(truth)
    majority = Counter(r.genre for r in train.collect()).most_common(1)[0][0]
    baseline = sum(g == majority for g in truth.values()) / len(truth)
    assert accuracy >= baseline + 0.1


def test_infer_missing_genres_covers_every_target(spark, sf01):
    got = models.infer_missing_genres(spark, sf01)
    assert got.filter((F.col("confidence") < 0) | (F.col("confidence") > 1)).isEmpty()
    assert got.select(*KEY).distinct().count() == got.count()


def test_duck_fold_matches_spark_lower_on_every_stored_name(spark, sf01):
    names = (
        read_table(spark, sf01, "listens").select(F.col("artist").alias("s"))
        .unionByName(read_table(spark, sf01, "listens").select(F.col("title").alias("s")))
        .unionByName(read_table(spark, sf01, "track_info").select(F.col("title").alias("s")))
        .filter(F.col("s").isNotNull()).distinct()
    )
    pairs = {r.s: r.f for r in names.select("s", F.lower("s").alias("f")).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE t (s VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(s,) for s in pairs])
    folded = dict(con.execute(f"SELECT s, {duck_fold('s')} FROM t").fetchall())
    assert {s: f for s, f in folded.items() if f != pairs[s]} == {}


@pytest.mark.parametrize(
    "module,query",
    [(charts, "track_chart_all"), (charts, "user_top_tracks"), (genres, "genre_plays_weekly"),
     (genres, "unmatched_plays"), (catalog, "catalog_changes"),
     (catalog, "upsert_catalog"), (catalog, "build_catalog"),
     (catalog, "catalog_history")],
)
def test_odd_rows_match_expected_sql(spark, module, query):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    for t in ["listens", "catalog", "friends", "track_info", "play_pages", "ingest_state"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    assert_same_rows(getattr(module, query)(spark, odd), con, getattr(module, f"{query.upper()}_SQL"))


def test_recommendations_hold_out_at_least_as_well_as_popularity(spark, sf01):
    named = read_table(spark, sf01, "listens").filter(F.col("artist").isNotNull() & F.col("title").isNotNull())
    keyed = with_keys(named)
    latest = Window.partitionBy("username").orderBy(F.desc("start_song"), *KEY)
    size = F.count("*").over(Window.partitionBy("username"))
    ranked = keyed.withColumn("r", F.row_number().over(latest)).withColumn("n", size)
    cut = F.ceil(F.col("n") * 0.1)
    held = ranked.filter(F.col("r") <= cut).select("username", *KEY).distinct()
    train = ranked.filter(F.col("r") > cut).groupBy("username", *KEY).agg(F.count("*").alias("plays"))

    def hit_share(recs):
        users = recs.select("username").distinct().count()
        return recs.join(held, ["username", *KEY]).select("username").distinct().count() / users

    assert hit_share(recommend.recommend_tracks(train)) >= hit_share(recommend.popular_unheard(train))


def test_recommendations_are_ten_unheard_distinct_tracks(spark, sf01):
    recs = models.track_recommendations(spark, sf01)
    plays = taste.played_keys(read_table(spark, sf01, "listens"))
    eligible = plays.groupBy("username").agg(F.sum("plays").alias("n")).filter(F.col("n") >= 20)
    assert recs.join(plays, ["username", *KEY]).isEmpty()
    per_user = {r.username: (r.c, r.d, r.top) for r in recs.groupBy("username").agg(
        F.count("*").alias("c"), F.count_distinct(*KEY).alias("d"), F.max("rank").alias("top")).collect()}
    assert set(per_user) == {r.username for r in eligible.collect()}
    assert all(c == d == top == 10 for c, d, top in per_user.values())


def test_components_of_a_long_chain(spark):
    links = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(1500)] + [("x", "x"), ("y", "z")]
    found = dict(friend_components(spark, spark.createDataFrame(links, "username string, friend string")).collect())
    assert found == {f"n{i:04d}": "n0000" for i in range(1501)} | {"x": "x", "y": "y", "z": "y"}


def test_friend_influence_without_friends_and_without_enough_rounds(spark):
    none = spark.createDataFrame([], "username string, friend string")
    assert friend_influence(spark, none).count() == 0
    with pytest.raises(RuntimeError):
        friend_influence(spark, spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], none.schema), max_rounds=2).count()
