"""The friend graph: reach from seed users, distances, components and rank.

Edges run from a list's owner to each listed friend. Every iteration is a
join of the current frontier (or labels, or ranks) with the edge table and
an aggregation; lineage is cut with a reliable checkpoint in the shared
folder so plans stay one iteration deep and a lost executor only repeats
one iteration.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetrail.operators.numbering import number_rows
from tunetrail.sources.storage import reliable_checkpoint

# Owners of friend lists that one row names at most; a user on more lists gets several rows.
OWNERS_PER_ROW = 256


def edges(friends: DataFrame) -> DataFrame:
    """Distinct (username, friend) links, self-listings dropped."""
    return (
        friends.select("username", "friend")
        .filter(F.col("username") != F.col("friend"))
        .distinct()
    )


def followed_edges(friends: DataFrame, max_degree: int | None = 200) -> DataFrame:
    """Links an ingestion follows: each owner's friends at its max_degree
    smallest distinct list_order values (all of them when None)."""
    rows = friends.select("username", "friend", "list_order").distinct()
    if max_degree is not None:
        w = Window.partitionBy("username").orderBy("list_order")
        rows = rows.withColumn("pos", F.dense_rank().over(w)).filter(F.col("pos") <= max_degree)
    return rows.filter(F.col("username") != F.col("friend")).select("username", "friend").distinct()


def _seed_frame(spark: SparkSession, seeds: Iterable[str]) -> DataFrame:
    return spark.createDataFrame([(s,) for s in dict.fromkeys(seeds)], "username string")


def friend_reach(spark: SparkSession, links: DataFrame, seeds: Iterable[str], depth: int | None = 2) -> DataFrame:
    """(username, hop): everyone reached from the seeds within depth hops.

    Seeds are hop 0; each user keeps the smallest hop; the search stops early
    when a hop adds nobody. depth None searches until nothing new is found.
    """
    links = reliable_checkpoint(spark, links.select("username", "friend"))
    frontier = _seed_frame(spark, seeds)
    reached = frontier.withColumn("hop", F.lit(0))
    hop = 0
    while depth is None or hop < depth:
        hop += 1
        step = (
            frontier.join(links, "username")
            .select(F.col("friend").alias("username"))
            .distinct()
            .join(reached.select("username"), "username", "left_anti")
        )
        # Each hop's new users are stored once; the reached set is the union
        # of those stored frames, so no plan grows with the depth.
        step = reliable_checkpoint(spark, step)
        if step.isEmpty():
            break
        reached = reached.unionByName(step.withColumn("hop", F.lit(hop)))
        frontier = step
    return reached.select("username", F.col("hop").cast("int"))


def select_users(reach: DataFrame, limit: int = 150) -> DataFrame:
    """The first `limit` reached users, nearest first, then by name."""
    return reach.orderBy("hop", "username").limit(limit)


def nodes(friends: DataFrame) -> DataFrame:
    """Every name that owns a list or is listed."""
    return (
        friends.select("username")
        .unionByName(friends.select(F.col("friend").alias("username")))
        .distinct()
    )


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component): the smallest node connected to each node of `links` (a, b).

    Links count in both directions; a node linked only to itself is its own
    component. Each round hangs every node's larger neighbours, then its
    smaller ones, on the smallest node it sees, which joins long chains in a
    number of rounds that grows with the logarithm of their length. It ends
    when a round changes nothing.
    """
    everyone = links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node"))).distinct()
    links = reliable_checkpoint(spark, links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = reliable_checkpoint(spark, smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    found = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return everyone.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def friend_components(spark: SparkSession, friends: DataFrame) -> DataFrame:
    """(username, component): the smallest name connected to each node by links in either direction."""
    found = connected_components(spark, friends.select(F.col("username").alias("a"), F.col("friend").alias("b")))
    return found.withColumnRenamed("node", "username")


def friend_influence(
    spark: SparkSession,
    friends: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_rounds: int = 200,
    checkpoint_every: int = 4,
) -> DataFrame:
    """(username, rank): PageRank of the directed friend graph.

    rank(v) = (1 - d)/N + d * (sum of rank(u)/outdegree(u) over u -> v
    + the rank of nodes without links, spread evenly). Ranks sum to 1.
    Iterates until the largest change is below `tolerance`; raises an error
    if it still is not after `max_rounds`. No nodes give no rows.

    Each round is computed once and kept in memory; one small action per
    round reads the rank held by nodes without links (needed by the next
    round) and the largest change. Each round reads the ranks before it
    twice, so the plan doubles per round until the lineage is cut; every
    `checkpoint_every` rounds the ranks are written to the shared folder.
    """
    e = reliable_checkpoint(spark, edges(friends))
    out_degree = e.groupBy("username").agg(F.count("*").alias("deg"))
    vertices = reliable_checkpoint(spark, nodes(friends).join(out_degree, "username", "left"))
    n = vertices.count()
    if not n:
        return vertices.select("username", F.lit(0.0).alias("rank"))
    ranks = vertices.select("username", "deg", F.lit(1.0 / n).alias("rank"))
    dangling = ranks.filter(F.col("deg").isNull()).agg(F.sum("rank")).first()[0] or 0.0
    kept = None
    for i in range(max_rounds):
        contrib = (
            e.join(ranks.filter(F.col("deg").isNotNull()), "username")
            .select(F.col("friend").alias("username"), (F.col("rank") / F.col("deg")).alias("c"))
            .groupBy("username")
            .agg(F.sum("c").alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.join(contrib, "username", "left").select(
            "username",
            "deg",
            (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("old"),
        )
        new = reliable_checkpoint(spark, new) if (i + 1) % checkpoint_every == 0 else new.persist()
        stats = new.agg(
            F.sum(F.when(F.col("deg").isNull(), F.col("rank")).otherwise(0.0)).alias("dangling"),
            F.max(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
        ).first()
        if kept is not None:
            kept.unpersist()
        kept = new
        ranks = new.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tolerance:
            return ranks.select("username", "rank")
    raise RuntimeError(f"ranks still change by {stats['delta']:g} after {max_rounds} rounds")


def reciprocal_friends(friends: DataFrame) -> DataFrame:
    """Unordered pairs who list each other, smaller name first."""
    e = edges(friends)
    back = e.select(F.col("friend").alias("username"), F.col("username").alias("friend"))
    mutual = e.join(back, ["username", "friend"], "left_semi")
    return mutual.filter(F.col("username") < F.col("friend")).select(
        F.col("username").alias("user_a"), F.col("friend").alias("user_b")
    )


def friend_top_tracks(friends: DataFrame, listens: DataFrame, k: int = 3) -> DataFrame:
    """For each list owner, the k tracks its listed friends play most.

    Plays are counted per (listener, track) first. Each count then travels once to
    its track, with the numbers of the owners it counts for, and is added up there, so
    the many rows of owners and tracks are never shuffled. An owner's k-th total is
    at least the k-th count of any one friend; totals below that are dropped early.
    """
    track = ["artist", "title"]
    per_listener = listens.groupBy("username", *track).agg(F.count("*").alias("plays"))
    links = edges(friends).select(F.col("username").alias("name"), F.col("friend").alias("username"))
    names = number_rows(links.select("name").distinct(), [F.asc("name")], "owner").withColumn("owner", F.col("owner").cast("int"))
    links = links.join(names, "name").select("owner", "username")
    place = F.row_number().over(Window.partitionBy("username").orderBy(F.desc("plays")))
    kth = per_listener.select("username", "plays").withColumn("place", place).filter(F.col("place") <= k).filter(F.col("place") == k)
    least = links.join(kth, "username").groupBy("owner").agg(F.max("plays").alias("least"))

    sizes = links.groupBy("username").agg(F.ceil(F.count("*") / F.lit(OWNERS_PER_ROW)).alias("lists"))
    part = F.pmod(F.xxhash64("owner"), F.col("lists"))
    owner = F.struct("owner", F.coalesce("least", F.lit(0)).alias("least"))
    owners = links.join(least, "owner", "left").join(sizes, "username").groupBy("username", part.alias("part")).agg(F.collect_list(owner).alias("owners"))
    owners = owners.select("username", F.col("owners.owner"), F.col("owners.least"))  # two plain lists take less room

    # A set number of partitions: their size says little about the rows that the lists unfold to.
    partitions = int(listens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = per_listener.join(owners, "username").select(*track, "plays", "owner", "least").repartition(partitions, *track)
    shared = sent.select(*track, "plays", F.inline(F.arrays_zip("owner", "least"))).groupBy("owner", "least", *track).agg(F.sum("plays").alias("plays"))
    w = Window.partitionBy("owner").orderBy(F.desc("plays"), F.asc_nulls_first("artist"), F.asc_nulls_first("title"))
    ranked = shared.filter(F.col("plays") >= F.col("least")).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.join(names, "owner").select(F.col("name").alias("username"), F.col("rank").cast("int"), "artist", "title", "plays")
