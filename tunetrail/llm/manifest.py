"""A Merkle manifest of a dataset: one digest that fixes every row, and proofs against it.

Rows are the leaves of one tree for each group, such as a language; the trees'
roots are the leaves of a tree on top. ``build_manifest`` stores all nodes.
``prove_rows`` proves any number of rows at once with one multiproof for each block of
leaves: the block works out which nodes it can't derive from its own leaves,
fetches those once, and unfolds every row's own proof from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tunetrail.operators.numbering import number_rows
from tunetrail.sources.storage import reliable_checkpoint

#: Children of a node, and levels and leaves of a block. A task holds one block at a time.
FANOUT, BLOCK_LEVELS = 8, 4
BLOCK = FANOUT**BLOCK_LEVELS
#: The number that the tree on top has among the trees.
TOP = -1

NODE = "tree long, level int, position long, width long, digest string"
WANTED = "of_tree long, of_block long, tree long, level int, position long"


@dataclass
class Manifest:
    """leaves: the given rows with tree, trees, size and position; nodes: the digests above them by tree, level and position."""

    leaves: DataFrame
    nodes: DataFrame


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 over the values: ``-`` for null, else the value's length in bytes, ``:`` and the value."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def combine(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def fold(digest: str, proof: list[tuple[str, str]]) -> str:
    """The root that follows from a row's digest and its proof: on each level, the siblings before it and those after it."""
    for before, after in proof:
        digest = combine([before, digest, after])
    return digest


def _raise(key: tuple, nodes: pa.Table) -> pa.Table:
    """The nodes on up to BLOCK_LEVELS levels above a block of neighbours."""
    nodes = nodes.sort_by("position")
    tree, level, at, width = (nodes.column(c)[0].as_py() for c in ("tree", "level", "position", "width"))
    digests, found = nodes.column("digest").to_pylist(), []
    for _ in range(BLOCK_LEVELS):
        if width == 1:
            break
        digests = [combine(digests[i : i + FANOUT]) for i in range(0, len(digests), FANOUT)]
        level, at, width = level + 1, at // FANOUT, -(-width // FANOUT)
        found += [(tree, level, at + i, width, d) for i, d in enumerate(digests)]
    return pa.table([list(c) for c in zip(*found, strict=True)], schema=_arrow(NODE))


def _arrow(schema: str) -> pa.Schema:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (c.split() for c in schema.split(", "))])


def _grow(nodes: DataFrame, widest: int, folder: str) -> DataFrame:
    """Store and return the nodes above ``nodes``, BLOCK_LEVELS levels at a time; the widest tree has ``widest`` of them."""
    spark, level = nodes.sparkSession, 0
    everything = spark.createDataFrame([], NODE)
    while widest > 1:
        path = f"{folder}/above={level}"
        blocks = nodes.where((F.col("level") == level) & (F.col("width") > 1)).groupBy("tree", F.floor(F.col("position") / BLOCK))
        blocks.applyInArrow(_raise, NODE).write.parquet(path)
        nodes = spark.read.parquet(path)
        everything = everything.union(nodes)
        level, widest = level + BLOCK_LEVELS, -(-widest // BLOCK)
    return everything


def build_manifest(rows: DataFrame, group: str, order: str, folder: str) -> Manifest:
    """Store the trees over ``rows``, which need ``leaf`` (see ``row_digest``), in the new folder ``folder``.

    Leaves follow each other by ``order``, nulls first, and rows with the same
    value by their digest; repeated rows are leaves of their own. Trees follow
    each other by ``group``; rows with a null group form the first tree. Other
    columns stay, but tree, trees, size and position are replaced. Without rows
    there are no leaves and no nodes.
    """
    spark = rows.sparkSession
    row = F.struct(*[F.col(c) for c in rows.columns if c not in ("tree", "trees", "size", "position")])
    rows.select(row.alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), "leaf").write.parquet(f"{folder}/rows")
    rows = number_rows(spark.read.parquet(f"{folder}/rows"), [F.col("group").asc_nulls_first(), F.col("order").asc_nulls_first(), F.col("leaf")], "place")
    trees = rows.groupBy(F.col("group").alias("of_group")).agg(F.min("place").alias("first"), F.count("*").alias("size"))
    trees = number_rows(trees, [F.col("of_group").asc_nulls_first()], "number", count_name="trees")
    placed = rows.join(trees, F.col("group").eqNullSafe(F.col("of_group")))
    placed.select("row.*", (F.col("number") - 1).alias("tree"), "trees", "size", (F.col("place") - F.col("first")).alias("position")).write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")

    widest = leaves.agg(F.max("size").alias("size"), F.max("trees").alias("trees")).first()
    level_0 = leaves.select("tree", F.lit(0).alias("level"), "position", F.col("size").alias("width"), F.col("leaf").alias("digest"))
    nodes = level_0.union(_grow(level_0, widest.size or 0, f"{folder}/nodes"))
    roots = nodes.where("width = 1").select(F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("position"), F.lit(widest.trees).cast("long").alias("width"), "digest")
    return Manifest(leaves, nodes.union(roots).union(_grow(roots, widest.trees or 0, f"{folder}/top")))


def _levels(tree: int, size: int, trees: int, positions: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Tree, level, width and the distinct places there of everything from some leaves up to the root."""
    for tree, width, positions in ((tree, size, np.unique(positions)), (TOP, trees, np.array([tree]))):
        level = 0
        while True:
            yield tree, level, width, positions
            if width == 1:
                break
            level, width, positions = level + 1, -(-width // FANOUT), np.unique(positions // FANOUT)


def _siblings(positions: np.ndarray, width: int) -> np.ndarray:
    """The places of the given nodes' siblings that are not among the nodes themselves."""
    runs = (np.unique(positions // FANOUT)[:, None] * FANOUT + np.arange(FANOUT)).ravel()
    return np.setdiff1d(runs[runs < width], positions, assume_unique=True)


def _missing(key: tuple, leaves: pa.Table) -> pa.Table:
    """The coordinates of the nodes that a block needs and can't derive from its leaves."""
    of_tree, of_block = (k.as_py() for k in key)
    size, trees = leaves.column("size")[0].as_py(), leaves.column("trees")[0].as_py()
    levels = _levels(of_tree, size, trees, leaves.column("position").to_numpy())
    found = [(of_tree, of_block, tree, level, int(p)) for tree, level, width, at in levels if width > 1 for p in _siblings(at, width)]
    return pa.table([[row[i] for row in found] for i in range(5)], schema=_arrow(WANTED))


def prove_rows(manifest: Manifest, rows: DataFrame, presented: str = "leaf", with_proof: bool = False) -> DataFrame:
    """``rows`` with their proofs, and with the root that follows from the digest in column ``presented``.

    rows are any leaves of the manifest, with more columns if wanted. Adds
    subroot, root, proof_sha256 (over all siblings, from the leaf up), folded_root
    and verified, whether that is the root; columns of these names are replaced.
    ``with_proof`` adds ``proof``, for ``fold``. A null digest is folded as an empty one.
    """
    added = ["subroot", "root", "proof_sha256", "folded_root", "verified", "proof"]
    rows, block = rows.drop(*added), F.floor(F.col("position") / BLOCK)
    wanted = rows.select("tree", "size", "trees", "position").groupBy("tree", block).applyInArrow(_missing, WANTED)
    wanted = reliable_checkpoint(rows.sparkSession, wanted)
    levels = [r.level for r in wanted.select("level").distinct().collect()]  # one small number for each level of the tallest tree
    fetched = wanted.join(manifest.nodes.where(F.col("level").isin(levels)), ["tree", "level", "position"]).select("of_tree", "of_block", "tree", "level", "position", "digest")

    schema = StructType([*rows.schema]).add("subroot", "string").add("root", "string").add("proof_sha256", "string").add("folded_root", "string").add("verified", "boolean")
    if with_proof:
        schema = schema.add("proof", ArrayType(StructType().add("before", "string").add("after", "string")))

    def unfold(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
        tree, size, trees = (leaves.column(c)[0].as_py() for c in ("tree", "size", "trees"))
        known = dict(zip(zip(*(fetched.column(c).to_pylist() for c in ("tree", "level", "position")), strict=True), fetched.column("digest").to_pylist(), strict=True))
        positions, digests = leaves.column("position").to_pylist(), leaves.column("leaf").to_pylist()
        known.update({(tree, 0, p): d for p, d in zip(positions, digests, strict=True)})
        around: dict[tuple[int, int, int], tuple[str, str]] = {}  # what stands before and after each node in its run
        for on, level, width, own in _levels(tree, size, trees, leaves.column("position").to_numpy()):
            if width == 1:
                if on == tree:
                    subroot = known[TOP, 0, tree] = known[tree, level, 0]
                continue
            for run in np.unique(own // FANOUT).tolist():
                first = run * FANOUT
                digests = [known[on, level, p] for p in range(first, min(first + FANOUT, width))]
                known[on, level + 1, run] = combine(digests)
                around.update({(on, level, first + i): ("".join(digests[:i]), "".join(digests[i + 1 :])) for i in range(len(digests))})
        root = known[TOP, max(level for on, level, *_ in known if on == TOP), 0]
        proofs = []
        for position in positions:
            proof = []
            for on, at in ((tree, position), (TOP, tree)):
                level = 0
                while (on, level, at) in around:
                    proof.append(around[on, level, at])
                    level, at = level + 1, at // FANOUT
            proofs.append(proof)
        folded = [fold(d or "", p) for d, p in zip(leaves.column(presented).to_pylist(), proofs, strict=True)]
        columns = [[subroot] * len(folded), [root] * len(folded), [combine([d for pair in p for d in pair]) for p in proofs], folded, [f == root for f in folded]]
        if with_proof:
            columns.append(pa.array([[{"before": b, "after": a} for b, a in p] for p in proofs], pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))))
        return pa.table([*leaves.columns, *columns], names=schema.names)

    return rows.groupBy("tree", block).cogroup(fetched.groupBy("of_tree", "of_block")).applyInArrow(unfold, schema)
