"""Find near-duplicate embeddings with an inverted index of product-quantised vectors.

Vectors live in the coarse cell of their nearest centre, as codes of what is
left after subtracting it. A vector is compared with the cells whose border it
is close to: table lookups on the codes rule out most of a cell, and the exact
cosine of the rest decides. Equal vectors are merged first. A crowded cell gets
finer centres of its own; what stays crowded is split into blocks, and the
vectors compared with a block into slices, which are all searched apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.llm.tokens import mix
from tunetrail.operators.graph import connected_components
from tunetrail.sources.storage import reliable_checkpoint

#: Vectors that the index is fitted on, chosen by a hash; every vector is indexed.
SAMPLE_ROWS = 20_000
#: Vectors of one cell that one task searches.
BLOCK_ROWS = 2048
#: Vectors that one task compares with them.
SLICE_ROWS = 16384
#: How often crowded cells are divided, and into how many at most.
DIVISIONS, PARTS = 4, 64


@dataclass
class Index:
    """centres: of the cells. books: a codebook for each run of dimensions of the residuals."""

    centres: np.ndarray
    books: np.ndarray

    def homes(self, x: np.ndarray) -> np.ndarray:
        return _nearest(x, self.centres)

    def encode(self, x: np.ndarray, home: np.ndarray) -> np.ndarray:
        parts = np.split(x - self.centres[home], len(self.books), axis=1)
        return np.stack([_nearest(p, b) for p, b in zip(parts, self.books, strict=True)], axis=1).astype(np.uint8)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([b[codes[:, i]] for i, b in enumerate(self.books)], axis=1)

    def probes(self, x: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cells: each row's own cell and those whose border lies within ``reach``."""
        gap = (x**2).sum(1)[:, None] - 2 * x @ self.centres.T + (self.centres**2).sum(1)
        home = gap.argmin(1)
        norms = (self.centres**2).sum(1)
        apart = np.sqrt(np.maximum(norms[home][:, None] - 2 * self.centres[home] @ self.centres.T + norms, 1e-12))
        border = (gap - gap[np.arange(len(x)), home][:, None]) / (2 * apart)
        border[np.arange(len(x)), home] = 0
        return np.nonzero(border <= reach)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    norms = (centres**2).sum(1)
    return np.concatenate([np.zeros(0, np.int64), *((norms - 2 * x[at : at + 1024] @ centres.T).argmin(1) for at in range(0, len(x), 1024))])


def _cluster(x: np.ndarray, k: int, seed: int = 0, rounds: int = 12) -> np.ndarray:
    """k-means centres; an empty cluster keeps its centre."""
    centres = x[np.random.default_rng(seed).choice(len(x), k, replace=len(x) < k)].copy()
    for _ in range(rounds):
        home = _nearest(x, centres)
        size = np.bincount(home, minlength=k)
        total = np.zeros_like(centres)
        np.add.at(total, home, x)
        centres[size > 0] = total[size > 0] / size[size > 0, None]
    return centres


def fit_index(sample: np.ndarray, cells: int, subspaces: int = 8, codes: int = 64) -> Index:
    """An index fitted on unit vectors; dimensions are split into at most ``subspaces`` equal runs."""
    return _with_books(sample, _cluster(sample, cells), subspaces, codes)


def _with_books(sample: np.ndarray, centres: np.ndarray, subspaces: int = 8, codes: int = 64) -> Index:
    rest = sample - centres[_nearest(sample, centres)]
    runs = next(n for n in range(min(subspaces, sample.shape[1]), 0, -1) if sample.shape[1] % n == 0)
    return Index(centres, np.stack([_cluster(p, codes, i) for i, p in enumerate(np.split(rest, runs, axis=1))]))


def _unit(embedding: pa.Array | list) -> np.ndarray:
    x = np.array(embedding.to_pylist() if isinstance(embedding, pa.Array) else embedding, np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # no overflow in the squares
    return x / np.sqrt((x**2).sum(1, keepdims=True))


def near_vectors(vectors: DataFrame, least: float = 0.95, cells: int | None = None) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vectors (vec_id, embedding).

    Two rows link when the cosine of their embeddings is at least ``least``.
    n_links counts a row's links, component_id is the smallest vec_id reachable
    over links, and kept marks the rows with that vec_id. Embeddings that are
    null, empty, zero or hold a null or non-finite number link with nothing.
    Only embeddings of equal length are compared. No pair below the bound is
    linked; a pair above it is missed only if it lies across a cell border in an
    unusual direction. cells: by default one per 128 different vectors, up to 1024.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    sound = F.coalesce((F.size("embedding") > 0) & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = rows.withColumn("node", F.when(sound, F.xxhash64(F.transform("embedding", lambda v: v + 0.0))))
    same = reliable_checkpoint(spark, rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    links = None
    for width in sorted(r[0] for r in same.select(F.size("embedding")).distinct().collect()):
        found = _linked(same.where(F.size("embedding") == width), least, cells)
        links = found if links is None else links.unionByName(found)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = reliable_checkpoint(spark, links)
    others = links.groupBy("node").agg(F.sum("n_links").alias("others"))
    groups = connected_components(spark, links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = same.select("node", "copies").join(others, "node", "left").join(groups, "node", "left")
    rows = rows.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = rows.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return (
        rows.join(names, "component", "left")
        .select("vec_id", (F.coalesce("others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _linked(same: DataFrame, least: float, cells: int | None) -> DataFrame:
    """node, root and n_links: how many rows each vector links with in a block, and a member of its group there."""
    total = same.count()
    sample = _unit([r.embedding for r in same.orderBy(F.xxhash64("node"), "node").limit(SAMPLE_ROWS).select("embedding").collect()])
    index = fit_index(sample, cells or min(1024, max(1, total // 128)))
    far = np.sqrt(2 - 2 * least)  # distance of unit vectors at the bound
    reach = far * min(1.0, 3.5 / np.sqrt(sample.shape[1]))  # their difference seldom points more at a border
    counts = _counts(same, index, reach)
    for _ in range(DIVISIONS):
        if counts[0].max() <= BLOCK_ROWS:
            break
        index = _with_books(sample, _divide(same, index, counts[0]))
        counts = _counts(same, index, reach)
    dealt = _deal(same, index, reach, *counts)

    def search(group: pd.DataFrame) -> pd.DataFrame:
        x, node, copies = _unit(list(group["embedding"])), group["node"].to_numpy(), group["copies"].to_numpy()
        stored, asking = np.flatnonzero(group["own"].to_numpy()), np.flatnonzero(group["asks"].to_numpy())
        if not len(stored):
            return pd.DataFrame({"node": [], "root": [], "n_links": []})
        home = np.full(len(stored), group["cell"].iloc[0])
        codes = index.encode(x[stored], home)
        coded = index.decode(codes) + index.centres[home]
        error = np.sqrt(((x[stored] - coded) ** 2).sum(1))
        norms = (coded**2).sum(1)
        offset = x - index.centres[home[0]]
        root, n_links = np.arange(len(node)), np.zeros(len(node), np.int64)
        for at in range(0, len(asking), 256):
            asks = asking[at : at + 256]
            query = offset[asks]
            # distance from a query to a coded vector: table lookups, one for each part of the code
            gap = np.zeros((len(query), len(stored)))
            for i, (part, book) in enumerate(zip(np.split(query, len(index.books), axis=1), index.books, strict=True)):
                gap += (((part[:, None] - book[None]) ** 2).sum(2))[:, codes[:, i]]
            q, s = np.nonzero(gap <= (far + error + 1e-6) ** 2)
            exact = np.einsum("ij,ij->i", x[asks[q]], x[stored[s]]) >= least
            q, s = asks[q[exact]], stored[s[exact]]
            q, s = q[node[q] != node[s]], s[node[q] != node[s]]
            np.add.at(n_links, q, copies[s])
            for a, b in zip(q.tolist(), s.tolist(), strict=True):
                while root[a] != a:
                    root[a] = a = root[root[a]]
                while root[b] != b:
                    root[b] = b = root[root[b]]
                root[max(a, b)] = min(a, b)
        while (root[root] != root).any():
            root = root[root]
        linked = np.flatnonzero((n_links > 0) | (np.bincount(root, minlength=len(root))[root] > 1))
        return pd.DataFrame({"node": node[linked], "root": node[root[linked]], "n_links": n_links[linked]})

    return dealt.groupBy("cell", "block", "slice").applyInPandas(search, "node long, root long, n_links long")


def _counts(same: DataFrame, index: Index, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """For each cell, how many vectors live in it and how many are compared with it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(index.centres)), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                x = _unit(batch.column("embedding").slice(at, 1024))
                total += [np.bincount(c, minlength=total.shape[1]) for c in (index.homes(x), index.probes(x, reach)[1])]
        cell = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[0, cell]), pa.array(total[1, cell])], ["cell", "own", "asking"])

    counts = np.zeros((2, len(index.centres)), np.int64)
    for cell, own, asking in same.select("embedding").mapInArrow(count, "cell long, own long, asking long").groupBy("cell").agg(F.sum("own"), F.sum("asking")).collect():
        counts[:, cell] = own, asking
    return counts[0], counts[1]


def _divide(same: DataFrame, index: Index, sizes: np.ndarray) -> np.ndarray:
    """The centres, with those of crowded cells replaced by several that are fitted on a sample of the cell."""
    parts = np.where(sizes > BLOCK_ROWS, np.minimum(PARTS, -(-2 * sizes // BLOCK_ROWS)), 0)
    share = np.minimum(1.0, 32 * parts / np.maximum(sizes, 1))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = index.homes(_unit(batch.column("embedding")))
                drawn = np.flatnonzero(mix(batch.column("node").to_numpy().view(np.uint64)) / 2.0**64 < share[cell])
                yield pa.RecordBatch.from_arrays([pa.array(cell[drawn]), *batch.take(pa.array(drawn)).columns], ["cell", "node", "embedding"])

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        cell = int(group["cell"].iloc[0])
        return pd.DataFrame({"cell": cell, "centre": list(_cluster(_unit(list(group.sort_values("node")["embedding"])), int(parts[cell])))})

    drawn = same.select("node", "embedding").mapInArrow(draw, "cell long, node long, embedding array<double>")
    finer = sorted((r.cell, r.centre) for r in drawn.groupBy("cell").applyInPandas(fit, "cell long, centre array<double>").collect())
    if not finer:
        return index.centres
    return np.concatenate([np.delete(index.centres, list({cell for cell, _ in finer}), axis=0), np.array([centre for _, centre in finer])])


def _deal(same: DataFrame, index: Index, reach: float, sizes: np.ndarray, asking: np.ndarray) -> DataFrame:
    """Each vector in a block of its own cell (own), and in one slice of every block of the cells it probes (asks).

    A block's own vectors are in all its slices.
    """
    blocks, slices = -(-sizes // BLOCK_ROWS), np.maximum(1, -(-asking // SLICE_ROWS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                x, node = _unit(part.column("embedding")), part.column("node").to_numpy()
                home = index.homes(x)
                row, cell = index.probes(x, reach)
                block, each = _numbered(blocks[cell])
                row, cell = row[each], cell[each]
                piece = (node[row] >> 32) % slices[cell]
                own = (cell == home[row]) & (block == node[row] % np.maximum(blocks[cell], 1))
                other, stored = _numbered(slices[home])
                rest = other != (node[stored] >> 32) % slices[home[stored]]
                other, stored = other[rest], stored[rest]
                asks = np.r_[np.ones(len(row), bool), np.zeros(len(stored), bool)]
                keys = [np.r_[cell, home[stored]], np.r_[block, node[stored] % blocks[home[stored]]], np.r_[piece, other], np.r_[own, np.ones(len(stored), bool)], asks]
                row = np.r_[row, stored]
                for to in range(0, len(row), 8192):  # a vector may go to many blocks
                    out = part.take(pa.array(row[to : to + 8192]))
                    yield pa.RecordBatch.from_arrays([*(pa.array(k[to : to + 8192]) for k in keys), *out.columns], ["cell", "block", "slice", "own", "asks", *out.schema.names])

    return same.select("node", "copies", "embedding").mapInArrow(deal, "cell long, block long, slice long, own boolean, asks boolean, node long, copies long, embedding array<double>")


def _numbered(times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """0 to times - 1 for each entry, and the entry that each number belongs to."""
    each = np.repeat(np.arange(len(times)), times)
    return np.arange(len(each)) - (np.cumsum(times) - times)[each], each


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's links of cosine 0.95 and more, and its group."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
