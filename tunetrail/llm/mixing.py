"""Mix sources to target weights from fixed-length blocks of words.

Each source's documents are laid end to end and cut into blocks. Every output
shard draws how many blocks it takes of each source; the source's slots, counted
over all shards, are mapped to its blocks by a pseudorandom permutation, a new
one for each pass over the source. Documents get their share by joining the
blocks' indexes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetrail.llm.tokens import mix, row_steps, text_bytes, word_bounds
from tunetrail.sources.storage import reliable_checkpoint

#: Parts that a source's documents are laid out in, so that no task holds a whole source.
PARTS = 4096
TAKES = "rank int, block long, times long"


def with_sizes(docs: DataFrame) -> DataFrame:
    """docs with ``size``: the words of text, separated by ASCII white space; null has none."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
            yield pd.Series(np.concatenate([np.zeros(0, np.int64), *(np.diff(word_bounds(*text_bytes(s.column("text")))[2]) for s in row_steps(batch))]))

    return docs.withColumn("size", F.pandas_udf(count, "long")("text"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """rank, source, source_size and target of every source.

    Sources by code point, null last, take ``weights`` in turn and share the
    total of all sizes by them. No target exceeds ``most`` times its source's
    size; the excess is shared again by weight. Sources sorted by the share at
    which they reach that bound are bounded up to some point, which gives the
    final targets at once. The table has a row per source and is small.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    by_share = Window.orderBy("full_at", "rank")
    before, after = by_share.rowsBetween(Window.unboundedPreceding, -1), by_share.rowsBetween(0, Window.unboundedFollowing)
    sources = (
        sources.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.col("rank") % len(weights) + 1))
        .withColumn("full_at", F.lit(most) * F.col("source_size") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum(F.lit(most) * F.col("source_size")).over(before), F.lit(0.0)))
        .withColumn("share", F.col("left") / F.sum("weight").over(after))
        # the first source that stays below its bound sets the share of all sources after it
        .withColumn("share", F.min(F.when(F.col("share") <= F.col("full_at"), F.struct("full_at", "rank", "share"))).over(everything)["share"])
    )
    return sources.select("rank", "source", "source_size", F.least(F.lit(most) * F.col("source_size"), F.col("weight") * F.col("share")).alias("target"))


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """``index`` under a pseudorandom permutation of range(size) for each key: four Feistel rounds, repeated until inside."""
    half = (np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2))).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    value, left = index.astype(np.uint64), np.arange(len(index))
    while len(left):
        a, b = value[left] >> half[left], value[left] & low[left]
        for turn in range(4):
            a, b = b, a ^ (mix(b + key[left] * np.uint64(4) + np.uint64(turn)) & low[left])
        value[left] = (a << half[left]) | b
        left = left[value[left] >= size[left].astype(np.uint64)]
    return value.astype(np.int64)


def _draw_shards(spark: SparkSession, sources: pd.DataFrame, n_blocks: np.ndarray, shard_blocks: int, seed: int) -> DataFrame:
    """shard, rank and blocks: how many blocks each output shard takes of each source, which has ``n_blocks`` by rank.

    A source's blocks hold fewer words on average than a full one, as its last is
    cut short. Its draws are spread evenly over the shards from a random start, so
    that over all shards they miss its target by less than a block.
    """
    ranks = sources["rank"].to_numpy()
    slots = sources["target"].to_numpy(np.float64) * n_blocks[ranks] / np.maximum(sources["source_size"].to_numpy(np.float64), 1)
    total = int(np.ceil(slots.sum()))
    begin = np.random.default_rng(seed).random(len(ranks))[ranks]

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                before, after = (np.floor(slots * (min(s * shard_blocks, total) / total) + begin) for s in (shard, shard + 1))
                yield pd.DataFrame({"shard": shard, "rank": ranks, "blocks": (after - before).astype(np.int64)})

    return spark.range(-(-total // shard_blocks)).mapInPandas(draw, "shard long, rank int, blocks long")


def _lay_out(keys: DataFrame) -> DataFrame:
    """keys (rank, ordinal, row, size, copies) with ``start``: their place among the words of their source."""
    keys = keys.withColumn("part", F.pmod(F.xxhash64("ordinal"), F.lit(PARTS)))
    totals = keys.groupBy("rank", "part").agg(F.sum(F.col("size") * F.col("copies")).alias("words"))
    totals = totals.select("rank", "part", (F.sum("words").over(Window.partitionBy("rank").orderBy("part")) - F.col("words")).alias("offset"))
    within = Window.partitionBy("rank", "part").orderBy("ordinal", "row")
    start = F.sum(F.col("size") * F.col("copies")).over(within) - F.col("size") * F.col("copies")
    return keys.withColumn("start", start).join(totals, ["rank", "part"]).withColumn("start", F.col("start") + F.col("offset"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, block: int = 64, shard_blocks: int = 1 << 16, seed: int = 0) -> DataFrame:
    """docs with size, source_size, target and ``takes``: the ranges of its words that the mix holds.

    docs needs doc_id, text and source; columns named like an added one are
    replaced. size counts the words of text, null as none. ``takes`` is an array
    of (start, length, times), null where the mix takes nothing; no word is
    taken more than ``most`` times. The same rows and seed give the same mix.
    Rows equal in doc_id, source and text are taken alike. The driver reads the
    table of sources, which has one row for each.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "source_size", "target", "takes", "rank", "ordinal", "row")
    docs = docs.withColumns({"ordinal": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)), "row": F.xxhash64("doc_id", "text")})
    # words are counted once; everything below but the last join works on these few numbers
    keys = reliable_checkpoint(spark, with_sizes(docs.select("source", "ordinal", "row", "text")).drop("text"))
    targets = source_targets(keys, weights, most)
    sources = targets.toPandas()
    named = F.broadcast(spark.createDataFrame([tuple(r) for r in sources.itertuples(index=False)], "rank int, source string, source_size long, target double").withColumnRenamed("source", "name"))
    keys = keys.join(named, F.col("source").eqNullSafe(F.col("name"))).groupBy("rank", "source_size", "target", "ordinal", "row", "size").agg(F.count("*").alias("copies"))
    n_blocks = np.ceil(sources.sort_values("rank")["source_size"].to_numpy(np.float64) / block).astype(np.int64)

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rank, first, blocks in zip(batch["rank"], batch["first"], batch["blocks"], strict=True):
                turn, index = np.divmod(np.arange(first, first + blocks), n_blocks[rank])
                turn, index = turn[turn < most], index[turn < most]
                key = mix(turn.astype(np.uint64) + np.uint64(rank * most + (seed << 32)))
                found, times = np.unique(permute(index, np.full(len(index), n_blocks[rank]), key), return_counts=True)
                yield pd.DataFrame({"rank": np.int32(rank), "block": found, "times": times})

    first = F.sum("blocks").over(Window.partitionBy("rank").orderBy("shard")) - F.col("blocks")
    slots = _draw_shards(spark, sources, n_blocks, shard_blocks, seed).withColumn("first", first).where("blocks > 0").repartition("shard", "rank")
    taken = slots.mapInPandas(take, TAKES).groupBy("rank", "block").agg(F.sum("times").alias("times"))
    last = F.floor((F.col("start") + F.col("size") - 1) / block)
    pieces = (
        _lay_out(keys.where("size > 0").drop("source_size", "target"))
        .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), last)))
        .join(taken.hint("merge"), ["rank", "block"])  # far larger than its plan's estimate, which Spark would broadcast
        .withColumn("from", F.greatest(F.col("start"), F.col("block") * block))
        .withColumn("length", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block) - F.col("from"))
    )
    piece = F.struct((F.col("from") - F.col("start")).alias("start"), "length", "times")
    takes = pieces.groupBy("rank", "ordinal", "row").agg(F.sort_array(F.collect_list(piece)).alias("takes"))
    found = keys.drop("copies").join(takes, ["rank", "ordinal", "row"], "left")
    docs = docs.join(named.select("rank", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    return docs.join(found, ["rank", "ordinal", "row"]).drop("rank", "ordinal", "row")


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The rows of a mix: each document's taken words as texts, a row for each time around, with its other columns.

    ``mixed`` comes from ``mix_sources``. Neighbouring ranges keep the text
    between them; others are joined by a line break.
    """
    mixed = mixed.where("takes is not null").drop("size", "source_size", "target")
    schema = mixed.drop("takes").schema

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for step in row_steps(batch):
                rows, texts = [], []
                data, offsets = text_bytes(step.column("text"))
                starts, ends, words = word_bounds(data, offsets)
                raw = data.tobytes()
                for i, takes in enumerate(step.column("takes").to_pylist()):
                    for turn in range(max(t["times"] for t in takes)):
                        parts: list[list[int]] = []
                        for t in (t for t in takes if t["times"] > turn):
                            if parts and parts[-1][1] == t["start"]:
                                parts[-1][1] += t["length"]
                            else:
                                parts.append([t["start"], t["start"] + t["length"]])
                        rows.append(i)
                        texts.append(b"\n".join(raw[starts[words[i] + a] : ends[words[i] + b - 1]] for a, b in parts).decode())
                out = step.drop_columns(["takes"]).take(pa.array(rows, pa.int64()))
                yield out.set_column(out.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return mixed.mapInArrow(write, schema)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2 and 3 takes."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source"))
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda total, t: total + t["length"] * t["times"])
    return mixed.select("doc_id", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).alias("taken"))
