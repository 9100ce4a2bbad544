"""Join documents whose word shingles overlap, as a T-occurrence search over inverted lists.

Two documents of Jaccard similarity t share at least T = t * size of the larger
one's shingles, so they still share one when T - 1 of a document's lists are set
aside. The search sets the longest lists aside: each document is filed under its
rarest shingles only, those short lists are merged, and a candidate found there
is probed by binary search in the rest. Documents with equal shingles count as
one throughout.

Groups of thousands of near copies never emit all their pairs. In a list, a
document is first paired with its next few neighbours, which already connects
most of a group. Only documents of long lists that are then still in another
group than the list's majority are compared with all its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.llm.tokens import mix, row_steps, run_hashes, text_bytes, word_bounds, word_hashes
from tunetrail.operators.graph import connected_components
from tunetrail.sources.storage import reliable_checkpoint

#: Shingle frequencies are added up in this many counters, which the driver holds: 4 MB.
COUNTERS = 1 << 20
#: Rows that the counters of one task are sent in.
CHUNKS = 256
#: Members of a list with which each member is paired at first.
NEIGHBOURS = 4
#: Least bits of a set's parity map; a larger set has a bit for each shingle, rounded up to a power of two.
PARITY_BITS = 1024
#: Bytes that are kept of each shingle's hash to compare two sets.
HASH_BYTES = 5
#: Bits of the map that rules out most rows nobody asks for before they are shuffled: 4 MB, whatever the corpus.
ASKED_BITS = 1 << 25

DESCRIBED = ["doc_id", "ordinal", "tag", "node", "size", "parity", "chunk", "counts"]


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct runs of ``words`` words, A-Z as a-z; a shorter text is one run."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_bounds(data, offsets)
    hashes = word_hashes(data, starts, ends, lower=True)
    runs = run_hashes(hashes, words)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        found = runs[a : b - words + 1] if b - a >= words else run_hashes(hashes[a:b], b - a) if b > a else runs[:0]
        found = np.sort(found)
        sets.append(found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found)
    return sets


def _needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a document of this size shares with any partner."""
    return -(-percent * size // 100)


def _node(found: np.ndarray) -> int:
    """A hash of a whole set; it stands for all documents with these shingles."""
    return int(mix(np.array([found.sum() + np.uint64(len(found))]) ^ np.bitwise_xor.reduce(mix(found)))[0].view(np.int64))


def _parity(found: np.ndarray) -> list[int]:
    """For each of many classes of shingles, whether the set holds an odd number of them.

    Two maps differ in no more bits than their sets differ in shingles.
    """
    bits = max(PARITY_BITS, 1 << (len(found) - 1).bit_length()) if len(found) else PARITY_BITS
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _as_short(parity: str, other: str) -> Column:
    """A parity map that is twice as long as the other, folded to its length: the parities of merged classes add up."""
    half = F.size(other)
    folded = F.zip_with(F.slice(parity, F.lit(1), half), F.slice(parity, half + 1, half), lambda x, y: x.bitwiseXOR(y))
    return F.when(F.size(parity) == 2 * half, folded).otherwise(F.col(parity))


def _may_link(percent: int) -> Column:
    """Whether the sizes and parity maps of two sets still allow the similarity asked for."""
    maps = F.zip_with(_as_short("a_parity", "b_parity"), _as_short("b_parity", "a_parity"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.coalesce(F.aggregate(maps, F.lit(0), lambda total, n: total + n), F.lit(0))  # null: lengths too far apart to compare
    both = F.col("a_size") + F.col("b_size")
    sizes = 100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size")
    return sizes & ((100 + percent) * (both - differing) >= 2 * percent * both)


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Node and size of each document, and at the end how often each counter's shingles occur in this task."""
    counters = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        node, size, parity = [], [], []
        for step in row_steps(batch):
            sets = shingle_sets(step.column("text"), words)
            counters += np.bincount((np.concatenate(sets) >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
            node += [_node(s) if len(s) else None for s in sets]
            size += map(len, sets)
            parity += map(_parity, sets)
        columns = [batch.column("doc_id"), batch.column("ordinal"), batch.column("tag"), pa.array(node, pa.int64()), pa.array(size, pa.int64()), pa.array(parity, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(node), pa.int32()), pa.nulls(len(node), pa.list_(pa.int32()))], DESCRIBED)
    if counters.any():
        blank = [*[pa.nulls(CHUNKS, pa.int64())] * 5, pa.nulls(CHUNKS, pa.list_(pa.int64()))]
        counts = pa.array(np.minimum(counters, 2**31 - 1).astype(np.int32).reshape(CHUNKS, -1).tolist(), pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([*blank, pa.array(range(CHUNKS), pa.int32()), counts], DESCRIBED)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts"), strict=True):
            total[chunk] = total.get(chunk, 0) + counts.values.to_numpy().astype(np.int64)
    if total:
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([t.tolist() for t in total.values()], pa.list_(pa.int64()))], ["chunk", "counts"])


def _file(batches: Iterator[pa.RecordBatch], words: int, percent: int, frequency: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each of a document's rarest shingles, as many as it takes to share one with any partner."""
    for batch in batches:
        token, node, size, seen = [np.zeros(0, np.uint64)], [], [], set()
        for step in row_steps(batch):
            for found in shingle_sets(step.column("text"), words):
                if not len(found) or (name := _node(found)) in seen:
                    continue
                seen.add(name)
                short = len(found) - _needed(len(found), percent) + 1
                rank = (frequency[(found >> np.uint64(44)).astype(np.int64)] << np.uint64(44)) | (found & np.uint64((1 << 44) - 1))
                token.append(found[np.argpartition(rank, short - 1)[:short]])
                node.append(np.full(short, name))
                size.append(np.full(short, len(found)))
        none = np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(token).view(np.int64)), *(pa.array(np.concatenate([none, *x])) for x in (node, size))], ["token", "node", "size"])


def _merge(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbours in each list (a, b), and the members of lists that have more pairs (token, a, size)."""
    kept = [b for b in batches if b.num_rows]
    if not kept:
        return
    token, node, size = (np.concatenate([b.column(c).to_numpy() for b in kept]) for c in ("token", "node", "size"))
    order = np.lexsort((node, size, token))  # one order for all lists, so that a group's lists give the same pairs
    token, node, size = token[order], node[order], size[order]
    new = np.r_[True, (token[1:] != token[:-1]) | (node[1:] != node[:-1])]  # copies in several batches
    token, node, size = token[new], node[new], size[new]
    pairs = [np.zeros((0, 2), np.int64)]
    for ahead in range(1, NEIGHBOURS + 1):
        at = np.flatnonzero(token[ahead:] == token[:-ahead])
        if not len(at):
            break
        a, b = at, at + ahead
        at = np.flatnonzero(100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b]))
        pairs.append(np.unique(np.sort(np.stack([node[a[at]], node[b[at]]], axis=1), axis=1), axis=0))
    found = np.unique(np.concatenate(pairs), axis=0)
    _, place, count = np.unique(token, return_inverse=True, return_counts=True)
    long = count[place] > NEIGHBOURS + 1
    yield pa.RecordBatch.from_arrays([pa.nulls(len(found), pa.int64()), pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy()), pa.nulls(len(found), pa.int64())], ["token", "a", "b", "size"])
    yield pa.RecordBatch.from_arrays([pa.array(token[long]), pa.array(node[long]), pa.nulls(long.sum(), pa.int64()), pa.array(size[long])], ["token", "a", "b", "size"])


def _pack_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for step in row_steps(batch):
            packed = [np.ascontiguousarray(s.view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES :]).tobytes() for s in shingle_sets(step.column("text"), words)]
            yield pa.RecordBatch.from_arrays([step.column("node"), pa.array(packed, pa.binary())], ["node", "shingles"])


def _unpack_set(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // HASH_BYTES, 8), np.uint8)
    wide[:, 8 - HASH_BYTES :] = np.frombuffer(packed, np.uint8).reshape(-1, HASH_BYTES)
    return wide.view(np.uint64).ravel()


def _probe(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs that share enough: the smaller set's shingles are looked up in the larger by binary search."""
    for batch in batches:
        linked = []
        for mine, theirs in zip(batch.column("mine"), batch.column("theirs"), strict=True):
            small, large = sorted((_unpack_set(mine.as_py()), _unpack_set(theirs.as_py())), key=len)
            shared = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
            linked.append(100 * shared >= percent * (len(small) + len(large) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _maybe_asked(rows: DataFrame, asked: DataFrame, *key: str) -> DataFrame:
    """The rows whose key may be in asked: all that are, and few others while the bit map is sparse."""
    slot = F.pmod(F.xxhash64(*key), F.lit(ASKED_BITS)) + 1  # the bit maps count from 1
    bits = asked.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "bucket")
    return found.where(F.getbit(byte, place.bitwiseAND(7).cast("int")) == 1).select(rows.columns)


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets no link connects yet; the others cannot change a group."""
    for side in "ab":
        pairs = pairs.join(groups.select(F.col("node").alias(side), F.col("component").alias(f"{side}_group")), side, "left")
    return pairs.where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")).select("a", "b")


def _components(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """doc_id, ordinal, tag, size and component of every row; component is null for a text without words.

    ordinal is doc_id with null as the largest, and tag a hash of the text.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs = docs.withColumn("ordinal", F.coalesce("doc_id", F.lit(2**63 - 1))).withColumn("tag", F.xxhash64("text"))
    described = reliable_checkpoint(spark, docs.mapInArrow(lambda it: _describe(it, words), "doc_id long, ordinal long, tag long, node long, size long, parity array<long>, chunk int, counts array<int>"))
    counts = described.where("chunk is not null").select("chunk", "counts").repartition("chunk").mapInArrow(_add_counts, "chunk int, counts array<long>").collect()
    if not counts:
        return described.select("doc_id", "ordinal", "tag", "size", F.col("node").alias("component"))
    frequency = np.concatenate([r.counts for r in sorted(counts)]).astype(np.uint64)
    frequency = np.minimum(frequency * np.uint64((1 << 20) - 1) // max(frequency.max(), np.uint64(1 << 20)) if frequency.max() >= 1 << 20 else frequency, np.uint64((1 << 20) - 1))
    described = described.where("chunk is null")

    filed = docs.select("text").mapInArrow(lambda it: _file(it, words, percent, frequency), "token long, node long, size long")
    merged = reliable_checkpoint(spark, filed.repartition("token").mapInArrow(lambda it: _merge(it, percent), "token long, a long, b long, size long"))
    one = described.where("node is not null").groupBy("node").agg(F.min(F.struct("ordinal", "tag")).alias("one"), F.first("size").alias("size"), F.first("parity").alias("parity"))
    sides = [one.select(*(F.col(c).alias(f"{side}_{c}" if c != "node" else side) for c in ("node", "size", "parity"))) for side in "ab"]

    def links(pairs: DataFrame) -> DataFrame:
        known = _maybe_asked(sets, pairs.select(F.explode(F.array("a", "b")).alias("node")), "node")
        both = pairs.join(known.select(F.col("node").alias("a"), F.col("shingles").alias("mine")), "a").join(known.select(F.col("node").alias("b"), F.col("shingles").alias("theirs")), "b")
        return reliable_checkpoint(spark, both.select("a", "b", "mine", "theirs").mapInArrow(lambda it: _probe(it, percent), "a long, b long"))

    pairs = merged.where("token is null").select("a", "b").distinct()
    pairs = reliable_checkpoint(spark, pairs.join(sides[0], "a").join(sides[1], "b").where(_may_link(percent)).select("a", "b"))
    long = merged.where("token is not null").select("token", F.col("a").alias("node"))
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).unionByName(long.select("node")).distinct().join(one, "node").select("node", "one.*")
    asked = reliable_checkpoint(spark, asked)
    texts = _maybe_asked(docs, asked, "ordinal", "tag").join(asked, ["ordinal", "tag"]).dropDuplicates(["ordinal", "tag"])  # repeated rows, already side by side
    sets = reliable_checkpoint(spark, texts.select("node", "text").mapInArrow(lambda it: _pack_sets(it, words), "node long, shingles binary"))
    found = links(reliable_checkpoint(spark, pairs.groupBy("b").agg(F.min("a").alias("a"))))  # one pair a set connects most of each group
    groups = connected_components(spark, found)
    pairs = reliable_checkpoint(spark, _between_groups(pairs, groups))
    if not pairs.isEmpty():
        found = found.unionByName(links(pairs))
        groups = connected_components(spark, found)
    if not long.isEmpty():
        long = long.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        long = reliable_checkpoint(spark, long)
        largest = long.groupBy("token", "component").count().groupBy("token").agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
        apart = long.join(largest, "token").where("component <> largest").select("token", F.col("node").alias("a"), F.col("component").alias("a_component")).join(sides[0], "a")
        rest = long.select("token", F.col("node").alias("b"), F.col("component").alias("b_component")).join(sides[1], "b")
        crossing = (F.col("apart.token") == F.col("rest.token")) & (F.col("a_component") != F.col("b_component")) & _may_link(percent)
        pairs = apart.alias("apart").join(rest.alias("rest"), crossing)
        pairs = reliable_checkpoint(spark, pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        if not pairs.isEmpty():
            groups = connected_components(spark, found.unionByName(links(pairs)))
    return described.join(groups, "node", "left").select("doc_id", "ordinal", "tag", "size", F.coalesce("component", "node").alias("component"))


def similar_groups(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of docs (doc_id, text); other columns are ignored.

    A document's set holds its distinct runs of ``words`` words, split at ASCII
    white space, with A-Z as a-z; a shorter text is one run, and a text without
    words has none and links with nothing. Two documents link when their sets'
    Jaccard similarity is at least ``percent`` %. component_id is the smallest
    doc_id reachable over links, its own included; a null doc_id is larger than
    all others.
    """
    rows = _components(docs, percent, words)
    names = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(names, "component", "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """docs without near copies: of each group, one row of the smallest doc_id stays, with all its columns.

    Rows that share a doc_id, or have none, are told apart by their text. Texts
    without words are in no group, so all of them stay.
    """
    text = F.col("text").cast("string")
    rows = _components(docs, percent, words).where("component is not null")
    first = rows.groupBy("component").agg(F.min(F.struct("ordinal", "tag")).alias("first")).select(F.col("first.ordinal").alias("first_of_group"), F.col("first.tag").alias("first_text"))
    named = docs.withColumns({"first_of_group": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)), "first_text": F.xxhash64(text)})
    kept = named.join(first, ["first_of_group", "first_text"]).dropDuplicates(["first_of_group", "first_text"]).select(docs.columns)
    return kept.unionByName(docs.where(~F.coalesce(text.rlike(r"[^ \t-\r]"), F.lit(False))))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-copy group of every document, at a Jaccard similarity of 80 % of its five-word shingles."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
