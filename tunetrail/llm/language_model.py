"""Score texts with a context-tree-weighted model of their bytes, learned from the corpus.

A byte is eight binary decisions. Each has Krichevsky-Trofimov estimates for the
last 0 to CONTEXT bytes before it, and context-tree weighting mixes them by how
well each depth would have coded the corpus. The result depends on a byte and
its context only, so the model is a table with one row for each such run of
bytes (a gram), and grows with the corpus.

Texts are dealt into blocks. A block asks for each of its distinct grams and
words once, whatever their number there, and scores its texts with the answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunetrail.llm.tokens import word_bounds, word_hashes
from tunetrail.sources.storage import run_dir

#: Bytes of context, and of those the ones that all tasks know a table for: at most 2**24 nodes, far fewer in any text.
CONTEXT, TOP = 5, 2
#: Bytes of text in a block, and in one step of a task.
BLOCK_BYTES, STEP_BYTES = 32 << 20, 1 << 20
#: Stands before and after each text.
END = b"\n"
#: Keys of grams are positive, those of words negative; this one is a text's end.
END_KEY = -1


def _steps(texts: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Keys of all grams and of all words of some texts at a time, and where each text's begin.

    Texts are read as lower-case (A-Z) words, one space apart, and an end. A
    gram's key holds its context, the latest byte first, and then the byte itself.
    """
    rows, size = [], 0
    for i, text in enumerate(texts):
        text = (text.as_py() or "").encode()
        rows.append(END * CONTEXT + b" ".join(text.lower().split()) + END)
        size += len(rows[-1])
        if size < STEP_BYTES and i < len(texts) - 1:
            continue
        data = np.frombuffer(b"".join(rows), np.uint8)
        offsets = np.cumsum([0, *map(len, rows)])
        grams = data[CONTEXT:].astype(np.int64)
        for back in range(1, CONTEXT + 1):
            grams |= data[CONTEXT - back : -back].astype(np.int64) << 8 * (CONTEXT + 1 - back)
        real = np.ones(len(data), bool)
        real[(offsets[:-1, None] + np.arange(CONTEXT)).ravel()] = False
        starts, ends, first = word_bounds(data, offsets)
        yield grams[real[CONTEXT:]], offsets[:-1] - CONTEXT * np.arange(len(rows)), word_hashes(data, starts, ends).view(np.int64) | np.int64(-(2**63)), first
        rows, size = [], 0


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and how often they occur, or their added counts."""
    if not len(keys):
        return keys, keys
    if counts is not None:
        order = np.argsort(keys, kind="stable")  # fast on runs that are sorted already
        keys, counts = keys[order], counts[order]
    else:
        keys = np.sort(keys)
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.diff(np.r_[first, len(keys)]) if counts is None else np.add.reduceat(counts, first)


def _ask(texts: pa.Table) -> pa.Table:
    """A block's distinct keys with their number in texts to learn from."""
    found = []
    for learns in (True, False):
        part = texts.filter(pc.equal(texts.column("learns"), learns))
        for grams, _, words, first in _steps(pc.struct_field(part.column("doc"), "text").cast(pa.string())) if part.num_rows else ():
            for keys in (grams, words, np.full(len(first) - 1, END_KEY)):
                keys, counts = _counted(keys)
                found.append((keys, counts * learns))
            if len(found) > 12:  # keep distinct keys only
                found = [_counted(*map(np.concatenate, zip(*found, strict=True)))]
    keys, counts = _counted(*map(np.concatenate, zip(*found, strict=True)))
    return pa.table([pa.array(keys), pa.repeat(texts.column("block")[0], len(keys)), pa.array(counts)], names=["key", "block", "n"])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, eight steps further up, where it is exact to 12 digits."""
    z = x + 8
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) - np.log(np.prod([x + i for i in range(8)], axis=0))


def _code_length(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The logarithm of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _weigh(zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The weighted probability (as a logarithm) of nodes, and the weight of their own estimate; ``deeper`` is the sum over their children."""
    own = _code_length(zeros, ones)
    if deeper is None:
        return own, np.ones(len(own))
    both = np.logaddexp(own, deeper) - np.log(2)
    return both, np.exp(own - np.log(2) - both)


def _subtrees(keys: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each bit of the last byte of sorted grams, what the contexts longer than TOP know.

    Yields each gram's node at depth TOP, whether the bit is 1, the probability that the bit is 1 (nan where no such context was learned), and,
    for each distinct node at depth TOP + 1, that node at depth TOP, zeros,
    ones and weighted probability.
    """
    for bit in range(8):
        one = (keys >> (7 - bit)) & 1
        prefix = (keys & 255) >> (8 - bit)
        deeper = chance = None
        for depth in range(CONTEXT, TOP, -1):
            # the same context and first bits share a node; grams in order of their keys are not in order of shorter nodes
            node = (keys >> 8 * (CONTEXT + 1 - depth)) << bit | prefix
            nodes, where = np.unique(node, return_inverse=True)
            ones, every = np.bincount(where, counts * one), np.bincount(where, counts)
            if deeper is not None:
                child, value = deeper
                parent = np.searchsorted(nodes, (child >> (8 + bit)) << bit | (child & ((1 << bit) - 1)))
                deeper = np.bincount(parent, value, len(nodes))
            weighted, weight = _weigh(every - ones, ones, deeper)
            estimate = np.where(every > 0, (ones + 0.5) / (every + 1), np.nan)[where]
            weight = weight[where]
            chance = estimate if chance is None else np.where(np.isnan(chance), estimate, weight * estimate + (1 - weight) * chance)
            deeper = nodes, weighted
        shorter = [(n >> (8 + bit)) << 8 | 1 << bit | (n & ((1 << bit) - 1)) for n in (node, nodes)]
        yield shorter[0], one, chance, shorter[1], every - ones, ones, weighted


def _top(nodes: pa.Table) -> tuple[np.ndarray, ...]:
    """For nodes (context of TOP bytes, then 1 and the first bits) with zeros, ones and the sum over their children: how to finish a probability.

    Returns node, share of the longer contexts, what the shorter ones
    add, and the probability where no longer context was learned.
    """
    node, zeros, ones, deeper = (nodes.column(c).to_numpy() for c in ("node", "zeros", "ones", "deeper"))
    levels, at, where = [], node, np.arange(len(node))
    for depth in range(TOP, -1, -1):
        weighted, weight = _weigh(zeros, ones, deeper)
        levels.append(((ones + 0.5) / (zeros + ones + 1), weight, zeros + ones > 0, where))
        if depth:
            shorter, up = np.unique((at >> 16) << 8 | (at & 255), return_inverse=True)
            zeros, ones, deeper = (np.bincount(up, v, len(shorter)) for v in (zeros, ones, weighted))
            at, where = shorter, up[where]
    share, adds, alone = np.ones(len(node)), np.zeros(len(node)), np.full(len(node), np.nan)
    for estimate, weight, seen, where in levels:
        estimate, weight, seen = estimate[where], weight[where], seen[where]
        alone = np.where(np.isnan(alone), np.where(seen, estimate, np.nan), weight * estimate + (1 - weight) * alone)
        share, adds = share * (1 - weight), adds * (1 - weight) + weight * estimate
    return node, share, adds, np.where(np.isnan(alone), 0.5, alone)


def learn_grams(grams: DataFrame, groups: int) -> DataFrame:
    """The logarithm (base 10) of each gram's probability, from its key and count n; grams that never occurred need a row with n 0.

    Tasks get all grams with the same last TOP + 1 bytes of context, at most 2**24 rows for each.
    """
    spark = grams.sparkSession
    grouped = grams.groupBy(F.pmod(F.xxhash64(F.shiftright("key", 8 * (CONTEXT - TOP))), F.lit(groups)))

    def summarise(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        parts = [p[3:] for p in _subtrees(rows.column("key").to_numpy(), rows.column("n").to_numpy())]
        return pa.table([np.concatenate(c) for c in zip(*parts, strict=True)], names=["node", "zeros", "ones", "deeper"])

    nodes = grouped.applyInArrow(summarise, "node long, zeros double, ones double, deeper double")
    # at most 255 * 2**16 rows, whatever the corpus
    top = spark.sparkContext.broadcast(_top(nodes.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "deeper")]).orderBy("node").toArrow()))

    def finish(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        keys = rows.column("key").to_numpy()
        known, share, adds, alone = top.value
        total = np.zeros(len(keys))
        for node, one, chance, *_ in _subtrees(keys, rows.column("n").to_numpy()):
            at = np.searchsorted(known, node)
            chance = np.where(np.isnan(chance), alone[at], adds[at] + share[at] * chance)
            total += np.log10(np.where(one, chance, 1 - chance))
        return pa.table([keys, total], names=["key", "value"])

    return grouped.applyInArrow(finish, "key long, value double")


def score_texts(docs: DataFrame, learns: str) -> DataFrame:
    """docs with the model's and a word-frequency model's log10 probability of each text.

    docs needs doc_id, text and the boolean column ``learns``: whether to learn
    from a row (null: no). Adds n_tokens, n_known, train_tokens, base_score,
    score and bits_per_byte, and replaces columns of these names. Tokens are the
    words and an end; a null text is empty. Rows may repeat; each is scored, and
    learned from, on its own.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "language-model")
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string"))).alias("bytes")).first().bytes or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    texts = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(learns), F.lit(False)).alias("learns"), block.alias("block"))

    texts.groupBy("block").applyInArrow(_ask, "key long, block int, n long").write.parquet(f"{folder}/asked")
    asked = spark.read.parquet(f"{folder}/asked")
    asked.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    words = counts.where("key < 0")
    known = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count_if(F.col("n") > 0).alias("words")).first()
    values = learn_grams(counts.where("key >= 0"), blocks).union(words.select("key", F.col("n").cast("double")))
    answers = asked.select("key", "block").join(values, "key")

    schema = StructType([*docs.schema])
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("train_tokens", "long"), ("base_score", "double"), ("score", "double"), ("bits_per_byte", "double")):
        schema = schema.add(name, kind)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys, values = pd.Index(answers.column("key").to_numpy()), answers.column("value").to_numpy()
        look_up = lambda wanted: values[keys.get_indexer(wanted)]
        (ends,) = look_up([END_KEY])
        found = []
        for grams, gram_starts, words, first in _steps(pc.struct_field(texts.column("doc"), "text").cast(pa.string())):
            rows, n_words = len(gram_starts), np.diff(first)
            owner, counts = np.repeat(np.arange(rows), n_words), look_up(words)
            base = np.bincount(owner, np.log10(counts + 1), rows) + np.log10(ends + 1) - (n_words + 1) * np.log10(known.tokens + known.words + 1)
            total = np.add.reduceat(look_up(grams), gram_starts)
            n_bytes = np.diff(np.r_[gram_starts, len(grams)])
            n_known = np.bincount(owner, counts > 0, rows).astype(np.int64) + (ends > 0)
            found.append((n_words + 1, n_known, np.full(rows, known.tokens), base, total, -total * np.log2(10) / n_bytes))
        columns = texts.column("doc").combine_chunks().flatten()
        return pa.table([*columns, *map(np.concatenate, zip(*found, strict=True))], names=schema.names)

    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema)


def held_out_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents by a model that learns from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", (~held_out).alias("learns"))
    scored = score_texts(docs, "learns")
    return scored.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
