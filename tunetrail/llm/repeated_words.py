"""Remove passages of words that an earlier document has, found with prefix-partitioned suffix trees.

The suffixes to compare are split by the words that they share (``repeats``)
into groups that fit in memory. Each group's suffix tree is grown from the root:
a node's suffixes are divided by their next words, which doubles the depth each
time, and a suffix that is alone in its node is a leaf and is followed no
further. Nodes that reach the full window with several suffixes are the
repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.llm.repeats import Repeats, covered, with_repeats
from tunetrail.llm.tokens import text_bytes, word_bounds, word_hashes


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    starts, ends, words = word_bounds(data, offsets)
    return word_hashes(data, starts, ends), words


def tree_nodes(tokens: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """The suffix tree's node at depth ``window`` for the suffix at each start; equal windows share a node.

    A node is named by one of its suffixes, so names never clash and a leaf is its own name.
    """
    node = np.unique(tokens, return_index=True, return_inverse=True)
    node = node[1][node[2]].astype(np.int64)
    inner = np.arange(len(tokens))  # suffixes that share their node
    depth = 1
    while depth < window:
        step = min(depth, window - depth)
        ended, inner = inner[inner + step >= len(tokens)], inner[inner + step < len(tokens)]
        parent, edge = node[inner], node[inner + step]
        node[ended] = ended  # only now, as their old names are edges of the others
        order = np.lexsort((edge, parent))
        inner, parent, edge = inner[order], parent[order], edge[order]
        new = np.ones(len(inner), bool)
        new[1:] = (parent[1:] != parent[:-1]) | (edge[1:] != edge[:-1])
        head = np.flatnonzero(new)
        child = np.cumsum(new) - 1
        node[inner] = inner[head[child]]
        inner = inner[np.diff(np.r_[head, len(inner)])[child] > 1]
        depth += step
    return node[starts]


def remove_repeated_words(docs: DataFrame, window: int = 50) -> DataFrame:
    """Drop every word inside a run of ``window`` words that also starts in a document with a smaller doc_id.

    docs needs doc_id and text; other columns are ignored. Returns doc_id,
    n_words, n_removed and kept_text (the kept words joined by one space), one
    row per row of docs. A null or empty text has no words and stays empty.
    Copies within one document, and rows that share a doc_id, do not count as
    earlier. A null doc_id is larger than all others.
    """
    rule = Repeats(_words, tree_nodes, window, max(1, window // 4), within=False)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, ranges in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("repeats").to_pylist(), strict=True):
                words = (text or b"").split()
                gone = covered(ranges, len(words), window)
                total.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(compress(words, ~gone) if removed[-1] else words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    found = with_repeats(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), rule)
    return found.select("doc_id", "text", "repeats").mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_words_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document an earlier document already has, and a digest of the rest."""
    kept = remove_repeated_words(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
