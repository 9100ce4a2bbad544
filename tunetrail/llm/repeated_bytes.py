"""Remove byte strings that occur earlier in the corpus, found with suffix arrays sorted in two stages.

The strings to compare are split by the bytes that they share (``repeats``)
into blocks that fit in memory. In each block only the suffixes that are smaller
than their successor are sorted directly; one scan over the buckets of first
bytes puts all others in place. Neighbours in the finished array with a common
prefix of the full window are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.llm.repeats import Repeats, covered, with_repeats
from tunetrail.llm.tokens import text_bytes


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes of ``data`` in the order of their first ``depth`` bytes."""
    n = len(data)
    padded = np.r_[data, np.zeros(depth, np.uint8)]
    change = np.flatnonzero(np.r_[data[1:] != data[:-1], True])
    run_end = change[np.searchsorted(change, np.arange(n))]  # the last byte of the run of equal bytes
    smaller = (run_end < n - 1) & (data < padded[run_end + 1])
    direct = np.flatnonzero(smaller)
    strings = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(strings).view(f"S{depth}").ravel(), kind="stable")]
    # each bucket: first the suffixes larger than their successor, then those sorted directly
    edges = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n and not smaller[n - 1]:
        waiting[data[n - 1]].append(np.array([n - 1]))  # its successor is the empty suffix, the smallest
    done = []
    for byte in range(256):
        front = np.concatenate([*waiting[byte], np.zeros(0, np.int64)]).astype(np.int64)
        bucket = [front]
        while len(front):  # runs of this byte lead from one suffix of the bucket to the next
            front = front[front > 0] - 1
            front = front[data[front] == byte]
            bucket.append(front)
        whole = np.concatenate([*bucket, direct[edges[byte] : edges[byte + 1]]])
        done.append(whole)
        before = whole[whole > 0] - 1
        before = before[(data[before] > byte) & ~smaller[before]]
        first = data[before]
        before = before[np.argsort(first, kind="stable")]
        bounds = np.searchsorted(data[before], np.arange(257))
        for larger in np.flatnonzero(np.diff(bounds)):
            waiting[larger].append(before[bounds[larger] : bounds[larger + 1]])
    return np.concatenate(done)


def equal_strings(data: np.ndarray, starts: np.ndarray, window: int) -> np.ndarray:
    """A label for the string of ``window`` bytes at each start, equal exactly for equal strings."""
    asked = np.full(len(data), -1)
    asked[starts] = np.arange(len(starts))
    order = suffix_array(data, window)
    order = order[asked[order] >= 0]
    same = np.zeros(len(order), bool)
    same[1:] = True
    for at in range(0, window, 8):  # common prefix with the neighbour before, eight bytes at a time
        left = np.flatnonzero(same)
        part = np.arange(at, min(at + 8, window))
        same[left] = (data[order[left, None] + part] == data[order[left - 1, None] + part]).all(axis=1)
    label = np.empty(len(starts), np.int64)
    label[asked[order]] = np.cumsum(~same)
    return label


def remove_repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """Drop every byte inside a ``window``-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same
    one. docs needs doc_id and text; other columns are ignored. Returns doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs) and kept_bytes (binary: a
    cut may fall inside a character), one row per row of docs. A null text is
    empty. Rows that share a doc_id compare by position alone, so exact repeats
    of a row get the same result. A null doc_id is larger than all others.
    """
    rule = Repeats(text_bytes, equal_strings, window, max(1, window // 6), within=True)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, spans, kept = [], [], [], []
            for text, ranges in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("repeats").to_pylist(), strict=True):
                text = text or b""
                gone = covered(ranges, len(text), window) if ranges else np.zeros(0, bool)
                total.append(len(text))
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(np.r_[0, gone.view(np.int8)]) == 1).sum()))
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if removed[-1] else text)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (total, removed, spans)), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    found = with_repeats(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), rule)
    return found.select("doc_id", "text", "repeats").mapInArrow(keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")


def repeated_bytes_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes of each document occur earlier in the corpus, and a digest of the rest."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
