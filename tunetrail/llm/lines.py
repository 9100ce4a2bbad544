"""Drop lines that many documents share, such as menus, footers and licence notes.

Lines are exploded to hashes of their normalised form, documents are counted per
hash, and each document is put together again from the lines that stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.llm.tokens import SPACES


def _line_keys(lines: list[bytes], min_chars: int) -> list[bytes | None]:
    """A 128-bit hash of each normalised line, or None where it is too short to count."""
    keys: list[bytes | None] = []
    for line in lines:
        line = line.strip(SPACES).lower()  # of bytes: A-Z only
        long = len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars)
        keys.append(blake2b(line, digest_size=16).digest() if long else None)
    return keys


def drop_common_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """Drop each line found in at least ``min_docs`` documents, except in the document with the largest doc_id.

    Lines are compared without outer ASCII white space and with A-Z as a-z;
    those of fewer than ``min_chars`` code points always stay. docs needs doc_id
    and text. Returns docs with n_lines, n_dropped and kept_text, which replace
    columns of the same name. A null or empty text is one empty line.
    Rows that share a doc_id count as one document; a null doc_id is larger than
    all others.
    """
    docs = docs.drop("n_lines", "n_dropped", "kept_text")
    out = docs.schema.add("n_lines", "long").add("n_dropped", "long").add("kept_text", "string")
    docs = docs.select(F.struct("*").alias("doc"), F.col("text").cast("string").alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("ordinal"))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ordinals, found = [], []
            for ordinal, text in zip(batch.column("ordinal").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                keys = {k for k in _line_keys((text or b"").split(b"\n"), min_chars) if k}
                found += keys
                ordinals += [ordinal] * len(keys)
            halves = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()), pa.array(ordinals, pa.int64())], ["high", "low", "ordinal"])

    lines = docs.select("ordinal", "text").mapInArrow(explode, "high long, low long, ordinal long").distinct()
    common = lines.groupBy("high", "low").agg(F.count("*").alias("n_docs"), F.max("ordinal").alias("last")).where(F.col("n_docs") >= min_docs)
    dropped = lines.join(common, ["high", "low"]).where("ordinal < last").groupBy("ordinal").agg(F.collect_list(F.struct("high", "low")).alias("common"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, gone, kept = [], [], []
            for text, common in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("common").to_pylist(), strict=True):
                lines = (text or b"").split(b"\n")
                total.append(len(lines))
                if common:
                    unwanted = {np.array([k["high"], k["low"]]).tobytes() for k in common}
                    lines = [line for line, key in zip(lines, _line_keys(lines, min_chars), strict=True) if key not in unwanted]
                gone.append(total[-1] - len(lines))
                kept.append(b"\n".join(lines))
            yield pa.RecordBatch.from_arrays([*batch.column("doc").flatten(), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], out.names)

    return docs.join(dropped, "ordinal", "left").select("doc", F.col("doc.text").cast("string").alias("text"), "common").mapInArrow(keep, out)


def common_lines_dropped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many lines of each document many others share, and a digest of the text without them."""
    kept = drop_common_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
