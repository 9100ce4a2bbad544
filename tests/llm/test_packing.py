"""Packed pieces against the tokenizer itself."""

from __future__ import annotations

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from tunetrail.llm.packing import pack_documents, place_by_squares


def _path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_documents_tokens_and_sequences_have_no_gaps(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").limit(150)
    rows = [tuple(r) for r in docs.collect()]
    rows += [(5001, None), (5002, ""), (5003, "Σ ΟΔΟΣ it's 12 x\x1cy <|endoftext|> a<|b é z"), (5004, "word " * 9000), (None, "no id"), rows[0]]
    got = pack_documents(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, piece int").repartition(3), _path(), capacity=512).collect()
    tokenizer = Tokenizer.from_file(_path())
    want = []
    for i, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want += [(i, n, at, len(ids[at : at + 512]), crc32(np.array(ids[at : at + 512], "<u4").tobytes())) for n, at in enumerate(range(0, len(ids), 512))]
    assert sorted(map(repr, (tuple(r)[:5] for r in got))) == sorted(map(repr, want))
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= 512
    assert len(sequences) <= 1.05 * sum(r.length for r in got) / 512 + 2


def test_sum_of_squares_packs_tightly():
    lengths = np.random.default_rng(3).integers(1, 400, 3000)
    sequence, offset, room = place_by_squares(lengths, 1000)
    assert len(room) <= 1.01 * lengths.sum() / 1000 + 1
    assert np.array_equal(np.bincount(sequence, lengths).astype(int), 1000 - room)


def test_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), _path()).count() == 0
