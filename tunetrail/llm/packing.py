"""Pack tokenized documents into training sequences of a fixed length.

Only lengths matter for packing, so texts are reduced to their pieces' lengths
and checksums first. Pieces are dealt over tasks at random and each task packs
its own by the sum-of-squares rule; the sequences that a round leaves partly
empty are opened again and packed by fewer tasks in the next.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.llm.tokens import row_steps

#: Words whose ids a Python worker remembers; those not met for longest go first.
REMEMBERED_WORDS = 1_000_000
#: Characters that may part words while they are learned; the first with a token of its own does.
MARKS = "■●|^~"
#: Latin letters (but İ, which turns into two characters in lower case) and a punctuation mark.
WORD_AND_MARK = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+[.,;:!?]")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that looks neither across white space nor from letters to a punctuation mark.

    Texts repeat their words far more often than they bring new ones, so each
    word is tokenized once and remembered as little-endian 32-bit ids.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = next(c for c in MARKS if len(self._encode(c)) == 1)
        self.mark_id = self._encode(self.mark)[0]
        suffix, vocabulary = self.tokenizer.model.end_of_word_suffix, self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        # 0x1C to 0x1F are white space to Python, but not to the tokenizer
        split = [None if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split() for text in texts]
        met = set().union(*filter(None, split))
        new = [w for w in met if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED_WORDS // 2:
            self.known, self.older, new = {}, self.known, list(met)
        self.known.update((w, self.older[w]) for w in new if w in self.older)
        new = [w for w in new if w not in self.older]
        ended = [w for w in new if WORD_AND_MARK.fullmatch(w)]
        parts = {part for w in ended for part in (w[:-1], w[-1])}
        self._learn([w for w in parts.union(new).difference(ended) if w not in self.known])
        self.known.update((w, self.known[w[:-1]] + self.known[w[-1]]) for w in ended)
        for text, words in zip(texts, split, strict=True):
            yield self._encode(text).tobytes() if words is None else b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: list[str]) -> None:
        """Tokenize many words in one call: letters alone end where a token ends a word, others at a mark between them."""
        letters = [w for w in words if w.isalpha()]
        mixed = [w for w in words if not w.isalpha() and "<|" not in w and self.mark not in w]
        for at in range(0, len(letters), 1000):
            some = letters[at : at + 1000]
            ids = self._encode(" ".join(some))
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(some):
                self._remember(some, ids, np.r_[0, ends[:-1]], ends)
            else:  # letters that the tokenizer parts
                mixed += some
        for at in range(0, len(mixed), 1000):
            some = mixed[at : at + 1000]
            ids = self._encode(f" {self.mark} ".join([*some, ""]))
            ends = np.flatnonzero(ids == self.mark_id)
            self._remember(some, ids, np.r_[0, ends[:-1] + 1], ends)
        for word in words:
            if word not in self.known:
                self.known[word] = self._encode(word).tobytes()

    def _remember(self, words: list[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        found = ids.tobytes()
        self.known.update((w, found[a:b]) for w, a, b in zip(words, (4 * starts).tolist(), (4 * ends).tolist(), strict=True))


_TOKENIZERS: dict[str, WordTokenizer] = {}


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """The pieces of every document: its token ids and ``end_id``, cut after each ``capacity`` tokens.

    Returns doc_id, piece (from 0), start, length and the CRC-32 of the piece's
    little-endian 32-bit ids. A null text is empty: a piece of ``end_id`` alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _TOKENIZERS:
            _TOKENIZERS[tokenizer] = WordTokenizer(tokenizer)
        ids_of, end = _TOKENIZERS[tokenizer].ids, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for step in row_steps(batch):
                texts = [text or "" for text in step.column("text").to_pylist()]
                for doc_id, ids in zip(step.column("doc_id").to_pylist(), ids_of(texts), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, crc32(part)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def place_by_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, and the room left in each sequence.

    Lengths are placed from the longest on. Each goes where the sum over all
    gaps of (open sequences with that gap) squared becomes smallest, which keeps
    gaps of every size in stock; a tie goes to the tightest gap.
    """
    stock = np.zeros(capacity + 1, np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    room: list[int] = []
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        change = np.where(stock[length:] > 0, stock[: capacity + 1 - length] - stock[length:], np.iinfo(np.int64).max)
        if change[0] < np.iinfo(np.int64).max:
            change[0] = -stock[length] - 1  # a full sequence is no longer open
        gap = int(change.argmin()) + length
        if change[gap - length] <= stock[capacity - length]:
            number = open_at[gap].pop()
            stock[gap] -= 1
        else:
            number, gap = len(room), capacity
            room.append(capacity)
        sequence[i], offset[i] = number, capacity - gap
        room[number] = gap - length
        if room[number]:
            stock[room[number]] += 1
            open_at[room[number]].append(number)
    return sequence, offset, np.array(room, np.int64)


def pack_pieces(pieces: DataFrame, capacity: int = 4096, rounds: tuple[int, ...] = (1, 16)) -> DataFrame:
    """``pieces`` with sequence_id and offset, in as few sequences of at most ``capacity`` tokens as the rule finds.

    rounds: each round packs with the session's shuffle partitions divided by
    this number. All rounds but the last pass on what lies in sequences less
    than 99 % full.
    """
    spark = pieces.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def pack(number: int, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            kept = [b for b in batches if b.num_rows]
            if not kept:
                return
            table = pa.Table.from_batches(kept)
            done = table.filter(pa.compute.is_valid(table.column("sequence_id")))
            yield from done.to_batches()
            table = table.filter(pa.compute.is_null(table.column("sequence_id"))).sort_by([(c, "ascending") for c in ("length", "doc_id", "piece", "ids_crc32")])
            if not table.num_rows:
                return
            sequence, offset, room = place_by_squares(table.column("length").to_numpy(), capacity)
            # round, task and number within the task: no two tasks give the same id
            open_again = np.zeros(len(table), bool) if last else (room > capacity // 100)[sequence]
            ids = (np.int64(number) << 60) + (np.int64(_partition()) << 36) + sequence
            columns = {"sequence_id": pa.array(ids, mask=open_again), "offset": pa.array(offset, mask=open_again)}
            for name, column in columns.items():
                table = table.set_column(table.schema.get_field_index(name), name, column)
            yield from table.to_batches()

        return run

    packed = pieces.withColumn("sequence_id", F.lit(None).cast("long")).withColumn("offset", F.lit(None).cast("long"))
    for number, divisor in enumerate(rounds):
        # packed rows stay spread over all partitions' worth of keys; open ones meet in fewer
        tasks = max(1, partitions // divisor)
        key = F.when(F.col("sequence_id").isNull(), F.pmod(F.xxhash64("doc_id", "piece", F.lit(number)), F.lit(tasks))).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(partitions)))
        packed = packed.repartition(partitions, key).mapInArrow(pack(number, number == len(rounds) - 1), packed.schema)
    return packed


def _partition() -> int:
    from pyspark import TaskContext

    return TaskContext.get().partitionId()


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize docs (doc_id, text) and pack them; see ``tokenize_pieces`` and ``pack_pieces``.

    Other columns are ignored; repeated rows are packed as often as they occur.
    tokenizer: the file of a tokenizer with word ends, which drops white space.
    """
    return pack_pieces(tokenize_pieces(docs, tokenizer, capacity, end_id), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces with their place in training sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)
