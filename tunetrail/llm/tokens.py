"""Vectorised text helpers for Arrow batches: words, hashes and pieces of bounded size.

An Arrow string column already holds all its texts as one run of bytes with
offsets, so the helpers work on that run with NumPy and never loop over
characters, words or documents in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: ASCII white space that separates words: space and 0x09 to 0x0D.
SPACES = b" \t\n\x0b\x0c\r"
#: Bytes of text that one NumPy step handles, whatever the size of the Arrow batch.
STEP_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
#: A random odd 64-bit value for each byte, and odd multipliers for positions.
BYTE_VALUES = _RANDOM.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array in one array, and the n + 1 offsets of its texts; a null is an empty text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def row_steps(batch: pa.RecordBatch, column: str = "text", step: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of whole rows with about ``step`` bytes of text each; a longer text is a slice of its own."""
    ends = text_bytes(batch.column(column))[1]
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + step, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of the texts, and n + 1 offsets: which words belong to which text."""
    solid = np.zeros(len(data) + 1, bool)
    solid[:-1] = ~_IS_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    begins[offsets[:-1]] = solid[offsets[:-1]]  # a text's first word starts there, whatever precedes it
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(solid[:-1] & (~solid[1:] | begins[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, optionally with A-Z as a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    total = np.zeros(len(starts), np.uint64)
    powers = np.cumprod(np.r_[np.uint64(1), np.full(int(lengths.max()), _FACTORS[0], np.uint64)])
    if lengths.max() <= 64:  # column by column: the i-th byte of every word that has one
        left = np.arange(len(starts))
        for i in range(int(lengths.max())):
            left = left[lengths[left] > i]
            byte = data[starts[left] + i]
            total[left] += BYTE_VALUES[_LOWER[byte] if lower else byte] * powers[i]
    else:  # words of any length: powers by position inside the word, summed over each word
        where = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
        value = BYTE_VALUES[_LOWER[data] if lower else data] * powers[np.minimum(where, len(powers) - 1)]
        sums = np.r_[np.uint64(0), np.cumsum(value, dtype=np.uint64)]
        total = sums[ends] - sums[starts]
    return mix(total + lengths.astype(np.uint64))


def token_values(tokens: np.ndarray) -> np.ndarray:
    """Hashed tokens as they are, bytes as their random values."""
    return BYTE_VALUES[tokens] if tokens.dtype == np.uint8 else tokens


def run_hashes(tokens: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` consecutive tokens (bytes or hashes), by doubling the length covered."""
    if len(tokens) < length:
        return np.zeros(0, np.uint64)
    tokens = token_values(tokens)
    covered, level, value = 1, 0, tokens
    while covered < length:
        ahead = min(covered, length - covered)
        value = value[: len(value) - ahead] + value[ahead:] * _FACTORS[1 + 2 * level + (ahead != covered)]
        covered, level = covered + ahead, level + 1
    return mix(value)
