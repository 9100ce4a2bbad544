"""Find every run of ``window`` tokens that also starts at an earlier place of the corpus.

Shared core of the word and byte substring de-duplication. Comparing every
window of the corpus would shuffle each text many times over, so windows are
compared in two exact steps:

1. Each window is owned by its *anchor*, the ``gram``-token piece of it with the
   smallest hash. Equal windows have equal anchors, and neighbouring windows
   mostly share one, so a document is a short list of *segments* (the windows of
   one anchor). One row of hashes per segment meets its equals in a shuffle.
   A segment whose content was seen earlier is all repeated; one whose anchor
   occurs nowhere else is all new.
2. Only segments whose anchor occurs with other surroundings are left. Their
   tokens go to the anchor's partition, where an index (a suffix tree or a
   suffix array, given by the caller) groups equal windows.

Hot content never gathers in one task: equal segments are merged before the
shuffle, and an anchor with many different surroundings is dealt out by the
content of its single windows instead, as two hashes of which each task sends
one copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetrail.llm.tokens import mix, row_steps, run_hashes, token_values

NEW, SHARED, HOT, REPEATED = range(4)
#: Different surroundings of an anchor within one batch from which it is dealt out by window.
HOT_CONTEXTS = 64
#: Tokens that one index holds.
BLOCK_TOKENS = 1 << 21
_PLACE = np.uint64((1 << 24) - 1)

#: texts -> hashed tokens and n + 1 offsets of the texts among them
Tokenize = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
#: tokens, window starts, window -> a label per start, equal exactly for equal windows
Index = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat.

    tokenize: turns texts into hashed tokens. index: labels equal windows.
    window: tokens of a window. gram: tokens of an anchor. within: whether a
    window also repeats an earlier one of its own document.
    """

    tokenize: Tokenize
    index: Index
    window: int
    gram: int
    within: bool


def with_repeats(docs: DataFrame, rule: Repeats) -> DataFrame:
    """``docs`` (doc_id, text) with ``ordinal``, ``tag`` and ``repeats``: packed ranges of window starts that repeat.

    ``ordinal`` is doc_id with null as the largest; ``tag`` tells rows of one doc_id with different texts apart.
    ``repeats`` is null where nothing repeats; see ``unpack``.
    """
    docs = docs.select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(2**63 - 1)).cast("long").alias("ordinal"), F.xxhash64("text").bitwiseAND((1 << 16) - 1).alias("tag")
    )
    segments = docs.select("text", "ordinal", "tag").mapInArrow(lambda it: _segments(it, rule), "route long, content long, ordinal long, tag long, range long")
    judged = segments.repartition("route").mapInArrow(lambda it: _judge(it, rule), "ordinal long, tag long, range long")
    # with doc_id, which is not needed here, and keys that cannot be null, both joins read one shuffle of the texts
    shared = _join(docs, judged).where("ranges is not null").select("doc_id", "text", "ordinal", "tag", "ranges")
    pieces = shared.mapInArrow(lambda it: _pieces(it, rule), "route long, ordinal long, tag long, range long, tokens binary")
    found = pieces.repartition("route").mapInArrow(lambda it: _compare(it, rule), "ordinal long, tag long, range long")
    return _join(docs, found).withColumnRenamed("ranges", "repeats")


def _join(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    ranges = ranges.groupBy("ordinal", "tag").agg(F.collect_set("range").alias("ranges"))
    return docs.join(ranges, ["ordinal", "tag"], "left")


def pack(start: np.ndarray, count: np.ndarray, kind: np.ndarray | int) -> np.ndarray:
    """A range of window starts and its kind in one integer: 36 bits, 25 bits, 2 bits."""
    return (start << 27) | (count << 2) | kind


def unpack(ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return ranges >> 27, (ranges >> 2) & 0x1FFFFFF, ranges & 3


def covered(ranges: list[int] | None, n_tokens: int, window: int) -> np.ndarray:
    """Which of a document's tokens lie in a repeated window."""
    edge = np.zeros(n_tokens + 1, np.int64)
    if ranges is not None and len(ranges):
        start, count, _ = unpack(np.asarray(ranges, np.int64))
        np.add.at(edge, start, 1)
        np.add.at(edge, start + count + window - 1, -1)
    return np.cumsum(edge[:-1]) > 0


def _first(*keys: np.ndarray) -> np.ndarray:
    """Whether a row of sorted keys differs from the row before."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def _as_long(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64) if x.dtype == np.uint64 else x


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(_as_long(v)) for k, v in columns.items()})


def _gather(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """The rows of one shuffle partition."""
    kept = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(kept).combine_chunks() if kept else None


def _columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(n).to_numpy() for n in names]


def cut_segments(tokens: np.ndarray, offsets: np.ndarray, rule: Repeats) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, text number, first window start and number of windows of each segment."""
    found = []
    size = 1 << 17  # windows a step; small arrays stay in the processor's cache
    last_start = np.repeat(offsets[1:], np.diff(offsets)) - rule.window
    for at in range(0, len(tokens) - rule.window + 1, size):
        part = tokens[at : at + size + rule.window - 1]
        grams, windows = run_hashes(part, rule.gram), run_hashes(part, rule.window)
        least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        span, reach = 1, rule.window - rule.gram + 1
        while span < reach:
            ahead = min(span, reach - span)
            least = np.minimum(least[: len(least) - ahead], least[ahead:])
            span += ahead
        owner = (least & _PLACE).astype(np.int64)
        places = np.arange(at, at + len(windows))
        whole = places <= last_start[at : at + len(windows)]
        start = np.flatnonzero(_first(owner, last_start[at : at + len(windows)], whole))
        stop = np.r_[start[1:], len(windows)]
        start, stop = start[whole[start]], stop[whole[start]]
        content = mix(windows[start] * np.uint64(3) + windows[stop - 1] + (stop - start).astype(np.uint64))
        found.append((grams[owner[start]], content, start + at, stop - start))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    anchor, content, start, count = map(np.concatenate, zip(*found, strict=True))
    text = np.searchsorted(offsets, start, "right") - 1
    return anchor, content, text, start - offsets[text], count


def _segments(batches: Iterator[pa.RecordBatch], rule: Repeats) -> Iterator[pa.RecordBatch]:
    """A row per segment; what the batch itself settles goes on under a route of its own."""
    for batch in batches:
        parts = []
        for step in row_steps(batch):
            anchor, content, text, start, count = cut_segments(*rule.tokenize(step.column("text")), rule)
            ordinal, tag = (step.column(c).to_numpy()[text] for c in ("ordinal", "tag"))
            parts.append((anchor.view(np.int64), content.view(np.int64), ordinal, tag, start, count))
        if not parts:
            continue
        anchor, content, ordinal, tag, start, count = map(np.concatenate, zip(*parts, strict=True))
        order = np.lexsort((start, ordinal, content, anchor))
        anchor, content, ordinal, tag, start, count = (x[order] for x in (anchor, content, ordinal, tag, start, count))
        new = _first(anchor, content)
        kind = np.where(_later(new, ordinal, start, rule), REPEATED, NEW)
        group = np.cumsum(_first(anchor)) - 1
        contexts = np.cumsum(new)
        contexts -= contexts[np.flatnonzero(_first(anchor))][group]  # 0 for an anchor's first content
        many = np.bincount(group, new) >= HOT_CONTEXTS if len(group) else np.zeros(0, bool)
        hot = many[group] & (kind == NEW)
        kind[hot] = HOT
        settled = (kind == REPEATED) | hot & (contexts > 0)
        route = np.where(settled, mix(np.arange(len(anchor), dtype=np.uint64) + np.uint64(len(anchor))).view(np.int64), anchor)
        # a settled row carries no content, so that it meets nothing under its route
        yield _batch(route=route, content=np.where(settled, 0, content), ordinal=ordinal, tag=tag, range=pack(start, count, kind))


def _later(new: np.ndarray, ordinal: np.ndarray, start: np.ndarray, rule: Repeats) -> np.ndarray:
    """In rows sorted by content, document and place: whether equal content came earlier."""
    if not len(new):
        return new
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    later = ordinal > ordinal[head]
    return later | (ordinal == ordinal[head]) & (start > start[head]) if rule.within else later


def _judge(batches: Iterator[pa.RecordBatch], rule: Repeats) -> Iterator[pa.RecordBatch]:
    """Of all segments with the same anchor: which repeat, and which must be compared window by window."""
    table = _gather(batches)
    if table is None:
        return
    route, content, ordinal, tag, ranges = _columns(table, "route", "content", "ordinal", "tag", "range")
    done = content == 0
    yield _batch(ordinal=ordinal[done], tag=tag[done], range=ranges[done])
    route, content, ordinal, tag, ranges = (x[~done] for x in (route, content, ordinal, tag, ranges))
    start, count, kind = unpack(ranges)
    order = np.lexsort((start, ordinal, content, route))
    route, content, ordinal, tag, start, count, kind = (x[order] for x in (route, content, ordinal, tag, start, count, kind))
    new = _first(route, content)
    group = np.cumsum(_first(route)) - 1
    if len(group):
        contexts, hot = np.bincount(group, new)[group], np.bincount(group, kind == HOT)[group] > 0
        kind = np.where(_later(new, ordinal, start, rule), REPEATED, np.where(hot, HOT, np.where(contexts > 1, SHARED, NEW)))
    told = kind != NEW
    yield _batch(ordinal=ordinal[told], tag=tag[told], range=pack(start, count, kind)[told])


def _pieces(batches: Iterator[pa.RecordBatch], rule: Repeats) -> Iterator[pa.RecordBatch]:
    """The tokens of segments to compare; repeated ranges go on as they are, without tokens."""
    for batch in batches:
        for step in row_steps(batch):
            tokens, offsets = rule.tokenize(step.column("text"))
            ranges = step.column("ranges").combine_chunks() if isinstance(step.column("ranges"), pa.ChunkedArray) else step.column("ranges")
            row = np.repeat(np.arange(len(step)), np.diff(ranges.offsets.to_numpy()))
            start, count, kind = unpack(ranges.flatten().to_numpy())
            ordinal, tag = (step.column(c).to_numpy()[row] for c in ("ordinal", "tag"))
            first = start + offsets[row]
            hot = np.flatnonzero(kind == HOT)  # single windows, of which the step sends the first of each content
            each = np.repeat(hot, count[hot])
            shift = np.arange(len(each)) - np.repeat(np.cumsum(count[hot]) - count[hot], count[hot])
            hashes = run_hashes(tokens, rule.window).view(np.int64)
            content = hashes[first[each] + shift] if len(each) else np.zeros(0, np.int64)
            order = np.lexsort((start[each] + shift, ordinal[each], content))
            each, shift, content = each[order], shift[order], content[order]
            known = _later(_first(content), ordinal[each], start[each] + shift, rule)
            grams = run_hashes(tokens, rule.gram)
            near = np.flatnonzero(kind == SHARED)
            anchor = _anchors(grams, first[near], count[near], rule)
            yield _batch(
                route=anchor, ordinal=ordinal[near], tag=tag[near], range=pack(start[near], count[near], SHARED),
                tokens=_slices(tokens, first[near], count[near] + rule.window - 1),
            )
            single, place = each[~known], (start[each] + shift)[~known]
            check = run_hashes(mix(token_values(tokens)), rule.window) if len(single) else np.zeros(0, np.uint64)
            yield _batch(
                route=content[~known], ordinal=ordinal[single], tag=tag[single], range=pack(place, np.ones(len(single), np.int64), HOT),
                tokens=_slices(check, place + offsets[row[single]], np.ones(len(single), np.int64)),
            )
            gone = np.flatnonzero(kind == REPEATED)
            source = np.r_[gone, each[known]]
            begin, number = _merge(row[source], np.r_[start[gone], (start[each] + shift)[known]], np.r_[count[gone], np.ones(known.sum(), np.int64)])
            source = begin[0]
            yield _batch(
                route=mix(np.arange(len(source), dtype=np.uint64)), ordinal=step.column("ordinal").to_numpy()[source], tag=step.column("tag").to_numpy()[source],
                range=pack(begin[1], number, REPEATED), tokens=pa.nulls(len(source), pa.binary()),
            )


def _merge(row: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Row and start, and length, of ranges that follow each other without a gap; none grows beyond 2**24 and a range."""
    order = np.lexsort((start, row))
    row, start, count = row[order], start[order], count[order]
    head = np.flatnonzero(_first(row, start - np.r_[0, np.cumsum(count)[:-1]], start >> 24))
    return (row[head], start[head]), np.add.reduceat(count, head) if len(head) else count


def _anchors(grams: np.ndarray, first: np.ndarray, count: np.ndarray, rule: Repeats) -> np.ndarray:
    """The anchor of each segment: the smallest gram that all its windows hold."""
    if not len(first):
        return np.zeros(0, np.int64)
    low = first + count - 1
    size = rule.window - rule.gram + 2 - count  # grams common to all the segment's windows
    each = np.repeat(low, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return np.minimum.reduceat(grams[each] & ~_PLACE, np.cumsum(size) - size).view(np.int64)


def _slices(tokens: np.ndarray, begin: np.ndarray, size: np.ndarray) -> pa.Array:
    """Runs of tokens as binary values."""
    ends = np.cumsum(size)
    each = np.repeat(begin - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
    offsets = (np.r_[0, ends] * tokens.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(tokens[each]))])


def _compare(batches: Iterator[pa.RecordBatch], rule: Repeats) -> Iterator[pa.RecordBatch]:
    """Index the pieces of each route and report the windows that have an earlier equal."""
    table = _gather(batches)
    if table is None:
        return
    tokens = table.column("tokens").combine_chunks()
    known = tokens.is_null().to_numpy(zero_copy_only=False)
    yield pa.RecordBatch.from_struct_array(table.select(["ordinal", "tag", "range"]).filter(pa.array(known)).combine_chunks().to_struct_array().combine_chunks())
    table = table.filter(pa.array(~known)).sort_by("route")
    route, ordinal, tag, ranges = _columns(table, "route", "ordinal", "tag", "range")
    start, count, kind = unpack(ranges)
    single = kind == HOT  # windows as two hashes each
    check = np.frombuffer(b"".join(table.column("tokens").filter(pa.array(single)).to_pylist()), np.int64)
    order = np.lexsort((start[single], ordinal[single], check, route[single]))
    later = _later(_first(route[single][order], check[order]), ordinal[single][order], start[single][order], rule)
    order = np.flatnonzero(single)[order[later]]
    yield _batch(ordinal=ordinal[order], tag=tag[order], range=pack(start[order], count[order], REPEATED))
    table = table.filter(pa.array(~single))
    route, ordinal, tag, start, count = (x[~single] for x in (route, ordinal, tag, start, count))
    size = np.cumsum(count + rule.window - 1)
    at = 0
    while at < len(route):  # blocks of whole routes
        to = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + BLOCK_TOKENS)))
        to = int(np.searchsorted(route, route[to - 1], "right"))
        yield _compare_block(table.column("tokens").slice(at, to - at), ordinal[at:to], tag[at:to], start[at:to], count[at:to], rule)
        at = to


def _compare_block(pieces: pa.ChunkedArray, ordinal: np.ndarray, tag: np.ndarray, start: np.ndarray, count: np.ndarray, rule: Repeats) -> pa.RecordBatch:
    joined = b"".join(pieces.to_pylist())
    size = count + rule.window - 1
    tokens = np.frombuffer(joined, np.uint8 if len(joined) == size.sum() else np.uint64)
    piece = np.repeat(np.arange(len(count)), count)
    shift = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
    label = rule.index(tokens, (np.cumsum(size) - size)[piece] + shift, rule.window)
    place = start[piece] + shift
    order = np.lexsort((place, ordinal[piece], label))
    later = np.zeros(len(piece), bool)
    later[order] = _later(_first(label[order]), ordinal[piece][order], place[order], rule)
    hits = np.flatnonzero(later)
    head = np.flatnonzero(_first(piece[hits], hits - np.arange(len(hits))))  # runs of neighbouring windows
    runs = np.diff(np.r_[head, len(hits)])
    hits = hits[head]
    return _batch(ordinal=ordinal[piece[hits]], tag=tag[piece[hits]], range=pack(place[hits], runs, REPEATED))
