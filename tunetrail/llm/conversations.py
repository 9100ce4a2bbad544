"""Repair the structure of conversations with the fewest edits.

A repaired conversation is empty, or an optional system turn and then user and
assistant turns in alternation. Each conversation's cheapest edits come from a
Viterbi search over the role that a turn follows. Turns are cut into blocks of
equal size, so a long conversation spreads over many tasks: blocks start from
speculative cost vectors, passes over the blocks then continue them until they
differ only by constants, and the edits are traced with the costs that hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetrail.operators.numbering import number_rows
from tunetrail.sources.storage import reliable_checkpoint

#: What a turn may follow: nothing, the system, the user, the assistant; and what follows each of them.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Costs of edits, by the letter that stands for each in an audit; a truncated turn that stays costs more.
DELETE, INSERT, KEEP, REROLE, TRUNCATED = 4, 3, 0, 3, 3
#: Costs when no turns are left: only missing user and assistant turns are inserted.
LAST = (0, 2 * INSERT, INSERT, 0)
#: More than the costs of two states can ever differ.
APART = 10
SPECULATIVE = tuple(tuple(0 if state == real else APART for state in range(4)) for real in range(4))

#: Turns of a block.
BLOCK_TURNS = 10_000
SPACES = " \t\n\x0b\x0c\r"


def _level(costs: list[int]) -> tuple[int, ...]:
    """Costs that differ from the given ones by a constant, the least being 0."""
    return tuple(c - min(costs) for c in costs)


def _choices(initial: str, fault: str | None, state: int, after: tuple[int, ...]) -> Iterator[tuple[int, str, int]]:
    """Cost, letter and next state of every edit of a turn, least letter first."""
    yield DELETE + after[state], "D", state
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED if fault == "truncated" else 0
    if initial == "s" and state == START:
        yield KEEP + extra + after[SYSTEM], "K", SYSTEM
    elif initial == ROLES[NEXT[state]][0]:
        yield KEEP + extra + after[NEXT[state]], "K", NEXT[state]
    yield REROLE + extra + after[NEXT[state]], "R", NEXT[state]


@cache
def _before(initial: str, fault: str | None, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost from each state before a turn, given those after it."""
    costs = [min(cost for cost, *_ in _choices(initial, fault, state, after)) for state in range(4)]
    for _ in range(2):  # more inserted turns lead to states seen before
        costs = [min(costs[state], INSERT + costs[NEXT[state]]) for state in range(4)]
    return tuple(costs)


@cache
def _edit(initial: str, fault: str | None, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The edits up to and with a turn, and the state after it; of equally cheap ones the least in ASCII."""
    costs, letters = _before(initial, fault, after), ""
    while True:
        options = {letter: to for cost, letter, to in _choices(initial, fault, state, after) if cost == costs[state]}
        if INSERT + costs[NEXT[state]] == costs[state]:
            options["I"] = NEXT[state]
        letter = min(options)
        letters, state = letters + letter, options[letter]
        if letter != "I":
            return letters, state


def _back(turns: list[tuple], after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The costs after each turn, the last one's being ``after``."""
    vectors = [after]
    for initial, fault in reversed(turns[1:]):
        vectors.append(_level(_before(initial, fault, vectors[-1])))
    return vectors[::-1]


def _total(turns: list[tuple], after: tuple[int, ...]) -> list[int]:
    """The costs before the turns, constants included, so that those for different ends compare."""
    total = 0
    for initial, fault in reversed(turns):
        costs = _before(initial, fault, after)
        total, after = total + min(costs), _level(costs)
    return [c + total for c in after]


def _trace(turns: list[tuple], after: tuple[int, ...], state: int) -> tuple[list[str], int]:
    """The edits of each turn from a state before them, and the state after them."""
    edits = []
    for (initial, fault), costs in zip(turns, _back(turns, after), strict=True):
        letters, state = _edit(initial, fault, costs, state)
        edits.append(letters)
    return edits, state


def _pieces(block: pa.Table) -> list[tuple[object, list[tuple]]]:
    """The conversations of a block in order, with initial and fault of their turns there."""
    block = block.sort_by("place")
    rows = zip(*(block.column(c).to_pylist() for c in ("conv_id", "initial", "fault")), strict=True)
    return [(conv, [r[1:] for r in turns]) for conv, turns in groupby(rows, key=lambda r: r[0])]


def with_faults(turns: DataFrame) -> DataFrame:
    """The turns' conv_id, turn, role, digest of text, place in the whole order and first fault.

    Turns are ordered by turn (nulls first), role and the digest. Faults are
    ``blank``, ``duplicate`` (role and text came earlier) and ``truncated`` (no
    ``.``, ``!`` or ``?`` at the end).
    """
    end = F.rtrim("text", F.lit(SPACES))
    fault = F.when(end == "", "blank").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    lean = turns.select("conv_id", "turn", "role", F.md5("text").alias("digest"), fault.alias("fault"))
    placed = number_rows(lean, [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "digest")], "place")
    placed = reliable_checkpoint(turns.sparkSession, placed)
    first = placed.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    repeated = F.when(F.col("first").isNull() & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))
    return placed.join(first, "place", "left").withColumn("fault", repeated).drop("first")


def _continued(blocks: DataFrame, values: str, join: Column, settled: Column) -> DataFrame:
    """Continue each block's values through the block in ``reach`` until all are settled, doubling the distance each time."""
    spark = blocks.sparkSession
    while True:
        blocks = blocks.withColumn("reach", F.when(~settled, F.col("reach")))
        blocks = reliable_checkpoint(spark, blocks)
        if blocks.where("reach is not null").isEmpty():
            return blocks.drop("reach")
        further = blocks.select(F.col("block").alias("reach"), F.col(values).alias("further"), F.col("reach").alias("next_reach"))
        joined = blocks.join(further, "reach", "left")
        blocks = joined.select("block", F.when(F.col("reach").isNotNull(), join).otherwise(F.col(values)).alias(values), F.col("next_reach").alias("reach"))


def least_edits(turns: DataFrame) -> DataFrame:
    """``with_faults`` and ``edits``: what is done before and to each turn, one letter an edit.

    The letters are D delete, I insert, K keep and R change the role.
    """
    turns = with_faults(turns)
    conv = turns.schema["conv_id"].dataType.simpleString()
    turns = turns.withColumns({"initial": F.substring("role", 1, 1), "block": F.floor(F.col("place") / BLOCK_TURNS)})
    turns = reliable_checkpoint(turns.sparkSession, turns)
    lean = turns.select("block", "place", "conv_id", "initial", "fault")

    def start(block: pa.Table) -> pa.Table:
        """The costs at the block's start for each speculative vector at its end, or for the real one if its first conversation ends inside."""
        pieces = _pieces(block)
        whole = len(pieces) == 1
        costs = [_total(pieces[0][1], after) for after in (SPECULATIVE if whole else [LAST] * 4)]
        ids = block.schema.field("conv_id").type
        return pa.table([pa.array([block.column("block")[0].as_py()], pa.int64()), pa.array([pieces[0][0]], ids), pa.array([pieces[-1][0]], ids), [whole], pa.array([costs], pa.list_(pa.list_(pa.int64())))], names=["block", "first", "last", "whole", "costs"])

    blocks = lean.groupBy("block").applyInArrow(start, f"block long, first {conv}, last {conv}, whole boolean, costs array<array<long>>")
    blocks = reliable_checkpoint(turns.sparkSession, blocks)
    ahead = blocks.select((F.col("block") - 1).alias("block"), F.col("first").alias("then"), F.lit(True).alias("any"))
    blocks = blocks.join(ahead, "block", "left").withColumn("goes_on", F.coalesce(F.col("any") & F.col("last").eqNullSafe(F.col("then")), F.lit(False)))
    blocks = reliable_checkpoint(turns.sparkSession, blocks.select("block", "whole", "goes_on", "costs"))

    # costs[i][state]: from that state at the block's start, if the costs at its end are the i-th speculative vector
    through = F.expr("transform(further, f -> transform(sequence(0, 3), s -> array_min(transform(sequence(0, 3), i -> f[i] + costs[i][s]))))")
    ended = F.expr(f"array_repeat(transform(sequence(0, 3), s -> array_min(transform(sequence(0, 3), i -> array{LAST}[i] + costs[i][s]))), 4)")
    same = F.expr("size(array_distinct(transform(costs, c -> transform(c, x -> x - c[0])))) = 1")
    starts = blocks.select("block", F.when(F.col("whole") & ~F.col("goes_on"), ended).otherwise(F.col("costs")).alias("costs"), F.when(F.col("whole") & F.col("goes_on"), F.col("block") + 1).alias("reach"))
    starts = _continued(starts, "costs", through, same)
    after = starts.select((F.col("block") - 1).alias("block"), F.col("costs")[0].alias("after"))
    blocks = blocks.drop("costs").join(after, "block", "left").withColumn("after", F.when(F.col("goes_on"), F.col("after")).otherwise(F.array(*map(F.lit, LAST)).cast("array<long>")))

    def leave(block: pa.Table, known: pa.Table) -> pa.Table:
        """The state at the block's end for each state at its start."""
        pieces, after = _pieces(block), _level(known.column("after")[0].as_py())
        ends = [_trace(pieces[-1][1], after, state if len(pieces) == 1 else START)[1] for state in range(4)]
        return pa.table([known.column("block"), pa.array([ends], pa.list_(pa.int64()))], names=["block", "ends"])

    ends = lean.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(leave, "block long, ends array<long>")
    earlier = blocks.where("goes_on").select((F.col("block") + 1).alias("block"), F.lit(True).alias("comes_in"))
    blocks = reliable_checkpoint(turns.sparkSession, blocks.join(earlier, "block", "left").join(ends, "block"))
    only_start = F.transform(F.col("ends"), lambda e: F.col("ends")[START])
    ends = blocks.select("block", F.when(F.col("comes_in"), F.col("ends")).otherwise(only_start).alias("ends"), F.when(F.col("whole") & F.col("comes_in"), F.col("block") - 1).alias("reach"))
    ends = _continued(ends, "ends", F.expr("transform(further, f -> ends[f])"), F.expr("size(array_distinct(ends)) = 1"))
    entered = ends.select((F.col("block") + 1).alias("block"), F.col("ends")[0].alias("state"))
    known = blocks.select("block", "after", "comes_in").join(entered, "block", "left").withColumn("state", F.when(F.col("comes_in"), F.col("state")).otherwise(F.lit(START)))

    def write(block: pa.Table, known: pa.Table) -> pa.Table:
        pieces, edits = _pieces(block), []
        for number, (_, turns) in enumerate(pieces):
            after = _level(known.column("after")[0].as_py()) if number == len(pieces) - 1 else LAST
            edits += _trace(turns, after, known.column("state")[0].as_py() if number == 0 else START)[0]
        return pa.table([block.sort_by("place").column("place"), pa.array(edits, pa.string())], names=["place", "edits"])

    edits = lean.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(write, "place long, edits string")
    return turns.drop("block", "initial").join(edits, "place")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id: its faults, the cheapest repair and a digest of the repaired turns.

    turns needs conv_id, turn, role and text; other columns are not read. A null
    role or text is one space; a null conv_id is a conversation like any other;
    turns without a number come first. A repeated turn is a duplicate. Returns
    gaps (numbers missing between the least and the greatest turn), blank,
    duplicate, truncated, illegal (neighbours whose roles can't follow each
    other), cost, audit (a letter for each edit, see ``least_edits``) and
    repaired_sha256 over the lines ``role:text``. Without turns there are no rows.

    The digest reads a conversation's texts in order, one at a time, in one task.
    """
    blank = F.lit(" ")
    turns = turns.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    turns = turns.withColumn("text", F.col("text").cast("string"))
    # a text comes before the edits of all turns that have it, so it moves once and one is held at a time
    texts = turns.select("conv_id", "turn", "role", F.md5("text").alias("digest"), F.lit(0).cast("long").alias("place"), "text")
    edits = least_edits(turns).select("conv_id", "turn", "role", "digest", "place", "fault", "edits")
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "digest", "place")]
    rows = texts.unionByName(edits, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(*order)
    conv = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conv}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        current = None
        for batch in batches:
            ids = batch.schema.field("conv_id").type
            for conv, turn, role, _, place, text, fault, letters in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current.conv != conv:
                    if current:
                        found.append(current.close())
                    current = _Repair(conv)
                if place:
                    current.add(turn, role, fault, letters)
                else:
                    current.text = text
            if found:
                yield _batch(found, ids)
                found = []
        if current:
            yield _batch([current.close()], ids)

    return rows.mapInArrow(summarise, schema)


def _batch(found: list[tuple], ids: pa.DataType) -> pa.RecordBatch:
    types = [ids, *[pa.int64()] * 6, pa.string(), pa.string()]
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)


class _Repair:
    """What is known of a conversation while its turns pass by in order."""

    def __init__(self, conv: object) -> None:
        self.conv, self.text, self.state, self.cost = conv, "", START, 0
        self.first = self.last = self.initial = None
        self.numbers = self.illegal = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.audit = bytearray()
        self.digest, self.lines = sha256(), 0

    def add(self, turn: int | None, role: str, fault: str | None, letters: str) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        if fault:
            self.faults[fault] += 1
        self.edit(letters, role, fault)

    def edit(self, letters: str, role: str = "", fault: str | None = None) -> None:
        self.audit += letters.encode()
        for letter in letters:
            if letter == "D":
                self.cost += DELETE
                continue
            self.state = SYSTEM if letter == "K" and role[:1] == "s" else NEXT[self.state]
            self.cost += INSERT if letter == "I" else (REROLE if letter == "R" else KEEP) + (TRUNCATED if fault == "truncated" else 0)
            line = f"{role if letter == 'K' else ROLES[self.state]}:{'' if letter == 'I' else self.text}"
            self.digest.update((("\n" if self.lines else "") + line).encode())
            self.lines += 1

    def close(self) -> tuple:
        self.edit("I" * (LAST[self.state] // INSERT))
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())
