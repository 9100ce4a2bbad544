"""Near-copy groups against all pairs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tunetrail.llm.similar import _maybe_asked, keep_one_per_group, similar_groups


def _shingles(text: str | None) -> set:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _roots(rows) -> list[int]:
    """A row of each row's group, the same for all of the group."""
    sets = [_shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    def find(i):
        while group[i] != i:
            i = group[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and 100 * len(a & b) >= 80 * len(a | b):
                group[find(i)] = find(j)
    return [find(i) for i in range(len(rows))]


def _groups(rows) -> list[tuple]:
    order, root = [float("inf") if i is None else i for i, _ in rows], _roots(rows)
    least: dict = {}
    for i, r in zip(order, root, strict=True):
        least[r] = min(i, least.get(r, i))
    return [(i, len(_shingles(t)), None if least[r] == float("inf") else least[r]) for (i, t), r in zip(rows, root, strict=True)]


def _rows(seed: int) -> list[tuple]:
    """Made-up texts: groups of edited copies on both sides of the bound, with odd rows among them."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(900)] + ["É", "The", "the"]
    rows: list[tuple] = []
    for copies in (1, 1, 2, 3, 5, 90, 120):
        base = rng.choices(words, k=rng.randint(60, 160))
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows), rng.choice([" ", "\n"]).join(text)))
    return [*rows, (900, None), (901, ""), (902, " \t"), (903, "One two"), (904, "one  TWO"), (905, "one two three"), (906, "a " * 5000), (None, rows[3][1]), (None, "only this one here"), rows[9], rows[9]]


def _check_kept(rows: list[tuple], kept: list[tuple]) -> None:
    """One row of each group stays, with the group's smallest doc_id."""
    root, least = _roots(rows), [g for _, _, g in _groups(rows)]
    groups: dict = {}
    for row, r, g in zip(rows, root, least, strict=True):
        groups.setdefault(row, []).append((r, g))
    found = [groups[row].pop() if not _shingles(row[1]) else groups[row][0] for row in kept]
    assert sorted(r for r, _ in found) == sorted(set(root))
    assert [i for i, _ in kept] == [g for _, g in found]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_match_all_pairs(spark, seed):
    rows = _rows(seed)
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, size int, node int").repartition(4)
    assert sorted(map(repr, map(tuple, similar_groups(docs).collect()))) == sorted(map(repr, _groups(rows)))
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(repr(r.doc_id) for r in kept.collect()) == sorted({repr(g) for _, _, g in _groups(rows)})
    _check_kept(rows, [(r.doc_id, r.text) for r in kept.collect()])


def test_different_texts_of_one_doc_id_stay(spark):
    """Made-up texts, several without a doc_id or with the same one."""
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2] + " more"), (7, texts[2]), (7, texts[3]), (7, texts[4]), (8, texts[4]), (8, texts[5]), (None, None), (None, ""), (None, ""), (8, " \x0b\r\n"), (8, "\x1c")]
    kept = keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    _check_kept(rows, [tuple(r) for r in kept])
    assert len(kept) == 11
    assert len(keep_one_per_group(spark.createDataFrame(rows[9:13], "doc_id long, text string")).collect()) == 4


def test_long_texts_with_parity_maps_of_two_lengths(spark):
    """Made-up texts of 1900 to 2300 words: copies with more and more edits, and texts that share one long passage only."""
    rng = random.Random(3)

    def draw(n: int) -> list[str]:
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    base, passage, rows = draw(2300), draw(700), []
    for edits in range(0, 120, 6):
        text = base[: rng.randint(1950, 2300)]
        for at in rng.sample(range(len(text)), edits):
            text[at] = "edited"
        rows.append((len(rows), " ".join(text)))
    rows += [(100 + i, " ".join(draw(700) + passage + draw(rng.randint(500, 900)))) for i in range(20)]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, found.collect())) == sorted(_groups(rows))


def test_tables(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, similar_groups(docs).collect())) == sorted(_groups(rows))


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(docs).count() == keep_one_per_group(docs).count() == 0


def test_the_bit_map_keeps_every_text_that_is_asked_for(spark):
    docs = spark.range(20000).select(F.col("id").alias("ordinal"), F.xxhash64("id").alias("tag"))
    asked = docs.where("ordinal % 7 = 0")
    kept = _maybe_asked(docs, asked, "ordinal", "tag")
    assert asked.join(kept, ["ordinal", "tag"], "left_anti").isEmpty()
    assert kept.count() < 1.1 * asked.count()
    assert _maybe_asked(docs, asked.limit(0), "ordinal", "tag").isEmpty()
