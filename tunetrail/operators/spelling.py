"""Match misspelled tracks to known ones by edit distance, without comparing all pairs.

Two names within a few edits share an unedited piece. Known names are cut into
pieces, and a misspelled name looks for each piece at the few places where it
can stand. A track is looked for by a piece of its artist and a piece of its
title together, so neither a busy artist nor a common title is compared as a whole.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetrail.operators.catalog import KEY, _pick, with_keys


def _piece(name: Column, length: Column, number: int, edits: int, shift: int = 0) -> Column:
    """A hash of piece `number` of a name cut into edits + 1 pieces, as a name of `length` has it."""
    start, end = (F.floor(length * n / (edits + 1)).cast("int") for n in (number, number + 1))
    return F.xxhash64(F.lit(number), length, F.substring(name, start + 1 + shift, end - start))


def stored_pieces(name: Column, edits: int) -> Column:
    """The edits + 1 pieces of a known name."""
    return F.array(*[_piece(name, F.length(name), number, edits) for number in range(edits + 1)])


def searched_pieces(name: Column, edits: int) -> Column:
    """Pieces that a name shares at least one of with every known name within `edits` edits.

    Some piece has as many edits before it as its number says, or fewer, and
    the others after it, which leaves few places for it.
    """
    found = []
    for longer, number in product(range(-edits, edits + 1), range(edits + 1)):
        after = edits - number
        for shift in range(max(-number, longer - after), min(number, longer + after) + 1):
            length = F.length(name) - longer
            found.append(F.when((length >= 0) & (F.floor(length * number / (edits + 1)) + shift >= 0), _piece(name, length, number, edits, shift)))
    return F.array_distinct(F.array_compact(F.array(*found)))


def _track_pieces(pieces, edits: int) -> Column:
    """Pairs of an artist's and a title's piece, for every way to share the edits out between them."""

    def pairs(of_artist: int) -> Column:
        artists, titles = pieces(F.col("artist_key"), of_artist), pieces(F.col("title_key"), edits - of_artist)
        return F.flatten(F.transform(artists, lambda a: F.transform(titles, lambda t: F.xxhash64(F.lit(of_artist), a, t))))

    return F.explode(F.concat(*map(pairs, range(edits + 1))))


def suggest_matches(plays: DataFrame, track_info: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each played spelling without metadata, the known track nearest in spelling.

    The distance is the edits between the folded artists plus those between the
    folded titles. Spellings with nothing within max_distance give no row.
    """
    known = _pick(with_keys(track_info.select("artist", "title")), [F.col("artist"), F.col("title")], ["artist", "title"])
    spelled = with_keys(plays.select("artist", "title").dropna().distinct())
    missing = spelled.join(known.select(*KEY), KEY, "left_anti")

    searched = missing.select(*KEY).distinct().select(*KEY, _track_pieces(searched_pieces, max_distance).alias("piece"))
    stored = known.select(*[F.col(k).alias(f"known_{k}") for k in KEY], "artist", "title", _track_pieces(stored_pieces, max_distance).alias("piece"))
    apart = [F.levenshtein(k, f"known_{k}", max_distance) for k in KEY]
    # Each known track has several pieces, many times the size that its table is judged by
    # when Spark looks for a side to broadcast; so both sides are shuffled.
    near = searched.join(stored.hint("merge"), "piece").withColumns(dict(zip(("a", "t"), apart, strict=True)))
    near = near.where((F.col("a") >= 0) & (F.col("t") >= 0) & (F.col("a") + F.col("t") <= max_distance))
    best = near.groupBy(*KEY).agg(F.min(F.struct((F.col("a") + F.col("t")).alias("distance"), "artist", "title")).alias("best"))
    return missing.join(best, KEY).select(
        "artist",
        "title",
        F.col("best.artist").alias("suggested_artist"),
        F.col("best.title").alias("suggested_title"),
        F.col("best.distance").alias("distance"),
    )
