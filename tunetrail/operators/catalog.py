"""The track catalog: one row per case-folded track, enriched from metadata.

A catalog refresh covers every track spelling of the new batch and of all
history. Spellings that differ only in case share one catalog row. The
metadata table may hold rival rows per track; a fixed preference (longest
duration, then the smallest genre, artist and title) picks one, so the result
does not depend on row order.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetrail.functions import first_tag, fold
from tunetrail.functions.columns import NO_GENRE
from tunetrail.operators.numbering import number_rows
from tunetrail.sources import schemas

KEY = ["artist_key", "title_key"]


def with_keys(df: DataFrame, artist: str = "artist", title: str = "title") -> DataFrame:
    """Adds the folded artist_key and title_key."""
    return df.withColumns({"artist_key": fold(artist), "title_key": fold(title)})


def _pick(df: DataFrame, order: list, keep: list[str]) -> DataFrame:
    """One row per folded key: the smallest by `order` (a list of columns).

    A min over a struct is an aggregate with map-side partial results, so a
    key with many rival rows is reduced before the shuffle.
    """
    best = F.min(F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], *[F.col(c) for c in keep]))
    return df.groupBy(*KEY).agg(best.alias("b")).select(*KEY, *[F.col(f"b.{c}").alias(c) for c in keep])


def track_keys(batch: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct exact (artist, title) of batch and history, both non-null."""
    cols = ["artist", "title"]
    both = batch.select(*cols).unionByName(history.select(*cols))
    return both.filter(F.col("artist").isNotNull() & F.col("title").isNotNull()).distinct()


def metadata_by_key(track_info: DataFrame) -> DataFrame:
    """One metadata row per folded key: longest duration, then smallest (genre, artist, title)."""
    rows = with_keys(track_info.withColumn("genre", first_tag("tags")))
    order = [-F.col("duration"), F.col("genre"), F.col("artist"), F.col("title")]
    return _pick(rows, order, ["artist", "title", "genre", "duration"])


def lookup_tracks(plays: DataFrame, track_info: DataFrame) -> DataFrame:
    """Each distinct played spelling with its metadata, or a miss.

    A hit gives canonical names, the first tag as genre and the duration; a
    miss gives null names, no-genre and duration -1.
    """
    spellings = with_keys(
        plays.select("artist", "title").filter(F.col("artist").isNotNull() & F.col("title").isNotNull()).distinct()
    )
    meta = metadata_by_key(track_info).select(
        *KEY,
        F.col("artist").alias("canonical_artist"),
        F.col("title").alias("canonical_title"),
        F.col("genre").alias("m_genre"),
        F.col("duration").alias("m_duration"),
    )
    joined = spellings.join(meta, KEY, "left")
    hit = F.col("canonical_artist").isNotNull()
    return joined.select(
        "artist",
        "title",
        "canonical_artist",
        "canonical_title",
        F.when(hit, F.col("m_genre")).otherwise(F.lit(NO_GENRE)).alias("genre"),
        F.when(hit, F.col("m_duration")).otherwise(F.lit(-1).cast("long")).alias("duration"),
        hit.alias("lookup_ok"),
    )


def key_spellings(keys: DataFrame) -> DataFrame:
    """One row per folded key with its smallest exact (artist, title) spelling."""
    return _pick(with_keys(keys), [F.col("artist"), F.col("title")], ["artist", "title"])


def build_catalog(keys: DataFrame, track_info: DataFrame) -> DataFrame:
    """(title, artist, genre, duration, lookup_ok), one row per folded key.

    A miss keeps the key's smallest spelling in the right order (artist is
    the artist), with no-genre, duration -1 and lookup_ok false.
    """
    spelled = key_spellings(keys)
    meta = metadata_by_key(track_info).select(
        *KEY,
        F.col("artist").alias("m_artist"),
        F.col("title").alias("m_title"),
        "genre",
        "duration",
    )
    joined = spelled.join(meta, KEY, "left")
    hit = F.col("m_artist").isNotNull()
    return joined.select(
        F.when(hit, F.col("m_title")).otherwise(F.col("title")).alias("title"),
        F.when(hit, F.col("m_artist")).otherwise(F.col("artist")).alias("artist"),
        F.when(hit, F.col("genre")).otherwise(F.lit(NO_GENRE)).alias("genre"),
        F.when(hit, F.col("duration")).otherwise(F.lit(-1).cast("long")).alias("duration"),
        hit.alias("lookup_ok"),
    )


def index_tracks(listens: DataFrame, partitions: int | None = None) -> DataFrame:
    """Numbers distinct exact (artist, title) 1..n by artist then title; total = n.

    The numbering runs over range partitions in key order rather than in one
    global window (see tunetrail.operators.numbering).
    """
    tracks = listens.select("artist", "title").distinct()
    order = [F.asc_nulls_first("artist"), F.asc_nulls_first("title")]
    numbered = number_rows(tracks, order, "index", partitions, count_name="total")
    return numbered.select("artist", "title", F.col("index").cast("int"), "total")


def repair_snapshot(snapshot: DataFrame) -> DataFrame:
    """A legacy snapshot as a catalog: one row per folded key, with lookup_ok.

    Rows with duration -1 are failed lookups stored with artist and title
    swapped; they are swapped back and flagged. Per key a good row wins
    (longest duration, then smallest genre, artist, title); otherwise the
    smallest (artist, title) failed row.
    """
    failed = F.col("duration") == -1
    fixed = snapshot.select(
        F.when(failed, F.col("artist")).otherwise(F.col("title")).alias("title"),
        F.when(failed, F.col("title")).otherwise(F.col("artist")).alias("artist"),
        "genre",
        "duration",
        (~failed).alias("lookup_ok"),
    )
    ok = F.col("lookup_ok")
    order = [
        ~ok,
        F.when(ok, -F.col("duration")).otherwise(F.lit(0)),
        F.when(ok, F.col("genre")).otherwise(F.lit("")),
        F.col("artist"),
        F.col("title"),
    ]
    return _pick(with_keys(fixed), order, ["title", "artist", "genre", "duration", "lookup_ok"])


def _full_outer_on_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join on the folded keys, null-safe: a null name is a value here,
    as it is when rows are grouped by key."""
    lk = left.withColumnsRenamed({c: f"l_{c}" for c in KEY})
    rk = right.withColumnsRenamed({c: f"r_{c}" for c in KEY})
    cond = F.col("l_artist_key").eqNullSafe(F.col("r_artist_key")) & F.col("l_title_key").eqNullSafe(F.col("r_title_key"))
    both = lk.join(rk, cond, "full_outer")
    present = F.col("present_l")
    keys = {c: F.when(present, F.col(f"l_{c}")).otherwise(F.col(f"r_{c}")) for c in KEY}
    return both.withColumns(keys).drop(*[f"l_{c}" for c in KEY], *[f"r_{c}" for c in KEY])


def catalog_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Folded keys added, removed or changed (genre, duration or lookup_ok) between two catalogs."""
    o = with_keys(old).select(
        *KEY, F.lit(True).alias("present_l"), *[F.col(c).alias(f"old_{c}") for c in ("genre", "duration", "lookup_ok")]
    )
    n = with_keys(new).select(
        *KEY, F.lit(True).alias("present_r"), *[F.col(c).alias(f"new_{c}") for c in ("genre", "duration", "lookup_ok")]
    )
    both = _full_outer_on_keys(o, n).withColumn(
        "change",
        F.when(F.col("present_l").isNull(), F.lit("added"))
        .when(F.col("present_r").isNull(), F.lit("removed"))
        .when(
            ~F.col("old_genre").eqNullSafe(F.col("new_genre"))
            | ~F.col("old_duration").eqNullSafe(F.col("new_duration"))
            | ~F.col("old_lookup_ok").eqNullSafe(F.col("new_lookup_ok")),
            F.lit("changed"),
        ),
    )
    return both.filter(F.col("change").isNotNull()).select(
        *KEY, "change", "old_genre", "new_genre", "old_duration", "new_duration"
    )


def merge_snapshot(current: DataFrame | None, snapshot: DataFrame, day: dt.date) -> DataFrame:
    """Merges one repaired snapshot into the current catalog.

    A good lookup inserts or replaces; a failed lookup only inserts a key
    that is not known yet. `updated` is the day of the kept row. Keys match
    null-safe.
    """
    snap = with_keys(snapshot).withColumn("updated", F.lit(day))
    cols = ["title", "artist", "genre", "duration", "lookup_ok", "updated"]
    if current is None:
        return snap.select(*cols)
    cur = with_keys(current).select(*KEY, F.lit(True).alias("present_l"), *[F.col(c).alias(f"c_{c}") for c in cols])
    s = snap.select(*KEY, F.lit(True).alias("present_r"), *[F.col(c).alias(f"s_{c}") for c in cols])
    both = _full_outer_on_keys(cur, s)
    take_new = F.col("present_r").isNotNull() & (F.col("s_lookup_ok") | F.col("present_l").isNull())
    return both.select(*[F.when(take_new, F.col(f"s_{c}")).otherwise(F.col(f"c_{c}")).alias(c) for c in cols])


def lookup_tracks_with(
    keys: DataFrame,
    lookup: Callable[[str, str], tuple[str, str, list | None, int]],
    partitions: int = 8,
    pause_s: float = 0.2,
) -> DataFrame:
    """Builds the catalog through a lookup service instead of a table join.

    `lookup(artist, title)` returns (artist, title, tags, duration) or
    raises; a raise gives the miss row. Each folded key is looked up once,
    spread over `partitions` tasks, each pausing `pause_s` after a call, so
    the total rate stays below partitions / pause_s. Callers should write the
    result once and read it back, so a retry does not call the service again.
    """
    spelled = key_spellings(keys).select("artist", "title").repartition(partitions)

    def call(batches):
        for pdf in batches:
            out = []
            for artist, title in zip(pdf["artist"], pdf["title"]):
                try:
                    m_artist, m_title, tags, duration = lookup(artist, title)
                    genre = tags[0] if tags is not None and len(tags) > 0 else NO_GENRE
                    out.append((m_title, m_artist, genre, int(duration), True))
                except Exception:
                    out.append((title, artist, NO_GENRE, -1, False))
                if pause_s:
                    time.sleep(pause_s)
            yield pd.DataFrame(out, columns=schemas.CATALOG.fieldNames())

    return spelled.mapInPandas(call, schemas.CATALOG)


def lookup_and_persist(
    spark,
    keys: DataFrame,
    lookup: Callable[[str, str], tuple[str, str, list | None, int]],
    path: str,
    partitions: int = 8,
    pause_s: float = 0.2,
) -> DataFrame:
    """lookup_tracks_with, written once to path and read back.

    Later actions read the stored rows, so neither a second action nor a
    retried stage calls the lookup service again.
    """
    lookup_tracks_with(keys, lookup, partitions, pause_s).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.CATALOG).parquet(path)
