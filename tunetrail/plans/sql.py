"""Pieces shared by the DuckDB SQL of the expected results of the plans.

DuckDB's lower() maps every capital sigma to a medial sigma and dotted
capital I to a plain i, whereas the library folds with Spark's full Unicode
lower-casing. The expected-result SQL therefore applies those two rules first.
"""

from __future__ import annotations


def duck_fold(expr: str) -> str:
    """DuckDB SQL for full Unicode lower-casing of expr (final sigma by context)."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    final_sigma = rf"regexp_replace(replace({expr}, 'İ', 'i̇'), '([{cased}]\p{{Mn}}*)Σ(\p{{Mn}}*)([^{cased}\p{{Mn}}]|$)', '\1ς\2\3', 'g')"
    return f"lower({final_sigma})"


def duck_date(epoch: str) -> str:
    """DuckDB SQL for the UTC date of epoch seconds."""
    return f"(DATE '1970-01-01' + CAST(floor({epoch} / 86400) AS INTEGER))"


# The usable rows of the catalog snapshot of the run day, one per folded key.
def duck_current_catalog(as_of: str) -> str:
    return f"""
    SELECT artist_key, title_key, artist, title, genre, duration FROM (
      SELECT *, row_number() OVER (PARTITION BY artist_key, title_key
                                   ORDER BY duration DESC, genre, artist, title) AS rn
      FROM (SELECT {duck_fold('artist')} AS artist_key, {duck_fold('title')} AS title_key,
                   artist, title, genre, duration
            FROM catalog WHERE date = DATE '{as_of}' AND duration <> -1))
    WHERE rn = 1"""


# Plays joined to that catalog on folded keys.
def duck_matched_plays(as_of: str) -> str:
    return f"""
    SELECT p.username, p.artist AS play_artist, p.title AS play_title, p.start_song,
           c.artist, c.title, c.genre, c.duration
    FROM listens p JOIN ({duck_current_catalog(as_of)}) c
      ON {duck_fold('p.artist')} = c.artist_key AND {duck_fold('p.title')} = c.title_key"""
