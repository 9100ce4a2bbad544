"""Find secrets in texts: known patterns, and strings that pass for random.

Long unbroken strings go through a battery of randomness tests for the encoding
that their characters suggest. A word, path or identifier uses few of the
encoding's characters, unevenly and in runs, so the battery rejects it; what is
left is likely a key. Everything is built from SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Patterns by kind, each with its value as the only group, and the value's least length.
#: Assignments take letters in either case, also those outside ASCII whose other case is in it, such as the long s.
PATTERNS = {
    "assign": (r"""(?iu)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
#: Candidates of the randomness tests: at least so long, with a digit and a letter.
CANDIDATE = r"([A-Za-z0-9+/_-]{20,}={0,2})"
#: Encodings from the narrowest on: pattern and characters in order.
ENCODINGS = {
    "[0-9a-f]+": "0123456789abcdef",
    "[0-9A-F]+": "0123456789ABCDEF",
    "[A-Z2-7]+": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "[A-Za-z0-9]+": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    ".+": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-",
}
#: Lengths from which strings are judged among their like, and the share of wrong rejections aimed at.
LENGTHS, FALSE_SHARE = (20, 28, 40, 64), 0.05
SPANS = "array<struct<start:int,kind:int,stop:int>>"


def _spans(text: Column, pattern: str, least: int, kind: int) -> Column:
    """start, kind and stop in code points of each match whose value is long enough, leftmost first.

    Each step takes the text before a match and the match; the last takes the rest.
    """
    step = F.lit(rf"(?s)(.*?)(?:({pattern})|\z)")
    parts = F.arrays_zip(*(F.regexp_extract_all(text, step, F.lit(i)).alias(n) for i, n in ((1, "gap"), (2, "hit"), (3, "value"))))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def add(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        stop = start + F.length(part["hit"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"))
        return F.struct(stop.alias("at"), F.when(F.length(part["value"]) >= least, F.concat(so_far["found"], F.array(span))).otherwise(so_far["found"]).alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(parts, nothing, add)["found"]).otherwise(F.array().cast(SPANS))


def _tail(z: Column) -> Column:
    """The chance of a standard normal value above z, closely enough to rank by."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(word: Column) -> Column:
    """The chance that a random string in the word's encoding looks as uneven, clustered or correlated as it does."""
    body = F.rtrim(word, F.lit("="))
    alphabet = reduce(lambda other, e: F.when(body.rlike(f"^{e[0]}$"), F.lit(e[1])).otherwise(other), reversed(ENCODINGS.items()), F.lit(list(ENCODINGS.values())[-1]))
    chars = F.split(body, "")
    n, size = F.length(body).cast("double"), F.length(alphabet).cast("double")
    # chi-squared of the characters' counts against an even spread, as a normal value by the Wilson-Hilferty cube root
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda s, c: s + F.pow(n - F.length(F.replace(body, c, F.lit(""))), F.lit(2.0)))
    chi, free = squares * size / n - n, size - 1
    uneven = (F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    values = F.transform(chars, lambda c: F.position(c, alphabet).cast("double") / size - 0.5 - 0.5 / size)
    pairs = F.arrays_zip(F.slice(values, F.lit(1), F.size(values) - 1).alias("a"), F.slice(values, F.lit(2), F.size(values) - 1).alias("b"))
    # Wald-Wolfowitz: changes between the alphabet's halves; half of all neighbours in a random string
    changes = F.size(F.filter(pairs, lambda p: (p["a"] < 0) != (p["b"] < 0)))
    clustered = F.abs(2 * changes - (n - 1)) / F.sqrt(n - 1)
    # products of neighbours, each with variance 1/144
    correlated = F.abs(F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p["a"] * p["b"])) * 12 / F.sqrt(n - 1)
    return F.least(3 * F.least(_tail(uneven), 2 * _tail(clustered), 2 * _tail(correlated)), F.lit(1.0))


def _stratum(length: Column) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, LENGTHS)), lambda least: least <= length))


def find_secrets(docs: DataFrame) -> DataFrame:
    """docs with ``base`` and ``random``: spans (start, kind, stop) of the known patterns, and of random strings beside them.

    start and stop are code points, stop exclusive; kind numbers the names in
    PATTERNS, then random strings. A null text has no spans. Strings are judged
    among those of like length in all of docs: the Benjamini-Hochberg rule sets
    how small a chance rejects randomness there, so longer strings, whose tests
    are sharper, get their own bound. Added columns replace columns of the same name.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    base = F.array_sort(F.concat(*(_spans(text, pattern, least, kind) for kind, (pattern, least) in enumerate(PATTERNS.values()))))
    found = docs.withColumns({"base": base, "candidates": _spans(text, CANDIDATE, LENGTHS[0], len(PATTERNS))})
    word = lambda s: F.substring(text, s["start"] + 1, s["stop"] - s["start"])
    free = F.filter("candidates", lambda s: word(s).rlike("[0-9]") & word(s).rlike("[A-Za-z]") & ~F.exists("base", lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"])))
    judged = F.transform(free, lambda s: F.struct(s.alias("span"), randomness(word(s)).alias("chance"), _stratum(s["stop"] - s["start"]).alias("stratum")))
    # chances counted in steps of a tenth of a power of ten: a few hundred rows, whatever the input
    steps = found.select(F.explode(judged).alias("j")).groupBy("j.stratum", F.ceil(10 * F.log10("j.chance")).alias("step")).count().collect()
    bounds = []
    for stratum in range(len(LENGTHS) + 1):
        counted = sorted((r.step, r["count"]) for r in steps if r.stratum == stratum)
        total, below, bound = sum(n for _, n in counted), 0, 0.0
        for step, n in counted:
            below += n
            if 10 ** (step / 10) <= FALSE_SHARE * below / total:
                bound = 10 ** (step / 10)
        bounds.append(max(bound, FALSE_SHARE / max(total, 20)))
    kept = F.filter(judged, lambda j: j["chance"] > F.element_at(F.array(*map(F.lit, bounds)), j["stratum"] + 1))
    return found.withColumn("random", F.transform(kept, lambda j: j["span"])).drop("candidates")


def written_spans(spans: Column) -> Column:
    """Spans as kind:start:stop, joined by commas, by start and then kind."""
    names = F.array(*map(F.lit, [*PATTERNS, "random"]))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")


def secrets_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's secrets: how many of each kind, and where."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    counts = [F.size(F.filter("base", lambda s, k=kind: s["kind"] == k)).cast("long").alias(f"n_{name}") for kind, name in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(written_spans(F.col("base")), 256).alias("base_sha256"), written_spans(F.concat("base", "random")).alias("spans"))
