"""Fingerprint documents with a Merkle tree over pieces, paragraphs and sections.

Roots tell whether two texts are equal; the leaves under differing branches tell
how much of them still is, and where. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Code points of a leaf at most, paragraphs of a section, and hex digits of a leaf's hash.
PIECE, SECTION, DIGITS = 32, 16, 5
#: Documents that a task holds to find each one's successor, and ranges of doc_id at most.
RANGE_ROWS, RANGES = 500, 100_000


def leaves(text: Column) -> Column:
    """A short hash of each piece of each paragraph, with '/' between paragraphs."""
    pieces = F.regexp_extract_all(text, F.lit(f"[^\\n]{{1,{PIECE}}}|\\n"), F.lit(0))
    return F.transform(pieces, lambda p: F.when(p == "\n", "/").otherwise(F.lower(F.lpad(F.hex(F.xxhash64(p).bitwiseAND((1 << 4 * DIGITS) - 1)), DIGITS, "0"))))


def root(text: Column) -> Column:
    """SHA-256 over the sections' digests, each over its paragraphs' digests."""
    paragraphs = F.transform(F.split(text, "\n", -1), lambda p: F.md5(p))
    starts = F.sequence(F.lit(1), F.size(paragraphs), F.lit(SECTION))
    return F.sha2(F.array_join(F.transform(starts, lambda i: F.md5(F.array_join(F.slice(paragraphs, i, SECTION), ""))), ""), 256)


def fingerprint(root: Column, leaves: Column) -> Column:
    return F.concat(root, F.lit(":"), F.array_join(leaves, ""))


def likeness(leaves_a: Column, leaves_b: Column) -> Column:
    """The share of distinct leaves that two fingerprints have in common, from 0 to 1; two empty texts are alike."""
    a, b = F.array_remove(leaves_a, "/"), F.array_remove(leaves_b, "/")
    most = F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """docs with ``root``, ``leaves`` and ``fingerprint`` of text; a null text is empty. Columns of these names are replaced."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.withColumns({"root": root(text), "leaves": leaves(text)})
    return found.withColumn("fingerprint", fingerprint(F.col("root"), F.col("leaves")))


def with_next(docs: DataFrame, carried: list[str]) -> DataFrame:
    """docs with ``next_<column>`` of the row with the next larger doc_id; the last row's next is the first row.

    Rows that share a doc_id follow each other in the order of ``text``'s hash; a
    null doc_id is larger than all others. Rows are cut into ranges of doc_id,
    and each range also gets a copy of the next one's first row, so that the
    texts move once and no task sees more than a range.
    """
    docs = docs.withColumns({"ordinal": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)), "turn": F.xxhash64("text")})
    stats = docs.agg(F.count("*").alias("n"), F.min("ordinal").alias("least"), F.percentile_approx("ordinal", [i / 64 for i in range(1, 65)], 10_000).alias("cuts")).first()
    # 64 ranges with about as many rows each, cut again at even distances
    edges = sorted({stats.least or 0, *(stats.cuts or [])})
    parts = max(1, min(RANGES, stats.n // RANGE_ROWS) // len(edges))
    at = F.size(F.filter(F.array(*map(F.lit, edges)), lambda e: e <= F.col("ordinal")))
    low, high = F.element_at(F.array(*map(F.lit, edges)), at), F.element_at(F.array(*map(F.lit, [*edges[1:], edges[-1]])), at)
    docs = docs.withColumn("range", at * parts + F.floor((F.col("ordinal") - low).cast("double") / (high - low + 1) * parts).cast("int"))
    firsts = docs.groupBy("range").agg(F.min(F.struct("ordinal", "turn")).alias("first"))
    everyone = Window.partitionBy()
    firsts = firsts.select("first.*", F.coalesce(F.lag("range").over(Window.orderBy("range")), F.max("range").over(everyone)).alias("into"))
    # one row for each range, of which there are at most RANGES and 64 more
    borders = docs.select("ordinal", "turn", *carried).join(F.broadcast(firsts), ["ordinal", "turn"]).dropDuplicates(["ordinal", "turn"])
    borders = borders.select(F.col("into").alias("range"), F.lit(True).alias("border"), *carried)
    rows = docs.withColumn("border", F.lit(False)).unionByName(borders, allowMissingColumns=True)
    order = Window.partitionBy("range").orderBy("border", "ordinal", "turn")
    return rows.withColumns({f"next_{c}": F.lead(c).over(order) for c in carried}).where("not border").drop("ordinal", "turn", "range", "border")


def fingerprints_after_edit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How alike each document's fingerprint is to that of an edited copy and of the next document.

    The edit replaces the last half of the text by the beginning of the next document.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(fingerprint_documents(docs).select("doc_id", "text", "root", "leaves"), ["text", "leaves"])
    half = F.floor(F.length("text") / 2).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)))
    rows = rows.withColumn("edited_leaves", leaves(F.col("edited")))
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("root"), F.col("leaves")).alias("fingerprint"),
        fingerprint(root(F.col("edited")), F.col("edited_leaves")).alias("edited_fingerprint"),
        likeness(F.col("leaves"), F.col("edited_leaves")).alias("near_edited"),
        likeness(F.col("leaves"), F.col("next_leaves")).alias("near_next"),
    )
