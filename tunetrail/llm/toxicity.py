"""Score documents for toxicity with a weighted finite-state grammar over clauses.

Five small transducers read a clause's words together. The insult and threat
transducers emit weights; the target, negation and reported-speech transducers
keep a state that scales what the others emit: "you are an idiot" counts more
than "idiot", and "not an idiot" or "he said idiot" less. A document's clause
scores become one probability. Insults in any language are learned from labelled
documents, as words or word beginnings, beside a short list of common ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words that open each transducer's patterns.
INSULTS = "asshole bastard bitch clown coward creep cretin disgusting dumb fool freak idiot imbecile jerk liar loser moron pathetic pig retard scum stupid trash ugly worthless".split()
THREATS = "attack beat burn crush destroy hurt kill murder punch shoot stab strangle".split()
INTENTS = "gonna i'll shall we'll will".split()
TARGETS = "he he's her him she she's their them they they're you you're your yourself".split()
NEGATIONS = "ain't aren't isn't neither never no nor not wasn't weren't".split()
REPORTS = "accused alleged called claimed quoted reported said says shouted stated told wrote".split()

#: Labelled documents that the grammar is fitted on; more add little to a lexicon of frequent insults.
SAMPLE_ROWS = 20_000
#: Letters of the word beginnings that are tried as insults.
STEMS = range(4, 7)
#: Words that a negation or an announced intent reaches ahead.
REACH = 3
#: Words whose tag a worker remembers; then it starts anew.
REMEMBERED_WORDS = 100_000

_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;:\n]")


@dataclass
class Grammar:
    """insults: weight by word; stems: weight by word beginning; model: weights of a document's features."""

    insults: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, 3.0))
    stems: dict[str, float] = field(default_factory=dict)
    model: np.ndarray = field(default_factory=lambda: np.array([-3.0, 2.0, 0.5, 0.5, 0.0]))

    def tagger(self) -> dict[str, tuple[str, float] | None]:
        return _Tags(self)

    def features(self, text: str | None, tags: dict[str, tuple[str, float] | None]) -> list[float]:
        """Constant, total and largest clause score, number of scoring clauses and their share of all words."""
        tokens = _TOKEN.findall((text or "").lower())
        total = most = 0.0
        clauses = 0
        clause: list[tuple[int, str, float]] = []
        for at, tag in enumerate(map(tags.__getitem__, tokens)):
            if tag is None:
                continue
            if tag[0] != "end":
                clause.append((at, *tag))
            elif clause:
                score = clause_score(clause)
                total, most, clauses, clause = total + score, max(most, score), clauses + (score > 0), []
        if clause:
            score = clause_score(clause)
            total, most, clauses = total + score, max(most, score), clauses + (score > 0)
        return [1.0, log1p(total), log1p(most), log1p(clauses), log1p(100 * total / (len(tokens) + 20))]

    def score(self, features: list[float]) -> float:
        return 1 / (1 + exp(-max(-30.0, min(30.0, float(np.dot(self.model, features))))))


class _Tags(dict):
    """The transducer that reads each word, looked up once per word."""

    def __init__(self, grammar: Grammar) -> None:
        super().__init__()
        self.grammar = grammar

    def __missing__(self, word: str) -> tuple[str, float] | None:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        weight = max([self.grammar.insults.get(word, 0.0), *(self.grammar.stems.get(word[:n], 0.0) for n in STEMS if len(word) >= n)])
        tag = ("insult", weight) if weight else None
        for name, words in (("threat", THREATS), ("intent", INTENTS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS), ("end", ".!?;:\n")):
            if tag is None and word in words:
                tag = (name, 0.0)
        self[word] = tag
        return tag


def clause_score(clause: list[tuple[int, str, float]]) -> float:
    """What the composed transducers emit for one clause, given the place, tag and weight of its tagged words."""
    negated = intended = -REACH - 1  # places of the last negation and intent
    reported, aimed, score = 1.0, any(tag == "target" for _, tag, _ in clause), 0.0
    for at, tag, weight in clause:
        if tag == "report":
            reported = 0.5
        elif tag == "negation":
            negated = at
        elif tag == "intent":
            intended = at
        elif tag == "threat" and aimed and at - intended <= REACH:
            score += 3.0 * reported * (0.2 if at - negated <= REACH else 1.0)
        elif tag == "insult":
            score += weight * reported * (0.2 if at - negated <= REACH else 1.0) * (1.25 if aimed else 1.0)
    return score


def learn_grammar(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Grammar:
    """Fit a grammar on at most ``sample_rows`` labelled documents, chosen by a hash of doc_id.

    docs needs doc_id and text, labels doc_id and toxic (0 or 1; the larger of
    repeated rows counts). Without both kinds of labels the built-in lists and
    weights stay.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("toxic", F.col("text").cast("string"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents of each label by word and by word beginning; the empty word stands for all."""
        found = (Counter(), Counter())
        for batch in batches:
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text"), strict=True):
                words = set(_TOKEN.findall((text.as_py() or "").lower()))
                found[toxic > 0].update({*words, "", *(f"{w[:n]}*" for w in words for n in STEMS if len(w) >= n)})
        words = list(found[0] | found[1])
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in found)], ["word", "clean", "toxic"])

    counts = sample.mapInArrow(count, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    row = counts.where("word = ''").first()
    if not row or not row.toxic or not row.clean:
        return Grammar()
    base = row.toxic / (row.toxic + row.clean)
    # at most this share of clean holders; and too frequent in toxic documents for chance among a million words
    share = (F.col("toxic") + 0.0) / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(share / base) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - base))).otherwise(0.0)
    needed = log(1e6) if row.toxic >= 50 else log(1e3)
    chosen = counts.where(F.col("word") != "").where((share >= 0.8) & (surprise >= needed)).orderBy(F.desc(surprise), "word").limit(sample_rows).collect()
    grammar = Grammar()
    for r in chosen:
        weight = min(5.0, log((r.toxic + 0.5) / (r.clean + 0.5) * (1 - base) / base))
        if r.word.endswith("*"):
            grammar.stems[r.word[:-1]] = weight
        else:
            grammar.insults[r.word] = weight

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tags = grammar.tagger()
        for batch in batches:
            rows = [grammar.features(t.as_py(), tags) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int64()), pa.array(rows, pa.list_(pa.float64()))], ["toxic", "features"])

    described = sample.mapInArrow(describe, "toxic long, features array<double>").collect()  # a few numbers for each sampled row
    grammar.model = fit_logistic(np.array([r.features for r in described]), np.array([r.toxic for r in described], float))
    return grammar


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1]), slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """docs with ``toxicity``, the probability that a document is toxic; only text is read, and null is an empty text."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tags = grammar.tagger()
        for texts in batches:
            yield pd.Series([grammar.score(grammar.features(t, tags)) for t in texts], dtype="float64")

    return docs.withColumn("toxicity", F.pandas_udf(score, "double")(F.col("text").cast("string")))


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: a third of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, from a grammar fitted on the labels that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    grammar = learn_grammar(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()))
    scored = score_toxicity(docs, grammar)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))
