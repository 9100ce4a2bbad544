"""Toxicity on held-out labels, and what single transducers do."""

from __future__ import annotations

import pytest

from tunetrail.llm.toxicity import Grammar, learn_grammar, score_toxicity, toxicity_scores


@pytest.mark.parametrize("scale, least", [("sf0.01", 0.6), ("sf0.1", 0.8)])
def test_held_out_labels(spark, sf01, scale, least):
    folder = sf01.replace("sf0.01", scale)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    toxic = [r for r in rows if r.toxic]
    found = [r for r in rows if r.predicted]
    right = sum(r.toxic for r in found)
    print(scale, len(rows), "recall", right / len(toxic), "precision", right / len(found))
    assert right >= 0.95 * len(found)
    assert right >= least * len(toxic)


def test_transducers():
    grammar = Grammar()
    tags = grammar.tagger()
    score = lambda text: grammar.score(grammar.features(text, tags))  # made-up sentences
    assert score("You are an idiot.") > score("An idiot.") > score("He said idiot.") > score("A fine day.")
    assert score("You are not an idiot.") < score("You are an idiot.")
    assert score("I will kill you.") > score("I will kill time.")
    assert 0 <= score("") == score(None) < 0.5


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "y"), (1, "word " * 50_000, "z")], "doc_id long, text string, toxic string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    grammar = learn_grammar(docs, none)
    assert [r.toxicity < 0.5 for r in score_toxicity(docs, grammar).collect()] == [True] * 3
    assert score_toxicity(docs.limit(0), grammar).count() == 0
