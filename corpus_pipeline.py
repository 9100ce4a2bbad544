"""Turn a corpus of web documents into packed training sequences.

Each stage takes the documents that the stage before it kept. ``run`` writes
every stage's documents to the shared folder of ``spark.checkpoint.dir`` before
the next one reads them, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.llm.lines import drop_common_lines
from tunetrail.llm.mixing import mix_sources, mixed_texts
from tunetrail.llm.packing import pack_documents
from tunetrail.llm.similar import keep_one_per_group
from tunetrail.llm.toxicity import held_out, learn_grammar, score_toxicity
from tunetrail.sources.storage import run_dir


def _apart(docs: DataFrame) -> DataFrame:
    """doc_id, source and text, and the other columns in one, where no name clashes with those that operators add."""
    return docs.select("doc_id", "source", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("document"))


def _together(found: DataFrame, docs: DataFrame, new_text: str | None = None) -> DataFrame:
    """The columns of docs again; with a new text, n_chars is counted again."""
    text = F.col(new_text or "text")
    columns = {c: F.col("document")[c] for c in docs.columns} | {"text": text}
    if new_text and "n_chars" in columns:
        columns["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return found.select([column.alias(name) for name, column in columns.items()])


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the grammar, fitted on labelled ones, does not find toxic.

    A null text is empty and stays; repeated rows are judged alike. All columns
    keep their values, whatever their names, here and in the stages below.
    """
    grammar = learn_grammar(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out()))
    return _together(score_toxicity(_apart(docs), grammar).where("toxicity < 0.7"), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that five or more of them share.

    A null text becomes an empty one; rows that share a doc_id count as one document.
    """
    return _together(drop_common_lines(_apart(docs)), docs, "kept_text")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Of repeated rows one stays; texts without words, null ones too, all stay.
    """
    return _together(keep_one_per_group(_apart(docs)), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The words that a mix of all sources takes, with a row for each time around a document.

    Texts without words have nothing to take and end here; repeated rows are
    taken alike; a null source is a source of its own.
    """
    return _together(mixed_texts(mix_sources(_apart(docs))), docs, "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's pieces and their places in sequences of 4096 tokens; a null text is empty."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("shared lines", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``; returns the last one's rows."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
