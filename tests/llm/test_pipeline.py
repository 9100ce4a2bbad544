"""The corpus pipeline, stage by stage."""

from __future__ import annotations

from corpus_pipeline import STAGES, run


def test_stages(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, sf01).checkpoint()
        assert docs.columns == columns
        assert docs.where("n_chars <> length(text)").count() == 0
        left = docs.count()
        assert left <= rows or name == "source mix"
        rows = left
    assert run(spark, sf01).agg({"length": "sum"}).first()[0] > 100_000


def test_odd_tables(spark, sf01):
    assert run(spark, sf01.replace("sf0.01", "odd")).count() > 0


def test_stages_keep_columns_named_like_their_own_and_take_odd_rows(spark, tmp_path):
    helpers = ["size", "target", "takes", "source_size", "rank", "ordinal", "row", "kept_text", "n_lines", "toxicity", "first_of_group", "first_text", "document"]
    schema = "doc_id long, text string, source string, n_chars int, " + ", ".join(f"`{h}` string" for h in helpers)
    own = [f"my {h}" for h in helpers]
    rows = [(i, f"words of text {i} " * 9, "ab"[i % 2], 1, *own) for i in range(30)]
    rows += [(40, None, None, None, *own), (None, "", "a", 0, *own), rows[0], rows[0]]  # nulls and repeated rows
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for table in (rows, []):
        docs = spark.createDataFrame(table, schema)
        for _, stage in STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path)).checkpoint()
            assert docs.columns == spark.createDataFrame([], schema).columns
            kept = docs.collect()
            assert all([r[h] for h in helpers] == own for r in kept) and bool(kept) == bool(table)
        assert STAGES[-1][1](spark, docs, str(tmp_path)).count() >= len(kept)
