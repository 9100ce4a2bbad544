"""Secrets against regular expressions in Python. All credentials here are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tunetrail.llm.secrets import find_secrets, written_spans

KINDS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}


def _base(text: str | None) -> str:
    found = [(m.start(), k, name, m.end()) for k, (name, (pattern, group, least)) in enumerate(KINDS.items()) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return ",".join(f"{name}:{a}:{b}" for a, _, name, b in sorted(found))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_known_patterns(spark, sf01, folder):
    docs = spark.read.parquet(f"{sf01.replace('sf0.01', folder)}/documents.parquet").select("doc_id", "text")
    got = find_secrets(docs).select("text", written_spans(F.col("base")).alias("spans")).collect()
    assert [r.spans for r in got] == [_base(r.text) for r in got]
    assert any(r.spans for r in got)


def test_odd_texts(spark):
    texts = [None, "", "é𝄞 password=token: abcdefghij", 'API_KEY = "a.b-c=d/e+f" token=short secret:12345678', "AKIA AKIAAKIAAKIA1234 xAKIA" + "Z" * 12, "f" * 31 + " " + "0f" * 16 + "g" + "1" * 40, "x" * 200_000, "PassWord:=nothing1 passwd:'12345678'", "token=\n12345678", "secret=" * 30]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, base string")
    got = find_secrets(docs).orderBy("doc_id").select(written_spans(F.col("base")).alias("spans")).collect()
    assert [r.spans for r in got] == [_base(t) for t in texts]


def test_letters_whose_other_case_is_in_ascii(spark):
    texts = ["paſſword=12345678", "to\u212aen: abcdefgh1", "apİ_key=ıſ345678", "SECRET='abc\u212adefg'", "ſecret=1234567", "paßword=12345678"]
    either_case = KINDS | {"assign": (re.compile(KINDS["assign"][0].pattern, re.I), 2, 8)}
    expected = [",".join(f"{name}:{m.start()}:{m.end()}" for name, (pattern, group, least) in either_case.items() for m in pattern.finditer(t) if len(m[group]) >= least) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = find_secrets(docs).orderBy("doc_id").select(written_spans(F.col("base")).alias("spans")).collect()
    assert [r.spans for r in got] == expected
    assert [bool(e) for e in expected] == [True, True, True, True, False, False]


def test_random_strings_are_told_from_names(spark):
    rng = random.Random(4)
    keys = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(100)] + [hashlib.sha256(bytes([i])).hexdigest().upper() for i in range(20)]
    names = [f"src/{a}_{b}/test-{c}-v{rng.randint(1, 99)}" for a in ("common", "network", "application") for b in ("handlers", "settings", "interfaces") for c in ("connection", "authentication", "serialization")]
    docs = spark.createDataFrame([(i, f"made up {t} here") for i, t in enumerate(keys + names)], "doc_id long, text string")
    found = {r.doc_id for r in find_secrets(docs).where("size(random) > 0").collect()}
    assert len([i for i in found if i < len(keys)]) >= 0.9 * len(keys)
    assert len([i for i in found if i >= len(keys)]) <= 0.1 * len(names)
    assert find_secrets(docs.limit(0)).count() == 0
