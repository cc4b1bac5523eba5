"""Language identification by held-out accuracy, and its codewords."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlog.llm.language_id import codewords, identify_language, train_language_model


@pytest.mark.parametrize("n", [2, 3, 4, 5, 6, 12, 40])
def test_codewords_are_apart(n):
    code = codewords(n)
    distance = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
    assert min(distance) >= (1 if n == 2 else 2 if n == 3 else 3)
    assert not (np.abs(code.sum(axis=0)) == n).any()


def test_held_out_accuracy(spark, sf_mid):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet")
    held_out = F.col("doc_id") % 3 == 0
    model = train_language_model(documents.where(~held_out))
    found = identify_language(documents.where(held_out), model)
    right, n = found.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right > 0.98 * n


def test_odd_rows(documents, no_documents, rows):
    assert {r["lang_pred"] for r in identify_language(documents, train_language_model(documents)).collect()} == {"und"}
    labelled = documents.withColumn("lang", F.when(F.col("text").contains("é"), "xx").when(F.col("text") != "", "yy"))
    found = identify_language(labelled, train_language_model(labelled))
    assert found.columns == [*documents.columns, "lang_pred", "score", "ambiguous"]
    got = found.collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert (r["lang_pred"] == "und") == (not any(map(str.isalpha, r["text"] or "")))
        assert 0 <= r["score"] <= 1
    assert identify_language(no_documents, train_language_model(no_documents)).count() == 0
