"""What the vector and license jobs return for a folder of stored tables, against plain versions."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from chainlog.llm import queries
from test_license_notices import names, words
from test_vector_operators import clustered, usable_width, whole


@pytest.fixture(scope="module")
def embeddings(spark, sf_small):
    return [tuple(r) for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]


def test_vector_clusters(spark, sf_small, embeddings):
    rows = usable_width(embeddings, 64)
    found, centroids = clustered(rows, 16, 3)
    inertia = Counter()
    for _, k, distance in found:
        inertia[k] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = [(i, k, d, inertia[k], sum(inertia.values()), digest[k]) for i, k, d in found]
    assert sorted(map(tuple, queries.vector_clusters(spark, sf_small).collect())) == sorted(want)


def test_hard_negatives_keep_their_rule(spark, sf_small, embeddings):
    label = {i: (x + 1) % 10 if i % 7 == 0 else x for i, _, x in embeddings}
    vector = {i: whole(v, 256) for i, v, _ in embeddings}
    score = lambda a, b: sum(x * y for x, y in zip(vector[a], vector[b]))
    found = queries.hard_negatives(spark, sf_small).collect()
    assert {r["anchor_id"] for r in found} == {i for i in label if i % 100 == 0}
    for r in found:
        a, p, n = r["anchor_id"], r["positive_id"], r["negative_id"]
        assert label[a] == label[p] != label[n]
        assert (r["positive_score"], r["negative_score"]) == (score(a, p), score(a, n))
        assert 30 * score(a, p) <= 100 * score(a, n) <= 90 * score(a, p)


def test_license_notices(spark, sf_small):
    texts = dict(spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect())
    for r in queries.license_notices(spark, sf_small).collect():
        found = names(texts[r["doc_id"]] or "")
        places = [k for _, k in found]
        assert (r["n_words"], r["n_base"]) == (len(words(texts[r["doc_id"]] or "")), len(found))
        assert (r["first_word"], r["last_word"]) == (min(places, default=None), max(places, default=None))
        assert r["base_labels"] == ",".join(sorted({label for label, _ in found}))
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(","))
