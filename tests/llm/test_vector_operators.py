"""Clustering and hard-negative mining against plain NumPy versions, on made-up vectors in groups, with ties and repeated rows."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlog.llm import hard_negatives, vector_clusters
from chainlog.llm.split_tree import SplitTree
from chainlog.llm.whole_vectors import MOST, products, whole_components

SCHEMA = "vec_id bigint, embedding array<float>, label int, distance int, block int, anchor string, cluster string"
WIDTH = 6


@pytest.fixture(scope="module")
def made_up():
    """(id, components, label): groups of vectors, one vector that a third of the rows share, and unusable ones."""
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(5, WIDTH))
    rows = [(k, (middles[k % 5] + rng.normal(size=WIDTH) / 8).astype(np.float32).tolist(), k % 4) for k in range(400)]
    rows += [(k, rows[7][1], k % 3) for k in range(400, 600)]
    rows += [(600, None, 1), (601, [0.5] * WIDTH, None), (602, [0.5] * (WIDTH - 1) + [None], 1)]
    rows += [(603, [float("nan")] * WIDTH, 1), (604, [float("inf")] + [0.0] * (WIDTH - 1), 1), (605, [1e30] * WIDTH, 2), (606, [], 2)]
    return rows


@pytest.fixture(scope="module")
def embeddings(spark, made_up):
    full = [(*r, 1, 2, "a", "c") for r in made_up]
    return spark.createDataFrame(full + [full[20]], SCHEMA).repartition(3)


def whole(vector, scale):
    return [int(np.floor(scale * float(x))) for x in vector]


def usable_width(rows, width):
    return [r for r in rows if r[1] is not None and len(r[1]) == width and all(x is not None and abs(x) < 1e6 for x in r[1])]


def usable(rows):
    return usable_width(rows, WIDTH)


def test_whole_components(spark, embeddings, made_up):
    found = dict(embeddings.select("vec_id", whole_components("embedding", 64)).collect())
    assert {k for k, v in found.items() if v is None} == {600, 602, 603, 604, 605}
    assert found[606] == []
    assert all(found[k] == whole(v, 64) for k, v, _ in usable(made_up))


def test_products_stay_exact():
    large = np.array([[MOST - 1, 3], [1, -MOST + 1]], np.int64)
    assert products(large, large).tolist() == [[sum(int(x) * int(y) for x, y in zip(a, b)) for b in large] for a in large]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for axes, bits in ((2, 3), (3, 2), (4, 2)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        places = vector_clusters.hilbert_places(grid, bits)
        assert sorted(places) == list(range(len(grid)))
        steps = np.abs(np.diff(grid[np.argsort(places)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def clustered(rows, n_clusters, rounds, scale=64):
    """(id, cluster, squared distance) of each row by comparing all vectors with all centroids."""
    ids, vectors = [r[0] for r in rows], np.array([whole(r[1], scale) for r in rows])
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centroids = vectors[order[:n_clusters]]
    for left in range(rounds, -1, -1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        own = distances.argmin(axis=1)
        if left:
            centroids = np.array([vectors[own == k].sum(axis=0) // (own == k).sum() if (own == k).any() else c for k, c in enumerate(centroids)])
    return [(i, int(k), int(d)) for i, k, d in zip(ids, own, distances.min(axis=1))], centroids


@pytest.mark.parametrize("block_rows", [7, 256])
def test_clusters(embeddings, made_up, block_rows):
    vectors = embeddings.withColumn("vector", whole_components("embedding", 64))
    assigned, clusters = vector_clusters.cluster_vectors(vectors, n_components=WIDTH, n_clusters=9, block_rows=block_rows)
    want, centroids = clustered([*usable(made_up), made_up[20]], 9, 3)
    assert Counter(map(tuple, assigned.collect())) == Counter(want)
    inertia = Counter()
    for _, k, d in want:
        inertia[k] += d
    assert sorted((r["cluster"], r["centroid"], int(r["inertia"])) for r in clusters.collect()) == [(k, c.tolist(), inertia[k]) for k, c in enumerate(centroids)]


def test_boxes_rule_most_centroids_out_where_vectors_form_groups(made_up):
    """And never one that is nearest to a vector inside."""
    vectors = np.array([whole(r[1], 64) for r in usable(made_up)])
    centroids, near = np.array([vectors[k] for k in range(5)]), []
    order = np.argsort(vector_clusters.hilbert_places(np.clip(vectors // 32 + 8, 0, 15), 4))
    for at in range(0, len(vectors), 16):
        own = vectors[order[at : at + 16]]
        near.append(vector_clusters.possible_centroids(own.min(axis=0), own.max(axis=0), centroids))
        assert set(vector_clusters.nearest_centroids(own, centroids)[0]) <= set(near[-1])
    assert np.mean([len(x) for x in near]) < 3


def test_fewer_vectors_than_clusters_and_none(embeddings):
    vectors = embeddings.withColumn("vector", whole_components("embedding", 64))
    few = vectors.where(F.col("vec_id") < 3)
    assigned, clusters = vector_clusters.cluster_vectors(few, n_components=WIDTH)
    assert sorted(r["distance"] for r in assigned.collect()) == [0, 0, 0] and clusters.count() == 3
    assigned, clusters = vector_clusters.cluster_vectors(vectors.where("vec_id < 0"), n_components=WIDTH)
    assert assigned.columns == ["vec_id", "cluster", "distance"] and assigned.count() == clusters.count() == 0


def negatives(rows, anchor):
    """Every row of the result by comparing each anchor with all vectors."""
    rows = sorted(r for r in usable(rows) if r[2] is not None)
    ids, vectors, labels = np.array([r[0] for r in rows]), np.array([whole(r[1], 256) for r in rows]), np.array([r[2] for r in rows])
    found = []
    for a in np.flatnonzero([anchor(i) for i in ids]):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]][:10]
            found += [tuple(map(int, (ids[a], ids[p], k, ids[i], scores[p], scores[i]))) for k, i in enumerate(fit, 1)]
    return found


@pytest.mark.parametrize("block_rows, group", [(13, 4), (2048, 512)])
def test_hard_negatives(embeddings, made_up, monkeypatch, block_rows, group):
    monkeypatch.setattr(hard_negatives.index_vectors, "__defaults__", (hard_negatives.SAMPLE_ROWS, block_rows))
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", group)
    vectors = embeddings.withColumn("vector", whole_components("embedding", 256))
    found = hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 9 == 0)
    want = negatives(made_up, lambda i: i % 9 == 0)
    assert len(want) > 500
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_no_hard_negatives(embeddings):
    vectors = embeddings.withColumn("vector", whole_components("embedding", 256))
    for some in (vectors.where("vec_id < 0"), vectors.where("label = 2")):
        assert hard_negatives.mine_hard_negatives(some, F.col("vec_id") % 9 == 0).count() == 0


def test_the_tree_rules_out_only_leaves_without_a_match(made_up):
    vectors = np.array([whole(r[1], 256) for r in usable(made_up)])
    tree = SplitTree(vectors[::2], len(vectors), 20)
    leaves = tree.leaves(vectors, widen=True)
    assert tree.n_leaves > 10
    visited = []
    for own in vectors[::11]:
        scores = vectors @ own
        for low, high in ((scores.max() * 0.8, scores.max()), (scores.max() * 0.3, scores.max() * 0.31), (-5, 5)):
            near = set(tree.leaves_within(own, [(low, high)]))
            assert set(leaves[(scores >= low) & (scores <= high)]) <= near
            visited.append(len(near))
    assert np.mean(visited) < 0.6 * tree.n_leaves


def test_anchors_are_not_broadcast_for_each_block_they_meet(spark):
    vectors = [(k, k % 3, [k % 11, k % 7]) for k in range(300)]
    rows = spark.createDataFrame(vectors, "id bigint, label bigint, vector array<int>")
    index = hard_negatives.index_vectors(rows, sample_rows=100, block_rows=20)
    windows = F.expr("array(struct(0L AS slot, -1000L AS low, 1000L AS high)) AS windows")
    anchor = F.struct("id", "label", "vector", windows).alias("anchor")
    met = hard_negatives._meet(rows.select(F.lit(0).cast("bigint").alias("block"), anchor), index, True, 5)
    assert "BroadcastHashJoin" not in met._jdf.queryExecution().executedPlan().toString()
