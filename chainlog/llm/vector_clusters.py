"""Clustering vectors around centroids, with zone maps that rule centroids out for whole blocks.

Vectors are put in the order of a Hilbert curve through the components that vary most, so that
neighbours in the order are near each other in space, and cut into blocks. Each block carries the least
and greatest value of every component, a box around its vectors, and their sum. In a round, the distances from a
centroid to the nearest and the farthest point of the box tell which centroids can be nearest to any vector
of the block. Where one is left, the block's sum is counted for it and no vector is looked at; else the
vectors are compared exactly with those left.

Spark writes the blocks once; each round reads them and brings back one sum per centroid and component. How much is
ruled out depends on the vectors: most centroids where they form groups, next to none where they
point evenly in all directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlog.llm.whole_vectors import matrix, products, squares
from chainlog.session import materialize, ship_package

BLOCK_ROWS = 256
CURVE_COMPONENTS = 15
CURVE_BITS = 4


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row on the Hilbert curve through the grid of 2^bits steps a column; at most 63 bits in all."""
    axes = points.T.astype(np.int64).copy()
    top = 1 << bits - 1
    step = top
    while step > 1:  # turn and mirror each sub-cube as the curve runs through it
        below = step - 1
        for axis in axes:
            high = (axis & step) > 0
            swapped = np.where(high, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(high, below, swapped)
            axis ^= swapped
        step >>= 1
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    flips = np.zeros(axes.shape[1], np.int64)
    step = top
    while step > 1:
        flips ^= np.where((axes[-1] & step) > 0, step - 1, 0)
        step >>= 1
    axes ^= flips
    places = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            places = places << 1 | axis >> bit & 1
    return places


def _spreads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task, the number, sum and sum of squares of each component."""
    n, total, square = 0, 0.0, 0.0
    for batch in batches:
        vectors = matrix(batch.column(0)).astype(np.float64)
        if len(vectors):
            n, total, square = n + len(vectors), total + vectors.sum(axis=0), square + (vectors**2).sum(axis=0)
    if n:
        yield pa.RecordBatch.from_pydict({"component": np.arange(len(total)), "n": [n] * len(total), "total": total, "square": square})


def _curve_place(vectors: DataFrame) -> Column:
    """The place of column ``vector`` on a curve through the components that vary most, in steps of their spread."""
    sums = vectors.select("vector").mapInArrow(_spreads, "component bigint, n bigint, total double, square double")
    per_component = sums.groupBy("component").agg(F.sum("n"), F.sum("total"), F.sum("square")).orderBy("component").collect()
    _, n, total, square = np.array(per_component, float).reshape(-1, 4).T
    middle = total / n
    spread = np.sqrt(np.maximum(square / n - middle**2, 0))
    used = np.sort(np.argsort(-spread, kind="stable")[:CURVE_COMPONENTS])
    middle, spread = middle[used], np.maximum(spread[used], 1e-9)
    steps = 1 << CURVE_BITS

    @F.arrow_udf("bigint")
    def place(column: pa.Array) -> pa.Array:
        if not len(column) or not len(used):
            return pa.array([0] * len(column), pa.int64())
        # Two spreads on either side of the middle cover nearly all; what lies beyond goes to the outer steps.
        grid = np.floor(((matrix(column)[:, used] - middle) / spread + 2) * steps / 4)
        return pa.array(hilbert_places(np.clip(grid, 0, steps - 1).astype(np.int64), CURVE_BITS))

    return place("vector")


def _blocks(block_rows: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for at in range(0, batch.num_rows, block_rows):
                own = batch.slice(at, block_rows)
                vectors = matrix(own.column("vector"))
                rows.append((own.column("key").to_pylist(), vectors.ravel(), vectors.min(axis=0), vectors.max(axis=0), vectors.sum(axis=0)))
            kinds = [batch.column("key").type, pa.int32(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.list_(kind)) for x, kind in zip(zip(*rows) if rows else [[]] * 5, kinds)],
                names=["keys", "vectors", "least", "greatest", "total"],
            )

    return cut


def possible_centroids(least: np.ndarray, greatest: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids may be nearest to a point of a box: those not farther from it than another is from its far corner."""
    below, above = least - centroids, centroids - greatest
    nearest = squares(np.maximum(np.maximum(below, above), 0))
    farthest = squares(np.maximum(np.abs(least - centroids), np.abs(greatest - centroids)))
    return np.flatnonzero(nearest <= farthest.min())


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(the nearest centroid's row, its squared distance) for each vector; the first of equally near ones."""
    distances = squares(vectors)[:, None] + squares(centroids) - 2 * products(vectors, centroids)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(vectors)), nearest]


def _sums(centroids: np.ndarray):
    """Per task, the number and sum of each centroid's vectors, a row for each component."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = centroids.shape
        total, n = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            least, greatest, whole = (matrix(batch.column(c)) for c in ("least", "greatest", "total"))
            for i, values in enumerate(batch.column("vectors")):
                near = possible_centroids(least[i], greatest[i], centroids)
                count = len(values) // width
                if len(near) == 1:
                    total[near] += whole[i]
                    n[near] += count
                    continue
                vectors = values.values.to_numpy().astype(np.int64).reshape(count, width)
                own = near[nearest_centroids(vectors, centroids[near])[0]]
                n += np.bincount(own, minlength=k)
                order = np.argsort(own, kind="stable")
                present, first = np.unique(own[order], return_index=True)
                total[present] += np.add.reduceat(vectors[order], first)
        yield pa.RecordBatch.from_pydict(
            {
                "cluster": np.repeat(np.arange(k), width),
                "component": np.tile(np.arange(width), k),
                "n": np.repeat(n, width),
                "total": total.ravel(),
            }
        )

    return add


def _assigned(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least, greatest = (matrix(batch.column(c)) for c in ("least", "greatest"))
            for i, values in enumerate(batch.column("vectors")):
                near = possible_centroids(least[i], greatest[i], centroids)
                vectors = values.values.to_numpy().astype(np.int64).reshape(-1, centroids.shape[1])
                own, distances = nearest_centroids(vectors, centroids[near])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys")[i].values, pa.array(near[own], pa.int32()), pa.array(distances)], names=["key", "cluster", "distance"]
                )

    return assign


def starting_centroids(vectors: DataFrame, seed: int, n_clusters: int, key: str = "key") -> np.ndarray:
    """The vectors whose keys, written after ``seed`` and a colon, have the least SHA-256, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = vectors.where(F.col(key).isNotNull()).orderBy(digest, "vector").select("vector").limit(n_clusters).collect()
    return np.array([r["vector"] for r in first], np.int64)


def cluster_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "vector",
    n_components: int = 64,
    n_clusters: int = 16,
    rounds: int = 3,
    seed: int = 1,
    block_rows: int = BLOCK_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """(key, cluster, distance) of each row, and (cluster, centroid, inertia) of each cluster.

    ``vector`` holds arrays of ints; rows with a null one or another number of components are left out. Each round assigns the vectors to
    the nearest centroid by squared Euclidean distance (of equally near ones the first) and moves every centroid
    that has vectors to the floor of their mean. Then they are assigned once more. ``distance`` is squared,
    ``inertia`` its sum over the cluster. Repeated rows count as often as they come, rows with a null key never start a cluster, and
    with fewer rows than clusters there are fewer clusters. An empty table gives two empty ones. Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(F.size("vector") == n_components)
    centroids = starting_centroids(rows, seed, n_clusters)
    kind, clusters = rows.schema["key"].dataType.simpleString(), "cluster int, centroid array<bigint>, inertia decimal(38,0)"
    if not len(centroids):
        none = rows.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"))
        return none.where(F.lit(False)), spark.createDataFrame([], clusters)
    # The key's hash parts rows with one place on the curve, so that a vector that very many rows share fills no single task.
    placed = rows.withColumn("place", _curve_place(rows)).withColumn("salt", F.xxhash64("key"))
    ordered = placed.repartitionByRange("place", "salt").sortWithinPartitions("place", "salt").select("key", "vector")
    block = f"keys array<{kind}>, vectors array<int>, least array<int>, greatest array<int>, total array<bigint>"
    blocks = materialize(ordered.mapInArrow(_blocks(block_rows), block), "vector-blocks")
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sums(centroids), "cluster bigint, component bigint, n bigint, total bigint")
        moved = sums.groupBy("cluster", "component").agg(
            F.sum("n").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
        )
        for r in moved.where("n > 0").collect():
            centroids[r["cluster"], r["component"]] = int(r["total"]) // r["n"]
    assigned = materialize(blocks.mapInArrow(_assigned(centroids), f"key {kind}, cluster int, distance bigint"), "vector-clusters")
    inertia = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia"))
    known = {r["cluster"]: r["inertia"] for r in inertia.collect()}
    table = [(k, own.tolist(), known.get(k, Decimal(0))) for k, own in enumerate(centroids)]
    return assigned.withColumnRenamed("key", key), spark.createDataFrame(table, clusters)
