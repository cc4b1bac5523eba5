"""Mining hard negatives: for an anchor and each vector most like it, the most similar vectors of other labels.

All vectors are laid out in the leaves of a tree over split points (see ``split_tree``) and
stored in blocks. A search asks for the vectors with the greatest inner products inside a window. It first looks
into the anchor's own leaf, which as a rule narrows the window from below, and then into the blocks of all leaves that the
tree can't rule out for that window. Anchors meet blocks in groups, and each meeting returns
its few best, so that results are exact whatever the tree rules out, and no task
holds more than one block and one group at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlog.llm.split_tree import SplitTree
from chainlog.llm.whole_vectors import matrix, products
from chainlog.session import materialize, ship_package

SAMPLE_ROWS = 8192
BLOCK_ROWS = 2048
GROUP_ANCHORS = 512
_NONE = np.iinfo(np.int64).min
_PART_BITS = 32


@dataclass
class VectorIndex:
    """Blocks (block, rows) of all vectors, and the tree with the number of blocks of each leaf."""

    blocks: DataFrame
    tree: Broadcast


def index_vectors(rows: DataFrame, sample_rows: int = SAMPLE_ROWS, block_rows: int = BLOCK_ROWS) -> VectorIndex:
    """Lay out all of ``rows`` (id, label, vector) by a tree fitted on ``sample_rows`` of them, chosen by their hash.

    Leaves come to about a block; where the sample is too small for that, or many vectors are
    equal, a leaf has several blocks. Rows that are equal in all columns are stored once.
    """
    spark = rows.sparkSession
    ship_package(spark)
    n_rows, order = rows.count(), F.xxhash64("id", "label", "vector")
    # Every task hands its first rows to the driver, so they are chosen from about twice as many as are wanted.
    share = 2 * sample_rows / max(n_rows, 1)
    some = rows.where(order < F.lit(int((share - 0.5) * 2**64))) if share < 1 else rows
    sample = some.orderBy(order, "id", "label", "vector").select("vector").limit(sample_rows).collect()
    tree = SplitTree(np.array([r["vector"] for r in sample], np.int64), n_rows, block_rows)

    @F.arrow_udf("bigint")
    def leaf(vectors: pa.Array) -> pa.Array:
        return pa.array(tree.leaves(matrix(vectors)))

    def widened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(max(tree.n_leaves, 1), np.int64)
        for batch in batches:
            n += np.bincount(tree.leaves(matrix(batch.column("vector")), widen=True), minlength=len(n))
        found = [*tree.ranges(), *((-1, 0, k, float(x), 0.0) for k, x in enumerate(n.tolist()))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, kind) for x, kind in zip(zip(*found), [pa.int64()] * 3 + [pa.float64()] * 2)],
            names=["node", "point", "subtree", "nearest", "farthest"],
        )

    # As many rows as the tree has ranges, and one per leaf (node -1) with its number of vectors.
    ranges = rows.select("vector").mapInArrow(widened, "node bigint, point bigint, subtree bigint, nearest double, farthest double")
    n_blocks = np.ones(max(tree.n_leaves, 1), np.int64)
    for r in (
        ranges.groupBy("node", "point", "subtree")
        .agg(F.min("nearest").alias("nearest"), F.max("farthest").alias("farthest"), F.sum("nearest").alias("total"))
        .collect()
    ):
        if r["node"] < 0:
            n_blocks[r["subtree"]] = -(-int(r["total"]) // block_rows)
        else:
            tree.set_range(r["node"], r["point"], r["subtree"], r["nearest"], r["farthest"])
    part_counts = F.array(*(F.lit(int(n)).cast("bigint") for n in n_blocks))
    placed = rows.select(F.struct("id", "label", "vector").alias("row"), leaf("vector").alias("leaf"), F.xxhash64("id").alias("hash"))
    block = F.shiftleft("leaf", _PART_BITS) + F.pmod("hash", F.greatest(F.lit(1), F.get(part_counts, F.col("leaf").cast("int"))))
    blocks = placed.groupBy(block.alias("block")).agg(F.collect_set("row").alias("rows"))
    return VectorIndex(materialize(blocks, "vector-blocks"), spark.sparkContext.broadcast((tree, n_blocks)))


def _best(rows: pa.StructScalar, anchors: pa.StructScalar, same_label: bool, n_best: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(anchor, slot, id, score): the ``n_best`` greatest scores of a block in each window of each anchor."""
    rows, anchors = rows.values, anchors.values
    ids, labels = (rows.field(c).to_numpy() for c in ("id", "label"))
    vectors = matrix(rows.field("vector"))
    order = np.argsort(ids, kind="stable")
    ids, labels, vectors = ids[order], labels[order], vectors[order]
    own = anchors.field("id").to_numpy()
    scores = products(matrix(anchors.field("vector")), vectors)
    fit = (labels == anchors.field("label").to_numpy()[:, None]) == same_label
    fit &= ids != own[:, None]
    slots = anchors.field("windows")
    ends = np.concatenate([[0], np.cumsum(slots.value_lengths().to_numpy())])
    slot, low, high = (slots.flatten().field(c).to_numpy() for c in ("slot", "low", "high"))
    owner = np.repeat(np.arange(len(own)), np.diff(ends))
    for at in range(0, len(owner), GROUP_ANCHORS):  # all windows of a group at once would take memory
        some = slice(at, at + GROUP_ANCHORS)
        mine = scores[owner[some]]
        inside = fit[owner[some]] & (mine >= low[some, None]) & (mine <= high[some, None])
        mine = np.where(inside, mine, _NONE)
        least = np.partition(mine, -n_best, axis=1)[:, -n_best] if mine.shape[1] > n_best else np.full(len(mine), _NONE)
        window, place = np.nonzero(inside & (mine >= least[:, None]))
        score = mine[window, place]
        order = np.lexsort((place, -score, window))
        window, place, score = window[order], place[order], score[order]
        first = np.searchsorted(window, window)
        top = np.arange(len(window)) - first < n_best
        window, place, score = window[top], place[top], score[top]
        yield own[owner[some]][window], slot[some][window], ids[place], score


_FOUND = "array<struct<anchor: bigint, slot: bigint, id: bigint, score: bigint>>"


def _meet(anchors: DataFrame, index: VectorIndex, same_label: bool, n_best: int) -> DataFrame:
    """The best of each block for ``anchors`` (block, anchor), as (anchor, slot, id, score)."""

    @F.arrow_udf(_FOUND)
    def best(groups: pa.Array, blocks: pa.Array) -> pa.Array:
        parts, ends = [[] for _ in range(4)], [0]
        for group, rows in zip(groups, blocks):
            for found in _best(rows, group, same_label, n_best):
                for part, values in zip(parts, found):
                    part.append(values)
            ends.append(sum(map(len, parts[0])))
        columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *part]), pa.int64()) for part in parts]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, names=["anchor", "slot", "id", "score"]))

    n_groups = anchors.select("anchor.id").distinct().count() // GROUP_ANCHORS + 1
    groups = anchors.groupBy("block", F.pmod(F.xxhash64("anchor.id"), F.lit(n_groups)).alias("part")).agg(F.collect_list("anchor").alias("anchors"))
    # An anchor comes once for each block it meets, which the planner can't foresee: it would broadcast them all.
    return groups.hint("merge").join(index.blocks, "block").select(F.inline(best("anchors", "rows")))


def _top(found: DataFrame, n_best: int) -> DataFrame:
    """The ``n_best`` greatest scores of each anchor and slot, with their ``rank``; of equal ones the smaller id first."""
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n_best)


def greatest_in_windows(anchors: DataFrame, index: VectorIndex, same_label: bool, n_best: int) -> DataFrame:
    """(anchor, slot, id, score, rank): for each window of each anchor, the ``n_best`` vectors with the greatest inner products in it.

    ``anchors`` has one row (id, label, vector, windows) each, ``windows`` being an array of (slot, low, high).
    Only vectors of the anchor's label are looked at, or only those of others; never those with the anchor's id.
    """
    tree = index.tree

    @F.arrow_udf("array<bigint>")
    def home(vectors: pa.Array) -> pa.Array:
        own, n_blocks = tree.value
        return pa.array([[leaf << _PART_BITS | k for k in range(n_blocks[leaf])] for leaf in own.leaves(matrix(vectors)).tolist()], pa.list_(pa.int64()))

    @F.arrow_udf("array<bigint>")
    def elsewhere(vectors: pa.Array, windows: pa.Array) -> pa.Array:
        own, n_blocks = tree.value
        rows = matrix(vectors)
        wanted = []
        for vector, leaf, slots in zip(rows, own.leaves(rows).tolist(), windows):
            near = own.leaves_within(vector, [(s["low"].as_py(), s["high"].as_py()) for s in slots.values])
            wanted.append([x << _PART_BITS | k for x in near if x != leaf for k in range(n_blocks[x])])
        return pa.array(wanted, pa.list_(pa.int64()))

    anchor = F.struct("id", "label", "vector", "windows").alias("anchor")
    first = _top(_meet(anchors.select(F.explode(home("vector")).alias("block"), anchor), index, same_label, n_best), n_best)
    first = materialize(first.drop("rank"), "nearby-vectors")
    # Where a window is full, nothing below its last score can get in any more.
    full = first.groupBy("anchor", "slot").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n")).where(F.col("n") == n_best)
    known = full.groupBy(F.col("anchor").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("slot", "least"))).alias("least"))
    narrower = F.transform(
        "windows", lambda w: w.withField("low", F.greatest(w["low"], F.element_at(F.coalesce("least", F.create_map().cast("map<bigint,bigint>")), w["slot"])))
    )
    narrowed = anchors.join(known, "id", "left").withColumn("windows", narrower)
    rest = _meet(narrowed.select(F.explode(elsewhere("vector", "windows")).alias("block"), anchor), index, same_label, n_best)
    return _top(first.union(rest), n_best)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "vector",
    n_positives: int = 5,
    n_negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``is_anchor`` selects.

    Scores are inner products of ``vector``, an array of ints; higher ones come first, and of equal ones the
    smaller key. An anchor's positives are the first ``n_positives`` other rows of its label. A positive's negatives are the
    first ``n_negatives`` rows of other labels that score from ``least_percent`` to ``most_percent`` of what it scores itself.

    Rows with a null key, label or vector take no part, nor do vectors of another length than the first in order of keys.
    Equal rows count once. Of different rows with one key all are compared, but only the least is an anchor. A pair without negatives has no row.
    """
    rows = vectors.select(
        F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector"), is_anchor.alias("wanted")
    ).dropna(subset=["id", "label", "vector"])
    width = rows.agg(F.min_by(F.size("vector"), "id")).first()[0]
    rows = materialize(rows.where(F.size("vector") == F.lit(width)), "labelled-vectors")
    index = index_vectors(rows.drop("wanted"))
    anchors = rows.where("wanted").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    anchors = materialize(anchors, "anchors")
    everything = F.array(F.struct(F.lit(0).cast("bigint").alias("slot"), F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")))
    positives = greatest_in_windows(anchors.withColumn("windows", everything), index, True, n_positives)
    positives = materialize(positives.select(F.col("anchor").alias("id"), F.col("id").alias("positive"), "score"), "positives")
    window = F.struct(
        F.col("positive").alias("slot"),
        F.expr(f"({least_percent} * score + 99) DIV 100").alias("low"),
        F.expr(f"{most_percent} * score DIV 100").alias("high"),
    )
    # A positive that scores below zero has an empty window.
    windows = positives.where("score >= 0").groupBy("id").agg(F.collect_list(window).alias("windows"))
    negatives = greatest_in_windows(anchors.join(windows, "id"), index, False, n_negatives)
    scored = positives.select(F.col("id").alias("anchor"), F.col("positive").alias("slot"), F.col("score").alias("positive_score"))
    return negatives.join(scored, ["anchor", "slot"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("slot").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
