"""Exact top-k per group without sorting a whole group in one task.

A window ranking every row of a group puts the group in one task; with a hot
group (one chain holding most rows) that task holds most of the data. Here the
rows are first ranked inside (group, salt) buckets and cut to k per bucket,
then the survivors (at most k per bucket) are ranked per group. The result is
the same as one window over the group: a row in the overall top k is in the top
k of its own bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 64


def top_k(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    salt_cols: list[str] | None = None,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Rows ranked 1..k within each ``group`` by ``order`` (ties must be broken by ``order``)."""
    salt_source = F.xxhash64(*[F.col(c) for c in (salt_cols or df.columns)])
    salted = df.withColumn("_salt", F.pmod(salt_source, F.lit(salt_buckets)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        survivors.withColumn(rank_col, F.row_number().over(final).cast("bigint"))
        .where(F.col(rank_col) <= k)
        .drop("_salt", "_r")
    )
