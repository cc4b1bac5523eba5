"""Positions in a sort order as data, from one distributed sort.

Rows are range-partitioned and sorted once. A streaming pass numbers the rows of every group inside each
partition. A group that began in an earlier partition is then shifted by the rows it has there, which
takes two numbers per partition. No task ever holds a whole group, so a chain, a block or a transaction
may have any share of the rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chainlog.session import materialize, ship_package


def _group_number(columns: list[str]) -> Column:
    """A number that tells neighbouring groups apart, nulls included."""
    return F.xxhash64(*(x for c in columns for x in (F.col(c), F.col(c).isNull())))


def _numbers(groups: np.ndarray, last: tuple[int, int] | None) -> np.ndarray:
    """1-based places inside runs of equal numbers; ``last`` is the (group, place) of the row before."""
    new = np.concatenate([[True], groups[1:] != groups[:-1]])
    places = np.arange(len(groups)) - np.flatnonzero(new)[np.cumsum(new) - 1] + 1
    if last is not None and groups[0] == last[0]:
        places[np.cumsum(new) == 1] += last[1]
    return places


def with_positions(df: DataFrame, order: list[str], positions: dict[str, int]) -> DataFrame:
    """``df`` with 1-based positions by ``order``; nulls come first and equal rows take consecutive places.

    Each position counts anew wherever the first columns of ``order`` change, as many of them as
    ``positions`` says for it: with ``order`` chain, block, index, 1 gives places in a chain and 2 those in a block.
    """
    spark = df.sparkSession
    ship_package(spark)
    names = list(positions)
    groups = {name: f"_group_{k}" for k, name in enumerate(names)}
    keyed = df.select("*", *(_group_number(order[: positions[n]]).alias(groups[n]) for n in names))
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: dict[str, tuple[int, int]] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = dict(zip(batch.schema.names, batch.columns))
            for name in names:
                own = columns[groups[name]].to_numpy()
                places = _numbers(own, last.get(name))
                last[name] = (own[-1], places[-1])
                columns[name] = pa.array(places)
            yield pa.RecordBatch.from_pydict(columns)

    schema = StructType([*ordered.schema, *(StructField(n, LongType()) for n in names)])
    numbered = materialize(ordered.mapInArrow(number, schema), "positions")
    # A partition's last row has the greatest values of its order; its places are what the next partition goes on from.
    whole = F.struct(*order)
    ends = numbered.groupBy("_part").agg(
        *(F.min_by(groups[n], whole).alias(f"first_{n}") for n in names),
        *(F.max_by(F.struct(groups[n], n), F.struct(whole, n)).alias(f"last_{n}") for n in names),
    )
    before: dict[str, Counter] = {n: Counter() for n in names}
    shifts = []
    for r in ends.orderBy("_part").collect():  # one row per partition
        shifts.append((r["_part"], *(x for n in names for x in (r[f"first_{n}"], before[n][r[f"first_{n}"]]))))
        for n in names:
            before[n][r[f"last_{n}"][0]] += r[f"last_{n}"][1]
    columns = ", ".join(f"_first_{k} bigint, _before_{k} bigint" for k in range(len(names)))
    table = F.broadcast(spark.createDataFrame(shifts, f"_part int, {columns}"))
    place = lambda k, n: F.col(n) + F.when(F.col(groups[n]) == F.col(f"_first_{k}"), F.col(f"_before_{k}")).otherwise(0)
    return numbered.join(table, "_part").select(*df.columns, *(place(k, n).alias(n) for k, n in enumerate(names)))
