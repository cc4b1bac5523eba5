"""Sketch-based summaries for dashboards: distinct callers, transaction-size quantiles, heavy callers.

Distinct callers use HyperLogLog++ (``approx_count_distinct``) and quantiles
use the Greenwald-Khanna summary behind ``percentile_approx``: both keep a
small fixed-size state per group and merge partial states after the shuffle,
so neither a hot chain nor a busy day gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlog.functions.timecols import utc_day

# Relative standard deviation asked of the HyperLogLog++ sketch: a 1% rsd keeps
# estimates well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Rank accuracy of percentile_approx: an error of at most n / 10000 ranks.
QUANTILE_ACCURACY = 10_000


def approx_distinct_callers(events: DataFrame) -> DataFrame:
    """Estimated distinct callers per chain and UTC day of ingestion."""
    return events.groupBy("chain_id", utc_day("ingested_at").alias("day")).agg(
        F.approx_count_distinct("caller", rsd=DISTINCT_RSD).cast("double").alias("callers_estimate")
    )


def approx_tx_size_quantiles(summary: DataFrame) -> DataFrame:
    """p50, p90 and p99 of events per transaction per chain (approximate) and the exact maximum."""
    q = F.percentile_approx("event_count", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return summary.groupBy("chain_id").agg(q.alias("_q"), F.max("event_count").alias("max_events")).select(
        "chain_id",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
        F.col("max_events").cast("bigint").alias("max_events"),
    )


def approx_heavy_callers(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Callers with at least ``share`` of their chain's events.

    The per-caller counts are exact: a grouped count combines map-side, so
    each task ships one partial count per caller it saw and a caller holding
    a tenth of all events costs no more than any other. Totals per chain are
    one row per chain; adaptive execution sees their measured size and
    broadcasts them to the filter instead of shuffling the per-caller counts.
    """
    per_caller = events.groupBy("chain_id", "caller").agg(F.count(F.lit(1)).alias("_n"))
    totals = per_caller.groupBy("chain_id").agg(F.sum("_n").alias("_total"))
    return (
        per_caller.join(totals, "chain_id")
        .where(F.col("_n") >= F.lit(share) * F.col("_total"))
        .select("chain_id", "caller", F.col("_n").cast("double").alias("events_estimate"))
    )
