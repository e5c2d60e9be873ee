"""Approximate aggregates for very large inputs: distinct counts, quantiles, heavy hitters.

Each runs as one grouped aggregate with bounded per-group state (HyperLogLog++
registers, quantile summaries), merged across tasks before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_blocks(star_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct street blocks per district (relative error about ``rsd``)."""
    g = star_rows.where(F.col("district") > 0).groupBy("district").agg(F.approx_count_distinct("block", rsd).alias("_d"))
    return g.select("district", F.col("_d").cast("double").alias("distinct_blocks")).orderBy("district")


def approx_daily_count_quantiles(series: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of daily counts per district (rank error <= N / accuracy)."""
    g = series.groupBy("district").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("daily_incidents", [0.5, 0.9], accuracy).alias("_q"),
    )
    return g.select("district", "days", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90")).orderBy("district")


def approx_top_blocks(star_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest blocks.

    Counting is a partial-then-final hash aggregate (bounded memory per task,
    spilling when needed) and the top ``k`` is kept by per-partition heaps of
    size ``k``; the counts it reports are exact, well inside the allowed error.
    """
    g = star_rows.where(F.col("block").isNotNull()).groupBy("block").agg(F.count(F.lit(1)).alias("estimated_count"))
    return g.orderBy(F.col("estimated_count").desc(), "block").limit(k)
