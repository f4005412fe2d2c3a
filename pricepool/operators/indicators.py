"""Market indicators: Bitcoin dominance and total market cap.

Both are irregular point series.  The price tables take per-bucket means of
each, or means over readings of the two series taken at exactly the same
second ("pairs").
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepool.functions.time import bucket_start


def bucket_mean(points: DataFrame, value: str, grain: str | int, out: str) -> DataFrame:
    """Mean of ``value`` per UTC bucket, nulls ignored: bucket_s, out, points."""
    return (
        points.where(F.col(value).isNotNull())
        .groupBy(bucket_start("epoch_s", grain).alias("bucket_s"))
        .agg(F.avg(value).alias(out), F.count(F.lit(1)).alias("points"))
    )


def pair_indicators(dominance: DataFrame, caps: DataFrame) -> DataFrame:
    """Every dominance reading with every cap reading of the same second.

    A second with k dominance rows and m cap rows yields k*m rows; that
    product is the result asked for.  Adaptive execution splits a second that
    is much larger than the rest (skew join).  Columns: epoch_s, percent, cap.
    """
    d = dominance.where(F.col("percent").isNotNull()).select("epoch_s", "percent")
    c = caps.where(F.col("cap").isNotNull()).select("epoch_s", "cap")
    return d.join(c, "epoch_s", "inner").select("epoch_s", "percent", "cap")


def paired_second_sums(dominance: DataFrame, caps: DataFrame) -> DataFrame:
    """Per second, the sums over all k*m pairs without building the pairs.

    Each side is first reduced to (k, sum) per second, so the join is one row
    against one row.  Over the pairs of a second, the dominance sum is
    ``m * sum_percent``, the cap sum ``k * sum_cap`` and the pair count
    ``k * m``.  Columns: epoch_s, pct_total, cap_total, pairs.
    """
    d = (
        dominance.where(F.col("percent").isNotNull())
        .groupBy("epoch_s")
        .agg(F.count(F.lit(1)).alias("k"), F.sum("percent").alias("pct_sum"))
    )
    c = (
        caps.where(F.col("cap").isNotNull())
        .groupBy("epoch_s")
        .agg(F.count(F.lit(1)).alias("m"), F.sum("cap").alias("cap_sum"))
    )
    return d.join(c, "epoch_s", "inner").select(
        "epoch_s",
        (F.col("pct_sum") * F.col("m")).alias("pct_total"),
        (F.col("cap_sum") * F.col("k")).alias("cap_total"),
        (F.col("k") * F.col("m")).alias("pairs"),
    )


def paired_bucket_means(dominance: DataFrame, caps: DataFrame, grain: str | int) -> DataFrame:
    """Means of dominance and cap over each bucket's same-second pairs, each
    pair weighing once.  Columns: bucket_s, dominance_pct, market_cap, pairs."""
    s = paired_second_sums(dominance, caps)
    return (
        s.groupBy(bucket_start("epoch_s", grain).alias("bucket_s"))
        .agg(F.sum("pct_total").alias("p"), F.sum("cap_total").alias("c"), F.sum("pairs").alias("pairs"))
        .select(
            "bucket_s",
            (F.col("p") / F.col("pairs")).alias("dominance_pct"),
            (F.col("c") / F.col("pairs")).alias("market_cap"),
            "pairs",
        )
    )
