"""Ordered cuts: the newest n rows per group, and skipping the first k rows.

Neither is planned as a global sort.  Both first count rows per coarse time
bucket (a small, partially aggregated table), find the bucket where the cut
falls, and rank exactly only the rows near the cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepool.functions.time import bucket_start
from pricepool.session import checkpoint_root


# Per-group tables with at most this many rows (one row per group) are
# broadcast to the joins; their row count is checked, not estimated.
BROADCAST_GROUPS = 100_000


def _small(per_group: DataFrame, groups: int) -> DataFrame:
    """Broadcast a one-row-per-group table when its counted size allows;
    otherwise leave the join to the planner."""
    return F.broadcast(per_group) if groups <= BROADCAST_GROUPS else per_group


#: Shares in which the rows near a cut are ranked before the best are ranked together.
SHARES = 64


def latest_n(df: DataFrame, n: int, group: str, time_col: str, tie_order: Sequence[Column] = ()) -> DataFrame:
    """Per ``group``, the ``n`` rows with the latest ``time_col`` (epoch
    seconds, fractional allowed).  Ties order by ``tie_order``.  Exact
    repeated rows are separate rows.

    No group is sorted whole.  Rows are counted per (group, minute), and a
    newer-first running total over those counts finds the minute that holds the
    n-th newest row.  The rows from it on are ranked in ``SHARES`` shares; the n
    newest of each share are then ranked together.  So the last step takes at
    most ``SHARES`` * n rows per group, however many trades crowd into the
    minute of the cut.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    t = F.col(time_col)
    minute = bucket_start(t, "minute")
    checkpoint_root(df.sparkSession)
    newer = Window.partitionBy(group).orderBy(F.col("_m").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # One row per group; written once so the size check and the join below
    # do not each rescan the input.
    cuts = (
        df.groupBy(group, minute.alias("_m")).agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_newer", F.coalesce(F.sum("_c").over(newer), F.lit(0)))
        .where(F.col("_newer") < n)
        .groupBy(group).agg(F.min("_m").alias("_cut"))
        .checkpoint(eager=True)
    )
    earliest, groups = cuts.agg(F.min("_cut"), F.count(F.lit(1))).first()
    if not groups:
        return df.where(F.lit(False))
    # A plain bound on the time column reaches the scan; the per-group cut
    # then applies to the rows that pass it.
    rows = df.where(t >= F.lit(earliest)).join(_small(cuts, groups), group).where(minute >= F.col("_cut"))
    rows = rows.withColumn("_share", F.monotonically_increasing_id() % SHARES)
    for part in ([group, "_share"], [group]):
        rank = F.row_number().over(Window.partitionBy(*part).orderBy(t.desc(), *tie_order))
        rows = rows.withColumn("_rank", rank).where(F.col("_rank") <= n)
    return rows.select(*df.columns)


def _crossing(counts: DataFrame, key: str, k: int, with_count: bool = False) -> tuple | None:
    """The (key, rows before it[, rows at it]) where the running count first
    exceeds k.

    ``counts`` is a small per-bucket table; its running sum is computed by
    Spark and only the single crossing row reaches the driver.
    """
    w = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    row = (
        counts.withColumn("_upto", F.sum("_c").over(w))
        .where(F.col("_upto") > F.lit(k))
        .orderBy(key)
        .select(key, (F.col("_upto") - F.col("_c")).alias("_before"), "_c")
        .first()
    )
    if row is None:
        return None
    return (row[0], row[1], row[2]) if with_count else (row[0], row[1])


def _positions(rows: DataFrame, groups: Sequence[str], order: Sequence[Column], parts: int) -> DataFrame:
    """``rows`` with ``_pos``: the 0-based position of each row within its
    group in ``order``, computed without ranking a group in one task.

    Range partitioning on (groups, order) spreads even one huge group over
    ``parts`` tasks; each partition is sorted and its rows numbered in place.
    A small table of per-(partition, group) counts, with a running total
    over partitions, gives each stretch's offset.  The placed rows are
    checkpointed so every pass sees the same partitions.
    """
    checkpoint_root(rows.sparkSession)
    keys = [F.col(g) for g in groups]
    placed = (
        rows.repartitionByRange(parts, *keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    spans = placed.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min(local).alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).checkpoint(eager=True)
    stretches = spans.count()
    return (
        placed.join(_small(spans.select("_pid", *groups, "_off", "_first"), stretches), ["_pid", *groups], "inner")
        .withColumn("_pos", F.col("_off") + local - F.col("_first"))
        .drop("_pid", "_mid", "_off", "_first")
    )


def _parts_for(rows_in_group: int, rank_limit: int) -> int:
    return max(2, -(-rows_in_group // max(rank_limit, 1)))


def skip_first(
    df: DataFrame,
    k: int,
    label: str,
    tie_order: Sequence[Column],
    coarse: Column | None = None,
    rank_limit: int = 2_000_000,
) -> DataFrame:
    """Rows of ``df`` ordered by ``label`` then ``tie_order``, first k skipped.

    ``label`` must sort in time order (for example ``yyyy-MM-dd HH:mm``);
    ``coarse`` groups labels into larger buckets (default: the first 10
    characters, a day).  Only the day and the label holding the cut are
    counted in detail, and only that label's rows are ordered: in one task
    when it holds at most ``rank_limit`` rows, else range-partitioned over
    many tasks.  The result is empty when there are at most k rows.
    """
    if k <= 0:
        return df
    coarse = coarse if coarse is not None else F.substring(F.col(label), 1, 10)
    day_counts = df.groupBy(coarse.alias("_d")).agg(F.count(F.lit(1)).alias("_c"))
    day_cut = _crossing(day_counts, "_d", k)
    if day_cut is None:
        return df.where(F.lit(False))
    day, before_day = day_cut
    in_day = df.where(coarse == F.lit(day))
    label_counts = in_day.groupBy(F.col(label).alias("_l")).agg(F.count(F.lit(1)).alias("_c"))
    cut_label, before_label, label_rows = _crossing(label_counts, "_l", k - before_day, with_count=True)
    skip_in_label = k - before_day - before_label
    later = df.where(F.col(label) > F.lit(cut_label))
    at_label = df.where(F.col(label) == F.lit(cut_label))
    if label_rows > rank_limit:
        placed = _positions(at_label.withColumn("_g", F.lit(0)), ["_g"], tie_order,
                            _parts_for(label_rows, rank_limit))
        at_cut = placed.where(F.col("_pos") >= F.lit(skip_in_label)).drop("_g", "_pos")
    else:
        at_cut = (
            at_label.withColumn("_rn", F.row_number().over(Window.orderBy(*tie_order)))
            .where(F.col("_rn") > F.lit(skip_in_label))
            .drop("_rn")
        )
    return at_cut.select(*df.columns).unionByName(later)
