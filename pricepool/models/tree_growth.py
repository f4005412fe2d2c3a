"""Regression trees of several depths and folds, grown together in Spark.

A tree only sees between which candidate thresholds a value lies.  Rows that
agree in that are one cell, and the trees are grown over cells, level by level:
one aggregation finds the best split of every node of all trees.  A tree cut
off at some depth is the tree grown to that depth, so one growth serves all
depths.  Nodes, splits and cells stay in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepool.models.features import FEATURES, LABEL
from pricepool.session import new_work_dir

#: Labels are added up as whole multiples of their deviation over this number,
#: so that sums, and with them the trees, don't depend on the order of rows.
STEPS = 2.0**30

#: Candidate thresholds are set by about this many rows, picked by a hash.
THRESHOLD_ROWS = 65_536


def candidate_thresholds(values: np.ndarray, bins: int) -> np.ndarray:
    """Midpoints between neighbouring values; of more than ``bins`` values, those
    that come nearest to cutting the rows into equal parts, as in MLlib's trees."""
    distinct, counts = np.unique(values, return_counts=True)
    middle = (distinct[1:] + distinct[:-1]) / 2
    bins = min(bins, len(values))
    if len(distinct) <= bins:
        return middle
    below = np.cumsum(counts)
    part = target = len(values) / bins
    chosen = []
    for i in range(len(middle)):
        if abs(below[i] - target) < abs(below[i + 1] - target):
            chosen.append(i)
            target += part
    return middle[chosen]


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _cells(rows: DataFrame, folds: Sequence[int], features: Sequence[str], label: str, bins: int) -> DataFrame:
    """For each fold, the rows by cell: n and total of the labels to learn from,
    and number, mean and squares (around that mean) of the fold's own labels."""
    size, mean, deviation = rows.agg(F.count("*"), F.avg(label), F.stddev_pop(label)).first()
    mean, deviation = float(f"{mean:.9g}"), float(f"{deviation:.9g}") or 1.0
    values = rows.select("fold", *[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double").alias("_label"))
    picked = values.where(F.pmod(F.xxhash64(*features), F.lit(max(1, size // THRESHOLD_ROWS))) == 0).toPandas()
    thresholds = {
        fold: [candidate_thresholds(picked.loc[picked["fold"] != fold, f].to_numpy(), bins) for f in features] for fold in folds
    }

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for fold, cuts in thresholds.items():
                codes = [np.searchsorted(c, batch[f].to_numpy()) for c, f in zip(cuts, features)]
                yield pd.DataFrame(
                    {"tree": fold, "cell": list(np.column_stack(codes)), "held": batch["fold"] == fold, "y": batch["_label"] - mean}
                )

    y, held = F.col("y"), F.col("held")
    own = F.when(held, y)
    return (
        values.mapInPandas(place, "tree long, cell array<int>, held boolean, y double")
        .groupBy("tree", "cell")
        .agg(
            F.count(F.when(~held, 1)).alias("n"),
            F.coalesce(F.sum(F.when(~held, F.round(y / deviation * STEPS).cast("long"))), F.lit(0)).alias("total"),
            F.count(own).alias("held_n"),
            F.coalesce(F.avg(own), F.lit(0.0)).alias("held_mean"),
            F.coalesce(F.var_pop(own) * F.count(own), F.lit(0.0)).alias("held_squares"),
        )
        .withColumn("unit", F.lit(deviation / STEPS))
    )


def _best_splits(cells: DataFrame) -> DataFrame:
    """tree, node and the split that lowers the squared error most: feature,
    bin (the last one that goes left) and the label means of both sides."""
    counts = (
        cells.where("node IS NOT NULL AND n > 0")
        .select("tree", "node", F.posexplode("cell").alias("feature", "bin"), "n", "total")
        .groupBy("tree", "node", "feature", "bin")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .repartition("tree", "node")
    )
    whole = Window.partitionBy("tree", "node", "feature")
    left = whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sides = counts.select(
        "tree", "node", "feature", "bin",
        F.sum("n").over(left).cast("double").alias("ln"), F.sum("total").over(left).cast("double").alias("lt"),
        F.sum("n").over(whole).cast("double").alias("wn"), F.sum("total").over(whole).cast("double").alias("wt"),
    ).where("ln < wn")
    rn, rt = F.col("wn") - F.col("ln"), F.col("wt") - F.col("lt")
    apart = F.col("lt") * rn - rt * F.col("ln")
    first = [-F.col("feature"), -F.col("bin")]  # of equally good splits
    return (
        sides.withColumns({"gain": apart * apart / (F.col("ln") * rn * F.col("wn")), "low": F.col("lt") / F.col("ln"), "high": rt / rn})
        .where("gain > 0")
        .groupBy("tree", "node")
        .agg(F.max(F.struct("gain", *first, "feature", "bin", "low", "high")).alias("split"))
        .select("tree", "node", "split.feature", "split.bin", "split.low", "split.high")
    )


def held_out_errors(
    rows: DataFrame, depths: Sequence[int], folds: Sequence[int], features: Sequence[str] = FEATURES, label: str = LABEL, bins: int = 256,
) -> dict[int, tuple[int, float]]:
    """For each depth: the number of rows and their summed squared error, each row
    predicted by a tree that was fitted on the rows of the other folds.

    ``rows`` need a column ``fold``.  Only about 65,536 rows set the candidate
    thresholds, but every row counts in the fits and in the errors."""
    cells = _written(_cells(rows, folds, features, label, bins), "tree-cells")
    means = cells.groupBy("tree").agg((F.sum("total") / F.sum("n")).alias("value"))
    cells = cells.join(F.broadcast(means), "tree").withColumn("node", F.lit(1).cast("long"))
    for depth in range(max(depths) + 1):
        if depth in depths:
            cells = cells.withColumn(f"at_{depth}", F.col("value"))
        if depth == max(depths):
            break
        if cells.where("node IS NOT NULL").isEmpty():
            cells = cells.withColumns({f"at_{d}": F.col("value") for d in depths if d > depth})
            break
        # The first levels have few nodes with many cells each; later ones have ever
        # more nodes, which must not pass through the driver.
        splits = _best_splits(cells)
        splits = F.broadcast(splits) if depth < 10 else splits.hint("merge")
        low = F.col("cell")[F.col("feature")] <= F.col("bin")
        cells = _written(
            cells.join(splits, ["tree", "node"], "left")
            .withColumn("value", F.when(F.col("bin").isNull(), F.col("value")).when(low, F.col("low")).otherwise(F.col("high")))
            .withColumn("node", F.when(F.col("bin").isNotNull(), 2 * F.col("node") + F.when(low, 0).otherwise(1)))
            .drop("feature", "bin", "low", "high"),
            "tree-cells",
        )
    errors = [
        F.sum(F.col("held_squares") + F.col("held_n") * (F.col("held_mean") - F.col(f"at_{d}") * F.col("unit")) ** 2) for d in depths
    ]
    n, *sums = cells.agg(F.sum("held_n"), *errors).first()
    return {d: (n, s) for d, s in zip(depths, sums)}
