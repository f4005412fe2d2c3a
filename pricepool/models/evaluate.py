"""Scoring: the coefficient of determination on held-out rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def r2_row(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, sse, sst, r2 with r2 = 1 - sse/sst.

    Errors are measured against the actual values (not the squared correlation, and not
    the score with arguments swapped).  Two aggregations: the mean first, then
    the sums of squares around it, so no precision is lost to cancellation.
    """
    mean_y = scored.agg(F.avg(label)).first()[0]
    mean_lit = F.lit(mean_y if mean_y is not None else 0.0)
    y, p = F.col(label), F.col(prediction)
    sums = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.sum((y - mean_lit) * (y - mean_lit)).alias("sst"),
    )
    return sums.select(
        "n", F.coalesce("sse", F.lit(0.0)).alias("sse"), F.coalesce("sst", F.lit(0.0)).alias("sst"),
        (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"),
    )


def r2_values(scored: DataFrame, predictions: Sequence[str], mean: float | None, label: str = "label") -> list[float | None]:
    """R² of several prediction columns in one pass, given the label's mean;
    None where the label does not vary."""
    squares = [F.sum((F.col(label) - by) ** 2) for by in [F.lit(mean), *map(F.col, predictions)]]
    sst, *errors = scored.agg(*squares).first()
    return [1.0 - sse / sst if sst else None for sse in errors]


def summary_frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small result table (one row per model) built from scalar results."""
    return spark.createDataFrame(rows, schema)
