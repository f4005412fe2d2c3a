"""Folder-level helpers for tables written by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def replace_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str], bounded: bool = False
) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the
    partitions it holds rows for (dynamic partition overwrite); all other
    partitions of the table stay as they are.  Rewriting the same rows is
    idempotent.

    ``bounded=True`` gathers each partition's rows before the write
    (a ``rebalance`` on the partition columns), so a small partition (for
    example one row per minute of a day) becomes one file instead of one
    file per upstream task; with adaptive execution a partition far larger
    than the rest is still split over several tasks and files.
    """
    if bounded:
        df = df.hint("rebalance", *partition_cols)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
