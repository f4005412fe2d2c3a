"""Time bucketing and fixed-copy upsampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsample(df: DataFrame, step: int, copies: int, ts: str = "epoch_s") -> DataFrame:
    """Copy every row ``copies`` times at ``ts + step * i`` for i in 0..copies-1.

    This copies; it does not fill.  Gaps between source rows stay gaps and
    overlapping copies stay separate rows.  The copies are generated inside
    each task (a narrow ``explode``), so no data moves between executors.
    """
    if copies < 1:
        raise ValueError("copies must be at least 1")
    offsets = F.sequence(F.lit(0), F.lit(copies - 1))
    cols = [c for c in df.columns if c != ts]
    kind = df.schema[ts].dataType
    return (
        df.select(*cols, F.col(ts), F.explode(offsets).alias("_i"))
        .select(*cols, (F.col(ts) + F.col("_i") * F.lit(step)).cast(kind).alias(ts))
        .select(*df.columns)
    )
