"""Input profiles: row counts, nulls, repeats and impossible times.

Repeats are counted as rows minus distinct rows.  Both come from one
aggregation on all columns (partially aggregated in the map tasks), followed
by a small aggregation of its counts, so each table is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepool.functions.time import epoch_to_ts

# Plausible epoch range, in seconds: [2009-01-01, 2100-01-01) UTC.  A time
# outside it is usually milliseconds read as seconds.
EPOCH_MIN = 1230768000
EPOCH_MAX = 4102444800


def _counted(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def _total(c: Column) -> Column:
    """The sum as a long; 0 without rows."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def _n_where(cond: Column) -> Column:
    return _total(F.when(cond, F.col("_n")).otherwise(F.lit(0)))


def profile_series(df: DataFrame, table_name: str, time_col: str, value_col: str) -> DataFrame:
    """One profile row: table_name, rows, null_time, null_value, out_of_range, repeated."""
    t = F.col(time_col)
    out = t.isNotNull() & ((t < F.lit(EPOCH_MIN)) | (t >= F.lit(EPOCH_MAX)))
    return _counted(df).agg(
        _total(F.col("_n")).alias("rows"),
        _n_where(t.isNull()).alias("null_time"),
        _n_where(F.col(value_col).isNull()).alias("null_value"),
        _n_where(out).alias("out_of_range"),
        _total(F.col("_n") - 1).alias("repeated"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def venue_profile(trades: DataFrame) -> DataFrame:
    """Per venue: currency, rows, valid, repeated, first_ts, last_ts.

    valid rows have a time and a price; first_ts and last_ts span the valid
    rows (microseconds kept).  The dominant venue is fine here: the venue
    grouping runs on the already de-duplicated counts.
    """
    valid = F.col("epoch_s").isNotNull() & F.col("price").isNotNull()
    return _counted(trades).groupBy("venue").agg(
        F.max("currency").alias("currency"),
        _total(F.col("_n")).alias("rows"),
        _n_where(valid).alias("valid"),
        _total(F.col("_n") - 1).alias("repeated"),
        F.min(F.when(valid, F.col("epoch_s"))).alias("_first"),
        F.max(F.when(valid, F.col("epoch_s"))).alias("_last"),
    ).select(
        "venue", "currency", "rows", "valid", "repeated",
        epoch_to_ts("_first").alias("first_ts"), epoch_to_ts("_last").alias("last_ts"),
    )
