"""Stored histories that take every row once, however often it is delivered.

A history is partitioned by day.  Beside it lies an index of its keys: for each
day and name, 64 successive numbers are the bits of one long.  Numbers that
trades get in turn so take about one row in 64, and scattered ones no more than
the keys themselves.  The index is written before the rows.  If a job stops in
between, it lists keys that are not stored, never the reverse; so a row that it
rules out is new, and only the days of other rows are read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepool.session import checkpoint_root
from pricepool.sources.folders import read_parquet_or_none

_PLACE = ["day", "_name", "_slot"]


def _placed(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """``rows`` with the place of their key in the index and its bit there."""
    name, number = map(F.col, key)
    return rows.withColumns({
        "_name": name, "_slot": F.shiftright(number, 6),
        "_bit": F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(F.lit(63)).cast("int")),
    })


def _index(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return _placed(rows, key).groupBy(_PLACE).agg(F.bit_or("_bit").alias("_bits"))


def _days(rows: DataFrame) -> list:
    return sorted(r[0] for r in rows.select("day").distinct().collect())


def _append(rows: DataFrame, path: str) -> None:
    rows.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def unstored(rows: DataFrame, days: Sequence, path: str, key: Sequence[str]) -> tuple[DataFrame, list]:
    """Those ``rows``, all of ``days``, whose key the history at ``path`` does
    not hold yet, and the days whose stored keys had to be read to tell."""
    spark = rows.sparkSession
    stored, index = (read_parquet_or_none(spark, p) for p in (path, f"{path}-keys"))
    if stored is None:
        return rows, []
    if index is None:  # a history copied or written without one
        _append(_index(stored, key), f"{path}-keys")
        index = spark.read.parquet(f"{path}-keys")
    listed = index.where(F.col("day").isin(days)).groupBy(_PLACE).agg(F.bit_or("_bits").alias("_bits"))
    known = F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False))
    marked = _placed(rows, key).join(listed, _PLACE, "left").select(*rows.columns, known.alias("_known"))
    again = _days(marked.where("_known"))
    new = marked.where("NOT _known").drop("_known")
    if again:
        seen = stored.where(F.col("day").isin(again)).select(*key)
        new = new.unionByName(marked.where("_known").drop("_known").join(seen, list(key), "left_anti"))
    return new, again


def append_new(rows: DataFrame, path: str, key: Sequence[str]) -> list:
    """Append those ``rows`` to the history at ``path`` whose key is not stored
    yet, and return the days that ``rows`` touch.

    ``key`` names a text column and a whole-number column; neither these nor
    ``day`` may be null.  Copies of a row must have its day.  Of rows with equal
    keys one is stored.  Appending the same rows again changes nothing."""
    checkpoint_root(rows.sparkSession)
    rows = rows.dropDuplicates(list(key)).persist()
    days = _days(rows)
    if days:
        # Fixed before the index grows, as it is read to find them.
        new = unstored(rows, days, path, key)[0].checkpoint()
        _append(_index(new, key), f"{path}-keys")
        _append(new, path)
    rows.unpersist()
    return days
