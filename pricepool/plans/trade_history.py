"""A stored history of trades, built from overlapping venue exports.

Venues export the same trades again and again.  Merged here, each trade is held
once, so repeated exports do not weigh twice in prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepool.functions.time import epoch_to_ts
from pricepool.sources.history import append_new


def merge_export(export: DataFrame, path: str) -> None:
    """Add the export's trades to the history at ``path``, one row for each
    venue and trade_id.  Trades already stored are left as they are.  Trades
    without a time are kept, under the day 1970-01-01."""
    day = F.coalesce(F.to_date(epoch_to_ts("epoch_s")), F.lit("1970-01-01").cast("date"))
    append_new(export.withColumn("day", day), path, ("venue", "trade_id"))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored trades, with the columns of the exports."""
    return spark.read.parquet(path).drop("day")
