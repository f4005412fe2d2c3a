"""A stored minute price table kept current by merging batches of trades.

Layout under the store folder:

- ``legs/generation=<g>/batch=<tag>``: per-minute currency legs (price sum and
  trade count) of one batch, or of all earlier ones under the tag ``summed``;
- ``folded/generation=<g>``: the tags of the batches summed up in that
  generation; written last, so its presence makes the generation valid;
- ``table/day=<d>``: the minute price table, one partition per UTC day.

A batch writes only its own folder, so a replay replaces just that, and a stop
at any point leaves the legs of all other batches alone.  The table is derived
from the legs: the days that a batch touches are computed anew and replaced,
and the replay of a stopped batch does the same days again.

Compaction sums all legs up into a new generation.  The folders of earlier
generations are no longer read; they are left for the storage's own retention
rules to delete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepool.operators.legs import rate_legs, trade_legs
from pricepool.plans.price_tables import minute_table_from_legs
from pricepool.session import use_utc
from pricepool.sources.folders import read_parquet_or_none, replace_partitions

DAY_S = 86_400
SUMMED = "summed"
LEG_SCHEMA = "bucket_s long, currency string, price_sum double, n long, batch string"


def _day_ranges(days: list[dt.date]) -> list[tuple[int, int]]:
    """Epoch-second ranges [lo, hi) covering the given UTC days, runs of
    consecutive days merged into one range."""
    ranges: list[list[int]] = []
    for d in sorted(set(days)):
        lo = int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())
        if ranges and ranges[-1][1] == lo:
            ranges[-1][1] = lo + DAY_S
        else:
            ranges.append([lo, lo + DAY_S])
    return [(lo, hi) for lo, hi in ranges]


def _on_days(df: DataFrame, days: list[dt.date], seconds: str = "epoch_s") -> DataFrame:
    """Rows on the given UTC days, as ranges of epoch seconds (so the predicate
    reaches the Parquet scan); a batch spanning years of consecutive days gives
    one range, not one term per day."""
    cond = F.lit(False)
    for lo, hi in _day_ranges(days):
        cond = cond | ((F.col(seconds) >= F.lit(lo)) & (F.col(seconds) < F.lit(hi)))
    return df.where(cond)


def _batch_tag(batch_id: str | int) -> str:
    """Tag of a batch's legs; the prefix keeps it apart from ``summed``."""
    return f"b{batch_id}"


class MinuteStore:
    """Keeps ``<root>/table`` equal to the minute price table over every
    trade merged so far, with static rates and indicators."""

    def __init__(
        self, spark: SparkSession, root: str, rates: DataFrame, dominance: DataFrame,
        caps: DataFrame, missing_rate: str = "zero",
    ) -> None:
        self.spark = use_utc(spark)
        self.root = root.rstrip("/")
        self.rates, self.dominance, self.caps = rates, dominance, caps
        self.missing_rate = missing_rate

    @property
    def table_path(self) -> str:
        return f"{self.root}/table"

    def _legs_path(self, generation: int) -> str:
        return f"{self.root}/legs/generation={generation}"

    def _generation(self) -> tuple[int, DataFrame | None]:
        """The newest valid generation and the batches summed up in it."""
        folded = read_parquet_or_none(self.spark, f"{self.root}/folded")
        if folded is None:
            return 0, None
        newest = folded.agg(F.max("generation")).first()[0]
        return newest, folded.where(F.col("generation") == newest).select("batch")

    def legs(self) -> DataFrame:
        """The legs of every trade merged so far, one or more per minute and
        currency, with the tag of their batch."""
        stored = read_parquet_or_none(self.spark, self._legs_path(self._generation()[0]))
        return self.spark.createDataFrame([], LEG_SCHEMA) if stored is None else stored

    def _write_table(self, days: list[dt.date] | None = None) -> None:
        """Compute and replace the table's given days, or all of them."""
        legs, inputs = self.legs(), [self.rates, self.dominance, self.caps]
        if days is not None:
            legs, inputs = _on_days(legs, days, "bucket_s"), [_on_days(df, days) for df in inputs]
        rates, dominance, caps = inputs
        table = minute_table_from_legs(rate_legs(legs, rates, "minute"), dominance, caps, self.missing_rate)
        replace_partitions(table.withColumn("day", F.to_date("bucket")), self.table_path, ["day"], bounded=True)

    def _has_table(self) -> bool:
        return read_parquet_or_none(self.spark, self.table_path) is not None

    def initialize(self) -> None:
        """Write the table with no trades yet (every minute with a dominance
        reading, price null), unless a table is already stored."""
        if not self._has_table():
            self._write_table()

    def merge(self, batch_id: str | int, trades: DataFrame) -> list[dt.date] | None:
        """Merge one batch of trades; returns the days of the table that it
        replaced, None for the whole table.  Merging it again under the same id
        changes nothing; ids must differ between batches, also between those
        of several streams into one store."""
        generation, folded = self._generation()
        tag = _batch_tag(batch_id)
        if folded is not None and not folded.where(F.col("batch") == F.lit(tag)).isEmpty():
            return []
        path = f"{self._legs_path(generation)}/batch={tag}"
        trade_legs(trades, "minute").write.mode("overwrite").parquet(path)
        if not self._has_table():
            self._write_table()
            return None
        # As many values as the batch spans days.
        day = F.to_date(F.timestamp_seconds("bucket_s"))
        days = [d for (d,) in self.spark.read.parquet(path).select(day).distinct().collect()]
        if days:
            self._write_table(days)
        return sorted(days)

    def compact(self) -> bool:
        """Sum the legs of all batches up to one row per minute and currency;
        False if no batch was merged since the last time.  The table is not
        touched: summing changes no price."""
        generation, folded = self._generation()
        legs = self.legs()
        batches = legs.where(F.col("batch") != F.lit(SUMMED)).select("batch").distinct()
        if batches.isEmpty():
            return False
        sums = legs.groupBy("bucket_s", "currency").agg(F.sum("price_sum").alias("price_sum"), F.sum("n").alias("n"))
        sums.write.mode("overwrite").parquet(f"{self._legs_path(generation + 1)}/batch={SUMMED}")
        if folded is not None:
            batches = batches.unionByName(folded)
        batches.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/folded/generation={generation + 1}")
        return True

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path).select("bucket", "dominance_pct", "market_cap", "price")
