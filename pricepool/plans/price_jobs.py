"""The price jobs from stored files or catalog tables to written tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepool.operators.legs import BASE_CURRENCY, union_venues
from pricepool.plans.price_tables import hourly_price_table, minute_price_table
from pricepool.sources.files import scan_series_csv, scan_trade_files, series_schema, write_price_table

FOREIGN = ("EUR", "JPY")


def minute_prices_from_files(
    spark: SparkSession, folder: str, out: str, foreign: Sequence[str] = FOREIGN,
    files: int = 20, mode: str = "append", missing_rate: str = "zero",
) -> None:
    """Build the minute price table from headerless series files and write it
    as headered CSV (see ``write_price_table``).

    ``folder`` holds ``trades/<venue><CCY>.csv.bz2`` (epoch, price, amount), and
    the series ``<CCY>USD`` of each foreign currency, ``dominance`` and
    ``market_caps`` (epoch, value).  The currency stands only in the names."""
    seconds = T.LongType()
    trades = union_venues([scan_trade_files(spark, f"{folder}/trades", c) for c in (BASE_CURRENCY, *foreign)])
    rates = union_venues([
        scan_series_csv(spark, f"{folder}/{c}{BASE_CURRENCY}", series_schema("epoch_s", seconds, ["ratio"]))
        .withColumn("currency", F.lit(c))
        for c in foreign
    ])
    dominance = scan_series_csv(spark, f"{folder}/dominance", series_schema("epoch_s", seconds, ["percent"]))
    caps = scan_series_csv(spark, f"{folder}/market_caps", series_schema("epoch_s", seconds, ["cap"]))
    write_price_table(minute_price_table(trades, rates, dominance, caps, missing_rate), out, files, mode)


def _epoch(table: DataFrame) -> DataFrame:
    """``timestamp`` as epoch seconds with microseconds, whatever the
    session's time zone."""
    exact = (F.unix_micros("timestamp").cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)")
    return table.withColumn("epoch_s", exact).drop("timestamp")


def hourly_prices_from_tables(spark: SparkSession, database: str, latest: int = 10_000) -> DataFrame:
    """The hourly price table from a catalog database with one table per
    series, each with a ``timestamp``.

    ``trades_<venue>_<ccy>`` (trade_id, price, amount) are pooled, repeats
    included; ``rates_<ccy>`` (ratio), ``dominance`` (percent) and
    ``market_caps`` (cap) complete them.  Venue and currency stand only in the
    tables' names."""
    names = [t.name for t in spark.catalog.listTables(database)]
    read = lambda name: _epoch(spark.table(f"{database}.{name}"))
    trades, rates = [], [spark.createDataFrame([], "epoch_s decimal(20,6), ratio double, currency string")]
    for name in names:
        kind, *parts = name.split("_")
        if kind == "trades":
            venue, currency = "_".join(parts[:-1]), parts[-1].upper()
            trades.append(read(name).withColumns({"venue": F.lit(venue), "currency": F.lit(currency)}))
        elif kind == "rates":
            rates.append(read(name).withColumn("currency", F.lit(parts[0].upper())))
    return hourly_price_table(
        reduce(DataFrame.unionByName, trades), reduce(DataFrame.unionByName, rates),
        read("dominance"), read("market_caps"), latest=latest,
    )
