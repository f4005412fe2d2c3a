"""Chained ingest jobs: FX history to minute rates, backfill responses to
indicator points, raw exports to trades, and the price tables fed by them.

Intermediate results are written once as tables under a caller-given folder
and read back, which cuts the lineage (an executor loss recomputes from the
written table, not from the raw documents) and lets later jobs reuse them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepool.operators.cleaning import bad_rows, count_rows, good_rows, parse_trade_exports
from pricepool.operators.coverage import gap_windows, point_totals
from pricepool.operators.resample import upsample
from pricepool.plans.price_tables import hourly_price_table, minute_price_table
from pricepool.sources.documents import fx_daily_points, invalid_fx_documents, payload_points
from pricepool.sources.files import (
    TRADE_FILE_SCHEMA, scan_headered_shards, scan_price_table, scan_rate_documents, scan_series_csv, series_schema,
    write_price_table, write_series_csv,
)


def fx_hourly_rates(history: DataFrame) -> DataFrame:
    """Each valid daily FX point copied to the 24 hours of its day:
    currency, epoch_s, ratio."""
    pts = fx_daily_points(history).select("currency", "epoch_s", "ratio")
    return upsample(pts, step=3600, copies=24)


def write_clean_exports(
    exports: DataFrame, out_dir: str, on_error: str = "fail", mode: str = "overwrite"
) -> DataFrame:
    """Clean raw export lines and write them.

    - ``parsed/``: every line, parsed once; the others are read from it;
    - ``clean/``: headerless ``epoch,price,amount`` CSV of the good lines;
    - ``quarantine/``: the bad lines with shard, line number and reason;
    - ``shard_counts/``: lines, good and bad lines per shard.
    With ``on_error="fail"`` (the default) the write stops at the first bad
    line.  Returns the shard counts, read back.
    """
    spark = exports.sparkSession
    parse_trade_exports(exports, on_error).write.mode(mode).parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    write_series_csv(good_rows(parsed).select("epoch_s", "price", "amount"), f"{out_dir}/clean", mode=mode)
    bad_rows(parsed).write.mode(mode).parquet(f"{out_dir}/quarantine")
    count_rows(parsed).write.mode(mode).parquet(f"{out_dir}/shard_counts")
    return spark.read.parquet(f"{out_dir}/shard_counts")


def clean_export_files(
    spark: SparkSession, paths: str | Sequence[str], out_dir: str, on_error: str = "drop", mode: str = "overwrite"
) -> DataFrame:
    """Clean headered export files straight from disk into one trade series.

    Writes what ``write_clean_exports`` writes and returns the series read back
    from its CSV: epoch_s, price, amount."""
    write_clean_exports(scan_headered_shards(spark, paths), out_dir, on_error, mode)
    return scan_series_csv(spark, f"{out_dir}/clean", TRADE_FILE_SCHEMA)


def fx_minute_rates(history: DataFrame) -> DataFrame:
    """Each daily point copied to 24 hours, each hour to 60 minutes:
    1,440 rows per point (currency, epoch_s, ratio)."""
    return upsample(fx_hourly_rates(history), step=60, copies=60)


@dataclass
class FxOutputs:
    hourly: str
    minute: str
    invalid: str
    csv_root: str
    hourly_csv_root: str


def write_fx_rates(
    spark: SparkSession, history: DataFrame, out_dir: str, mode: str = "overwrite", csv: bool = True,
) -> FxOutputs:
    """Prepare FX rates from history documents and write them.

    - ``hourly``: the intermediate hourly rows, as a Parquet table;
    - ``minute``: the minute rows, as a Parquet table for the price jobs;
    - ``invalid``: doc_id and currency of documents that are not valid JSON;
    - ``<CCY>USD/`` under ``csv_root``: headerless ``epoch,ratio`` CSV of the
      minute rows;
    - ``<CCY>USD/`` under ``hourly_csv_root``: the hourly rows as CSV with
      the header ``timestamp,ratio``, the input of the minute step.
    ``overwrite`` (the default) makes a rerun replace, not duplicate.
    ``csv=False`` skips the two CSV exports (jobs that only read the Parquet
    tables back).
    """
    out = FxOutputs(f"{out_dir}/hourly", f"{out_dir}/minute", f"{out_dir}/invalid", f"{out_dir}/csv",
                    f"{out_dir}/hourly_csv")
    fx_hourly_rates(history).write.mode(mode).parquet(out.hourly)
    hourly = spark.read.parquet(out.hourly)
    upsample(hourly, step=60, copies=60).write.mode(mode).parquet(out.minute)
    invalid_fx_documents(history).write.mode(mode).parquet(out.invalid)
    if not csv:
        return out
    minute = spark.read.parquet(out.minute)
    # One folder per currency; the currency list is tiny (a few codes).
    for (ccy,) in minute.select("currency").distinct().collect():
        write_series_csv(
            minute.where(F.col("currency") == ccy).select("epoch_s", "ratio"),
            f"{out.csv_root}/{ccy}USD", mode=mode,
        )
        (
            hourly.where(F.col("currency") == ccy)
            .select(F.col("epoch_s").alias("timestamp"), "ratio")
            .write.mode(mode).option("header", True).csv(f"{out.hourly_csv_root}/{ccy}USD")
        )
    return out


def write_fx_series(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Turn a folder of FX history files into the rate series of the price jobs.

    Writes what ``write_fx_rates`` writes and returns both series of each
    currency, read back from their CSV: series (``hour`` or ``minute``),
    currency, epoch_s, ratio.  A rerun replaces them."""
    out = write_fx_rates(spark, scan_rate_documents(spark, folder), out_dir)
    schema = series_schema("epoch_s", T.LongType(), ["ratio"])
    currency = F.regexp_extract(F.col("_metadata.file_path"), "/([^/]+)USD/[^/]+$", 1).alias("currency")
    read = lambda root, header: spark.read.schema(schema).option("header", header).option("enforceSchema", True).csv(f"{root}/*USD")
    if spark.read.parquet(out.hourly).isEmpty():
        return spark.createDataFrame([], "series string, currency string, epoch_s bigint, ratio double")
    hourly, minute = read(out.hourly_csv_root, True), read(out.csv_root, False)
    return hourly.select(F.lit("hour").alias("series"), currency, "epoch_s", "ratio").unionByName(
        minute.select(F.lit("minute").alias("series"), currency, "epoch_s", "ratio")
    )


def minute_price_table_from_history(
    spark: SparkSession, trades: DataFrame, history: DataFrame, dominance: DataFrame,
    caps: DataFrame, work_dir: str, missing_rate: str = "zero",
) -> DataFrame:
    """The minute price table with rates from the daily FX history, copied to
    every minute of its day.  The minute rates are written once under
    ``work_dir`` and the price job reads them back."""
    fx = write_fx_rates(spark, history, work_dir, csv=False)
    rates = spark.read.parquet(fx.minute)
    return minute_price_table(trades, rates, dominance, caps, missing_rate=missing_rate)


def hourly_price_table_from_history(
    trades: DataFrame, history: DataFrame, dominance: DataFrame, caps: DataFrame, latest: int = 10_000,
) -> DataFrame:
    """The hourly price table with rates from the daily FX history, copied to
    every hour of its day."""
    return hourly_price_table(trades, fx_hourly_rates(history), dominance, caps, latest=latest)


def indicator_series(points: DataFrame, series: str, value_name: str) -> DataFrame:
    """One series of the flattened backfill as (epoch_s, value_name)."""
    return points.where(F.col("series") == series).select("epoch_s", F.col("value").alias(value_name))


@dataclass
class BackfillOutputs:
    points: str
    gaps: str
    totals: str
    csv_root: str


def write_backfill(
    spark: SparkSession, responses: DataFrame, out_dir: str, unit_per_second: int = 1000, mode: str = "overwrite",
    csv: bool = True, start: dt.date | None = None, end: dt.date | None = None,
) -> BackfillOutputs:
    """Flatten backfill responses and write the points, the gap windows, the
    running point totals per window (all Parquet) and one headerless
    ``epoch,value`` CSV per series (skipped with ``csv=False``).

    Gaps are looked for from ``start`` to before ``end``, by default over the
    days that the responses ask for."""
    out = BackfillOutputs(*(f"{out_dir}/{name}" for name in ("points", "gaps", "totals", "csv")))
    payload_points(responses, unit_per_second).write.mode(mode).parquet(out.points)
    points = spark.read.parquet(out.points)
    gap_windows(responses, points, start=start, end=end).write.mode(mode).parquet(out.gaps)
    point_totals(responses, points).write.mode(mode).parquet(out.totals)
    if not csv:
        return out
    for (series,) in points.select("series").distinct().collect():
        write_series_csv(
            points.where(F.col("series") == series).select("epoch_s", "value"),
            f"{out.csv_root}/{series}", mode=mode,
        )
    return out


def stage_price_inputs(
    spark: SparkSession, exports: DataFrame, history: DataFrame, responses: DataFrame, out_dir: str,
    currencies: tuple[str, ...] = ("EUR", "JPY"),
) -> DataFrame:
    """Turn raw inputs into the series files that the price job reads.

    Writes headerless CSV folders under ``out_dir``: ``exportsUSD`` (epoch,
    price, amount), one ``<CCY>USD`` per currency (epoch, ratio; each daily
    point copied to the minutes of its day), ``dom`` and ``cap`` (epoch,
    value).  ``set_aside/`` beside them holds the bad export lines and the
    invalid FX documents, ``backfill/gaps`` the days without a point.  A rerun
    replaces everything.

    Returns what the files hold, one row per series, empty ones included:
    series, lines, first_epoch_s, last_epoch_s, value_sum (second field).
    """
    backfill = write_backfill(spark, responses, f"{out_dir}/backfill", csv=False)
    parse_trade_exports(exports).write.mode("overwrite").parquet(f"{out_dir}/parsed_exports")
    parsed = spark.read.parquet(f"{out_dir}/parsed_exports")
    bad_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/set_aside/export_lines")
    invalid_fx_documents(history).write.mode("overwrite").parquet(f"{out_dir}/set_aside/fx_documents")

    points = spark.read.parquet(backfill.points)
    series = {"exportsUSD": good_rows(parsed).select("epoch_s", "price", "amount")}
    for ccy in currencies:
        rates = fx_minute_rates(history.where(F.col("currency") == ccy))
        series[f"{ccy}USD"] = rates.select("epoch_s", "ratio")
    series["dom"] = indicator_series(points, "dominance", "value")
    series["cap"] = indicator_series(points, "market_cap", "value")

    held = []
    for name, rows in series.items():
        write_series_csv(rows, f"{out_dir}/{name}", mode="overwrite")
        schema = TRADE_FILE_SCHEMA if name == "exportsUSD" else series_schema("epoch_s", T.DecimalType(20, 6), ["value"])
        back = scan_series_csv(spark, f"{out_dir}/{name}", schema)
        held.append(back.agg(
            F.count(F.lit(1)).alias("lines"), F.min("epoch_s").alias("first_epoch_s"),
            F.max("epoch_s").alias("last_epoch_s"), F.sum(back.columns[1]).alias("value_sum"),
        ).select(F.lit(name).alias("series"), "*"))
    return reduce(DataFrame.unionByName, held)


def end_to_end_minute_table(
    spark: SparkSession, trades: DataFrame, history: DataFrame, responses: DataFrame, out_dir: str,
) -> DataFrame:
    """From raw inputs to the minute price table in one chained job.

    Writes the indicator points, the backfill gap report and the minute FX
    rates as intermediate tables, builds the minute table from them, writes
    it as headered CSV and returns it read back with its explicit schema.
    """
    bf = write_backfill(spark, responses, f"{out_dir}/backfill", csv=False)
    fx = write_fx_rates(spark, history, f"{out_dir}/fx", csv=False)
    points = spark.read.parquet(bf.points)
    table = minute_price_table(
        trades,
        spark.read.parquet(fx.minute),
        indicator_series(points, "dominance", "percent"),
        indicator_series(points, "market_cap", "cap"),
    )
    write_price_table(table, f"{out_dir}/minute_table", mode="overwrite")
    return scan_price_table(spark, f"{out_dir}/minute_table")


def minute_price_table_with_exports(
    spark: SparkSession, trades: DataFrame, exports: DataFrame, rates: DataFrame,
    dominance: DataFrame, caps: DataFrame, work_dir: str, venue: str = "exports",
) -> DataFrame:
    """The minute price table with cleaned export lines as one more USD venue.

    The export lines are parsed once and written, with the bad lines
    quarantined beside them; the price job reads the good ones as a USD source.
    """
    parse_trade_exports(exports).write.mode("overwrite").parquet(f"{work_dir}/parsed")
    parsed = spark.read.parquet(f"{work_dir}/parsed")
    bad_rows(parsed).write.mode("overwrite").parquet(f"{work_dir}/quarantine")
    cleaned = good_rows(parsed).select(
        "epoch_s", F.lit("USD").alias("currency"), "price"
    )
    pooled = trades.select("epoch_s", "currency", "price").unionByName(cleaned)
    return minute_price_table(pooled, rates, dominance, caps)


def rerun_copies(spark: SparkSession, table: DataFrame, work_dir: str) -> DataFrame:
    """Write ``table`` twice into one folder per save mode and count how often
    each row comes back: 2 under append, 1 under overwrite.

    The table is materialised once first, so both runs write the same rows.
    Columns: mode, bucket, dominance_pct, market_cap, price, copies.
    """
    table.write.mode("overwrite").parquet(f"{work_dir}/table")
    fixed = spark.read.parquet(f"{work_dir}/table")
    results = []
    for mode in ("append", "overwrite"):
        folder = f"{work_dir}/{mode}"
        write_price_table(fixed, folder, mode=mode)
        write_price_table(fixed, folder, mode=mode)
        back = scan_price_table(spark, folder)
        results.append(
            back.groupBy(*back.columns).agg(F.count(F.lit(1)).alias("copies"))
            .select(F.lit(mode).alias("mode"), *back.columns, "copies")
        )
    return results[0].unionByName(results[1])
