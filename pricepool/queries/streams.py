"""Streaming jobs over the landed tables, each run until everything landed
so far is processed; the returned DataFrame reads the job's sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepool.operators import legs as L

from pricepool.session import new_work_dir, use_utc
from pricepool.sources.folders import read_parquet_or_none
from pricepool.sources.tables import read_table
from pricepool.streaming import feed, ingest
from pricepool.queries.prices import MINUTE_POOLED_PRICE_SQL
from pricepool.streaming.sources import table_stream


def feed_vs_pooled_minute_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute, the feed's BTC-USD mean match price (each trade once)
    beside the pooled USD minute price of the trade exports, and the
    difference.  Only minutes with both give a row."""
    use_utc(spark)
    msgs = read_table(spark, data_dir, "feed_messages")
    trades = feed.match_trades(msgs).where(F.col("product_id") == "BTC-USD").dropDuplicates(
        ["product_id", "trade_id"])
    per_minute = feed.minute_prices(trades).select(
        "bucket", F.col("trades").alias("feed_trades"), F.col("price").alias("feed_price"))
    pooled = L.with_bucket_ts(L.pooled_price(L.legs_with_rates(
        read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "fx_rates"), "minute")))
    return per_minute.join(pooled.select("bucket", F.col("price").alias("pooled_price")), "bucket", "inner").select(
        "bucket", "feed_trades", "feed_price", "pooled_price",
        (F.col("feed_price") - F.col("pooled_price")).alias("difference"))


def feed_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of the feed that were lost, to be fetched again."""
    use_utc(spark)
    return feed.sequence_gaps(read_table(spark, data_dir, "feed_messages"))


def stream_market_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """BTC-USD feed messages passed on unchanged: msg_seq, value."""
    use_utc(spark)
    work = new_work_dir(spark, "stream-messages")
    feed.run_market_messages(table_stream(spark, data_dir, "feed_messages"), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema`` in a written table; no rows if none was ever written."""
    empty = spark.createDataFrame([], schema)
    stored = read_parquet_or_none(spark, path)
    return empty if stored is None else stored.select(*empty.columns)


def _feed_trades(spark: SparkSession, data_dir: str, minute_product: str | None = None) -> str:
    use_utc(spark)
    work = new_work_dir(spark, "stream-trades")
    feed.run_feed_trades(table_stream(spark, data_dir, "feed_messages"), f"{work}/out", f"{work}/checkpoint", minute_product)
    return f"{work}/out"


def stream_feed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trades of the feed, once per (product_id, trade_id)."""
    out = _feed_trades(spark, data_dir)
    return _stored(spark, f"{out}/trades", "product_id string, trade_id bigint, side string, price double, size double, ts timestamp")


def stream_feed_minute_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute BTC-USD trades, mean price and size from the feed."""
    out = _feed_trades(spark, data_dir, "BTC-USD")
    return _stored(spark, f"{out}/minutes", "bucket timestamp, trades bigint, price double, size double")


def stream_trade_exports_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines cleaned as they land (drop mode)."""
    use_utc(spark)
    work = new_work_dir(spark, "stream-exports")
    ingest.run_export_ingest(table_stream(spark, data_dir, "trade_exports"), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out/clean").select("export_row_id", "shard", "epoch_s", "price", "amount")


def stream_indicator_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill responses flattened to points as they land."""
    use_utc(spark)
    work = new_work_dir(spark, "stream-backfill")
    ingest.run_backfill_ingest(
        table_stream(spark, data_dir, "indicator_responses"), f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


def stream_minute_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute price table maintained while trades stream in."""
    use_utc(spark)
    work = new_work_dir(spark, "stream-minute-table")
    store = ingest.run_minute_table(
        spark, table_stream(spark, data_dir, "trades"),
        read_table(spark, data_dir, "fx_rates"), read_table(spark, data_dir, "dominance"),
        read_table(spark, data_dir, "market_caps"), f"{work}/store", f"{work}/checkpoint",
    )
    return store.read()


# --- reference SQL (DuckDB) ---------------------------------------------------

_VALID = "coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)"
_NUM = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'"

STREAM_MARKET_MESSAGES_SQL = f"""
SELECT msg_seq, value FROM feed_messages
WHERE CASE WHEN {_VALID} THEN value->>'$.product_id' = 'BTC-USD' ELSE false END"""

_FEED_TRADES = f"""
  SELECT DISTINCT product_id, trade_id, side, price, size, ts FROM (
    SELECT value->>'$.type' AS type, value->>'$.product_id' AS product_id,
           TRY_CAST(value->>'$.trade_id' AS BIGINT) AS trade_id, value->>'$.side' AS side,
           CASE WHEN regexp_matches(value->>'$.price', {_NUM}) THEN TRY_CAST(value->>'$.price' AS DOUBLE) END AS price,
           CASE WHEN regexp_matches(value->>'$.size', {_NUM}) THEN TRY_CAST(value->>'$.size' AS DOUBLE) END AS size,
           CAST(TRY_CAST(value->>'$.time' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) AS ts
    FROM (SELECT CASE WHEN {_VALID} THEN value END AS value FROM feed_messages)
    WHERE value IS NOT NULL)
  WHERE type = 'match' AND product_id IS NOT NULL AND trade_id IS NOT NULL
    AND price IS NOT NULL AND size IS NOT NULL AND ts IS NOT NULL"""

STREAM_FEED_TRADES_SQL = _FEED_TRADES

STREAM_FEED_MINUTE_PRICE_SQL = f"""
SELECT date_trunc('minute', ts) AS bucket, count(*) AS trades, avg(price) AS price, sum(size) AS size
FROM ({_FEED_TRADES}) WHERE product_id = 'BTC-USD' GROUP BY 1"""

FEED_VS_POOLED_MINUTE_PRICE_SQL = f"""
SELECT f.bucket, f.trades AS feed_trades, f.price AS feed_price, p.price AS pooled_price,
       f.price - p.price AS difference
FROM ({STREAM_FEED_MINUTE_PRICE_SQL}) f
JOIN ({MINUTE_POOLED_PRICE_SQL}) p ON f.bucket = p.bucket"""

FEED_SEQUENCE_GAPS_SQL = f"""
WITH seen AS (
  SELECT CAST(value->>'$.sequence' AS BIGINT) AS n,
         min(CAST(TRY_CAST(value->>'$.time' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)) AS ts
  FROM (SELECT CASE WHEN {_VALID} THEN value END AS value FROM feed_messages)
  WHERE json_type(value, '$.sequence') IN ('BIGINT', 'UBIGINT') GROUP BY 1),
steps AS (SELECT lag(n) OVER (ORDER BY n) AS before, n, lag(ts) OVER (ORDER BY n) AS before_ts, ts FROM seen)
SELECT before + 1 AS first_missing, n - 1 AS last_missing, n - before - 1 AS missing, before_ts, ts AS after_ts
FROM steps WHERE n > before + 1"""
