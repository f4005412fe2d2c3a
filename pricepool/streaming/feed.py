"""Market feed streams: pass-through per product, typed trades once per
trade, and a running per-minute price.

Redelivered copies of a message can land days after the original, longer
than any sensible watermark, so trades are de-duplicated against the sink
itself: the trade table is partitioned by UTC day of the trade time, a copy
has the same time as its original, and an index of the stored keys tells which
trades are new without reading their days.  The per-minute table is then recomputed
for those days from the trade table, so a replayed or restarted batch
neither loses nor double counts a trade.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepool.functions.parse import decimal_number, json_object
from pricepool.functions.time import bucket_start, bucket_ts, parse_utc_time
from pricepool.session import use_utc
from pricepool.sources.folders import read_parquet_or_none, replace_partitions
from pricepool.sources.history import append_new
from pricepool.streaming.sources import run_available, run_batches

TRADE_KEY = ("product_id", "trade_id")


def _objects(messages: DataFrame) -> DataFrame:
    """Messages that are one complete JSON object."""
    return messages.where(json_object("value"))


def product_messages(messages: DataFrame, products: Sequence[str] = ("BTC-USD",)) -> DataFrame:
    """Landed messages whose top-level product_id is one of ``products``
    (exact text), any type, value unchanged.  Columns: msg_seq, value."""
    pid = F.from_json("value", "struct<product_id string>")["product_id"]
    return _objects(messages).where(pid.isin(list(products))).select("msg_seq", "value")


def invalid_messages(messages: DataFrame) -> DataFrame:
    """Landed rows whose value is not one complete JSON object."""
    return messages.where(~json_object("value")).select("msg_seq", "received_at", "value")


def sequence_gaps(messages: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Runs of sequence numbers that no message carries, between the smallest
    and the largest number seen: first_missing, last_missing, missing, and the
    times of the messages on either side (the earliest, if a number came twice;
    null if none has a time).

    Numbers are put in order within blocks of ``block`` successive ones, which
    spread over the tasks; only each block's ends meet in one place."""
    fields = F.from_json("value", "struct<sequence bigint, time string>")
    seen = (
        _objects(messages).select(fields.alias("m"))
        .where("m.sequence IS NOT NULL")
        .groupBy(F.col("m.sequence").alias("number"))
        .agg(F.min(parse_utc_time("m.time")).alias("ts"))
        .select(F.floor(F.col("number") / block).alias("block"), F.struct("number", "ts").alias("seen"))
    )
    inside = seen.select(F.lag("seen").over(Window.partitionBy("block").orderBy("seen")).alias("before"), F.col("seen").alias("after"))
    ends = seen.groupBy("block").agg(F.min("seen").alias("after"), F.max("seen").alias("last"))
    between = ends.select(F.lag("last").over(Window.orderBy("block")).alias("before"), "after")
    return inside.unionByName(between).where("after.number > before.number + 1").selectExpr(
        "before.number + 1 AS first_missing", "after.number - 1 AS last_missing",
        "after.number - before.number - 1 AS missing", "before.ts AS before_ts", "after.ts AS after_ts")


# Fields of a match message; prices and sizes arrive as decimal text.
MATCH_SCHEMA = (
    "struct<type string, product_id string, trade_id bigint, side string,"
    " price string, size string, time string>"
)


def match_trades(messages: DataFrame) -> DataFrame:
    """Typed trades from ``match`` messages: product_id, trade_id, side,
    price, size, ts (microseconds kept).  Not yet de-duplicated.

    Validity is checked once, then the fields are read by ``from_json``
    with a fixed schema (one streaming parse per message).
    """
    fields = _objects(messages).select(F.from_json("value", MATCH_SCHEMA).alias("m")).select("m.*")
    rows = fields.select(
        "type", "product_id", "trade_id", "side",
        decimal_number("price").alias("price"),
        decimal_number("size").alias("size"),
        parse_utc_time("time").alias("ts"),
    )
    need = ["product_id", "trade_id", "price", "size", "ts"]
    ok = F.col("type") == F.lit("match")
    for c in need:
        ok = ok & F.col(c).isNotNull()
    return rows.where(ok).select("product_id", "trade_id", "side", "price", "size", "ts")


def merge_new_trades(batch: DataFrame, trades_path: str) -> list:
    """Append the batch's trades not yet stored (by product_id, trade_id) to
    the day-partitioned trade table; returns the days the batch touches."""
    return append_new(batch.withColumn("day", F.to_date("ts")), trades_path, TRADE_KEY)


def compact_trades(spark: SparkSession, trades_path: str, target: str) -> None:
    """Copy the stored trade table to the new folder ``target`` with few files
    per day, where the appends of many batches have left many.  The stored
    table is not touched; let the stream go on with the copy once it is
    complete."""
    spark.read.parquet(trades_path).hint("rebalance", "day").write.partitionBy("day").parquet(target)


def minute_prices(trades: DataFrame) -> DataFrame:
    """Per UTC minute: trades, mean price and total size."""
    return trades.groupBy(bucket_start(F.unix_micros("ts") / F.lit(1_000_000), "minute").alias("bucket_s")).agg(
        F.count(F.lit(1)).alias("trades"), F.avg("price").alias("price"), F.sum("size").alias("size")
    ).select(bucket_ts("bucket_s").alias("bucket"), "trades", "price", "size")


def run_market_messages(messages: DataFrame, out: str, checkpoint: str, products: Sequence[str] = ("BTC-USD",)) -> None:
    """Pass the product's messages on to a Parquet file sink (exactly once)."""
    writer = product_messages(messages, products).writeStream.format("parquet").outputMode("append")
    run_available(writer, checkpoint, out)


def feed_trades_batch(batch: DataFrame, tag: str, out: str, minute_product: str | None = "BTC-USD") -> None:
    """Apply one micro-batch of landed messages to the tables under ``out``
    (see ``run_feed_trades``).  Running the same batch again changes
    nothing: invalid lines go to the batch's own folder, trades already
    stored are skipped, and the touched days' minutes are recomputed."""
    spark = batch.sparkSession
    trades_path, minutes_path, invalid_path = f"{out}/trades", f"{out}/minutes", f"{out}/invalid"
    batch = batch.persist()
    invalid_messages(batch).write.mode("overwrite").parquet(f"{invalid_path}/batch={tag}")
    days = merge_new_trades(match_trades(batch), trades_path)
    batch.unpersist()
    if minute_product and days:
        stored = spark.read.parquet(trades_path).where(
            F.col("day").isin(days) & (F.col("product_id") == F.lit(minute_product)))
        per_minute = minute_prices(stored).withColumn("day", F.to_date("bucket"))
        replace_partitions(per_minute, minutes_path, ["day"], bounded=True)


def run_feed_trades(
    messages: DataFrame, out: str, checkpoint: str, minute_product: str | None = "BTC-USD",
) -> int:
    """Maintain, under ``out``:

    - ``trades/``: one row per (product_id, trade_id), partitioned by day;
    - ``invalid/``: landed rows that are not JSON objects, per stream and batch;
    - ``minutes/``: running per-minute trades, mean price and size of
      ``minute_product``, recomputed for the days each batch touches.

    Returns how many invalid rows have been set aside so far.
    """
    spark = use_utc(messages.sparkSession)
    run_batches(messages, lambda batch, number, tag: feed_trades_batch(batch, tag, out, minute_product), checkpoint)
    invalid = read_parquet_or_none(spark, f"{out}/invalid")
    return 0 if invalid is None else invalid.count()
