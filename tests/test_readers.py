"""Guards of the readers, and scans that are bounded before they start."""

import pytest
from pyspark.sql import functions as F

from pricepool.plans.price_tables import minute_price_table, preview_minute_prices
from pricepool.queries import streams
from pricepool.sources.tables import SCHEMAS, read_table


def test_a_missing_column_is_named(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["trades"]).drop("price").write.parquet(str(tmp_path / "trades.parquet"))
    with pytest.raises(ValueError, match="trades .* lacks .* price$"):
        read_table(spark, str(tmp_path), "trades")


def test_preview_reads_only_its_minutes(spark, odd_dir):
    inputs = [read_table(spark, odd_dir, t) for t in ("trades", "fx_rates", "dominance", "market_caps")]
    for rows in (3, 20):
        first = preview_minute_prices(*inputs, rows=rows)
        assert first.collect() == minute_price_table(*inputs).orderBy("bucket").limit(rows).collect()
    plan = first._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) >= 4 and all("LessThan(epoch_s," in line for line in scans)
    empty = [df.limit(0) for df in inputs]
    assert preview_minute_prices(*empty).count() == 0


def test_an_empty_feed_gives_no_rows(spark, tmp_path):
    messages = spark.createDataFrame([], SCHEMAS["feed_messages"])
    nothing = messages.unionByName(spark.range(1).select(
        F.col("id").alias("msg_seq"), F.current_timestamp().alias("received_at"), F.lit("{}").alias("value")))
    for name, rows in (("empty", messages), ("useless", nothing)):
        rows.coalesce(1).write.parquet(str(tmp_path / name / "feed_messages.parquet"))
        trades = streams.stream_feed_trades(spark, str(tmp_path / name))
        assert (trades.count(), trades.columns) == (0, ["product_id", "trade_id", "side", "price", "size", "ts"])
        minutes = streams.stream_feed_minute_price(spark, str(tmp_path / name))
        assert (minutes.count(), minutes.columns) == (0, ["bucket", "trades", "price", "size"])
