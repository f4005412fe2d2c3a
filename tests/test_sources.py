"""Catalog tables, venue pooling and time labels."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from pricepool.functions.time import hour_label_to_ts, minute_label_to_ts
from pricepool.operators.legs import trade_legs, union_venues
from pricepool.sources.files import scan_table_series


def test_catalog_table_projected_to_hour_buckets(spark):
    spark.createDataFrame(
        [(dt.datetime(2018, 1, 1, 5, 59, 59), 100.0, 1.0), (dt.datetime(2018, 1, 1, 6, 0, 0), 110.0, 2.0)],
        "timestamp timestamp, price double, amount double",
    ).createOrReplaceTempView("usd_example_venue")
    got = scan_table_series(spark, "usd_example_venue", "price").collect()
    assert [(r.bucket, r.price) for r in got] == [
        (dt.datetime(2018, 1, 1, 5), 100.0), (dt.datetime(2018, 1, 1, 6), 110.0)]


def test_union_venues_keeps_repeats(spark):
    schema = "venue string, currency string, epoch_s decimal(20,6), price double"
    a = spark.createDataFrame([("a", "USD", Decimal(1514764800), 100.0)], schema)
    b = spark.createDataFrame([("b", "USD", Decimal(1514764801), 110.0), ("b", "USD", Decimal(1514764801), 110.0)], schema)
    pooled = union_venues([a, b])
    assert pooled.count() == 3
    legs = trade_legs(pooled, "minute").collect()
    assert [(r.price_sum, r.n) for r in legs] == [(320.0, 3)]


def test_time_labels(spark):
    df = spark.createDataFrame([("2018-01-01 05", "2018-01-01 05:07")], "h string, m string")
    r = df.select(hour_label_to_ts("h").alias("h"), minute_label_to_ts("m").alias("m"),
                  hour_label_to_ts(F.lit("junk")).alias("bad")).first()
    assert r.h == dt.datetime(2018, 1, 1, 5) and r.m == dt.datetime(2018, 1, 1, 5, 7) and r.bad is None


def test_price_table_labels_are_utc_whatever_the_session_zone(spark, tmp_path):
    from pricepool.sources.files import PRICE_TABLE_SCHEMA, scan_price_table, write_price_table

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    table = spark.createDataFrame([(dt.datetime(2018, 1, 1, 0, 7), 41.0, None, 106.0)], PRICE_TABLE_SCHEMA)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        write_price_table(table, str(tmp_path / "t"), files=1)
        lines = [r.value for r in spark.read.text(str(tmp_path / "t")).collect()]
        assert "2018-01-01 00:07,41.0,,106.0" in lines
        back = scan_price_table(spark, str(tmp_path / "t")).collect()
        assert back[0].bucket == dt.datetime(2018, 1, 1, 0, 7)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
