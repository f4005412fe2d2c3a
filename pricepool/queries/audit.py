"""Profiles of the inputs, run before the price jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepool.functions.parse import json_object
from pricepool.operators.audit import profile_series, venue_profile
from pricepool.session import use_utc
from pricepool.sources.tables import read_table

# The four series inputs of the price jobs and their time and value columns.
SERIES_INPUTS = (
    ("trades", "epoch_s", "price"),
    ("fx_rates", "epoch_s", "ratio"),
    ("dominance", "epoch_s", "percent"),
    ("market_caps", "epoch_s", "cap"),
)


def validate_series_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, null times, null values, impossible times and repeats per input."""
    use_utc(spark)
    profiles = [
        profile_series(read_table(spark, data_dir, name), name, t, v) for name, t, v in SERIES_INPUTS
    ]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


def trade_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, usable rows, repeats and time span per venue of the pooled trades."""
    use_utc(spark)
    return venue_profile(read_table(spark, data_dir, "trades"))


def feed_invalid_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed lines that are not one complete JSON object."""
    use_utc(spark)
    feed = read_table(spark, data_dir, "feed_messages")
    return feed.where(~json_object("value")).select("msg_seq", "received_at", "value")


VALIDATE_SERIES_TABLES_SQL = """
SELECT 'trades' AS table_name, sum(c) AS rows,
  sum(CASE WHEN epoch_s IS NULL THEN c ELSE 0 END) AS null_time,
  sum(CASE WHEN price IS NULL THEN c ELSE 0 END) AS null_value,
  sum(CASE WHEN epoch_s IS NOT NULL AND (epoch_s < 1230768000 OR epoch_s >= 4102444800) THEN c ELSE 0 END) AS out_of_range,
  sum(c - 1) AS repeated
FROM (SELECT trade_id, venue, currency, epoch_s, price, amount, count(*) AS c FROM trades GROUP BY ALL)
UNION ALL
SELECT 'fx_rates', sum(c), sum(CASE WHEN epoch_s IS NULL THEN c ELSE 0 END),
  sum(CASE WHEN ratio IS NULL THEN c ELSE 0 END),
  sum(CASE WHEN epoch_s IS NOT NULL AND (epoch_s < 1230768000 OR epoch_s >= 4102444800) THEN c ELSE 0 END),
  sum(c - 1)
FROM (SELECT currency, epoch_s, ratio, count(*) AS c FROM fx_rates GROUP BY ALL)
UNION ALL
SELECT 'dominance', sum(c), sum(CASE WHEN epoch_s IS NULL THEN c ELSE 0 END),
  sum(CASE WHEN percent IS NULL THEN c ELSE 0 END),
  sum(CASE WHEN epoch_s IS NOT NULL AND (epoch_s < 1230768000 OR epoch_s >= 4102444800) THEN c ELSE 0 END),
  sum(c - 1)
FROM (SELECT epoch_s, percent, count(*) AS c FROM dominance GROUP BY ALL)
UNION ALL
SELECT 'market_caps', sum(c), sum(CASE WHEN epoch_s IS NULL THEN c ELSE 0 END),
  sum(CASE WHEN cap IS NULL THEN c ELSE 0 END),
  sum(CASE WHEN epoch_s IS NOT NULL AND (epoch_s < 1230768000 OR epoch_s >= 4102444800) THEN c ELSE 0 END),
  sum(c - 1)
FROM (SELECT epoch_s, cap, count(*) AS c FROM market_caps GROUP BY ALL)"""

TRADE_SOURCE_COUNTS_SQL = """
SELECT venue, max(currency) AS currency, count(*) AS rows,
  count(*) FILTER (WHERE epoch_s IS NOT NULL AND price IS NOT NULL) AS valid,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trades t2 WHERE t2.venue = t.venue)) AS repeated,
  make_timestamp(CAST(min(epoch_s) FILTER (WHERE epoch_s IS NOT NULL AND price IS NOT NULL) * 1000000 AS BIGINT)) AS first_ts,
  make_timestamp(CAST(max(epoch_s) FILTER (WHERE epoch_s IS NOT NULL AND price IS NOT NULL) * 1000000 AS BIGINT)) AS last_ts
FROM trades t GROUP BY venue"""

FEED_INVALID_MESSAGES_SQL = """
SELECT msg_seq, CAST(received_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS received_at, value FROM feed_messages
WHERE NOT coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)"""
