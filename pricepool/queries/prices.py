"""Trade legs, FX means, pooled prices and the minute and hourly tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepool.operators import legs as L
from pricepool.operators.indicators import bucket_mean, pair_indicators, paired_bucket_means
from pricepool.operators.topk import latest_n
from pricepool.operators.valuation import usd_candles, value_trades
from pricepool.plans import price_tables as P
from pricepool.session import use_utc
from pricepool.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


# --- legs and rates ---------------------------------------------------------

def minute_trade_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of prices and trade count per minute and currency."""
    (trades,) = _inputs(spark, data_dir, "trades")
    return L.with_bucket_ts(L.trade_legs(trades, "minute"))


def venue_minute_trade_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of prices and trade count per minute and venue."""
    (trades,) = _inputs(spark, data_dir, "trades")
    return L.with_bucket_ts(L.trade_legs(trades, "minute", keys=("venue", "currency")))


def hourly_trade_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of prices and trade count per hour and currency."""
    (trades,) = _inputs(spark, data_dir, "trades")
    return L.with_bucket_ts(L.trade_legs(trades, "hour"))


def minute_mean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean FX rate and quote count per minute and currency."""
    (rates,) = _inputs(spark, data_dir, "fx_rates")
    return L.with_bucket_ts(L.mean_rates(rates, "minute"))


def hourly_mean_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean FX rate and quote count per hour and currency."""
    (rates,) = _inputs(spark, data_dir, "fx_rates")
    return L.with_bucket_ts(L.mean_rates(rates, "hour"))


def minute_usd_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each minute's currency legs with the minute's mean rate and USD sum."""
    trades, rates = _inputs(spark, data_dir, "trades", "fx_rates")
    legs = L.convert_legs(L.legs_with_rates(trades, rates, "minute"))
    return L.with_bucket_ts(legs.select("bucket_s", "currency", "price_sum", "n", "rate", "usd_sum"))


def currency_leg_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD, EUR and JPY legs of each minute side by side."""
    trades, rates = _inputs(spark, data_dir, "trades", "fx_rates")
    return L.with_bucket_ts(L.currency_leg_matrix(L.legs_with_rates(trades, rates, "minute")))


def unrated_trade_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes in which a non-USD currency traded without any FX quote."""
    trades, rates = _inputs(spark, data_dir, "trades", "fx_rates")
    return L.with_bucket_ts(L.unrated_legs(L.legs_with_rates(trades, rates, "minute")))


def venue_minute_usd_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean USD trade price per venue and minute."""
    trades, rates = _inputs(spark, data_dir, "trades", "fx_rates")
    return L.with_bucket_ts(L.venue_usd_price(trades, rates, "minute"))


def venue_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute, the lowest and highest venue USD price and their spread."""
    trades, rates = _inputs(spark, data_dir, "trades", "fx_rates")
    return L.with_bucket_ts(L.venue_price_spread(L.venue_usd_price(trades, rates, "minute")))


def venue_minute_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute and venue, the venue's share of the minute's trades and of
    its converted price sum: which venues drive the pooled price."""
    trades, rates = _inputs(spark, data_dir, "trades", "fx_rates")
    return L.with_bucket_ts(L.venue_share(trades, rates, "minute"))


def hourly_rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and non-USD currency, the minutes and trades without a quote."""
    trades, rates = _inputs(spark, data_dir, "trades", "fx_rates")
    return L.with_bucket_ts(L.rate_coverage(L.legs_with_rates(trades, rates, "minute"), "hour"))


def venue_price_outliers(spark: SparkSession, data_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Per minute and venue, the deviation from the pooled minute price
    (unquoted currencies left out of the pool) and whether it exceeds 1%."""
    trades, rates = _inputs(spark, data_dir, "trades", "fx_rates")
    venues = L.venue_usd_price(trades, rates, "minute")
    pooled = L.pooled_price(L.legs_with_rates(trades, rates, "minute"), missing_rate="exclude")
    return L.with_bucket_ts(L.venue_price_outliers(venues, pooled, tolerance))


# --- pooled prices ----------------------------------------------------------

def minute_pooled_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled USD price and trade count per minute."""
    trades, rates = _inputs(spark, data_dir, "trades", "fx_rates")
    return L.with_bucket_ts(L.pooled_price(L.legs_with_rates(trades, rates, "minute")))


def hourly_pooled_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled USD price and trade count per hour."""
    trades, rates = _inputs(spark, data_dir, "trades", "fx_rates")
    return L.with_bucket_ts(L.pooled_price(L.legs_with_rates(trades, rates, "hour")))


def daily_pooled_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled USD price and trade count per UTC day."""
    trades, rates = _inputs(spark, data_dir, "trades", "fx_rates")
    p = L.pooled_price(L.legs_with_rates(trades, rates, "day"))
    return p.select(F.to_date(F.timestamp_seconds("bucket_s")).alias("day"), "price", "trades")


# --- indicators -------------------------------------------------------------

def minute_dominance_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean Bitcoin dominance per minute."""
    (dom,) = _inputs(spark, data_dir, "dominance")
    return L.with_bucket_ts(bucket_mean(dom, "percent", "minute", "dominance_pct"))


def minute_cap_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean total market cap per minute."""
    (caps,) = _inputs(spark, data_dir, "market_caps")
    return L.with_bucket_ts(bucket_mean(caps, "cap", "minute", "market_cap"))


def paired_indicator_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominance and cap readings taken at exactly the same second."""
    dom, caps = _inputs(spark, data_dir, "dominance", "market_caps")
    return pair_indicators(dom, caps)


def paired_hourly_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means of dominance and cap over same-second pairs."""
    dom, caps = _inputs(spark, data_dir, "dominance", "market_caps")
    return L.with_bucket_ts(paired_bucket_means(dom, caps, "hour"))


# --- tables -----------------------------------------------------------------

def minute_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled minute USD price with mean dominance and market cap."""
    trades, rates, dom, caps = _inputs(spark, data_dir, "trades", "fx_rates", "dominance", "market_caps")
    return P.minute_price_table(trades, rates, dom, caps)


def minute_price_table_exclude(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute table with unquoted currencies left out of the price."""
    trades, rates, dom, caps = _inputs(spark, data_dir, "trades", "fx_rates", "dominance", "market_caps")
    return P.minute_price_table(trades, rates, dom, caps, missing_rate="exclude")


def price_table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 minutes of the minute price table."""
    return P.preview_minute_prices(*_inputs(spark, data_dir, "trades", "fx_rates", "dominance", "market_caps"), rows=20)


def latest_trades_per_currency(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    """Each currency's ``n`` newest trades across all its venues."""
    (trades,) = _inputs(spark, data_dir, "trades")
    return latest_n(
        L.valid_trades(trades), n, group="currency", time_col="epoch_s",
        tie_order=[F.col("venue").asc(), F.col("trade_id").desc()],
    )


def hourly_price_table(spark: SparkSession, data_dir: str, latest: int = 10_000) -> DataFrame:
    """Hourly price over each currency's newest trades, with paired indicators."""
    trades, rates, dom, caps = _inputs(spark, data_dir, "trades", "fx_rates", "dominance", "market_caps")
    return P.hourly_price_table(trades, rates, dom, caps, latest=latest)


def hourly_price_table_exclude(spark: SparkSession, data_dir: str, latest: int = 10_000) -> DataFrame:
    """The hourly table with unquoted currencies left out of the price."""
    trades, rates, dom, caps = _inputs(spark, data_dir, "trades", "fx_rates", "dominance", "market_caps")
    return P.hourly_price_table(trades, rates, dom, caps, latest=latest, missing_rate="exclude")


# --- trades in USD at the latest quote ----------------------------------------

def usd_trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade valued in USD at the latest FX quote known at its time."""
    trades, rates = _inputs(spark, data_dir, "trades", "fx_rates")
    value = F.col("price") * F.col("amount") * F.col("rate")
    return value_trades(trades, rates).withColumn("usd_value", value)


def usd_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, high, low, close, volume and vwap per minute over all venues."""
    trades, rates = _inputs(spark, data_dir, "trades", "fx_rates")
    candles = L.with_bucket_ts(usd_candles(value_trades(trades, rates)))
    return candles.select("bucket", "open", "high", "low", "close", "volume", "vwap", "trades")


# --- reference SQL (DuckDB) ---------------------------------------------------
# Each statement reads the landed tables as views named after them and states
# the same result as the job above it, row for row.

_TRADE_BUCKETS = """
  SELECT CAST(floor(epoch_s) AS BIGINT) - CAST(floor(epoch_s) AS BIGINT) % {g} AS b,
         trade_id, venue, currency, price
  FROM trades WHERE epoch_s IS NOT NULL AND price IS NOT NULL"""

_RATE_BUCKETS = """
  SELECT epoch_s - epoch_s % {g} AS b, currency, avg(ratio) AS rate, count(*) AS quotes
  FROM {src} WHERE ratio IS NOT NULL GROUP BY 1, 2"""


def rate_buckets_sql(g: int, src: str = "fx_rates") -> str:
    return _RATE_BUCKETS.format(g=g, src=src)

_LEGS = """
  SELECT t.b, t.currency, sum(t.price) AS price_sum, count(*) AS n
  FROM ({t}) t GROUP BY 1, 2"""

_RATED_LEGS = """
  SELECT l.b, l.currency, l.price_sum, l.n,
         CASE WHEN l.currency = 'USD' THEN 1.0 ELSE r.rate END AS rate
  FROM ({legs}) l LEFT JOIN ({rates}) r ON l.b = r.b AND l.currency = r.currency"""


def _rated_legs(g: int, rates_src: str = "fx_rates", trades_src: str = "trades") -> str:
    trades = _TRADE_BUCKETS.format(g=g).replace("FROM trades", f"FROM {trades_src}")
    return _RATED_LEGS.format(legs=_LEGS.format(t=trades), rates=rate_buckets_sql(g, rates_src))


MINUTE_TRADE_LEGS_SQL = f"""
SELECT make_timestamp(b * 1000000) AS bucket, currency, price_sum, n
FROM ({_LEGS.format(t=_TRADE_BUCKETS.format(g=60))})"""

HOURLY_TRADE_LEGS_SQL = f"""
SELECT make_timestamp(b * 1000000) AS bucket, currency, price_sum, n
FROM ({_LEGS.format(t=_TRADE_BUCKETS.format(g=3600))})"""

VENUE_MINUTE_TRADE_LEGS_SQL = f"""
SELECT make_timestamp(b * 1000000) AS bucket, venue, currency, sum(price) AS price_sum, count(*) AS n
FROM ({_TRADE_BUCKETS.format(g=60)}) GROUP BY b, venue, currency"""

MINUTE_MEAN_RATES_SQL = f"""
SELECT make_timestamp(b * 1000000) AS bucket, currency, rate, quotes FROM ({rate_buckets_sql(60)})"""

HOURLY_MEAN_RATES_SQL = f"""
SELECT make_timestamp(b * 1000000) AS bucket, currency, rate, quotes FROM ({rate_buckets_sql(3600)})"""

MINUTE_USD_LEGS_SQL = f"""
SELECT make_timestamp(b * 1000000) AS bucket, currency, price_sum, n, rate, price_sum * rate AS usd_sum
FROM ({_rated_legs(60)})"""

CURRENCY_LEG_MATRIX_SQL = f"""
SELECT make_timestamp(b * 1000000) AS bucket,
  coalesce(sum(CASE WHEN currency = 'USD' THEN coalesce(price_sum * rate, 0) END), 0) AS sum_usd,
  coalesce(sum(CASE WHEN currency = 'USD' THEN n END), 0) AS n_usd,
  coalesce(sum(CASE WHEN currency = 'EUR' THEN coalesce(price_sum * rate, 0) END), 0) AS sum_eur,
  coalesce(sum(CASE WHEN currency = 'EUR' THEN n END), 0) AS n_eur,
  coalesce(sum(CASE WHEN currency = 'JPY' THEN coalesce(price_sum * rate, 0) END), 0) AS sum_jpy,
  coalesce(sum(CASE WHEN currency = 'JPY' THEN n END), 0) AS n_jpy
FROM ({_rated_legs(60)}) GROUP BY b"""

UNRATED_TRADE_MINUTES_SQL = f"""
SELECT make_timestamp(b * 1000000) AS bucket, currency, n AS trades, price_sum
FROM ({_rated_legs(60)}) WHERE currency <> 'USD' AND rate IS NULL"""

VENUE_MINUTE_USD_PRICE_SQL = f"""
SELECT make_timestamp(v.b * 1000000) AS bucket, v.venue, v.n,
       CASE WHEN v.currency = 'USD' THEN 1.0 ELSE r.rate END AS rate,
       v.price_sum / v.n * (CASE WHEN v.currency = 'USD' THEN 1.0 ELSE r.rate END) AS usd_price
FROM (SELECT b, venue, currency, sum(price) AS price_sum, count(*) AS n
      FROM ({_TRADE_BUCKETS.format(g=60)}) GROUP BY 1, 2, 3) v
LEFT JOIN ({rate_buckets_sql(60)}) r ON v.b = r.b AND v.currency = r.currency"""


def _pooled_sql(g: int) -> str:
    return f"""
  SELECT b, coalesce(sum(price_sum * rate), 0) / sum(n) AS price, sum(n) AS trades
  FROM ({_rated_legs(g)}) GROUP BY b"""


MINUTE_POOLED_PRICE_SQL = f"SELECT make_timestamp(b * 1000000) AS bucket, price, trades FROM ({_pooled_sql(60)})"
HOURLY_POOLED_PRICE_SQL = f"SELECT make_timestamp(b * 1000000) AS bucket, price, trades FROM ({_pooled_sql(3600)})"
DAILY_POOLED_PRICE_SQL = f"SELECT CAST(make_timestamp(b * 1000000) AS DATE) AS day, price, trades FROM ({_pooled_sql(86400)})"

MINUTE_DOMINANCE_MEANS_SQL = """
SELECT make_timestamp((epoch_s - epoch_s % 60) * 1000000) AS bucket, avg(percent) AS dominance_pct, count(*) AS points
FROM dominance WHERE percent IS NOT NULL GROUP BY epoch_s - epoch_s % 60"""

MINUTE_CAP_MEANS_SQL = """
SELECT make_timestamp((epoch_s - epoch_s % 60) * 1000000) AS bucket, avg(cap) AS market_cap, count(*) AS points
FROM market_caps WHERE cap IS NOT NULL GROUP BY epoch_s - epoch_s % 60"""

PAIRED_INDICATOR_POINTS_SQL = """
SELECT d.epoch_s, d.percent, c.cap
FROM dominance d JOIN market_caps c ON d.epoch_s = c.epoch_s
WHERE d.percent IS NOT NULL AND c.cap IS NOT NULL"""

PAIRED_HOURLY_INDICATORS_SQL = f"""
SELECT make_timestamp((epoch_s - epoch_s % 3600) * 1000000) AS bucket,
       avg(percent) AS dominance_pct, avg(cap) AS market_cap, count(*) AS pairs
FROM ({PAIRED_INDICATOR_POINTS_SQL}) GROUP BY epoch_s - epoch_s % 3600"""


def minute_table_sql(
    price_expr: str = "coalesce(p.num, 0) / p.n", rates_src: str = "fx_rates", dom_src: str = "dominance",
    cap_src: str = "market_caps", ctes: str = "", trades_src: str = "trades",
) -> str:
    """The minute table as SQL; sources are table or CTE names."""
    return f"""
WITH {ctes}legs AS ({_rated_legs(60, rates_src, trades_src)}),
p AS (SELECT b, sum(price_sum * rate) AS num, sum(n) AS n,
             sum(CASE WHEN rate IS NOT NULL THEN n ELSE 0 END) AS n_rated
      FROM legs GROUP BY b),
d AS (SELECT epoch_s - epoch_s % 60 AS b, avg(percent) AS dominance_pct
      FROM {dom_src} WHERE percent IS NOT NULL GROUP BY 1),
c AS (SELECT epoch_s - epoch_s % 60 AS b, avg(cap) AS market_cap
      FROM {cap_src} WHERE cap IS NOT NULL GROUP BY 1)
SELECT make_timestamp(d.b * 1000000) AS bucket, d.dominance_pct, c.market_cap, {price_expr} AS price
FROM d LEFT JOIN c ON d.b = c.b LEFT JOIN p ON d.b = p.b"""


MINUTE_PRICE_TABLE_SQL = minute_table_sql("coalesce(p.num, 0) / p.n")
MINUTE_PRICE_TABLE_EXCLUDE_SQL = minute_table_sql(
    "CASE WHEN p.n_rated > 0 THEN p.num / p.n_rated END")
PRICE_TABLE_PREVIEW_SQL = f"SELECT * FROM ({MINUTE_PRICE_TABLE_SQL}) ORDER BY bucket LIMIT 20"

_LATEST = """
  SELECT trade_id, venue, currency, epoch_s, price, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY currency
                                 ORDER BY epoch_s DESC, venue ASC, trade_id DESC) AS rn
    FROM trades WHERE epoch_s IS NOT NULL AND price IS NOT NULL) WHERE rn <= {n}"""

LATEST_TRADES_PER_CURRENCY_SQL = _LATEST.format(n=10000)


def hourly_table_sql(price_expr: str, rates: str, ctes: str = "") -> str:
    """The hourly table as SQL; ``rates`` is a subquery of hourly rate buckets."""
    kept = _LATEST.format(n=10000)
    trades_b = f"""SELECT CAST(floor(epoch_s) AS BIGINT) - CAST(floor(epoch_s) AS BIGINT) % 3600 AS b,
                          currency, price FROM ({kept})"""
    return f"""
WITH {ctes}legs AS (SELECT b, currency, sum(price) AS price_sum, count(*) AS n FROM ({trades_b}) GROUP BY 1, 2),
r AS ({rates}),
rl AS (SELECT l.b, l.price_sum, l.n, CASE WHEN l.currency = 'USD' THEN 1.0 ELSE r.rate END AS rate
       FROM legs l LEFT JOIN r ON l.b = r.b AND l.currency = r.currency),
p AS (SELECT b, sum(price_sum * rate) AS num, sum(n) AS n,
             sum(CASE WHEN rate IS NOT NULL THEN n ELSE 0 END) AS n_rated FROM rl GROUP BY b),
i AS (SELECT d.epoch_s - d.epoch_s % 3600 AS b, avg(d.percent) AS dominance_pct, avg(c.cap) AS market_cap
      FROM dominance d JOIN market_caps c ON d.epoch_s = c.epoch_s
      WHERE d.percent IS NOT NULL AND c.cap IS NOT NULL GROUP BY 1)
SELECT make_timestamp(p.b * 1000000) AS bucket, {price_expr} AS price, i.dominance_pct, i.market_cap
FROM p LEFT JOIN i ON p.b = i.b"""


HOURLY_PRICE_TABLE_SQL = hourly_table_sql("coalesce(p.num, 0) / p.n", rate_buckets_sql(3600))
HOURLY_PRICE_TABLE_EXCLUDE_SQL = hourly_table_sql(
    "CASE WHEN p.n_rated > 0 THEN p.num / p.n_rated END", rate_buckets_sql(3600))

VENUE_PRICE_SPREAD_SQL = f"""
SELECT bucket, count(*) AS venues, min(usd_price) AS min_usd_price, max(usd_price) AS max_usd_price,
       max(usd_price) - min(usd_price) AS spread
FROM ({VENUE_MINUTE_USD_PRICE_SQL}) WHERE usd_price IS NOT NULL GROUP BY bucket"""

VENUE_MINUTE_SHARE_SQL = f"""
SELECT make_timestamp(b * 1000000) AS bucket, venue, currency, n,
       n / sum(n) OVER (PARTITION BY b) AS trade_share,
       usd_sum,
       usd_sum / nullif(sum(usd_sum) OVER (PARTITION BY b), 0) AS usd_share
FROM (SELECT v.b, v.venue, v.currency, v.n,
             v.price_sum * (CASE WHEN v.currency = 'USD' THEN 1.0 ELSE r.rate END) AS usd_sum
      FROM (SELECT b, venue, currency, sum(price) AS price_sum, count(*) AS n
            FROM ({_TRADE_BUCKETS.format(g=60)}) GROUP BY 1, 2, 3) v
      LEFT JOIN ({rate_buckets_sql(60)}) r ON v.b = r.b AND v.currency = r.currency)"""

HOURLY_RATE_COVERAGE_SQL = f"""
SELECT make_timestamp((b - b % 3600) * 1000000) AS bucket, currency,
       count(*) AS traded_minutes,
       count(*) FILTER (WHERE rate IS NULL) AS unrated_minutes,
       sum(n) AS trades,
       coalesce(sum(n) FILTER (WHERE rate IS NULL), 0) AS unrated_trades,
       coalesce(sum(n) FILTER (WHERE rate IS NULL), 0) / sum(n) AS unrated_share
FROM ({_rated_legs(60)}) WHERE currency <> 'USD' GROUP BY b - b % 3600, currency"""

VENUE_PRICE_OUTLIERS_SQL = f"""
SELECT v.bucket, v.venue, v.usd_price, p.price AS pooled_price,
       v.usd_price / p.price - 1 AS deviation, abs(v.usd_price / p.price - 1) > 0.01 AS outlier
FROM ({VENUE_MINUTE_USD_PRICE_SQL}) v
JOIN (SELECT make_timestamp(b * 1000000) AS bucket,
             sum(price_sum * rate) / sum(CASE WHEN rate IS NOT NULL THEN n END) AS price
      FROM ({_rated_legs(60)}) GROUP BY b) p ON v.bucket = p.bucket
WHERE v.usd_price IS NOT NULL AND p.price IS NOT NULL AND p.price <> 0"""

USD_TRADE_LEDGER_SQL = """
WITH q AS (SELECT currency, epoch_s AS quote_epoch_s, avg(ratio) AS rate
           FROM fx_rates WHERE ratio IS NOT NULL AND currency <> 'USD' GROUP BY 1, 2),
t AS (SELECT *, CAST(floor(epoch_s) AS BIGINT) AS s FROM trades WHERE epoch_s IS NOT NULL AND price IS NOT NULL),
v AS (SELECT t.*, q.quote_epoch_s, CASE WHEN t.currency = 'USD' THEN 1.0 ELSE q.rate END AS rate
      FROM t ASOF LEFT JOIN q ON t.currency = q.currency AND t.s >= q.quote_epoch_s)
SELECT trade_id, venue, currency, epoch_s, price, amount, quote_epoch_s, rate, price * amount * rate AS usd_value FROM v"""

USD_MINUTE_CANDLES_SQL = f"""
SELECT make_timestamp((s - s % 60) * 1000000) AS bucket,
       first(usd ORDER BY epoch_s, venue, trade_id) AS open, max(usd) AS high, min(usd) AS low,
       last(usd ORDER BY epoch_s, venue, trade_id) AS close,
       coalesce(sum(amount), 0) AS volume, sum(usd * amount) / nullif(sum(amount), 0) AS vwap, count(*) AS trades
FROM (SELECT *, price * rate AS usd, CAST(floor(epoch_s) AS BIGINT) AS s FROM ({USD_TRADE_LEDGER_SQL}))
WHERE rate IS NOT NULL GROUP BY s - s % 60"""
