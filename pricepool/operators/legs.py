"""Currency legs and FX conversion.

A *leg* is one currency's trades inside one time bucket: the sum of their
prices (in that currency) and their count.  The pooled USD price of a bucket
is the sum of the converted leg sums over the sum of the counts, so it is a
mean per trade, not volume weighted.

Trades and rates are both keyed by (bucket, currency).  Rather than two
aggregations and a join, both inputs are projected to one shape, unioned and
aggregated once: each side is partially aggregated inside its map tasks, and
a single shuffle brings a bucket's trades and quotes together.  Hot buckets
(bursts) and a dominant venue therefore never reach one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepool.functions.time import bucket_start, bucket_ts

BASE_CURRENCY = "USD"


def _null_double() -> Column:
    return F.lit(None).cast("double")


def union_venues(frames: Sequence[DataFrame]) -> DataFrame:
    """Pool per-venue trade tables into one (UNION ALL: repeats are kept).

    Columns are matched by name.  Venue and currency are ordinary columns
    afterwards, so any number of venues costs one aggregation downstream.
    """
    if not frames:
        raise ValueError("no tables to pool")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def valid_trades(trades: DataFrame) -> DataFrame:
    """Trades that can be priced: a time and a price are present."""
    return trades.where(F.col("epoch_s").isNotNull() & F.col("price").isNotNull())


def valid_rates(rates: DataFrame) -> DataFrame:
    return rates.where(F.col("ratio").isNotNull())


def trade_legs(trades: DataFrame, grain: str | int, keys: Sequence[str] = ("currency",)) -> DataFrame:
    """Sum of prices and trade count per bucket and ``keys``.

    Columns: bucket_s, *keys, price_sum, n.  Repeated rows count each time.
    """
    t = valid_trades(trades)
    return (
        t.groupBy(bucket_start("epoch_s", grain).alias("bucket_s"), *keys)
        .agg(F.sum("price").alias("price_sum"), F.count(F.lit(1)).alias("n"))
    )


def mean_rates(rates: DataFrame, grain: str | int) -> DataFrame:
    """Mean quoted rate per bucket and currency: bucket_s, currency, rate, quotes."""
    r = valid_rates(rates)
    return (
        r.groupBy(bucket_start("epoch_s", grain).alias("bucket_s"), "currency")
        .agg(F.avg("ratio").alias("rate"), F.count(F.lit(1)).alias("quotes"))
    )


def leg_rows(trades: DataFrame, grain: str | int) -> DataFrame:
    """Valid trades as one-trade legs: bucket_s, currency, price_sum, n."""
    return valid_trades(trades).select(
        bucket_start("epoch_s", grain).alias("bucket_s"),
        "currency",
        F.col("price").alias("price_sum"),
        F.lit(1).cast("long").alias("n"),
    )


def rate_legs(
    legs: DataFrame, rates: DataFrame, grain: str | int, base: str = BASE_CURRENCY
) -> DataFrame:
    """Legs (bucket_s, currency, price_sum, n; one row per trade or already
    summed) with the bucket's mean quoted rate of their currency.

    Columns: bucket_s, currency, price_sum, n, rate.  ``rate`` is 1 for the
    base currency and null when the currency has no quote in the bucket.
    One aggregation over the union of legs and quotes; see module notes.
    """
    quotes = valid_rates(rates).select(
        bucket_start("epoch_s", grain).alias("bucket_s"),
        "currency",
        _null_double().alias("price_sum"),
        F.lit(None).cast("long").alias("n"),
        F.col("ratio").alias("r"),
    )
    both = (
        legs.select("bucket_s", "currency", "price_sum", "n", _null_double().alias("r"))
        .unionByName(quotes)
        .groupBy("bucket_s", "currency")
        .agg(F.sum("price_sum").alias("price_sum"), F.sum("n").alias("n"), F.avg("r").alias("quoted_rate"))
    )
    rate = F.when(F.col("currency") == F.lit(base), F.lit(1.0)).otherwise(F.col("quoted_rate"))
    return both.where(F.col("n") > 0).select("bucket_s", "currency", "price_sum", "n", rate.alias("rate"))


def legs_with_rates(
    trades: DataFrame, rates: DataFrame, grain: str | int, base: str = BASE_CURRENCY
) -> DataFrame:
    """Trade legs per bucket and currency with the bucket's mean rate."""
    return rate_legs(leg_rows(trades, grain), rates, grain, base)


def convert_legs(legs: DataFrame) -> DataFrame:
    """Add ``usd_sum = price_sum * rate`` (null without a rate)."""
    return legs.withColumn("usd_sum", F.col("price_sum") * F.col("rate"))


def price_terms(legs: DataFrame) -> DataFrame:
    """Per-leg numerator and denominators of the pooled price.

    num: converted sum, null for an unrated leg.  n: trade count.
    n_rated: trade count of rated legs only.
    """
    rated = F.col("rate").isNotNull()
    return legs.select(
        "bucket_s",
        F.when(rated, F.col("price_sum") * F.col("rate")).alias("num"),
        F.col("n"),
        F.when(rated, F.col("n")).otherwise(F.lit(0)).alias("n_rated"),
    )


def pooled_price_column(missing_rate: str, num: str = "num", n: str = "n", n_rated: str = "n_rated") -> Column:
    """The pooled price from summed terms.

    ``zero``: an unrated currency adds 0 but keeps its count (the price is 0
    when only unrated currencies traded).  ``exclude``: unrated currencies are
    left out of numerator and denominator; null when nothing is left.
    Either way the price is null for a bucket without trades.
    """
    if missing_rate == "zero":
        return F.try_divide(F.coalesce(F.col(num), F.lit(0.0)), F.col(n))
    if missing_rate == "exclude":
        return F.try_divide(F.col(num), F.col(n_rated))
    raise ValueError("missing_rate must be 'zero' or 'exclude'")


def pooled_price(legs: DataFrame, missing_rate: str = "zero") -> DataFrame:
    """Pooled USD price per bucket: bucket_s, price, trades."""
    agg = price_terms(legs).groupBy("bucket_s").agg(
        F.sum("num").alias("num"), F.sum("n").alias("n"), F.sum("n_rated").alias("n_rated")
    )
    return agg.select("bucket_s", pooled_price_column(missing_rate).alias("price"), F.col("n").alias("trades"))


def currency_leg_matrix(legs: DataFrame, currencies: Sequence[str] = ("USD", "EUR", "JPY")) -> DataFrame:
    """One wide row per bucket with each currency's converted sum and count.

    A currency that did not trade has sum 0 and count 0; one that traded
    without a rate has sum 0 and keeps its count.  This is a pivot written as
    conditional sums, so it needs no second pass to find the currencies.
    """
    cols = []
    for c in currencies:
        is_c = F.col("currency") == F.lit(c)
        conv = F.coalesce(F.col("price_sum") * F.col("rate"), F.lit(0.0))
        cols.append(F.coalesce(F.sum(F.when(is_c, conv)), F.lit(0.0)).alias(f"sum_{c.lower()}"))
        cols.append(F.coalesce(F.sum(F.when(is_c, F.col("n"))), F.lit(0)).cast("long").alias(f"n_{c.lower()}"))
    return legs.groupBy("bucket_s").agg(*cols)


def unrated_legs(legs: DataFrame, base: str = BASE_CURRENCY) -> DataFrame:
    """Legs of non-base currencies that traded without a quote in the bucket."""
    return legs.where((F.col("currency") != F.lit(base)) & F.col("rate").isNull()).select(
        "bucket_s", "currency", F.col("n").alias("trades"), "price_sum"
    )


def rate_coverage(minute_legs: DataFrame, grain: str | int = "hour", base: str = BASE_CURRENCY) -> DataFrame:
    """How much of each non-base currency's trading had no quote, per bucket.

    ``minute_legs`` are rated minute legs (``legs_with_rates`` at minute
    grain).  Columns: bucket_s, currency, traded_minutes, unrated_minutes,
    trades, unrated_trades, unrated_share (unrated trades over trades).
    These are the trades a zero-for-missing price counts in its denominator
    only.
    """
    unrated = F.col("rate").isNull()
    return (
        minute_legs.where(F.col("currency") != F.lit(base))
        .groupBy(bucket_start("bucket_s", grain).alias("bucket_s"), "currency")
        .agg(
            F.count(F.lit(1)).alias("traded_minutes"),
            F.sum(F.when(unrated, 1).otherwise(0)).cast("long").alias("unrated_minutes"),
            F.sum("n").alias("trades"),
            F.sum(F.when(unrated, F.col("n")).otherwise(0)).cast("long").alias("unrated_trades"),
        )
        .withColumn("unrated_share", F.col("unrated_trades") / F.col("trades"))
    )


def venue_usd_price(trades: DataFrame, rates: DataFrame, grain: str | int, base: str = BASE_CURRENCY) -> DataFrame:
    """Mean trade price per venue and bucket, converted with the bucket's mean
    rate of the venue's currency.  Columns: bucket_s, venue, n, rate, usd_price.

    Venue legs and bucket rates are both aggregated before they meet, so the
    join is between two small keyed tables; adaptive execution broadcasts the
    rate side when its measured size allows.
    """
    legs = trade_legs(trades, grain, keys=("venue", "currency"))
    r = mean_rates(rates, grain).select("bucket_s", "currency", F.col("rate").alias("quoted_rate"))
    joined = legs.join(r, ["bucket_s", "currency"], "left")
    rate = F.when(F.col("currency") == F.lit(base), F.lit(1.0)).otherwise(F.col("quoted_rate"))
    return joined.select(
        "bucket_s", "venue", "n", rate.alias("rate"),
        (F.col("price_sum") / F.col("n") * rate).alias("usd_price"),
    )


def venue_price_spread(venue_prices: DataFrame) -> DataFrame:
    """Per bucket, how far apart the venues' converted mean prices are:
    bucket_s, venues, min_usd_price, max_usd_price, spread.  Venues without a
    rate in the bucket are left out; buckets with no priced venue give no row.
    The input has one row per (bucket, venue), so this is a second, small
    aggregation."""
    priced = venue_prices.where(F.col("usd_price").isNotNull())
    return priced.groupBy("bucket_s").agg(
        F.count(F.lit(1)).alias("venues"),
        F.min("usd_price").alias("min_usd_price"),
        F.max("usd_price").alias("max_usd_price"),
    ).withColumn("spread", F.col("max_usd_price") - F.col("min_usd_price"))


def venue_share(trades: DataFrame, rates: DataFrame, grain: str | int, base: str = BASE_CURRENCY) -> DataFrame:
    """Each venue's share of its bucket's trades and of the bucket's converted
    price sum.  Columns: bucket_s, venue, currency, n, trade_share, usd_sum,
    usd_share.

    A venue without a rate in the bucket has a null ``usd_sum`` and
    ``usd_share`` and adds nothing to the bucket's converted sum, as in the
    pooled price where an unquoted leg counts as zero; a bucket whose
    converted sum is zero gives null shares.  Trades are aggregated to one row
    per (bucket, venue, currency) before the rate join and the per-bucket
    totals, so a bucket that holds a third of all trades still reaches the
    window as a few rows.
    """
    legs = trade_legs(trades, grain, keys=("venue", "currency"))
    r = mean_rates(rates, grain).select("bucket_s", "currency", F.col("rate").alias("quoted_rate"))
    rate = F.when(F.col("currency") == F.lit(base), F.lit(1.0)).otherwise(F.col("quoted_rate"))
    joined = legs.join(r, ["bucket_s", "currency"], "left").select(
        "bucket_s", "venue", "currency", "n", (F.col("price_sum") * rate).alias("usd_sum"))
    per_bucket = Window.partitionBy("bucket_s")
    total_usd = F.sum("usd_sum").over(per_bucket)
    return joined.select(
        "bucket_s", "venue", "currency", "n",
        (F.col("n") / F.sum("n").over(per_bucket)).alias("trade_share"),
        "usd_sum",
        (F.col("usd_sum") / F.when(total_usd != 0, total_usd)).alias("usd_share"),
    )


def venue_price_outliers(
    venue_prices: DataFrame, pooled: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Each venue's converted mean price against the bucket's pooled price.

    ``venue_prices``: bucket_s, venue, usd_price (from ``venue_usd_price``);
    ``pooled``: bucket_s, price.  Columns: bucket_s, venue, usd_price,
    pooled_price, deviation (usd_price / pooled_price - 1) and outlier
    (|deviation| > tolerance).  Venues without a rate and buckets without a
    pooled price give no row.  Both sides are already one row per key, so
    the join is between two small aggregates.
    """
    v = venue_prices.where(F.col("usd_price").isNotNull()).select("bucket_s", "venue", "usd_price")
    p = pooled.where(F.col("price").isNotNull() & (F.col("price") != 0)).select(
        "bucket_s", F.col("price").alias("pooled_price"))
    dev = F.col("usd_price") / F.col("pooled_price") - F.lit(1.0)
    return v.join(p, "bucket_s", "inner").select(
        "bucket_s", "venue", "usd_price", "pooled_price", dev.alias("deviation"),
        (F.abs(dev) > F.lit(tolerance)).alias("outlier"),
    )


def with_bucket_ts(df: DataFrame, name: str = "bucket") -> DataFrame:
    """Replace the long ``bucket_s`` key with a ``bucket`` timestamp, first."""
    rest = [c for c in df.columns if c != "bucket_s"]
    return df.select(bucket_ts("bucket_s").alias(name), *rest)
