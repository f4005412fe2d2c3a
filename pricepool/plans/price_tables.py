"""The minute and hourly price tables.

Minute table: one row per minute holding a dominance reading; the mean
dominance and mean market cap of that minute, and the pooled USD price of
all trades of the minute.  Hourly table: one row per hour holding a kept
trade (each currency's newest trades), with dominance and cap averaged over
readings paired on the exact second.

Both tables are a single final aggregation over a union: the per-bucket
price terms of the legs, and the indicator rows, all keyed by the bucket.
Nothing is joined on the bucket, so there is no join order to get wrong and
the indicators are partially aggregated inside their scan tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepool.functions.time import bucket_start, bucket_ts
from pricepool.operators.indicators import paired_second_sums
from pricepool.operators.legs import legs_with_rates, pooled_price_column, price_terms
from pricepool.operators.topk import latest_n

# The shape every input takes before the final aggregation: the bucket and
# one slot per measure, null where an input does not carry that measure.
_SLOTS = {
    "num": "double", "n": "long", "n_rated": "long", "pct": "double", "cap": "double",
    "pct_total": "double", "cap_total": "double", "pairs": "long",
}


def _slots(bucket_s: Column, **given: Column) -> list[Column]:
    cols = [bucket_s.alias("bucket_s")]
    for name, type_ in _SLOTS.items():
        cols.append((given[name] if name in given else F.lit(None)).cast(type_).alias(name))
    return cols


def _terms(legs: DataFrame) -> DataFrame:
    t = price_terms(legs)
    return t.select(*_slots(F.col("bucket_s"), num=F.col("num"), n=F.col("n"), n_rated=F.col("n_rated")))


def minute_price_table(
    trades: DataFrame,
    rates: DataFrame,
    dominance: DataFrame,
    caps: DataFrame,
    missing_rate: str = "zero",
    grain: str | int = "minute",
) -> DataFrame:
    """Pooled USD price per minute with that minute's mean dominance and cap.

    trades: epoch_s, currency, price.  rates: epoch_s, currency, ratio (USD
    per unit).  dominance: epoch_s, percent.  caps: epoch_s, cap.
    Rows with a null time or measure are ignored; repeated rows count.
    ``missing_rate`` chooses how a currency without a quote in the minute
    enters the price (see ``pooled_price_column``).
    Columns: bucket, dominance_pct, market_cap, price.
    """
    legs = legs_with_rates(trades, rates, grain)
    return minute_table_from_legs(legs, dominance, caps, missing_rate, grain)


def minute_table_from_legs(
    legs: DataFrame,
    dominance: DataFrame,
    caps: DataFrame,
    missing_rate: str = "zero",
    grain: str | int = "minute",
) -> DataFrame:
    """The minute table from rated legs (bucket_s, currency, price_sum, n,
    rate) and the indicator points; one row per bucket with a dominance
    reading."""
    dom = dominance.where(F.col("epoch_s").isNotNull() & F.col("percent").isNotNull()).select(
        *_slots(bucket_start("epoch_s", grain), pct=F.col("percent")))
    cap = caps.where(F.col("epoch_s").isNotNull() & F.col("cap").isNotNull()).select(
        *_slots(bucket_start("epoch_s", grain), cap=F.col("cap")))
    rows = _terms(legs).unionByName(dom).unionByName(cap)
    agg = rows.groupBy("bucket_s").agg(
        F.sum("num").alias("num"),
        F.sum("n").alias("n"),
        F.sum("n_rated").alias("n_rated"),
        F.avg("pct").alias("dominance_pct"),
        F.count("pct").alias("dom_points"),
        F.avg("cap").alias("market_cap"),
    )
    return agg.where(F.col("dom_points") > 0).select(
        bucket_ts("bucket_s").alias("bucket"),
        "dominance_pct",
        "market_cap",
        pooled_price_column(missing_rate).alias("price"),
    )


def hourly_price_table(
    trades: DataFrame,
    rates: DataFrame,
    dominance: DataFrame,
    caps: DataFrame,
    latest: int = 10_000,
    missing_rate: str = "zero",
    grain: str | int = "hour",
) -> DataFrame:
    """Hourly USD price over each currency's ``latest`` newest trades, with
    hourly means of dominance and cap over readings paired on the same second.

    Trades with a null time or price are dropped before the cut; ties on time
    order by venue ascending, then trade_id descending.  One row per hour with
    a kept trade; the indicator columns are null where the hour has no pair.
    Columns: bucket, price, dominance_pct, market_cap.
    """
    valid = trades.where(F.col("epoch_s").isNotNull() & F.col("price").isNotNull())
    kept = latest_n(
        valid, latest, group="currency", time_col="epoch_s",
        tie_order=[F.col("venue").asc(), F.col("trade_id").desc()],
    )
    legs = legs_with_rates(kept, rates, grain)
    pairs = paired_second_sums(dominance, caps).select(*_slots(
        bucket_start("epoch_s", grain),
        pct_total=F.col("pct_total"), cap_total=F.col("cap_total"), pairs=F.col("pairs")))
    agg = _terms(legs).unionByName(pairs).groupBy("bucket_s").agg(
        F.sum("num").alias("num"),
        F.sum("n").alias("n"),
        F.sum("n_rated").alias("n_rated"),
        F.sum("pct_total").alias("pct_total"),
        F.sum("cap_total").alias("cap_total"),
        F.sum("pairs").alias("pairs"),
    )
    return agg.where(F.col("n") > 0).select(
        bucket_ts("bucket_s").alias("bucket"),
        pooled_price_column(missing_rate).alias("price"),
        F.try_divide(F.col("pct_total"), F.col("pairs")).alias("dominance_pct"),
        F.try_divide(F.col("cap_total"), F.col("pairs")).alias("market_cap"),
    )


def preview_minute_prices(
    trades: DataFrame, rates: DataFrame, dominance: DataFrame, caps: DataFrame, rows: int = 20, missing_rate: str = "zero"
) -> DataFrame:
    """The first ``rows`` minutes of the minute price table.

    Those minutes are found in the dominance readings first.  Their time range
    then bounds the scan of every input, so only the trades of these minutes
    are read."""
    minute = bucket_start("epoch_s", "minute").alias("minute")
    minutes = dominance.where(F.col("epoch_s").isNotNull() & F.col("percent").isNotNull()).select(minute).distinct()
    first, last = minutes.orderBy("minute").limit(rows).agg(F.min("minute"), F.max("minute")).first()
    if first is None:
        first = last = 0
    inside = (F.col("epoch_s") >= F.lit(first)) & (F.col("epoch_s") < F.lit(last + 60))
    inputs = [table.where(inside) for table in (trades, rates, dominance, caps)]
    return minute_price_table(*inputs, missing_rate=missing_rate).orderBy("bucket").limit(rows)
