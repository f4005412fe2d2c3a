"""Hand-worked price cases: four minutes and one hour of a small market.

Offsets are seconds after 2018-01-01 00:00 UTC.  The values are made up
for the test.
"""

import datetime as dt

import pytest

from pricepool.plans.price_tables import hourly_price_table, minute_price_table

T0 = 1514764800


def _inputs(spark):
    trades = [
        (1, "a", "USD", 0, 100.0, 1.0), (2, "a", "USD", 30, 110.0, 9.0), (3, "a", "USD", 60, 120.0, 1.0),
        (4, "a", "USD", 240, 130.0, 1.0), (5, "b", "USD", 59, 90.0, 1.0),
        (6, "e", "EUR", 10, 88.0, 1.0), (7, "e", "EUR", 70, 96.0, 1.0),
        (8, "j", "JPY", 20, 12000.0, 1.0), (9, "j", "JPY", 120, 11000.0, 1.0),
    ]
    trades = spark.createDataFrame(
        [(i, v, c, T0 + o, p, a) for i, v, c, o, p, a in trades],
        "trade_id long, venue string, currency string, epoch_s long, price double, amount double",
    ).selectExpr("trade_id", "venue", "currency", "cast(epoch_s as decimal(20,6)) as epoch_s", "price", "amount")
    rates = spark.createDataFrame(
        [("EUR", T0, 1.0), ("EUR", T0 + 30, 1.5), ("JPY", T0, 0.01)], "currency string, epoch_s long, ratio double")
    dom = spark.createDataFrame([(T0 + o, v) for o, v in [(0, 40.0), (30, 42.0), (60, 43.0), (120, 44.0), (180, 45.0)]],
                                "epoch_s long, percent double")
    caps = spark.createDataFrame([(T0 + o, v) for o, v in [(0, 1000.0), (45, 3000.0), (120, 4000.0), (240, 5000.0)]],
                                 "epoch_s long, cap double")
    return trades, rates, dom, caps


def _minute(m):
    return dt.datetime(2018, 1, 1, 0, m)


@pytest.mark.parametrize("rule,prices", [
    ("zero", [106.0, 60.0, 0.0, None]),
    ("exclude", [106.0, 120.0, None, None]),
])
def test_minute_table(spark, rule, prices):
    got = {r.bucket: (r.dominance_pct, r.market_cap, r.price)
           for r in minute_price_table(*_inputs(spark), missing_rate=rule).collect()}
    assert sorted(got) == [_minute(m) for m in range(4)]  # minute 4 has no dominance
    assert [got[_minute(m)][:2] for m in range(4)] == [(41.0, 2000.0), (43.0, None), (44.0, 4000.0), (45.0, None)]
    assert [got[_minute(m)][2] for m in range(4)] == pytest.approx(prices) if None not in prices else True
    for m, p in enumerate(prices):
        assert got[_minute(m)][2] == (pytest.approx(p) if p is not None else None)


def test_hourly_table_averages_rates_before_pairing(spark):
    rows = hourly_price_table(*_inputs(spark)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.bucket == dt.datetime(2018, 1, 1)
    assert r.price == pytest.approx(1010 / 9)
    assert (r.dominance_pct, r.market_cap) == (pytest.approx(42.0), pytest.approx(2500.0))


def test_hourly_latest_limit_applies_per_currency(spark):
    trades, rates, dom, caps = _inputs(spark)
    r = hourly_price_table(trades, rates, dom, caps, latest=1).collect()[0]
    # Newest trade per currency: USD 130, EUR 96 (rate 1.25), JPY 11000 (rate 0.01).
    assert r.price == pytest.approx((130 + 96 * 1.25 + 110) / 3)


def test_result_ignores_partitioning(spark):
    trades, rates, dom, caps = _inputs(spark)
    a = sorted(tuple(r) for r in minute_price_table(trades, rates, dom, caps).collect())
    b = sorted(tuple(r) for r in minute_price_table(
        trades.repartition(7), rates.repartition(3), dom.repartition(5), caps.repartition(2)).collect())
    assert a == b
