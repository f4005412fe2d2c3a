"""Properties over generated inputs (small, with repeats and nulls)."""

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pricepool.operators.legs import currency_leg_matrix, legs_with_rates, pooled_price
from pricepool.operators.resample import upsample
from pricepool.plans.price_tables import minute_price_table

T0 = 1514764800
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

trade = st.tuples(
    st.sampled_from(["USD", "EUR", "JPY"]),
    st.integers(0, 600),
    st.one_of(st.none(), st.floats(1, 20000, allow_nan=False)),
)
rate = st.tuples(st.sampled_from(["EUR", "JPY"]), st.integers(0, 600), st.one_of(st.none(), st.floats(0.001, 2)))
point = st.tuples(st.integers(0, 600), st.one_of(st.none(), st.floats(30, 40)))


def _trades(spark, rows):
    data = [(i, "v", c, Decimal(T0 + o), p, 1.0) for i, (c, o, p) in enumerate(rows)]
    return spark.createDataFrame(
        data, "trade_id long, venue string, currency string, epoch_s decimal(20,6), price double, amount double")


def _rates(spark, rows):
    return spark.createDataFrame([(c, T0 + o, r) for c, o, r in rows], "currency string, epoch_s long, ratio double")


@SETTINGS
@given(st.lists(point, max_size=30), st.integers(1, 6), st.integers(1, 120))
def test_upsample_multiplies_rows(spark, points, copies, step):
    df = spark.createDataFrame([(T0 + o, v) for o, v in points], "epoch_s long, percent double")
    out = upsample(df, step, copies)
    assert out.count() == copies * len(points)
    back = out.groupBy("percent").count().collect()
    assert sorted((r.percent is None, r[1]) for r in back) == sorted(
        (r.percent is None, r[1] * copies) for r in df.groupBy("percent").count().collect())


@SETTINGS
@given(st.lists(trade, min_size=1, max_size=40), st.lists(rate, max_size=20))
def test_pooled_price_equals_leg_matrix(spark, trades, rates):
    legs = legs_with_rates(_trades(spark, trades), _rates(spark, rates), "minute")
    pooled = {r.bucket_s: r.price for r in pooled_price(legs).collect()}
    wide = currency_leg_matrix(legs).collect()
    assert set(pooled) == {r.bucket_s for r in wide}
    for r in wide:
        expected = (r.sum_usd + r.sum_eur + r.sum_jpy) / (r.n_usd + r.n_eur + r.n_jpy)
        assert pooled[r.bucket_s] == pytest.approx(expected, rel=1e-12)


@SETTINGS
@given(st.lists(trade, max_size=40), st.lists(rate, max_size=20), st.lists(point, min_size=1, max_size=20),
       st.lists(point, max_size=20), st.integers(1, 5))
def test_minute_table_ignores_partitioning(spark, trades, rates, dom, caps, parts):
    t, r = _trades(spark, trades), _rates(spark, rates)
    d = spark.createDataFrame([(T0 + o, v) for o, v in dom], "epoch_s long, percent double")
    c = spark.createDataFrame([(T0 + o, v) for o, v in caps], "epoch_s long, cap double")
    a = minute_price_table(t, r, d, c).collect()
    b = minute_price_table(t.repartition(parts), r.repartition(parts), d.repartition(parts), c.repartition(parts)).collect()
    key = lambda row: row.bucket
    for x, y in zip(sorted(a, key=key), sorted(b, key=key)):
        assert x.bucket == y.bucket and x.dominance_pct == pytest.approx(y.dominance_pct)
        assert (x.price is None) == (y.price is None)
        if x.price is not None:
            assert x.price == pytest.approx(y.price)
    assert len(a) == len(b) == len({T0 + o - (T0 + o) % 60 for o, v in dom if v is not None})


def test_upsample_keeps_fractional_times(spark):
    df = spark.createDataFrame([(Decimal("1514764800.250000"), 1.0)], "epoch_s decimal(20,6), v double")
    got = sorted(r.epoch_s for r in upsample(df, 60, 3).collect())
    assert got == [Decimal("1514764800.250000"), Decimal("1514764860.250000"), Decimal("1514764920.250000")]
