"""Trades in USD at the latest quote, and models stored and loaded again."""

import pytest
from pricepool.queries import models, prices
from tests.conftest import check_against_sql


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (prices.usd_trade_ledger, prices.USD_TRADE_LEDGER_SQL),
    (prices.usd_minute_candles, prices.USD_MINUTE_CANDLES_SQL),
])
def test_usd_values_equal_sql(spark, request, folder, job, sql):
    check_against_sql(spark, job, sql, request.getfixturevalue(folder))


def test_saved_models_price_minutes_without_trades(spark, sf_small):
    scored = models.score_with_saved_models(spark, sf_small)
    table = prices.minute_price_table(spark, sf_small).where("market_cap IS NOT NULL")
    assert scored.count() == table.count()
    assert scored.where("linear IS NULL OR tree IS NULL OR mlp IS NULL OR isnan(mlp)").isEmpty()


def test_backtest_covers_every_week_but_the_first(spark, sf_small):
    rows = models.backtest_price_models(spark, sf_small).collect()
    total = models.model_features(spark, sf_small).count()
    assert rows and rows[-1]["n_train"] + rows[-1]["n_test"] == total
    assert all(r["rmse_linear"] > 0 and r["rmse_tree"] >= 0 and r["rmse_mlp"] > 0 for r in rows)
