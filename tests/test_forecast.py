"""Hourly forecasts, leads and lags, and the tuned tree depth."""

import math

import pytest
from pricepool.models.tuning import tune_depth
from pricepool.queries import models
from pricepool.sources.tables import read_table
from tests.conftest import assert_same_rows, check_against_sql, duckdb_rows


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_leads_and_cases_equal_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = check_against_sql(spark, models.indicator_lead_lag, models.INDICATOR_LEAD_LAG_SQL, path, rel=1e-6)
    assert found.count() == 98
    cases = models.hourly_cases(
        models._valued_trades(spark, path), read_table(spark, path, "dominance"), read_table(spark, path, "market_caps"))
    names = ["epoch_s", "price", "dominance_pct", "market_cap", "label", "place"]
    want = duckdb_rows(path, models.HOURLY_FORECAST_CASES_SQL)
    assert_same_rows(cases.select(names).collect(), want)

    last = int(len(want) * 0.8)
    rows = {r["bucket"]: r for r in models.forecast_hourly_price(spark, path).collect()}
    assert len(rows) == len(want) - last
    targets = [w[4] for w in want if w[5] <= last and w[4] is not None]
    assert_same_rows([(r["naive"], r["actual"]) for r in rows.values()], [(w[1], w[4]) for w in want if w[5] > last])
    for r in rows.values():
        assert min(targets) - 1e-6 <= r["tree"] <= max(targets) + 1e-6
        assert math.isfinite(r["mlp"]) and math.isfinite(r["linear"])


def test_depth_is_chosen_by_held_out_errors(spark, tmp_path):
    # A made-up price with eight levels: a tree needs three splits in a row.
    rows = [(f"2018-01-01 {h:02d}:{m:02d}", h * 60 + m, 1.0, 1.0, float((h // 3) * 37 % 11)) for h in range(24) for m in range(0, 60, 5)]
    frame = spark.createDataFrame(rows, "time_label string, epoch_s long, dominance_pct double, market_cap double, label double")
    found = {r["depth"]: r for r in tune_depth(frame, str(tmp_path / "tree"), depths=(0, 1, 6)).collect()}
    assert [found[d]["chosen"] for d in (0, 1, 6)] == [False, False, True]
    assert all(r["n"] == len(rows) for r in found.values())
    assert found[0]["rmse"] > found[1]["rmse"] > found[6]["rmse"]
    assert (tmp_path / "tree" / "metadata").exists()
    with pytest.raises(ValueError, match="two folds"):
        tune_depth(frame.limit(1), str(tmp_path / "other"))
