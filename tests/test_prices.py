"""Price jobs against their reference SQL, on the regular and the odd tables."""

import pytest

from pricepool.queries import prices as Q
from tests.conftest import check_against_sql

CASES = [
    (Q.minute_trade_legs, Q.MINUTE_TRADE_LEGS_SQL),
    (Q.venue_minute_trade_legs, Q.VENUE_MINUTE_TRADE_LEGS_SQL),
    (Q.hourly_trade_legs, Q.HOURLY_TRADE_LEGS_SQL),
    (Q.minute_mean_rates, Q.MINUTE_MEAN_RATES_SQL),
    (Q.hourly_mean_rates, Q.HOURLY_MEAN_RATES_SQL),
    (Q.minute_usd_legs, Q.MINUTE_USD_LEGS_SQL),
    (Q.currency_leg_matrix, Q.CURRENCY_LEG_MATRIX_SQL),
    (Q.unrated_trade_minutes, Q.UNRATED_TRADE_MINUTES_SQL),
    (Q.venue_minute_usd_price, Q.VENUE_MINUTE_USD_PRICE_SQL),
    (Q.venue_price_spread, Q.VENUE_PRICE_SPREAD_SQL),
    (Q.venue_minute_share, Q.VENUE_MINUTE_SHARE_SQL),
    (Q.hourly_rate_coverage, Q.HOURLY_RATE_COVERAGE_SQL),
    (Q.venue_price_outliers, Q.VENUE_PRICE_OUTLIERS_SQL),
    (Q.minute_pooled_price, Q.MINUTE_POOLED_PRICE_SQL),
    (Q.hourly_pooled_price, Q.HOURLY_POOLED_PRICE_SQL),
    (Q.daily_pooled_price, Q.DAILY_POOLED_PRICE_SQL),
    (Q.minute_dominance_means, Q.MINUTE_DOMINANCE_MEANS_SQL),
    (Q.minute_cap_means, Q.MINUTE_CAP_MEANS_SQL),
    (Q.paired_indicator_points, Q.PAIRED_INDICATOR_POINTS_SQL),
    (Q.paired_hourly_indicators, Q.PAIRED_HOURLY_INDICATORS_SQL),
    (Q.minute_price_table, Q.MINUTE_PRICE_TABLE_SQL),
    (Q.minute_price_table_exclude, Q.MINUTE_PRICE_TABLE_EXCLUDE_SQL),
    (Q.price_table_preview, Q.PRICE_TABLE_PREVIEW_SQL),
    (Q.latest_trades_per_currency, Q.LATEST_TRADES_PER_CURRENCY_SQL),
    (Q.hourly_price_table, Q.HOURLY_PRICE_TABLE_SQL),
    (Q.hourly_price_table_exclude, Q.HOURLY_PRICE_TABLE_EXCLUDE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_small, job, sql):
    check_against_sql(spark, job, sql, sf_small)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    check_against_sql(spark, job, sql, odd_dir)
