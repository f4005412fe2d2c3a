"""The registered stream jobs, run to completion, against reference SQL."""

import pytest

from pricepool.queries import ingest as I
from pricepool.queries import prices as P
from pricepool.queries import streams as S
from tests.conftest import check_against_sql

CASES = [
    (S.stream_market_messages, S.STREAM_MARKET_MESSAGES_SQL),
    (S.stream_feed_trades, S.STREAM_FEED_TRADES_SQL),
    (S.stream_feed_minute_price, S.STREAM_FEED_MINUTE_PRICE_SQL),
    (S.stream_trade_exports_ingest, I.STREAM_TRADE_EXPORTS_INGEST_SQL),
    (S.stream_indicator_backfill, I.STREAM_INDICATOR_BACKFILL_SQL),
    (S.stream_minute_price_table, P.MINUTE_PRICE_TABLE_SQL),
    (S.feed_vs_pooled_minute_price, S.FEED_VS_POOLED_MINUTE_PRICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, sf_small, job, sql):
    check_against_sql(spark, job, sql, sf_small)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    check_against_sql(spark, job, sql, odd_dir)
