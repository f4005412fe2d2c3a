"""Plan shape of the main jobs: no Python in the hot path, no cartesian
products, filters pushed into the scans, columns pruned, few shuffles."""

import re

import pytest

from pricepool.queries import models, prices


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


BAD = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", [
    prices.minute_price_table, prices.minute_price_table_exclude, prices.hourly_price_table,
    prices.minute_pooled_price, prices.latest_trades_per_currency, prices.paired_hourly_indicators,
    prices.currency_leg_matrix, prices.venue_minute_usd_price,
])
def test_no_python_or_cartesian(spark, sf_small, job):
    plan = physical(job(spark, sf_small))
    for op in BAD:
        assert op not in plan, f"{op} in {job.__name__}"


def test_minute_table_is_two_shuffles_and_no_join(spark, sf_small):
    plan = physical(prices.minute_price_table(spark, sf_small))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    assert "Join" not in plan


def test_trade_scan_reads_only_needed_columns(spark, sf_small):
    plan = physical(prices.minute_price_table(spark, sf_small))
    schema = re.search(r"trades\.parquet.*?ReadSchema: (struct<[^>]*>)", plan, re.S)
    scans = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<currency:string,epoch_s:decimal(20,6),price:double>" in scans
    assert all("amount" not in s and "trade_id" not in s for s in scans)
    assert schema is None or "amount" not in schema.group(1)


def test_filters_reach_the_scan(spark, sf_small):
    plan = physical(prices.minute_price_table(spark, sf_small))
    assert "PushedFilters: [IsNotNull(epoch_s), IsNotNull(price)]" in plan


def test_pairs_are_not_built_for_hourly_means(spark, sf_small):
    # Each side is reduced to one row per second before the join.
    plan = optimized(prices.paired_hourly_indicators(spark, sf_small))
    join_at = plan.index("Join Inner")
    assert plan.count("Aggregate", join_at) >= 2


def test_linear_scoring_stays_in_the_jvm(spark, sf_small):
    plan = physical(models.linear_test_predictions(spark, sf_small))
    for op in BAD:
        assert op not in plan


def test_top_n_candidates_use_a_broadcast_cut_and_a_scan_bound(spark, sf_small):
    plan = physical(prices.latest_trades_per_currency(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(epoch_s", plan)
