"""Ordered cuts against a brute-force sort, with heavy ties at every level."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricepool.operators.topk import latest_n


def _frame(spark, seed):
    rnd = random.Random(seed)
    base = 1514764800
    # Times crowd into few minutes, few seconds and few exact instants.
    times = [base + 60 * rnd.randint(0, 3) + rnd.choice([0, 0, 1, 59]) + rnd.choice([0.0, 0.0, 0.25, 0.5])
             for _ in range(600)]
    rows = []
    for i, t in enumerate(times):
        g = rnd.choice(["USD", "EUR"])
        rows.append((g, f"v{rnd.randint(0, 2)}", i, t))
    rows += rows[:40]  # exact repeats are separate rows
    return rows


@pytest.mark.parametrize("n", [0, 1, 7, 50, 140, 299, 330, 1000])
@pytest.mark.parametrize("seed", [1, 2])
def test_latest_n_matches_sort(spark, n, seed):
    rows = _frame(spark, seed)
    df = spark.createDataFrame(rows, "currency string, venue string, trade_id long, epoch_s double").withColumn(
        "epoch_s", F.col("epoch_s").cast("decimal(20,6)"))
    got = latest_n(df, n, "currency", "epoch_s", [F.col("venue").asc(), F.col("trade_id").desc()])
    pdf = pd.DataFrame(rows, columns=["currency", "venue", "trade_id", "epoch_s"])
    pdf["neg_id"] = -pdf["trade_id"]
    exp = (pdf.sort_values(["epoch_s", "venue", "neg_id"], ascending=[False, True, True])
           .groupby("currency", sort=False).head(n))
    a = sorted((r.currency, r.venue, r.trade_id, float(r.epoch_s)) for r in got.collect())
    e = sorted((c, v, int(i), float(t)) for c, v, i, t in exp[["currency", "venue", "trade_id", "epoch_s"]].itertuples(index=False))
    assert a == e


def test_latest_n_without_tie_order_keeps_n_newest(spark):
    rows = _frame(spark, 3)
    df = spark.createDataFrame(rows, "currency string, venue string, trade_id long, epoch_s double")
    got = latest_n(df, 100, "currency", "epoch_s").collect()
    by = {}
    for r in got:
        by.setdefault(r.currency, []).append(r.epoch_s)
    for c, times in by.items():
        allt = sorted((t for g, _, _, t in rows if g == c), reverse=True)
        assert len(times) == min(100, len(allt))
        assert sorted(times, reverse=True) == allt[: len(times)]


def test_one_crowded_minute_is_ranked_in_shares(spark):
    # Every trade has the same time; only the tie order tells them apart.
    df = spark.range(0, 50_000, 1, 7).select(F.lit("USD").alias("currency"), F.lit(90.0).alias("epoch_s"), "id")
    got = latest_n(df, 10, "currency", "epoch_s", [F.col("id").desc()])
    assert sorted(r.id for r in got.collect()) == list(range(49_990, 50_000))
