"""Model rows, split, regressors and scores."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pricepool.models.evaluate import r2_row, r2_values
from pricepool.queries import models as Q
from pricepool.sources.tables import read_table
from tests.conftest import check_against_sql

CASES = [
    (Q.model_features, Q.MODEL_FEATURES_SQL),
    (Q.train_test_assignment, Q.TRAIN_TEST_ASSIGNMENT_SQL),
    (Q.price_series_tail, Q.PRICE_SERIES_TAIL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_mid, job, sql):
    check_against_sql(spark, job, sql, sf_mid)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    check_against_sql(spark, job, sql, odd_dir)


def test_r2_uses_actual_values_as_reference(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 4.0), (6.0, 4.0)], "label double, prediction double")
    r = r2_row(df).first()
    assert (r.n, r.sse, r.sst) == (4, 6.0, 14.0)
    assert r.r2 == pytest.approx(4 / 7)


@pytest.mark.parametrize("k", [0, 1, 57, 500, 1285, 1286, 5000])
@pytest.mark.parametrize("rank_limit", [0, 2_000_000])
def test_tail_matches_sorted_offset(spark, odd_dir, k, rank_limit):
    # rank_limit 0 spreads the cut label over range partitions.
    from pricepool.operators.topk import skip_first

    history = read_table(spark, odd_dir, "price_history")
    ties = [F.col(c).asc_nulls_first() for c in ("dominance_pct", "market_cap", "price")]
    tail = skip_first(history, k, "time_label", ties, rank_limit=rank_limit)
    got = tail.select(F.to_timestamp("time_label", "yyyy-MM-dd HH:mm").alias("ts"),
                      "dominance_pct", "market_cap", "price").collect()
    pdf = read_table(spark, odd_dir, "price_history").toPandas()
    exp = pdf.sort_values(["time_label", "dominance_pct", "market_cap", "price"], na_position="first").iloc[k:]
    norm = lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else v
    a = [(r.ts.strftime("%Y-%m-%d %H:%M"), norm(r.dominance_pct), norm(r.market_cap), norm(r.price)) for r in got]
    e = [(t, norm(d), norm(c), norm(p)) for t, d, c, p in exp.itertuples(index=False)]
    key = lambda r: tuple((v is None, "" if v is None else v) for v in r)
    assert sorted(a, key=key) == sorted(e, key=key)


LINEAR_CASES = [
    (Q.fit_linear_price, Q.FIT_LINEAR_PRICE_SQL),
    (Q.linear_test_predictions, Q.LINEAR_TEST_PREDICTIONS_SQL),
    (Q.model_r2_scores, Q.MODEL_R2_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", LINEAR_CASES, ids=[c[0].__name__ for c in LINEAR_CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_linear_jobs_match_sql(spark, request, which, job, sql):
    check_against_sql(spark, job, sql, request.getfixturevalue(which))


def test_r2_of_several_predictions_equals_each_on_its_own(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 2.0, 2.0), (3.0, 4.0, 3.0), (6.0, 4.0, 6.0)], "label double, a double, b double")
    assert r2_values(df, ["a", "b"], 3.0) == [pytest.approx(4 / 7), 1.0]
    assert r2_values(df.where("a > 9"), ["a", "b"], None) == [None, None]
    assert r2_values(df.where("label = 1"), ["a"], 1.0) == [None]
