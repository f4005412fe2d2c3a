"""Model jobs over the exported minute table (``price_history``) and over a
freshly built minute table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepool.functions.time import minute_label_to_ts
from pricepool.models import compare as C
from pricepool.models.evaluate import r2_row
from pricepool.models.features import FEATURES, LABEL, assign_split, rows_from_history, rows_from_table
from pricepool.models.forecast import forecast_next_hour, hourly_cases
from pricepool.models.network import fit_network
from pricepool.models.regressors import fit_linear, fit_tree, linear_terms, predict
from pricepool.models.storage import load_models, save_models
from pricepool.models.tuning import tune_depth
from pricepool.operators.indicators import bucket_mean
from pricepool.operators.lead_lag import hourly_changes, hourly_usd_price, lagged_correlations
from pricepool.operators.topk import skip_first
from pricepool.operators.valuation import value_trades
from pricepool.plans.price_tables import minute_price_table
from pricepool.queries.prices import USD_TRADE_LEDGER_SQL
from pricepool.session import new_work_dir, use_utc
from pricepool.sources.files import scan_price_table, write_price_table
from pricepool.sources.tables import read_table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return rows_from_history(read_table(spark, data_dir, "price_history"))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows: epoch_s, dominance_pct, market_cap and the price label."""
    return _rows(spark, data_dir).select(*FEATURES, LABEL)


def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model row tagged train or test by the md5 split (seed 42, 20% test)."""
    rows = assign_split(_rows(spark, data_dir))
    return rows.select("time_label", "dominance_pct", "market_cap", "price", "split")


def fit_linear_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients (with intercept) fitted on the train rows."""
    train, _ = C.split_rows(_rows(spark, data_dir))
    return linear_terms(spark, fit_linear(train))


def linear_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The linear model's prediction for every test row."""
    train, test = C.split_rows(_rows(spark, data_dir))
    return predict(fit_linear(train), test).select("time_label", "price", "prediction")


def model_r2_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² of the linear model on the test rows: n, sse, sst, r2."""
    train, test = C.split_rows(_rows(spark, data_dir))
    return r2_row(predict(fit_linear(train), test), LABEL, "prediction")


def fit_tree_price(spark: SparkSession, data_dir: str, max_depth: int = 12, max_bins: int = 256) -> DataFrame:
    """Regression-tree predictions for the test rows."""
    train, test = C.split_rows(_rows(spark, data_dir))
    model = fit_tree(train, max_depth=max_depth, max_bins=max_bins, seed=0)
    return predict(model, test).select("time_label", "price", "prediction")


def fit_mlp_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network (100 ReLU units) predictions for the test rows."""
    train, test = C.split_rows(_rows(spark, data_dir))
    model = fit_network(train, seed=0)
    return model.transform(test).select("time_label", "price", "prediction")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test R² of the linear, tree and network models on one split."""
    return C.compare_models(_rows(spark, data_dir))


def prediction_chart_series(spark: SparkSession, data_dir: str, skip: int = 400_000) -> DataFrame:
    """Actual and predicted prices over the test rows after the first ``skip``."""
    return C.chart_series(_rows(spark, data_dir), skip=skip)


def price_series_tail(spark: SparkSession, data_dir: str, skip: int = 400_000) -> DataFrame:
    """The exported table in time order with its first ``skip`` rows left out."""
    use_utc(spark)
    history = read_table(spark, data_dir, "price_history")
    ties = [F.col(c).asc_nulls_first() for c in ("dominance_pct", "market_cap", "price")]
    tail = skip_first(history, skip, "time_label", ties)
    return tail.select(minute_label_to_ts("time_label").alias("ts"), "dominance_pct", "market_cap", "price")


def compare_models_on_minute_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model comparison on a minute table built, written and read back now."""
    use_utc(spark)
    table = minute_price_table(
        read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "fx_rates"),
        read_table(spark, data_dir, "dominance"), read_table(spark, data_dir, "market_caps"),
    )
    folder = new_work_dir(spark, "minute-table")
    write_price_table(table, folder, mode="overwrite")
    return C.compare_models(rows_from_table(scan_price_table(spark, folder)))


def score_with_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute price table with the predictions of models that were fitted
    on the exported table, stored and loaded again; minutes without trades
    are priced too."""
    folder = new_work_dir(spark, "price-models")
    save_models(spark, C.fit_all(_rows(spark, data_dir)), folder)
    table = minute_price_table(
        read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "fx_rates"),
        read_table(spark, data_dir, "dominance"), read_table(spark, data_dir, "market_caps"),
    )
    rows = table.where("market_cap IS NOT NULL").withColumn("epoch_s", F.unix_seconds("bucket"))
    return load_models(spark, folder).predict_all(rows).select("bucket", "price", *C.MODEL_NAMES)


def backtest_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each week's errors of models fitted on all earlier weeks."""
    return C.backtest(_rows(spark, data_dir))


def _valued_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return value_trades(read_table(spark, data_dir, "trades"), read_table(spark, data_dir, "fx_rates"))


def forecast_hourly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next hour's price as three models forecast it, beside the price it
    had and the current one."""
    cases = hourly_cases(
        _valued_trades(spark, data_dir), read_table(spark, data_dir, "dominance"), read_table(spark, data_dir, "market_caps"))
    return forecast_next_hour(cases, new_work_dir(spark, "forecast-models"))


def indicator_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether dominance and market cap move before or after the price."""
    price = hourly_changes(hourly_usd_price(_valued_trades(spark, data_dir)), "price")
    dominance = bucket_mean(read_table(spark, data_dir, "dominance"), "percent", "hour", "value")
    caps = bucket_mean(read_table(spark, data_dir, "market_caps"), "cap", "hour", "value")
    return lagged_correlations(
        {"dominance": hourly_changes(dominance, "value"), "market_cap": hourly_changes(caps, "value")}, price)


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of price trees of several depths on rows held out in turn; the
    best one is stored."""
    return tune_depth(_rows(spark, data_dir), new_work_dir(spark, "price-tree"))


_ROWS_SQL = """
  SELECT time_label, dominance_pct, market_cap, price,
         epoch(strptime(time_label, '%Y-%m-%d %H:%M'))::BIGINT AS epoch_s,
         CASE WHEN ('0x' || substr(md5('42:' || time_label), 1, 8))::BIGINT % 100 < 20
              THEN 'test' ELSE 'train' END AS split
  FROM price_history
  WHERE time_label IS NOT NULL AND dominance_pct IS NOT NULL AND market_cap IS NOT NULL AND price IS NOT NULL"""

MODEL_FEATURES_SQL = f"SELECT epoch_s, dominance_pct, market_cap, price AS label FROM ({_ROWS_SQL})"

TRAIN_TEST_ASSIGNMENT_SQL = f"SELECT time_label, dominance_pct, market_cap, price, split FROM ({_ROWS_SQL})"

PRICE_SERIES_TAIL_SQL = """
SELECT strptime(time_label, '%Y-%m-%d %H:%M') AS ts, dominance_pct, market_cap, price
FROM price_history
ORDER BY time_label, dominance_pct NULLS FIRST, market_cap NULLS FIRST, price NULLS FIRST
OFFSET 400000"""

# Least squares stated in SQL: features centred and scaled, the 3x3 normal
# equations solved by Cramer's rule, coefficients scaled back.
_OLS = f"""
  WITH tr AS (SELECT CAST(epoch_s AS DOUBLE) AS x1, dominance_pct AS x2, market_cap AS x3, price AS y
              FROM ({_ROWS_SQL}) WHERE split = 'train'),
  m AS (SELECT avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3, avg(y) AS my,
               stddev_pop(x1) AS s1, stddev_pop(x2) AS s2, stddev_pop(x3) AS s3 FROM tr),
  z AS (SELECT (x1 - m1) / s1 AS z1, (x2 - m2) / s2 AS z2, (x3 - m3) / s3 AS z3, y - my AS w FROM tr, m),
  a AS (SELECT sum(z1 * z1) AS a11, sum(z1 * z2) AS a12, sum(z1 * z3) AS a13, sum(z2 * z2) AS a22,
               sum(z2 * z3) AS a23, sum(z3 * z3) AS a33, sum(z1 * w) AS b1, sum(z2 * w) AS b2, sum(z3 * w) AS b3
        FROM z),
  d AS (SELECT *,
          a11 * (a22 * a33 - a23 * a23) - a12 * (a12 * a33 - a23 * a13) + a13 * (a12 * a23 - a22 * a13) AS det,
          b1 * (a22 * a33 - a23 * a23) - a12 * (b2 * a33 - a23 * b3) + a13 * (b2 * a23 - a22 * b3) AS d1,
          a11 * (b2 * a33 - a23 * b3) - b1 * (a12 * a33 - a23 * a13) + a13 * (a12 * b3 - b2 * a13) AS d2,
          a11 * (a22 * b3 - b2 * a23) - a12 * (a12 * b3 - b2 * a13) + b1 * (a12 * a23 - a22 * a13) AS d3
        FROM a),
  b AS (SELECT d1 / det / s1 AS c1, d2 / det / s2 AS c2, d3 / det / s3 AS c3, m1, m2, m3, my FROM d, m)
  SELECT my - c1 * m1 - c2 * m2 - c3 * m3 AS c0, c1, c2, c3 FROM b"""

FIT_LINEAR_PRICE_SQL = f"""
SELECT term, coefficient FROM ({_OLS}) o,
LATERAL (VALUES ('intercept', o.c0), ('epoch_s', o.c1), ('dominance_pct', o.c2), ('market_cap', o.c3)) t(term, coefficient)"""

LINEAR_TEST_PREDICTIONS_SQL = f"""
SELECT r.time_label, r.price, o.c0 + o.c1 * r.epoch_s + o.c2 * r.dominance_pct + o.c3 * r.market_cap AS prediction
FROM ({_ROWS_SQL}) r, ({_OLS}) o WHERE r.split = 'test'"""

MODEL_R2_SCORES_SQL = f"""
WITH p AS ({LINEAR_TEST_PREDICTIONS_SQL}),
s AS (SELECT count(*) AS n, sum((price - prediction) * (price - prediction)) AS sse,
             sum((price - (SELECT avg(price) FROM p)) * (price - (SELECT avg(price) FROM p))) AS sst FROM p)
SELECT n, sse, sst, 1 - sse / sst AS r2 FROM s"""

_HOURLY_PRICE = f"""
  SELECT CAST(floor(epoch_s) AS BIGINT) // 3600 AS h, avg(price * rate) AS v
  FROM ({USD_TRADE_LEDGER_SQL}) WHERE rate IS NOT NULL GROUP BY 1"""

_CHANGES = """SELECT a.h, a.v / b.v - 1 AS c FROM ({0}) a JOIN ({0}) b ON a.h = b.h + 1 WHERE b.v <> 0"""

INDICATOR_LEAD_LAG_SQL = f"""
WITH p AS ({_CHANGES.format(_HOURLY_PRICE)}),
i AS (
  SELECT 'dominance' AS indicator, * FROM ({_CHANGES.format(
      "SELECT epoch_s // 3600 AS h, avg(percent) AS v FROM dominance WHERE percent IS NOT NULL GROUP BY 1")})
  UNION ALL
  SELECT 'market_cap', * FROM ({_CHANGES.format(
      "SELECT epoch_s // 3600 AS h, avg(cap) AS v FROM market_caps WHERE cap IS NOT NULL GROUP BY 1")})),
grid AS (SELECT indicator, CAST(lag AS INTEGER) AS lag FROM (VALUES ('dominance'), ('market_cap')) n(indicator), range(-24, 25) r(lag))
SELECT g.indicator, g.lag, count(p.c) AS pairs,
       CASE WHEN min(i.c) FILTER (p.c IS NOT NULL) < max(i.c) FILTER (p.c IS NOT NULL) AND min(p.c) < max(p.c)
            THEN corr(i.c, p.c) END AS correlation
FROM grid g LEFT JOIN i ON g.indicator = i.indicator LEFT JOIN p ON p.h = i.h + g.lag GROUP BY 1, 2"""

HOURLY_FORECAST_CASES_SQL = f"""
WITH p AS ({_HOURLY_PRICE}),
d AS (SELECT epoch_s AS s, avg(percent) AS v FROM dominance WHERE percent IS NOT NULL GROUP BY 1),
c AS (SELECT epoch_s AS s, avg(cap) AS v FROM market_caps WHERE cap IS NOT NULL GROUP BY 1)
SELECT p.h * 3600 AS epoch_s, p.v AS price, d.v AS dominance_pct, c.v AS market_cap, f.v AS label,
       row_number() OVER (ORDER BY p.h) AS place
FROM p ASOF JOIN d ON p.h * 3600 + 3599 >= d.s ASOF JOIN c ON p.h * 3600 + 3599 >= c.s LEFT JOIN p f ON f.h = p.h + 1"""
