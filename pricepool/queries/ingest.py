"""FX history, indicator backfill and raw export jobs, and the price tables
fed by them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepool.operators.cleaning import bad_export_rows, good_rows, shard_counts
from pricepool.operators.coverage import fx_gap_days, gap_windows, point_totals
from pricepool.operators.resample import upsample
from pricepool.plans import ingest as I
from pricepool.queries.prices import hourly_table_sql, minute_table_sql, rate_buckets_sql
from pricepool.session import new_work_dir, use_utc
from pricepool.sources.documents import fx_daily_points, payload_points
from pricepool.sources.files import scan_series_csv, series_schema, write_series_csv
from pricepool.sources.tables import read_table
from pyspark.sql import types as T

#: The days that the landed tables cover.
WINDOW_START, WINDOW_END = dt.date(2018, 1, 1), dt.date(2018, 1, 29)


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


# --- FX history ---------------------------------------------------------------

def fx_history_daily_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per daily point of every valid FX history document."""
    (history,) = _read(spark, data_dir, "fx_history")
    return fx_daily_points(history)


def fx_hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily FX points copied to the 24 hours of their day, and written as the
    headered CSV that the minute step takes."""
    (history,) = _read(spark, data_dir, "fx_history")
    return spark.read.parquet(I.write_fx_rates(spark, history, new_work_dir(spark, "fx-rates")).hourly)


def prepare_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily FX points copied to the 1,440 minutes of their day, and written as
    one CSV series per currency; invalid documents are set aside."""
    (history,) = _read(spark, data_dir, "fx_history")
    return spark.read.parquet(I.write_fx_rates(spark, history, new_work_dir(spark, "fx-rates")).minute)


def fx_rate_gap_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of January 2018 (1st to 28th) on which a currency has no FX point."""
    (history,) = _read(spark, data_dir, "fx_history")
    return fx_gap_days(history, fx_daily_points(history))


def minute_price_table_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute price table with minute rates prepared from the FX history."""
    trades, history, dom, caps = _read(spark, data_dir, "trades", "fx_history", "dominance", "market_caps")
    return I.minute_price_table_from_history(spark, trades, history, dom, caps, new_work_dir(spark, "fx-minute"))


def hourly_price_table_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly price table with hourly rates prepared from the FX history."""
    trades, history, dom, caps = _read(spark, data_dir, "trades", "fx_history", "dominance", "market_caps")
    return I.hourly_price_table_from_history(trades, history, dom, caps)


# --- indicators -----------------------------------------------------------------

def upsample_indicators_to_minute(spark: SparkSession, data_dir: str, step: int = 60, copies: int = 5) -> DataFrame:
    """Each dominance point copied to the next ``copies`` minutes."""
    (dom,) = _read(spark, data_dir, "dominance")
    return upsample(dom.where(F.col("percent").isNotNull()), step=step, copies=copies)


def backfill_indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of the stored backfill responses, in epoch seconds, written as one
    CSV series each beside the days without a point."""
    (responses,) = _read(spark, data_dir, "indicator_responses")
    out = I.write_backfill(spark, responses, new_work_dir(spark, "backfill"), start=WINDOW_START, end=WINDOW_END)
    return spark.read.parquet(out.points).select("series", "epoch_s", "value")


def backfill_point_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points landed per series and window, with a running total."""
    (responses,) = _read(spark, data_dir, "indicator_responses")
    return point_totals(responses, payload_points(responses))


def indicator_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day windows of each indicator series that landed no point."""
    (responses,) = _read(spark, data_dir, "indicator_responses")
    return gap_windows(responses, payload_points(responses), start=WINDOW_START, end=WINDOW_END)


def end_to_end_minute_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades, FX history and backfill responses to the minute table, chained."""
    trades, history, responses = _read(spark, data_dir, "trades", "fx_history", "indicator_responses")
    return I.end_to_end_minute_table(spark, trades, history, responses, new_work_dir(spark, "end-to-end"))


# --- raw trade exports -------------------------------------------------------------

def clean_trade_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good raw export lines as typed trades, written as CSV; bad lines are
    written apart, and lines are counted per shard."""
    (exports,) = _read(spark, data_dir, "trade_exports")
    out = new_work_dir(spark, "clean-exports")
    I.write_clean_exports(exports, out, on_error="drop")
    return good_rows(spark.read.parquet(f"{out}/parsed"))


def bad_trade_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines that cannot become a trade, with the failing field."""
    (exports,) = _read(spark, data_dir, "trade_exports")
    return bad_export_rows(exports)


def export_shard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, good lines and bad lines per export shard."""
    (exports,) = _read(spark, data_dir, "trade_exports")
    return shard_counts(exports)


def minute_price_table_with_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute price table with the cleaned exports as one more USD venue."""
    trades, exports, rates, dom, caps = _read(
        spark, data_dir, "trades", "trade_exports", "fx_rates", "dominance", "market_caps")
    return I.minute_price_table_with_exports(
        spark, trades, exports, rates, dom, caps, new_work_dir(spark, "with-exports"))


# --- files -----------------------------------------------------------------------------

def stage_price_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price job's series files from raw exports, FX documents and
    indicator responses, and report what each file series holds."""
    exports, history, responses = _read(spark, data_dir, "trade_exports", "fx_history", "indicator_responses")
    return I.stage_price_inputs(spark, exports, history, responses, new_work_dir(spark, "price-inputs"))


def series_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market caps written as headerless epoch,cap CSV and read back."""
    (caps,) = _read(spark, data_dir, "market_caps")
    folder = new_work_dir(spark, "caps-csv")
    write_series_csv(caps.select("epoch_s", "cap"), folder, mode="overwrite")
    return scan_series_csv(spark, folder, series_schema("epoch_s", T.LongType(), ["cap"]))


def price_table_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """What two runs of the minute job leave behind under append and overwrite."""
    from pricepool.queries.prices import minute_price_table

    return I.rerun_copies(spark, minute_price_table(spark, data_dir), new_work_dir(spark, "rerun"))


# --- reference SQL (DuckDB) ---------------------------------------------------------

_FX_POINTS = """
  SELECT doc_id, currency, TRY_CAST(p->>'$.PointInTime' AS BIGINT) // 1000 AS epoch_s,
         TRY_CAST(p->>'$.InterbankRate' AS DOUBLE) AS ratio
  FROM (SELECT doc_id, currency, unnest(json_extract(body, '$.HistoricalPoints[*]')) AS p
        FROM fx_history WHERE json_valid(body) AND json_type(body) = 'OBJECT')
  WHERE TRY_CAST(p->>'$.PointInTime' AS BIGINT) IS NOT NULL
    AND TRY_CAST(p->>'$.InterbankRate' AS DOUBLE) IS NOT NULL"""

FX_HISTORY_DAILY_POINTS_SQL = _FX_POINTS

_FX_HOURLY = f"SELECT currency, epoch_s + 3600 * h AS epoch_s, ratio FROM ({_FX_POINTS}) CROSS JOIN range(24) t(h)"
_FX_MINUTE = f"SELECT currency, epoch_s + 60 * i AS epoch_s, ratio FROM ({_FX_POINTS}) CROSS JOIN range(1440) t(i)"

FX_HOURLY_RATES_SQL = _FX_HOURLY
PREPARE_FX_RATES_SQL = _FX_MINUTE

FX_RATE_GAP_DAYS_SQL = f"""
WITH pts AS ({_FX_POINTS}),
pd AS (SELECT doc_id, currency, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day FROM pts),
days AS (SELECT CAST(d AS DATE) AS day
         FROM generate_series(TIMESTAMP '2018-01-01', TIMESTAMP '2018-01-28', INTERVAL 1 DAY) t(d)),
cur AS (SELECT DISTINCT currency FROM fx_history),
spans AS (SELECT doc_id, currency, min(day) AS d0, max(day) AS d1 FROM pd GROUP BY 1, 2)
SELECT c.currency, d.day,
       (SELECT count(*) FROM spans s WHERE s.currency = c.currency AND d.day BETWEEN s.d0 AND s.d1) AS documents
FROM cur c CROSS JOIN days d
WHERE NOT EXISTS (SELECT 1 FROM pd WHERE pd.currency = c.currency AND pd.day = d.day)"""

UPSAMPLE_INDICATORS_TO_MINUTE_SQL = """
SELECT epoch_s + 60 * i AS epoch_s, percent FROM dominance CROSS JOIN range(5) t(i) WHERE percent IS NOT NULL"""

_BACKFILL_POINTS = """
  SELECT series, window_start_ms, TRY_CAST(e->>'$[0]' AS BIGINT) // 1000 AS epoch_s,
         TRY_CAST(e->>'$[1]' AS DOUBLE) AS value
  FROM (SELECT series, window_start_ms, unnest(json_extract(arr, '$[*]')) AS e
        FROM (SELECT series, window_start_ms, json_extract(body, '$."' || data_key || '"') AS arr
              FROM indicator_responses
              WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT')
        WHERE json_type(arr) = 'ARRAY')
  WHERE TRY_CAST(e->>'$[0]' AS BIGINT) IS NOT NULL AND TRY_CAST(e->>'$[1]' AS DOUBLE) IS NOT NULL"""

BACKFILL_INDICATOR_SERIES_SQL = f"SELECT series, epoch_s, value FROM ({_BACKFILL_POINTS})"
STREAM_INDICATOR_BACKFILL_SQL = BACKFILL_INDICATOR_SERIES_SQL

BACKFILL_POINT_TOTALS_SQL = f"""
WITH c AS (SELECT series, window_start_ms, count(*) AS points FROM ({_BACKFILL_POINTS}) GROUP BY 1, 2),
w AS (SELECT DISTINCT series, window_start_ms FROM indicator_responses)
SELECT w.series, w.window_start_ms, coalesce(c.points, 0) AS points,
       sum(coalesce(c.points, 0)) OVER (PARTITION BY w.series ORDER BY w.window_start_ms
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_points
FROM w LEFT JOIN c ON w.series = c.series AND w.window_start_ms = c.window_start_ms"""

INDICATOR_COVERAGE_GAPS_SQL = f"""
WITH pts AS ({_BACKFILL_POINTS}),
s AS (SELECT * FROM (VALUES ('dominance'), ('market_cap')) t(series)),
d AS (SELECT ws FROM generate_series(1514764800000, 1517097600000, 86400000) t(ws))
SELECT s.series, make_timestamp(d.ws * 1000) AS window_start,
       (SELECT count(*) FROM indicator_responses r WHERE r.series = s.series AND r.window_start_ms = d.ws) AS responses
FROM s CROSS JOIN d
WHERE NOT EXISTS (SELECT 1 FROM pts p WHERE p.series = s.series AND p.window_start_ms = d.ws)"""

WRITE_FX_SERIES_SQL = f"""
SELECT 'hour' AS series, currency, epoch_s, ratio FROM ({_FX_HOURLY})
UNION ALL SELECT 'minute', currency, epoch_s, ratio FROM ({_FX_MINUTE})"""

SERIES_CSV_ROUND_TRIP_SQL = "SELECT epoch_s, cap FROM market_caps"

MINUTE_PRICE_TABLE_FROM_HISTORY_SQL = minute_table_sql(
    rates_src="hist_rates", ctes=f"hist_rates AS ({_FX_MINUTE}), ")

HOURLY_PRICE_TABLE_FROM_HISTORY_SQL = hourly_table_sql(
    "coalesce(p.num, 0) / p.n", rate_buckets_sql(3600, "hist_rates"), ctes=f"hist_rates AS ({_FX_HOURLY}), ")

END_TO_END_MINUTE_TABLE_SQL = minute_table_sql(
    rates_src="hist_rates", dom_src="bf_dom", cap_src="bf_cap",
    ctes=(
        f"hist_rates AS ({_FX_MINUTE}), "
        f"bf_dom AS (SELECT epoch_s, value AS percent FROM ({_BACKFILL_POINTS}) WHERE series = 'dominance'), "
        f"bf_cap AS (SELECT epoch_s, value AS cap FROM ({_BACKFILL_POINTS}) WHERE series = 'market_cap'), "
    ),
)

_MINUTE_TABLE = minute_table_sql()
PRICE_TABLE_RERUN_SQL = f"""
SELECT 'append' AS mode, bucket, dominance_pct, market_cap, price, 2 AS copies FROM ({_MINUTE_TABLE})
UNION ALL
SELECT 'overwrite' AS mode, bucket, dominance_pct, market_cap, price, 1 AS copies FROM ({_MINUTE_TABLE})"""

# Export lines: fields bound by header name; time text without a zone is UTC.
_EXPORT_FIELDS = """
  SELECT export_row_id, shard, line_no, line,
         string_split(line, ',')[list_position(string_split(header, ','), 'timestamp')] AS ts_text,
         string_split(line, ',')[list_position(string_split(header, ','), 'price')] AS price_text,
         string_split(line, ',')[list_position(string_split(header, ','), 'amount')] AS amount_text
  FROM trade_exports"""

_EXPORT_CHECKED = f"""
  SELECT *,
    TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') THEN ts_text
                  ELSE ts_text || 'Z' END AS TIMESTAMPTZ) AS ts,
    CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(price_text AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(amount_text AS DOUBLE) END AS amount
  FROM ({_EXPORT_FIELDS})"""

CLEAN_TRADE_EXPORTS_SQL = f"""
SELECT export_row_id, shard, CAST(epoch_us(ts) / 1000000 AS DECIMAL(20, 6)) AS epoch_s, price, amount
FROM ({_EXPORT_CHECKED})
WHERE ts IS NOT NULL AND price IS NOT NULL AND isfinite(price) AND amount IS NOT NULL AND isfinite(amount)"""

CLEAN_EXPORT_FILES_SQL = f"SELECT epoch_s, price, amount FROM ({CLEAN_TRADE_EXPORTS_SQL})"
STREAM_TRADE_EXPORTS_INGEST_SQL = CLEAN_TRADE_EXPORTS_SQL

BAD_TRADE_EXPORT_ROWS_SQL = f"""
SELECT export_row_id, shard, line_no,
       CASE WHEN ts IS NULL THEN 'timestamp'
            WHEN price IS NULL OR NOT isfinite(price) THEN 'price'
            ELSE 'amount' END AS reason,
       line AS raw
FROM ({_EXPORT_CHECKED})
WHERE ts IS NULL OR price IS NULL OR NOT isfinite(price) OR amount IS NULL OR NOT isfinite(amount)"""

EXPORT_SHARD_COUNTS_SQL = f"""
SELECT shard, count(*) AS lines,
       count(*) FILTER (WHERE ts IS NOT NULL AND price IS NOT NULL AND isfinite(price)
                        AND amount IS NOT NULL AND isfinite(amount)) AS good,
       count(*) - count(*) FILTER (WHERE ts IS NOT NULL AND price IS NOT NULL AND isfinite(price)
                                   AND amount IS NOT NULL AND isfinite(amount)) AS bad
FROM ({_EXPORT_CHECKED}) GROUP BY shard"""

MINUTE_PRICE_TABLE_WITH_EXPORTS_SQL = minute_table_sql(
    trades_src="all_trades",
    ctes=(
        "all_trades AS (SELECT trade_id, venue, currency, epoch_s, price FROM trades "
        "UNION ALL SELECT NULL, 'exports', 'USD', epoch_s, price "
        f"FROM ({CLEAN_TRADE_EXPORTS_SQL})), "
    ),
)

STAGE_PRICE_INPUTS_SQL = f"""
  WITH held AS (
    SELECT 'exportsUSD' AS series, epoch_s, price AS value FROM ({CLEAN_TRADE_EXPORTS_SQL})
    UNION ALL
    SELECT currency || 'USD', epoch_s, ratio FROM ({_FX_MINUTE})
    UNION ALL
    SELECT CASE series WHEN 'dominance' THEN 'dom' WHEN 'market_cap' THEN 'cap' END, epoch_s, value
    FROM ({BACKFILL_INDICATOR_SERIES_SQL}))
  SELECT s.series, count(h.epoch_s) AS lines, CAST(min(h.epoch_s) AS DECIMAL(20,6)) AS first_epoch_s,
         CAST(max(h.epoch_s) AS DECIMAL(20,6)) AS last_epoch_s, sum(h.value) AS value_sum
  FROM (VALUES ('exportsUSD'), ('EURUSD'), ('JPYUSD'), ('dom'), ('cap')) s(series)
  LEFT JOIN held h USING (series)
  GROUP BY s.series"""
