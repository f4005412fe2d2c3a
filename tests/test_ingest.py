"""FX history, backfill and export jobs: SQL checks, worked cases, round trips."""

import datetime as dt
import bz2
import gzip
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricepool.operators.cleaning import clean_trade_exports
from pricepool.operators.coverage import gap_windows
from pricepool.plans import ingest as plans
from pricepool.queries import audit as A
from pricepool.queries import ingest as Q
from pricepool.sources import files
from pricepool.sources.documents import payload_points
from pricepool.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, check_against_sql

CASES = [
    (Q.fx_history_daily_points, Q.FX_HISTORY_DAILY_POINTS_SQL),
    (Q.fx_hourly_rates, Q.FX_HOURLY_RATES_SQL),
    (Q.prepare_fx_rates, Q.PREPARE_FX_RATES_SQL),
    (Q.fx_rate_gap_days, Q.FX_RATE_GAP_DAYS_SQL),
    (Q.upsample_indicators_to_minute, Q.UPSAMPLE_INDICATORS_TO_MINUTE_SQL),
    (Q.backfill_indicator_series, Q.BACKFILL_INDICATOR_SERIES_SQL),
    (Q.backfill_point_totals, Q.BACKFILL_POINT_TOTALS_SQL),
    (Q.indicator_coverage_gaps, Q.INDICATOR_COVERAGE_GAPS_SQL),
    (Q.series_csv_round_trip, Q.SERIES_CSV_ROUND_TRIP_SQL),
    (Q.clean_trade_exports, Q.CLEAN_TRADE_EXPORTS_SQL),
    (Q.bad_trade_export_rows, Q.BAD_TRADE_EXPORT_ROWS_SQL),
    (Q.export_shard_counts, Q.EXPORT_SHARD_COUNTS_SQL),
    (Q.minute_price_table_from_history, Q.MINUTE_PRICE_TABLE_FROM_HISTORY_SQL),
    (Q.hourly_price_table_from_history, Q.HOURLY_PRICE_TABLE_FROM_HISTORY_SQL),
    (Q.end_to_end_minute_table, Q.END_TO_END_MINUTE_TABLE_SQL),
    (Q.minute_price_table_with_exports, Q.MINUTE_PRICE_TABLE_WITH_EXPORTS_SQL),
    (Q.price_table_rerun, Q.PRICE_TABLE_RERUN_SQL),
    (Q.stage_price_inputs, Q.STAGE_PRICE_INPUTS_SQL),
    (A.validate_series_tables, A.VALIDATE_SERIES_TABLES_SQL),
    (A.trade_source_counts, A.TRADE_SOURCE_COUNTS_SQL),
    (A.feed_invalid_messages, A.FEED_INVALID_MESSAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_small, job, sql):
    check_against_sql(spark, job, sql, sf_small)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    check_against_sql(spark, job, sql, odd_dir)


def _exports(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["trade_exports"])


def test_exports_bind_by_header_and_keep_milliseconds(spark):
    # Two shards with different column orders (made-up lines for the test).
    rows = [
        (1, "a.csv", 2, "timestamp,price,amount", "2018-01-01T09:00:00.500+09:00,100.5,2"),
        (2, "b.csv", 2, "amount,tid,price,timestamp", "3,7,101,junk"),
    ]
    df = _exports(spark, rows)
    with pytest.raises(Exception, match="b.csv line 2"):
        clean_trade_exports(df, on_error="fail").collect()
    got = clean_trade_exports(df, on_error="drop").collect()
    assert [(r.export_row_id, r.epoch_s, r.price, r.amount) for r in got] == [
        (1, Decimal("1514764800.500000"), 100.5, 2.0)
    ]
    counts = {r.shard: (r.lines, r.good, r.bad) for r in plans_shard_counts(df)}
    assert counts == {"a.csv": (1, 1, 0), "b.csv": (1, 0, 1)}


def plans_shard_counts(df):
    from pricepool.operators.cleaning import shard_counts

    return shard_counts(df).collect()


def test_export_field_rules(spark):
    # Made-up export lines covering each failure rule.
    h = "timestamp,price,amount"
    lines = [
        "2018-01-01 00:00:00,1,1",      # no zone: UTC, good
        "2018-01-01T00:00:00Z,NaN,1",   # NaN price
        "2018-01-01T00:00:00Z,n/a,1",   # text price
        "2018-01-01T00:00:00Z,,1",      # empty price
        "2018-02-30T00:00:00Z,1,1",     # impossible date
        "2018-01-01T00:00:00Z,1",       # amount missing
        ",1,1",                         # empty time
        "2018-01-01T00:00:00-05:00,1e3,0.5",  # offset honoured, exponent allowed
    ]
    df = _exports(spark, [(i, "s.csv", i + 2, h, line) for i, line in enumerate(lines)])
    from pricepool.operators.cleaning import bad_export_rows

    reasons = {r.export_row_id: r.reason for r in bad_export_rows(df).collect()}
    assert reasons == {1: "price", 2: "price", 3: "price", 4: "timestamp", 5: "amount", 6: "timestamp"}
    good = {r.export_row_id: (r.epoch_s, r.price) for r in clean_trade_exports(df, "drop").collect()}
    assert good == {0: (Decimal("1514764800.000000"), 1.0), 7: (Decimal("1514782800.000000"), 1000.0)}


def test_fx_upsampling_copies_without_filling(spark):
    # Rates for 1 and 3 January only (made-up values).
    day1, day3 = 1514764800000, 1514937600000
    body = json.dumps({"HistoricalPoints": [
        {"PointInTime": day1, "InterbankRate": 1.2}, {"PointInTime": day3, "InterbankRate": 1.3}]})
    hist = spark.createDataFrame([(1, "EUR", dt.datetime(2018, 1, 5), body)], SCHEMAS["fx_history"])
    hourly = plans.fx_hourly_rates(hist)
    minute = plans.fx_minute_rates(hist)
    assert hourly.count() == 48 and minute.count() == 2880
    jan2 = (F.col("epoch_s") >= 1514851200) & (F.col("epoch_s") < 1514937600)
    assert hourly.where(jan2).count() == 0 and minute.where(jan2).count() == 0
    assert sorted(r[0] for r in minute.groupBy("ratio").count().select("count").collect()) == [1440, 1440]


def test_invalid_fx_documents_are_set_aside(spark):
    # Made-up documents: one deliberately truncated, one with an empty list.
    hist = spark.createDataFrame(
        [(1, "JPY", dt.datetime(2018, 1, 5), '{"HistoricalPoints":[{"PointInTime":15'),
         (2, "JPY", dt.datetime(2018, 1, 5), '{"HistoricalPoints":[]}')],
        SCHEMAS["fx_history"])
    from pricepool.sources.documents import invalid_fx_documents

    assert [r.doc_id for r in invalid_fx_documents(hist).collect()] == [1]
    assert plans.fx_hourly_rates(hist).count() == 0


def test_backfill_points_and_gap_windows(spark):
    # Made-up responses: three daily windows with two points, no response,
    # and a response without the key.
    d1, d2, d3 = 1514764800000, 1514851200000, 1514937600000
    rows = [
        (1, "dominance", "bitcoin", d1, d2, dt.datetime(2018, 2, 1), 200,
         json.dumps({"bitcoin": [[d1, 40.0], [d1 + 300000, 41.0], [d1 + 600000, None]]})),
        (2, "dominance", "bitcoin", d3, d3 + 86400000, dt.datetime(2018, 2, 1), 200, json.dumps({"error": "x"})),
        (3, "dominance", "bitcoin", d1, d2, dt.datetime(2018, 2, 1), 503, None),
    ]
    responses = spark.createDataFrame(rows, SCHEMAS["indicator_responses"])
    points = payload_points(responses)
    assert sorted((r.epoch_s, r.value) for r in points.collect()) == [(1514764800, 40.0), (1514765100, 41.0)]
    gaps = gap_windows(responses, points, series=("dominance",),
                       start=dt.date(2018, 1, 1), end=dt.date(2018, 1, 4))
    got = sorted((r.window_start, r.responses) for r in gaps.collect())
    assert got == [(dt.datetime(2018, 1, 2), 0), (dt.datetime(2018, 1, 3), 1)]


def test_series_csv_keeps_nulls_repeats_and_precision(spark):
    rows = [(1514764800, 612345678901.123), (1514764800, 612345678901.123), (1514764860, None),
            (1514764920, 1e12 + 0.5)]
    df = spark.createDataFrame(rows, "epoch_s long, cap double")
    out = os.path.join(tempfile.mkdtemp(), "caps")
    files.write_series_csv(df, out, mode="overwrite")
    back = files.scan_series_csv(spark, out, files.series_schema("epoch_s", __import__("pyspark.sql.types").sql.types.LongType(), ["cap"]))
    assert_same_rows([tuple(r) for r in back.collect()], rows, rel=0, abs_tol=0)


def test_price_table_append_duplicates_and_overwrite_replaces(spark):
    table = spark.createDataFrame(
        [(dt.datetime(2018, 1, 1, 0, 0), 41.0, 2000.0, 106.0), (dt.datetime(2018, 1, 1, 0, 3), 45.0, None, None)],
        files.PRICE_TABLE_SCHEMA)
    out = os.path.join(tempfile.mkdtemp(), "t")
    files.write_price_table(table, out, files=3)
    files.write_price_table(table, out, files=3)
    assert files.scan_price_table(spark, out).count() == 4
    files.write_price_table(table, out, files=3, mode="overwrite")
    back = files.scan_price_table(spark, out)
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in table.collect()])
    header = spark.read.text(out).where(F.col("value").startswith("Time")).first()[0]
    assert header == "Time,Dominance %,Cap,Price"


def test_trade_files_pool_venues_of_one_currency(spark):
    # Made-up trade files for three venues.
    root = tempfile.mkdtemp()
    for venue, lines in {"alpha": ["1514764800,100,1", "1514764830.5,110,9"], "beta": ["1514764859,90,1"]}.items():
        with gzip.open(os.path.join(root, f"{venue}USD.csv.gz"), "wt") as fh:
            fh.write("\n".join(lines) + "\n")
    with gzip.open(os.path.join(root, "gammaEUR.csv.gz"), "wt") as fh:
        fh.write("1514764810,88,1\n")
    got = sorted((r.venue, r.currency, float(r.epoch_s), r.price) for r in files.scan_trade_files(spark, root, "USD", ".csv.gz").collect())
    assert got == [("alpha", "USD", 1514764800.0, 100.0), ("alpha", "USD", 1514764830.5, 110.0),
                   ("beta", "USD", 1514764859.0, 90.0)]


def test_headered_shards_bind_by_name(spark):
    # Made-up shard files with reordered columns and one unparseable price.
    root = tempfile.mkdtemp()
    with open(os.path.join(root, "export_0001.csv"), "w") as fh:
        fh.write("tid,timestamp,side,price,amount\n1,2018-01-01T00:00:00Z,buy,100,1\n")
    with open(os.path.join(root, "export_0002.csv"), "w") as fh:
        fh.write("timestamp,amount,price,tid,side\n2018-01-01T00:01:00Z,2,200,2,sell\n2018-01-01T00:02:00Z,3,n/a,3,buy\n")
    lines = files.scan_headered_shards(spark, root)
    assert sorted((r.shard, r.line_no) for r in lines.collect()) == [
        ("export_0001.csv", 2), ("export_0002.csv", 2), ("export_0002.csv", 3)]
    assert len({r.export_row_id for r in lines.collect()}) == 3
    clean = clean_trade_exports(lines, on_error="drop")
    assert sorted((r.price, r.amount) for r in clean.collect()) == [(100.0, 1.0), (200.0, 2.0)]


@pytest.fixture
def small_ranges(spark):
    """Files are cut into ranges of a few kilobytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "4096", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_many_tasks_share_one_shard(spark, tmp_path, small_ranges):
    # Made-up shards of very different sizes, with every header in another order.
    columns = [["timestamp", "price", "amount"], ["amount", "note", "timestamp", "price"], ["price", "amount", "timestamp"]]
    want = {}
    for n, (names, count) in enumerate(zip(columns, (3_000, 1, 400))):
        rows = [{"timestamp": "2018-01-01T00:00:00Z", "price": f"{i + 1}.5", "amount": str(n + 1), "note": "x" * (i % 50)} for i in range(count)]
        lines = [",".join(r[c] for c in names) for r in rows]
        (tmp_path / f"export_{n}.csv").write_text("\n".join([",".join(names), *lines]) + "\n")
        want |= {(f"export_{n}.csv", i): line for i, line in enumerate(lines, 2)}
    (tmp_path / "export_9.csv").write_text("timestamp,price,amount\n")
    shards = files.scan_headered_shards(spark, str(tmp_path))
    assert spark.read.text(str(tmp_path / "export_0.csv")).rdd.getNumPartitions() > 10
    rows = shards.collect()
    assert {(r.shard, r.line_no): r.line for r in rows} == want
    assert len({r.export_row_id for r in rows}) == len(rows) == len(want)
    series = plans.clean_export_files(spark, str(tmp_path), str(tmp_path / "out"))
    assert series.groupBy("amount").agg(F.count("*"), F.sum("price")).orderBy("amount").collect() == [
        (n + 1.0, count, count * (count + 1) / 2 + count * 0.5) for n, count in enumerate((3_000, 1, 400))]


def test_many_tasks_share_one_compressed_venue_file(spark, tmp_path, small_ranges):
    # Made-up trades; bzip2 packs up to 900 kB of text into a block.
    rows = spark.range(0, 150_000, 1, 1).select(F.col("id"), F.rand(1).alias("price"), F.rand(2).alias("amount"))
    files.write_series_csv(rows, str(tmp_path / "part"))
    text = b"".join(f.read_bytes() for f in sorted((tmp_path / "part").glob("part-*")))
    (tmp_path / "venues").mkdir()
    (tmp_path / "venues" / "alphaUSD.csv.bz2").write_bytes(bz2.compress(text))
    trades = files.scan_trade_files(spark, str(tmp_path / "venues"), "USD")
    tasks = trades.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 3
    assert trades.agg(F.count("*"), F.sum("epoch_s")).first() == (150_000, 150_000 * 149_999 // 2)


def test_gaps_follow_the_landed_windows(spark):
    day = 86_400_000
    first = 17_600 * day
    responses = spark.createDataFrame(
        [("dominance", first + i * day, first + (i + 1) * day) for i in (0, 1, 4)], "series string, window_start_ms bigint, window_end_ms bigint")
    points = responses.where(F.col("window_start_ms") != first + day)
    found = gap_windows(responses, points, series=("dominance",)).orderBy("window_start").collect()
    assert [(r.window_start.timestamp() * 1000 - first) / day for r in found] == [1, 2, 3]
    assert [r.responses for r in found] == [1, 0, 0]
    assert gap_windows(responses.limit(0), points).count() == 0


def test_rate_history_files(spark):
    root = tempfile.mkdtemp()
    with open(os.path.join(root, "eur.json"), "w") as fh:
        fh.write(json.dumps({"HistoricalPoints": [{"PointInTime": 1514764800000, "InterbankRate": 1.25},
                                                  {"PointInTime": 1514851200000}]}, indent=2))
    got = [tuple(r) for r in files.scan_rate_history_files(spark, root, "EUR").collect()]
    assert got == [("EUR", 1514764800, 1.25)]


def test_fx_outputs_are_written_and_rerun_safely(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    from pricepool.sources.tables import read_table

    hist = read_table(spark, d, "fx_history")
    out = tempfile.mkdtemp()
    first = plans.write_fx_rates(spark, hist, out)
    plans.write_fx_rates(spark, hist, out)
    minute = spark.read.parquet(first.minute)
    assert minute.count() == plans.fx_minute_rates(hist).count()
    eur = spark.read.schema("epoch_s long, ratio double").csv(f"{first.csv_root}/EURUSD")
    assert eur.count() == minute.where(F.col("currency") == "EUR").count()
    assert spark.read.parquet(first.invalid).count() == 1


def test_clean_exports_are_written_as_headerless_csv(spark, sf_small, tmp_path):
    from pricepool.sources.tables import read_table
    from pyspark.sql import types as T

    exports = read_table(spark, sf_small, "trade_exports")
    with pytest.raises(Exception, match="bad trade export line"):
        plans.write_clean_exports(exports, str(tmp_path / "strict"))
    counts = plans.write_clean_exports(exports, str(tmp_path / "lenient"), on_error="drop")
    schema = T.StructType([T.StructField("epoch_s", T.DecimalType(20, 6)),
                           T.StructField("price", T.DoubleType()), T.StructField("amount", T.DoubleType())])
    back = files.scan_series_csv(spark, str(tmp_path / "lenient" / "clean"), schema)
    expected = clean_trade_exports(exports, "drop").select("epoch_s", "price", "amount")
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in expected.collect()], rel=0, abs_tol=0)
    assert sum(r.good for r in counts.collect()) == back.count()


def test_hourly_fx_csv_has_a_header(spark, sf_small, tmp_path):
    from pricepool.sources.tables import read_table

    out = plans.write_fx_rates(spark, read_table(spark, sf_small, "fx_history"), str(tmp_path / "fx"))
    back = spark.read.option("header", True).schema("timestamp long, ratio double").csv(f"{out.hourly_csv_root}/EURUSD")
    first = spark.read.text(f"{out.hourly_csv_root}/EURUSD").where(F.col("value").startswith("timestamp")).count()
    assert first >= 1
    assert back.count() == plans.fx_hourly_rates(read_table(spark, sf_small, "fx_history")).where(
        F.col("currency") == "EUR").count()


def test_staged_inputs_report_empty_series_and_replace_earlier_runs(spark, tmp_path):
    tables = [spark.createDataFrame([], SCHEMAS[n]) for n in ("trade_exports", "fx_history", "indicator_responses")]
    exports = _exports(spark, [(1, "s", 2, "price,timestamp,amount", "5.5,2018-01-05T00:00:00Z,1"),
                               (2, "s", 3, "price,timestamp,amount", "x,2018-01-05T00:00:00Z,1")])
    for _ in range(2):
        rows = plans.stage_price_inputs(spark, exports, *tables[1:], str(tmp_path)).collect()
    held = {r.series: tuple(r)[1:] for r in rows}
    assert held.pop("exportsUSD") == (1, Decimal("1515110400.000000"), Decimal("1515110400.000000"), 5.5)
    assert held == dict.fromkeys(["EURUSD", "JPYUSD", "dom", "cap"], (0, None, None, None))
    bad = spark.read.parquet(f"{tmp_path}/set_aside/export_lines").collect()
    assert [(r.shard, r.line_no, r.reason) for r in bad] == [("s", 3, "price")]
