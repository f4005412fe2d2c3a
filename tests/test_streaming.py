"""Streams land in pieces and restart from their checkpoints; the final
results must equal the batch jobs, with nothing lost or repeated."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricepool.operators.cleaning import bad_export_rows, clean_trade_exports
from pricepool.plans.price_tables import minute_price_table
from pricepool.sources.documents import payload_points
from pricepool.sources.tables import read_table, table_path
from pricepool.streaming import feed, ingest
from pricepool.streaming.sources import landed_stream
from tests.conftest import assert_same_rows


def land(data_dir, table, order, pieces):
    """Split a landed table into ``pieces`` files, in ``order``."""
    t = pq.read_table(table_path(data_dir, table)).sort_by(order)
    n = t.num_rows
    bounds = [round(i * n / pieces) for i in range(pieces + 1)]
    return [t.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(pieces)]


def drop(folder, piece, i):
    pq.write_table(piece, os.path.join(folder, f"part-{i:04d}.parquet"))


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def work():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_market_messages_restart_without_repeats(spark, sf_small, work):
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    os.makedirs(src)
    pieces = land(sf_small, "feed_messages", "msg_seq", 3)
    drop(src, pieces[0], 0)
    feed.run_market_messages(landed_stream(spark, src, "feed_messages"), out, ck)
    first = spark.read.parquet(out).count()
    for i in (1, 2):
        drop(src, pieces[i], i)
    feed.run_market_messages(landed_stream(spark, src, "feed_messages"), out, ck)
    feed.run_market_messages(landed_stream(spark, src, "feed_messages"), out, ck)
    got = spark.read.parquet(out)
    expected = feed.product_messages(read_table(spark, sf_small, "feed_messages"))
    assert 0 < first < got.count()
    assert got.select("msg_seq").distinct().count() == got.count()
    assert_same_rows(rows(got), rows(expected))


def test_feed_trades_once_per_trade_across_restarts(spark, sf_mid, work):
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    os.makedirs(src)
    pieces = land(sf_mid, "feed_messages", "msg_seq", 4)
    drop(src, pieces[0], 0)
    feed.run_feed_trades(landed_stream(spark, src, "feed_messages", files_per_trigger=1), out, ck)
    for i in (1, 2, 3):
        drop(src, pieces[i], i)
    feed.run_feed_trades(landed_stream(spark, src, "feed_messages", files_per_trigger=1), out, ck)
    # A new checkpoint reads everything again and adds no trade.
    set_aside = feed.run_feed_trades(landed_stream(spark, src, "feed_messages"), out, f"{work}/ck2")

    all_msgs = read_table(spark, sf_mid, "feed_messages")
    expected = feed.match_trades(all_msgs).dropDuplicates(["product_id", "trade_id"])
    got = spark.read.parquet(f"{out}/trades").select(*expected.columns)
    assert got.count() == got.select("product_id", "trade_id").distinct().count()
    assert_same_rows(rows(got), rows(expected))

    btc = expected.where(F.col("product_id") == "BTC-USD")
    minutes = spark.read.parquet(f"{out}/minutes").select("bucket", "trades", "price", "size")
    assert_same_rows(rows(minutes), rows(feed.minute_prices(btc)))
    invalid = spark.read.parquet(f"{out}/invalid").select("msg_seq")
    assert set_aside == invalid.count() and invalid.distinct().count() == feed.invalid_messages(all_msgs).count()


def test_export_ingest_equals_batch_cleaning(spark, sf_small, work):
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    os.makedirs(src)
    pieces = land(sf_small, "trade_exports", "export_row_id", 3)
    drop(src, pieces[0], 0)
    ingest.run_export_ingest(landed_stream(spark, src, "trade_exports"), out, ck)
    drop(src, pieces[1], 1)
    drop(src, pieces[2], 2)
    ingest.run_export_ingest(landed_stream(spark, src, "trade_exports"), out, ck)
    exports = read_table(spark, sf_small, "trade_exports")
    got = spark.read.parquet(f"{out}/clean").drop("batch")
    assert_same_rows(rows(got), rows(clean_trade_exports(exports, "drop")))
    bad = spark.read.parquet(f"{out}/quarantine").drop("batch")
    assert_same_rows(rows(bad), rows(bad_export_rows(exports)))


def test_backfill_ingest_equals_batch(spark, sf_small, work):
    src, out, ck = f"{work}/src", f"{work}/out", f"{work}/ck"
    os.makedirs(src)
    pieces = land(sf_small, "indicator_responses", "response_id", 2)
    drop(src, pieces[0], 0)
    ingest.run_backfill_ingest(landed_stream(spark, src, "indicator_responses"), out, ck)
    drop(src, pieces[1], 1)
    ingest.run_backfill_ingest(landed_stream(spark, src, "indicator_responses"), out, ck)
    expected = payload_points(read_table(spark, sf_small, "indicator_responses")).select("series", "epoch_s", "value")
    assert_same_rows(rows(spark.read.parquet(out)), rows(expected))


def test_streamed_minute_table_equals_batch_table(spark, sf_small, work):
    src = f"{work}/src"
    os.makedirs(src)
    pieces = land(sf_small, "trades", "trade_id", 3)
    rates, dom, caps = (read_table(spark, sf_small, t) for t in ("fx_rates", "dominance", "market_caps"))
    drop(src, pieces[0], 0)
    store = ingest.run_minute_table(
        spark, landed_stream(spark, src, "trades"), rates, dom, caps, f"{work}/store", f"{work}/ck")
    spine = dom.where(F.col("percent").isNotNull()).select(
        (F.col("epoch_s") - F.pmod("epoch_s", F.lit(60))).alias("b")).distinct().count()
    mid = store.read()
    assert mid.count() == spine == mid.select("bucket").distinct().count()
    drop(src, pieces[1], 1)
    drop(src, pieces[2], 2)
    store = ingest.run_minute_table(
        spark, landed_stream(spark, src, "trades", files_per_trigger=1), rates, dom, caps,
        f"{work}/store", f"{work}/ck", compact_every=2)
    expected = minute_price_table(read_table(spark, sf_small, "trades"), rates, dom, caps)
    assert_same_rows(rows(store.read()), rows(expected))


def test_table_stream_reads_a_folder_layout(spark, sf_small, work):
    from pricepool.streaming.sources import table_stream

    root = f"{work}/landed"
    os.makedirs(f"{root}/feed_messages.parquet")
    for i, piece in enumerate(land(sf_small, "feed_messages", "msg_seq", 2)):
        drop(f"{root}/feed_messages.parquet", piece, i)
    feed.run_market_messages(table_stream(spark, root, "feed_messages"), f"{work}/out", f"{work}/ck")
    expected = feed.product_messages(read_table(spark, sf_small, "feed_messages"))
    assert_same_rows(rows(spark.read.parquet(f"{work}/out")), rows(expected))


def test_feed_pass_through_small_case(spark, work):
    import datetime as dt

    import pyarrow as pa

    # Made-up feed lines: one BTC-USD message, one for another product, one truncated.
    btc = '{"type":"match","product_id":"BTC-USD","trade_id":1,"price":"100.5","size":"1","time":"2018-01-01T00:00:00.000001Z"}'
    rows = pa.table({
        "msg_seq": pa.array([1, 2, 3], pa.int64()),
        "received_at": pa.array([dt.datetime(2018, 1, 1)] * 3, pa.timestamp("us", tz="UTC")),
        "value": [btc, '{"type":"match","product_id":"ETH-USD"}', '{"type":"match","product_id":"BTC-U'],
    })
    src = f"{work}/src"
    os.makedirs(src)
    pq.write_table(rows, f"{src}/part-0000.parquet")
    for _ in range(2):
        feed.run_market_messages(landed_stream(spark, src, "feed_messages"), f"{work}/out", f"{work}/ck")
    assert rows_of(spark.read.parquet(f"{work}/out")) == [(1, btc)]


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_replayed_batches_change_nothing(spark, sf_small, work):
    """A micro-batch re-run after a failure (same batch id) must not add rows."""
    from pricepool.streaming.ingest import export_batch

    msgs = read_table(spark, sf_small, "feed_messages")
    first, second = msgs.where(F.col("msg_seq") % 2 == 0), msgs.where(F.col("msg_seq") % 2 == 1)
    out = f"{work}/feed"
    feed.feed_trades_batch(first, 0, out)
    feed.feed_trades_batch(second, 1, out)
    before = (rows(spark.read.parquet(f"{out}/trades")), rows(spark.read.parquet(f"{out}/minutes")))
    feed.feed_trades_batch(second, 1, out)
    after = (rows(spark.read.parquet(f"{out}/trades")), rows(spark.read.parquet(f"{out}/minutes")))
    assert sorted(before[0]) == sorted(after[0]) and sorted(before[1]) == sorted(after[1])

    lines = read_table(spark, sf_small, "trade_exports")
    export_batch(lines, 0, f"{work}/exports")
    export_batch(lines, 0, f"{work}/exports")
    assert spark.read.parquet(f"{work}/exports/clean").count() == clean_trade_exports(lines, "drop").count()


def test_compacted_store_counts_every_trade_once(spark, sf_small, work):
    """Batches merged, folded, one folded batch replayed and another merged
    after the fold: the table equals the table built in one pass, and each
    folded day holds one leg row per minute and currency."""
    from pricepool.plans.minute_store import MinuteStore

    trades = read_table(spark, sf_small, "trades")
    part = F.pmod(F.col("trade_id"), F.lit(3))
    a, b, c = (trades.where(part == i) for i in range(3))
    rates, dom, caps = (read_table(spark, sf_small, t) for t in ("fx_rates", "dominance", "market_caps"))
    store = MinuteStore(spark, f"{work}/store", rates, dom, caps)
    store.merge(0, a)
    store.merge(1, b)
    assert store.compact()
    assert not store.compact()
    store.merge(1, b)
    store.merge(2, c)
    expected = minute_price_table(trades, rates, dom, caps)
    assert_same_rows(rows(store.read()), rows(expected))
    assert store.compact()
    legs = store.legs()
    assert legs.count() == legs.select("bucket_s", "currency").distinct().count()
    store.merge(2, c)
    assert_same_rows(rows(store.read()), rows(expected))


def test_streams_with_their_own_checkpoints_share_an_output(spark, sf_small, work):
    """Each stream numbers its batches from 0; none may replace another's."""
    rates, dom, caps = (read_table(spark, sf_small, t) for t in ("fx_rates", "dominance", "market_caps"))
    exports, trades = land(sf_small, "trade_exports", "export_row_id", 2), land(sf_small, "trades", "trade_id", 2)
    for i in range(2):
        for table, piece in (("trade_exports", exports[i]), ("trades", trades[i])):
            os.makedirs(f"{work}/{table}{i}")
            drop(f"{work}/{table}{i}", piece, 0)
        ingest.run_export_ingest(landed_stream(spark, f"{work}/trade_exports{i}", "trade_exports"), f"{work}/out", f"{work}/e{i}")
        store = ingest.run_minute_table(
            spark, landed_stream(spark, f"{work}/trades{i}", "trades"), rates, dom, caps, f"{work}/store", f"{work}/t{i}")
    good = clean_trade_exports(read_table(spark, sf_small, "trade_exports"), "drop")
    assert_same_rows(rows(spark.read.parquet(f"{work}/out/clean").drop("batch")), rows(good))
    assert_same_rows(rows(store.read()), rows(minute_price_table(read_table(spark, sf_small, "trades"), rates, dom, caps)))


def test_store_day_filter_merges_consecutive_days():
    import datetime as dt

    from pricepool.plans.minute_store import _day_ranges

    days = [dt.date(2018, 1, 1) + dt.timedelta(days=i) for i in range(1800)] + [dt.date(2024, 2, 29)]
    ranges = _day_ranges(days + days[:3])
    assert ranges == [(1514764800, 1514764800 + 1800 * 86400), (1709164800, 1709251200)]


def test_compacted_feed_trades_keep_every_trade_once(spark, sf_small, work):
    """Two batches appended and copied to a compact table, where one of them
    is replayed: the same trades, one file per day."""
    msgs = read_table(spark, sf_small, "feed_messages")
    first, second = msgs.where(F.col("msg_seq") % 2 == 0), msgs.where(F.col("msg_seq") % 2 == 1)
    feed.feed_trades_batch(first, "0", f"{work}/feed")
    feed.feed_trades_batch(second, "1", f"{work}/feed")
    before = rows(spark.read.parquet(f"{work}/feed/trades"))
    feed.compact_trades(spark, f"{work}/feed/trades", f"{work}/compact/trades")
    stored = spark.read.parquet(f"{work}/compact/trades")
    assert len(stored.inputFiles()) == stored.select("day").distinct().count()
    feed.feed_trades_batch(second, "1", f"{work}/compact")
    assert sorted(rows(spark.read.parquet(f"{work}/compact/trades"))) == sorted(before)
