"""Which texts count as JSON objects, times and numbers. All inputs are made
up for the tests, the invalid ones deliberately."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricepool.functions.parse import decimal_number, json_object
from pricepool.functions.time import parse_utc_time
from pricepool.sources.documents import fx_daily_points, payload_points
from pricepool.streaming.feed import match_trades, product_messages

POINT = '{"PointInTime": 1514764800000, "InterbankRate": 1.2}'


@pytest.mark.parametrize(
    ("body", "points"),
    [
        (f'{{"HistoricalPoints": [{POINT}, 7, "x", [1], null, {POINT}]}}', 2),
        (f'\n {{"HistoricalPoints": [{POINT}]}}\n', 1),
        (f'{{"HistoricalPoints": [], "HistoricalPoints": [{POINT}]}}', 1),
        (f'{{"pad": "{"x" * (17 << 20)}", "HistoricalPoints": [{POINT}]}}', 1),
        (f'{{"HistoricalPoints": [{POINT}]}} stray', 0),
        (f'{{"HistoricalPoints": [{POINT}]}}] x', 0),
        (f'{{"HistoricalPoints": [{POINT}', 0),
        (f"[{POINT}]", 0),
    ],
    ids=["odd elements", "line breaks", "repeated key", "over 16 MiB", "stray text", "stray bracket", "cut off", "no object"],
)
def test_fx_documents(spark, body, points):
    history = spark.createDataFrame([(1, "EUR", body)], "doc_id long, currency string, body string")
    assert fx_daily_points(history).count() == points


@pytest.mark.parametrize(
    ("member", "rows"), [("[[1000,5],7]", 1), ("[null,[1000,5]]", 1), ('"[[1000,5]]"', 0), ("[]", 0), ("{}", 0), ("[[1000]]", 0)]
)
def test_backfill_members(spark, member, rows):
    body = f'{{"error": "none", "k": {member}}}'
    responses = spark.createDataFrame(
        [(1, "s", "k", 0, 200, body)], "response_id long, series string, data_key string, window_start_ms long, status int, body string"
    )
    assert payload_points(responses).count() == rows


def test_feed_messages(spark):
    match = '{"type":"match","product_id":"BTC-USD","trade_id":1,"price":"1","size":"2","time":"2018-01-01T00:00:00.5Z"}'
    feed = spark.createDataFrame([(1, "\n" + match), (2, match + " stray")], "msg_seq long, value string")
    assert [r["msg_seq"] for r in product_messages(feed).collect()] == [1]
    assert match_trades(feed).count() == 1
    assert not spark.range(1).select(json_object(F.lit(None).cast("string"))).first()[0]


@pytest.mark.parametrize(
    ("text", "time"),
    [
        ("2018-01-05T13:07:08.250Z", (13, 7, 8, 250_000)),
        ("2018-01-05 13:07:08", (13, 7, 8)),
        ("2018-01-05T13:07", (13, 7)),
        ("2018-01-05T13:07+01:00", (12, 7)),
        ("2018-01-05T13:07:00+01", (12, 7)),
        ("2018-01-05", (0, 0)),
        ("12:30:00", None),
        ("2018-02-30", None),
        ("2018-01-05T13:07:08Z\n", None),
        ("junk", None),
    ],
)
def test_times(spark, text, time):
    found = spark.createDataFrame([(text,)], "t string").select(F.date_format(parse_utc_time("t"), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    assert found == (time and dt.datetime(2018, 1, 5, *time).strftime("%Y-%m-%d %H:%M:%S.%f"))


def test_numbers_end_where_the_text_ends(spark):
    numbers = spark.createDataFrame([("1.5",), ("1.5\n",), ("-2e3",), ("NaN",)], "t string")
    assert [r[0] for r in numbers.select(decimal_number("t")).collect()] == [1.5, None, -2000.0, None]
