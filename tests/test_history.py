"""Histories that hold every row once, and gaps in the feed."""

import pytest
from pyspark.sql import functions as F

from pricepool.queries import streams
from pricepool.sources.history import _append, append_new, unstored
from pricepool.streaming.feed import sequence_gaps
from tests.conftest import check_against_sql

KEY = ("venue", "n")


def _rows(spark, numbers, day="2018-01-01", venue="a"):
    return spark.createDataFrame([(venue, n, day) for n in numbers], "venue string, n long, day string").withColumn("day", F.col("day").cast("date"))


def _stored(spark, path):
    return sorted((r["venue"], r["n"]) for r in spark.read.parquet(path).collect())


def test_rows_are_stored_once(spark, tmp_path):
    path = str(tmp_path / "h")
    numbers = [0, 1, 63, 64, -1, -64, 2**62, 1]
    append_new(_rows(spark, numbers), path, KEY)
    days = append_new(_rows(spark, [1, 2, 65]).union(_rows(spark, [1], "2018-01-02", "b")), path, KEY)
    assert [str(d) for d in days] == ["2018-01-01", "2018-01-02"]
    want = sorted([("a", n) for n in {*numbers, 2, 65}] + [("b", 1)])
    assert _stored(spark, path) == want
    append_new(_rows(spark, numbers), path, KEY)
    assert append_new(_rows(spark, []), path, KEY) == []
    assert _stored(spark, path) == want


def test_only_days_with_known_keys_are_read(spark, tmp_path):
    path = str(tmp_path / "h")
    both = _rows(spark, range(100)).union(_rows(spark, range(200, 300), "2018-01-02"))
    append_new(both, path, KEY)
    late = _rows(spark, [7, 100]).union(_rows(spark, [300, 301], "2018-01-02"))
    new, read = unstored(late, [r[0] for r in late.select("day").distinct().collect()], path, KEY)
    assert [str(d) for d in read] == ["2018-01-01"]
    assert sorted(r["n"] for r in new.collect()) == [100, 300, 301]


def test_a_job_stopped_between_index_and_rows(spark, tmp_path):
    """Keys listed but not stored are stored by the next run."""
    from pricepool.sources.history import _index

    path = str(tmp_path / "h")
    append_new(_rows(spark, [1, 2]), path, KEY)
    _append(_index(_rows(spark, [3]), KEY), f"{path}-keys")
    append_new(_rows(spark, [2, 3]), path, KEY)
    assert _stored(spark, path) == [("a", 1), ("a", 2), ("a", 3)]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_gaps_equal_sql(spark, request, folder):
    check_against_sql(spark, streams.feed_sequence_gaps, streams.FEED_SEQUENCE_GAPS_SQL, request.getfixturevalue(folder))


def test_gaps_do_not_depend_on_blocks(spark):
    texts = ['{"sequence": %d}' % n for n in (3, 4, 9, 10, 11, 40, 9)] + ["{", '{"a": 1}', '{"sequence": null}', None]
    messages = spark.createDataFrame([(t,) for t in texts], "value string")
    for block in (1, 10, 1_000_000):
        found = sorted(tuple(r)[:3] for r in sequence_gaps(messages, block).collect())
        assert found == [(5, 8, 4), (12, 39, 28)]
