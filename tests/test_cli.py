"""The command line lists every job and runs one into a folder."""

import os

from pricepool.cli import jobs, main


def test_every_job_is_listed():
    names = set(jobs())
    assert {"minute_price_table", "hourly_price_table", "compare_models", "stream_feed_trades",
            "clean_trade_exports", "validate_series_tables"} <= names
    assert len(names) >= 63


def test_run_writes_the_result(spark, sf_small, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "minute_price_table" in capsys.readouterr().out
    out = str(tmp_path / "t")
    assert main(["run", "minute_price_table", sf_small, out]) == 0
    back = spark.read.parquet(out)
    assert back.columns == ["bucket", "dominance_pct", "market_cap", "price"]
    assert back.count() > 0
    assert os.path.isdir(out)
