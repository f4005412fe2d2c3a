"""Cleaning raw trade export lines into typed trades.

Each export line carries its shard's header.  Fields are bound by header
name, so shards with different column orders read alike.  A line is good when
its timestamp parses (ISO-8601, an explicit offset honoured, no zone meaning
UTC) and its price and amount are finite decimal numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepool.functions.parse import decimal_number, field_by_name
from pricepool.functions.time import parse_utc_time, ts_to_epoch_decimal

# The fields a trade needs, in the order they are checked.
TRADE_FIELDS = ("timestamp", "price", "amount")


def bind_trade_fields(exports: DataFrame) -> DataFrame:
    """Add parsed ``_ts``, ``_price``, ``_amount`` (null when bad) and the
    ``reason``: the first failing field, or null for a good line.

    Each field is parsed once, in its own projection; ``reason`` and the
    outputs then read the parsed columns instead of parsing again.
    """
    split = exports.select(
        "*", F.split("header", ",", -1).alias("_names"), F.split("line", ",", -1).alias("_values")
    )
    parsed = split.select(
        *exports.columns,
        parse_utc_time(field_by_name("_names", "_values", "timestamp")).alias("_ts"),
        decimal_number(field_by_name("_names", "_values", "price")).alias("_price"),
        decimal_number(field_by_name("_names", "_values", "amount")).alias("_amount"),
    )
    reason = (
        F.when(F.col("_ts").isNull(), F.lit("timestamp"))
        .when(F.col("_price").isNull(), F.lit("price"))
        .when(F.col("_amount").isNull(), F.lit("amount"))
    )
    return parsed.withColumn("reason", reason)


def _fail_on_bad(bound: DataFrame) -> Column:
    msg = F.concat(
        F.lit("bad trade export line: shard "), F.col("shard"), F.lit(" line "),
        F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"), F.lit(")"),
    )
    return F.when(F.col("reason").isNotNull(), F.raise_error(msg)).otherwise(F.lit(True))


def parse_trade_exports(exports: DataFrame, on_error: str = "drop") -> DataFrame:
    """Every export line, parsed: export_row_id, shard, line_no, epoch_s, price,
    amount, reason and, for bad lines only, raw.

    ``reason`` names the first bad field and is null for a good line.
    ``on_error="fail"`` stops the job at the first bad line, naming its shard
    and line number.  epoch_s keeps milliseconds as DECIMAL(20,6)."""
    bound = bind_trade_fields(exports)
    if on_error == "fail":
        bound = bound.where(_fail_on_bad(bound))
    elif on_error != "drop":
        raise ValueError("on_error must be 'fail' or 'drop'")
    return bound.select(
        "export_row_id", "shard", "line_no",
        ts_to_epoch_decimal(F.col("_ts")).alias("epoch_s"),
        F.col("_price").alias("price"), F.col("_amount").alias("amount"),
        "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("raw"),
    )


def good_rows(parsed: DataFrame) -> DataFrame:
    """The trades among parsed lines: export_row_id, shard, epoch_s, price, amount."""
    return parsed.where(F.col("reason").isNull()).select("export_row_id", "shard", "epoch_s", "price", "amount")


def bad_rows(parsed: DataFrame) -> DataFrame:
    """Parsed lines that cannot become a trade: export_row_id, shard, line_no, reason, raw."""
    return parsed.where(F.col("reason").isNotNull()).select("export_row_id", "shard", "line_no", "reason", "raw")


def count_rows(parsed: DataFrame) -> DataFrame:
    """Lines, good lines and bad lines per shard."""
    good = F.count(F.when(F.col("reason").isNull(), 1))
    return parsed.groupBy("shard").agg(F.count(F.lit(1)).alias("lines"), good.alias("good")).select(
        "shard", "lines", "good", (F.col("lines") - F.col("good")).alias("bad")
    )


def clean_trade_exports(exports: DataFrame, on_error: str = "fail") -> DataFrame:
    """Good export lines as trades (see ``parse_trade_exports``): bad lines stop
    the job, or are left out with ``on_error="drop"``.  Repeated lines are kept."""
    return good_rows(parse_trade_exports(exports, on_error))


def bad_export_rows(exports: DataFrame) -> DataFrame:
    """Lines that cannot become a trade (see ``bad_rows``)."""
    return bad_rows(parse_trade_exports(exports))


def shard_counts(exports: DataFrame) -> DataFrame:
    """Lines, good lines and bad lines per shard."""
    return count_rows(parse_trade_exports(exports))
