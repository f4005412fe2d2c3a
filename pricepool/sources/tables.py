"""The landed input tables, each read with an explicit schema.

Every reader names its columns and types, so a changed file surfaces as an
error instead of silently inferred types.  Parquet keeps column pruning and
filter pushdown: only the columns a job selects are read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    # Trading venues and the currency each quotes in.
    "venues": T.StructType([
        T.StructField("venue_id", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("file_stem", T.StringType()),
        T.StructField("opened_at", T.TimestampType()),
    ]),
    # Trades pooled from all venues; epoch_s may carry microseconds.
    "trades": T.StructType([
        T.StructField("trade_id", T.LongType()),
        T.StructField("venue", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("epoch_s", T.DecimalType(20, 6)),
        T.StructField("price", T.DoubleType()),
        T.StructField("amount", T.DoubleType()),
    ]),
    # Raw CSV export lines with the header of their shard.
    "trade_exports": T.StructType([
        T.StructField("export_row_id", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("header", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    # Stored daily FX history documents (JSON text).
    "fx_history": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]),
    # Intraday FX quotes, USD per unit of currency.
    "fx_rates": T.StructType([
        T.StructField("currency", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
        T.StructField("ratio", T.DoubleType()),
    ]),
    "dominance": T.StructType([
        T.StructField("epoch_s", T.LongType()),
        T.StructField("percent", T.DoubleType()),
    ]),
    "market_caps": T.StructType([
        T.StructField("epoch_s", T.LongType()),
        T.StructField("cap", T.DoubleType()),
    ]),
    # Stored responses of the day-by-day indicator backfill.
    "indicator_responses": T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("data_key", T.StringType()),
        T.StructField("window_start_ms", T.LongType()),
        T.StructField("window_end_ms", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    # Landed live-feed messages, one JSON text per row.
    "feed_messages": T.StructType([
        T.StructField("msg_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]),
    # Earlier exported minute price tables.
    "price_history": T.StructType([
        T.StructField("time_label", T.StringType()),
        T.StructField("dominance_pct", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table ``<data_dir>/<name>.parquet`` with its schema.

    A declared column that the files lack is an error that names it; read with
    a schema alone it would silently be null."""
    path = table_path(data_dir, name)
    try:
        found = {c.lower() for c in spark.read.parquet(path).columns}
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a folder without files is an empty table
            raise
        found = {c.lower() for c in SCHEMAS[name].names}
    missing = [c for c in SCHEMAS[name].names if c.lower() not in found]
    if missing:
        raise ValueError(f"table {name} at {path} lacks the column(s) {', '.join(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)
