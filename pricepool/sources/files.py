"""CSV and JSON files: series in, series and price tables out.

Every reader takes an explicit schema.  Writers take a save mode; ``append``
is the default of the price jobs, so a rerun into the same folder adds a
second copy unless ``overwrite`` is asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepool.functions.parse import epoch_ms_to_s
from pricepool.functions.time import MINUTE_LABEL, bucket_start, bucket_ts
from pricepool.session import new_work_dir, use_utc

# Header of the written minute price table, in column order.
PRICE_TABLE_HEADER = ("Time", "Dominance %", "Cap", "Price")

PRICE_TABLE_SCHEMA = T.StructType([
    T.StructField("bucket", T.TimestampType()),
    T.StructField("dominance_pct", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
])

# Headerless trade files: epoch seconds (possibly fractional), price, amount.
TRADE_FILE_SCHEMA = T.StructType([
    T.StructField("epoch_s", T.DecimalType(20, 6)),
    T.StructField("price", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
])


def series_schema(time_col: str, time_type: T.DataType, measures: Sequence[str]) -> T.StructType:
    """A time column followed by double measures."""
    return T.StructType(
        [T.StructField(time_col, time_type)] + [T.StructField(m, T.DoubleType()) for m in measures]
    )


def write_series_csv(df: DataFrame, path: str, mode: str = "append", files: int | None = None) -> None:
    """Write the DataFrame's columns as headerless CSV lines, in order.

    Doubles are written in full precision (shortest round-trip form); a null
    is an empty field.
    """
    out = df if files is None else df.repartition(files)
    out.write.mode(mode).option("header", False).csv(path)


def scan_series_csv(
    spark: SparkSession, path: str, schema: T.StructType, mode: str = "FAILFAST"
) -> DataFrame:
    """Read headerless series CSV with ``schema``.  ``FAILFAST`` (default)
    fails on a malformed line; ``DROPMALFORMED`` skips it."""
    return spark.read.schema(schema).option("header", False).option("mode", mode).csv(path)


def write_price_table(table: DataFrame, path: str, files: int = 20, mode: str = "append") -> None:
    """Write the minute price table as headered CSV, ``files`` parts.

    Header: Time, Dominance %, Cap, Price; Time as ``yyyy-MM-dd HH:mm`` UTC.
    The table has one row per minute, so a round-robin repartition to a
    fixed number of files is cheap.
    """
    use_utc(table.sparkSession)
    t, d, c, p = PRICE_TABLE_HEADER
    out = table.select(
        F.date_format("bucket", MINUTE_LABEL).alias(t),
        F.col("dominance_pct").alias(d),
        F.col("market_cap").alias(c),
        F.col("price").alias(p),
    )
    out.repartition(files).write.mode(mode).option("header", True).csv(path)


def scan_price_table(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read a written minute price table back with its explicit schema:
    bucket (UTC minute), dominance_pct, market_cap, price."""
    use_utc(spark)
    return (
        spark.read.schema(PRICE_TABLE_SCHEMA)
        .option("header", header)
        .option("timestampFormat", MINUTE_LABEL)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def scan_trade_files(spark: SparkSession, root: str, currency: str, suffix: str = ".csv.bz2") -> DataFrame:
    """All venues' trade files of one currency, named ``<venue><CCY><suffix>``.

    A glob picks the currency's files; venue and currency come from each
    file's name (``_metadata.file_name``), so any number of venues pools in
    one scan.  Many tasks share a bzip2 file, each unpacking some of its
    blocks; a gzip file (``suffix=".csv.gz"``) is read by one.
    Columns: venue, currency, epoch_s, price, amount.
    """
    raw = (
        spark.read.schema(TRADE_FILE_SCHEMA).option("header", False).option("mode", "FAILFAST")
        .csv(f"{root.rstrip('/')}/*{currency}{suffix}")
    )
    name = F.col("_metadata.file_name")
    stem = F.regexp_replace(name, F.lit(f"{currency}{suffix.replace('.', '[.]')}$"), F.lit(""))
    return raw.select(stem.alias("venue"), F.lit(currency).alias("currency"), "epoch_s", "price", "amount")


def scan_headered_shards(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """CSV shards whose header lines may order columns differently.

    Returns one row per data line: export_row_id (numbers all lines of all
    files), shard (file name), line_no (1 is the header), header and line, the
    landed export-line shape that the cleaning job binds by header name.

    A large file is read by many tasks, each taking a range of its bytes.  A
    first pass counts the lines of every range and picks up each file's first
    line; what it returns has one row per range and is joined to the lines of a
    second pass.  Compressed files that can't be split are one range each.
    """
    lines = spark.read.text(paths if isinstance(paths, str) else list(paths)).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_name").alias("shard"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    work = new_work_dir(spark, "file-ranges")
    lines.groupBy("file", "start").agg(
        F.count(F.lit(1)).alias("lines"), F.min("row").alias("first_row"), F.min_by("line", "row").alias("first_line")
    ).write.parquet(work)
    so_far = Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1)
    whole_file = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = (
        spark.read.parquet(work)
        .withColumn("before", F.coalesce(F.sum("lines").over(so_far), F.lit(0)))
        .withColumn("before_file", F.min("before").over(whole_file))
        .withColumn("header", F.first("first_line").over(whole_file))
        .drop("lines", "first_line")
    )
    number = F.col("before") + F.col("row") - F.col("first_row")
    return (
        lines.join(ranges, ["file", "start"])
        .select(
            number.alias("export_row_id"), "shard", (number - F.col("before_file") + 1).cast("int").alias("line_no"), "header", "line"
        )
        .where("line_no > 1")
    )


def scan_rate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """FX history documents on disk, named ``<CCY>_<doc_id>.json``, as the rows
    that the rate jobs take: doc_id, currency, body."""
    name = F.col("_metadata.file_name")
    return spark.read.text(f"{folder.rstrip('/')}/*.json", wholetext=True).select(
        F.regexp_extract(name, "_([0-9]+)[.]json$", 1).cast("long").alias("doc_id"),
        F.regexp_extract(name, "^(.+)_[0-9]+[.]json$", 1).alias("currency"),
        F.col("value").alias("body"),
    )


def scan_rate_history_files(spark: SparkSession, path: str, currency: str) -> DataFrame:
    """FX history JSON documents on disk (one document per file), flattened
    to one row per daily point: currency, epoch_s, ratio."""
    point = T.StructType([
        T.StructField("PointInTime", T.LongType()),
        T.StructField("InterbankRate", T.DoubleType()),
    ])
    schema = T.StructType([T.StructField("HistoricalPoints", T.ArrayType(point))])
    docs = spark.read.schema(schema).option("multiLine", True).json(path)
    pts = docs.select(F.inline("HistoricalPoints"))
    return pts.where(F.col("PointInTime").isNotNull() & F.col("InterbankRate").isNotNull()).select(
        F.lit(currency).alias("currency"),
        epoch_ms_to_s("PointInTime").alias("epoch_s"),
        F.col("InterbankRate").alias("ratio"),
    )


def scan_table_series(spark: SparkSession, table: str, field: str, grain: str = "hour", ts: str = "timestamp") -> DataFrame:
    """Project a catalog table (trades, rates or indicators) to (bucket, field),
    the bucket being the UTC ``grain`` that holds ``ts``.  Column pruning and any
    filters the caller adds reach the table's scan."""
    bucket = bucket_ts(bucket_start(F.unix_seconds(ts), grain))
    return spark.table(table).select(bucket.alias("bucket"), F.col(field))
