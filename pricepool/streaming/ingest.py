"""Incremental ingest: raw export lines, backfill responses and trades for
the stored minute table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepool.operators.cleaning import bad_export_rows, clean_trade_exports
from pricepool.plans.minute_store import MinuteStore
from pricepool.sources.documents import payload_points
from pricepool.streaming.sources import run_available, run_batches


def export_batch(batch: DataFrame, tag: str, out: str) -> None:
    """Clean one micro-batch of export lines into the batch's own folders
    under ``out/clean`` and ``out/quarantine``; a replay overwrites them."""
    batch = batch.persist()
    clean_trade_exports(batch, on_error="drop").write.mode("overwrite").parquet(f"{out}/clean/batch={tag}")
    bad_export_rows(batch).write.mode("overwrite").parquet(f"{out}/quarantine/batch={tag}")
    batch.unpersist()


def run_export_ingest(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Clean export lines as they land.  Good rows go to ``out/clean``, bad
    lines to ``out/quarantine``, each in a folder of its stream and batch that
    a replay of the batch overwrites, so no row is written twice and streams
    with checkpoints of their own can share ``out``."""
    run_batches(lines, lambda batch, number, tag: export_batch(batch, tag, out), checkpoint)


def run_backfill_ingest(responses: DataFrame, out: str, checkpoint: str, unit_per_second: int = 1000) -> None:
    """Flatten backfill responses as they land into a Parquet file sink."""
    points = payload_points(responses, unit_per_second).select("series", "epoch_s", "value")
    run_available(points.writeStream.format("parquet").outputMode("append"), checkpoint, out)


def run_minute_table(
    spark: SparkSession, trades: DataFrame, rates: DataFrame, dominance: DataFrame, caps: DataFrame,
    store_root: str, checkpoint: str, missing_rate: str = "zero", compact_every: int = 100,
) -> MinuteStore:
    """Keep a stored minute price table current while trades arrive.

    Each micro-batch is merged into the store under a tag of its own, so a
    replayed batch rewrites the same legs and the same days, and a stream with
    a new checkpoint adds to what is stored.  The table holds one row per
    minute at every commit.  After every ``compact_every`` batches (0: never)
    the stored legs are compacted, so a stream that runs for months keeps a few
    rows per minute.
    """
    store = MinuteStore(spark, store_root, rates, dominance, caps, missing_rate)
    store.initialize()

    def merge(batch: DataFrame, number: int, tag: str) -> None:
        store.merge(tag, batch)
        if compact_every and (number + 1) % compact_every == 0:
            store.compact()

    run_batches(trades, merge, checkpoint)
    return store
