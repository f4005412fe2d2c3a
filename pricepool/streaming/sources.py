"""Streaming readers and run-to-completion helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricepool.sources.tables import SCHEMAS, table_path

#: Input of one micro-batch, so that a long backlog is worked off in pieces.
BYTES_PER_BATCH = 16 * 1024**3


def landed_stream(
    spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Stream the Parquet files of one landed table in ``folder``.

    ``file_glob`` narrows the files read (default: every file).  New files are
    picked up in landing order; a micro-batch takes ``files_per_trigger`` files
    or, by default, about ``BYTES_PER_BATCH`` bytes.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.load(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A landed table ``<data_dir>/<table>.parquet`` as a stream: a folder of
    files is streamed as it is; a single file is picked out of ``data_dir``."""
    path = table_path(data_dir, table)
    if _is_dir(spark, path):
        return landed_stream(spark, path, table)
    return landed_stream(spark, data_dir, table, file_glob=f"{table}.parquet")


def run_available(writer: DataStreamWriter, checkpoint: str, path: str | None = None) -> StreamingQuery:
    """Process everything landed so far, then stop.  A later call with the
    same checkpoint resumes after the last committed batch."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    q = w.start(path) if path else w.start()
    q.awaitTermination()
    return q


def run_batches(stream: DataFrame, apply: Callable[[DataFrame, int, str], None], checkpoint: str) -> None:
    """Hand everything landed so far to ``apply(batch, number, tag)``.

    Numbers count a checkpoint's batches from 0.  The tag adds the id that the
    stream keeps for as long as its checkpoint: a replayed batch has the tag it
    had before, and no batch of another checkpoint ever has it."""
    spark, name = stream.sparkSession, f"batches-{uuid.uuid4().hex}"

    def tagged(batch: DataFrame, number: int) -> None:
        stream_id = next(q.id for q in spark.streams.active if q.name == name)
        apply(batch, number, f"{stream_id}-{number}")

    run_available(stream.writeStream.queryName(name).foreachBatch(tagged), checkpoint)
