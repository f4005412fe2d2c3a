"""Runnable jobs over a folder of landed tables (``documents``, ``benchmark``,
``embeddings``, ``pages``, ``labels``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepool.llm import (
    decontamination,
    line_templates,
    minhash,
    mixing,
    periodic_runs,
    quality,
    sharding,
    suffix_automata,
    suffix_index,
    token_counts,
    vector_index,
    warc,
)
from pricepool.session import new_work_dir

SHARDS = 40


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard out of 40, its slot there, and its shard once a
    41st is added: the id and the shards decide, nothing else."""
    tree = sharding.even_tree(SHARDS)
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(data) + 16).cast("long").alias("size"), F.crc32(data).alias("text_crc32")
    )
    return sharding.assign_shards(rows, tree).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), sharding.with_new_region(tree, SHARDS)).alias("grown_shard"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document adds to a mix of all sources, and when:
    its times and its places in the training order."""
    mixed = mixing.mix_documents(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "positions", "places")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of each document that lie in passages of the benchmark."""
    found = decontamination.find_passages(
        _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        decontamination.hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def count_document_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None, limit: int = 2048) -> DataFrame:
    """Each document's tokens, and whether they exceed a context of ``limit``."""
    counts = token_counts.count_tokens(
        _table(spark, data_dir, "documents"), vocabulary or token_counts.default_vocabulary()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near-duplicates; the smallest id is kept."""
    found = minhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "class_id", "class_size", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def link_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's number of near-duplicates and their component."""
    return vector_index.near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to a WARC archive and lists the records read back."""
    path = new_work_dir(spark, "warc")
    warc.write_archive(_table(spark, data_dir, "pages"), path)
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from ``labels``."""
    return quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and what is left."""
    cut = suffix_index.drop_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def drop_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that recur, but for changing fields, across
    documents."""
    return line_templates.drop_recurring_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def summarise_periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs, the one with most repeats, and checksums
    of the list of runs and of the text without the repeats."""
    found = periodic_runs.collapse_runs(docs)
    order = F.transform(
        "runs",
        lambda r: F.struct((r.length / r.period).alias("repeats"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length")),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("best", F.array_max(order)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.start")).alias("start"),
        "best.length",
        (-F.col("best.period")).alias("period"),
        F.expr("best.length * 1000 div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def remove_earlier_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat 50 words of an earlier one, and a
    checksum of what is left."""
    cut = suffix_automata.drop_earlier_windows(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
