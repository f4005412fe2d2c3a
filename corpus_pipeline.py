"""From raw documents to training shards, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of landed tables, and returns documents.  ``run`` writes every
stage's result as Parquet below the shared checkpoint folder, so a stage is
never repeated because a later one fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepool.llm import decontamination, minhash, mixing, quality, sharding
from pricepool.llm.steps import written

SHARDS = 40


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules, learned from ``labels``, reject."""
    return quality.drop_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate class."""
    return minhash.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in which a passage of ``benchmark`` occurs."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_in_training_order(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents until each source has its share, and
    sorts them by training position."""
    return mixing.training_order(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds each document's shard out of 40 and its slot there, which follows
    the training order."""
    return sharding.assign_shards_in_order(docs, sharding.even_tree(SHARDS))


STAGES = [
    ("quality", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_in_training_order),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
