"""Steps that several jobs share: tables written between stages, running
totals without a global sort, and all-against-all comparison in bounded tasks."""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepool.session import new_work_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextlib.contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block, each finished query frees its shuffle files at once
    instead of when the driver next collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later stages start from the written files, so a lost executor costs only
    the tasks it was running."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    with shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_totals(rows: DataFrame, key: str, *totals: Column, hot_keys: int = 10_000) -> DataFrame:
    """Adds aggregates over all rows with the same ``key``; rows without one go.

    Keys that hold more than their share of the rows are fewer than ``hot_keys``,
    so their totals are broadcast and their rows stay where they are.  Only the
    others are joined by key.  ``rows`` is read several times."""
    share = max(1_000, rows.count() // hot_keys)
    by_key = rows.groupBy(key).agg(*totals, F.count("*").alias("_rows"))
    hot = F.broadcast(by_key.where(F.col("_rows") > share))
    others = rows.join(hot.select(key), key, "left_anti").join(by_key.where(F.col("_rows") <= share), key)
    return rows.join(hot, key).unionByName(others).drop("_rows")


def running_total(
    df: DataFrame, group: str, order: list[str], value: Column, name: str, rows_per_block: int = 5_000, block: Column | None = None
) -> DataFrame:
    """Adds ``name``: the total of ``value`` over the group's earlier rows.

    Rows of a group stand in the order of a hash of ``order``, then of those
    columns.  That hash cuts each group into blocks; only the block totals are
    added up in one place, so a group that holds most rows still spreads over
    many tasks.  With ``block``, rows stand in the order of that column, then of
    ``order``, and its values are the blocks.  ``group`` and ``block`` must not
    hold nulls."""
    if block is None:
        block = F.pmod(F.xxhash64(*order), F.lit(max(1, df.count() // rows_per_block)))
    df = df.withColumn("_block", block).withColumn("_value", value.cast("long"))
    earlier_blocks = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        df.groupBy(group, "_block")
        .agg(F.sum("_value").alias("_total"))
        .select(group, "_block", F.coalesce(F.sum("_total").over(earlier_blocks), F.lit(0)).alias("_offset"))
    )
    earlier_rows = Window.partitionBy(group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(offsets, [group, "_block"])
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum("_value").over(earlier_rows), F.lit(0)))
        .drop("_block", "_value", "_offset")
    )


def stored_order(stored: DataFrame, rows_per_block: int = 5_000) -> tuple[Column, Column]:
    """Blocks of rows in the order in which they are stored, for ``running_total``,
    and each row's number in its file.

    ``stored`` must be read from the Parquet files of one folder, unchanged."""
    metadata = stored.metadataColumn("_metadata")
    file, number = metadata["file_name"], metadata["row_index"]
    # Part numbers of more than five digits make longer names, which come later.
    return F.struct(F.length(file).alias("length"), file.alias("file"), F.floor(number / rows_per_block).alias("part")), number


def compare_within(
    members: DataFrame,
    group: str,
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: str,
    queries: DataFrame | None = None,
    block_rows: int = 1_000,
    task_rows: int = 4_000,
) -> DataFrame:
    """Runs ``compare(members, queries)`` so that every query row of a group
    meets every member row of that group exactly once.

    A group of more than ``block_rows`` rows is cut into blocks, and each pair
    of blocks is compared on its own, so no task ever holds a whole large
    group.  Small groups share tasks of about ``task_rows`` rows.  Without
    ``queries`` the members are compared among themselves; each pair of rows
    then meets at least once, in either order.  Both inputs need the same
    columns; ``group`` is a long without nulls.
    """
    among_themselves = queries is None
    rows = members.withColumn("_query", F.lit(False))
    if not among_themselves:
        rows = rows.unionByName(queries.withColumn("_query", F.lit(True)))
    sizes = rows.groupBy(group).agg(
        F.count(F.when(~F.col("_query"), 1)).alias("_m"), F.count(F.when(F.col("_query"), 1)).alias("_q")
    )
    if among_themselves:
        sizes = sizes.where("_m > 1")
    else:
        sizes = sizes.where("_m > 0 AND _q > 0")
    sizes = sizes.select(
        group,
        (F.ceil(F.col("_m") / block_rows)).cast("int").alias("_mb"),
        (F.ceil(F.col("_q") / block_rows)).cast("int").alias("_qb"),
    )
    own = F.pmod(F.xxhash64(*[c for c in members.columns if c != group]), F.when(F.col("_query"), F.col("_qb")).otherwise(F.col("_mb")))
    rows = rows.join(sizes, group).withColumn("_own", own.cast("int"))
    if among_themselves:
        pairs = F.expr(
            "transform(sequence(0, _mb - 1), x -> struct(least(x, _own) AS i, greatest(x, _own) AS j))"
        )
    else:
        pairs = F.expr(
            "transform(sequence(0, IF(_query, _mb, _qb) - 1),"
            " x -> IF(_query, struct(x AS i, _own AS j), struct(_own AS i, x AS j)))"
        )
    rows = rows.withColumn("_pair", F.explode(pairs)).withColumn("_whole", (F.col("_mb") <= 1) & (F.col("_qb") <= 1))
    tasks = max(1, members.count() // task_rows)
    task = F.when(F.col("_whole"), F.pmod(F.xxhash64(group), F.lit(tasks))).otherwise(
        F.xxhash64(group, "_pair.i", "_pair.j")
    )
    keep = [c for c in members.columns if c != group]

    def run(chunk: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, i, j), part in chunk.groupby([group, "_i", "_j"], sort=False):
            if among_themselves:
                part = part.sort_values("_own", kind="stable")
                a = part[part["_own"] == i][keep]
                out.append(compare(a, a if i == j else part[part["_own"] == j][keep]))
            else:
                asks = part["_query"].to_numpy()
                if asks.any() and not asks.all():
                    out.append(compare(part[~asks][keep], part[asks][keep]))
        out = [x for x in out if len(x)]
        return pd.concat(out) if out else pd.DataFrame(columns=names)

    names = [f.split()[0] for f in schema.split(",")]
    return (
        rows.withColumn("_task", task)
        .select(group, "_task", "_own", "_query", F.col("_pair.i").alias("_i"), F.col("_pair.j").alias("_j"), *keep)
        .groupBy("_task", "_i", "_j")
        .applyInPandas(run, schema)
    )


def ties_within(
    rows: DataFrame,
    group: str,
    node: str,
    compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    block_rows: int = 1_000,
    task_rows: int = 4_000,
) -> DataFrame:
    """(a, b): ties that connect all nodes of a group that ``compare`` connects.

    ``compare(a, b)`` ties the rows of both to the first row that they are
    connected with.  In a group of more than ``block_rows`` rows, each block
    first meets the group's smallest node.  Rows connected with that node are one
    class already, so only the rest still has to meet the whole group.  A group
    of nearly equal rows thus costs work in proportion to its size."""
    schema = "a bigint, b bigint"
    sizes = rows.groupBy(group).agg(F.min(node).alias("_first"), F.count("*").alias("_size"))
    large = written(sizes.where(F.col("_size") > block_rows).select(group, "_first"), "large-groups")
    if large.isEmpty():
        return compare_within(rows, group, compare, schema, block_rows=block_rows, task_rows=task_rows)
    ties = compare_within(rows.join(large, group, "left_anti"), group, compare, schema, block_rows=block_rows, task_rows=task_rows)
    large = rows.join(large, group)
    members, firsts = large.select(rows.columns), large.where(F.col(node) == F.col("_first")).select(rows.columns)
    to_first = written(compare_within(members, group, lambda m, q: compare(q, m), schema, firsts, block_rows, task_rows), "ties-to-first")
    settled = to_first.select(F.col("a").alias(node), F.col("b").alias("_first")).distinct()
    rest = large.where(F.col(node) != F.col("_first")).join(settled, [node, "_first"], "left_anti").select(rows.columns)
    return ties.unionByName(to_first).unionByName(compare_within(members, group, compare, schema, rest, block_rows, task_rows))


def linked_groups(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links: each row's lowest connected row."""
    n = len(linked)
    root = np.full(n, -1)
    for start in range(n):
        if root[start] >= 0:
            continue
        root[start] = start
        front = np.array([start])
        while len(front):
            near = linked[front].any(axis=0) & (root < 0)
            front = np.flatnonzero(near)
            root[front] = start
    return root
