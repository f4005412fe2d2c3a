"""Connected components of a link table, by repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepool.llm.steps import with_totals, written


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node of the links, root being its component's
    smallest node.

    Alternates two steps until nothing changes: each node ties its larger
    neighbours to its smallest one, then its smaller neighbours to the
    smallest.  The number of steps grows with the logarithm of the longest
    chain.  The links stay in Spark and are written between steps; the driver
    sees counts and one checksum.  Links with a null end are ignored.
    """
    edges = written(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct(),
        "links",
    )
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        near = with_totals(both, "u", F.min("v").alias("m"))
        large = near.where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        small = (
            with_totals(written(large, "links-to-smallest"), "u", F.min("v").alias("m"))
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .where("u != v")
            .distinct()
        )
        edges = written(small, "links")
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
