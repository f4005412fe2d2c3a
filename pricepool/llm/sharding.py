"""Documents to shards through a weighted tree of regions, racks and shards.

A document descends the tree.  At each level every child draws a number from
a hash of the document's key and the child's name, scaled by the child's
weight, and the smallest draw wins.  A child therefore receives documents in
proportion to its weight, and a change of weights moves documents only into or
out of the children whose weights changed; documents elsewhere stay where they
are.  A new shard that joins as a region of its own takes documents only into
itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepool.llm.steps import running_total, stored_order

#: Region name -> rack name -> shard number -> weight.
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, regions: int = 5, racks: int = 2) -> Tree:
    """Shards 0 to ``shards`` - 1 of weight 1, dealt in turn to the racks."""
    tree: Tree = {}
    for shard in range(shards):
        place = shard % (regions * racks)
        tree.setdefault(f"region{place % regions}", {}).setdefault(f"rack{place // regions}", {})[shard] = 1.0
    return tree


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return tree | {f"region-of-{shard}": {"rack0": {shard: weight}}}


def _least_draw(key: Column, children: Column) -> Column:
    """Name of the winning child; ``children`` is an array of (name, weight).

    -ln(u) / weight with u uniform in (0, 1) is smallest for a child with a
    probability in proportion to its weight."""

    def draw(child: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(u) / child["weight"]).alias("draw"), child["name"].alias("name"))

    return F.array_min(F.transform(children, draw))["name"]


def _children(children: dict[str, float]) -> Column:
    return F.array(
        *[F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight")) for n, w in children.items() if w > 0]
    )


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number for a key, as a column expression.

    A null key counts as the empty string; equal keys share a shard.  Children
    without weight receive nothing."""
    key = F.coalesce(key.cast("string"), F.lit(""))
    regions, racks, shards = {}, {}, {}
    for region, its_racks in tree.items():
        for rack, its_shards in its_racks.items():
            path = f"{region}/{rack}"
            shards[path] = {str(shard): w for shard, w in its_shards.items()}
            racks.setdefault(region, {})[path] = sum(its_shards.values())
        regions[region] = sum(racks[region].values())
    region = _least_draw(key, _children(regions))
    lookup = lambda table: F.create_map(*[x for name, c in table.items() if any(w > 0 for w in c.values()) for x in (F.lit(name), _children(c))])
    rack = _least_draw(key, lookup(racks)[region])
    return _least_draw(key, lookup(shards)[rack]).cast("int")


def assign_shards(docs: DataFrame, tree: Tree, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the row's place in its shard,
    counted from 0 without gaps.

    Input columns named ``shard`` or ``slot`` are replaced.  Every row is
    kept, also rows without a key or text and repeated rows; an empty table
    gives an empty table."""
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*columns).alias("row"), F.col(key).alias("key"), shard_of(F.col(key), tree).alias("shard"))
    rows = running_total(rows.withColumn("hash", F.xxhash64("row")), "shard", ["key", "hash"], F.lit(1), "slot")
    return rows.select("row.*", "shard", "slot")


def assign_shards_in_order(docs: DataFrame, tree: Tree, key: str = "doc_id", rows_per_block: int = 5_000) -> DataFrame:
    """Like ``assign_shards``, but the slots of a shard follow the order in which
    the rows are stored.

    ``docs`` must be read from the Parquet files of one folder, unchanged."""
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    block, number = stored_order(docs, rows_per_block)
    rows = docs.select(
        F.struct(*columns).alias("row"),
        shard_of(F.col(key), tree).alias("shard"),
        block.alias("block"),
        number.alias("number"),
    )
    return running_total(rows, "shard", ["number"], F.lit(1), "slot", block=F.col("block")).select("row.*", "shard", "slot")
