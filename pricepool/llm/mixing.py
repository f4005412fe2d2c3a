"""A training mix of sources that changes over the course of training.

Each source gets a target number of words and a schedule that says how its
share rises or falls from the first training step to the last.  A document's
place follows from inverting the source's cumulative demand: the time by which
the schedule has asked for all the words before it.  Sorting by that time
gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepool.llm.steps import running_total, stored_order, written

MAX_REPEATS = 3


def count_words(text: Column) -> Column:
    """Number of runs of anything but space, tab and the line-break characters
    from 0x0A to 0x0D; 0 for null."""
    blanks = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    return F.coalesce(F.size(F.array_remove(F.split(blanks, " "), "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source_key, source_size, target, weight) for rows of (source_key, size).

    Sources in key order weigh 1, 2, 3, 1, 2, 3, ... and share all words in
    that proportion, but none gets more than ``max_repeats`` times its own
    words; what it can't take is shared again by weight.  With sources in the
    order in which they reach that limit, the share of one weight is the
    largest value of (words left) / (weight left), so no loop is needed."""
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy("source_key"))
    totals = totals.withColumn("weight", ((number - 1) % 3 + 1).cast("double"))
    limit = F.col("source_size") * float(max_repeats)
    earlier = Window.orderBy(limit / F.col("weight"), "source_key").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    words_left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    return (
        totals.withColumn("share", words_left / weight_left)
        .withColumn("share", F.max("share").over(everything))
        .select("source_key", "source_size", F.least(limit, F.col("share") * F.col("weight")).alias("target"), "weight")
    )


def demand_time(share: Column, tilt: Column) -> Column:
    """The time in 0..1 by which a source has been asked for ``share`` of its
    words, when its rate at time x is 1 + tilt * (2x - 1).

    The rate's integral is x + tilt * (x^2 - x); this is its inverse."""
    return 2 * share / ((1 - tilt) + F.sqrt((1 - tilt) * (1 - tilt) + 4 * tilt * share))


def plan_mix(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source", max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """One row per document: id, two hashes of id and text, source_key, before (words
    of its source that stand before it), size, source_size, target, taken (its words
    in the mix, repeats counted) and ``positions``, the times in 0..1 at which it is
    trained on.

    Within a source, documents stand in a hashed order and are repeated as a
    whole until the target is reached, so a source's taken words differ from
    its target by less than one document.  Light sources are used more in the
    beginning, heavy ones more towards the end.  A null source is a source of
    its own, last in order.  Documents without words are never taken and have
    no positions."""
    key = F.coalesce(F.concat(F.lit("0"), F.col(source)), F.lit("1"))
    sizes = written(
        docs.select(
            F.col(id_column).alias("id"),
            F.xxhash64(id_column, text).alias("row_key"),
            F.hash(text, id_column).alias("row_check"),
            key.alias("source_key"),
            count_words(F.col(text)).alias("size"),
        ),
        "mix-sizes",
    )
    targets = source_targets(sizes, max_repeats)
    rows = running_total(sizes, "source_key", ["row_key", "row_check"], F.col("size"), "before").join(targets, "source_key")
    middle = F.col("before") + F.col("size") / 2
    copies = F.when(
        F.col("size") > 0, F.greatest(F.floor((F.col("target") - middle) / F.col("source_size")) + 1, F.lit(0))
    ).otherwise(0)
    tilt = (F.col("weight") - 2) / 2
    share = lambda copy: F.least((middle + copy * F.col("source_size")) / F.col("target"), F.lit(1.0))
    return rows.withColumn("copies", copies.cast("int")).select(
        F.col("id").alias(id_column),
        "row_key",
        "row_check",
        "source_key",
        "before",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda c: demand_time(share(c), tilt)))
        .otherwise(F.array().cast("array<double>"))
        .alias("positions"),
    )


def mix_documents(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source", max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """The rows of ``plan_mix`` with ``places``: where the document and its repeats
    stand once the whole mix is sorted by time, counted from 0 without gaps.

    Documents that are never taken have no places."""
    plan = written(plan_mix(docs, id_column, text, source, max_repeats), "mix-plan")
    columns = [c for c in plan.columns if c not in ("source_key", "before")]
    taken = plan.where("taken > 0").select("source_key", "before", F.struct(*columns).alias("row"), F.explode("positions").alias("position"))
    ordered = written(taken.orderBy("position", "row.row_key", "source_key", "before"), "mix-order")
    block, number = stored_order(ordered)
    numbered = running_total(
        ordered.withColumn("number", number).withColumn("mix", F.lit(0)), "mix", ["number"], F.lit(1), "place", block=block
    )
    # Documents with words have different numbers of words before them.
    placed = numbered.groupBy("source_key", "before").agg(F.first("row").alias("row"), F.sort_array(F.collect_list("place")).alias("places"))
    unused = plan.where("taken = 0").select(*columns, F.array().cast("array<bigint>").alias("places"))
    return placed.select("row.*", "places").unionByName(unused)


def training_order(docs: DataFrame, id_column: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed documents with their own columns, sorted by training position
    over all output files; a document used twice is there twice.

    Rows that share an id and a text count as repeats of each other and keep
    one row for each of their positions."""
    key, check = F.xxhash64(id_column, text).alias("_key"), F.hash(text, id_column).alias("_check")
    plan = plan_mix(docs, id_column, text, source).select(
        F.col("row_key").alias("_key"), F.col("row_check").alias("_check"), F.explode("positions").alias("_position")
    )
    rows = docs.select(key, check, F.struct(*docs.columns).alias("row")).groupBy("_key", "_check").agg(F.first("row").alias("row"))
    return rows.join(plan, ["_key", "_check"]).orderBy("_position", "_key").select("row.*")
