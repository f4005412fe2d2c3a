"""Lines that recur across documents with changing fields, and their removal.

Lines go down a tree of fixed depth: first by their number of tokens, then by
their leading tokens, where a token with a digit counts as a field.  Leading
tokens that change from line to line are passed over.  In each leaf, tokens are
fixed if most lines that have the rarest of them at its place have the others
too; every other token is a field.  As this is a share, a template stays the
same however many lines it has.  A template found in enough
documents is boilerplate: the first document keeps its lines, all others lose
them.  So is a line that recurs unchanged in as many documents.

Everything is a DataFrame operation.  Leaves, tokens and templates are counted
before anything is joined, so a line that most documents share adds one row to
each count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepool.llm.steps import written

FIELD = "<*>"


def _lines(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """(doc, id, number, line) for each line that is not blank."""
    spaced = F.col(text)
    for mark in "\t\r":
        spaced = F.replace(spaced, F.lit(mark), F.lit(" "))
    return (
        docs.select(F.xxhash64(id_column, text).alias("doc"), F.col(id_column).alias("id"), F.posexplode(F.split(spaced, "\n")).alias("number", "line"))
        .withColumn("line", F.trim("line"))
        .where("line != ''")
    )


def _leaf(skipped: int, leading: int) -> Column:
    """The line's leaf in the tree that starts behind ``skipped`` tokens; null if
    the line is too short for it."""
    tokens = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    words = F.substring_index("line", " ", skipped + leading)
    if skipped:
        words = F.substring_index(words, " ", -leading)
    words = F.when(words.rlike("[0-9]"), F.regexp_replace(words, "[^ ]*[0-9][^ ]*", FIELD)).otherwise(words)
    return F.when(tokens >= 2 * skipped, F.xxhash64(tokens, F.lit(skipped), words))


def _in_busy_leaves(lines: DataFrame, leading: int, min_documents: int) -> DataFrame:
    """The lines whose leaf holds enough others, with that leaf.

    A line goes down two trees, by its leading tokens and by the tokens behind
    these, and stays in the fuller leaf: where the leading tokens change from
    line to line, they are fields."""
    placed = written(lines.select("doc", "number", _leaf(0, leading).alias("near"), _leaf(leading, leading).alias("far")), "line-leaves")
    busy = (
        placed.select("doc", F.explode(F.array("near", "far")).alias("leaf"))
        .where("leaf IS NOT NULL")
        .groupBy("leaf")
        .agg(F.count("*").alias("n"), F.min("doc").alias("a"), F.max("doc").alias("b"))
        .where((F.col("n") >= min_documents) & (F.col("a") != F.col("b")))
    )
    busy = written(busy.select("leaf", "n"), "busy-leaves")
    for tree in ("near", "far"):
        placed = placed.join(busy.toDF(tree, f"in_{tree}"), tree, "left")
    fuller = F.when(F.coalesce("in_far", F.lit(0)) > F.coalesce("in_near", F.lit(0)), F.col("far")).when(F.col("in_near") > 0, F.col("near"))
    chosen = placed.select("doc", "number", fuller.alias("leaf")).where("leaf IS NOT NULL").distinct()
    return written(lines.join(chosen, ["doc", "number"]), "template-lines")


def _after_the_first(lines: DataFrame, min_documents: int, min_share: float) -> DataFrame:
    """(doc, number) of the ``lines`` whose template is in enough documents, but
    for those of its first document.

    ``rarest`` is the number of lines in the leaf that have the template's
    rarest token; the share ``min_share`` of them must be of the template."""
    recurring = (
        lines.groupBy("leaf", "template", "rarest", "doc")
        .agg(F.min("id").alias("id"), F.count("*").alias("lines"))
        .groupBy("leaf", "template", "rarest")
        .agg(F.count("*").alias("documents"), F.sum("lines").alias("lines"), F.min(F.struct("id", "doc")).alias("first"))
        .where((F.col("documents") >= min_documents) & (F.col("lines") >= min_share * F.col("rarest")))
        .select("leaf", "template", F.col("first.doc").alias("first"))
    )
    return lines.join(recurring, ["leaf", "template"]).where(F.col("doc") != F.col("first")).select("doc", "number")


def recurring_lines(
    docs: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_documents: int = 5,
    min_tokens: int = 3,
    leading: int = 3,
    min_fixed: float = 0.7,
    min_share: float = 0.5,
) -> DataFrame:
    """(doc, number): the lines that repeat a template of an earlier document.

    ``doc`` is a hash of id and text, ``number`` counts the lines from 0; a line
    may be listed more than once.  A template must occur in ``min_documents``
    documents, at least the share ``min_fixed`` of its tokens must be fixed, and
    of the lines with its rarest fixed token the share ``min_share`` must have
    the others too.  A line that recurs as it is in ``min_documents`` documents
    is a template without fields, whatever its tokens; lines of fewer than
    ``min_tokens`` tokens have no other.  Blank lines are left alone."""
    lines = _in_busy_leaves(_lines(docs, id_column, text), leading, min_documents)
    same = lines.select("doc", "id", "number", "leaf", F.xxhash64("line").alias("template"), F.lit(0).alias("rarest"))

    lines = lines.withColumn("tokens", F.split("line", " ")).where(F.size("tokens") >= min_tokens)
    tokens = lines.select("doc", "id", "number", "leaf", F.size("tokens").alias("n"), F.posexplode("tokens").alias("place", "token"))
    tokens = tokens.where(~F.col("token").rlike("[0-9]"))
    common = tokens.groupBy("leaf", "place", "token").agg(F.count("*").alias("lines")).where(F.col("lines") >= min_documents)
    # Each line's common tokens, the most common first.  Fixed tokens are in all
    # lines of a template and so stand before its fields; where they end is
    # tried at every fall of the count.
    ranked = F.reverse(F.array_sort(F.collect_list(F.struct("lines", F.xxhash64("place", "token").alias("token")))))
    least = F.ceil(min_fixed * F.col("n")).cast("int")
    count = lambda i: F.get("ranked.lines", i)
    ends = F.filter(F.sequence(least, F.size("ranked")), lambda i: F.coalesce(count(i) < count(i - 1), F.lit(True)))
    templates = written(
        tokens.join(common, ["leaf", "place", "token"])
        .groupBy("doc", "id", "number", "leaf", "n")
        .agg(ranked.alias("ranked"))
        .where(F.size("ranked") >= least)
        .select("doc", "id", "number", "leaf", "ranked", F.explode(ends).alias("end"))
        .select(
            "doc", "id", "number", "leaf", F.xxhash64(F.slice("ranked.token", 1, F.col("end"))).alias("template"), count(F.col("end") - 1).alias("rarest")
        ),
        "templates",
    )
    return _after_the_first(same, min_documents, min_share).unionByName(_after_the_first(templates, min_documents, min_share))


def drop_recurring_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **limits: float) -> DataFrame:
    """``docs`` with the recurring lines taken out of the text, and columns
    ``n_lines`` and ``n_dropped``, which replace input columns of those names.

    Every row is kept.  Null texts stay null and have no lines; a document
    whose lines all recur is left with an empty text.  Rows that repeat both id
    and text count as one document.  ``limits`` are those of
    ``recurring_lines``."""
    dropped = recurring_lines(docs, id_column, text, **limits).groupBy("doc").agg(F.collect_set("number").alias("dropped"))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.xxhash64(id_column, text).alias("doc"), F.struct(*columns).alias("row"), F.col(text).alias("text"))
    rows = rows.join(dropped, "doc", "left").withColumn("lines", F.split("text", "\n"))
    # Numbered lines less the dropped numbers, in one pass over each.
    numbers = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(numbers, lambda i: F.col("lines")[i]), "\n")
    )
    return rows.select(
        *[kept.alias(c) if c == text else F.col("row")[c].alias(c) for c in columns],
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
        F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).alias("n_dropped"),
    )
